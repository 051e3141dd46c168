"""Run a churn job. Paths may be on any file system that Spark can access."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from churnworks.operators.classifier import ChurnClassifier
from churnworks.operators.forest import ForestSettings
from churnworks.operators.imputation import Imputer
from churnworks.operators.registry import ModelRegistry
from churnworks.plans.end_to_end import Input, run_all
from churnworks.plans.prepare import export_csv, prepare
from churnworks.plans.retrain import retrain
from churnworks.plans.score import Scorer, score, score_prepared
from churnworks.plans.train import TrainingSettings, train
from churnworks.runtime import session_builder
from churnworks.schema import CUSTOMER_SCHEMA, KEY
from churnworks.sources import raw_export
from churnworks.sources.csv_tables import read_for_scoring, write_csv
from churnworks.sources.splits import Splits
from churnworks.sources.store import Store, require_path
from churnworks.streaming import io, posts, records

log = logging.getLogger(__name__)


def _read_table(store: Store) -> DataFrame:
    return store.spark.read.parquet(
        require_path(store.spark, store.folder, "Input table")
    )


def _stream_records(store: Store) -> DataFrame:
    return io.stream_parquet(store.spark, store.folder, _read_table(store).schema)


def _stream_posts(store: Store) -> DataFrame:
    return posts.stream_form_requests(store.spark, store.folder)


def _load_classifier(models: Store) -> ChurnClassifier:
    return ModelRegistry(models).in_service()


def _read_scoring_input(store: Store, csv: bool, keys: Sequence[str]) -> DataFrame:
    return (
        read_for_scoring(store.spark, store.folder, keys) if csv else _read_table(store)
    )


def _read_export_records(export: Store, multiline: bool) -> DataFrame:
    if export.folder.rstrip("/").endswith(".parquet"):
        return raw_export.read_archive(_read_table(export))
    return raw_export.read_files(
        export.spark, export.folder, numbered=True, multiline=multiline
    )


def _build_training_settings(
    forest: Sequence[int] | None, exact_silhouette: bool = False
) -> TrainingSettings:
    grid = [ForestSettings(*forest)] if forest else TrainingSettings.grid
    return TrainingSettings(grid, exact_silhouette=exact_silhouette)


def _prepare(export: Store, output: Store, multiline: bool, csv_splits: bool) -> None:
    """Build imputed train and test splits, component tables and saved transforms from the raw export."""
    prepare(_read_export_records(export, multiline), output)
    if csv_splits:
        export_csv(output)


def _train(
    data: Store,
    models: Store,
    reports: Store,
    csv_splits: bool,
    forest: list[int] | None,
    exact_silhouette: bool,
) -> None:
    """Fit the segmentation model, tune the churn random forest, save both and write the hold-out reports."""
    splits = Splits.load_csv(data) if csv_splits else Splits.load(data)
    train(splits, models, reports, _build_training_settings(forest, exact_silhouette))


def _retrain(
    data: Store,
    models: Store,
    reports: Store,
    csv_splits: bool,
    forest: list[int] | None,
) -> None:
    """Train a new random forest and publish it to the models folder if it outperforms the current model."""
    splits = Splits.load_csv(data) if csv_splits else Splits.load(data)
    retrain(splits, ModelRegistry(models), reports, ForestSettings(*forest or ()))


def _score(
    customers: Store,
    models: Store,
    output: Store,
    imputers: Store | None,
    csv: bool,
    key: str,
) -> None:
    """Assign each customer a churn label, probability, segment and recommended action."""
    score(
        _read_scoring_input(customers, csv, [key]),
        Scorer.load(models, imputers),
        output,
        key,
    )


def _score_prepared(
    features: Store, models: Store, output: Store, csv: bool, keys: list[str]
) -> None:
    """Predict the churn probability and class for each row of a prepared feature table."""
    score_prepared(
        _read_scoring_input(features, csv, keys), _load_classifier(models), output, keys
    )


def _run(
    export: Store,
    customers: Store,
    output: Store,
    multiline: bool,
    forest: list[int] | None,
) -> None:
    """Prepare, train and score, skipping stages whose output already exists for these inputs and settings."""
    export_input = Input(
        export.folder, lambda: _read_export_records(export, multiline), multiline
    )
    run_all(
        export_input,
        Input(customers.folder, lambda: _read_table(customers)),
        output,
        training=_build_training_settings(forest),
    )


def _ingest(export: Store, output: Store, multiline: bool) -> None:
    """Load CSV export files into a typed table, quarantining overlong records."""
    raw_export.ingest(
        export.folder, StructType.fromDDL(CUSTOMER_SCHEMA), output, multiline=multiline
    )


def _export(customers: Store, output: Store) -> None:
    """Write a customer table as CSV with a header to the 'customers' subfolder of the output folder."""
    write_csv(_read_table(customers), output, "customers")


def _publish(models: Store, registry: Store) -> None:
    """Publish a saved classifier as the registry's next version."""
    log.info(
        "Published version %d",
        ModelRegistry(registry).publish(ChurnClassifier.load(models)),
    )


def _score_posts(
    arrivals: Store, models: Store, output: Store, interval: str | None
) -> None:
    """Score incoming form requests, writing the class, label, churn percentage and risk band for each."""
    posts.answer_posts(
        _stream_posts(arrivals), _load_classifier(models), output, interval
    ).awaitTermination()


def _score_posts_from_registry(
    arrivals: Store, registry: Store, output: Store, interval: str | None
) -> None:
    """Score incoming form requests with the latest published model."""
    query = posts.score_with_latest_model(
        _stream_posts(arrivals), ModelRegistry(registry), output, interval
    )
    query.awaitTermination()


def _enrich_posts(
    arrivals: Store,
    customers: Store,
    models: Store,
    output: Store,
    interval: str | None,
) -> None:
    """Score incoming form requests after filling missing fields from stored customer records."""
    classifier = _load_classifier(models)
    query = posts.score_enriched_requests(
        _stream_posts(arrivals), _read_table(customers), classifier, output, interval
    )
    query.awaitTermination()


def _track_risk(
    arrivals: Store, models: Store, output: Store, interval: str | None
) -> None:
    """Maintain a table of each customer's current risk from incoming form requests."""
    classifier = _load_classifier(models)
    posts.track_current_risk(
        _stream_posts(arrivals), classifier, output, interval
    ).awaitTermination()


def _count_risk(
    arrivals: Store, models: Store, output: Store, interval: str | None
) -> None:
    """Maintain a table of daily form request counts per risk band."""
    classifier = _load_classifier(models)
    posts.count_daily_risk(
        _stream_posts(arrivals), classifier, output, interval
    ).awaitTermination()


def _derive_stream_features(
    arrivals: Store, output: Store, interval: str | None
) -> None:
    """Derive features from incoming CSV export files and append them to a table."""
    schema = StructType.fromDDL(CUSTOMER_SCHEMA)
    records.derive_from_exports(
        arrivals.folder, schema, output, interval
    ).awaitTermination()


def _impute_stream(
    arrivals: Store, models: Store, output: Store, interval: str | None
) -> None:
    """Impute missing values in incoming customer records with the imputers saved by the prepare job."""
    records.impute_records(
        _stream_records(arrivals), Imputer.load(models), output, interval
    ).awaitTermination()


def _score_stream(
    arrivals: Store, models: Store, output: Store, interval: str | None
) -> None:
    """Score incoming records that are already prepared."""
    classifier = _load_classifier(models)
    records.score_records(
        _stream_records(arrivals), classifier, output, interval
    ).awaitTermination()


# Each command's options are derived from its function's parameter names.
COMMANDS = {
    "prepare": _prepare,
    "train": _train,
    "retrain": _retrain,
    "score": _score,
    "score-prepared": _score_prepared,
    "run": _run,
    "ingest": _ingest,
    "export": _export,
    "publish": _publish,
    "answer-posts": _score_posts,
    "answer-from-registry": _score_posts_from_registry,
    "enrich-posts": _enrich_posts,
    "track-risk": _track_risk,
    "count-risk": _count_risk,
    "derive-arrivals": _derive_stream_features,
    "fill-arrivals": _impute_stream,
    "score-arrivals": _score_stream,
}

PATH_ARGUMENTS = {
    "export": "a CSV file, a folder of them, or an archive table of lines whose name ends in .parquet",
    "customers": "a Parquet table of raw customer records",
    "features": "a Parquet table of prepared records, such as a test split",
    "arrivals": "the folder in which new files arrive",
    "data": "the folder with the stored splits",
    "models": "the folder of the saved models",
    "imputers": "the models folder of a preparation run; without it, missing numbers count as 0",
    "registry": "the folder of published model versions",
    "reports": "the folder for reports",
    "output": "the folder for results",
}

OPTION_ARGUMENTS = {
    "csv_splits": {
        "action": "store_true",
        "help": "hand the splits over as CSV features and labels",
    },
    "csv": {
        "action": "store_true",
        "help": "the table to score is headed CSV, not Parquet",
    },
    "multiline": {
        "action": "store_true",
        "help": "quoted text in the export may span lines",
    },
    "key": {"default": KEY, "help": "the column that identifies a customer"},
    "keys": {
        "nargs": "+",
        "default": [KEY],
        "help": "the columns to carry over to the predictions",
    },
    "exact_silhouette": {
        "action": "store_true",
        "help": "compare all pairs of customers instead of estimating",
    },
    "interval": {
        "help": "keep running with this trigger, such as '1 minute'; by default, catch up and stop"
    },
    "forest": {
        "nargs": len(ForestSettings._fields),
        "type": int,
        "metavar": tuple(map(str.upper, ForestSettings._fields)),
        "help": "train with these settings instead of searching the grid",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="churnworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option, parameter in inspect.signature(job).parameters.items():
            kwargs = OPTION_ARGUMENTS.get(option) or {
                "help": PATH_ARGUMENTS[option],
                "required": parameter.annotation is Store,
            }
            subparser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("churnworks").setLevel(logging.INFO)
    spark = session_builder(f"churnworks {command}").getOrCreate()
    stores = {
        name: Store(spark, path)
        for name, path in options.items()
        if name in PATH_ARGUMENTS and path
    }
    try:
        COMMANDS[command](**options | stores)
    except (FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"churnworks {command}: {error}") from error
