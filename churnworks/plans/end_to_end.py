"""End-to-end preparation, training and scoring pipeline that runs only incomplete or stale stages.

Each stage reads only its inputs and the outputs of upstream stages. On completion it writes a marker containing a hash
of its settings, its input fingerprint and the previous stage's marker. A stage is skipped only if its marker still
matches, so a resumed or repeated run produces exactly the same output as a fresh one.
"""

import hashlib
import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from churnworks.plans.prepare import PreparationSettings, prepare
from churnworks.plans.score import Scorer, score
from churnworks.plans.train import TrainingSettings, train
from churnworks.sources.splits import Splits
from churnworks.sources.store import Store, get_path_fingerprint

log = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"


class Input(NamedTuple):
    """An input ``path`` with its reader and read options. ``read`` is called only if a stage needs the data."""

    path: str
    read: Callable[[], DataFrame]
    options: object = None


def run_all(
    export: Input,
    customers: Input,
    output: Store,
    preparation: PreparationSettings = PreparationSettings(),
    training: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Run the pipeline and return the scored ``customers`` with the model's ``holdout_f1`` as an extra column.

    ``export`` provides the raw export as string-typed records with line IDs.
    """
    prepared, trained, scored = (
        output.child(name) for name in ("prepared", "trained", "scored")
    )
    imputer_store = prepared.child("models")
    model_store = trained.child("models")
    report_store = trained.child("reports")

    def get_fingerprint(source: Input) -> tuple:
        return get_path_fingerprint(output.spark, source.path), source.options

    stages = [
        (
            prepared,
            (get_fingerprint(export), preparation),
            lambda: prepare(export.read(), prepared, preparation),
        ),
        (
            trained,
            training,
            lambda: train(Splits.load(prepared), model_store, report_store, training),
        ),
        (
            scored,
            get_fingerprint(customers),
            lambda: score(
                customers.read(), Scorer.load(model_store, imputer_store), scored
            ),
        ),
    ]
    is_up_to_date, digest = True, ""
    for stage_store, dependencies, run_stage in stages:
        digest = hashlib.sha256(repr((digest, dependencies)).encode()).hexdigest()
        is_up_to_date = is_up_to_date and stage_store.note(FINISHED_MARKER) == digest
        if is_up_to_date:
            log.info("Keeping the finished stage in %s", stage_store.folder)
        else:
            # Invalidate the marker first so partial output from a failed run is not mistaken for the previous result.
            stage_store.mark(FINISHED_MARKER, "")
            run_stage()
            stage_store.mark(FINISHED_MARKER, digest)
    return scored.read("scored_customers").withColumn(
        "holdout_f1", lit(report_store.read("holdout_scores").first().f1)
    )
