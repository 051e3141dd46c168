"""Test streaming jobs, including restarts between input batches and batch replay after a simulated crash."""

import shutil
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from churnworks.operators import forest, forms, joins, layout
from churnworks.operators.classifier import ChurnClassifier
from churnworks.operators.forest import Forest
from churnworks.operators.imputation import Imputer
from churnworks.operators.registry import ModelRegistry
from churnworks.queries import streams, streams_sql
from churnworks.runtime import small_table
from churnworks.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from churnworks.sources import raw_export
from churnworks.sources.store import Store
from churnworks.streaming import io, keyed_table, posts, records
from tests.helpers import (
    assert_same_table,
    collect_as_dict,
    compute_f1,
    rows_of,
    run_sql,
    session_setting,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield


@pytest.fixture(scope="module")
def tables(spark, odd_tables):
    return Store(spark, odd_tables)


@pytest.fixture(scope="module")
def classifier(tables):
    return ChurnClassifier.load(tables)


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    return folder


def delete_last_checkpoint_commit(output: Store) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    [commits_dir] = Path(output.folder).glob("*.checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_two_batches_with_replay(
    table: pa.Table, input_dir: Path, output: Store, start_query
) -> None:
    """Run the job once for each of two overlapping input batches, then again to replay the second."""
    for index, batch in enumerate([table[: len(table) // 2], table[len(table) // 3 :]]):
        pq.write_table(batch, input_dir / f"{index}.parquet")
        start_query().awaitTermination()
    delete_last_checkpoint_commit(output)
    start_query().awaitTermination()


FORM_JOBS = pytest.mark.parametrize(
    "job, read, statement",
    [
        (
            posts.answer_posts,
            lambda output: io.read_batches(output, posts.RESPONSES_TABLE),
            streams_sql.FORM_RESPONSES,
        ),
        (
            posts.track_current_risk,
            lambda output: posts.current_risk_table(output).read(),
            streams_sql.CURRENT_RISKS,
        ),
        (
            posts.count_daily_risk,
            lambda output: posts.daily_risk_table(output).read(),
            streams_sql.DAILY_RISK_COUNTS,
        ),
    ],
    ids=["answers", "current risk", "daily counts"],
)


@FORM_JOBS
def test_form_jobs_resume_without_data_loss_or_duplicates(
    spark, tables, classifier, inbox, store, job, read, statement
):
    requests = pq.read_table(tables.table_path("form_requests"))
    run_two_batches_with_replay(
        requests,
        inbox,
        store,
        lambda: job(posts.stream_form_requests(spark, str(inbox)), classifier, store),
    )
    assert all(spark.conf.get(name, None) is None for name in io.STATE_SETTINGS)

    [checkpoint] = Path(store.folder).glob("*.checkpoint")
    shutil.rmtree(checkpoint)
    with pytest.raises(FileExistsError, match="another checkpoint"):
        job(posts.stream_form_requests(spark, str(inbox)), classifier, store)
    assert_same_table(read(store).toArrow(), run_sql(statement, tables.folder))


@pytest.fixture
def oversized_classifier(tables, monkeypatch):
    """Load the saved model with lowered limits so neither its vocabulary nor its forest fits in a single broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(layout, "INLINE_CATEGORIES", 2)
    monkeypatch.setattr(forest, "BROADCAST_NODES", 8_000)
    return ChurnClassifier.load(tables)


@FORM_JOBS
def test_form_jobs_support_models_exceeding_broadcast_limits(
    spark, tables, oversized_classifier, store, job, read, statement
):
    job(
        posts.stream_form_requests(spark, tables.table_path("form_requests")),
        oversized_classifier,
        store,
    ).awaitTermination()
    assert_same_table(read(store).toArrow(), run_sql(statement, tables.folder))


def test_stream_static_join_supports_large_vocabulary(
    spark, tables, oversized_classifier, store, monkeypatch
):
    requests_df = forms.deduplicate_requests(
        posts.stream_form_requests(spark, tables.table_path("form_requests"))
    )
    with pytest.raises(ValueError, match="each micro-batch"):
        forms.score_requests(requests_df, oversized_classifier)
    monkeypatch.setattr(forest, "BROADCAST_NODES", 10**6)
    responses_df = forms.build_responses(
        forms.score_requests(requests_df, ChurnClassifier.load(tables))
    )
    io.append(responses_df, store, "answers", None).awaitTermination()
    assert_same_table(
        store.read("answers").toArrow(),
        run_sql(streams_sql.FORM_RESPONSES, tables.folder),
    )


def test_enrichment_resumes_and_works_without_a_broadcast(
    spark, tables, classifier, inbox, store, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 40)

    def start_query():
        requests_df = posts.stream_form_requests(spark, str(inbox))
        return posts.score_enriched_requests(
            requests_df, tables.read("retail_customers"), classifier, store
        )

    run_two_batches_with_replay(
        pq.read_table(tables.table_path("form_requests")), inbox, store, start_query
    )
    scores_df = io.read_batches(store, posts.ENRICHED_SCORES_TABLE)
    assert_same_table(
        scores_df.toArrow(), run_sql(streams_sql.ENRICHED_SCORES, tables.folder)
    )


def test_imputation_resumes_from_checkpoint(spark, tables, inbox, store):
    columns = ["customerid", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    imputer = Imputer.fit(
        tables.read("retail_customers"), NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    schema = tables.read("new_customers").select(columns).schema

    def start_query():
        return records.impute_records(
            io.stream_parquet(spark, str(inbox), schema), imputer, store
        )

    run_two_batches_with_replay(
        pq.read_table(tables.table_path("new_customers"), columns=columns),
        inbox,
        store,
        start_query,
    )
    imputed_df = io.read_batches(store, records.IMPUTED_CUSTOMERS_TABLE)
    assert_same_table(
        imputed_df.toArrow(), run_sql(streams_sql.IMPUTED_NEW_CUSTOMERS, tables.folder)
    )


def test_each_export_file_is_processed_exactly_once(inbox, store):
    schema = StructType.fromDDL(
        "customerid bigint, frequency bigint, monetarytotal double"
    )
    # The second file deliberately includes a line with an extra field.
    for index, lines in enumerate(["1,2,10\n1,2,10\n", "2,4,10\n3,1,1,surplus\n"]):
        (inbox / f"{index}.csv").write_text(
            "customerid,frequency,monetarytotal\n" + lines
        )
        records.derive_from_exports(str(inbox), schema, store).awaitTermination()
    delete_last_checkpoint_commit(store)
    records.derive_from_exports(str(inbox), schema, store).awaitTermination()

    assert rows_of(records.read_derived(store, schema)) == [
        (1, 5.0),
        (1, 5.0),
        (2, 2.5),
    ]
    quarantined_df = store.read(records.DERIVED_FEATURES_TABLE).where(
        "boolean(quarantined)"
    )
    assert rows_of(quarantined_df, raw_export.OVERLONG) == [("3,1,1,surplus",)]


def test_keyed_table_upserts_stay_consistent_across_compaction_and_replay(
    spark, store, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BATCHES_PER_FOLD", 2)
    table = keyed_table.KeyedTable(
        store,
        "table",
        partial(keyed_table.newest_per_key, key=["id"], version=["version"]),
    )
    create_updates_df = partial(
        small_table, spark, schema="id int, version int, value string"
    )
    for batch_id, rows in enumerate(
        [[(1, 5, "a"), (9, 1, "old")], [(1, 3, "late")], [(2, 1, "b")]]
    ):
        for _ in range(2):
            table.upsert(create_updates_df(rows), batch_id)

    snapshot_df = table.read()
    expected_snapshot = [(1, 5, "a"), (2, 1, "b"), (9, 1, "old")]
    create_updates_df([(2, 9, "half written")]).write.parquet(
        f"{store.table_path('table')}/batches=0-3"
    )
    assert rows_of(table.read()) == expected_snapshot
    table.upsert(create_updates_df([(2, 2, "c")]), 3)
    assert rows_of(snapshot_df) == expected_snapshot

    with pytest.raises(FileExistsError, match="back at 1"):
        table.upsert(create_updates_df([]), 1)
    assert rows_of(table.read()) == [(1, 5, "a"), (2, 2, "c"), (9, 1, "old")]
    assert sorted(store.child("table.parquet").children()) == [
        "batches=0-1",
        "batches=0-3",
        "batches=2-2",
    ]


def test_requests_are_scored_with_latest_complete_model(
    spark, tables, classifier, inbox, store
):
    registry = ModelRegistry(store.child("models"))
    requests = pq.read_table(tables.table_path("form_requests"))
    valid_request = {
        "submitted_at": datetime(2025, 1, 1),
        "frequency": "1",
        "monetarytotal": "2",
    }

    def submit_and_score(*request_ids: int) -> None:
        rows = [
            valid_request | {"request_id": request_id} for request_id in request_ids
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, requests.schema),
            inbox / f"{max(request_ids)}.parquet",
        )
        posts.score_with_latest_model(
            posts.stream_form_requests(spark, str(inbox)), registry, store
        ).awaitTermination()

    def build_constant_model(probability: float) -> ChurnClassifier:
        leaf_df = small_table(
            spark,
            [(0, 0, "", 0.0, -1, -1, probability, None, None)],
            classifier.forest.nodes.schema,
        )
        return ChurnClassifier(classifier.encoder, Forest(leaf_df))

    with pytest.raises(FileNotFoundError, match="not found"):
        registry.in_service()
    registry.publish(build_constant_model(0.1))
    build_constant_model(0.5).save(registry.store.child("2"))
    submit_and_score(1)
    assert registry.publish(build_constant_model(0.9)) == 3
    submit_and_score(1, 2)
    responses_df = io.read_batches(store, posts.VERSIONED_RESPONSES_TABLE)
    assert rows_of(responses_df, "request_id", "model_version", "probability") == [
        (1, 1, 10.0),
        (2, 3, 90.0),
    ]


def test_running_stream_switches_models(spark, small_tables):
    responses_df = streams.stream_model_switch(spark, small_tables)
    expected = run_sql(streams_sql.FORM_RESPONSES, small_tables).to_pydict()
    saved_model_scores = dict(zip(expected["request_id"], expected["probability"]))
    old_scores, new_scores = (
        collect_as_dict(
            responses_df.where(f"model_version = {n}"), "request_id", "probability"
        )
        for n in (0, 1)
    )
    assert (
        responses_df.count() == len(saved_model_scores) == len(old_scores | new_scores)
    )
    assert old_scores and old_scores.items() <= saved_model_scores.items()
    assert new_scores and not new_scores.items() <= saved_model_scores.items()


def get_complete_releases(folder: str) -> dict[int, datetime]:
    releases, encoders, forests = (
        run_sql(f"FROM {name}", folder).to_pylist()
        for name in ("model_releases", "release_encoders", "release_forests")
    )
    complete_releases = {}
    for version, published_at, n_features, n_trees in (
        release.values() for release in releases
    ):
        nodes = {
            (row["tree_no"], row["node_no"]): row
            for row in forests
            if row["model_version"] == version
        }
        required_nodes = {
            (tree, child)
            for (tree, _), row in nodes.items()
            for child in (0, row["left_no"], row["right_no"])
        }
        actual_counts = sum(row["model_version"] == version for row in encoders), len(
            {tree for tree, _ in nodes}
        )
        if (
            published_at
            and actual_counts == (n_features, n_trees)
            and all(node in nodes or node[1] == -1 for node in required_nodes)
        ):
            complete_releases[version] = published_at
    return complete_releases


def test_requests_are_scored_with_latest_complete_release_as_of_submission(
    spark, small_tables
):
    responses_df = streams.stream_release_answers(spark, small_tables)
    releases = get_complete_releases(small_tables)
    submissions = zip(
        *run_sql("SELECT request_id, submitted_at FROM form_requests", small_tables)
        .to_pydict()
        .values()
    )
    expected = {
        request_id: max(
            [
                0,
                *(
                    version
                    for version, published_at in releases.items()
                    if published_at <= submitted_at
                ),
            ]
        )
        for request_id, submitted_at in submissions
    }
    assert collect_as_dict(
        responses_df, "request_id", "model_version"
    ) == expected and responses_df.count() == len(expected)

    latest_version = max(expected.values())
    model_ctes = [
        f"saved_{artifact} AS (FROM release_{artifact}s WHERE model_version = {latest_version})"
        for artifact in ("encoder", "forest")
    ]
    sql_responses = run_sql(
        f"WITH {', '.join(model_ctes)} FROM ({streams_sql.FORM_RESPONSES})",
        small_tables,
    ).to_pydict()
    latest_scores = collect_as_dict(
        responses_df.where(f"model_version = {latest_version}"),
        "request_id",
        "probability",
    )
    assert (
        latest_version
        and latest_scores.items()
        <= dict(zip(sql_responses["request_id"], sql_responses["probability"])).items()
    )


def test_deployed_forest_streaming_scores_match_batch_scores(spark, medium_tables):
    scored = streams.stream_score_trained_model(spark, medium_tables).toPandas()
    assert len(scored) == len(run_sql("FROM cohort_test", medium_tables))
    assert (scored.probability - scored.batch_probability).abs().max() <= 1e-12
    assert compute_f1(scored.churn, scored.label == "Churned") >= 0.75
