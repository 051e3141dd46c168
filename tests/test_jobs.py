import csv
import math
import re

import numpy as np
import pandas as pd
import pytest

from churnworks import cli
from churnworks.operators.imputation import Imputer
from churnworks.plans import end_to_end
from churnworks.queries import scoring_sql, selection, streams_sql
from churnworks.queries.common_sql import (
    CATEGORICAL_FEATURES,
    CUSTOMER_COLUMNS,
    DERIVED_FEATURES,
    NUMERIC_FEATURES,
)
from churnworks.queries.ingestion_sql import NUMBERED_RECORDS, REINGESTED_CUSTOMERS
from churnworks.runtime import small_table
from churnworks.sources import raw_export
from churnworks.sources.splits import Splits
from churnworks.sources.store import Store
from churnworks.streaming import io, posts
from tests.helpers import (
    assert_same_table,
    collect_as_dict,
    rows_of,
    run_sql,
    session_setting,
)

SMALL_FOREST_ARGS = ["--forest", "8", "4", "2", "2"]


def run(command: str, *flags: str, **paths) -> None:
    cli.main([command, *flags, *[f"--{name}={path}" for name, path in paths.items()]])


@pytest.fixture
def export(tmp_path):
    """A made-up export with capitalised names, gaps, an unlabelled record and an overlong line."""
    rng = np.random.default_rng(0)
    with open(tmp_path / "export.csv", "w", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(
            [
                "CustomerID",
                "Frequency",
                "MonetaryTotal",
                "Age (yrs.)",
                "Region",
                "ChurnRisk",
                "Churn",
            ]
        )
        for customer_id in range(100):
            churned = customer_id % 4 == 0
            frequency, age = rng.integers(1, 4) + 9 * (not churned), rng.choice(
                ["NA", 30, 40, 50]
            )
            region = ["UK", "", "Asia"][customer_id % 3]
            writer.writerow(
                [
                    customer_id,
                    frequency,
                    rng.integers(900),
                    age,
                    region,
                    "R1",
                    int(churned),
                ]
            )
        writer.writerows(
            [
                [100, 1, 2, 3, "UK", "R1", "maybe"],
                [101, 1, 2, 3, "UK", "R1", 1, "surplus"],
            ]
        )
    return tmp_path / "export.csv"


def test_removed_columns_are_reported(spark, odd_tables, scratch):
    retained_columns = selection.drop_leaks_prep(spark, odd_tables).columns
    assert rows_of(scratch["leak-report"].read("removed_columns")) == sorted(
        zip({*CUSTOMER_COLUMNS} - {*retained_columns})
    )


def test_run_executes_only_incomplete_or_stale_stages(
    spark, export, store, monkeypatch
):
    schema = "customerid int, frequency int, monetarytotal double"
    customers_df = small_table(spark, [(1, 1, 500.0), (2, 11, None)], schema)
    store.write("customers", customers_df)

    def simulate_crash(*_):
        raise InterruptedError

    def run_pipeline(
        output: str, *failing_stages: str, forest_args: list[str] = SMALL_FOREST_ARGS
    ) -> list[tuple]:
        with monkeypatch.context() as patch:
            for stage in failing_stages:
                patch.setattr(end_to_end, stage, simulate_crash)
            run(
                "run",
                *forest_args,
                export=export,
                customers=store.table_path("customers"),
                output=store.path(output),
            )
        return rows_of(store.child(f"{output}/scored").read("scored_customers"))

    with pytest.raises(InterruptedError):
        run_pipeline("broken", "train")
    resumed_rows = run_pipeline("broken", "prepare")
    assert (
        resumed_rows
        == run_pipeline("unbroken")
        == run_pipeline("broken", "prepare", "train", "score")
    )
    assert [row[1] for row in resumed_rows] == ["Churned", "Retained"]

    store.write("customers", customers_df.where("customerid = 2"))
    assert run_pipeline("broken", "prepare", "train") == resumed_rows[1:]
    with pytest.raises(InterruptedError):
        run_pipeline("broken", "train", forest_args=["--forest", "9", "4", "2", "2"])
    export.write_text(export.read_text() + "102,1,2,3,UK,R1,1\n")
    with pytest.raises(InterruptedError):
        run_pipeline("unbroken", "prepare")


def test_cli_commands_exchange_csv_splits_and_preserve_customer_id(
    spark, export, store
):
    output_store = store.child("prepared")
    models_path = store.path("models")
    csv_store = store.child("handover")
    run(
        "prepare",
        "--csv-splits",
        "--multiline",
        export=export,
        output=output_store.folder,
    )
    counts = rows_of(output_store.child("reports").read("record_counts"))
    assert counts == [("no label", 1), ("overlong line", 1), ("usable", 100)]
    reasons = collect_as_dict(
        output_store.read("quarantine"), "CustomerID", "quarantine_reason"
    )
    assert reasons == {"100": "no label", "101": "overlong line"}
    summary = rows_of(
        output_store.child("reports").read("split_summary"),
        "split",
        "retained",
        "churned",
    )
    assert summary == [("all", 75, 25), ("test", 15, 5), ("train", 60, 20)]
    splits = Splits.load_csv(output_store)
    features = ["Frequency", "MonetaryTotal", "Age (yrs.)", "Region", "basketavg"]
    assert splits.train.columns == ["line_id", "CustomerID", *features, "churn"]
    assert rows_of(splits.train) == rows_of(
        Splits.load(output_store).train.drop("was_missing")
    )
    assert spark.read.csv(output_store.path("components_test"), header=True).columns[
        :2
    ] == ["line_id", "PC1"]

    splits.save_csv(csv_store, with_types=False)
    run(
        "train",
        "--csv-splits",
        *SMALL_FOREST_ARGS,
        data=csv_store.folder,
        models=models_path,
        reports=store.path("reports"),
    )
    expected = rows_of(
        store.child("reports").read("holdout_predictions"),
        "line_id",
        "CustomerID",
        "probability",
    )
    assert [row[:2] for row in expected] == rows_of(
        splits.test, "line_id", "CustomerID"
    )
    for flags, features_path in [
        (["--csv"], csv_store.path("test_features")),
        ([], output_store.table_path("cohort_test")),
    ]:
        flags += ["--keys", "line_id", "customerid"]
        run(
            "score-prepared",
            *flags,
            features=features_path,
            models=models_path,
            output=store.folder,
        )
        assert [row[:3] for row in rows_of(store.read("predictions"))] == expected
    run(
        "score",
        "--csv",
        "--key=line_id",
        customers=csv_store.path("test_features"),
        models=models_path,
        output=store.folder,
    )
    assert rows_of(store.read("scored_customers"), "line_id") == [
        row[:1] for row in expected
    ]


def test_prepare_fails_on_missing_export_or_label_column(spark, store, tmp_path):
    with pytest.raises(SystemExit, match="CSV export not found"):
        run("prepare", export=store.path("nowhere"), output=store.path("out"))
    (tmp_path / "export.csv").write_text("customerid,age\n1,2\n")
    with pytest.raises(ValueError, match="no column 'churn'"):
        run("prepare", export=tmp_path / "export.csv", output=store.path("out"))


def test_rescoring_overwrites_previous_output(small_tables, store):
    for _ in range(2):
        run(
            "score",
            customers=f"{small_tables}/new_customers.parquet",
            models=small_tables,
            output=store.folder,
        )
    assert_same_table(
        store.read("scored_customers").toArrow(),
        run_sql(scoring_sql.CUSTOMER_SCORES, small_tables),
    )


def test_answer_posts_command_writes_form_responses(small_tables, store):
    requests_path = f"{small_tables}/form_requests.parquet"
    with pytest.raises(SystemExit, match="not found"):
        run(
            "answer-posts",
            arrivals=requests_path,
            models=store.folder,
            output=store.folder,
        )
    run(
        "answer-posts", arrivals=requests_path, models=small_tables, output=store.folder
    )
    assert_same_table(
        io.read_batches(store, posts.RESPONSES_TABLE).toArrow(),
        run_sql(streams_sql.FORM_RESPONSES, small_tables),
    )


def test_remaining_cli_commands_write_output_tables(spark, small_tables, store):
    output_path = store.folder
    models_path = small_tables
    customers_path, requests_path = (
        f"{small_tables}/{name}.parquet"
        for name in ("retail_customers", "form_requests")
    )
    csv_path = raw_export.restore_files(
        Store(spark, small_tables).read("retail_csv"), store.path("files")
    )
    Imputer.fit(
        spark.read.parquet(customers_path), NUMERIC_FEATURES, CATEGORICAL_FEATURES
    ).save(store.child("imputers"))

    with session_setting(spark, "spark.sql.shuffle.partitions", "2"):
        run("export", customers=customers_path, output=output_path)
        run("ingest", "--multiline", export=store.path("customers"), output=output_path)
        run("derive-arrivals", arrivals=csv_path, output=output_path)
        run(
            "fill-arrivals",
            arrivals=customers_path,
            models=store.path("imputers"),
            output=output_path,
        )
        run(
            "score-arrivals",
            arrivals=customers_path,
            models=models_path,
            output=output_path,
        )
        run("publish", models=models_path, registry=store.path("registry"))
        run(
            "answer-from-registry",
            arrivals=requests_path,
            registry=store.path("registry"),
            output=output_path,
        )
        run(
            "enrich-posts",
            arrivals=requests_path,
            customers=customers_path,
            models=models_path,
            output=output_path,
        )
        run(
            "track-risk", arrivals=requests_path, models=models_path, output=output_path
        )
        run(
            "count-risk", arrivals=requests_path, models=models_path, output=output_path
        )

    ingested = raw_export.filter_accepted(store.read("customers")).toArrow()
    assert_same_table(ingested, run_sql(REINGESTED_CUSTOMERS, small_tables))
    assert raw_export.filter_accepted(store.read("derived_features")).count() == len(
        run_sql(NUMBERED_RECORDS, small_tables)
    )
    customer_tables = ("customers", "filled_customers", "scores")
    assert {store.read(name).count() for name in customer_tables} == {
        spark.read.parquet(customers_path).count()
    }
    form_job_tables = (
        "versioned_answers",
        "enriched_scores",
        "current_risk",
        "daily_risk",
    )
    assert not any(store.read(name).isEmpty() for name in form_job_tables)
