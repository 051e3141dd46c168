import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from churnworks.runtime import small_table
from churnworks.sources import raw_export
from churnworks.sources.csv_tables import read_csv, write_csv
from churnworks.sources.splits import Splits
from churnworks.sources.store import Store
from churnworks.streaming import io
from tests.helpers import collect_as_dict, rows_of, session_setting

SCHEMA = "id bigint, spend double, note string"

# Synthetic CSV export with deliberately malformed records.
CSV_LINES = [
    "id,spend,note",
    '1,2.5,"a, ""b"""',
    "",
    "2,NA",
    "3,1,x,surplus",
    "4,1,x,",
    '5.0,word," NA"',
    '6,"n/a",c\\',
]
EXPECTED_RECORDS = [
    (1, 2.5, 'a, "b"'),
    (2, None, None),
    (5, None, " NA"),
    (6, None, "c\\"),
]


def create_archive_df(spark, lines):
    rows = [
        (100 + line_no, "a.csv", line_no, line) for line_no, line in enumerate(lines)
    ]
    return small_table(
        spark, rows, "line_id bigint, file_name string, line_no int, line string"
    )


def test_ingest_casts_records_to_schema_and_quarantines_overlong_lines(store, tmp_path):
    (tmp_path / "export.csv").write_text("\r\n".join(CSV_LINES))
    assert (
        rows_of(
            raw_export.ingest(
                store.path("export.csv"), StructType.fromDDL(SCHEMA), store
            )
        )
        == EXPECTED_RECORDS
    )
    quarantined_df = store.read("customers").where("boolean(quarantined)")
    assert rows_of(quarantined_df, raw_export.OVERLONG) == [
        ("3,1,x,surplus",),
        ("4,1,x,",),
    ]


def test_archive_and_restored_part_files_yield_same_records(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_export, "LINES_PER_PART", 3)
    archive_df = create_archive_df(spark, CSV_LINES)
    schema = StructType.fromDDL(SCHEMA)
    parsed_df = raw_export.cast_to_schema(
        raw_export.read_archive(archive_df), schema
    ).where(f"{raw_export.OVERLONG} IS NULL")
    assert rows_of(parsed_df, *schema.names) == EXPECTED_RECORDS
    assert (
        rows_of(
            raw_export.ingest(
                raw_export.restore_files(archive_df, store.path("files")), schema, store
            )
        )
        == EXPECTED_RECORDS
    )
    assert len(list((tmp_path / "files").rglob("*.txt"))) == 3


def test_files_streams_and_archives_yield_same_records(spark, store):
    # Edge cases: whitespace-only lines, a quote inside a field, and a record identical to the header.
    lines = [*CSV_LINES, "   ", "\t", '7,1,5" nail', CSV_LINES[0], "8,1,a\rb"]
    columns = ["id", "spend", "note"]
    archive_df = create_archive_df(spark, lines)
    csv_path = raw_export.restore_files(archive_df, store.path("files"))
    io.append(
        raw_export.stream_files(spark, csv_path, columns), store, "streamed", None
    ).awaitTermination()
    parsed_df = raw_export.read_archive(archive_df).drop("line_id")
    dfs = [parsed_df, raw_export.read_files(spark, csv_path), store.read("streamed")]
    archive_rows, file_rows, stream_rows = map(rows_of, dfs)
    assert archive_rows == file_rows == stream_rows and len(file_rows) == len(lines) - 2
    assert {
        ("   ", None, None, None),
        ("7", "1", '5" nail', None),
        ("8", "1", "a\rb", None),
    } <= set(file_rows)


@pytest.mark.parametrize("split_bytes", ["128m", "40b"])
def test_multiline_records_are_parsed_across_file_splits(spark, tmp_path, split_bytes):
    notes = [
        "plain",
        "two\nlines",
        "\n\nid,spend,note\n1,2,x\n",
        'a "b"\r\n"c',
        "\n".join("long" * 30),
        "\r",
    ] * 2
    quoted_records = [
        '{},1,"{}"'.format(key, note.replace('"', '""'))
        for key, note in enumerate(notes, 1)
    ]
    overlong_record = '13,1,"a\nb",surplus'
    (tmp_path / "export.csv").write_bytes(
        "\r\n".join([CSV_LINES[0], *quoted_records, "", overlong_record]).encode()
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        *records, last_record = rows_of(
            raw_export.read_files(spark, str(tmp_path), numbered=True, multiline=True)
        )
    assert records == [
        (key, str(key), "1", note, None) for key, note in enumerate(notes, 1)
    ]
    assert last_record[-1] == overlong_record


@pytest.mark.parametrize(
    "multiline, complaint", [(False, "not closed in this line"), (True, "never closed")]
)
def test_read_fails_on_unterminated_quote(spark, tmp_path, multiline, complaint):
    (tmp_path / "export.csv").write_text('id,spend,note\n1,2,"open ""still\n3,4,x\n')
    with pytest.raises(Exception, match=complaint):
        raw_export.read_files(spark, str(tmp_path), multiline=multiline).count()


def test_read_fails_on_missing_path_or_header_mismatch(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError, match="CSV export"):
        raw_export.read_files(spark, store.path("nowhere"))
    (tmp_path / "export.csv").write_text("spend,id,note\n1,2,x\n")
    with pytest.raises(Exception, match="header does not conform"):
        raw_export.read_files(
            spark, store.path("export.csv"), ["id", "spend", "note"]
        ).collect()


def test_types_are_inferred_from_all_values(spark):
    lines = [
        "whole,real,huge,word,empty,a.date",
        " 1 ,1,1,1,,2011-04-03",
        f"-2,41.0,{2**63},x,NA",
        "x,x,x,x,x,x,x",
    ]
    types_df = raw_export.infer_column_types(
        raw_export.read_archive(create_archive_df(spark, lines))
    )
    assert collect_as_dict(types_df, "column_name", "inferred_type") == {
        "whole": "bigint",
        "real": "double",
        "huge": "double",
        "word": "string",
        "empty": "double",
        "a.date": "string",
    }


def test_type_inference_preserves_columns_of_header_only_export(spark):
    types_df = raw_export.infer_column_types(
        raw_export.read_archive(create_archive_df(spark, ["a,b"]))
    )
    assert rows_of(types_df) == [("a", 1, "double", 0, 0), ("b", 2, "double", 0, 0)]


@pytest.mark.parametrize("split_bytes", ["128m", "100b"])
def test_record_numbers_are_independent_of_file_splits(spark, tmp_path, split_bytes):
    for name, numbers in {"b.csv": range(61, 101), "a.csv": range(1, 61)}.items():
        (tmp_path / name).write_text(
            "n,text\n" + "".join(f"{n},row\n" for n in numbers)
        )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        values_by_line_id = collect_as_dict(
            raw_export.read_files(spark, str(tmp_path), numbered=True), "line_id", "n"
        )
    assert values_by_line_id == {n: str(n) for n in range(1, 101)}


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.floats(allow_nan=False, allow_infinity=False),
            st.text() | st.text('",\\\r\n\t #a'),
        ),
        min_size=30,
        max_size=60,
    )
)
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, values):
    store = Store(spark, str(tmp_path_factory.getbasetemp() / "round-trip"))
    df = small_table(spark, [(key, *pair) for key, pair in enumerate(values)], SCHEMA)
    write_csv(df, store, "table")
    expected = [
        (key, number, text or None) for key, (number, text) in enumerate(values)
    ]
    assert rows_of(read_csv(store, "table", df.schema)) == expected


def test_writes_do_not_overwrite_unmanaged_files(spark, store, tmp_path):
    (tmp_path / "customers").mkdir()
    unmanaged_files = [
        tmp_path / "customers" / "notes.txt",
        tmp_path / "scores.parquet",
    ]
    for path in unmanaged_files:
        path.write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), store, "customers")
    with pytest.raises(FileExistsError, match="scores.parquet"):
        store.write("scores", spark.range(1))
    assert [path.read_text() for path in unmanaged_files] == ["keep me"] * 2


def test_saving_csv_splits_is_idempotent_and_preserves_labels(spark, store):
    schema = "id bigint, code string, churn int"
    train_df = small_table(
        spark, [(n, f"0{n}", n % 2) for n in range(20)], schema
    ).repartition(3)
    splits = Splits.of(
        train_df,
        small_table(spark, [(1, "007", 1)], schema).select("churn", "code", "id"),
    )
    splits.save_csv(store)
    splits.save_csv(store)
    assert [rows_of(split_df) for split_df in Splits.load_csv(store)] == [
        rows_of(train_df),
        [(1, "007", 1)],
    ]
    assert rows_of(store.read("split_sizes")) == [("test", 1, 1), ("train", 20, 1)]


def test_external_csv_splits_use_types_inferred_from_training_split(store, tmp_path):
    files = {
        "train_features": 'id,CustomerID,age,code\n1,7.0,30,"a\nb"\n2,,NA,007\n',
        "train_labels": "id,Churn\n2,1.0\n1,0\n",
        "test_features": "id,CustomerID,age,code\n3,9,30.5,007\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    with pytest.raises(FileNotFoundError, match="test_labels"):
        Splits.load_csv(store)
    (tmp_path / "test_labels.csv").write_text("id,churn\n3,1\n")
    train, test = map(rows_of, Splits.load_csv(store))
    assert (train, test) == (
        [(1, "7.0", 30, "a\nb", 0), (2, None, None, "007", 1)],
        [(3, "9", 30.5, "007", 1)],
    )


def test_split_load_error_names_missing_table(spark, store):
    df = small_table(spark, [(1, 2.0, 0)], "id bigint, x double, churn int")
    store.write("cohort_train", df)
    with pytest.raises(FileNotFoundError, match="cohort_test"):
        Splits.load(store)
    store.write("split_types", df.limit(0))
    write_csv(df.drop("churn"), store, "train_features")
    with pytest.raises(FileNotFoundError, match="train_labels"):
        Splits.load_csv(store)


def test_csv_without_multiline_records_is_read_without_shuffle(spark, tmp_path):
    (tmp_path / "table.csv").write_text('id,note\r\n1,"a, ""b"""\r\n\r\n2,NA\r\n')
    df = raw_export.read_csv_strict(spark, str(tmp_path / "table.csv"))
    assert sorted(map(tuple, df.collect())) == [("1", 'a, "b"'), ("2", None)]
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
