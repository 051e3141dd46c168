import base64
import hashlib
import io
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from churnworks.llm import queries, warc, warc_records
from churnworks.operators import joins
from churnworks.runtime import small_table
from churnworks.sources.store import Store
from tests.helpers import collect_as_dict, rows_of, run_sql
from tests.llm.corpus import make_prose, with_invalid_utf8, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)

# Synthetic pages. The fourth mimics a record boundary, and its URL attempts header injection.
PAGES = [
    (1, "http://a.example/1", "<p>même</p>"),
    (2, "http://a.example/2", "<p>même</p>"),
    (2, "http://a.example/2", "<p>même</p>"),
    (
        3,
        "http://a.example/ é\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (4, None, None),
    (5, "", ""),
    (6, "http://a.example/6", make_prose(200_000, 0)),
    (None, "http://a.example/7", "<p>même</p>"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_store = Store(spark, str(tmp_path_factory.mktemp("archive") / "with space"))
    pages_df = with_conflicting_columns(
        small_table(spark, PAGES, SCHEMA), "payload", "original"
    )
    warc.write_archives(pages_df.repartition(2), archive_store, CAPTURED_AT)
    return archive_store


def test_round_trip_preserves_edge_case_payloads(archive):
    records = warc.resolve_revisits(warc.read_archives(archive)).collect()
    assert sorted(
        ((row.page_id, bytes(row.payload), row.payload_bytes) for row in records),
        key=str,
    ) == sorted(
        (
            (page_id, (html or "").encode(), len((html or "").encode()))
            for page_id, _, html in PAGES
        ),
        key=str,
    )
    assert {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    } == {1: 2, 4: 5, None: 2}
    urls = {row.page_id: row.url for row in records}
    assert (urls[3], urls[4]) == (
        "http://a.example/%20%C3%A9%0D%0AWARC-Type:%20revisit",
        "about:blank",
    )
    assert {row.captured_at for row in records} == {"2025-01-02T03:04:05Z"}


def test_fetches_individual_records_via_index(archive):
    fetched_df = warc.fetch_records(
        archive, archive.read(warc.INDEX_FOLDER).where("page_id IN (1, 3)")
    )
    assert collect_as_dict(fetched_df, "page_id", "payload") == {
        1: None,
        3: PAGES[3][2].encode(),
    }


def test_file_has_dictionary_frame_then_one_frame_per_record(
    spark, medium_tables, store
):
    index = warc.write_archives(
        Store(spark, medium_tables).read("pages"), store, dictionary_rows=100
    ).collect()
    data = Path(store.path(index[0].file)).read_bytes()
    assert data[:4] == b"\x5d\x2a\x4d\x18"
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(data[8 : 8 + int.from_bytes(data[4:8], "little")])
    )
    frames = [
        data[row.offset : row.offset + row.length]
        for row in index
        if row.file == index[0].file
    ]
    records = [
        zstandard.ZstdDecompressor(dictionary).decompress(frame, allow_extra_data=False)
        for frame in frames
    ]
    assert all(
        record.startswith(b"WARC/1.1\r\nWARC-Type: re") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    assert (
        {zstandard.get_frame_parameters(frame).dict_id for frame in frames}
        == {dictionary.dict_id()}
        != {0}
    )
    assert sum(map(len, frames)) < 0.8 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_deduplicates_skewed_payloads_except_below_min_revisit_bytes(
    spark, store, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    rows = [
        (
            page_id,
            f"http://a.example/{page_id}",
            ["common", "tiny", f"page {page_id % 60}"][page_id % 3],
        )
        for page_id in range(120)
    ]
    warc.write_archives(small_table(spark, rows, SCHEMA), store, min_revisit_bytes=6)
    max_id_by_html = {html: page_id for page_id, _, html in rows}
    expected = {
        page_id: (
            max_id_by_html[html]
            if len(html) >= 6 and max_id_by_html[html] != page_id
            else None
        )
        for page_id, _, html in rows
    }
    assert (
        collect_as_dict(warc.read_archives(store), "page_id", "refers_to") == expected
    )


def test_writes_empty_and_single_row_tables_and_rejects_non_empty_directory(
    spark, store
):
    for count in (0, 1):
        archive_store = store.child(str(count))
        pages_df = small_table(spark, [(None, None, None)] * count, SCHEMA)
        assert (
            warc.write_archives(pages_df, archive_store).count()
            == warc.read_archives(archive_store).count()
            == count
        )
    with pytest.raises(FileExistsError, match="not empty"):
        warc.write_archives(pages_df, store)


def test_detects_truncated_archive_and_digest_mismatch(archive, store):
    # The archive and the record are deliberately corrupted.
    largest_file_bytes = max(
        (path.read_bytes() for path in Path(archive.folder).glob(f"*{warc.SUFFIX}")),
        key=len,
    )
    Path(store.path(f"cut{warc.SUFFIX}")).write_bytes(largest_file_bytes[:-2])
    with pytest.raises(Exception, match="cut off"):
        warc.read_archives(store).collect()
    record = warc_records.build_page_record(
        "2025-01-02T03:04:05Z", 1, "http://a.example/", b"payload"
    )
    with pytest.raises(ValueError, match="does not match its digest"):
        list(
            warc_records.parse_records(
                io.BytesIO(record.replace(b"payload", b"changed"))
            )
        )


def test_detects_missing_archive_file(archive, store):
    shutil.copytree(
        archive.folder,
        store.path("partial"),
        ignore=shutil.ignore_patterns(f"*1{warc.SUFFIX}"),
    )
    with pytest.raises(FileNotFoundError, match="lost its file pages-000001"):
        warc.read_archives(store.child("partial"))


def test_failed_atomic_write_cleans_up_and_preserves_existing_file(tmp_path):
    with warc._atomic_write(tmp_path.as_uri(), "pages") as file:
        file.write(b"complete")
    with pytest.raises(ConnectionError), warc._atomic_write(
        tmp_path.as_uri(), "pages"
    ) as file:
        file.write(b"half")
        raise ConnectionError
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "pages": b"complete"
    }


def test_converts_hadoop_uris_to_arrow_uris():
    # Synthetic URIs.
    assert warc.to_arrow_uri("s3a://example/s3a:pages") == "s3://example/s3a:pages"
    assert warc.to_arrow_uri("hdfs://example:8020/pages") == "hdfs://example:8020/pages"


def test_archive_round_trip_returns_expected_records(spark, small_tables):
    pages = zip(
        *run_sql("SELECT page_id, encode(html) FROM pages ORDER BY 1", small_tables)
        .to_pydict()
        .values()
    )
    page_metadata = [
        (page_id, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        for page_id, html in pages
    ]
    max_id_by_digest = {digest: page_id for page_id, _, digest in page_metadata}
    expected = [
        (
            page_id,
            size,
            digest,
            *(
                ("response", None)
                if max_id_by_digest[digest] == page_id
                else ("revisit", max_id_by_digest[digest])
            ),
        )
        for page_id, size, digest in page_metadata
    ]
    assert rows_of(queries.archive_round_trip(spark, small_tables)) == expected


def test_invalid_utf8_is_preserved_in_payload_and_replaced_in_url(spark, store):
    pages_df = small_table(spark, [(1, "http://a.example/", "<p>")], SCHEMA)
    warc.write_archives(with_invalid_utf8(pages_df, "url", "html"), store)
    record = warc.read_archives(store).first()
    assert (record.url, record.payload) == (
        "http://a.example/%20%EF%BF%BD%20%EF%BF%BD",
        b"<p> \xff \xe2\x82",
    )
