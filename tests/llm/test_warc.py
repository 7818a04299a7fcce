"""Tests for WARC round trips, random access and standard Zstandard compatibility. All pages are synthetic."""

from __future__ import annotations

import hashlib
import io
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
import zstandard

from tapledger.llm.queries import PAYLOAD_RECORDS_SQL, archived_pages
from tapledger.llm.seekable import SeekableReader, SeekableWriter
from tapledger.llm.warc import read_archive_index, read_archive, write_archive
from tests.llm.corpus import generate_text, sorted_rows, table

PAGES_SCHEMA = "page_id bigint, url string, html string, digest int"


def test_frames_can_be_read_independently():
    stream = io.BytesIO()
    writer = SeekableWriter(stream, frame_bytes=10)
    assert [writer.add(record) for record in (b"abcdef", b"ghijkl", b"mno")] == [
        (0, 0),
        (0, 6),
        (1, 0),
    ]
    writer.finish()
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        stream.getvalue(), read_across_frames=True
    )
    assert zstd_reader.read() == b"abcdefghijklmno"
    # Deliberately corrupt the first frame.
    reader = SeekableReader(pa.BufferReader(stream.getvalue().replace(b"cde", b"???")))
    assert reader.frame(1) == b"mno"
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(stream.getvalue()[:-1]))


def test_edge_case_rows_round_trip(spark, tmp_path):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    embedded_header = "\r\n\r\nWARC/1.1\r\n\0😀"
    html_by_page = {
        1: at_threshold,
        9: at_threshold,
        None: at_threshold,
        2: below_threshold,
        3: below_threshold,
        4: None,
        5: "",
        6: embedded_header,
    }
    html_by_page[7] = "z" * 3_000_000
    urls = {1: None, 2: "", 3: "http://a.test/b c\r\nX: y"}
    rows = [
        (page_id, urls.get(page_id, f"http://a.test/{page_id}?q=%20"), html, 0)
        for page_id, html in html_by_page.items()
    ]
    path = str(tmp_path / "an archive")
    write_archive(table(spark, rows + rows[:2], PAGES_SCHEMA), path)
    records = read_archive(spark, path).collect()
    records_by_page = {record.page_id: record for record in records}
    assert len(records) == len(rows) + 2
    assert {
        page_id
        for page_id, record in records_by_page.items()
        if record.record_type == "revisit"
    } == {1, None}
    assert (
        records_by_page[1].refers_to
        == records_by_page[None].refers_to
        == records_by_page[9].record_id
    )
    assert [records_by_page[page_id].url for page_id in (1, 2, 3, 4)] == [
        None,
        "",
        "http://a.test/b%20c%0D%0AX:%20y",
        rows[5][1],
    ]
    for page_id, record in records_by_page.items():
        payload = (html_by_page[page_id] or "").encode()
        assert record.payload_digest == hashlib.sha1(payload).hexdigest()
        assert record.payload == (None if record.refers_to else payload)


def test_bundles_roll_over_and_unindexed_bundles_are_ignored(spark, tmp_path):
    pages_df = table(
        spark,
        [
            (page_id, "http://a.test/", generate_text(page_id, 50), 0)
            for page_id in range(600)
        ],
        PAGES_SCHEMA,
    ).coalesce(1)
    write_archive(pages_df, str(tmp_path), frame_bytes=5_000, bundle_bytes=150_000)
    bundles = list(Path(tmp_path, "bundles").iterdir())
    assert len(bundles) > 1
    # Simulate a partial file left by a failed task.
    Path(tmp_path, "bundles", "lost.warc.zst").write_bytes(
        bundles[0].read_bytes()[:500]
    )
    assert read_archive(spark, str(tmp_path)).count() == 600
    filtered_index_df = read_archive_index(spark, str(tmp_path)).filter("page_id = 444")
    (record,) = read_archive(spark, str(tmp_path), filtered_index_df).collect()
    assert record.payload == generate_text(444, 50).encode()


def test_handles_empty_input(spark, tmp_path):
    write_archive(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []


def test_full_crawl_with_duplicates_matches_reference_query(
    spark, medium_data, tmp_path
):
    crawl_df = spark.read.parquet(f"{medium_data}/pages.parquet")
    duplicates_df = crawl_df.filter("page_id % 3 = 0").selectExpr(
        "explode(array(-page_id - 1, page_id + 9000))", "url", "html"
    )
    crawl_df.union(duplicates_df).write.parquet(f"{tmp_path}/pages.parquet")
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
    expected = connection.sql(PAYLOAD_RECORDS_SQL).fetchall()
    assert sorted_rows(archived_pages(spark, str(tmp_path)).collect()) == sorted_rows(
        expected
    )
