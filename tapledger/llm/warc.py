"""Read and write WARC 1.1 archives as seekable Zstandard bundles, indexed from record id to frame and offset.

An archive is a directory containing ``bundles`` and a Parquet ``index``. Each task attempt writes uniquely named
bundles, and only those listed in the committed index belong to the archive, so files orphaned by a lost executor
are ignored. Tasks access bundles through Arrow filesystems: a shared mount, HDFS, or an object store.
"""

from __future__ import annotations

import base64
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tapledger.llm.seekable import SeekableReader, SeekableWriter
from tapledger.plans.hot_keys import repartition_for_fanout
from tapledger.plans.joins import LookupTable
from tapledger.sources import filesystem

RESPONSE, REVISIT = "response", "revisit"

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"
_ROW_BATCH_SIZE = 256


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 1_000,
    frame_bytes: int = 2**18,
    bundle_bytes: int = 2**28,
    captured_at: datetime | None = None,
) -> None:
    """Write a new archive at ``path`` with one record per row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a response and the others as
    revisits of it. Duplicate rows produce duplicate records, and null ids sort lowest. Characters invalid in a URI
    are percent-encoded, and a null URL reads back as null. Extra columns are ignored, and empty input produces an
    empty archive. Only digests are shuffled as long as the duplicate lookup table is small enough to broadcast.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    rows = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    capture_key = struct("page_id", "url")
    by_digest = rows.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.max(capture_key).alias("original"), count("*").alias("copies")
    ).where("copies > 1")
    records = (
        LookupTable(duplicates, "digest")
        .join(rows, "left")
        .select(
            *rows.columns,
            _record_id(capture_key).alias("record_id"),
            when(col("original") != capture_key, _record_id(col("original"))).alias(
                "refers_to"
            ),
        )
    )
    bundles_uri = filesystem.qualify_path(pages.sparkSession, f"{path}/bundles")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, bundles_dir = _resolve_filesystem(bundles_uri)
        row_iter = _iter_rows(batches)
        for first_row in row_iter:
            bundle_name = f"{uuid.uuid4().hex}.warc.zst"
            entries = []
            arrow_fs.create_dir(bundles_dir)
            with arrow_fs.open_output_stream(
                f"{bundles_dir}/{bundle_name}", compression=None
            ) as stream:
                writer = SeekableWriter(stream, frame_bytes)
                for row in chain([first_row], row_iter):
                    record = _serialize_record(row, warc_date)
                    entries.append(
                        (
                            row["record_id"],
                            row["page_id"],
                            bundle_name,
                            *writer.add(record),
                            len(record),
                        )
                    )
                    if len(entries) == _ROW_BATCH_SIZE:
                        yield _to_record_batch(entries, _INDEX_SCHEMA)
                        entries = []
                    if stream.tell() >= bundle_bytes:
                        break
                writer.finish()
            yield _to_record_batch(entries, _INDEX_SCHEMA)

    records.mapInArrow(write_bundles, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{path}/index"
    )


def read_archive_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of each record's ``bundle``, ``frame``, and ``offset`` and ``length`` within that frame."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def read_archive(
    spark: SparkSession, path: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read all records of an archive, or just the given index ``entries``, loading only the required frames.

    A revisit record has a null ``payload``, and ``refers_to`` holds the id of the original response.
    """
    entries = read_archive_index(spark, path) if entries is None else entries
    record_spans = collect_list(struct("offset", "length")).alias("places")
    frames = (
        repartition_for_fanout(entries, "bundle", "frame")
        .groupBy("bundle", "frame")
        .agg(record_spans)
    )
    bundles_uri = filesystem.qualify_path(spark, f"{path}/bundles")

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, bundles_dir = _resolve_filesystem(bundles_uri)
        for bundle_name, frame_rows in groupby(
            _iter_rows(batches), lambda row: row["bundle"]
        ):
            with arrow_fs.open_input_file(f"{bundles_dir}/{bundle_name}") as file:
                reader = SeekableReader(file)
                for row in frame_rows:
                    content = reader.frame(row["frame"])
                    records = (
                        content[span["offset"] : span["offset"] + span["length"]]
                        for span in row["places"]
                    )
                    yield _to_record_batch(
                        [_parse_record(record) for record in records], _RECORD_SCHEMA
                    )

    return frames.sortWithinPartitions("bundle", "frame").mapInArrow(
        read_frames, from_arrow_schema(_RECORD_SCHEMA)
    )


def _record_id(capture_key: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries and revisit references derive the same id."""
    md5_hex = md5(concat(to_json(capture_key), col("digest")))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_record(row: dict, warc_date: str) -> bytes:
    is_revisit = row["refers_to"] is not None
    block = _HTTP_HEADER_TEMPLATE % len(row["payload"]) + (
        b"" if is_revisit else row["payload"]
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": (
            _PLACEHOLDER_URL
            if row["url"] is None
            else quote(row["url"], safe=string.punctuation)
        ),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": row["refers_to"],
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_record(record: bytes) -> tuple:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if not version.startswith("WARC/") or int(fields["Content-Length"]) + len(
        _BLANK_LINE
    ) != len(body):
        raise ValueError("the index does not point at a whole WARC record")
    return (
        fields["WARC-Record-ID"],
        int(fields["Page-ID"]) if "Page-ID" in fields else None,
        (
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        fields["WARC-Type"],
        fields.get("WARC-Refers-To"),
        base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        (
            body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]
            if fields["WARC-Type"] == RESPONSE
            else None
        ),
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://"), safe=":/@"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(list(schema))))
