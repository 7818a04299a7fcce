"""Read the two CSV feeds, resolving columns by header name, and validate each record.

Every field is read as a string and then validated against its column's declared type, so types are never inferred
from the data and a malformed value rejects one record rather than failing the job.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_csv,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    struct,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tapledger.plans.joins import LookupTable
from tapledger.schemas import (
    SESSION_ATTRIBUTION_SCHEMA,
    EVENTS_SCHEMA,
    PURCHASES_SCHEMA,
    quoted,
    require_columns,
)
from tapledger.sources.parquet import create_empty_table

# Commas separate fields, a quote inside a quoted field is doubled, and a backslash is a literal
# character. Missing fields are null and extra fields are ignored.
CSV_DIALECT = {"escape": '"', "mode": "PERMISSIVE"}

# The accepted format for each type. Timestamps have no time zone, are read as UTC, and may have a one-digit hour.
VALUE_PATTERNS = {
    "timestamp": r"\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}",
    "double": r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?",
    "boolean": r"(?i:true|false)",
}

ACCEPTED, REJECTED = "accepted", "rejected"

MAX_HEADERS = 1_000

# Read whole lines as a single column, so that Spark validates each file's header against that column's name.
_HEADER_CHECK_OPTIONS = {
    "sep": "\uffff",
    "quote": "",
    "header": True,
    "enforceSchema": False,
    "recursiveFileLookup": True,
}

# The parser fails on a line with more fields than this, so lines that could exceed the limit are truncated first.
_MAX_FIELDS = 20_480
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+[^,]*+'

# Column names added by a load or the projection. An extra column with one of these names gets an underscore suffix.
_RESERVED_COLUMNS = (
    "fileName",
    "typed",
    "rejection",
    "badColumn",
    "badValue",
    "outcome",
    *SESSION_ATTRIBUTION_SCHEMA.names,
)


@dataclass(frozen=True)
class Feed:
    """A named source of CSV files and the schema of its records."""

    name: str
    schema: StructType

    @property
    def header(self) -> str:
        """The header line with the columns in schema order."""
        return ",".join(self.schema.names)


CLICKSTREAM_FEED = Feed("clickstream", EVENTS_SCHEMA)
PURCHASES_FEED = Feed("purchases", PURCHASES_SCHEMA)


def read_records(
    spark: SparkSession,
    path: str,
    feed: Feed,
    *,
    same_header: bool = False,
    keep_extra: bool = False,
) -> DataFrame:
    """Read a CSV file or directory as string columns, adding each record's ``fileName``.

    Each file's columns are resolved by the names in its own header, and a missing path or column raises immediately.
    The executors discover the headers in one pass over the text. ``same_header`` skips that pass by reading one
    header only; a file with a different header then fails when it is read. With ``keep_extra``, columns outside the
    feed's schema are also kept and are null for files that lack them, and all columns follow header order.
    """
    text_df = spark.read.text(path, recursiveFileLookup=True).filter(
        trim("value") != ""
    )
    if same_header:
        header_paths = {row.value: path for row in text_df.take(1)}
    else:
        header_paths = dict(
            _extract_file_headers(text_df, feed)
            .groupBy("header")
            .agg(F.min("file"))
            .take(MAX_HEADERS + 1)
        )
    if len(header_paths) > MAX_HEADERS:
        raise ValueError(
            f"the files in {path} have more than {MAX_HEADERS} different headers"
        )
    columns_by_header = {
        header: _normalize_column_names(header, feed, header_paths[header])
        for header in sorted(header_paths, key=header_paths.get)
    }
    discovered_columns = {
        name.lower(): name for names in columns_by_header.values() for name in names
    }
    output_columns = (
        list(discovered_columns.values())
        if keep_extra and discovered_columns
        else feed.schema.names
    )
    if not columns_by_header:
        return create_empty_table(
            spark, _build_string_schema(["fileName", *output_columns])
        )

    lines = text_df.select(
        _file_name_column(),
        col("value").alias("line"),
        col("_metadata.file_path").alias("file"),
    )
    if len(columns_by_header) > 1:
        lines = LookupTable(_extract_file_headers(text_df, feed), "file").join(lines)
    else:
        (header,) = columns_by_header
        lines = (
            _read_lines_with_header_check(spark.read, path, header)
            if same_header
            else lines
        ).withColumn("header", lit(header))
    return _parse_records(lines, columns_by_header, output_columns, "fileName")


def stream_records(
    spark: SparkSession, path: str, feed: Feed, header: Sequence[str] = ()
) -> DataFrame:
    """Stream records like ``read_records``, from files that all share one declared ``header``.

    A file with a different header fails the stream rather than being mapped to the wrong columns.
    """
    header_line = ",".join(header) or feed.header
    columns_by_header = {
        header_line: _normalize_column_names(header_line, feed, "the declared header")
    }
    lines = _read_lines_with_header_check(
        spark.readStream, path, header_line
    ).withColumn("header", lit(header_line))
    return _parse_records(lines, columns_by_header, feed.schema.names, "fileName")


def split_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each ``line`` in schema order and add its fields as columns, skipping blank and header lines."""
    names = feed.schema.names
    return _parse_records(
        lines.withColumn("header", lit(feed.header)),
        {feed.header: names},
        names,
        *lines.columns,
    )


def validate_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Cast each record's string fields to their declared types and set ``outcome`` to ``ACCEPTED`` or ``REJECTED``.

    A rejected record also has a ``rejection`` struct with its raw columns, its first ``badColumn`` and that
    column's ``badValue``. Empty fields are null and undeclared columns remain strings; neither causes
    a rejection.
    """
    names = [name for name in records.columns if name != "fileName"]
    output_columns = (
        f"typed.{name}" if name in feed.schema.names else quoted(name) for name in names
    )
    raw_columns = [quoted(name) for name in records.columns]
    validation_errors = (
        when(
            isnotnull(field.name) & isnull(f"typed.{field.name}"),
            struct(
                *raw_columns,
                lit(field.name).alias("badColumn"),
                col(field.name).alias("badValue"),
            ),
        )
        for field in feed.schema
        if field.dataType != StringType()
    )
    return (
        records.withColumn(
            "typed",
            struct(*(_parse_field(field).alias(field.name) for field in feed.schema)),
        )
        .select(*output_columns, coalesce(*validation_errors).alias("rejection"))
        .withColumn("outcome", when(isnull("rejection"), ACCEPTED).otherwise(REJECTED))
    )


def get_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the accepted, typed records from the output of ``validate_records``."""
    return validated_df.filter(col("outcome") == ACCEPTED).drop("outcome", "rejection")


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the rejected records and their error details from the output of ``validate_records``."""
    return validated_df.filter(col("outcome") == REJECTED).select("rejection.*")


def _parse_field(field: StructField) -> Column:
    raw_value = col(field.name)
    type_name = field.dataType.simpleString()
    if field.dataType == StringType():
        return raw_value
    value = (
        concat(raw_value, lit("Z")) if field.dataType == TimestampType() else raw_value
    )
    return when(
        raw_value.rlike(rf"\A{VALUE_PATTERNS[type_name]}\z"), value.try_cast(type_name)
    )


def _build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _file_name_column() -> Column:
    return col("_metadata.file_name").alias("fileName")


def _read_lines_with_header_check(
    reader: DataFrameReader | DataStreamReader, path: str, header: str
) -> DataFrame:
    lines = reader.options(**_HEADER_CHECK_OPTIONS).csv(
        path, _build_string_schema([header])
    )
    return lines.select(_file_name_column(), col(quoted(header)).alias("line"))


def _extract_file_headers(text_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each ``file`` with its first line as ``header``, or null if that line cannot be the feed's header.

    All non-candidate lines fall into one group, so a task keeps and shuffles only a row or two per file.
    """
    candidate_header = when(
        col("value").rlike(f"(?i){feed.schema.names[0]}"), col("value")
    )
    return (
        text_df.filter(col("_metadata.file_block_start") == 0)
        .select("_metadata.file_path", candidate_header, monotonically_increasing_id())
        .toDF("file", "header", "place")
        .groupBy("file", "header")
        .agg(F.min("place").alias("place"))
        .groupBy("file")
        .agg(min_by("header", "place").alias("header"))
    )


def _normalize_column_names(header: str | None, feed: Feed, source: str) -> list[str]:
    """Return a header's column names, using the schema's casing for declared columns and making the others unique."""
    names = next(csv.reader([header or ""]))
    require_columns(names, feed.schema.names, source)
    canonical_names = {name.lower(): name for name in feed.schema.names}
    used_names = {"", *map(str.lower, _RESERVED_COLUMNS)}
    for index, name in enumerate(names):
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names[index] = canonical_names.get(name.lower(), name)
    return names


def _parse_records(
    lines: DataFrame,
    columns_by_header: dict[str, list[str]],
    output_columns: Sequence[str],
    *passthrough_columns: str,
) -> DataFrame:
    """Parse ``output_columns`` from each ``line``, skipping lines that are blank or equal to their ``header``."""
    num_fields = max(map(len, columns_by_header.values()))
    truncated_line = regexp_extract(
        "line", f"^(?:{_FIELD_PATTERN},?){{{num_fields}}}", 0
    )
    line = when(octet_length("line") < _MAX_FIELDS - 1, col("line")).otherwise(
        truncated_line
    )
    fields = from_csv(
        line,
        ", ".join(f"field{index} string" for index in range(num_fields)),
        CSV_DIALECT,
    )

    def resolve_column(name: str) -> Column:
        candidates = (
            when(col("header") == header, col(f"field{index}"))
            for header, names in columns_by_header.items()
            for index, source_name in enumerate(names)
            if source_name.lower() == name.lower()
        )
        return coalesce(*candidates).alias(name)

    records = lines.filter((trim("line") != "") & (col("line") != col("header")))
    return records.select("*", inline(array(fields))).select(
        *passthrough_columns, *map(resolve_column, output_columns)
    )
