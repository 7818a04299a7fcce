"""Read and write reports as directories of CSV files, each with a header row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_csv,
    inline,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring,
)
from pyspark.sql.types import StructType

from tapledger.sources import filesystem

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")
_ERROR_IF_EXISTS_MODES = ("error", "errorifexists")

# A quote inside a quoted value is escaped with a backslash (which also escapes backslashes) or a second quote.
ESCAPE_CHARS = {"backslash": "\\", "doubled": '"'}
_QUOTED_TEXT_PATTERNS = {
    "backslash": r'(?:[^"\\]++|\\.)*+',
    "doubled": r'(?:[^"]++|"")*+',
}

# Preserve leading and trailing whitespace in values.
_CSV_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def validate_write_target(
    spark: SparkSession, path: str, mode: str, quoting: str
) -> None:
    """Raise if the save mode or quoting style is unknown, or if ``path`` exists and ``mode`` forbids that."""
    if mode.lower() not in SAVE_MODES:
        raise ValueError(
            f"unknown save mode {mode!r}; choose from {', '.join(SAVE_MODES)}"
        )
    if quoting not in ESCAPE_CHARS:
        raise ValueError(
            f"unknown quoting {quoting!r}; choose from {', '.join(ESCAPE_CHARS)}"
        )
    if mode.lower() in _ERROR_IF_EXISTS_MODES and filesystem.exists(spark, path):
        raise FileExistsError(f"{path} already exists and the save mode is {mode!r}")


def write_report(
    report: DataFrame, path: str, mode: str = "overwrite", quoting: str = "backslash"
) -> None:
    """Write ``report`` to ``path`` as CSV with the given Spark save mode and quoting style."""
    validate_write_target(report.sparkSession, path, mode, quoting)
    report.write.mode(mode).options(**_CSV_OPTIONS).csv(
        path, escape=ESCAPE_CHARS[quoting]
    )


def read_report(
    spark: SparkSession, path: str, schema: StructType, quoting: str = "backslash"
) -> DataFrame:
    """Read a CSV report. Each file's header must match ``schema``; null and empty IDs are both read as null."""
    reader = spark.read.options(**_CSV_OPTIONS)
    return reader.csv(
        path, schema, escape=ESCAPE_CHARS[quoting], multiLine=True, enforceSchema=False
    )


def read_raw_report(
    spark: SparkSession, path: str, schema: StructType, quoting: str
) -> DataFrame:
    """Read a CSV report and add a ``written`` struct with each field's raw text, including escape characters.

    Enclosing quotes are stripped and empty values become null. Each file is read whole, without splitting.
    """
    field_pattern = f'(?:"({_QUOTED_TEXT_PATTERNS[quoting]})"|([^,\\n]*+))'
    record_pattern = "(?s)" + ",".join([field_pattern] * len(schema))
    body = substring("value", len(",".join(schema.names)) + 2, length("value"))
    raw_records = regexp_extract_all(body, lit(rf"{record_pattern}(?=\n)"), 0)
    records_df = spark.read.text(path, wholetext=True).select(explode(raw_records))

    def extract_raw_field(index: int) -> Column:
        text = concat(
            *(
                regexp_extract("col", record_pattern, 2 * index + group)
                for group in (1, 2)
            )
        )
        return nullif(text, lit("")).alias(schema.names[index])

    parsed = from_csv("col", schema.simpleString(), {"escape": ESCAPE_CHARS[quoting]})
    return records_df.select(
        inline(array(parsed)),
        struct(*map(extract_raw_field, range(len(schema)))).alias("written"),
    )
