"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    schema = to_arrow_schema(DataType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words that are very unlikely to occur elsewhere."""
    rng = random.Random(seed)
    return ["".join(rng.choices("ghijklmnopqrstuvwxyz", k=8)) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count))


def sorted_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
