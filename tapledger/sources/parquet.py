"""Read and write plain Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tapledger.schemas import quoted
from tapledger.sources import filesystem


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).filter(lit(False))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at ``path`` in ``schema`` column order, or return an empty DataFrame if it does not exist."""
    paths = [path] if filesystem.exists(spark, path) else []
    return read_folders(spark, paths, schema).select(*map(quoted, schema.names))


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_table(spark, schema)
    )


def write_and_reload(
    df: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
