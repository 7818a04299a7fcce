"""Compare tables with a union and a group-by instead of a full outer join.

A group-by is aggregated map-side and treats nulls as equal, whereas a full outer join sends all rows of a
key to one task and cannot be split for skew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SOURCE_COLUMN = "source"


def union_with_source(**tables: DataFrame) -> DataFrame:
    """Union ``tables`` by column name, with each table's name in ``SOURCE_COLUMN`` and nulls for missing columns."""
    tagged_dfs = (
        df.withColumn(SOURCE_COLUMN, lit(name)) for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
