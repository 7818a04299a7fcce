"""Tests that results can be recomputed after executor loss removes shuffle output and cached blocks."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tapledger.definitions import definition_sql
from tapledger.operators.attribution.queries import (
    attribute_by_sequence,
    purchase_projection,
)
from tests.compare import assert_matches_sql, collect_rows


def simulate_executor_loss(spark: SparkSession) -> None:
    """Unregister shuffle output and unpersist cached RDDs, as if the only local executor were lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize("slicing", ["by_minute"], indirect=True)
@pytest.mark.parametrize("query", [purchase_projection, attribute_by_sequence])
def test_result_is_recomputed_after_executor_loss(spark, messy_data, slicing, query):
    result_df = query(spark, messy_data)
    assert collect_rows(result_df)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, definition_sql(query.__name__), messy_data)
