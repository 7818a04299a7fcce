"""Temporary Spark session configuration overrides for tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tapledger.plans.hot_keys import HOT_KEY_ROWS_CONF

# Hot-key thresholds at which no test account is hot, busy accounts are hot, and even one minute of their events is hot.
# The last case disables AQE coalescing so that small range partitions stay separate, as large ones would.
SLICING_SETTINGS = {
    "whole": {},
    "by_minute": {HOT_KEY_ROWS_CONF: "54"},
    "by_range": {
        HOT_KEY_ROWS_CONF: "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    },
}


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value within a ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
