"""Capture Spark stage metrics for a block of code."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import SparkSession


class Stage(NamedTuple):
    tasks: int
    rows_received: int
    rows_shuffled: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[Stage]]:
    """Yield a list that is populated on exit with the ``with`` block's stage metrics, including streaming stages."""
    last_stage_id = next(
        (stage.stageId() for stage in _iter_stages_newest_first(spark)), -1
    )
    stages: list[Stage] = []
    yield stages
    for stage in takewhile(
        lambda stage: stage.stageId() > last_stage_id, _iter_stages_newest_first(spark)
    ):
        if stage.numCompleteTasks():
            stages.append(
                Stage(
                    stage.numCompleteTasks(),
                    stage.shuffleReadRecords(),
                    stage.shuffleWriteRecords(),
                )
            )


def _iter_stages_newest_first(spark: SparkSession) -> Iterator:
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    empty_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
    jvm_stages = (
        sc._jsc.sc().statusStore().stageList(None, False, False, empty_quantiles, None)
    )
    return (jvm_stages.apply(i) for i in range(jvm_stages.size()))
