"""Tests that each streaming query matches its SQL definition with one file per micro-batch and mid-batch failures."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error

from tapledger.definitions import definition_sql
from tapledger.streaming import queries
from tapledger.streaming.job import StreamJob
from tests.compare import assert_matches_sql

STREAMS = sorted(
    path.stem for path in Path(queries.__file__).parent.glob("sql/stream_*.sql")
)


def catch_up_with_two_stops(job: StreamJob, *streams: DataFrame) -> None:
    """Process all available input, restarting after each of two simulated failures.

    The first occurs while reading a batch, the second after a batch's output is written but before Spark commits it.
    """
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.run(
            *(
                stream.filter(raise_error("a made-up crash").isNull())
                for stream in streams
            ),
            availableNow=True,
        )
    job.run(*streams, availableNow=True)
    for commits_dir in Path(job.path.removeprefix("file:")).glob(
        "checkpoints/*/commits"
    ):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink()
    job.run(*streams, availableNow=True)


@pytest.fixture(scope="module")
def recoveries(request, spark, messy_data) -> Iterator[dict[str, Future]]:
    def assert_stream_recovers(name: str) -> None:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        assert_matches_sql(
            getattr(queries, name)(session, messy_data),
            definition_sql(name),
            messy_data,
        )

    selected_streams = [
        item.callspec.params["name"]
        for item in request.session.items
        if "recoveries" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMS)
    ) as pool:
        patch.setattr(StreamJob, "catch_up", catch_up_with_two_stops)
        patch.setattr(
            queries,
            "replay",
            partial(queries.replay, waves=1, files_per_wave=4, files_per_batch=1),
        )
        yield {
            name: pool.submit(assert_stream_recovers, name) for name in selected_streams
        }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers(recoveries, name):
    recoveries[name].result()
