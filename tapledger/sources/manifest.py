"""A versioned manifest that tracks the committed data files of a table.

Writers write data to new directories and then commit a small, versioned manifest file that references them.
The commit is atomic, so a crash at any point loses no committed data. Files are never rewritten or deleted.
Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from tapledger.sources import filesystem
from tapledger.sources.parquet import read_folders

_PARTITION_COLUMN = "partition"


class Manifest:
    """Manages the committed state under ``path`` and the data directories it references.

    Both are stored in directories that Spark treats as hidden, so reading ``path`` directly never returns stale rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._version, self._text = 0, "{}"

    def state(self) -> dict:
        """Return a copy of the latest state, or an empty dict before the first commit.

        Finds the latest version by exponential search, without listing the directory.
        """
        step = 1
        while self._exists(self._version + step):
            step *= 2
        if step > 1:
            self._version += (
                bisect_left(
                    range(step), True, key=lambda n: not self._exists(self._version + n)
                )
                - 1
            )
            self._text = filesystem.read_text(self._spark, self._file(self._version))
        return json.loads(self._text)

    def commit(self, state: dict) -> None:
        """Commit ``state`` as the version after the one last read. Fails if another writer has committed since."""
        filesystem.publish_text(
            self._spark, self._file(self._version + 1), json.dumps(state)
        )

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_col: Column,
        *,
        rebalance: bool = True,
    ) -> dict[str, str]:
        """Write ``df`` to new, uncommitted directories and return each partition's directory.

        Rebalancing produces one file for a small partition and splits a large one across tasks. Disable it to
        avoid the shuffle when the data is already distributed that way.
        """
        attempt_dir = f"{table}/{uuid.uuid4().hex}"
        output_df = df.withColumn(_PARTITION_COLUMN, partition_name(partition_col))
        if rebalance:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            self.location(attempt_dir)
        )
        dir_names = filesystem.matching_names(
            self._spark, self.location(attempt_dir), f"{_PARTITION_COLUMN}=*"
        )
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{attempt_dir}/{name}"
            for name in dir_names
        }

    def read(self, partition_dirs: list[str], schema: StructType) -> DataFrame:
        """Read the given partition directories, as returned by ``write``."""
        return read_folders(
            self._spark,
            [self.location(directory) for directory in partition_dirs],
            schema,
        )

    def location(self, relative_dir: str) -> str:
        """Return the full path of a data directory."""
        return f"{self._path}/_data/{relative_dir}"

    def _file(self, version: int) -> str:
        return f"{self._path}/_manifest/{version:012d}.json"

    def _exists(self, version: int) -> bool:
        return version == self._version or filesystem.exists(
            self._spark, self._file(version)
        )


def partition_name(partition_col: Column) -> Column:
    """Convert a date or number to a partition name, using ``none`` for null."""
    return coalesce(partition_col.cast("string"), lit("none"))


def collect_partition_names(df: DataFrame, partition_col: Column) -> set[str]:
    """Collect the distinct partition names in ``df``."""
    return {
        name
        for (name,) in df.select(partition_name(partition_col)).distinct().collect()
    }
