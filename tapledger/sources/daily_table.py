"""A date-partitioned Parquet table that overwrites and deletes partitions in one atomic commit."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tapledger.schemas import conform_to_schema
from tapledger.sources.manifest import Manifest, collect_partition_names


class DailyTable:
    """Stores each version of a daily partition in its own directory and tracks the current one in a manifest."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, date_col: str
    ) -> None:
        self._manifest = Manifest(spark, path)
        self._schema = schema
        self._day = date_col

    def days_of(self, df: DataFrame) -> set[str]:
        """Return the names of the daily partitions present in ``df``."""
        return collect_partition_names(df, col(self._day))

    def rows(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current rows for ``days``, or for all partitions if ``days`` is None."""
        partition_dirs = [
            directory
            for day, directory in self._manifest.state().items()
            if days is None or day in days
        ]
        return self._manifest.read(partition_dirs, self._schema)

    def folders(self) -> dict[str, str]:
        """Return each day's current directory, for external readers. Unlisted data directories can be expired."""
        return {
            day: self._manifest.location(directory)
            for day, directory in self._manifest.state().items()
        }

    def replace(
        self, df: DataFrame, days: Collection[str] = (), *, rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df``, delete any others in ``days``, and leave the rest unchanged.

        Without ``rebalance``, each task writes one file per day present in its rows.
        """
        retained_dirs = {
            day: directory
            for day, directory in self._manifest.state().items()
            if day not in days
        }
        new_dirs = self._manifest.write(
            self._day,
            conform_to_schema(df, self._schema),
            col(self._day),
            rebalance=rebalance,
        )
        self._manifest.commit(retained_dirs | new_dirs)
