"""The full history of published shortlists, for point-in-time reads."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.clock import EPOCH, from_micros, get_time_range
from trendlake.sources.schemas import SHORTLIST, parse_column_types
from trendlake.sources.table import Table


class Shortlist:
    """Shortlist snapshots keyed by timestamp. Each snapshot is valid until the next one.

    Every snapshot has a header row with a null quote, so empty snapshots are recorded too. If two share a timestamp,
    the higher ``edition`` takes precedence. ``landed_df`` covers the period before the first published snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, landed_df: DataFrame | None):
        self.lists = Table(
            spark, path, f"{SHORTLIST}, edition int", time_column="timestamp"
        )
        self._landed = (
            _select_entries(self.lists.read_days(()))
            if landed_df is None
            else landed_df
        )

    def publish(
        self, entries: DataFrame, as_of: datetime, check: Callable | None = None
    ) -> DataFrame:
        """Write the snapshot for ``as_of``, superseding any with the same timestamp, and return the stored entries."""
        header_df = self.lists.spark.range(1, numPartitions=1).select(
            F.lit(as_of).alias("timestamp")
        )
        rows = entries.unionByName(header_df, allowMissingColumns=True)
        return _select_entries(
            self.lists.append(
                rows.withColumn("edition", F.lit(self.lists.version + 1)), check=check
            )
        )

    def in_force(self, as_of: datetime) -> tuple[datetime, DataFrame]:
        """Return the timestamp and entries of the latest snapshot at or before ``as_of``.

        If there is none, return the epoch and an empty DataFrame.
        """
        for start in () if self.lists.is_new else (as_of - timedelta(days=1), EPOCH):
            if latest := self._newest(self.lists.read((start, as_of))):
                return latest
        landed_df = self._landed.filter(F.col("timestamp") <= as_of)
        listed_at = get_time_range(landed_df, "timestamp")[1]
        return listed_at, landed_df.filter(F.col("timestamp") == listed_at)

    def at(self, as_of: datetime) -> DataFrame:
        return self.in_force(as_of)[1]

    def queue(self) -> tuple[datetime, DataFrame]:
        """Return the latest snapshot's timestamp and entries, or the epoch and all landed entries if none exists."""
        return (
            (EPOCH, self._landed)
            if self.lists.is_new
            else self._newest(self.lists.read())
        )

    def read(self) -> DataFrame:
        return self.queue()[1]

    def history(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return landed entries that predate all snapshots, published entries, and each snapshot's ``timestamp``."""
        rows = self.lists.read()
        editions = (
            rows.filter(F.isnull("quote"))
            .groupBy("timestamp")
            .agg(F.max("edition").alias("edition"))
        )
        predates_snapshots = (
            F.lit(True)
            if self.lists.is_new
            else F.col("timestamp") < get_time_range(editions, "timestamp")[0]
        )
        published_df = _select_entries(
            rows.join(editions, ["timestamp", "edition"], "left_semi")
        )
        return (
            self._landed.filter(predates_snapshots),
            published_df,
            editions.select("timestamp"),
        )

    def _newest(self, rows: DataFrame) -> tuple[datetime, DataFrame] | None:
        headers = rows.filter(F.isnull("quote")).select(
            F.unix_micros("timestamp").alias("micros"), "edition"
        )
        if not (latest := headers.orderBy(F.desc("micros"), F.desc("edition")).first()):
            return None
        listed_at = from_micros(latest.micros)
        return listed_at, _select_entries(
            self.lists.read((listed_at, listed_at)).filter(
                F.col("edition") == latest.edition
            )
        )


def _select_entries(rows: DataFrame) -> DataFrame:
    return rows.filter(F.isnotnull("quote")).select(*parse_column_types(SHORTLIST))
