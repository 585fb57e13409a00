"""Candle storage that tracks per-series extents so readers can avoid scanning the full history."""

import uuid
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.clock import utc_day
from trendlake.sources.commit_log import NOTHING, Commit, ConcurrentWriteError
from trendlake.sources.schemas import CANDLE_LAYOUT, CANDLES, SERIES_KEY
from trendlake.sources.table import Table

EXTENTS_SCHEMA = (
    "base string, quote string, period int, first timestamp, newest timestamp, "
    "days array<struct<day:date,candles:bigint,newer:bigint>>"
)
COUNTED_CANDLES = 1000


class CandleStore(Table):
    """An append-only candle table with a sidecar table of per-series extents.

    Extents hold the ``first`` and ``newest`` timestamps and the ``days`` containing the latest ``COUNTED_CANDLES``
    candles, in descending order. Each day records its own count (``candles``) and the total for all later days
    (``newer``). Stored extents are identified by the table version and initial (``opening``) files they cover. Any
    data they do not cover is scanned, so results stay correct even if a writer failed before updating them.
    """

    def __init__(self, spark: SparkSession, path: str, opening: DataFrame | None):
        super().__init__(
            spark,
            path,
            CANDLES,
            opening=opening,
            time_column="timestamp",
            sort_by=CANDLE_LAYOUT,
        )

    @property
    def has_extents(self) -> bool:
        """Whether ``extents`` can be computed without a full table scan."""
        return self._covered(self._stored_extents()) is not None

    def extents(self) -> DataFrame:
        extents_table = self._stored_extents()
        if (covered_version := self._covered(extents_table)) is None:
            return _aggregate_extents(_count_daily_candles(self.read()))
        new_commits = [
            commit
            for commit in self._commits
            if int(commit.number) > covered_version and commit.replaces == NOTHING
        ]
        saved_extents = extents_table.written_by(self._extents_run(covered_version))
        if not new_commits:
            return saved_extents
        saved_counts = saved_extents.select(
            *SERIES_KEY, "first", "newest", F.inline("days")
        ).drop("newer")
        return _aggregate_extents(
            _count_daily_candles(self._scan(new_commits)).unionByName(saved_counts)
        )

    def save_extents(self) -> None:
        """Update the stored extents, unless they are already current or another job is updating them."""
        extents_table = self._stored_extents()
        if self._covered(extents_table) != self.version:
            with suppress(ConcurrentWriteError):
                extents_table.replace(self.extents(), self._extents_run(self.version))

    def _publish(self, commit: Commit) -> None:
        super()._publish(commit)
        self.save_extents()

    def _covered(self, extents_table: Table) -> int | None:
        """Return the latest version with stored extents whose subsequent commits are all still in the log, if any."""
        prefix = self._extents_run("")
        listed_versions = {int(commit.number) for commit in self._commits}
        version = self.version
        while f"{prefix}{version}" not in extents_table.listed_runs:
            if version not in listed_versions:
                return None
            version -= 1
        return version

    def _stored_extents(self) -> Table:
        return Table(self.spark, f"{self.path}_extents", EXTENTS_SCHEMA)

    def _extents_run(self, version: int | str) -> str:
        files = sorted(self._opening.inputFiles()) if self._reads_opening() else []
        return f"{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(files)).hex}-v{version}"


def _count_daily_candles(candles: DataFrame) -> DataFrame:
    time_bounds = F.min("timestamp").alias("first"), F.max("timestamp").alias("newest")
    return candles.groupBy(*SERIES_KEY, utc_day("timestamp").alias("day")).agg(
        *time_bounds, F.count("*").alias("candles")
    )


def _aggregate_extents(daily_counts: DataFrame) -> DataFrame:
    """Aggregate ``daily_counts`` into per-series extents. The input may have multiple rows per series and day."""
    time_bounds = F.min("first").alias("first"), F.max("newest").alias("newest")
    newer_count = F.sum("candles").over(
        Window.partitionBy(*SERIES_KEY).orderBy(F.desc("day"))
    ) - F.col("candles")
    recent_day_stats = F.when(
        F.col("newer") < COUNTED_CANDLES, F.struct("day", "candles", "newer")
    )
    return (
        daily_counts.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, "day")
        .agg(*time_bounds, F.sum("candles").alias("candles"))
        .withColumn("newer", newer_count)
        .groupBy(*SERIES_KEY)
        .agg(
            *time_bounds,
            F.sort_array(F.collect_list(recent_day_stats), asc=False).alias("days"),
        )
    )
