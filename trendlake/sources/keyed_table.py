"""Tables that support upserts by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.clock import collect_distinct_days
from trendlake.sources.commit_log import NOTHING, Commit
from trendlake.sources.table import DayRange, Table, make_sub_run_id

_MERGE = "merge"


class KeyedTable(Table):
    """A merge-on-read table in which a write replaces all earlier rows with the same ``key``.

    An upsert writes only its own rows, which readers merge with the existing data. Once more than ``MAX_UPSERTS``
    accumulate, the table is compacted. A table with a ``time_column``, which must be part of the key, rewrites only the
    affected day partitions. Other tables merge the upserts together and are fully rewritten only after ``MAX_UPSERTS``
    merges. A row that fails the ``exists`` predicate is a tombstone that deletes its key.
    """

    MAX_UPSERTS = 24

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        exists: str = "true",
        **options
    ):
        super().__init__(spark, path, schema, **options)
        self.key, self._exists = list(key), exists

    def upsert(
        self, df: DataFrame, run_id: str | None = None, *, check: Callable | None = None
    ) -> DataFrame:
        """Upsert ``df`` by key unless ``run_id`` has already committed. Return the rows written by that run."""
        return self.append(df, run_id, check=check)

    def fold(self) -> None:
        """Compact accumulated upserts if needed. A merge commit supersedes all earlier upserts."""
        if (
            len(self._upserts() if self.time_column else self._live_commits())
            <= self.MAX_UPSERTS
        ):
            return
        self._record_runs()
        upserts = self._scan(self._upserts())
        if self.time_column:
            for day in collect_distinct_days(upserts, "day"):
                self.replace(self.read_days({day}).hint("rebalance"), day=day)
            self.append(upserts.limit(0), make_sub_run_id(_MERGE))
        elif (
            sum(commit.is_by(_MERGE) for commit in super()._live_commits())
            < self.MAX_UPSERTS
        ):
            self.append(
                self._newest(upserts).hint("rebalance"), make_sub_run_id(_MERGE)
            )
        else:
            self.replace(self.read().hint("rebalance"))

    def _live_commits(self) -> list[Commit]:
        live_commits = super()._live_commits()
        last_merge_number = max(
            (commit.number for commit in self._commits if commit.is_by(_MERGE)),
            default="",
        )
        return [
            commit
            for commit in live_commits
            if commit.replaces != NOTHING or commit.number >= last_merge_number
        ]

    def _upserts(self) -> list[Commit]:
        return [commit for commit in self._live_commits() if commit.replaces == NOTHING]

    def _newest(self, df: DataFrame) -> DataFrame:
        commit_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("commit"))
        )
        return df.withColumn("_age", commit_rank).filter("_age = 1").drop("_age")

    def _current(self, days: DayRange | None) -> DataFrame:
        df, upsert_commits = super()._current(days), self._upserts()
        if not self._reads_opening() and len(upsert_commits) == len(
            self._live_commits()
        ):
            upsert_commits = upsert_commits[1:]
        if upsert_commits:
            is_upsert = F.col("commit").isin([commit.name for commit in upsert_commits])
            upserts = (
                self._newest(df.filter(is_upsert))
                if len(upsert_commits) > 1
                else df.filter(is_upsert)
            )
            df = (
                df.filter(~is_upsert)
                .join(upserts, self.key, "left_anti")
                .unionByName(upserts)
            )
        return df.filter(self._exists)
