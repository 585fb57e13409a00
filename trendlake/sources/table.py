"""Parquet output tables with atomic commits.

Every write goes to a new directory, ``commit=<name>``, so a failed write leaves the table unchanged. Commits are tagged
with their run id, which makes retries idempotent. Before commits are compacted or expired, their run ids are saved to
a sibling ``<name>_applied`` table to preserve that guarantee.
"""

import copy
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from datetime import UTC, date, datetime
from itertools import takewhile
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.clock import day_bounds, collect_distinct_days, utc_day
from trendlake.session import get_dir_size, resolve_hadoop_path, list_dir_names
from trendlake.sources.commit_log import (
    EVERYTHING,
    NOTHING,
    Commit,
    CommitLog,
    ConcurrentWriteError,
    number_after,
)
from trendlake.sources.schemas import parse_column_types

_RUN_TIME_FORMAT = "%Y%m%dT%H%M%S%f"
_DEFAULT_RUN_NAME = "write"


class DayRange(NamedTuple):
    """The UTC days from ``first`` to ``last`` inclusive, optionally restricted to those in ``only``."""

    first: date
    last: date
    only: Collection[date] | None = None

    def may_be_in(self, commit: Commit) -> bool:
        ranges = (
            [(self.first, self.last)]
            if self.only is None
            else zip(self.only, self.only)
        )
        return any(
            commit.first_day <= str(last) and str(first) <= commit.last_day
            for first, last in ranges
        )

    def hold(self, day: Column) -> Column:
        return (
            day.between(self.first, self.last)
            if self.only is None
            else day.isin(list(self.only))
        )


def make_run_id(*parts: object) -> str:
    """Build a path-safe run id from the values that uniquely identify the run."""
    tokens = (
        (
            part.astimezone(UTC).strftime(_RUN_TIME_FORMAT)
            if isinstance(part, datetime)
            else str(part)
        )
        for part in parts
    )
    return "-".join(
        re.sub(r"\W", lambda match: f"~{ord(match[0]):x}", token, flags=re.ASCII)
        for token in tokens
    )


def make_sub_run_id(run_id: str) -> str:
    """Generate a unique id for one of several writes that a table attributes to ``run_id``."""
    return f"{run_id}--{uuid.uuid4().hex[:8]}"


class Table:
    """A snapshot of a table taken when this instance is created, plus the instance's own writes.

    ``opening`` is the table's initial data, which is read in place. If ``time_column`` is set, files are partitioned
    by its UTC day. ``sort_by`` sorts rows within files so filters can skip row groups, and ``shards`` lets that many
    tasks write a day partition that would otherwise fit in one file. Rows are hashed to shards by the SQL
    expressions in ``shard_by``, which defaults to ``sort_by``.
    """

    FOLDED_APPENDS, FOLDED_BYTES = (
        12,
        4 << 30,
    )  # same-level appends per compaction, and their maximum total size
    RECENT_COMMITS = 32  # retained for in-flight readers and retries

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        opening: DataFrame | None = None,
        time_column: str | None = None,
        sort_by: Sequence[str] = (),
        shards: int = 1,
        shard_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = list(parse_column_types(schema))
        self.time_column = time_column
        self._opening = opening
        self._sort_by = sort_by
        self._shards = shards
        self._shard_by = shard_by or sort_by
        self._log = CommitLog(spark, path)
        self._commits = self._log.read()
        self._own_folders = set()
        self._recorded = {_DEFAULT_RUN_NAME}

    @property
    def is_new(self) -> bool:
        return self._opening is None and not self._commits

    @property
    def version(self) -> int:
        """The total number of commits made to the table."""
        return int(number_after(self._commits)) - 1

    @property
    def listed_runs(self) -> set[str]:
        return {commit.run for commit in self._commits}

    def has_run(self, run_id: str) -> bool:
        return bool(self.applied({run_id}))

    def applied(self, run_ids: set[str]) -> set[str]:
        """Return the subset of ``run_ids`` that have ever committed to the table."""
        missing_ids = {
            run_id
            for run_id in run_ids
            if not any(commit.is_by(run_id) for commit in self._commits)
        }
        if missing_ids and not (applied_table := self._run_record()).is_new:
            missing_ids -= {
                row.run
                for row in applied_table.read()
                .filter(F.col("run").isin(missing_ids))
                .collect()
            }
        return run_ids - missing_ids

    def read(self, time_range: tuple[datetime, datetime] | None = None) -> DataFrame:
        """Read all rows, or only those within the inclusive ``time_range``."""
        if time_range is None:
            return self._current(None).select(self.columns)
        day_range = DayRange(*(bound.astimezone(UTC).date() for bound in time_range))
        return (
            self._current(day_range)
            .filter(F.col(self.time_column).between(*time_range))
            .select(self.columns)
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given UTC days, which need not be contiguous."""
        first = min(days, default=date.max)
        last = max(days, default=date.max)
        # The initial data is not partitioned by day, but a time predicate can still skip its row groups.
        is_in_range = F.col(self.time_column).between(
            day_bounds(first)[0], day_bounds(last)[1]
        )
        return (
            self._current(DayRange(first, last, days))
            .filter(is_in_range)
            .select(self.columns)
        )

    def before(self, run_id: str) -> Self:
        """Return a snapshot of the table from before a recent run wrote to it. Use it for reads only."""
        return self._view(
            list(takewhile(lambda commit: not commit.is_by(run_id), self._commits))
        )

    def written_by(self, run_id: str) -> DataFrame:
        """Return the rows written by ``run_id``, excluding expired commits."""
        return self._scan(
            [commit for commit in self._commits if commit.is_by(run_id)]
        ).select(self.columns)

    def append(
        self,
        rows: DataFrame,
        run_id: str | None = None,
        *,
        check: Callable | None = None,
    ) -> DataFrame:
        """Append ``rows`` unless ``run_id`` has already committed. Return the rows written by that run."""
        written_df = self._commit(rows, run_id, NOTHING, check)
        with suppress(ConcurrentWriteError):
            self.fold()
        return written_df

    def append_new(
        self, rows: DataFrame, key_columns: Sequence[str], run_id: str | None = None
    ) -> DataFrame:
        """Append the rows whose key is not already in the table.

        If ``key_columns`` includes the time column, only the matching day partitions are scanned.
        """
        if self.is_new:
            return self.append(rows, run_id)
        days = (
            collect_distinct_days(rows, utc_day(self.time_column))
            if self.time_column in key_columns
            else {None}
        )
        if not days:
            return self._conform(rows)
        existing_df = self.read() if None in days else self.read_days(days)
        return self.append(
            rows.join(existing_df, list(key_columns), "left_anti"), run_id
        )

    def replace(
        self,
        rows: DataFrame,
        run_id: str | None = None,
        *,
        day: date | None = None,
        check: Callable | None = None,
    ) -> DataFrame:
        """Overwrite the whole table or a single ``day`` partition.

        ``check`` receives the resulting table before the commit is published, and may raise to abort it.
        """
        if day is None:
            return self._commit(rows, run_id, EVERYTHING, check)
        return self._commit(
            rows.filter(utc_day(self.time_column) == day),
            run_id,
            day.isoformat(),
            check,
        )

    def live_folders(self) -> list[str]:
        """Return the commit directories that contain the current rows."""
        return [self._folder(commit) for commit in self._live_commits()]

    def expire(self, retain_last: int = 0) -> None:
        """Expire commits superseded at least ``retain_last`` commits ago, so they are no longer listed or read."""
        if older_commits := self._commits[: max(len(self._commits) - retain_last, 0)]:
            self._record_runs()
            self._commits = sorted(
                {
                    *self._view(older_commits)._live_commits(),
                    *self._commits[len(older_commits) - 1 :],
                }
            )
            self._log.restart(older_commits[-1].number, self._commits)

    def delete_own_expired(self) -> None:
        """Delete expired directories written by this instance. The storage owner must clean up those of other runs."""
        for commit_dir in self._own_folders.intersection(self._log.expired()):
            file_system, hadoop_path = resolve_hadoop_path(self.spark, commit_dir)
            file_system.delete(hadoop_path, True)

    def _view(self, commits: list[Commit]) -> Self:
        view = copy.copy(self)
        view._commits = commits
        return view

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/commit={commit.name}"

    def _run_record(self) -> "Table":
        return Table(self.spark, f"{self.path}_applied", "run string")

    def _record_runs(self) -> None:
        if (
            run_ids := {
                name
                for run_id in self.listed_runs
                for name in (run_id, run_id.split("--")[0])
            }
            - self._recorded
        ):
            run_ids_df = self.spark.range(1, numPartitions=1).select(
                F.explode(F.split(F.lit(" ".join(run_ids)), " "))
            )
            applied_table = self._run_record()
            applied_table.replace(
                applied_table.read()
                .union(run_ids_df)
                .distinct()
                .sortWithinPartitions("run")
            )
            self._recorded |= run_ids

    def _live_commits(self) -> list[Commit]:
        """Return commits from the last full overwrite onward, except those compacted or with every day overwritten."""
        live = []
        replaced_days = set()
        upper_bound = number_after(self._commits)
        for commit in reversed(self._commits):
            if commit.replaces == EVERYTHING:
                return [commit, *reversed(live)]
            if commit.number < upper_bound and (
                not self.time_column
                or any(d not in replaced_days for d in commit.days())
            ):
                live.append(commit)
            replaced_days.add(commit.replaces)
            upper_bound = min(upper_bound, commit.first_number)
        return live[::-1]

    def fold(self) -> None:
        """Compact the latest appends once enough share a compaction level, so reads scan fewer directories."""
        while (
            len(candidates := self._live_commits()[-self.FOLDED_APPENDS :])
            == self.FOLDED_APPENDS
        ):
            same_level = all(
                commit.appends and commit.folds == candidates[0].folds
                for commit in candidates
            )
            if (
                not same_level
                or sum(
                    get_dir_size(self.spark, self._folder(commit))
                    for commit in candidates
                )
                > self.FOLDED_BYTES
            ):
                return
            rows = (
                self._view(candidates)
                ._current(None)
                .filter("commit != ''")
                .hint("rebalance")
            )
            self._commit(
                rows, None, "~" * (candidates[0].folds + 1) + candidates[0].first_number
            )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = f"{self.schema}, commit string" + (
            ", day date" if self.time_column else ""
        )
        if not commits:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in parse_column_types(schema).items()
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, commits))
        )

    def _current(self, day_range: DayRange | None) -> DataFrame:
        """Return rows not overwritten by a later commit, with their commit name, optionally within ``day_range``."""
        live = [
            commit
            for commit in self._live_commits()
            if not day_range or day_range.may_be_in(commit)
        ]
        rows = self._scan(live)
        if self._reads_opening():
            day = {"day": utc_day(self.time_column)} if self.time_column else {}
            rows = rows.unionByName(
                self._conform(self._opening).withColumns({"commit": F.lit("")} | day)
            )
        if overwrites := {
            commit.replaces: commit.name for commit in live if commit.replaces_day
        }:
            overwrite_by_day = F.map_from_arrays(
                F.lit(list(overwrites)), F.lit(list(overwrites.values()))
            )
            min_valid_commit = F.coalesce(
                F.try_element_at(overwrite_by_day, F.col("day").cast("string")),
                F.lit(""),
            )
            rows = rows.filter(F.col("commit") >= min_valid_commit)
        return (
            rows.filter(day_range.hold(F.col("day"))) if day_range else rows
        ).select(*self.columns, "commit")

    def _reads_opening(self) -> bool:
        return self._opening is not None and all(
            commit.replaces != EVERYTHING for commit in self._commits
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        casts = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in parse_column_types(self.schema).items()
        )
        return rows.selectExpr(*casts)

    def _commit(
        self,
        rows: DataFrame,
        run_id: str | None,
        replaces: str,
        check: Callable | None = None,
    ) -> DataFrame:
        if run_id and not re.fullmatch(r"[\w~-]+", run_id, re.ASCII):
            raise ValueError(
                f"{run_id!r} cannot be part of a folder name; build run ids with run_id()"
            )
        if run_id and "--" not in run_id and self.has_run(run_id):
            return self.written_by(run_id)
        if not run_id and replaces != NOTHING:
            self._record_runs()
        commit = Commit(
            number_after(self._commits),
            replaces,
            "",
            "",
            run_id or _DEFAULT_RUN_NAME,
            uuid.uuid4().hex[:12],
        )
        self._write(self._conform(rows), self._folder(commit))
        self._own_folders.add(self._folder(commit))
        commit = self._with_days(commit)
        if check:
            check(self._view([*self._commits, commit]))
        self._publish(commit)
        if len(self._commits) - len(self._live_commits()) > 4 * self.RECENT_COMMITS:
            with suppress(ConcurrentWriteError):
                self.expire(self.RECENT_COMMITS)
        return self._scan([commit]).select(self.columns)

    def _write(self, rows: DataFrame, commit_dir: str) -> None:
        if not self.time_column:
            rows.write.parquet(commit_dir)
            return
        rows = rows.withColumn("day", utc_day(self.time_column))
        if self._sort_by:
            # Rebalancing coalesces small day partitions and splits large ones across tasks.
            rows = rows.withColumn(
                "shard",
                F.pmod(F.xxhash64(*map(F.expr, self._shard_by)), F.lit(self._shards)),
            )
            rows = (
                rows.hint("rebalance", "day", "shard")
                .drop("shard")
                .sortWithinPartitions("day", *self._sort_by)
            )
        rows.write.partitionBy("day").parquet(commit_dir)

    def _with_days(self, commit: Commit) -> Commit:
        names = (
            list_dir_names(self.spark, self._folder(commit)) if self.time_column else []
        )
        days = (
            [commit.replaces]
            if commit.replaces_day
            else [name[4:] for name in names if name.startswith("day=")]
        )
        if not all(re.fullmatch(r"[1-9]\d{3}-\d\d-\d\d", day) for day in days):
            days = [date.min.isoformat(), date.max.isoformat()]
        return commit._replace(first_day=days[0], last_day=days[-1]) if days else commit

    def _publish(self, commit: Commit) -> None:
        self._log.publish(commit)
        self._commits.append(commit)
