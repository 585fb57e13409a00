"""The trade ledger: the live table, the archive of ended trades, and the logs committed with ledger writes."""

from collections.abc import Mapping
from contextlib import ExitStack, suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.clock import EPOCH, collect_distinct_days, utc_day
from trendlake.session import alongside, materialize
from trendlake.sources import schemas
from trendlake.sources.commit_log import NOTHING, ConcurrentWriteError
from trendlake.sources.keyed_table import KeyedTable
from trendlake.sources.table import DayRange, Table, make_sub_run_id

# Trade columns plus metadata: the removal reason, the source shortlist run, the tracking state (recording, feed load
# and offset), and the change-log version that last set each column.
RECORDS_SCHEMA = (
    f"{schemas.TRADES}, removed string, listed_at timestamp, since timestamp, last_bid double, paused boolean, "
    "recording string, feed_load int, last_seq bigint, last_msg_idx int, "
    f"versions struct<{','.join(f'{name}:int' for name in schemas.TRADE_VALUE_COLUMNS)}>"
)
_OUTCOME_TYPE = (
    "struct<status:string,open_at:timestamp,open:double,target:double,highest_bid:double,updated_at:timestamp,"
    "close_at:timestamp,close:double>"
)
# Log name -> (schema, partition time column). Every row also stores the ledger ``version`` that its write produced.
_LOG_TABLES = {
    "trade_events": (schemas.TRADE_EVENTS, "ts"),
    "raise_runs": ("base string, period int, timestamp timestamp", None),
    "trade_replays": (
        f"id bigint, market string, load_no int, rewound_to int, old {_OUTCOME_TYPE}, new {_OUTCOME_TYPE}",
        None,
    ),
    "savepoints": (
        f"{RECORDS_SCHEMA}, market string, taken_at int, load_no int, reached_seq bigint",
        None,
    ),
}


class Ledger(KeyedTable):
    """The live table of unarchived trades. Deleted and rejected trades store the reason in ``removed``.

    Stop raises, admission and tracking only need this table. Updating an archived trade brings it back to the live
    table, and a live record always takes precedence over an archived record with the same id.
    """

    def __init__(self, spark: SparkSession, base_dir: str, opening: DataFrame | None):
        super().__init__(
            spark, f"{base_dir}/ledger", RECORDS_SCHEMA, ["id"], opening=opening
        )
        self._parent = base_dir

    def trades(self) -> DataFrame:
        """Return the live records, excluding removed trades."""
        return self.read().filter(F.isnull("removed"))

    def all_records(self, near: DataFrame | None = None) -> DataFrame:
        """Return live and archived records, with ``ended_at`` populated for the archived ones.

        ``near`` restricts the archive scan to its id range. Ids increase over time, so this skips most row groups.
        """
        live_df = self.read().withColumn("ended_at", F.lit(None).cast("timestamp"))
        if (archive := self._archive()).is_new:
            return live_df
        archived_df = (
            archive.read() if near is None else _read_archive_in_id_range(archive, near)
        )
        return live_df.unionByName(archived_df.join(live_df, "id", "left_anti"))

    def all_trades(self) -> DataFrame:
        """Return live and archived trades, excluding removed trades and metadata columns."""
        return (
            self.all_records()
            .filter(F.isnull("removed"))
            .select("id", *schemas.TRADE_VALUE_COLUMNS)
        )

    def issued_ids(self) -> DataFrame:
        """Return the live ids and the stored high-water mark. Their maximum is the highest id ever issued."""
        return self.read().select("id").union(self._last_id().read())

    def log(self, name: str) -> "WriteAheadLog":
        schema, time_column = _LOG_TABLES[name]
        return WriteAheadLog(
            self, f"{self._parent}/{name}", f"{schema}, version int", time_column
        )

    def write(
        self, records: DataFrame, rows_by_log: Mapping[str, DataFrame], run_id: str
    ) -> None:
        """Atomically upsert ``records`` and append rows to the named logs, as a sub-run of ``run_id``."""
        attempt_id = make_sub_run_id(run_id)
        logs = [self.log(name) for name in rows_by_log]
        versioned_dfs = (
            df.withColumn("version", F.lit(self.version + 1))
            for df in rows_by_log.values()
        )
        with ExitStack() as stack:
            contexts = (
                alongside(self.spark, log.propose, df, attempt_id)
                for log, df in zip(logs, versioned_dfs)
            )
            futures = list(map(stack.enter_context, contexts))
            self.upsert(
                records,
                attempt_id,
                check=lambda _: [future.result() for future in futures],
            )
        # Every earlier attempt has now either committed to the ledger or lost the race, so compaction is safe.
        for log in logs:
            with suppress(ConcurrentWriteError):
                log.fold()

    def archive(self, has_ended: Column) -> None:
        """Move records matching ``has_ended`` to the archive, partitioned by the UTC day of ``ended_at()``.

        Records are removed from the live table last, so a failure at any step loses no data and readers see no
        duplicates.
        """
        archive = self._archive()
        should_archive = has_ended.eqNullSafe(True)
        ended_df = materialize(
            self.read().filter(should_archive).withColumn("ended_at", ended_at())
        )
        if not archive.is_new:
            stale_df = _read_archive_in_id_range(archive, ended_df).join(
                ended_df, "id", "left_semi"
            )
            for day in collect_distinct_days(stale_df, utc_day("ended_at")):
                archive.replace(
                    archive.read_days({day}).join(ended_df, "id", "left_anti"), day=day
                )
        if not ended_df.isEmpty():
            with alongside(
                self.spark,
                self._last_id().replace,
                self.issued_ids().agg(F.max("id").alias("id")),
            ):
                archive.append(ended_df)
        elif not self._upserts():
            return
        self.replace(self.read().filter(~should_archive).hint("rebalance"))

    def _archive(self) -> Table:
        schema = f"{RECORDS_SCHEMA}, ended_at timestamp"
        return Table(
            self.spark,
            f"{self.path}_archive",
            schema,
            time_column="ended_at",
            sort_by=["id"],
        )

    def _last_id(self) -> Table:
        return Table(self.spark, f"{self.path}_last_id", "id bigint")

    def _conform(self, rows: DataFrame) -> DataFrame:
        return super()._conform(_add_missing_columns(rows, self.columns))


class WriteAheadLog(Table):
    """A log whose rows are staged before a ledger write and become visible once that attempt commits to the ledger."""

    def __init__(self, ledger: Ledger, path: str, schema: str, time_column: str | None):
        super().__init__(ledger.spark, path, schema, time_column=time_column)
        self._ledger = ledger

    def propose(self, rows: DataFrame, attempt_id: str) -> None:
        self._commit(_add_missing_columns(rows, self.columns), attempt_id, NOTHING)

    def _current(self, day_range: DayRange | None) -> DataFrame:
        attempt_ids = {
            commit.run for commit in self._live_commits() if commit.replaces == NOTHING
        }
        uncommitted = attempt_ids - self._ledger.applied(attempt_ids)
        return Table._current(
            self._view(
                [commit for commit in self._commits if commit.run not in uncommitted]
            ),
            day_range,
        )


class TradeEvents:
    """A view of the trade event log that excludes events rolled back by a later replay."""

    def __init__(self, ledger: Ledger):
        self._events = ledger.log("trade_events")
        self._replays = ledger.log("trade_replays")

    def read(self) -> DataFrame:
        events = self._events.read()
        replays = self._replays.read()
        is_rolled_back = (events["version"] > replays["rewound_to"]) & (
            events["version"] < replays["version"]
        )
        return events.join(
            replays, (events["id"] == replays["id"]) & is_rolled_back, "left_anti"
        )


def ended_at() -> Column:
    """Return a trade's close time or, if it was removed instead, its last update time (the epoch if missing)."""
    return F.coalesce(
        "close_at",
        F.when(F.isnotnull("removed"), F.coalesce("updated_at", F.lit(EPOCH))),
    )


def _read_archive_in_id_range(archive: Table, ids_df: DataFrame) -> DataFrame:
    return archive.read().filter(
        F.col("id").between(*ids_df.agg(F.min("id"), F.max("id")).first())
    )


def _add_missing_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add missing ``columns`` as nulls, so writers only need to supply the columns they populate."""
    return rows.withColumns(
        dict.fromkeys(set(columns).difference(rows.columns), F.lit(None))
    )
