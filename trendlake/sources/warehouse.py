"""Catalog of the input and output tables used by the jobs."""

import uuid
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.session import create_scratch_dir
from trendlake.sources import schemas
from trendlake.sources.candle_store import CandleStore
from trendlake.sources.feed_store import FEED_LAYOUT, FeedStore
from trendlake.sources.keyed_table import KeyedTable
from trendlake.sources.landing import has_input, read_input
from trendlake.sources.ledger_store import Ledger, TradeEvents
from trendlake.sources.shortlist_store import Shortlist
from trendlake.sources.table import Table

# Schemas of the recordings derived by jobs. ``seq`` values are not comparable across recordings.
RECORDINGS = {
    "feed_events": schemas.BOOK_EVENTS,
    "replayed_ticks": schemas.TICKS,
    "live_ticks": schemas.TICKS,
}
# Deduplication keys. The first column of each is the timestamp used to partition the quarantine table by day.
_QUARANTINE_KEYS = {
    "raw_tickers": ["run_at", "fetch_id"],
    "raw_charts": ["run_at", "fetch_id"],
    "raw_frames": ["received_at", "frame_id"],
    "trade_changes": ["changed_at", "trade_id", "version"],
}


class Warehouse:
    """Access to the read-only input tables in ``data_dir`` and the output tables in ``out_dir``.

    The candle, ledger, shortlist and read log tables use the corresponding inputs, if present, as initial data
    without copying them. Without ``out_dir``, a job is a dry run that writes to a scratch directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._out_dir = out_dir
        self._making_folder = Lock()

    @property
    def folder(self) -> str:
        with self._making_folder:
            if self._out_dir is None:
                self._out_dir = create_scratch_dir(self.spark)
        return self._out_dir

    def input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def read(self, name: str) -> DataFrame:
        """Read the current candles, trades or a derived recording by name. Other names resolve to input tables."""
        if name == "feed_events":
            self._existing((feed := self.feed()).channels)
            return feed.read()
        if name in RECORDINGS:
            return self._existing(self.recording(name)).read()
        table_factories = {"candles": self.candles, "trades": self.ledger}
        if (
            name not in table_factories
            or self._out_dir is None
            or (table := table_factories[name]()).is_new
        ):
            return self.input(name)
        return table.all_trades() if isinstance(table, Ledger) else table.read()

    def table(self, name: str, schema: str, **options) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, **options)

    def keyed_table(
        self, name: str, schema: str, key_columns: Sequence[str], **options
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, key_columns, **options
        )

    def candles(self) -> CandleStore:
        return CandleStore(
            self.spark, f"{self.folder}/candles", self._opening("candles")
        )

    def stored_candles(self) -> CandleStore:
        """Return the candle store, raising ``FileNotFoundError`` if it has no commits or initial data."""
        return self._existing(self.candles())

    def ledger(self) -> Ledger:
        return Ledger(self.spark, self.folder, self._opening("trades"))

    def trade_events(self) -> TradeEvents:
        return TradeEvents(self.ledger())

    def stop_history(self) -> KeyedTable:
        return self.keyed_table("stop_history", schemas.STOP_HISTORY, ["id"])

    def shortlist(self) -> Shortlist:
        return Shortlist(
            self.spark, f"{self.folder}/shortlist", self._opening("shortlist_entries")
        )

    def shortlist_inserts(self) -> Table:
        """Return the table of manual entries, which supplement the shortlist until the next snapshot.

        Rejected entries have a ``reason``.
        """
        return self.table(
            "shortlist_inserts",
            f"{schemas.SHORTLIST}, reason string",
            time_column="timestamp",
        )

    def shortlist_reads(self, with_landed: bool = True) -> Table:
        initial_df = self._opening("shortlist_reads") if with_landed else None
        return self.table(
            "shortlist_reads",
            schemas.SHORTLIST_READS,
            opening=initial_df,
            time_column="timestamp",
        )

    def shortlist_validity(self) -> Table:
        schema = f"{schemas.SHORTLIST}, between_runs boolean, fate string, valid_to timestamp, reason string"
        return self.table(
            "shortlist_validity", schema, time_column="timestamp", sort_by=["timestamp"]
        )

    def feed(self) -> FeedStore:
        return FeedStore(self.spark, self.folder)

    def recording(self, name: str) -> Table:
        """Return the named table of derived ticks."""
        return self.table(name, schemas.TICKS, **FEED_LAYOUT)

    def quarantine(self, source: str) -> Table:
        """Return the quarantine table for the input ``source``, which stores each rejected row with its ``reason``."""
        schema = f"{schemas.INPUTS[source]}, reason string"
        return self.table(
            f"quarantine/{source}", schema, time_column=_QUARANTINE_KEYS[source][0]
        )

    def reject(
        self, source: str, rows: DataFrame, reason_column: str = "reason"
    ) -> None:
        """Quarantine ``rows`` from ``source`` with a non-null ``reason_column``, skipping any already quarantined."""
        table = self.quarantine(source)
        rejected_df = (
            rows.withColumn("reason", F.col(reason_column))
            .filter(F.isnotnull("reason"))
            .select(table.columns)
        )
        table.append_new(rejected_df.distinct(), _QUARANTINE_KEYS[source])

    def new_model_dir(self, name: str) -> str:
        return f"{self.folder}/models/{name}/{uuid.uuid4().hex}"

    def _existing(self, table: Table) -> Table:
        if table.is_new:
            raise FileNotFoundError(
                f"{table.path} has not been written, and {self.data_dir} has nothing in its place"
            )
        return table

    def _opening(self, name: str) -> DataFrame | None:
        return self.input(name) if has_input(self.spark, self.data_dir, name) else None
