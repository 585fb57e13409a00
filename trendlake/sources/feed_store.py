"""Storage for the decoded order book feed. Results are independent of file arrival order.

Frames are accepted based on which was received first, and a late-arriving file can change that. Events from every
channel are therefore stored with a reference to their source frame. A channel change updates one row of ``channels``,
and a frame superseded by an earlier one with the same ``seq`` gets one row in ``retractions``. Stored events are never
rewritten.
"""

from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.sources.schemas import BOOK_EVENTS, MESSAGE_KEY, parse_column_types
from trendlake.sources.table import Table

# Colocate a market's consecutive frames in one file so partial aggregation reduces shuffle size.
# A high-volume market spans many such sequence ranges.
FEED_LAYOUT = {
    "time_column": "ts",
    "sort_by": MESSAGE_KEY,
    "shards": 32,
    "shard_by": ("market", "seq div 1024"),
}
_ARRIVAL_SCHEMA = "channel bigint, received_at timestamp, frame_id bigint"
# The ``seq`` range written by each load, per channel and day.
_EXTENTS_SCHEMA = "channel bigint, day date, first_seq bigint, last_seq bigint, last_ts timestamp, snapshot_seq bigint"
# Per-market load summary. If a load revised history: the first affected ``seq`` and the first load to reach it.
_LOADS_SCHEMA = "frames bigint, channel_before bigint, channel bigint, revised_seq bigint, revised_load int"


class FeedStore:
    """The feed tables. A load commits by writing ``channels`` last; until then, all of its rows are ignored."""

    def __init__(self, spark: SparkSession, base_dir: str):
        def make_state_table(name: str, schema: str) -> Table:
            return Table(
                spark,
                f"{base_dir}/state/feed_{name}",
                f"load_no int, market string, {schema}",
            )

        self.channels = make_state_table("channels", _ARRIVAL_SCHEMA)
        self.retractions = make_state_table(
            "retractions", "seq bigint, frame_id bigint"
        )
        self.extents = make_state_table("extents", _EXTENTS_SCHEMA)
        self.loads = make_state_table("loads", _LOADS_SCHEMA)
        self.events = Table(
            spark,
            f"{base_dir}/feed_events",
            f"{BOOK_EVENTS}, {_ARRIVAL_SCHEMA}, load_no int",
            **FEED_LAYOUT,
        )

    @cached_property
    def load_no(self) -> int:
        """The 1-based number of the last completed load, or 0 if there is none."""
        return (
            0
            if self.channels.is_new
            else (self.channels.read().select("load_no").first() or [0])[0]
        )

    def completed(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("load_no") <= self.load_no)

    def subscribed(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows from completed loads on each market's subscribed channel."""
        return self.completed(df).join(
            self.channels.read(), ["market", "channel"], "left_semi"
        )

    def read(self) -> DataFrame:
        """Read the accepted order book events."""
        return (
            self.subscribed(self.every_channel())
            .filter(F.isnotnull("kind"))
            .select(*parse_column_types(BOOK_EVENTS))
        )

    def every_channel(
        self, days: Collection[date] | None = None, first_load: int = 0
    ) -> DataFrame:
        """Read events from the first frame per channel and ``seq``, optionally only on ``days`` from ``first_load`` on.

        A frame without messages has one row with a null ``kind``, since it still consumes its ``seq``.
        """
        events = self.completed(
            self.events.read() if days is None else self.events.read_days(days)
        )
        retractions = self.completed(self.retractions.read())
        return events.filter(F.col("load_no") >= first_load).join(
            retractions, "frame_id", "left_anti"
        )

    def loads_after(self, load_no: int) -> DataFrame:
        return self.completed(self.loads.read()).filter(F.col("load_no") > load_no)
