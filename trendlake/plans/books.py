"""Jobs that ingest the order book feed, reconstruct order books and analyze top-of-book prices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators import book, book_replay, feed, frames, ticks
from trendlake.plans import loads, steps
from trendlake.session import materialize
from trendlake.settings import DEFAULT_BOOK_AS_OF, PRODUCTION, Strategy
from trendlake.sources.landing import read_input, repartition_if_small
from trendlake.sources.warehouse import Warehouse


def _load_frame_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = frames.parse_frames(
        repartition_if_small(read_input(spark, data_dir, "raw_frames"))
    )
    return materialize(feed.extract_frame_headers(parsed).drop("payload"))


def decode_book_frames(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode frames into one row per message, for all channels and message types. Malformed frames are quarantined."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    with steps.checked_frames(
        warehouse, warehouse.input("raw_frames").distinct()
    ) as parsed:
        return (
            frames.explode_messages(parsed)
            .withColumn("n_fields", F.json_array_length("msg"))
            .select(
                "frame_id",
                "msg_idx",
                "market",
                "received_at",
                "channel",
                "seq",
                "kind",
                "n_fields",
                "msg",
            )
        )


def subscribed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each frame belongs to its market's subscription, with a drop reason for those that do not."""
    return frames.classify_frames(_load_frame_headers(spark, data_dir))


def feed_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequence gaps in each market's feed and the snapshot that resynchronized the book after each gap."""
    return feed.find_sequence_gaps(_load_frame_headers(spark, data_dir))


def feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency quantiles for book messages, to assess price staleness at decision time."""
    return feed.compute_delay_quantiles(
        frames.parse_frames(read_input(spark, data_dir, "raw_frames").distinct())
    )


def book_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load snapshot levels, deltas and other messages from newly landed frames into ``feed_events`` and return it.

    The result is independent of the order in which files land. If a late-landing frame was received before the stored
    frames, it takes precedence over them for its ``seq`` or its market's subscription.
    """
    return loads.load_feed(Warehouse(spark, data_dir, out_dir)).read()


def book_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recording: str = "book_events",
    as_of: datetime = DEFAULT_BOOK_AS_OF,
) -> DataFrame:
    """Reconstruct each market's full order book at ``as_of``."""
    return book.get_final_levels(
        Warehouse(spark, data_dir, out_dir).read(recording).filter(F.col("ts") <= as_of)
    )


def top_of_book(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recording: str = "book_events",
) -> DataFrame:
    """Return each market's best bid, best ask and level count at the end of the recording."""
    return book.get_final_top_of_book(
        Warehouse(spark, data_dir, out_dir).read(recording)
    )


def top_of_book_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recording: str = "book_events",
) -> DataFrame:
    """Replay book events and overwrite ``replayed_ticks`` with the best bid and ask after each message."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return warehouse.recording("replayed_ticks").replace(
        book_replay.best_prices(warehouse.read(recording))
    )


def level_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recording: str = "book_events",
) -> DataFrame:
    """Write each book level's validity interval, to support point-in-time lookups without a replay."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    history_table = warehouse.table("level_history", book.LEVEL_LIFETIME_SCHEMA)
    return history_table.replace(
        book.compute_level_lifetimes(warehouse.read(recording))
    )


def book_depth(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recording: str = "book_events",
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Compute notional depth within one stop-loss distance of the best prices, at 15-minute intervals."""
    return book.compute_depth_near_top(
        Warehouse(spark, data_dir, out_dir).read(recording), strategy.stop_loss
    )


def snapshot_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recording: str = "book_events",
) -> DataFrame:
    """Reconcile books rebuilt from deltas against each later snapshot, to detect drift caused by lost messages."""
    return book.compute_snapshot_drift(
        Warehouse(spark, data_dir, out_dir).read(recording)
    )


def distinct_levels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recording: str = "book_events",
) -> DataFrame:
    """Estimate the number of distinct price levels per market, per hour and overall, to identify thin books."""
    return book.estimate_level_counts(
        Warehouse(spark, data_dir, out_dir).read(recording)
    )


def quote_spreads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recording: str = "ticks",
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Compute each tick's spread and flag whether it is too wide for entry or exit."""
    return ticks.compute_spreads(
        Warehouse(spark, data_dir, out_dir).read(recording), strategy
    )


def bid_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recording: str = "ticks",
) -> DataFrame:
    """Return the ticks where the best bid changed. Only these can trigger an exit."""
    return ticks.get_bid_changes(Warehouse(spark, data_dir, out_dir).read(recording))


def time_weighted_spread(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recording: str = "ticks",
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Compute how long the spread was within the entry limit, per market and hour."""
    return ticks.compute_hourly_spread_stats(
        Warehouse(spark, data_dir, out_dir).read(recording), strategy
    )


def spread_quantiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recording: str = "ticks",
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Estimate spread quantiles per market and overall, to evaluate the spread limit."""
    return ticks.compute_spread_distribution(
        Warehouse(spark, data_dir, out_dir).read(recording), strategy
    )
