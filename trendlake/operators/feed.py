"""Order-book feed health metrics: sequence gaps, late frames, latency, traffic and activity sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.clock import (
    MICROS_PER_SECOND,
    QUARTER_HOUR,
    floor_time,
    time_bucket,
)
from trendlake.operators.frames import (
    ARRIVAL_ORDER,
    explode_messages,
    get_accepted_frames,
    snapshot_count,
    get_subscribed_channels,
)
from trendlake.operators.slices import Slices, running_max, nearest_non_null
from trendlake.session import materialize_for_join

HEALTH_WINDOW_SECONDS = 1800
MAX_SILENCE_SECONDS = 120


def extract_frame_headers(frames: DataFrame) -> DataFrame:
    """Replace each parsed frame's message array with counts of its ``messages`` and ``snapshots``."""
    return frames.withColumns(
        {"snapshots": snapshot_count(), "messages": F.array_size("messages")}
    )


def find_sequence_gaps(headers: DataFrame) -> DataFrame:
    """Find each range of missing ``seq`` values between accepted frames, and the snapshot that restored the book."""
    snapshot = F.when(F.col("snapshots") > 0, F.struct("seq", "received_at"))
    slices = Slices(headers.filter(F.isnotnull("seq")), ["market"], ["seq"])
    with_next = slices.running(
        get_accepted_frames(headers),
        backwards=True,
        next_seq=nearest_non_null("seq"),
        repair=nearest_non_null(snapshot),
    )
    return with_next.filter(F.col("next_seq") > F.col("seq") + 1).select(
        "market",
        (F.col("seq") + 1).alias("first_missing"),
        (F.col("next_seq") - 1).alias("last_missing"),
        (F.col("next_seq") - F.col("seq") - 1).alias("n_missing"),
        F.col("repair.seq").alias("repaired_seq"),
        F.col("repair.received_at").alias("repaired_at"),
    )


def flag_late_frames(frames: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Deduplicate data frames on each market's channel and flag as ``late`` any that follow an equal or higher ``seq``.

    ``subscriptions`` holds each market's state from previous batches; see ``get_subscription_state``.
    """
    market_state = materialize_for_join(
        get_subscribed_channels(frames)
        .withColumnRenamed("channel", "first_channel")
        .join(subscriptions, "market", "left")
        .select(
            "market",
            F.coalesce("channel", "first_channel").alias("channel"),
            "last_seq",
            "last_frame_id",
        )
    )
    slices = Slices(frames, ["market"], ARRIVAL_ORDER)
    subscribed_frames = frames.join(market_state, ["market", "channel"]).filter(
        "frame_id IS DISTINCT FROM last_frame_id"
    )
    with_max_seq = slices.running(
        slices.distinct(subscribed_frames), top_seq=running_max("seq")
    )
    is_late = F.coalesce(
        F.col("seq") <= F.greatest("top_seq", "last_seq"), F.lit(False)
    )
    return with_max_seq.select(*frames.columns, is_late.alias("late"))


def get_subscription_state(on_time_frames: DataFrame) -> DataFrame:
    """Return the latest sequence number and frame ID per market and channel in ``on_time_frames``."""
    aggregations = (
        F.max("seq").alias("last_seq"),
        F.max_by("frame_id", "seq").alias("last_frame_id"),
    )
    return on_time_frames.groupBy("market", "channel").agg(*aggregations)


def compute_delay_quantiles(frames: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Compute message latency percentiles in milliseconds per 15-minute bucket from deduplicated ``frames``."""
    delay_ms = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / 1000
    return (
        explode_messages(frames)
        .filter(F.col("sent_at").isNotNull())
        .groupBy(floor_time("received_at", QUARTER_HOUR).alias("bucket"))
        .agg(
            F.count("*").alias("n_messages"),
            F.max(delay_ms).alias("max_ms"),
            F.percentile_approx(delay_ms, [0.5, 0.9, 0.99], accuracy).alias("p"),
        )
        .selectExpr(
            "bucket",
            "n_messages",
            "max_ms",
            "p[0] AS p50_ms",
            "p[1] AS p90_ms",
            "p[2] AS p99_ms",
        )
    )


def traffic_windows(headers: DataFrame) -> DataFrame:
    """Count traffic per market from deduplicated ``headers``, in 30-minute windows sliding every 15 minutes."""
    window = F.window(
        "received_at", f"{HEALTH_WINDOW_SECONDS} seconds", f"{QUARTER_HOUR} seconds"
    )
    counts = {
        "frames": F.count("*"),
        "heartbeats": F.count_if(F.col("shape") == "heartbeat"),
        "malformed": F.count_if(F.col("shape") == "malformed"),
        "messages": F.coalesce(F.sum("messages"), F.lit(0)),
        "snapshots": F.coalesce(F.sum("snapshots"), F.lit(0)),
    }
    return (
        headers.groupBy("market", window)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select("market", F.col("window.start").alias("window_start"), *counts)
    )


def extend_sessions(
    sessions: DataFrame, frames: DataFrame, max_gap_seconds: int = MAX_SILENCE_SECONDS
) -> DataFrame:
    """Add ``frames`` to the existing ``sessions``, merging any sessions they bridge.

    ``frames`` must be deduplicated and not already counted in ``sessions``. Frames in the same time bucket of
    ``max_gap_seconds`` always share a session, so each bucket is pre-aggregated to one row.
    """
    buckets = frames.groupBy("market", time_bucket("received_at", max_gap_seconds)).agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.count("*").alias("frames"),
    )
    intervals = sessions.unionByName(buckets.select(sessions.columns))
    slices = Slices(intervals, ["market"], ["first_at", "last_at", "frames"])
    with_previous_end = slices.running(
        slices.tag(intervals), heard_until=running_max("last_at")
    )
    continues_session = (
        F.unix_micros("first_at") - F.unix_micros("heard_until")
        <= max_gap_seconds * MICROS_PER_SECOND
    )
    session_start = F.when(continues_session, None).otherwise(F.col("first_at"))
    return (
        slices.running(
            with_previous_end, inclusive=True, opened_at=running_max(session_start)
        )
        .groupBy("market", F.col("opened_at").alias("first_at"))
        .agg(F.max("last_at").alias("last_at"), F.sum("frames").alias("frames"))
    )
