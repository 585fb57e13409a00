"""Streaming window aggregations, sessionization and signal-to-quote joins over the live feed.

Rows may arrive out of order, duplicated, and arbitrarily late. Keeping every row in a state store would not scale,
and a watermark would drop late data. The jobs therefore archive narrow rows, and each micro-batch recomputes only
the results it can affect. Archives and results are partitioned by day, so a batch touches only the relevant partitions.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.clock import (
    MAX_EPOCH_MILLIS,
    QUARTER_HOUR,
    collect_distinct_days,
    floor_time,
    from_micros,
    add_duration,
    get_time_range,
    utc_day,
)
from trendlake.functions.prices import market_name
from trendlake.operators import feed, frames, ticks, trade_ticks
from trendlake.operators.admission import ENTRY_KEY
from trendlake.session import materialize, materialize_for_join
from trendlake.settings import PRODUCTION, Strategy
from trendlake.sources.keyed_table import KeyedTable
from trendlake.sources.landing import repartition_if_small
from trendlake.sources.table import Table
from trendlake.sources.warehouse import Warehouse
from trendlake.streaming.runner import (
    DRAIN_OPTIONS,
    StreamOptions,
    read_input_stream,
    run_stream,
)

QUOTES_SCHEMA = (
    "market string, seq bigint, msg_idx int, ts timestamp, bid double, ask double"
)
FRAME_TIMES_SCHEMA = "frame_id bigint, market string, received_at timestamp"
FRAME_HEADERS_SCHEMA = (
    f"{FRAME_TIMES_SCHEMA}, payload string, shape string, messages int, snapshots int"
)
BARS_SCHEMA = (
    "market string, bar_start timestamp, open double, high double, low double, close double, "
    "n_ticks bigint, wide_ticks bigint"
)
HEALTH_SCHEMA = (
    "market string, window_start timestamp, frames bigint, heartbeats bigint, malformed bigint, "
    "messages bigint, snapshots bigint"
)
SESSIONS_SCHEMA = "market string, first_at timestamp, last_at timestamp, frames bigint"
ENTRY_OPPORTUNITIES_SCHEMA = (
    "quote string, timestamp timestamp, n_ticks bigint, n_enterable bigint, first_enterable_at timestamp, "
    "best_ask double"
)


def _filter_to_time_buckets(
    rows: DataFrame, time_column: str, buckets: DataFrame, seconds: int
) -> DataFrame:
    bucketed_rows = rows.withColumn("cell", floor_time(time_column, seconds))
    return bucketed_rows.join(buckets, ["market", "cell"], "left_semi").drop("cell")


def _refresh_windows(
    batch: DataFrame,
    run_id: str,
    archive: Table,
    windows: KeyedTable,
    seconds: int,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Archive a batch, recompute and upsert the affected windows, and return the archived batch.

    ``aggregate`` must return windows of length ``seconds`` with a ``market`` column. The time column of ``windows``
    holds the window start.
    """
    is_first_batch = archive.is_new
    time_column = archive.time_column
    archived_batch = archive.append(batch, run_id)
    if is_first_batch:
        updates = aggregate(archived_batch.distinct())
    else:
        # A row's windows start in its own time bucket or the previous one, and end no later than the next bucket.
        batch_buckets = materialize_for_join(
            archived_batch.select(
                "market", floor_time(time_column, seconds).alias("cell")
            ).distinct()
        )
        prev_buckets, next_buckets = (
            batch_buckets.withColumn(
                "cell", add_duration("cell", timedelta(seconds=offset))
            )
            for offset in (-seconds, seconds)
        )
        start_buckets = batch_buckets.union(prev_buckets)
        input_buckets = batch_buckets.union(prev_buckets).union(next_buckets)
        bucket_end = add_duration("cell", timedelta(seconds=seconds, microseconds=-1))
        archived_rows = archive.read_days(
            collect_distinct_days(
                input_buckets,
                F.explode(F.sequence(utc_day("cell"), utc_day(bucket_end))),
            )
        )
        input_rows = _filter_to_time_buckets(
            archived_rows, time_column, input_buckets, seconds
        )
        updates = _filter_to_time_buckets(
            aggregate(input_rows.distinct()),
            windows.time_column,
            start_buckets,
            seconds,
        )
    windows.upsert(updates, run_id)
    return archived_batch


def stream_tick_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = DRAIN_OPTIONS,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Aggregate live ticks into 15-minute OHLC bid bars in ``tick_bars``, updating them when late ticks arrive."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    bars = warehouse.keyed_table(
        "tick_bars", BARS_SCHEMA, ["market", "bar_start"], time_column="bar_start"
    )
    archive = warehouse.table("state/bar_ticks", QUOTES_SCHEMA, time_column="ts")
    quotes = ticks.select_quotes(read_input_stream(warehouse, "ticks", pace))

    def aggregate_bars(distinct_quotes: DataFrame) -> DataFrame:
        return ticks.build_bid_bars(distinct_quotes, strategy, QUARTER_HOUR)

    def process_batch(batch: DataFrame, run_id: str) -> None:
        _refresh_windows(batch, run_id, archive, bars, QUARTER_HOUR, aggregate_bars)

    run_stream(warehouse, "bars", quotes, process_batch, pace)
    return bars.read()


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = DRAIN_OPTIONS,
) -> DataFrame:
    """Count traffic per market over 30-minute sliding windows in ``feed_health``, and quarantine malformed frames."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    health = warehouse.keyed_table(
        "feed_health",
        HEALTH_SCHEMA,
        ["market", "window_start"],
        time_column="window_start",
    )
    archive = warehouse.table(
        "state/frame_headers", FRAME_HEADERS_SCHEMA, time_column="received_at"
    )

    def process_batch(batch: DataFrame, run_id: str) -> None:
        headers = feed.extract_frame_headers(
            frames.parse_frames(repartition_if_small(batch))
        )
        archived_batch = _refresh_windows(
            headers,
            run_id,
            archive,
            health,
            feed.HEALTH_WINDOW_SECONDS,
            feed.traffic_windows,
        )
        warehouse.reject("raw_frames", frames.get_malformed_frames(archived_batch))

    run_stream(
        warehouse,
        "health",
        read_input_stream(warehouse, "raw_frames", pace),
        process_batch,
        pace,
    )
    return health.read()


def stream_feed_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = DRAIN_OPTIONS,
    max_silence: int = feed.MAX_SILENCE_SECONDS,
) -> DataFrame:
    """Group each market's frames into connection sessions and upsert them into ``feed_sessions``.

    A gap of more than ``max_silence`` seconds ends a session, unless a late-arriving frame bridges it.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    key_columns = ["market", "last_at"]
    max_gap = timedelta(seconds=max_silence)
    sessions = warehouse.keyed_table(
        "feed_sessions",
        SESSIONS_SCHEMA,
        key_columns,
        time_column="last_at",
        exists="frames > 0",
    )
    processed_frames = warehouse.table(
        "state/session_frames", FRAME_TIMES_SCHEMA, time_column="received_at"
    )

    def process_batch(batch: DataFrame, run_id: str) -> None:
        new_frames = processed_frames.append_new(
            batch.distinct(), ["frame_id", "received_at"], run_id
        )
        time_bounds = new_frames.groupBy("market").agg(
            add_duration(F.min("received_at"), -max_gap).alias("reach_from"),
            add_duration(F.max("received_at"), max_gap).alias("reach_to"),
        )
        recent_sessions = sessions.read(
            (
                get_time_range(time_bounds, "reach_from")[0],
                from_micros(MAX_EPOCH_MILLIS * 1000),
            )
        )
        candidate_sessions = recent_sessions.join(time_bounds, "market").filter(
            "last_at >= reach_from AND first_at <= reach_to"
        )
        candidate_sessions = candidate_sessions.select(recent_sessions.columns)
        merged_sessions = materialize(
            feed.extend_sessions(candidate_sessions, new_frames, max_silence)
        )
        tombstones = candidate_sessions.join(
            merged_sessions, key_columns, "left_anti"
        ).withColumn("frames", F.lit(0))
        sessions.upsert(
            merged_sessions.subtract(candidate_sessions).unionByName(tombstones), run_id
        )

    run_stream(
        warehouse,
        "sessions",
        read_input_stream(warehouse, "raw_frames", pace).drop("payload"),
        process_batch,
        pace,
    )
    return sessions.read()


def stream_signal_quotes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = DRAIN_OPTIONS,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Join incoming shortlist entries to subsequent quotes, and upsert the results into ``entry_chances``.

    Both streams are unioned into one archive, and each entry defines a window that starts at its timestamp.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    opportunities = warehouse.keyed_table(
        "entry_chances", ENTRY_OPPORTUNITIES_SCHEMA, ENTRY_KEY, time_column="timestamp"
    )
    archive = warehouse.table(
        "state/signal_quotes",
        f"{QUOTES_SCHEMA}, quote string, target double",
        time_column="ts",
    )
    market = market_name(F.lit(strategy.base)).alias("market")
    entries = read_input_stream(warehouse, "shortlist_entries", pace).select(
        market, F.col("timestamp").alias("ts"), "quote", "target"
    )
    quotes_and_entries = ticks.filter_two_sided(
        read_input_stream(warehouse, "ticks", pace)
    ).unionByName(entries, allowMissingColumns=True)

    def aggregate_opportunities(rows: DataFrame) -> DataFrame:
        entry_rows = rows.filter(F.isnotnull("quote")).withColumnRenamed(
            "ts", "timestamp"
        )
        return trade_ticks.count_entry_opportunities(entry_rows, rows, strategy).select(
            "*", market
        )

    def process_batch(batch: DataFrame, run_id: str) -> None:
        _refresh_windows(
            batch,
            run_id,
            archive,
            opportunities,
            strategy.admission_seconds,
            aggregate_opportunities,
        )

    run_stream(warehouse, "signal_quotes", quotes_and_entries, process_batch, pace)
    return opportunities.read()
