"""Streaming jobs for incoming candles and chart responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.clock import get_time_range
from trendlake.operators import charts, indicators, ratchet, screen
from trendlake.operators.candles import get_latest_candles
from trendlake.plans import history, steps
from trendlake.session import alongside, materialize
from trendlake.settings import PRODUCTION, Strategy
from trendlake.sources.schemas import CANDLE_KEY, CANDLES, SERIES_KEY
from trendlake.sources.warehouse import Warehouse
from trendlake.streaming.runner import (
    DRAIN_OPTIONS,
    StreamOptions,
    read_input_stream,
    run_stream,
)

CYCLES_SCHEMA = "run_at timestamp, entries bigint"
CYCLE_REPORTS_SCHEMA = "run_at timestamp, quote string, average double, target double, confidence double, trade_target double"
CURRENT_INDICATORS_SCHEMA = (
    "base string, quote string, period int, timestamp timestamp, average double, ma_short double, ma_med double, "
    "ma_long double, base_volume_med double, volatility_med double, trending boolean"
)


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = DRAIN_OPTIONS,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Run a refresh cycle for each incoming fetch run: append candles, raise stops and replace the shortlist.

    Runs must arrive complete and in order; late responses for a finished run still append their candles. Every cycle
    publishes its shortlist, even if empty, and raises stops unless a batch job already did so for the same timestamp.
    Return ``cycle_reports``: each cycle's shortlist and the highest stop per traded quote after that cycle.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        cycles_table = warehouse.table("cycles", CYCLES_SCHEMA)
        last_cycle_at = (
            None
            if cycles_table.is_new
            else get_time_range(cycles_table.read(), "run_at")[1]
        )
        with steps.checked_responses(warehouse, batch_df) as responses:
            run_times = None
            for run_times in charts.iter_run_batches(responses, after=last_cycle_at):
                _run_cycles(
                    warehouse,
                    responses.filter(F.col("run_at") <= run_times[-1]),
                    run_times,
                    strategy,
                )
            if run_times is None:
                store = warehouse.candles()
                store.append(steps.find_new_candles(store, responses), run_id)

    run_stream(
        warehouse,
        "refresh",
        read_input_stream(warehouse, "raw_charts", pace),
        process_batch,
        pace,
    )
    return warehouse.table("cycle_reports", CYCLE_REPORTS_SCHEMA).read()


def _run_cycles(
    warehouse: Warehouse,
    responses: DataFrame,
    run_times: list[datetime],
    strategy: Strategy,
) -> None:
    """Run several cycles in one query plan, so processing a backlog does not rescan the history for each cycle."""
    run_id = steps.make_cycle_id(run_times[-1], strategy)
    store = warehouse.candles()
    ledger = warehouse.ledger()
    new_candles = materialize(steps.find_new_candles(store, responses))
    candles = history.read_cycle_candles(
        store, ledger.trades(), run_times, strategy, new_candles
    )
    market_metrics = materialize(
        screen.compute_market_metrics_by_run(candles, run_times, strategy)
    )
    entries = screen.shortlist(market_metrics, strategy).withColumn(
        "run_at", F.col("timestamp")
    )
    applied_ids = ledger.applied(
        {steps.make_cycle_id(run_at, strategy) for run_at in run_times}
    )
    pending_times = [
        run_at
        for run_at in run_times
        if steps.make_cycle_id(run_at, strategy) not in applied_ids
    ]
    prices = market_metrics.filter(F.col("as_of").isin(pending_times))
    trades_by_run = materialize(
        ratchet.raise_by_run(ledger.trades(), prices, run_times, strategy)
    )
    stops = trades_by_run.groupBy("run_at", "quote").agg(
        F.max("target").alias("trade_target")
    )
    run_times_df = warehouse.spark.range(1).select(
        F.explode(F.lit(run_times)).alias("run_at")
    )
    entry_counts = (
        entries.unionByName(run_times_df, allowMissingColumns=True)
        .groupBy("run_at")
        .agg(F.count("quote").alias("entries"))
    )

    warehouse.table("cycle_reports", CYCLE_REPORTS_SCHEMA).append(
        entries.join(stops, ["run_at", "quote"], "full"), run_id
    )
    shortlist = warehouse.shortlist()

    def write_stops(run_at: datetime) -> None:
        if run_at in pending_times:
            raised_stops = trades_by_run.filter(
                (F.col("run_at") == run_at) & F.isnotnull("stored_target")
            )
            steps.write_raised_stops(ledger, raised_stops, run_at, strategy)

    for run_at in run_times:
        with alongside(warehouse.spark, write_stops, run_at) as stops_future:
            shortlist.publish(
                entries.filter(F.col("run_at") == run_at),
                run_at,
                check=lambda _: stops_future.result(),
            )
    store.append(new_candles)
    warehouse.table("cycles", CYCLES_SCHEMA).append(entry_counts, run_id)


def stream_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = DRAIN_OPTIONS,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Upsert the latest indicators for each series into ``indicators``. Candles may arrive out of order.

    The state holds the latest long window of candles per series. Older candles cannot affect the result, however
    late they arrive.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    indicators_table = warehouse.keyed_table(
        "indicators", CURRENT_INDICATORS_SCHEMA, SERIES_KEY
    )
    state = warehouse.keyed_table(
        "state/indicator_frames", f"{CANDLES}, age int", SERIES_KEY
    )

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        candles = materialize(batch_df, spark)
        if not state.is_new:
            state_df = (
                state.read()
                .drop("age")
                .join(
                    candles.select(*SERIES_KEY).distinct(),
                    list(SERIES_KEY),
                    "left_semi",
                )
            )
            candles = state_df.unionByName(
                candles.join(state_df, list(CANDLE_KEY), "left_anti")
            )
        window_df = state.upsert(
            get_latest_candles(candles, SERIES_KEY, strategy.long_rows).distinct(),
            run_id,
        )
        trending = F.coalesce(indicators.trending(), F.lit(False))
        indicators_table.upsert(
            indicators.aggregate_by_age(window_df, SERIES_KEY, strategy).withColumn(
                "trending", trending
            ),
            run_id,
        )

    run_stream(
        warehouse,
        "indicators",
        read_input_stream(warehouse, "candles", pace),
        process_batch,
        pace,
    )
    return indicators_table.read()
