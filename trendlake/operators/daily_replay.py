"""Tune strategy parameters by backtesting each day of recorded ticks independently.

Each day starts with no open trades, so all days and parameter sets run in parallel, with each (market, day) treated
as a separate market. Signals are simulated once per stop distance, and each parameter set then selects the trades it
would have made.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.clock import DAY, add_duration, time_bucket, utc_day
from trendlake.operators import ratchet, tracking, tuning
from trendlake.operators.admission import admit_non_overlapping
from trendlake.operators.candles import filter_by_quotes, filter_traded_series
from trendlake.session import materialize, materialize_for_join
from trendlake.settings import Strategy
from trendlake.sources.schemas import parse_column_types

_PARAM_SCHEMA = "short_rows int, long_rows int, min_turnover double, max_volatility double, stop_bps int"
PARAM_COLUMNS = tuple(parse_column_types(_PARAM_SCHEMA))
SCORE_SCHEMA = f"day date, {_PARAM_SCHEMA}, trades bigint, gain double"
SELECTION_SCHEMA = f"day date, {_PARAM_SCHEMA}, train_gain double, test_trades bigint, test_gain double"
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ParameterGrid:
    """Parameter values for the grid search. Moving average row counts exclude the latest candle."""

    short_rows: tuple[int, ...] = (5, 10)
    long_rows: tuple[int, ...] = (100, 200)
    gates: tuple[tuple[float, float], ...] = (
        (3000.0, 0.04),
        (6000.0, 0.02),
    )  # (min turnover, max volatility)
    stops_bps: tuple[int, ...] = (50, 100)


def compute_daily_scores(
    candles: DataFrame,
    ticks: DataFrame,
    time_range: tuple[datetime, datetime],
    grid: ParameterGrid,
    strategy: Strategy,
) -> DataFrame:
    """Count entered ``trades`` and sum their ``gain`` per parameter set and day in a ``time_range`` of whole UTC days.

    A candle becomes available at the end of its period. Trades still open at midnight are valued at their last bid.
    """
    window_sizes = [
        (short + 1, strategy.medium_rows, long + 1)
        for short, long in product(grid.short_rows, grid.long_rows)
    ]
    signals = tuning.generate_signals(
        candles, tuning.Grid(tuple(window_sizes), *zip(*grid.gates)), strategy
    )
    signals = materialize(
        signals.withColumn("day", utc_day("timestamp")).filter(
            F.col("timestamp").between(*time_range)
        )
    )
    outcomes = materialize(
        _simulate_signals(signals, candles, ticks, time_range, grid, strategy)
    )
    candidates = (
        outcomes.select("*", F.inline("frames"))
        .withColumns({name: F.col(name) - 1 for name in ("short_rows", "long_rows")})
        .select("*", _explode_filter_thresholds(grid))
        .filter("base_volume_med > min_turnover AND volatility_med < max_volatility")
        .select("day", *PARAM_COLUMNS, "market", "timestamp", "ended_at", "gain")
    )
    admitted = admit_non_overlapping(
        candidates, [*PARAM_COLUMNS, "market"], "timestamp", F.col("ended_at")
    )

    days = F.sequence(*(utc_day(F.lit(bound)) for bound in time_range))
    combinations = candles.sparkSession.range(1).select(F.explode(days).alias("day"))
    for name, values in (
        ("short_rows", grid.short_rows),
        ("long_rows", grid.long_rows),
        ("stop_bps", grid.stops_bps),
    ):
        combinations = combinations.withColumn(name, F.explode(F.lit(list(values))))
    return (
        admitted.unionByName(
            combinations.select("*", _explode_filter_thresholds(grid)),
            allowMissingColumns=True,
        )
        .groupBy("day", *PARAM_COLUMNS)
        .agg(
            F.count("gain").alias("trades"),
            F.nvl(F.sum("gain"), F.lit(0.0)).alias("gain"),
        )
    )


def choices(scores: DataFrame) -> DataFrame:
    """Select each day's parameter set by highest total gain on prior days, with its out-of-sample results.

    Ties are broken in favour of smaller parameter values.
    """
    prior_days = (
        Window.partitionBy(*PARAM_COLUMNS)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    selection = F.struct(
        *PARAM_COLUMNS,
        "train_gain",
        F.col("trades").alias("test_trades"),
        F.col("gain").alias("test_gain"),
    )
    return (
        scores.withColumn("train_gain", F.sum("gain").over(prior_days))
        .withColumn("best", F.max("train_gain").over(Window.partitionBy("day")))
        .filter(F.col("best") - F.col("train_gain") <= _TIE_TOLERANCE)
        .groupBy("day")
        .agg(F.min(selection).alias("choice"))
        .select("day", "choice.*")
    )


def _simulate_signals(
    signals: DataFrame,
    candles: DataFrame,
    ticks: DataFrame,
    time_range: tuple,
    grid: ParameterGrid,
    strategy: Strategy,
) -> DataFrame:
    """Simulate each signal at each stop distance, returning its end time and, if it entered a trade, its ``gain``."""
    variants = signals.withColumn("stop_bps", F.explode(F.lit(list(grid.stops_bps))))
    stop_factor = 1 - F.col("stop_bps") / 10_000
    entries = variants.withColumns(
        {"stop_factor": stop_factor, "target": stop_factor * F.col("average")}
    )
    positions = tracking.entries_to_positions(entries, strategy)

    # Events before a day's first signal cannot affect a trade, and a stop raised after its last tick cannot close one.
    session_starts = positions.groupBy("market", "day", "quote").agg(
        F.min("since").alias("first")
    )
    session_ends = ticks.groupBy("market", utc_day("ts").alias("day")).agg(
        F.max("ts").alias("last")
    )
    sessions = materialize_for_join(
        session_starts.join(session_ends, ["market", "day"])
    )

    def filter_to_sessions(df: DataFrame) -> DataFrame:
        joined = df.withColumn("day", utc_day("ts")).join(sessions, ["market", "day"])
        return materialize(
            _with_daily_market_key(
                joined.filter("ts BETWEEN first AND last").select(df.columns), "ts"
            )
        )

    series = filter_by_quotes(filter_traded_series(candles, strategy), sessions)
    completed_candles = series.withColumn(
        "timestamp", add_duration("timestamp", timedelta(seconds=strategy.period))
    )
    tick_prices = ticks.drop("bid_size", "ask_size")
    stop_raises = ratchet.raise_schedule(completed_candles, *time_range, strategy)
    simulated = tracking.follow_in_time(
        _with_daily_market_key(positions, "timestamp"),
        filter_to_sessions(tick_prices),
        strategy,
        filter_to_sessions(stop_raises),
    )
    result_columns = {
        "ended_at": tracking.ended_at(),
        "gain": F.col("last_bid") / F.col("open") - 1,
    }
    return simulated.withColumns(result_columns).select(
        "day", "market", "timestamp", "frames", "stop_bps", *result_columns
    )


def _with_daily_market_key(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn(
        "market", F.concat_ws(" ", time_bucket(time_col, DAY), "market")
    )


def _explode_filter_thresholds(grid: ParameterGrid) -> Column:
    thresholds = (
        F.struct(F.lit(float(turnover)), F.lit(float(volatility)))
        for turnover, volatility in grid.gates
    )
    return F.inline(F.array(*thresholds)).alias("min_turnover", "max_volatility")
