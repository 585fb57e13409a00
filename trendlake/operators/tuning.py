"""Walk-forward grid search over the strategy's parameters.

Every parameter set is backtested over all stored history under the full rules: the production screen at each completed
candle, the entry check, the trailing stop and stop raises, and one trade per market at a time. Each day is then scored
with the parameter set that performed best on the preceding days.
"""

import dataclasses
import math
import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.clock import (
    MICROS_PER_SECOND,
    floor_div,
    add_duration,
    time_bucket,
    utc_day,
)
from trendlake.functions.prices import market_name, all_positive
from trendlake.operators import screen, tracking
from trendlake.operators.admission import admit_non_overlapping
from trendlake.operators.candles import filter_traded_series
from trendlake.operators.frames import DELTA
from trendlake.operators.screen import WINDOW_SETTINGS
from trendlake.operators.slices import Slices, nearest_non_null
from trendlake.operators.ticks import filter_two_sided
from trendlake.session import materialize, materialize_for_join
from trendlake.settings import Strategy

TUNING_PARAMS = (*WINDOW_SETTINGS, "min_turnover", "max_volatility", "stop_loss")


@dataclasses.dataclass(frozen=True)
class Grid:
    """Parameter values to try in every combination. ``frames`` holds (short, medium, long) window sizes in rows."""

    frames: tuple[tuple[int, int, int], ...] = (
        (6, 31, 201),
        (11, 31, 201),
        (6, 21, 101),
    )
    min_turnovers: tuple[float, ...] = (6000.0, 60000.0)
    max_volatilities: tuple[float, ...] = (0.01, 0.02)
    stop_losses: tuple[float, ...] = (0.005, 0.01)


DEFAULT_GRID = Grid()


def _explode_values(values: tuple[float, ...]) -> Column:
    return F.explode(F.lit([float(value) for value in values]))


def generate_signals(candles: DataFrame, grid: Grid, strategy: Strategy) -> DataFrame:
    """Return each window configuration's eligible trends that pass the loosest thresholds, timestamped at candle close."""
    series = screen.filter_screenable_series(candles, strategy)
    slices = Slices(series, ["quote"], ["timestamp"], behind=max(map(max, grid.frames)))
    variants = [
        dataclasses.replace(strategy, **dict(zip(WINDOW_SETTINGS, window_sizes)))
        for window_sizes in grid.frames
    ]
    return (
        screen.find_eligible_trends(series, slices, *variants)
        .filter(F.col("base_volume_med") > min(grid.min_turnovers))
        .filter(F.col("volatility_med") < max(grid.max_volatilities))
        .groupBy(
            "quote",
            add_duration("timestamp", timedelta(seconds=strategy.period)).alias(
                "timestamp"
            ),
            "average",
        )
        .agg(
            F.collect_list(
                F.struct(*WINDOW_SETTINGS, "base_volume_med", "volatility_med")
            ).alias("frames")
        )
    )


def build_price_path(
    series: DataFrame, ticks: DataFrame, strategy: Strategy
) -> DataFrame:
    """Return recorded ticks, plus four synthetic ticks per valid candle where a market had none in the preceding period.

    Synthetic ticks have a negative ``seq`` and a constant spread of half the maximum. Their order is open, high, low,
    close for a falling candle and open, low, high, close otherwise. No tick depends on a later one.
    """
    ticks_by_bucket = filter_two_sided(ticks).groupBy(
        "market", time_bucket("ts", strategy.period).alias("cell")
    )
    first_tick_times = ticks_by_bucket.agg(F.min("ts").alias("heard_at"))
    # An unaligned candle extends into the next time bucket, so each bucket also stores when the next one's coverage starts.
    tick_coverage = (
        first_tick_times.withColumn("back", F.explode(F.lit([-1, 0, 1])))
        .groupBy("market", (F.col("cell") + F.col("back")).alias("cell"))
        .agg(
            F.min(F.when(F.col("back") >= 0, F.col("heard_at"))).alias("heard_at"),
            F.min(F.when(F.col("back") <= 0, F.col("heard_at"))).alias("next_heard_at"),
        )
    )
    ohlc_columns = "open", "high", "low", "close"
    valid_candles = materialize(
        series.filter(all_positive(*ohlc_columns) & (F.col("high") >= F.col("low")))
        .withColumns(
            {"market": market_name(), "cell": time_bucket("timestamp", strategy.period)}
        )
        .join(tick_coverage, ["market", "cell"], "left")
        .select("market", "timestamp", *ohlc_columns, "heard_at", "next_heard_at")
    )
    in_first_bucket = time_bucket("ts", strategy.period) == time_bucket(
        "timestamp", strategy.period
    )
    is_bullish = F.col("close") >= F.col("open")
    price_path = F.when(is_bullish, F.array("open", "low", "high", "close")).otherwise(
        F.array("open", "high", "low", "close")
    )
    micros = F.unix_micros("timestamp") + F.col("msg_idx").cast("long") * (
        strategy.period * MICROS_PER_SECOND // 4
    )
    half_spread = strategy.max_spread / 4
    synthetic_ticks = (
        valid_candles.select("*", F.posexplode(price_path).alias("msg_idx", "price"))
        .withColumn("seq", F.unix_micros("timestamp") - 2**62)
        .withColumns({"ts": F.timestamp_micros(micros), "kind": F.lit(DELTA)})
        .withColumn(
            "heard_at",
            F.when(in_first_bucket, F.col("heard_at")).otherwise(
                F.col("next_heard_at")
            ),
        )
        .filter("heard_at IS NULL OR ts < heard_at")
        .withColumns(
            {
                "bid": F.col("price") * (1 - half_spread),
                "ask": F.col("price") * (1 + half_spread),
            }
        )
    )
    recorded_ticks = ticks.drop("bid_size", "ask_size")
    return recorded_ticks.unionByName(synthetic_ticks.select(recorded_ticks.columns))


def _build_stop_raises(series: DataFrame, strategy: Strategy) -> DataFrame:
    """Build one stop raise per market and refresh from the latest candle completed within the last period, if any."""
    refresh_micros = strategy.refresh_seconds * MICROS_PER_SECOND
    refreshes_per_period = math.ceil(strategy.period / strategy.refresh_seconds)
    first_run = -floor_div(
        -F.unix_micros("timestamp") - strategy.period * MICROS_PER_SECOND,
        refresh_micros,
    )
    candle_runs = series.select(
        market_name().alias("market"), "timestamp", "average", first_run.alias("run")
    )
    with_next_run = Slices(candle_runs, ["market"], ["timestamp"]).running(
        candle_runs, backwards=True, next_run=nearest_non_null("run")
    )
    num_runs = F.least(
        F.col("next_run") - F.col("run"), F.lit(refreshes_per_period)
    ).alias("runs")
    return (
        materialize(
            with_next_run.select("market", "average", "run", num_runs).filter(
                "runs > 0"
            )
        )
        .withColumn(
            "run", F.explode(F.sequence("run", F.col("run") + F.col("runs") - 1))
        )
        .select(
            "market",
            F.timestamp_micros(F.col("run") * refresh_micros).alias("ts"),
            "average",
        )
    )


def _filter_candles_for_entries(
    series: DataFrame, entries: DataFrame, strategy: Strategy
) -> DataFrame:
    """Keep candles that can produce ticks or stop raises at or after their quote's earliest entry."""
    lookback = timedelta(seconds=2 * strategy.period + strategy.refresh_seconds)
    start_times = materialize_for_join(
        entries.groupBy("quote").agg(
            add_duration(F.min("timestamp"), -lookback).alias("start")
        )
    )
    return (
        series.join(start_times, "quote")
        .filter("timestamp >= start")
        .select(series.columns)
    )


def simulate_grid_trades(
    candles: DataFrame, ticks: DataFrame, grid: Grid, strategy: Strategy
) -> DataFrame:
    """Return the trades of every parameter set. Each signal is simulated once per stop loss, not per parameter set.

    ``gain`` is null while a trade is open, and ``inferred`` indicates whether its last tick was synthetic.
    """
    entries = materialize(generate_signals(candles, grid, strategy))
    series = _filter_candles_for_entries(
        filter_traded_series(candles, strategy), entries, strategy
    )
    variants = (
        entries.withColumn("stop_loss", _explode_values(grid.stop_losses))
        .withColumn("stop_factor", 1 - F.col("stop_loss"))
        .withColumn("target", F.col("average") * F.col("stop_factor"))
    )
    positions = tracking.entries_to_positions(variants, strategy)
    tracked_positions = tracking.follow_in_time(
        positions,
        build_price_path(series, ticks, strategy),
        strategy,
        _build_stop_raises(series, strategy),
    )
    gain = F.try_divide("close", "open") - 1
    outcome_columns = {
        "ended_at": tracking.ended_at(),
        "gain": gain,
        "inferred": F.col("last_seq") < 0,
    }
    outcomes = tracked_positions.withColumns(outcome_columns)
    candidates = (
        materialize(
            outcomes.select(
                "quote",
                "timestamp",
                "stop_loss",
                "open",
                *outcome_columns,
                F.inline("frames")
            )
        )
        .withColumn("min_turnover", _explode_values(grid.min_turnovers))
        .withColumn("max_volatility", _explode_values(grid.max_volatilities))
        .filter("base_volume_med > min_turnover AND volatility_med < max_volatility")
        .select(*TUNING_PARAMS, "quote", "timestamp", "open", *outcome_columns)
    )
    return admit_non_overlapping(
        candidates, [*TUNING_PARAMS, "quote"], "timestamp", F.col("ended_at")
    ).filter(F.isnotnull("open"))


def evaluate_walk_forward(
    trades: DataFrame,
    days: DataFrame,
    train_days: int,
    min_trades: int,
    strategy: Strategy,
) -> DataFrame:
    """Score each of ``days`` using the parameter set with the best mean gain over the preceding ``train_days``.

    Training uses only trades that closed before the day and prefers parameter sets with at least ``min_trades`` of
    them. With no training trades, the day's parameters are null. Of a day's entries, ``trades`` counts those that
    closed, ``inferred_trades`` those that closed on a synthetic tick, and ``open_trades`` those still open.
    ``baseline_trades`` and ``baseline_gain`` report on the strategy's own parameters, if they are in the grid.
    """
    training_stats = (
        trades.filter(F.isnotnull("gain"))
        .groupBy(*TUNING_PARAMS, utc_day("ended_at").alias("closed_on"))
        .agg(F.count("*").alias("n"), F.sum("gain").alias("gain"))
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    F.date_add("closed_on", 1), F.date_add("closed_on", train_days)
                )
            ),
        )
        .groupBy("day", *TUNING_PARAMS)
        .agg(
            F.sum("n").alias("train_trades"),
            (F.sum("gain") / F.sum("n")).alias("train_gain"),
        )
    )
    # Round so that parameter sets with identical trades tie regardless of floating-point summation order.
    ranking_key = F.struct(
        F.col("train_trades") >= min_trades, F.round("train_gain", 12), *TUNING_PARAMS
    )
    best_params = training_stats.groupBy("day").agg(
        F.max_by(
            F.struct(*TUNING_PARAMS, "train_trades", "train_gain"), ranking_key
        ).alias("best")
    )

    def matches_params(params: dict[str, Column | float]) -> Column:
        return reduce(
            operator.and_, (F.col(name) == params[name] for name in TUNING_PARAMS)
        )

    is_selected = matches_params({name: F.col("best")[name] for name in TUNING_PARAMS})
    gain = F.when(is_selected, F.col("gain"))
    baseline_gain = F.when(matches_params(dataclasses.asdict(strategy)), F.col("gain"))
    metrics = {
        "trades": F.count(gain),
        "wins": F.count_if(gain > 0),
        "mean_gain": F.avg(gain),
        "inferred_trades": F.count_if(F.isnotnull(gain) & F.col("inferred")),
        "open_trades": F.count_if(is_selected & F.isnull("gain")),
        "baseline_trades": F.count(baseline_gain),
        "baseline_gain": F.avg(baseline_gain),
    }
    return (
        trades.withColumn("day", utc_day("timestamp"))
        .unionByName(days, allowMissingColumns=True)
        .join(materialize_for_join(days.join(best_params, "day", "left")), "day")
        .groupBy("day", "best")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("day", "best.*", *metrics)
    )
