"""Strategy research and backtesting jobs."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.clock import day_bounds, utc_day
from trendlake.operators import backtests, comovement, daily_replay, trends, tuning
from trendlake.operators.candles import filter_traded_series, filter_as_of
from trendlake.session import materialize
from trendlake.settings import DEFAULT_AS_OF, PRODUCTION, Strategy
from trendlake.sources.landing import has_input
from trendlake.sources.warehouse import Warehouse


def signal_forward_returns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    hours: Sequence[int] = (1, 2, 4),
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Compute forward returns for each shortlist entry at the horizons in ``hours``."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return trends.compute_forward_returns(
        warehouse.input("shortlist_entries"), warehouse.read("candles"), hours, strategy
    )


def trend_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Find every continuous uptrend, with its duration and price move."""
    return trends.find_trend_episodes(
        Warehouse(spark, data_dir, out_dir).read("candles"), strategy
    )


def market_breadth(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Count the trending markets and identify the leader at each point in time."""
    return trends.compute_market_breadth(
        Warehouse(spark, data_dir, out_dir).read("candles"), strategy
    )


def window_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shorts: Sequence[int] = (5, 10),
    mediums: Sequence[int] = (20, 30, 50),
    longs: Sequence[int] = (100, 200),
    horizon_rows: int = 4,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Compare moving-average window lengths by the forward returns of their trend signals."""
    candles = Warehouse(spark, data_dir, out_dir).read("candles")
    return trends.compare_windows(
        candles, shorts, mediums, longs, horizon_rows, strategy
    )


def gate_quantiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Estimate daily quantiles of rolling turnover and volatility, to calibrate the screening thresholds."""
    return trends.compute_threshold_distribution(
        Warehouse(spark, data_dir, out_dir).read("candles"), strategy
    )


def market_betas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_returns: int = 30,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Compute each coin's beta relative to the overall market."""
    return trends.compute_betas(
        Warehouse(spark, data_dir, out_dir).read("candles"), min_returns, strategy
    )


def _return_vectors(
    warehouse: Warehouse, as_of: datetime, returns: int, strategy: Strategy
) -> DataFrame:
    span = as_of - timedelta(seconds=(returns + 2) * strategy.period), as_of
    return comovement.build_return_vectors(
        warehouse.stored_candles().read(span), as_of, returns, strategy
    )


def correlated_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    returns: int = 96,
    threshold: float = 0.9,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Find coin pairs with a return correlation of at least ``threshold`` over the last ``returns`` periods.

    The search is approximate and may miss a few pairs.
    """
    vectors = _return_vectors(
        Warehouse(spark, data_dir, out_dir), as_of, returns, strategy
    )
    return comovement.find_correlated_pairs(vectors, threshold)


def comovement_groups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    returns: int = 96,
    threshold: float = 0.9,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Group correlated coins to identify positions that amount to a single exposure."""
    vectors = _return_vectors(
        Warehouse(spark, data_dir, out_dir), as_of, returns, strategy
    )
    return comovement.find_correlated_groups(vectors, threshold)


def stop_loss_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recording: str = "ticks",
    stops_bps: Sequence[int] = (25, 50, 100, 200),
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Compare trailing-stop distances by backtesting every shortlist entry on the recorded ticks."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return backtests.compare_stops(
        warehouse.input("shortlist_entries"),
        warehouse.read(recording),
        stops_bps,
        strategy,
    )


def signal_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recording: str = "ticks",
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Replay the shortlist queue against the recorded ticks with one trade per market at a time."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return backtests.replay_queue(
        warehouse.input("shortlist_entries"), warehouse.read(recording), strategy
    )


def candle_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Backtest trend entries with a trailing stop on all stored candles, without requiring order book data."""
    return backtests.backtest_on_candles(
        Warehouse(spark, data_dir, out_dir).read("candles"), strategy
    )


def walk_forward_tuning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: daily_replay.ParameterGrid = daily_replay.ParameterGrid(),
    first_day: date = DEFAULT_AS_OF.date() - timedelta(days=4),
    last_day: date = DEFAULT_AS_OF.date(),
    live_from: date = DEFAULT_AS_OF.date(),
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Select each day's windows, thresholds and stop by their return on all prior days, and score them out of sample.

    Each day is replayed independently on recorded ticks, using ``tick_archive`` before ``live_from`` and ``ticks``
    from then on. Overwrites ``tuning_scores`` with the daily result of every parameter set and ``tuning_choices`` with
    the selected parameters.
    """
    if first_day > last_day:
        raise ValueError("first_day must not be after last_day")
    warehouse = Warehouse(spark, data_dir, out_dir)
    is_live = F.col("ts") >= day_bounds(live_from)[0]
    ticks = warehouse.input("ticks").filter(is_live)
    span = (day_bounds(first_day)[0], day_bounds(last_day)[1])
    if has_input(spark, data_dir, "tick_archive"):
        ticks = ticks.unionByName(warehouse.input("tick_archive").filter(~is_live))
    candles = filter_as_of(warehouse.read("candles"), span[1])
    ticks = ticks.filter(F.col("ts").between(*span))
    scores = daily_replay.compute_daily_scores(candles, ticks, span, grid, strategy)
    selected_params = daily_replay.choices(
        warehouse.table("tuning_scores", daily_replay.SCORE_SCHEMA).replace(scores)
    )
    return warehouse.table("tuning_choices", daily_replay.SELECTION_SCHEMA).replace(
        selected_params
    )


def candle_walk_forward(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: tuning.Grid = tuning.DEFAULT_GRID,
    train_days: int = 3,
    min_trades: int = 10,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Tune windows, thresholds and the stop on a rolling ``train_days`` window across the full candle history.

    Trades are simulated on ``ticks`` and, if present, ``tick_archive``. Periods without recorded ticks use synthetic
    ticks derived from the candles.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    candles = warehouse.read("candles")
    ticks = warehouse.input("ticks")
    if has_input(spark, data_dir, "tick_archive"):
        ticks = ticks.unionByName(warehouse.input("tick_archive"))
    days = (
        filter_traded_series(candles, strategy)
        .select(utc_day("timestamp").alias("day"))
        .distinct()
    )
    trades = materialize(tuning.simulate_grid_trades(candles, ticks, grid, strategy))
    return tuning.evaluate_walk_forward(
        trades, days, train_days, min_trades, strategy
    ).sort("day")
