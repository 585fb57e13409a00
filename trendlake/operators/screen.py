"""Screens that select liquid, low-volatility markets in an uptrend."""

import operator
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.clock import add_duration
from trendlake.functions.prices import all_positive, turnover
from trendlake.operators import indicators
from trendlake.operators.candles import (
    get_latest_candles,
    filter_traded_series,
    filter_as_of,
)
from trendlake.operators.slices import (
    Slices,
    count_leading,
    running_max,
    with_row_number,
)
from trendlake.session import materialize
from trendlake.settings import Strategy

WINDOW_SETTINGS = ("short_rows", "medium_rows", "long_rows")


def is_screenable(strategy: Strategy) -> Column:
    """Return whether the quote is neither a stablecoin nor a leveraged token. Matching is case-sensitive."""
    quote = F.col("quote")
    suffix_matches = (quote.endswith(suffix) for suffix in strategy.excluded_suffixes)
    return ~reduce(operator.or_, suffix_matches, quote.isin(list(strategy.stablecoins)))


def _build_filters(strategy: Strategy) -> dict[str, Column]:
    """Build the production filters on market metrics, in failure-reporting order. A null result counts as a failure."""
    return {
        "instrument": is_screenable(strategy),
        "freshness": F.col("timestamp") > add_duration("as_of", -strategy.freshness),
        "price": F.col("min_average") > strategy.min_price,
        "completeness": F.col("n_candles") >= strategy.min_candles,
        "turnover": F.col("base_volume_med") > strategy.min_turnover,
        "trend": indicators.trending(),
        "volatility": F.col("volatility_med") < strategy.max_volatility,
    }


def _passes_filters(strategy: Strategy, *names: str) -> Column:
    filters = _build_filters(strategy)
    return reduce(operator.and_, (filters[name] for name in names or filters))


def _compute_coverage(
    series: DataFrame, as_of: datetime, strategy: Strategy
) -> DataFrame:
    return (
        filter_as_of(series, as_of, strategy.lookback)
        .groupBy("quote")
        .agg(
            F.count("*").alias("n_candles"),
            F.max("timestamp").alias("newest"),
            F.min("average").alias("min_average"),
        )
    )


def get_eligible_quotes(
    candles: DataFrame, as_of: datetime, strategy: Strategy
) -> DataFrame:
    """Return the screenable quotes whose lookback candles pass the freshness, price and completeness filters."""
    coverage = _compute_coverage(
        filter_traded_series(candles, strategy), as_of, strategy
    )
    return (
        coverage.withColumns({"as_of": F.lit(as_of), "timestamp": F.col("newest")})
        .filter(
            _passes_filters(
                strategy, "instrument", "freshness", "price", "completeness"
            )
        )
        .select(coverage.columns)
    )


def find_quotes_missing_history(
    recent_candles: DataFrame,
    unclosed_trades: DataFrame,
    first_run: datetime,
    strategy: Strategy,
) -> DataFrame:
    """Return the quotes for which cycles from ``first_run`` on may need history older than ``recent_candles``.

    These are quotes that could pass the completeness filter but lack a full long window, and quotes in
    ``unclosed_trades`` with no recent candle. Only previously stored candles (null ``run_at``) are guaranteed to be
    visible. ``lacking`` is the maximum number of older candles needed.
    """
    visible_count = F.count_if((F.col("timestamp") <= first_run) & F.isnull("run_at"))
    lacks_history = (visible_count < strategy.long_rows) & (
        F.count("timestamp") >= strategy.min_candles
    )
    lacks_price = (visible_count == 0) & (F.count("id") > 0)
    return (
        recent_candles.unionByName(
            unclosed_trades.select("quote", "id"), allowMissingColumns=True
        )
        .groupBy("quote")
        .agg(
            F.when(lacks_history, strategy.long_rows - visible_count)
            .when(lacks_price, 1)
            .alias("lacking")
        )
        .filter(F.isnotnull("lacking"))
    )


def compute_market_metrics(
    candles: DataFrame, as_of: datetime, strategy: Strategy
) -> DataFrame:
    """Compute each quote's screening inputs at ``as_of``: its latest candle, indicators and lookback coverage."""
    series = filter_traded_series(candles, strategy)
    return (
        indicators.latest(filter_as_of(series, as_of), ["quote"], strategy)
        .join(
            _compute_coverage(series, as_of, strategy).drop("newest"), "quote", "left"
        )
        .withColumn("as_of", F.lit(as_of))
    )


def compute_market_metrics_by_run(
    candles: DataFrame, run_times: Sequence[datetime], strategy: Strategy
) -> DataFrame:
    """Evaluate ``compute_market_metrics`` at up to a few dozen ascending ``run_times`` in one pass over the history.

    A candle is visible to runs at or after both its ``timestamp`` and its ``run_at`` (fetch time). Candles stored
    before all runs have a null ``run_at``.
    """

    def with_prior_run_count(
        df: DataFrame, output_col: str, cutoff: Column
    ) -> DataFrame:
        return count_leading(
            df,
            output_col,
            F.lit(list(run_times)),
            lambda run_time: run_time < cutoff,
            len(run_times),
        )

    series = filter_as_of(filter_traded_series(candles, strategy), run_times[-1])
    series = with_prior_run_count(
        series, "first_run", F.greatest("timestamp", "run_at")
    )

    # Only the latest candles of each batch can be among the latest overall, so the window partition size is bounded.
    window = (
        Window.partitionBy("quote")
        .orderBy(F.desc("timestamp"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ages = F.array(
        *(
            F.count(F.when(F.col("first_run") <= run, 1)).over(window)
            for run in range(len(run_times))
        )
    )
    ranked_candles = (
        get_latest_candles(series, ["quote", "first_run"], strategy.long_rows)
        .drop("age")
        .withColumn("ages", ages)
        .select("*", F.posexplode("ages").alias("run", "age"))
        .filter(F.col("run") >= F.col("first_run"))
    )

    lookback_candles = series.filter(
        F.col("timestamp") > run_times[0] - strategy.lookback
    )
    coverage = (
        with_prior_run_count(
            lookback_candles, "end_run", add_duration("timestamp", strategy.lookback)
        )
        .groupBy("quote", "first_run", "end_run")
        .agg(F.count("*").alias("n_candles"), F.min("average").alias("min_average"))
        .withColumn(
            "run",
            F.expr(
                "explode(if(first_run < end_run, sequence(first_run, end_run - 1), NULL))"
            ),
        )
        .groupBy("quote", "run")
        .agg(
            F.sum("n_candles").alias("n_candles"),
            F.min("min_average").alias("min_average"),
        )
    )
    return (
        indicators.aggregate_by_age(ranked_candles, ["quote", "run"], strategy)
        .join(coverage, ["quote", "run"], "left")
        .withColumn("as_of", F.get(F.lit(list(run_times)), "run"))
        .drop("run")
    )


def _build_entries(
    passing_metrics: DataFrame, timestamp_col: str, strategy: Strategy
) -> DataFrame:
    return passing_metrics.select(
        "quote",
        F.col(timestamp_col).alias("timestamp"),
        "average",
        (F.col("average") * strategy.stop_factor).alias("target"),
        indicators.confidence().alias("confidence"),
    )


def shortlist(market_metrics: DataFrame, strategy: Strategy) -> DataFrame:
    """Return shortlist entries, with a stop price and confidence, for the markets that pass every filter."""
    return _build_entries(
        market_metrics.filter(_passes_filters(strategy)), "as_of", strategy
    )


def build_manual_entries(
    candles: DataFrame, as_of: datetime, strategy: Strategy
) -> DataFrame:
    """Build an entry per quote, bypassing the screening filters and using the latest price as both price and target."""
    return (
        filter_as_of(filter_traded_series(candles, strategy), as_of)
        .filter(all_positive("average"))
        .groupBy("quote")
        .agg(
            F.lit(as_of).alias("timestamp"),
            F.max_by("average", "timestamp").alias("average"),
        )
        .withColumns({"target": F.col("average"), "confidence": F.lit(1.0)})
    )


def build_screening_funnel(market_metrics: DataFrame, strategy: Strategy) -> DataFrame:
    """Return each quote's ``outcome``: the first filter it fails, or 'passed'."""
    failures = (
        F.when(condition, None).otherwise(name)
        for name, condition in _build_filters(strategy).items()
    )
    return market_metrics.select(
        "quote", F.coalesce(*failures, F.lit("passed")).alias("outcome")
    )


def filter_screenable_series(candles: DataFrame, strategy: Strategy) -> DataFrame:
    return filter_traded_series(candles, strategy).filter(is_screenable(strategy))


def find_eligible_trends(
    series: DataFrame, slices: Slices, strategy: Strategy, *other_variants: Strategy
) -> DataFrame:
    """Return every screenable candle at which its quote was eligible and trending, with point-in-time indicators.

    The lookback passes the completeness check if it contains the oldest required candle, and the price check if the
    latest price at or below ``min_price`` falls outside it. This replaces two time-based sliding windows with a lag
    and a running maximum.

    ``other_variants`` differ from the strategy only in window lengths and are evaluated in the same pass. A candle
    yields one row per variant it qualifies under, with that variant's ``WINDOW_SETTINGS``.
    """
    variants = strategy, *other_variants
    lag_builders = {
        f"oldest_{variant.long_rows}": F.lag(
            "timestamp", max(variant.min_candles - 1, 0)
        ).over
        for variant in variants
    }
    indicators_df = indicators.rolling(
        slices.tag(series), slices, strategy, variants, **lag_builders
    ).drop(*indicators.INDICATORS)
    low_price_at = F.when(F.col("average") <= strategy.min_price, F.col("timestamp"))

    def build_trend_struct(variant: Strategy) -> Column:
        col_names = indicators.get_indicator_column_names(variant)
        oldest_required = F.col(f"oldest_{variant.long_rows}")
        lookback_start = add_duration("timestamp", -variant.lookback)
        is_eligible = (oldest_required > lookback_start) & (
            F.isnull("tiny_at") | (F.col("tiny_at") <= lookback_start)
        )
        is_trending = indicators.trending(
            col_names["ma_short"], col_names["ma_med"], col_names["ma_long"]
        )
        setting_cols = (
            F.lit(getattr(variant, name)).alias(name) for name in WINDOW_SETTINGS
        )
        return F.when(
            is_eligible & is_trending,
            F.struct(
                *setting_cols,
                *(F.col(col_names[name]).alias(name) for name in col_names),
            ),
        )

    metrics_df = slices.running(
        indicators_df,
        inclusive=True,
        summarise=series,
        tiny_at=running_max(low_price_at),
    )
    return metrics_df.select(
        "*", F.inline(F.array(*map(build_trend_struct, variants)))
    ).filter(F.isnotnull("short_rows"))


def build_historical_shortlists(
    candles: DataFrame, strategy: Strategy, since: datetime | None = None
) -> DataFrame:
    """Return the entries that the production screen would have produced at each stored candle.

    If ``since`` is set, only candles from then on are evaluated, and windows cover only the history they need.
    """
    series = filter_screenable_series(candles, strategy)
    is_in_range = F.lit(True)
    if since:
        is_in_range = F.col("timestamp") >= since
        is_recent = F.col("timestamp") > since - strategy.lookback
        warmup_candles = get_latest_candles(
            series.filter(~is_recent), ["quote"], strategy.long_rows
        ).drop("age")
        series = materialize(series.filter(is_recent).unionByName(warmup_candles))
    trends = find_eligible_trends(
        series, indicators.build_series_slices(series, ["quote"], strategy), strategy
    )
    return _build_entries(
        trends.filter(
            is_in_range & _passes_filters(strategy, "turnover", "volatility")
        ),
        "timestamp",
        strategy,
    )


def find_active_quotes(
    candles: DataFrame, as_of: datetime, strategy: Strategy
) -> DataFrame:
    """Return fresh quotes above the 24-hour activity threshold, one row per ``measure`` ('volume' or 'turnover')."""
    return (
        filter_as_of(
            filter_traded_series(candles, strategy), as_of, timedelta(hours=24)
        )
        .groupBy("quote")
        .agg(
            F.sum("volume").alias("volume"),
            F.sum(turnover()).alias("turnover"),
            F.max("timestamp").alias("newest"),
        )
        .filter(F.col("newest") > as_of - strategy.freshness)
        .unpivot(["quote", "newest"], ["volume", "turnover"], "measure", "total")
        .filter(F.col("total") > strategy.min_daily_activity)
        .select("quote", "measure", "total", "newest")
    )


def get_current_trends(series: DataFrame, strategy: Strategy) -> DataFrame:
    """Return the latest indicators and ``confidence`` for each trending quote in ``series``."""
    latest_indicators = indicators.latest(series, ["quote"], strategy)
    return latest_indicators.filter(indicators.trending()).withColumn(
        "confidence", indicators.confidence()
    )


def rank_by_confidence(
    entries: DataFrame, rank_col: str = "rank", ascending: bool = False
) -> DataFrame:
    """Rank entries by confidence within each ``timestamp``. Ties are broken by quote, and nulls sort last."""
    sort_key = F.col("confidence") if ascending else -F.col("confidence")
    ranked = with_row_number(
        entries, ["timestamp"], [F.isnull("confidence"), sort_key, "quote"], rank_col
    )
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
