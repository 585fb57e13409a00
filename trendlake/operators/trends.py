"""Historical analysis of trends and signals in the stored candles."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from trendlake.functions.clock import HOUR, MICROS_PER_SECOND, utc_day
from trendlake.functions.prices import all_positive
from trendlake.operators import indicators
from trendlake.operators.candles import filter_traded_series
from trendlake.operators.intervals import join_as_of
from trendlake.operators.slices import Slices, running_max
from trendlake.settings import Strategy
from trendlake.sources.schemas import CANDLE_KEY, SERIES_KEY


def filter_priced_candles(candles: DataFrame, strategy: Strategy) -> DataFrame:
    """Return the candles of the traded series that have a positive average price."""
    return filter_traded_series(candles, strategy).filter(all_positive("average"))


def compute_forward_returns(
    entries: DataFrame,
    candles: DataFrame,
    horizon_hours: Sequence[int],
    strategy: Strategy,
) -> DataFrame:
    """Compute each shortlist entry's return at each horizon from the as-of price; null if that is missing or stale."""
    micros = F.unix_micros("timestamp")
    prices = filter_priced_candles(candles, strategy).select(
        "quote",
        micros.alias("due"),
        micros.alias("priced_at"),
        F.col("average").alias("price"),
    )
    entry_horizons = entries.withColumn(
        "horizon_hours", F.explode(F.lit(list(horizon_hours)))
    )
    entry_horizons = entry_horizons.withColumn(
        "due", micros + F.col("horizon_hours").cast("long") * HOUR * MICROS_PER_SECOND
    )
    fresh_price = F.when(
        F.col("due") - F.col("priced_at") < strategy.fresh_seconds * MICROS_PER_SECOND,
        F.col("price"),
    )
    return join_as_of(entry_horizons, prices, "quote", "due").select(
        "quote",
        "timestamp",
        "horizon_hours",
        "confidence",
        fresh_price.alias("later_average"),
        F.try_divide(fresh_price, "average").alias("return_ratio"),
    )


def find_trend_episodes(candles: DataFrame, strategy: Strategy) -> DataFrame:
    """Find runs of consecutive trending candles per series. Each run is keyed by the preceding non-trending candle."""
    slices = indicators.build_series_slices(candles, SERIES_KEY, strategy, ahead=1)
    with_indicators = indicators.rolling(
        candles, slices, strategy, next_at=F.lead("timestamp").over
    )
    flagged_candles = with_indicators.select(
        *CANDLE_KEY,
        "average",
        indicators.trending().alias("trends"),
        F.isnull("next_at").alias("is_last"),
    )
    trend_break_at = F.when(F.col("trends"), None).otherwise(F.col("timestamp"))
    return (
        slices.running(
            slices.reusable(flagged_candles), after=running_max(trend_break_at)
        )
        .filter("trends")
        .groupBy(*SERIES_KEY, "after")
        .agg(
            F.min("timestamp").alias("start_at"),
            F.max("timestamp").alias("end_at"),
            F.count("*").alias("n_candles"),
            F.min_by("average", "timestamp").alias("start_average"),
            F.max_by("average", "timestamp").alias("end_average"),
            F.max("average").alias("peak_average"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .drop("after")
    )


def compute_market_breadth(candles: DataFrame, strategy: Strategy) -> DataFrame:
    """Count the priced, rising and trending markets at each timestamp, and identify the strongest trend."""
    priced_candles = candles.filter(all_positive("average"))
    slices = indicators.build_series_slices(priced_candles, SERIES_KEY, strategy)
    trend_strength = F.when(indicators.trending(), indicators.confidence())
    return (
        indicators.rolling(
            priced_candles, slices, strategy, before=F.lag("average").over
        )
        .groupBy("base", "period", "timestamp")
        .agg(
            F.count("*").alias("markets"),
            F.count_if(F.col("average") > F.col("before")).alias("rising"),
            F.count(trend_strength).alias("trending"),
            F.min(
                F.when(trend_strength.isNotNull(), F.struct(-trend_strength, "quote"))
            )["quote"].alias("leader"),
            F.max(trend_strength).alias("leader_confidence"),
        )
    )


def compare_windows(
    candles: DataFrame,
    short_lengths: Sequence[int],
    medium_lengths: Sequence[int],
    long_lengths: Sequence[int],
    horizon_rows: int,
    strategy: Strategy,
) -> DataFrame:
    """Summarize returns ``horizon_rows`` candles after the trend signals of each combination of window lengths.

    Lengths exclude the current candle. All combinations are evaluated on the same candles in a single pass.
    """
    priced_candles = filter_priced_candles(candles, strategy)
    max_length = max(*short_lengths, *medium_lengths, *long_lengths)

    def add_window_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        columns = {
            f"mean_{length}": indicators.clamped_mean(
                indicators.make_sliding_aggregator(window), length + 1
            )
            for length in short_lengths
        }
        columns["ratio"] = F.try_divide(
            F.lead("average", horizon_rows).over(window), "average"
        )
        columns["oldest"] = F.lag("average", max_length).over(window)
        lengths = {
            f"mean_{length}": length + 1 for length in (*medium_lengths, *long_lengths)
        }
        return indicators.with_moving_averages(df, window, lengths, **columns)

    def summarize_signals(short: int, medium: int, long: int) -> Column:
        ratio = F.when(
            indicators.trending(f"mean_{short}", f"mean_{medium}", f"mean_{long}"),
            F.col("ratio"),
        )
        return F.struct(
            F.lit(short).alias("short_rows"),
            F.lit(medium).alias("med_rows"),
            F.lit(long).alias("long_rows"),
            F.count(ratio).alias("signals"),
            F.count_if(ratio > 1).alias("wins"),
            F.avg(ratio).alias("mean_ratio"),
        )

    return (
        Slices(
            priced_candles,
            ["quote"],
            ["timestamp"],
            behind=max_length,
            ahead=horizon_rows,
        )
        .rolling(priced_candles, add_window_columns)
        .dropna(subset=["ratio", "oldest"])
        .agg(
            F.array(
                *(
                    summarize_signals(*lengths)
                    for lengths in product(short_lengths, medium_lengths, long_lengths)
                )
            ).alias("results")
        )
        .select(F.inline("results"))
    )


def compute_betas(
    candles: DataFrame, min_returns: int, strategy: Strategy
) -> DataFrame:
    """Regress each quote's one-period log returns on the mean return of all quotes at the same timestamps."""
    priced_candles = filter_priced_candles(candles, strategy).select(
        "quote", "timestamp", "average"
    )
    micros = F.unix_micros("timestamp")
    current_prices = priced_candles.select("quote", micros.alias("at"), "average")
    previous_prices = priced_candles.select(
        "quote",
        (micros + strategy.period * MICROS_PER_SECOND).alias("at"),
        F.col("average").alias("before"),
    )
    log_returns = current_prices.join(previous_prices, ["quote", "at"]).select(
        "quote", "at", F.log(F.try_divide("average", "before")).alias("own")
    )
    market_returns = log_returns.groupBy("at").agg(F.avg("own").alias("market"))

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    covariance = F.covar_pop("own", "market")
    correlation = F.try_divide(covariance, F.stddev_pop("own") * F.stddev_pop("market"))
    return (
        log_returns.join(market_returns, "at")
        .groupBy("quote")
        .agg(
            F.count("*").alias("n_returns"),
            F.when(
                has_variance("market"), F.try_divide(covariance, F.var_pop("market"))
            ).alias("beta"),
            F.when(has_variance("market") & has_variance("own"), correlation).alias(
                "correlation"
            ),
        )
        .filter(F.col("n_returns") >= min_returns)
    )


def compute_threshold_distribution(
    candles: DataFrame, strategy: Strategy, accuracy: int = 1000
) -> DataFrame:
    """Compute daily approximate quantiles of rolling turnover and volatility, and count values passing each threshold."""
    series = filter_traded_series(candles, strategy)
    value = F.col("value")
    passes_threshold = F.when(
        F.col("measure") == "turnover", value > strategy.min_turnover
    ).otherwise(value < strategy.max_volatility)
    return (
        indicators.rolling(
            series,
            indicators.build_series_slices(series, ["quote"], strategy),
            strategy,
        )
        .withColumnsRenamed(
            {"base_volume_med": "turnover", "volatility_med": "volatility"}
        )
        .unpivot(
            utc_day("timestamp").alias("day"),
            ["turnover", "volatility"],
            "measure",
            "value",
        )
        .filter(value.isNotNull())
        .groupBy("day", "measure")
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(passes_threshold).alias("n_passing"),
            F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy).alias("p"),
        )
        .selectExpr(
            "day",
            "measure",
            "n_values",
            "n_passing",
            "p[0] AS p10",
            "p[1] AS p50",
            "p[2] AS p90",
        )
    )
