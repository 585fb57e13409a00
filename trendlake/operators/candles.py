"""Filter, validate and resample stored candles."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    floor_div,
    floor_time,
    add_duration,
    utc_day,
)
from trendlake.functions.prices import turnover
from trendlake.operators.slices import Slices, nearest_non_null
from trendlake.settings import Strategy
from trendlake.sources.schemas import CANDLE_COLUMNS, CANDLE_KEY, SERIES_KEY

ROLLUP_PERIODS = (HOUR, 4 * HOUR, DAY)


def filter_traded_series(candles: DataFrame, strategy: Strategy) -> DataFrame:
    """Filter to the strategy's base and period. In the result, ``quote`` uniquely identifies a series."""
    return candles.filter(
        (F.col("base") == strategy.base) & (F.col("period") == strategy.period)
    )


def filter_as_of(
    candles: DataFrame, as_of: datetime, lookback: timedelta | None = None
) -> DataFrame:
    """Return the candles at or before ``as_of`` and, if ``lookback`` is given, strictly after ``as_of - lookback``."""
    history = candles.filter(F.col("timestamp") <= as_of)
    return (
        history
        if lookback is None
        else history.filter(F.col("timestamp") > as_of - lookback)
    )


def filter_by_quotes(df: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the rows whose quote appears in ``quotes``. Duplicates in ``quotes`` do not affect the result."""
    return df.join(quotes.select("quote"), "quote", "left_semi").select(df.columns)


def get_latest_candles(
    candles: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Return the latest ``count`` candles per group, ranked from 1 in ``age``. Duplicate candles share a rank.

    Spark applies the limit in each task before the shuffle, so the full history is never shuffled.
    """
    recency_rank = F.dense_rank().over(
        Window.partitionBy(*keys).orderBy(F.desc("timestamp"))
    )
    return candles.withColumn("age", recency_rank).filter(F.col("age") <= count)


def with_mid_price_turnover(candles: DataFrame) -> DataFrame:
    return candles.withColumn(
        "usdt_volume", F.col("volume") * (F.col("high") + F.col("low")) / 2
    )


def compute_fetch_ranges(
    markets: DataFrame, candles: DataFrame, as_of: datetime, strategy: Strategy
) -> DataFrame:
    """Return the time range to fetch per market: everything after its latest candle, or a backfill if it has none."""
    period = timedelta(seconds=strategy.period)
    watermarks = (
        filter_as_of(filter_traded_series(candles, strategy), as_of)
        .groupBy("quote")
        .agg(F.max("timestamp").alias("newest"))
    )
    return markets.join(watermarks, "quote", "left").select(
        "base",
        "quote",
        F.coalesce(
            add_duration("newest", period),
            F.lit(as_of - strategy.backfill_candles * period),
        ).alias("start_at"),
        F.lit(as_of).alias("end_at"),
        F.col("newest").isNull().alias("is_new"),
    )


def _period_micros() -> Column:
    return F.col("period").cast("long") * MICROS_PER_SECOND


def _is_period_aligned() -> Column:
    return (F.col("period") > 0) & (
        F.try_mod(F.unix_micros("timestamp"), _period_micros()) == 0
    )


def find_gaps(candles: DataFrame) -> DataFrame:
    """Find each run of missing periods between two candles of a series, ignoring candles not aligned to the period."""
    candle_keys = candles.filter(_is_period_aligned()).select(*CANDLE_KEY)
    step = _period_micros()
    micros = F.unix_micros("timestamp")
    with_previous = Slices(candle_keys, SERIES_KEY, ["timestamp"]).running(
        candle_keys, before=nearest_non_null(micros)
    )
    return with_previous.filter(micros - F.col("before") > step).select(
        *SERIES_KEY,
        F.timestamp_micros(F.col("before") + step).alias("first_missing"),
        F.timestamp_micros(micros - step).alias("last_missing"),
        (floor_div(micros - F.col("before"), step) - 1).alias("n_missing"),
    )


def build_quality_checks() -> dict[str, Column]:
    """Return the failure condition for each data quality check. A null result counts as a pass."""
    high = F.col("high")
    low = F.col("low")
    bounded_columns = ("open", "close", "average")
    return {
        "incomplete": F.greatest(
            *(F.isnull(name) for name in ("high", "low", *bounded_columns, "volume"))
        ),
        "not_positive": F.least(high, low, *bounded_columns) <= 0,
        "inverted": high < low,
        "outside_range": (high >= low)
        & ((F.greatest(*bounded_columns) > high) | (F.least(*bounded_columns) < low)),
        "negative_volume": F.col("volume") < 0,
        "off_grid": ~_is_period_aligned(),
    }


def find_invalid_candles(candles: DataFrame) -> DataFrame:
    """Return the candles that fail any quality check, listing the failed checks in ``faults``."""
    checks = build_quality_checks()
    failed_checks = F.array_compact(
        F.array(*(F.when(check, name) for name, check in checks.items()))
    )
    return candles.filter(F.greatest(*checks.values())).withColumn(
        "faults", failed_checks
    )


def count_quality_failures(candles: DataFrame) -> DataFrame:
    """Count candles per series: in total, failing each quality check, and failing any check."""
    checks = build_quality_checks()
    return candles.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_candles"),
        *(F.count_if(check).alias(name) for name, check in checks.items()),
        F.count_if(F.greatest(*checks.values())).alias("faulty"),
    )


def rollup(candles: DataFrame, periods: Sequence[int] = ROLLUP_PERIODS) -> DataFrame:
    """Resample candles of one period to each of the longer ``periods``. ``average`` is weighted by volume."""

    def timestamp_if_not_null(name: str) -> Column:
        return F.when(F.isnotnull(name), F.col("timestamp"))

    is_vwap_input = F.isnotnull("average") & (F.col("volume") > 0)
    return (
        candles.withColumn("period", F.explode(F.lit(list(periods))))
        .groupBy(*SERIES_KEY, floor_time("timestamp", F.col("period")).alias("bucket"))
        .agg(
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.min_by("open", timestamp_if_not_null("open")).alias("open"),
            F.max_by("close", timestamp_if_not_null("close")).alias("close"),
            (
                F.sum(F.when(is_vwap_input, turnover()))
                / F.sum(F.when(is_vwap_input, F.col("volume")))
            ).alias("average"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("n_candles"),
        )
        .withColumnRenamed("bucket", "timestamp")
        .select(*CANDLE_COLUMNS, "n_candles")
    )


def summarize_daily_inventory(candles: DataFrame) -> DataFrame:
    """Summarize the stored candles by base, period and UTC day."""
    return candles.groupBy("base", "period", utc_day("timestamp").alias("day")).agg(
        F.count("*").alias("n_candles"),
        F.count_distinct("quote").alias("n_quotes"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        F.sum("volume").alias("total_volume"),
    )
