"""Best bid and ask metrics. Duplicate ticks are counted once."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.clock import HOUR, MICROS_PER_SECOND, QUARTER_HOUR, floor_div
from trendlake.functions.prices import (
    bid_changed,
    entry_spread,
    exit_spread,
    all_positive,
)
from trendlake.operators.slices import Slices, nearest_non_null
from trendlake.settings import Strategy
from trendlake.sources.schemas import MESSAGE_KEY, MESSAGE_ORDER


def select_quotes(ticks: DataFrame) -> DataFrame:
    """Select each tick's message key, timestamp, bid and ask."""
    return ticks.select(*MESSAGE_KEY, "ts", "bid", "ask")


def filter_two_sided(ticks: DataFrame) -> DataFrame:
    """Return the tradable quotes: those with a positive bid and ask."""
    return select_quotes(ticks).filter(all_positive("bid", "ask"))


def split_at_time(ticks: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split each market's ticks in message order, starting the second part at the first tick at or after ``cutoff``."""
    sort_key = F.struct(*MESSAGE_ORDER)
    boundaries = (
        ticks.filter(F.col("ts") >= cutoff)
        .groupBy("market")
        .agg(F.min(sort_key).alias("cut"))
    )
    joined_df = ticks.join(boundaries, "market", "left")
    is_after = F.isnotnull("cut") & (sort_key >= F.col("cut"))
    return joined_df.filter(~is_after).drop("cut"), joined_df.filter(is_after).drop(
        "cut"
    )


def compute_spreads(ticks: DataFrame, strategy: Strategy) -> DataFrame:
    """Compute each tick's entry and exit spreads and flag those above ``strategy.max_spread``."""
    return (
        select_quotes(ticks)
        .distinct()
        .select(
            *MESSAGE_KEY,
            "ts",
            entry_spread().alias("entry_spread"),
            exit_spread().alias("exit_spread"),
            (entry_spread() > strategy.max_spread).alias("entry_too_wide"),
            (exit_spread() > strategy.max_spread).alias("exit_too_wide"),
        )
    )


def get_bid_changes(ticks: DataFrame) -> DataFrame:
    """Return two-sided ticks whose bid differs from ``previous_bid``. Duplicates are adjacent, so they drop out."""
    quotes = filter_two_sided(ticks)
    slices = Slices(quotes, ["market"], MESSAGE_ORDER)
    with_previous_bid = slices.running(
        slices.thinned(quotes), previous_bid=nearest_non_null("bid")
    )
    return with_previous_bid.filter(bid_changed(F.col("previous_bid")))


def compute_hourly_spread_stats(ticks: DataFrame, strategy: Strategy) -> DataFrame:
    """Compute time quoted, time within the entry spread limit and the time-weighted spread per market and hour."""
    quotes = select_quotes(ticks).withColumn("start", F.unix_micros("ts"))
    slices = Slices(quotes, ["market"], ["ts", *MESSAGE_ORDER])
    quote_intervals = slices.running(
        slices.thinned(quotes), backwards=True, end=nearest_non_null("start")
    )
    micros_per_hour = HOUR * MICROS_PER_SECOND
    hours = F.sequence(
        floor_div(F.col("start"), micros_per_hour),
        floor_div(F.col("end") - 1, micros_per_hour),
    )
    quoted_micros = F.least("end", (F.col("hour") + 1) * micros_per_hour) - F.greatest(
        "start", F.col("hour") * micros_per_hour
    )
    tradable_micros = F.when(
        entry_spread() <= strategy.max_spread, quoted_micros
    ).otherwise(0)
    return (
        quote_intervals.filter(
            all_positive("bid", "ask") & (F.col("end") > F.col("start"))
        )
        .withColumn("hour", F.explode(hours))
        .groupBy(
            "market",
            F.timestamp_micros(F.col("hour") * micros_per_hour).alias("hour_start"),
        )
        .agg(
            (F.sum(quoted_micros) / MICROS_PER_SECOND).alias("quoted_seconds"),
            (F.sum(tradable_micros) / MICROS_PER_SECOND).alias("tradable_seconds"),
            (F.sum(entry_spread() * quoted_micros) / F.sum(quoted_micros)).alias(
                "mean_spread"
            ),
        )
    )


def compute_spread_distribution(
    ticks: DataFrame, strategy: Strategy, accuracy: int = 2000
) -> DataFrame:
    """Compute exact counts and approximate quantiles of the entry spread, per market and overall."""
    return (
        filter_two_sided(ticks)
        .select(*MESSAGE_KEY, entry_spread().alias("spread"))
        .distinct()
        .rollup("market")
        .agg(
            F.when(F.grouping("market") == 1, "all").otherwise("market").alias("scope"),
            F.count("*").alias("n_ticks"),
            F.count_if(F.col("spread") > strategy.max_spread).alias("n_wide"),
            F.percentile_approx("spread", [0.5, 0.9, 0.99], accuracy).alias("p"),
        )
        .filter("n_ticks > 0")
        .selectExpr(
            "scope",
            "market",
            "n_ticks",
            "n_wide",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
        )
    )


def build_bid_bars(
    distinct_ticks: DataFrame, strategy: Strategy, seconds: int = QUARTER_HOUR
) -> DataFrame:
    """Aggregate positive bids into OHLC bars, taking open and close by message order. Supports streaming input."""
    sort_key = F.struct(*MESSAGE_ORDER)
    aggregates = {
        "open": F.min_by("bid", sort_key),
        "high": F.max("bid"),
        "low": F.min("bid"),
        "close": F.max_by("bid", sort_key),
        "n_ticks": F.count("*"),
        "wide_ticks": F.count_if(entry_spread() > strategy.max_spread),
    }
    return (
        distinct_ticks.filter(all_positive("bid"))
        .groupBy("market", F.window("ts", f"{seconds} seconds"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select("market", F.col("window.start").alias("bar_start"), *aggregates)
    )
