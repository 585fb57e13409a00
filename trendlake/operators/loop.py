"""Replay of the full trading loop on recorded inputs: screen, admit, track and unblock the market."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.clock import floor_time, end_time_micros, add_duration
from trendlake.functions.prices import market_name
from trendlake.operators import admission, screen, tracking
from trendlake.operators.ledger import is_unclosed
from trendlake.session import materialize
from trendlake.settings import Strategy


def replay_cycles(
    market_metrics: DataFrame, trades: DataFrame, ticks: DataFrame, strategy: Strategy
) -> DataFrame:
    """Replay the cycles in ``market_metrics`` and return the final state of unclosed and newly admitted trades.

    Each cycle raises stops and publishes a shortlist, which the next admission pass reads. The loop's only feedback
    is that an active trade blocks its market, so cycles need not run sequentially: every candidate is tracked as if
    it were admitted, and then kept only if its market was not blocked.
    """
    interval_seconds = strategy.admission_seconds
    next_admission_at = add_duration(
        floor_time("timestamp", interval_seconds), timedelta(seconds=interval_seconds)
    )
    candidates = admission.build_pending_trades(
        screen.shortlist(market_metrics, strategy), next_admission_at, strategy
    )
    resumed = trades.filter(is_unclosed(strategy))
    stop_raises = market_metrics.select(
        market_name(F.lit(strategy.base)).alias("market"),
        F.col("as_of").alias("ts"),
        "average",
    )
    positions = tracking.trades_to_positions(
        resumed.unionByName(candidates, allowMissingColumns=True), strategy
    )
    tracked = tracking.follow_in_time(
        positions, ticks, strategy, stop_raises, wait_for_snapshot=True
    )
    tracked = materialize(tracked.withColumn("ended_at", tracking.ended_at()))

    resumed = tracked.filter(F.isnotnull("id"))
    candidates = tracked.filter(F.isnull("id"))
    blocked_quotes = resumed.groupBy("quote").agg(
        F.max(end_time_micros("ended_at")).alias("busy_until")
    )
    unblocked = (
        candidates.join(blocked_quotes, "quote", "left")
        .filter(F.isnull("busy_until") | (F.col("busy_until") < F.unix_micros("since")))
        .select(candidates.columns)
    )
    admitted = admission.admit_non_overlapping(
        unblocked, ["quote"], "since", F.col("ended_at")
    )
    last_id = trades.agg(F.max("id")).first()[0] or 0
    return (
        resumed.withColumn("origin", F.lit("resumed"))
        .unionByName(
            admission.assign_trade_ids(admitted, last_id).withColumn(
                "origin", F.lit("admitted")
            )
        )
        .withColumn(
            "return_ratio",
            F.when(F.isnotnull("close_at"), F.try_divide("close", "open")),
        )
    )
