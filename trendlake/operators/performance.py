"""Performance metrics and integrity checks for ledger trades. Quantities and fees are not modeled."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.clock import MICROS_PER_SECOND, end_time_micros, utc_day
from trendlake.operators.ledger import is_settled
from trendlake.operators.slices import Slices, running_max, total


def compute_trade_returns(trades: DataFrame) -> DataFrame:
    """Compute the return ratio, entry and exit slippage ratios, and holding time of each closed trade."""
    return trades.filter(F.isnotnull("close_at")).select(
        "id",
        "base",
        "quote",
        F.try_divide("close", "open").alias("return_ratio"),
        F.try_divide("open", "open_average").alias("entry_ratio"),
        F.try_divide("close", "target").alias("exit_ratio"),
        (
            (F.unix_micros("close_at") - F.unix_micros("open_at")) / MICROS_PER_SECOND
        ).alias("held_seconds"),
    )


def build_scorecard(trades: DataFrame) -> DataFrame:
    """Aggregate wins, losses and return ratios of settled trades per quote and day, per quote and per base.

    The exact median is selected by rank, because the built-in collects all of a base's ratios in a single task.
    """
    scope = F.col("scope")
    group_key = F.struct(
        "scope",
        "base",
        F.when(scope != "base", F.col("quote")).alias("quote"),
        F.when(scope == "day", utc_day("close_at")).alias("day"),
    )
    returns = (
        trades.filter(is_settled())
        .withColumn("scope", F.explode(F.lit(["day", "quote", "base"])))
        .select(
            group_key.alias("group"),
            "id",
            "open",
            "close",
            F.try_divide("close", "open").alias("ratio"),
        )
    )
    slices = Slices(returns, ["group"], ["ratio", "id"])
    returns = slices.running(
        slices.tag(returns), inclusive=True, from_worst=total(F.lit(1))
    )
    returns = slices.running(
        returns, inclusive=True, backwards=True, from_best=total(F.lit(1))
    )
    is_median_row = F.abs(F.col("from_worst") - F.col("from_best")) <= 1
    metrics = {
        "n_trades": F.count("*"),
        "wins": F.count_if(F.col("close") > F.col("open")),
        "losses": F.count_if(F.col("close") < F.col("open")),
        "mean_ratio": F.avg("ratio"),
        "median_ratio": F.avg(F.when(is_median_row, F.col("ratio"))),
        "best_ratio": F.max("ratio"),
        "worst_ratio": F.min("ratio"),
    }
    return (
        returns.groupBy("group")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
        .select("group.*", *metrics)
    )


def compute_equity_curve(trades: DataFrame) -> DataFrame:
    """Compute cumulative equity and its high-water mark per base, assuming one unit is invested per settled trade."""
    gains = trades.filter(is_settled()).select(
        "id", "base", "close_at", (F.try_divide("close", "open") - 1).alias("gain")
    )
    slices = Slices(gains, ["base"], ["close_at", "id"])
    curve = slices.running(
        slices.tag(gains), inclusive=True, gained=total("gain")
    ).withColumn("equity", 1 + F.col("gained"))
    return slices.running(curve, inclusive=True, best=running_max("equity")).select(
        "id", "base", "close_at", "equity", F.greatest("best", F.lit(1.0)).alias("peak")
    )


def count_open_positions(trades: DataFrame) -> DataFrame:
    """Count the positions opened and closed per base and timestamp, and those held immediately afterwards."""
    filled_trades = trades.filter(
        F.isnotnull("open") & (end_time_micros("close_at") > F.unix_micros("open_at"))
    )
    events = filled_trades.unpivot(
        "base", ["open_at", "close_at"], "move", "ts"
    ).filter(F.isnotnull("ts"))
    event_counts = events.groupBy("base", "ts").agg(
        F.count_if(F.col("move") == "open_at").alias("opened"),
        F.count_if(F.col("move") == "close_at").alias("closed"),
    )
    net_change = F.col("opened") - F.col("closed")
    return Slices(events, ["base"], ["ts"]).running(
        event_counts, inclusive=True, held=total(net_change)
    )


def find_rule_violations(trades: DataFrame, stale_cutoff: datetime) -> DataFrame:
    """Return one row per trade and violated rule. Unclosed trades with no write after ``stale_cutoff`` are 'silent'."""
    slices = Slices(trades, ["base", "quote"], ["open_at", "id"])
    is_closed = F.isnotnull("close_at")
    checks = {
        "overlap": F.col("busy_until") > F.unix_micros("open_at"),
        "unpriced": is_closed & (F.isnull("open") | F.isnull("close")),
        "reversed": F.col("close_at") < F.col("open_at"),
        "no_last_bid": ~is_closed & F.isnotnull("open") & F.isnull("highest_bid"),
        "silent": ~is_closed & (F.greatest("open_at", "updated_at") <= stale_cutoff),
    }
    return (
        slices.running(trades, busy_until=running_max(end_time_micros("close_at")))
        .withColumn(
            "fault",
            F.explode(
                F.array(
                    *(F.when(condition, name) for name, condition in checks.items())
                )
            ),
        )
        .filter(F.isnotnull("fault"))
        .select("id", "fault", "base", "quote")
    )
