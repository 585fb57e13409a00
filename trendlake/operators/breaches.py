"""Find the intervals in which an open trade's bid was below its stop, deriving stops only from their change log.

Uses gaps-and-islands: number the ticks once per market, keep each trade's breaches, and group consecutive numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.prices import bid_changed, exit_spread
from trendlake.operators.intervals import join_during
from trendlake.operators.slices import Slices, nearest_non_null, with_row_number, total
from trendlake.operators.stops import ENTRY
from trendlake.operators.ticks import filter_two_sided
from trendlake.session import materialize, materialize_for_join
from trendlake.settings import Strategy
from trendlake.sources.schemas import MESSAGE_ORDER

BREACH_SCHEMA = (
    "id bigint, spell_no bigint, started_at timestamp, last_at timestamp, first_stop double, worst_ratio double, "
    "n_ticks bigint, n_unchanged bigint, n_wide bigint, outcome string"
)


def find_breach_intervals(
    positions: DataFrame, stop_moves: DataFrame, ticks: DataFrame, strategy: Strategy
) -> DataFrame:
    """Return one row per run of consecutive ticks below the stop, given ``positions`` and their ``stop_moves``.

    A tick triggers no sale if its bid is unchanged (checked first) or its spread is too wide. ``outcome`` is 'closed'
    if the interval ends in a sale, 'recovered' if a tick at or above the stop follows, and 'ongoing' otherwise.
    """
    numbered_ticks = _number_ticks(
        filter_two_sided(ticks).join(
            materialize_for_join(positions.select("market").distinct()),
            "market",
            "left_semi",
        )
    )
    breaches = materialize(
        _find_breaching_ticks(
            _get_stop_intervals(positions, stop_moves), numbered_ticks, strategy
        )
    )
    exits = (
        breaches.filter("action = 'sold'")
        .groupBy("id")
        .agg(F.min("n").alias("sold_at"))
    )
    breaches_until_exit = breaches.join(
        materialize_for_join(exits), "id", "left"
    ).filter("sold_at IS NULL OR n <= sold_at")

    action = F.col("action")
    breach_groups = with_row_number(
        breaches_until_exit, ["id"], ["n"], "breach_no"
    ).groupBy("id", "market", F.col("n") - F.col("breach_no"))
    intervals = breach_groups.agg(
        F.max("n").alias("last_n"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("last_at"),
        F.min_by("stop", "n").alias("first_stop"),
        F.min(F.col("bid") / F.col("stop")).alias("worst_ratio"),
        F.count("*").alias("n_ticks"),
        *(
            F.count_if(action == name).alias(f"n_{name}")
            for name in ("unchanged", "wide", "sold")
        ),
    )
    last_tick_numbers = numbered_ticks.groupBy("market").agg(F.max("n").alias("length"))
    outcome = F.when(F.col("n_sold") > 0, "closed").when(
        F.col("last_n") < F.col("length"), "recovered"
    )
    with_outcomes = materialize(
        intervals.join(last_tick_numbers, "market").withColumn(
            "outcome", outcome.otherwise("ongoing")
        )
    )
    return with_row_number(with_outcomes, ["id"], ["last_n"], "spell_no")


def _time_sort_key(ts_column: str) -> Column:
    """Build a chronological sort key. A key with a null ``seq`` sorts before all ticks with the same timestamp."""
    return F.struct(F.col(ts_column).alias("ts"), *MESSAGE_ORDER)


def _number_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate each market's ticks and add their chronological index ``n`` and the previous tick as ``before``."""
    slices = Slices(ticks, ["market"], ["ts", *MESSAGE_ORDER])
    deduplicated = slices.reusable(slices.distinct(ticks))
    numbered = slices.running(
        deduplicated, n=total(F.lit(1)), before=nearest_non_null(F.struct("ts", "bid"))
    )
    return materialize(
        numbered.select(*ticks.columns, F.nvl("n", F.lit(0)).alias("n"), "before")
    )


def _get_stop_intervals(positions: DataFrame, stop_moves: DataFrame) -> DataFrame:
    """Return every stop a trade had while open, valid from ``after`` (exclusive) to ``next`` (inclusive)."""
    entries = stop_moves.filter(F.col("cause") == ENTRY).select(
        "id", F.col("move_no").alias("entry_no")
    )
    next_moves = stop_moves.select(
        "id",
        (F.col("move_no") - 1).alias("move_no"),
        _time_sort_key("valid_from").alias("next"),
    )
    return materialize(
        stop_moves.join(next_moves, ["id", "move_no"], "left")
        .join(
            positions.select("id", "market", "since", "open", "highest_bid").join(
                entries, "id", "left"
            ),
            "id",
        )
        .filter(F.isnotnull("open") | (F.col("move_no") >= F.col("entry_no")))
        .withColumn("after", _time_sort_key("valid_from"))
        .withColumnsRenamed(
            {"valid_from": "start", "valid_to": "end", "target": "stop"}
        )
        .select(
            "id",
            "market",
            "since",
            "highest_bid",
            "stop",
            "start",
            "end",
            "after",
            "next",
        )
    )


def _find_breaching_ticks(
    stop_intervals: DataFrame, numbered_ticks: DataFrame, strategy: Strategy
) -> DataFrame:
    """Return the ticks below each stop, with the resulting ``action``: 'unchanged', 'wide' or 'sold'."""
    is_in_interval = (_time_sort_key("ts") > F.col("after")) & (
        F.isnull("next") | (_time_sort_key("ts") <= F.col("next"))
    )
    previous_bid = F.when(
        F.col("before.ts") >= F.col("since"), F.col("before.bid")
    ).otherwise(F.col("highest_bid"))
    action = F.when(~bid_changed(previous_bid), "unchanged").when(
        exit_spread() > strategy.max_spread, "wide"
    )
    return (
        join_during(stop_intervals, numbered_ticks)
        .filter(is_in_interval & (F.col("bid") < F.col("stop")))
        .select(
            "id",
            "market",
            "n",
            "ts",
            "bid",
            "stop",
            action.otherwise("sold").alias("action"),
        )
    )
