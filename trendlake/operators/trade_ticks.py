"""Analyze trades against the recorded ticks of their markets."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.clock import add_duration, time_bucket
from trendlake.functions.prices import (
    bid_changed,
    entry_spread,
    exit_spread,
    market_name,
    all_positive,
)
from trendlake.operators import tracking
from trendlake.operators.book import message_position
from trendlake.operators.intervals import (
    aggregate_during,
    aggregate_in_boxes,
    join_crowded,
    join_during,
)
from trendlake.operators.ledger import DELETE, INSERT, is_settled, is_unclosed
from trendlake.operators.slices import (
    Slices,
    running_max,
    running_min,
    nearest_non_null,
    total,
)
from trendlake.operators.stops import OPEN, PENDING, REJECTED_STATUSES
from trendlake.operators.ticks import select_quotes, filter_two_sided
from trendlake.session import materialize_for_join
from trendlake.settings import Strategy
from trendlake.sources.schemas import MESSAGE_KEY, MESSAGE_ORDER

_ONE_MICROSECOND = timedelta(microseconds=1)
_FEW_ENTRIES = 16  # up to this many entries per market and admission interval are joined directly to their ticks


def _get_trade_intervals(trades: DataFrame) -> DataFrame:
    return trades.select(
        "id",
        market_name().alias("market"),
        F.col("open_at").alias("start"),
        F.col("close_at").alias("end"),
    )


def join_ticks_to_trades(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Join each trade to its market's distinct ticks from ``open_at`` to ``close_at``."""
    return join_during(
        _get_trade_intervals(trades), select_quotes(ticks).distinct()
    ).select("id", *MESSAGE_KEY, "ts", "bid", "ask")


def compute_excursions(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute the maximum favorable and adverse bid excursions over each settled trade's holding period."""
    settled_trades = trades.filter(is_settled())
    bids = (
        ticks.filter(all_positive("bid")).select(*MESSAGE_KEY, "ts", "bid").distinct()
    )
    peak_sort_key = F.struct((-F.col("bid")).alias("minus_bid"), "ts")
    extremes = aggregate_during(
        _get_trade_intervals(settled_trades),
        bids,
        n_ticks=(F.sum, F.lit(1)),
        worst=(F.min, F.col("bid")),
        peak=(F.min, peak_sort_key),
    ).withColumns({"best": -F.col("peak.minus_bid"), "best_at": F.col("peak.ts")})
    return settled_trades.join(extremes, "id", "left").select(
        "id",
        F.coalesce("n_ticks", F.lit(0)).alias("n_ticks"),
        F.try_divide("best", "open").alias("best_ratio"),
        F.try_divide("worst", "open").alias("worst_ratio"),
        "best_at",
        F.try_divide("close", "best").alias("kept_ratio"),
    )


def mark_to_market(
    trades: DataFrame, ticks: DataFrame, as_of: datetime, strategy: Strategy
) -> DataFrame:
    """Value unclosed trades at their market's latest positive bid at or before ``as_of``, if there is one."""
    marks = (
        ticks.filter(all_positive("bid") & (F.col("ts") <= as_of))
        .groupBy("market")
        .agg(F.max_by(F.struct("ts", "bid"), message_position()).alias("mark"))
    )
    unclosed_trades = trades.filter(is_unclosed(strategy)).withColumn(
        "market", market_name()
    )
    return unclosed_trades.join(marks, "market", "left").select(
        "id",
        "quote",
        F.when(F.isnull("open"), PENDING).otherwise(OPEN).alias("status"),
        "target",
        F.col("mark.ts").alias("marked_at"),
        "mark.bid",
        F.try_divide("mark.bid", "open").alias("value_ratio"),
        F.try_divide("mark.bid", "target").alias("stop_ratio"),
    )


def evaluate_entry_decisions(
    trades: DataFrame, ticks: DataFrame, strategy: Strategy
) -> DataFrame:
    """Return each pending trade's first enter or reject ``decision`` and the number of ticks it ``waited`` for it."""
    pending_trades = trades.filter(is_unclosed(strategy) & F.isnull("open")).withColumn(
        "stored_target", F.col("target")
    )
    status = F.col("status")
    return tracking.follow(
        tracking.trades_to_positions(pending_trades, strategy),
        ticks,
        strategy,
        while_in=(PENDING,),
    ).select(
        "id",
        F.when(status == PENDING, "waiting")
        .when(status.isin(*REJECTED_STATUSES), status)
        .otherwise("enter")
        .alias("decision"),
        "decided_at",
        F.try_divide("decided_bid", "stored_target").alias("bid_ratio"),
        "waited",
        "open",
        F.coalesce(F.col("open") * F.col("stop_factor"), "stored_target").alias(
            "target"
        ),
    )


def trace_trailing_stops(
    trades: DataFrame, ticks: DataFrame, strategy: Strategy
) -> DataFrame:
    """Return the effective ``stop`` and the ``action`` at every bid change of each open trade, up to its exit.

    Trades are simulated first to find where each ends, so the join excludes any later ticks.
    """
    open_trades = trades.filter(is_unclosed(strategy) & F.isnotnull("open")).withColumn(
        "stored", F.struct("target", "highest_bid")
    )
    last_message = F.struct(
        F.col("last_seq").alias("seq"), F.col("last_msg_idx").alias("msg_idx")
    )
    lifetimes = materialize_for_join(
        tracking.follow(
            tracking.trades_to_positions(open_trades, strategy), ticks, strategy
        )
        .filter(F.isnotnull("seen_until"))
        .withColumns(
            {
                "start": F.col("since"),
                "end": F.col("seen_until"),
                "last_message": last_message,
            }
        )
        .select("id", "market", "stored", "start", "end", "last_message")
    )
    slices = Slices(filter_two_sided(ticks), ["market"], MESSAGE_ORDER)
    trade_ticks = join_during(lifetimes, filter_two_sided(ticks)).filter(
        message_position() <= F.col("last_message")
    )
    trade_ticks = slices.tag(
        slices.thinned(trade_ticks.drop("start", "end", "last_message"))
    )
    with_previous_bid = slices.running(
        slices.reusable(trade_ticks),
        within=["id"],
        previous_bid=nearest_non_null("bid"),
    )
    bid_changes = with_previous_bid.filter(
        F.coalesce(
            bid_changed(F.coalesce("previous_bid", "stored.highest_bid")), F.lit(True)
        )
    )
    stop = F.greatest("stored.target", F.col("peak") * strategy.stop_factor)
    action = (
        F.when(F.col("bid") >= stop, "follow")
        .when(exit_spread() > strategy.max_spread, "hold")
        .otherwise("exit")
    )
    return slices.running(bid_changes, within=["id"], peak=running_max("bid")).select(
        "id", *MESSAGE_ORDER, "ts", "bid", stop.alias("stop"), action.alias("action")
    )


def _get_trade_lifetimes(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the market, start and end of trades that are unclosed in the ledger or inserted in the change log."""
    insert_fields = F.struct(market_name().alias("market"), "changed_at")
    ends_trade = (F.col("op") == DELETE) | F.isnotnull("close_at")
    logged_lifetimes = changes.groupBy(F.col("trade_id").alias("id")).agg(
        F.min_by(insert_fields, F.when(F.col("op") == INSERT, F.col("version"))).alias(
            "inserted"
        ),
        F.min(F.when(ends_trade, F.col("changed_at"))).alias("end"),
    )
    is_in_ledger = F.isnotnull("open_at")
    return (
        trades.join(logged_lifetimes, "id", "full")
        .filter(
            F.when(is_in_ledger, F.isnull("close_at")).otherwise(
                F.isnotnull("inserted")
            )
        )
        .select(
            "id",
            F.when(is_in_ledger, market_name())
            .otherwise(F.col("inserted.market"))
            .alias("market"),
            F.coalesce("open_at", "inserted.changed_at").alias("start"),
            "end",
            F.col("target").alias("stored_target"),
        )
    )


def check_logged_stop_breaches(
    trades: DataFrame, changes: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Join each tick of a live trade to the latest ``target`` as of that tick and flag whether it was ``breached``.

    The as-of join is resolved on the small side by converting each write to its validity interval.
    """
    lifetimes = _get_trade_lifetimes(trades, changes)
    target_updates = changes.filter(F.isnotnull("target")).select(
        F.col("trade_id").alias("id"), "changed_at", "version", "target"
    )
    slices = Slices(target_updates, ["id"], ["changed_at", "version"])
    # A placeholder row with a null timestamp sorts first and represents the target stored in the ledger.
    target_history = target_updates.unionByName(
        lifetimes.select("id"), allowMissingColumns=True
    )
    stop_intervals = (
        slices.running(
            slices.thinned(target_history),
            backwards=True,
            replaced_at=nearest_non_null("changed_at"),
        )
        .join(lifetimes, "id")
        .select(
            "id",
            "market",
            F.greatest("start", "changed_at").alias("start"),
            F.least("end", add_duration("replaced_at", -_ONE_MICROSECOND)).alias("end"),
            F.coalesce("target", "stored_target").alias("target"),
        )
    )
    return _flag_stop_breaches(stop_intervals, ticks)


def check_stop_history_breaches(
    trades: DataFrame, moves: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Like ``check_logged_stop_breaches``, but for stop history ``moves``. The last stop also covers the closing tick."""
    last_moves = moves.groupBy("id").agg(F.max("move_no").alias("last_move"))
    end = F.when(F.col("move_no") == F.col("last_move"), F.col("valid_to")).otherwise(
        add_duration("valid_to", -_ONE_MICROSECOND)
    )
    stop_intervals = (
        moves.join(last_moves, "id")
        .join(trades.select("id", market_name().alias("market")), "id")
        .select(
            "id",
            "market",
            F.col("valid_from").alias("start"),
            end.alias("end"),
            "target",
        )
    )
    return _flag_stop_breaches(stop_intervals, ticks)


def _flag_stop_breaches(stop_intervals: DataFrame, ticks: DataFrame) -> DataFrame:
    return join_during(
        stop_intervals, ticks.select(*MESSAGE_KEY, "ts", "bid").distinct()
    ).select(
        "id",
        *MESSAGE_ORDER,
        "ts",
        "bid",
        "target",
        (F.col("bid") < F.col("target")).alias("breached")
    )


def count_entry_opportunities(
    entries: DataFrame, distinct_ticks: DataFrame, strategy: Strategy
) -> DataFrame:
    """Count the two-sided ticks in each shortlist entry's admission interval, and those that pass the entry check."""
    interval_seconds = strategy.admission_seconds
    two_sided_ticks = filter_two_sided(distinct_ticks)
    join_key = ["quote", "timestamp"]
    entry_windows = entries.select(
        *join_key, "target", market_name(F.lit(strategy.base)).alias("market")
    ).withColumns(
        {
            "start": F.col("timestamp"),
            "interval": time_bucket("timestamp", interval_seconds),
        }
    )
    skewed_keys = materialize_for_join(
        entry_windows.groupBy("market", "interval")
        .count()
        .filter(F.col("count") > _FEW_ENTRIES)
    )
    regular_windows, skewed_windows = (
        entry_windows.join(skewed_keys, ["market", "interval"], how)
        for how in ("left_anti", "left_semi")
    )
    opportunities = _count_opportunities_by_join(
        regular_windows, two_sided_ticks, strategy
    )
    if not skewed_keys.isEmpty():
        opportunities = opportunities.unionByName(
            _count_opportunities_by_range_query(
                skewed_windows, two_sided_ticks, strategy
            )
        )
    return (
        entries.select(join_key)
        .join(opportunities, join_key, "left")
        .fillna(0, ["n_ticks", "n_enterable"])
    )


def _count_opportunities_by_join(
    entry_windows: DataFrame, two_sided_ticks: DataFrame, strategy: Strategy
) -> DataFrame:
    end = add_duration(
        "start", timedelta(seconds=strategy.admission_seconds) - _ONE_MICROSECOND
    )
    can_enter = (
        all_positive("target")
        & (F.col("bid") >= F.col("target"))
        & (F.try_divide("bid", "target") <= strategy.entry_ceiling)
        & (entry_spread() <= strategy.max_spread)
    )
    return (
        join_crowded(
            entry_windows.withColumn("end", end),
            two_sided_ticks,
            strategy.admission_seconds,
        )
        .groupBy("quote", "timestamp")
        .agg(
            F.count("*").alias("n_ticks"),
            F.count_if(can_enter).alias("n_enterable"),
            F.min(F.when(can_enter, F.col("ts"))).alias("first_enterable_at"),
            F.min(F.when(can_enter, F.col("ask"))).alias("best_ask"),
        )
    )


def _count_opportunities_by_range_query(
    entry_windows: DataFrame, two_sided_ticks: DataFrame, strategy: Strategy
) -> DataFrame:
    """Run two (time, bid) range queries per entry: one over all bids and one over the bids at which it could enter."""
    # The entry check divides, which may round differently, so search the doubles near the product for the highest valid bid.
    approx_max_bid = F.col("target") * strategy.entry_ceiling
    candidate_bids = F.array(
        *(approx_max_bid + approx_max_bid * (step * 2.0**-54) for step in range(-8, 9))
    )
    max_bid = F.array_max(
        F.filter(
            candidate_bids,
            lambda bid: F.try_divide(bid, "target") <= strategy.entry_ceiling,
        )
    )
    all_bid_ranges = entry_windows.withColumns(
        {"low": F.lit(0.0), "high": F.lit(float("inf"))}
    )
    query_ranges = (
        entry_windows.filter(all_positive("target"))
        .withColumns({"low": F.col("target"), "high": max_bid})
        .unionByName(all_bid_ranges)
    )
    has_tight_spread = entry_spread() <= strategy.max_spread
    aggregations = {
        "n_ticks": total(F.lit(1)),
        "n_enterable": total(has_tight_spread.cast("int")),
        "first_enterable_at": running_min(F.when(has_tight_spread, F.col("ts"))),
        "best_ask": running_min(F.when(has_tight_spread, F.col("ask"))),
    }
    query_ranges = query_ranges.withColumn(
        "id", F.struct("quote", "timestamp", (F.col("low") == 0).alias("has_all"))
    )
    range_stats = aggregate_in_boxes(
        query_ranges,
        two_sided_ticks.withColumn("price", F.col("bid")),
        strategy.admission_seconds,
        **aggregations
    )
    metrics = (
        F.max(F.when(F.col("id.has_all") == (name == "n_ticks"), F.col(name))).alias(
            name
        )
        for name in aggregations
    )
    return range_stats.groupBy("id.quote", "id.timestamp").agg(*metrics)
