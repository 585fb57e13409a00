"""Speculative processing of a position across many slices of a high-volume market in parallel.

Processing slices sequentially takes one pass per slice. However, while a position stays active, its state at the
start of each slice can be predicted from small summaries of the preceding slices. ``replicate_to_slices`` sends a
replica with the predicted state to each upcoming slice, and ``merge_speculative_results`` keeps the results up to the
first slice that ends the position or contradicts a prediction. A misprediction therefore costs an extra pass but
never changes the result.

Summary tables have one entry per slice, which bounds their size and makes them safe to broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.slices import Slices, count_leading
from trendlake.operators.stops import OPEN
from trendlake.session import materialize, materialize_for_join
from trendlake.settings import Strategy
from trendlake.sources.schemas import MESSAGE_ORDER

# Carried columns determine a slice's result; aggregated columns only accumulate across slices.
_CARRIED_COLUMNS = ("status", "target", "last_bid", "paused")
_AGGREGATED_COLUMNS = ("highest_bid", "updated_at", "seen_until", "waited")
# Stop raises are predicted by exponentiation, which rounds differently from repeated multiplication.
_ROUNDING_TOLERANCE = 1e-12


def _collect_summaries_by_market(summaries: DataFrame) -> DataFrame:
    """Collect each market's slice ``summaries`` into an ``outlines`` array, ordered by slice."""
    summary = F.struct("slice", *summaries.drop("market", "slice").columns)
    market_summaries = summaries.groupBy("market").agg(
        F.sort_array(F.collect_list(summary)).alias("outlines")
    )
    return F.broadcast(materialize(market_summaries))


def assign_start_slice(
    positions: DataFrame, events: DataFrame, slices: Slices
) -> DataFrame:
    """Tag each position with the first slice that can affect it. ``events`` covers the markets split into slices."""
    slice_bounds = (
        events.groupBy("market", "slice")
        .agg(F.max("ts").alias("reach"), F.max("seq").alias("top_seq"))
        .withColumn(
            "reach", F.max("reach").over(Window.partitionBy("market").orderBy("slice"))
        )
    )

    def can_skip(bounds: Column) -> Column:
        return (bounds["top_seq"] < _cursor(slices)["seq"]) | (
            (bounds["reach"] < F.col("since")) & ~F.col("paused")
        )

    joined = positions.join(
        _collect_summaries_by_market(slice_bounds), "market", "left"
    )
    joined = count_leading(joined, "past", "outlines", can_skip, slices.most_slices)
    last_slice = F.coalesce(F.try_element_at("outlines", F.lit(-1))["slice"], F.lit(0))
    first_slice = F.coalesce(F.get("outlines", "past")["slice"], last_slice)
    return joined.select(
        *positions.columns, first_slice.alias("slice"), last_slice.alias("last_slice")
    )


def _cursor(slices: Slices) -> Column:
    """Return the offset of the last message delivered to a position, or null if slices are not in message order."""
    offset = F.struct(
        F.col("last_seq").alias("seq"), F.col("last_msg_idx").alias("msg_idx")
    )
    return F.when(F.lit(slices.order == list(MESSAGE_ORDER)), offset)


def summarize_slices(
    events: DataFrame, slices: Slices, strategy: Strategy
) -> DataFrame:
    """Summarize the effect of each slice of ``events`` on a position that stays active throughout it.

    A slice updates the stop to ``growth * max(stop, stop_factor * top)``. ``growth`` compounds the slice's stop
    raises, and ``top`` is the maximum of its prices, each divided by the cumulative growth up to that event.
    """
    sort_key = F.struct(*slices.order)
    is_tradable = F.col("tradable")
    tradable_bid = F.when(is_tradable, F.col("bid"))
    growth = F.lit(1.0)
    if slices.order != list(MESSAGE_ORDER):
        running_window = Window.partitionBy("market", "slice").orderBy(*slices.order)
        growth = F.pow(
            F.lit(strategy.rise_factor), F.count_if("is_raise").over(running_window)
        )
    agg_exprs = {
        "growth": F.max("growth"),
        "top_raise": F.max(F.when(F.col("is_raise"), F.col("bid") / F.col("growth"))),
        "top_bid": F.max(tradable_bid / F.col("growth")),
        "only_bid": F.when(
            F.min(tradable_bid) == F.max(tradable_bid), F.max(tradable_bid)
        ),
        "last_bid": F.max_by("bid", F.when(is_tradable, sort_key)),
        "ends_paused": F.max_by(
            is_tradable, F.when(is_tradable | F.col("is_snapshot"), sort_key)
        ),
    }
    grouped = events.withColumn("growth", growth).groupBy("market", "slice")
    return _collect_summaries_by_market(
        grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )


def replicate_to_slices(
    positions: DataFrame, summaries: DataFrame, max_slices: int, wait_for_snapshot: bool
) -> DataFrame:
    """Replicate each position with its predicted state to at most ``max_slices`` slices, starting at its current one.

    Replicas share a ``_position`` id, and ``_expected`` is the starting state of the next replica.
    """

    def predict_next_state(state: Column, summary: Column) -> Column:
        is_open = state["status"] == OPEN
        max_bid = F.when(
            is_open & ~(summary["only_bid"] == state["last_bid"]).eqNullSafe(True),
            summary["top_bid"],
        )
        stop_floor = F.col("stop_factor") * F.greatest(summary["top_raise"], max_bid)
        next_state = {
            "status": state["status"],
            "target": summary["growth"] * F.greatest(state["target"], stop_floor),
            "last_bid": F.coalesce(
                F.when(is_open, summary["last_bid"]), state["last_bid"]
            ),
            "paused": ~is_open
            & F.lit(wait_for_snapshot)
            & F.coalesce(summary["ends_paused"], state["paused"]),
            "slice": summary["slice"] + 1,
        }
        return F.struct(*(expr.alias(name) for name, expr in next_state.items()))

    num_transitions = F.least(
        F.col("last_slice") - F.col("slice"), F.lit(max_slices - 1)
    )
    upcoming_summaries = F.slice(
        "outlines", F.col("slice") + 1 - F.col("outlines")[0]["slice"], num_transitions
    )
    states = F.aggregate(
        upcoming_summaries,
        F.array(F.struct(*_CARRIED_COLUMNS, "slice")),
        lambda acc, summary: F.array_append(
            acc, predict_next_state(F.element_at(acc, -1), summary)
        ),
    )
    transitions = F.transform(
        "_states",
        lambda state, i: F.struct(
            state.alias("own"), F.get("_states", i + 1).alias("next")
        ),
    )
    initial_aggs = {
        name: F.when(F.col("_copy") == 0, F.col(name)) for name in _AGGREGATED_COLUMNS
    }
    replicas = (
        materialize(positions.withColumn("_position", F.monotonically_increasing_id()))
        .join(summaries, "market")
        .withColumn("_states", states)
        .select(
            *positions.columns,
            "_position",
            F.posexplode(transitions).alias("_copy", "_step")
        )
        .withColumns(
            initial_aggs
            | {name: F.col("_step.own")[name] for name in (*_CARRIED_COLUMNS, "slice")}
        )
    )
    expected = F.col("_step.next").alias("_expected")
    return materialize(
        replicas.fillna(0, ["waited"]).select(*positions.columns, "_position", expected)
    )


def merge_speculative_results(results: DataFrame) -> DataFrame:
    """Return each position's state after its last replica with a correct starting state, plus the moves up to it."""
    expected = F.col("_expected")
    is_move = F.isnotnull("move")
    matches_prediction = F.abs(
        F.col("target") - expected["target"]
    ) <= _ROUNDING_TOLERANCE * F.abs("target")
    for name in ("status", "last_bid", "paused"):
        matches_prediction &= F.col(name).eqNullSafe(expected[name])
    position_window = Window.partitionBy("_position")
    last_valid_slice = F.min(
        F.when(matches_prediction, None).otherwise(F.col("slice"))
    ).over(position_window)
    running_window = position_window.orderBy("slice")
    running_aggs = {
        name: F.last(name, ignorenulls=True).over(running_window)
        for name in ("highest_bid", "updated_at")
    }
    running_aggs |= {
        "seen_until": F.max("seen_until").over(running_window),
        "waited": F.sum("waited").over(running_window),
    }
    positions = materialize_for_join(
        results.filter(~is_move)
        .withColumns(running_aggs | {"_last": last_valid_slice})
        .filter("slice = _last")
    )
    moves = (
        results.filter(is_move)
        .join(positions.select("_position", "_last"), "_position")
        .filter("slice <= _last")
    )
    return positions.unionByName(moves).drop("_position", "_expected", "_last")
