"""Estimate the returns of closed paper trades by simulating fills against the recorded order books."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.prices import market_name, all_positive
from trendlake.operators import book
from trendlake.operators.intervals import join_as_of
from trendlake.operators.ledger import is_settled
from trendlake.operators.slices import Slices, running_max, total
from trendlake.session import materialize
from trendlake.settings import Strategy
from trendlake.sources.schemas import MESSAGE_KEY


def simulate_fills(
    trades: DataFrame, events: DataFrame, stakes: Sequence[int], strategy: Strategy
) -> DataFrame:
    """Compute ``coins`` bought and ``fill_ratio`` per stake for settled trades within their market's recorded range.

    The stake is filled against the asks at ``open_at``, best price first, and the coins are sold against the bids at
    ``close_at``. The ``outcome`` is 'no_entry' or 'no_exit' if a side has insufficient depth. An as-of join on
    cumulative depth matches each order to only the last level it reaches, avoiding a join with every book level.
    """
    recorded_ranges = events.groupBy("market").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    eligible_trades = materialize(
        trades.filter(is_settled() & (F.col("base") == strategy.base))
        .withColumn("market", market_name())
        .join(recorded_ranges, "market")
        .filter("first <= open_at AND open_at <= close_at AND close_at <= last")
    )
    order_times = eligible_trades.selectExpr(
        "id", "market", "stack(2, 'ask', open_at, 'bid', close_at) AS (side, ts)"
    )
    messages = materialize(_join_last_message_as_of(order_times, events))
    ladder_key = F.concat_ws(" ", "side", *reversed(MESSAGE_KEY)).alias("ladder")
    depth = materialize(
        _compute_cumulative_depth(
            book.get_books_after(events, messages).select(
                ladder_key, "side", "price", "size"
            )
        )
    )

    def fill_orders(orders: DataFrame, side: str, output_col: str) -> DataFrame:
        keyed_orders = materialize(
            orders.join(
                messages.filter(F.col("side") == side).select("id", ladder_key), "id"
            )
        )
        remaining = F.col("given") - F.col("given_before")
        received = F.when(
            F.col("given") <= F.col("given_after"),
            F.col("got_before") + remaining * F.col("rate"),
        )
        return join_as_of(keyed_orders, depth, "ladder", "given").select(
            *orders.drop("given").columns, received.alias(output_col)
        )

    orders = eligible_trades.select(
        "id",
        F.explode(F.lit(list(stakes))).alias("stake"),
        F.expr("close / open AS paper_ratio"),
    )
    entry_fills = fill_orders(
        orders.withColumn("given", F.col("stake").cast("double")), "ask", "coins"
    )
    exit_fills = fill_orders(
        entry_fills.withColumn("given", F.col("coins")), "bid", "proceeds"
    )
    outcome = (
        F.when(F.isnull("coins"), "no_entry")
        .when(F.isnull("proceeds"), "no_exit")
        .otherwise("filled")
    )
    fill_ratio = F.try_divide("proceeds", "stake").alias("fill_ratio")
    return exit_fills.select(
        "id", "stake", outcome.alias("outcome"), "coins", fill_ratio, "paper_ratio"
    )


def _join_last_message_as_of(order_times: DataFrame, events: DataFrame) -> DataFrame:
    """Join each order time to its market's last message, in message order, timestamped at or before that time."""
    last_messages = events.groupBy("market", "ts").agg(
        F.max(book.message_position()).alias("message")
    )
    timeline = order_times.unionByName(
        last_messages, allowMissingColumns=True
    ).withColumn("asks", F.isnull("message"))
    matched = Slices(timeline, ["market"], ["ts", "asks"]).running(
        timeline, last=running_max("message")
    )
    return matched.filter("asks").select("id", "side", "market", "last.*")


def _compute_cumulative_depth(levels: DataFrame) -> DataFrame:
    """Compute the cumulative amounts spent and received before each level, best first, and its exchange ``rate``."""
    is_ask = F.col("side") == "ask"
    notional = F.col("price").cast("double") * F.col("size")
    spent = F.when(is_ask, notional).otherwise(F.col("size"))
    received = F.when(is_ask, F.col("size")).otherwise(notional)
    sort_key = F.when(is_ask, F.col("price")).otherwise(-F.col("price"))
    valid_levels = levels.filter(all_positive("price", "size")).withColumn(
        "rank", sort_key
    )
    cumulative = Slices(valid_levels, ["ladder"], ["rank"]).running(
        valid_levels, given=total(spent), got_before=total(received)
    )
    return cumulative.fillna(0.0, ["given", "got_before"]).select(
        "ladder",
        "given",
        F.col("given").alias("given_before"),
        (F.col("given") + spent).alias("given_after"),
        "got_before",
        F.try_divide(received, spent).alias("rate"),
    )
