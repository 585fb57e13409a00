"""Stop price history per trade, with point-in-time lookup."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators import tracking
from trendlake.operators.slices import Slices, nearest_non_null, total
from trendlake.operators.stops import ENTRY, RAISE, TRAIL
from trendlake.sources.schemas import MESSAGE_ORDER

STORED = "stored"


def history(live_trades: DataFrame, tracking_results: DataFrame) -> DataFrame:
    """Return each live trade's initial stop and its moves in ``tracking_results``, numbered and with validity intervals.

    A stop is valid until the next move. The last one is valid until the trade is closed or rejected, if ever.
    """
    starts = live_trades.selectExpr(
        "id", "0 AS stage", f"'{STORED}' AS cause", "target", "since AS ts"
    )
    moves = tracking_results.filter(F.isnotnull("move")).select(
        "id", F.lit(1).alias("stage"), "move.*"
    )
    ends = tracking_results.filter(F.isnull("move")).select(
        "id", F.lit(2).alias("stage"), tracking.ended_at().alias("ts")
    )
    return _numbered(starts, moves, ends)


def build_history_from_log(records: DataFrame, events: DataFrame) -> DataFrame:
    """Rebuild ``history`` for the tracked ledger ``records`` from the ``events`` logged by tracking and cycles.

    A raise takes effect at its timestamp. A trade's history starts no earlier than ``since``, when its tracking began.
    """
    tracked_trades = records.filter(F.isnotnull("since")).select(
        "id", "since", F.col("target").alias("last_target")
    )
    initial_stops = events.groupBy("id").agg(
        F.min_by("stored_target", "version").alias("target")
    )
    starts = tracked_trades.join(initial_stops, "id", "left").selectExpr(
        "id",
        "0 AS stage",
        f"'{STORED}' AS cause",
        "coalesce(target, last_target) AS target",
        "since AS ts",
    )
    event = F.col("event")
    cause = (
        F.when(event == "entered", ENTRY)
        .when(event == "stop_moved", TRAIL)
        .when(event.startswith("raise"), RAISE)
    )
    # Raises have no associated tick, so those with the same timestamp are ordered by version.
    sort_cols = {
        "seq": F.when(cause != RAISE, F.col("seq")),
        "msg_idx": F.coalesce("msg_idx", "version"),
    }
    trade_events = events.join(tracked_trades, "id").withColumns(
        sort_cols | {"cause": cause, "ts": F.greatest("ts", "since")}
    )
    moves = trade_events.dropna(subset="cause").select(
        "id", F.lit(1).alias("stage"), "cause", "target", "ts", *MESSAGE_ORDER
    )
    ends = tracked_trades.join(
        trade_events.filter(F.isnull("cause")), "id", "left"
    ).select("id", F.lit(2).alias("stage"), "ts")
    return _numbered(starts, moves, ends)


def _numbered(starts: DataFrame, moves: DataFrame, ends: DataFrame) -> DataFrame:
    events = moves.unionByName(starts, allowMissingColumns=True).unionByName(
        ends, allowMissingColumns=True
    )
    slices = Slices(events, ["id"], ["stage", "ts", *MESSAGE_ORDER])
    numbered_events = slices.running(
        slices.tag(events), inclusive=True, step=total(F.lit(1))
    )
    tick_cols = (
        F.when(F.col("cause").isin(ENTRY, TRAIL), F.col(name)).alias(name)
        for name in MESSAGE_ORDER
    )
    return (
        slices.running(
            numbered_events,
            backwards=True,
            summarise=events,
            valid_to=nearest_non_null("ts"),
        )
        .filter(F.isnotnull("cause"))
        .withColumns({"move_no": F.col("step") - 1, "valid_from": F.col("ts")})
        .select(
            "id", "move_no", "cause", "target", "valid_from", "valid_to", *tick_cols
        )
    )


def in_force(moves: DataFrame, as_of: datetime) -> DataFrame:
    """Return each trade's ``history`` row valid at ``as_of``, after all events at that timestamp are applied."""
    return moves.filter(
        (F.col("valid_from") <= as_of)
        & (F.isnull("valid_to") | (F.col("valid_to") > as_of))
    )
