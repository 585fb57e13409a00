"""Reconstruct order books from snapshots and deltas using aggregations and window functions.

Messages apply in ``seq``, ``msg_idx`` order. A snapshot replaces the book, including zero sizes. A delta upserts the
side and size at its price, or deletes the level if the size is near zero. Each price has one level, regardless of
side. Other message kinds, incomplete rows and events before a market's first snapshot do not affect any level.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.clock import HOUR, QUARTER_HOUR, floor_time
from trendlake.functions.prices import EPSILON
from trendlake.operators.frames import DELTA, SNAPSHOT
from trendlake.operators.slices import Slices, nearest_non_null, total
from trendlake.session import materialize, materialize_for_join
from trendlake.sources.schemas import LEVEL_COLUMNS, MESSAGE_KEY, MESSAGE_ORDER

LEVEL_LIFETIME_SCHEMA = (
    "market string, seq bigint, msg_idx int, price decimal(28,8), side string, size double, "
    "end_seq bigint, end_msg_idx int, ended_by string"
)

# Row roles, in the order they apply within a single message position.
_RESET, _WRITE, _READING = range(3)


def message_position() -> Column:
    return F.struct(*MESSAGE_ORDER)


def is_snapshot() -> Column:
    return F.col("kind") == SNAPSHOT


def is_level_update() -> Column:
    return (
        F.col("kind").isin(SNAPSHOT, DELTA)
        & F.isnotnull("side")
        & F.isnotnull("price")
        & F.isnotnull("size")
    )


def is_level_delete() -> Column:
    return (F.col("kind") == DELTA) & (F.col("size") < EPSILON)


def get_latest_level_updates(events: DataFrame, *keys: str) -> DataFrame:
    """Return the latest update for each price within each group of ``keys``."""
    latest_update = F.max(F.struct(*MESSAGE_ORDER, "kind", "side", "size")).alias(
        "write"
    )
    return (
        events.filter(is_level_update())
        .groupBy(*keys, "price")
        .agg(latest_update)
        .select(*keys, "price", "write.*")
    )


def _get_first_snapshots(events: DataFrame) -> DataFrame:
    return materialize_for_join(
        events.filter(is_snapshot())
        .groupBy("market")
        .agg(F.min(message_position()).alias("snapshot"))
    )


def _filter_from_snapshot(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    return (
        df.join(snapshots, "market")
        .filter(message_position() >= F.col("snapshot"))
        .drop("snapshot")
    )


def get_final_levels(events: DataFrame) -> DataFrame:
    """Return the final levels: the latest update per price, excluding deletes and updates superseded by a snapshot."""
    last_snapshots = (
        events.filter(is_snapshot())
        .groupBy("market")
        .agg(F.max(message_position()).alias("snapshot"))
    )
    active_levels = _filter_from_snapshot(
        get_latest_level_updates(events, "market").filter(~is_level_delete()),
        last_snapshots,
    )
    return active_levels.select("market", "price", "side", "size")


def get_final_top_of_book(events: DataFrame) -> DataFrame:
    """Return the best bid, best ask and level counts of each final book. An empty side has a null price."""
    is_bid = F.col("side") == "bid"
    is_ask = F.col("side") == "ask"
    level = F.struct("price", "size")
    initialized_markets = events.filter(is_snapshot()).select("market").distinct()
    return (
        get_final_levels(events)
        .unionByName(initialized_markets, allowMissingColumns=True)
        .groupBy("market")
        .agg(
            F.max(F.when(is_bid, level))["price"].cast("double").alias("bid"),
            F.max(F.when(is_bid, level))["size"].alias("bid_size"),
            F.min(F.when(is_ask, level))["price"].cast("double").alias("ask"),
            F.min(F.when(is_ask, level))["size"].alias("ask_size"),
            F.count_if(is_bid).alias("bid_levels"),
            F.count_if(is_ask).alias("ask_levels"),
        )
    )


def compact_events(events: DataFrame) -> DataFrame:
    """Compact each market's events into one equivalent message at the position of its last message.

    The result is a snapshot of the final book, or a no-op delta if the market has no snapshot yet.
    """
    last_messages = events.groupBy("market").agg(
        F.max(F.struct(*MESSAGE_ORDER, "ts")).alias("last"),
        F.bool_or(is_snapshot()).alias("has_book"),
    )
    kind = F.when(F.col("has_book"), SNAPSHOT).otherwise(DELTA)
    return last_messages.join(get_final_levels(events), "market", "left").select(
        "market", "last.*", kind.alias("kind"), *LEVEL_COLUMNS
    )


def _with_roles(events: DataFrame) -> DataFrame:
    """Emit write rows for level updates and reset rows, which sort first, for snapshots. Duplicates are kept."""
    roles = F.array(F.when(is_snapshot(), _RESET), F.when(is_level_update(), _WRITE))
    level_columns = [
        F.when(F.col("role") == _WRITE, F.col(name)).alias(name)
        for name in LEVEL_COLUMNS
    ]
    return (
        events.withColumn("role", F.explode(roles))
        .dropna(subset="role")
        .select(*MESSAGE_KEY, "role", "kind", *level_columns)
    )


def _build_role_slices(events: DataFrame) -> Slices:
    return Slices(
        events.withColumn("role", F.lit(_RESET)), ["market"], [*MESSAGE_ORDER, "role"]
    )


def _with_level_ends(df: DataFrame, slices: Slices, *extra_columns: str) -> DataFrame:
    """Add ``end``, the next message that clears the book or updates the same price, to rows tagged with a role.

    ``end`` is a struct of that message's position, ``ended_by`` and ``extra_columns``.
    """
    ended_by = (
        F.when(is_snapshot(), "snapshot")
        .when(is_level_delete(), "delete")
        .otherwise("update")
    )
    message = F.struct(*MESSAGE_ORDER, ended_by.alias("ended_by"), *extra_columns)
    df = slices.tag(slices.thinned(df))
    df = slices.running(
        df,
        backwards=True,
        next_reset=nearest_non_null(F.when(F.col("role") == _RESET, message)),
    )
    df = slices.running(
        df, backwards=True, within=["price"], next_write=nearest_non_null(message)
    )
    return df.withColumn("end", F.least("next_reset", "next_write"))


def _sets_level() -> Column:
    """Check whether a row with an ``end`` sets a level.

    Only the last duplicate of a row qualifies, because earlier ones are ended by their own message.
    """
    is_duplicate = (F.col("end.seq") == F.col("seq")) & (
        F.col("end.msg_idx") == F.col("msg_idx")
    )
    return (
        (F.col("role") == _WRITE)
        & ~is_level_delete()
        & (F.isnull("end") | ~is_duplicate)
    )


def compute_level_lifetimes(events: DataFrame) -> DataFrame:
    """Return every level that was set and the message that ended it (null if the level is still active)."""
    role_rows = _with_roles(_filter_from_snapshot(events, _get_first_snapshots(events)))
    end_exprs = ("end.seq AS end_seq", "end.msg_idx AS end_msg_idx", "end.ended_by")
    levels = _with_level_ends(role_rows, _build_role_slices(events)).filter(
        _sets_level()
    )
    return levels.selectExpr(*MESSAGE_KEY, "price", "side", "size", *end_exprs)


def compute_snapshot_drift(events: DataFrame) -> DataFrame:
    """Compare each snapshot after a market's first with the book reconstructed from deltas up to that point."""

    def build_source_tag(position: Column, source: str) -> Column:
        return F.struct(
            position["seq"].alias("seq"),
            position["msg_idx"].alias("msg_idx"),
            F.lit(source).alias("source"),
        )

    source_tags = F.array(
        F.when(is_snapshot(), build_source_tag(message_position(), "sent")),
        F.when(
            _sets_level() & (F.col("end.ended_by") == "snapshot"),
            build_source_tag(F.col("end"), "rebuilt"),
        ),
    )
    level = F.when(F.isnotnull("price"), F.struct("side", "size"))
    first_snapshots = _get_first_snapshots(events)
    level_pairs = (
        _with_level_ends(
            _with_roles(_filter_from_snapshot(events, first_snapshots)),
            _build_role_slices(events),
        )
        .select("market", *LEVEL_COLUMNS, F.inline(source_tags))
        .filter(F.isnotnull("source"))
        .groupBy(*MESSAGE_KEY, "price")
        .agg(
            *(
                F.max(F.when(F.col("source") == source, level)).alias(source)
                for source in ("sent", "rebuilt")
            )
        )
    )
    sent, rebuilt = F.col("sent"), F.col("rebuilt")
    drift = level_pairs.groupBy(*MESSAGE_KEY).agg(
        F.count_if(sent == rebuilt).alias("matched"),
        F.count_if(sent != rebuilt).alias("changed"),
        F.count_if(sent.isNotNull() & rebuilt.isNull()).alias("missing"),
        F.count_if(sent.isNull() & rebuilt.isNotNull()).alias("stale"),
    )
    return (
        drift.join(first_snapshots, "market")
        .filter(message_position() > F.col("snapshot"))
        .drop("snapshot")
    )


def _reconstruct_books(
    book_events: DataFrame, read_points: DataFrame, slices: Slices
) -> DataFrame:
    """Return the distinct messages in ``read_points`` and the levels active after each, linked by a ``reading`` number.

    A reverse running count of read points gives the range over which each level is active, which avoids replaying
    the book. ``book_events`` holds the events from each market's first snapshot onward.
    """
    is_read_point = F.col("role") == _READING
    df = slices.tag(
        _with_roles(book_events).unionByName(
            read_points.withColumn("role", F.lit(_READING)), True
        )
    )
    df = slices.running(
        df, backwards=True, inclusive=True, to_come=total(is_read_point.cast("int"))
    )
    reads_after_end = F.when(is_read_point, F.col("to_come") - 1).otherwise(
        F.coalesce("end.to_come", F.lit(0))
    )
    return (
        _with_level_ends(slices.reusable(df), slices, "to_come")
        .filter((is_read_point | _sets_level()) & (F.col("to_come") > reads_after_end))
        .select(
            *read_points.columns,
            *LEVEL_COLUMNS,
            F.explode(F.sequence(reads_after_end + 1, "to_come")).alias("reading")
        )
    )


def get_books_after(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the levels active after each of ``messages``, keyed by that message."""
    book_events = _filter_from_snapshot(
        events, _get_first_snapshots(events.join(messages, "market", "left_semi"))
    )
    books = materialize(
        _reconstruct_books(
            book_events,
            messages.select(*MESSAGE_KEY).distinct(),
            _build_role_slices(events),
        )
    )
    levels = books.filter(F.isnotnull("price")).drop(*MESSAGE_ORDER)
    return (
        books.filter(F.isnull("price"))
        .drop(*LEVEL_COLUMNS)
        .join(levels, ["market", "reading"])
        .drop("reading")
    )


def compute_depth_near_top(
    events: DataFrame, distance: float, bucket_seconds: int = QUARTER_HOUR
) -> DataFrame:
    """Sum the resting notional within a relative ``distance`` of the best bid and ask at each time bucket's end."""
    slices = _build_role_slices(events)
    book_events = _filter_from_snapshot(events, _get_first_snapshots(events))
    buckets = book_events.groupBy(
        "market", floor_time("ts", bucket_seconds).alias("bucket")
    )
    read_points = materialize(
        buckets.agg(F.max(message_position()).alias("last")).select(
            "market", "bucket", "last.*"
        )
    )
    books = _reconstruct_books(book_events, read_points, slices).drop(*MESSAGE_ORDER)

    book_key = ["market", "reading"]
    bid, ask = (
        F.when(F.col("side") == side, F.col("price")) for side in ("bid", "ask")
    )
    max_distance = Decimal(str(distance))
    notional = F.col("price").cast("double") * F.col("size")
    return (
        slices.with_totals(books, book_key, best_bid=F.max(bid), best_ask=F.min(ask))
        .groupBy(book_key)
        .agg(
            F.max("bucket").alias("bucket"),
            F.sum(
                F.when(
                    bid >= F.col("best_bid") * (1 - max_distance), notional
                ).otherwise(0.0)
            ).alias("bid_depth"),
            F.sum(
                F.when(
                    ask <= F.col("best_ask") * (1 + max_distance), notional
                ).otherwise(0.0)
            ).alias("ask_depth"),
        )
        .drop("reading")
    )


def estimate_level_counts(events: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct levels in use per market, per hour and overall with HyperLogLog (about 1% error by default)."""
    scope = (
        F.when(F.grouping("market") == 0, "market")
        .when(F.grouping("hour_start") == 0, "hour")
        .otherwise("all")
    )
    return (
        events.filter(
            F.col("kind").isin(SNAPSHOT, DELTA)
            & F.isnotnull("price")
            & (F.col("size") >= EPSILON)
        )
        .groupBy("market", floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            F.hll_sketch_agg(F.xxhash64("market", "price"), sketch_bits).alias("sketch")
        )
        .groupingSets([["market"], ["hour_start"], []], "market", "hour_start")
        .agg(
            scope.alias("scope"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_levels"),
        )
        .filter("n_levels > 0")
        .select("scope", "market", "hour_start", "n_levels")
    )
