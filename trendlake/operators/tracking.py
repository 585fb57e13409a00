"""Simulate positions over ticks: the entry check, the trailing stop and the exit.

A position processes its market's two-sided ticks starting at ``since``. A pending position is rejected if the bid is
below its target or too far above it, waits if the spread is too wide, and otherwise opens at the ask. An open position
only reacts to bid changes: a bid below the stop closes it unless the spread is too wide, and any other bid updates
the trailing stop.

Positions are never joined to ticks row by row, which would be quadratic in a market that has many of both. They
are cogrouped with their current slice of ticks and stop scanning once they end. The few that remain active after a
slice of a high-volume market cover ten times as many slices in each subsequent pass; see ``skipping``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.prices import (
    entry_spread,
    exit_spread,
    market_name,
    all_positive,
)
from trendlake.operators import skipping, stops
from trendlake.operators.book import is_snapshot
from trendlake.operators.bundles import (
    get_group_ranges,
    mark_group_starts,
    map_bundles,
    column_to_numpy,
    sort_table,
)
from trendlake.operators.slices import Slices
from trendlake.operators.stops import (
    CLOSED,
    LIVE,
    OPEN,
    PENDING,
    REJECTED_STATUSES,
    TRAIL,
    UNSET,
    PositionSimulator,
    Positions,
    Tape,
)
from trendlake.session import materialize, materialize_for_join
from trendlake.settings import Strategy
from trendlake.sources.schemas import MESSAGE_ORDER, parse_column_types

# Column names and types for the fields of ``Positions``.
STATE_COLUMN_TYPES = parse_column_types(
    "status string, since timestamp, stop_factor double, target double, open_at timestamp, open double, "
    "highest_bid double, updated_at timestamp, close_at timestamp, close double, last_bid double, paused boolean, "
    "waited bigint, decided_at timestamp, decided_bid double, last_seq bigint, last_msg_idx int, seen_until timestamp, "
    "raised_through int"
)
OUTCOME_COLUMNS = (
    "id",
    "status",
    "open_at",
    "open",
    "target",
    "highest_bid",
    "updated_at",
    "close_at",
    "close",
)

_FLAG_COLUMNS = ("tradable", "can_enter", "can_exit", "is_snapshot", "is_raise")
_EVENT_COLUMNS = ("ts", *MESSAGE_ORDER, "bid", "ask", *_FLAG_COLUMNS)
_SLICE_KEY = ["market", "slice"]
_MAX_INLINE_MARKETS = 1000
_TICKS_PER_POSITION = 10  # weight of one position, in ticks, when estimating task load
_MAX_LOOKAHEAD_SLICES = 1000  # maximum number of slices a position covers in one pass
_MOVE_TYPE = (
    "struct<cause: string, target: double, ts: timestamp, seq: bigint, msg_idx: int>"
)


@dataclass(frozen=True)
class TrackingOptions:
    """Position tracking options, passed to ``follow`` and ``follow_in_time`` as keyword arguments."""

    wait_for_snapshot: bool = (
        False  # after waiting on a wide spread, resume evaluation only at the next snapshot
    )
    while_in: tuple[str, ...] = (
        LIVE  # keep tracking a position while it has one of these statuses
    )
    with_moves: bool = (
        False  # emit an extra position row per stop move, with the details in the ``move`` column
    )
    least_move: float = (
        stops.MIN_MOVE
    )  # relative stop changes at or below this threshold do not count as moves


def init_positions(rows: DataFrame, strategy: Strategy) -> DataFrame:
    """Initialize position state for rows with ``market``, ``since`` and ``target``. Other columns are preserved."""
    rows = rows.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in STATE_COLUMN_TYPES.items()
            if name not in rows.columns
        }
    )
    return rows.withColumns(
        {
            "status": F.when(F.isnull("open"), PENDING).otherwise(OPEN),
            "stop_factor": F.coalesce("stop_factor", F.lit(strategy.stop_factor)),
            "last_bid": F.coalesce("last_bid", "highest_bid"),
            "paused": F.coalesce("paused", F.lit(False)),
            "waited": F.coalesce("waited", F.lit(0)),
        }
    )


def trades_to_positions(unclosed_trades: DataFrame, strategy: Strategy) -> DataFrame:
    """Convert unclosed trades to positions. A trade that has never been tracked starts at its last write time."""
    existing_since = ["since"] if "since" in unclosed_trades.columns else []
    since = F.coalesce(*existing_since, F.greatest("open_at", "updated_at"))
    return init_positions(
        unclosed_trades.withColumns({"market": market_name(), "since": since}), strategy
    )


def entries_to_positions(
    entries: DataFrame, strategy: Strategy, since: str = "timestamp"
) -> DataFrame:
    """Convert shortlist entries to pending positions. ``since`` names the column that holds their start time."""
    market = market_name(F.lit(strategy.base))
    return init_positions(
        entries.withColumns({"market": market, "since": F.col(since)}), strategy
    )


def ended_at() -> Column:
    """Return the time a tracked position was closed or rejected, or null if it is still live."""
    return F.when(
        F.col("status").isin(*REJECTED_STATUSES), F.col("decided_at")
    ).otherwise(F.col("close_at"))


def build_trade_events(tracked_trades: DataFrame) -> DataFrame:
    """Build event log rows from trades that were tracked using ``with_moves`` and have a ``stored_target`` column.

    ``event`` is one of 'entered', 'too_low', 'too_high', 'closed', 'stop_moved' (for each tick that raised the trailing
    stop) or 'raise_replayed'.
    """
    status = F.col("status")
    cause = F.col("move.cause")

    def build_event(name: Column, *columns: str) -> Column:
        field_names = "event", "ts", "price", "target", *MESSAGE_ORDER
        return F.struct(
            *(
                value.alias(field)
                for value, field in zip((name, *map(F.col, columns)), field_names)
            )
        )

    last_tick_columns = ("target", "last_seq", "last_msg_idx")
    move_columns = ("move.target", "move.seq", "move.msg_idx")
    move_event_name = F.when(cause == TRAIL, "stop_moved").otherwise("raise_replayed")
    event = (
        F.when(
            cause == stops.ENTRY,
            build_event(F.lit("entered"), "move.ts", "open", *move_columns),
        )
        .when(
            F.isnotnull("move"),
            build_event(move_event_name, "move.ts", "move.target", *move_columns),
        )
        .when(
            status == CLOSED,
            build_event(status, "close_at", "close", *last_tick_columns),
        )
        .when(
            status.isin(*REJECTED_STATUSES),
            build_event(status, "decided_at", "decided_bid", *last_tick_columns),
        )
    )
    return (
        tracked_trades.withColumn("told", event)
        .dropna(subset="told")
        .select("id", "market", "told.*", "stored_target")
    )


def follow(
    live: DataFrame,
    ticks: DataFrame,
    strategy: Strategy,
    raises: DataFrame | None = None,
    **manner,
) -> DataFrame:
    """Advance each position independently over ticks in message order. Pass the result back in to resume tracking.

    Messages at or before a position's last seen message are ignored. ``raises`` has the same columns as in
    ``follow_in_time``, plus ``seq`` and ``msg_idx``. Each raise applies to positions whose ``raised_through``
    is lower than its index.
    """
    return _follow(
        live,
        _events(ticks, raises, strategy),
        MESSAGE_ORDER,
        strategy,
        TrackingOptions(**manner),
    )


def follow_in_time(
    live: DataFrame,
    ticks: DataFrame,
    strategy: Strategy,
    raises: DataFrame | None = None,
    **manner,
) -> DataFrame:
    """Advance new positions over ticks in timestamp order, applying stop ``raises`` (``market``, ``ts``, ``average``).

    A raise sorts before ticks with the same timestamp and applies only to positions that started strictly earlier.
    """
    sequenced_raises = (
        None
        if raises is None
        else raises.withColumns({"seq": F.lit(UNSET), "msg_idx": F.lit(0)})
    )
    return _follow(
        live,
        _events(ticks, sequenced_raises, strategy),
        ("ts", *MESSAGE_ORDER),
        strategy,
        TrackingOptions(**manner),
    )


def _events(
    ticks: DataFrame, raises: DataFrame | None, strategy: Strategy
) -> DataFrame:
    if raises is None:
        return _build_tick_events(ticks, strategy)
    flags = (F.lit(name == "is_raise").alias(name) for name in _FLAG_COLUMNS)
    raise_events = raises.select(
        "market", "ts", *MESSAGE_ORDER, F.col("average").alias("bid"), *flags
    )
    return _build_tick_events(ticks, strategy).unionByName(
        raise_events, allowMissingColumns=True
    )


def _build_tick_events(ticks: DataFrame, strategy: Strategy) -> DataFrame:
    flags = {
        "tradable": all_positive("bid", "ask"),
        "can_enter": entry_spread() <= strategy.max_spread,
        "can_exit": exit_spread() <= strategy.max_spread,
        "is_snapshot": is_snapshot(),
        "is_raise": F.lit(False),
    }
    return ticks.withColumns(
        {name: flag.eqNullSafe(True) for name, flag in flags.items()}
    ).select("market", *_EVENT_COLUMNS)


def _follow(
    live: DataFrame,
    events: DataFrame,
    order: tuple[str, ...],
    strategy: Strategy,
    manner: TrackingOptions,
) -> DataFrame:
    output_columns = live.columns + ["move"] * manner.with_moves
    live = live.withColumn("move", F.lit(None).cast(_MOVE_TYPE))
    slices = Slices(events, ["market"], order)
    events = slices.tag(slices.thinned(events))
    compute = partial(_advance_bundle, order=order, strategy=strategy, manner=manner)
    if not slices.split:
        return _through_slice(slices.tag(live), events, slices, compute).select(
            output_columns
        )

    skewed_events = slices.only_cut(events)
    slice_summaries = None
    needs_next_pass = (
        F.isnull("move")
        & F.col("status").isin(*manner.while_in)
        & (F.col("slice") < F.col("last_slice"))
    )
    passes = [
        materialize(
            _through_slice(
                skipping.assign_start_slice(live, skewed_events, slices),
                events,
                slices,
                compute,
            )
        )
    ]
    while (
        markets := passes[-1]
        .filter(needs_next_pass)
        .select("market")
        .distinct()
        .take(_MAX_INLINE_MARKETS + 1)
    ):
        active_positions = (
            passes[-1].filter(needs_next_pass).withColumn("slice", F.col("slice") + 1)
        )
        if len(markets) <= _MAX_INLINE_MARKETS:
            # Unlike a join, an IN filter can be pushed down to skip the other markets' row groups.
            skewed_events = skewed_events.filter(
                F.col("market").isin([row.market for row in markets])
            )
        # Most remaining positions end in their second slice, so build slice summaries only for those that do not.
        if len(passes) == 1:
            passes.append(
                materialize(
                    _through_slice(active_positions, skewed_events, slices, compute)
                )
            )
            continue
        if slice_summaries is None:
            active_market_events = skewed_events.join(
                active_positions.select("market").distinct(), "market", "left_semi"
            )
            slice_summaries = skipping.summarize_slices(
                active_market_events, slices, strategy
            )
        lookahead = min(10 ** (len(passes) - 1), _MAX_LOOKAHEAD_SLICES)
        replicas = skipping.replicate_to_slices(
            active_positions, slice_summaries, lookahead, manner.wait_for_snapshot
        )
        passes.append(
            skipping.merge_speculative_results(
                materialize(_through_slice(replicas, skewed_events, slices, compute))
            )
        )
    return (
        reduce(DataFrame.unionByName, passes)
        .filter(~needs_next_pass)
        .select(output_columns)
    )


def _through_slice(
    live: DataFrame, events: DataFrame, slices: Slices, compute: Callable[..., pa.Table]
) -> DataFrame:
    """Advance each position through its slice. Slices with many positions are salted to spread the load across tasks."""
    num_salts = F.ceil(
        F.count("*") * _TICKS_PER_POSITION / max(slices.size, _TICKS_PER_POSITION)
    )
    salt_counts = materialize_for_join(
        live.groupBy(_SLICE_KEY).agg(num_salts.alias("shares"))
    )
    salted_positions = live.join(salt_counts, _SLICE_KEY).select(
        *live.columns, F.pmod(F.xxhash64(*live.columns), "shares").alias("share")
    )
    salt = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    replicated_events = events.join(salt_counts, _SLICE_KEY).select(
        *_SLICE_KEY, *_EVENT_COLUMNS, salt.alias("share")
    )
    return map_bundles(
        slices, [salted_positions, replicated_events], compute, live.schema, ["share"]
    )


def _advance_bundle(
    live: pa.Table,
    events: pa.Table,
    *,
    order: tuple[str, ...],
    strategy: Strategy,
    manner: TrackingOptions,
) -> pa.Table:
    if not len(live) or not len(events):
        return live
    events = sort_table(events, [*_SLICE_KEY, *order])
    events = events.filter(mark_group_starts(events, [*_SLICE_KEY, *order]))
    running_max_ts = (
        pd.Series(column_to_numpy(events, "ts"))
        .groupby(mark_group_starts(events, _SLICE_KEY).cumsum())
        .cummax()
        .to_numpy()
    )
    tape = Tape(
        **{name: column_to_numpy(events, name) for name in _EVENT_COLUMNS},
        reach=running_max_ts,
    )

    live, event_ranges = sort_table(live, _SLICE_KEY), get_group_ranges(
        events, _SLICE_KEY
    )
    start, end = np.zeros((2, len(live)), dtype=int)
    for slice_key, row_range in get_group_ranges(live, _SLICE_KEY).items():
        if slice_key in event_ranges:
            start[row_range], end[row_range] = (
                event_ranges[slice_key].start,
                event_ranges[slice_key].stop,
            )

    state = Positions(**{name: _to_state(live[name]) for name in STATE_COLUMN_TYPES})
    if order != MESSAGE_ORDER:
        # The last seen message is a valid resume offset only in message order.
        state.last_seq[:] = state.last_msg_idx[:] = UNSET
    moves = [] if manner.with_moves else None
    PositionSimulator(
        state,
        start,
        end,
        tape,
        strategy,
        manner.wait_for_snapshot,
        manner.while_in,
        moves,
        manner.least_move,
    ).run()
    state_columns = {
        name: _from_state(getattr(state, name), live[name].type)
        for name in STATE_COLUMN_TYPES
    }
    updated = pa.table(dict(zip(live.column_names, live.columns)) | state_columns)
    return (
        pa.concat_tables([updated, _build_move_rows(updated, events, moves)])
        if moves
        else updated
    )


def _build_move_rows(
    positions: pa.Table, events: pa.Table, moves: list[tuple[np.ndarray, ...]]
) -> pa.Table:
    position_indices, event_indices, targets, causes = map(np.concatenate, zip(*moves))
    order_arrays = (
        events[name].take(event_indices).combine_chunks()
        for name in ("ts", *MESSAGE_ORDER)
    )
    move_type = positions["move"].type
    move_structs = pa.StructArray.from_arrays(
        [pa.array(causes, pa.string()), pa.array(targets), *order_arrays],
        move_type.names,
    )
    return positions.take(position_indices).set_column(
        positions.column_names.index("move"), "move", move_structs.cast(move_type)
    )


def _is_integer_backed(kind: pa.DataType) -> bool:
    return pa.types.is_integer(kind) or pa.types.is_timestamp(kind)


def _to_state(column: pa.ChunkedArray) -> np.ndarray:
    return (
        (
            column.cast(pa.int64()).fill_null(UNSET)
            if _is_integer_backed(column.type)
            else column
        )
        .to_numpy()
        .copy()
    )


def _from_state(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.array(
        values, mask=values == UNSET if _is_integer_backed(kind) else pd.isna(values)
    ).cast(kind)
