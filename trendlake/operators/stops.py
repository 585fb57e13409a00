"""Entry checks and trailing stops, vectorized over the positions in a task.

Each step builds a matrix with one row of upcoming ticks per live position and applies the rules row-wise. Positions
drop out once they end and skip blocks of ticks that cannot close them, so their cost does not grow with the length
of the recording. Timestamps are epoch microseconds; nulls are represented by NaN or ``UNSET``.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from trendlake.functions.prices import EPSILON
from trendlake.settings import Strategy

PENDING = "pending"
OPEN = "open"
CLOSED = "closed"
TOO_LOW = "too_low"
TOO_HIGH = "too_high"
LIVE = (PENDING, OPEN)
REJECTED_STATUSES = (TOO_LOW, TOO_HIGH)
# Causes of a stop move. A relative change of at most MIN_MOVE counts as a move only on entry.
ENTRY, TRAIL, RAISE = "entry", "trail", "raise"
MIN_MOVE = 1e-9

UNSET = np.iinfo(np.int64).min
BLOCK_TICKS = 128
_LOOKAHEAD_BLOCKS = 256
_POSITIONS_PER_STEP = 1024


@dataclass
class Positions:
    """Columnar position state, with one array per field."""

    status: np.ndarray
    since: np.ndarray  # earlier ticks are ignored
    stop_factor: np.ndarray
    target: np.ndarray
    open_at: np.ndarray
    open: np.ndarray
    highest_bid: np.ndarray
    updated_at: np.ndarray
    close_at: np.ndarray
    close: np.ndarray
    last_bid: np.ndarray  # baseline for detecting the next bid change
    paused: np.ndarray  # waiting for a snapshot
    waited: np.ndarray
    decided_at: np.ndarray
    decided_bid: np.ndarray
    last_seq: np.ndarray  # last message consumed
    last_msg_idx: np.ndarray
    seen_until: np.ndarray  # maximum timestamp of the ticks consumed
    raised_through: (
        np.ndarray
    )  # if set, only raises with a higher index apply, regardless of timestamp


@dataclass
class Tape:
    """Deduplicated ticks and stop raises, sorted within each slice. A raise stores its candle price in ``bid``."""

    ts: np.ndarray
    seq: np.ndarray
    msg_idx: np.ndarray
    bid: np.ndarray
    ask: np.ndarray
    tradable: np.ndarray
    can_enter: np.ndarray  # the spread is narrow enough
    can_exit: np.ndarray
    is_snapshot: np.ndarray
    is_raise: np.ndarray
    reach: np.ndarray  # running maximum timestamp within the slice


def _first(mask: np.ndarray) -> np.ndarray:
    """Return the index of the first True in each row, or the number of columns if there is none."""
    return np.where(mask.any(axis=1), mask.argmax(axis=1), mask.shape[1])


def _forward_fill(
    values: np.ndarray, mask: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Prepend ``start`` as the first column, then forward-fill each row wherever ``mask`` is False."""
    columns = np.where(
        np.column_stack([np.ones(len(mask), bool), mask]),
        np.arange(mask.shape[1] + 1),
        0,
    )
    return np.take_along_axis(
        np.column_stack([start, values]), np.maximum.accumulate(columns, axis=1), axis=1
    )


def _split_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _POSITIONS_PER_STEP]
        for start in range(0, len(rows), _POSITIONS_PER_STEP)
    ]


class PositionSimulator:
    """Replays ``tape`` from ``start`` up to ``end`` for each position in ``held`` while it is in ``live_statuses``.

    If ``moves`` is a list, stop moves are appended to it in batches of (position indices, tape indices, stops, causes).
    """

    def __init__(
        self,
        held: Positions,
        start: np.ndarray,
        end: np.ndarray,
        tape: Tape,
        strategy: Strategy,
        wait_for_snapshot: bool,
        live_statuses: tuple[str, ...] = LIVE,
        moves: list[tuple[np.ndarray, ...]] | None = None,
        min_move: float = MIN_MOVE,
    ):
        self.held = held
        self.tape = tape
        self.end = end
        self.least_move = min_move
        self.strategy = strategy
        self.wait_for_snapshot = wait_for_snapshot
        self.live = live_statuses
        self.moves = moves
        self.raises = np.append(np.flatnonzero(tape.is_raise), len(tape.ts))
        self.blocks = _BlockIndex(tape)

        def is_consumed(tape_idx: np.ndarray) -> np.ndarray:
            consumed_in_frame = (tape.seq[tape_idx] == held.last_seq) & (
                tape.msg_idx[tape_idx] <= held.last_msg_idx
            )
            return (tape.seq[tape_idx] < held.last_seq) | consumed_in_frame

        self.first_new = self._search(start, is_consumed)
        self.at = self._search(
            self.first_new, lambda tape_idx: tape.reach[tape_idx] < held.since
        )
        # A pending position gets one entry check per segment. Each tick starts a segment, or each snapshot if waiting for them.
        self.era_before = np.append(
            0, (tape.is_snapshot | (not wait_for_snapshot)).cumsum()
        )
        self.judged_era = np.where(held.paused, self.era_before[self.first_new], -1)

    def run(self) -> None:
        positions, tape = self.held, self.tape
        live_idx = np.flatnonzero(self.at < self.end)
        max_ticks = 2
        while len(live_idx):
            self._step(live_idx, max_ticks)
            live_idx = live_idx[
                np.isin(positions.status[live_idx], self.live)
                & (self.at[live_idx] < self.end[live_idx])
            ]
            max_ticks = min(4 * max_ticks, BLOCK_TICKS)

        has_new_ticks = self.first_new < self.end
        last_idx = self.at[has_new_ticks] - 1
        is_paused = (
            self.wait_for_snapshot
            & (positions.status == PENDING)
            & (self.judged_era == self.era_before[self.at])
        )
        positions.paused[has_new_ticks] = is_paused[has_new_ticks]
        positions.last_seq[has_new_ticks], positions.last_msg_idx[has_new_ticks] = (
            tape.seq[last_idx],
            tape.msg_idx[last_idx],
        )
        positions.seen_until[has_new_ticks] = np.maximum(
            positions.seen_until[has_new_ticks], tape.reach[last_idx]
        )

    def _search(
        self, start: np.ndarray, should_skip: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Binary search for each position's first tape index at or after ``start`` where ``should_skip`` is False."""
        cursor = start
        for bit in reversed(range(len(self.tape.ts).bit_length())):
            candidate = np.minimum(cursor + (1 << bit), self.end)
            cursor = np.where(should_skip(candidate - 1), candidate, cursor)
        return cursor

    def _step(self, pos_idx: np.ndarray, max_ticks: int) -> None:
        """Apply a raise if one is next, then up to ``max_ticks`` ticks, stopping at the next raise or block boundary."""
        positions, tape = self.held, self.tape
        cursor = self.at[pos_idx]
        raised_through = positions.raised_through[pos_idx]
        is_due = np.where(
            raised_through == UNSET,
            tape.ts[cursor] > positions.since[pos_idx],
            tape.msg_idx[cursor] > raised_through,
        )
        raised = pos_idx[tape.is_raise[cursor] & is_due]
        stop_floors = positions.stop_factor[raised] * tape.bid[self.at[raised]]
        previous_stops = positions.target[raised]
        positions.target[raised] = np.fmax(
            stop_floors, self.strategy.rise_factor * previous_stops
        )
        self._record(
            RAISE, raised, self.at[raised], positions.target[raised], previous_stops
        )

        cursor = cursor + tape.is_raise[cursor]
        limits = [
            cursor + max_ticks,
            (cursor // BLOCK_TICKS + 1) * BLOCK_TICKS,
            self.raises[self.raises.searchsorted(cursor)],
        ]
        self.at[pos_idx] = np.minimum.reduce([*limits, self.end[pos_idx]])
        # Frequent raises leave few or no ticks between them, so batch positions by tick count to reduce padding.
        tick_counts = self.at[pos_idx] - cursor
        nonempty_rows = np.flatnonzero(tick_counts > 0)
        for rows in _split_batches(
            nonempty_rows[tick_counts[nonempty_rows].argsort(kind="stable")]
        ):
            self._read(
                pos_idx[rows], cursor[rows, None] + np.arange(tick_counts[rows[-1]])
            )
        at_block_start = pos_idx[
            (self.at[pos_idx] % BLOCK_TICKS == 0)
            & (self.at[pos_idx] + BLOCK_TICKS <= self.end[pos_idx])
        ]
        can_skip = (
            self.blocks.earliest[self.at[at_block_start] // BLOCK_TICKS]
            >= positions.since[at_block_start]
        )
        for batch in _split_batches(
            at_block_start[can_skip & (positions.status[at_block_start] == OPEN)]
        ):
            self._pass_quiet_blocks(batch)

    def _read(self, pos_idx: np.ndarray, ticks: np.ndarray) -> None:
        """Apply each row of ``ticks`` to its position, ignoring indices at or beyond its cursor in ``self.at``."""
        positions, tape = self.held, self.tape
        in_bounds = ticks < self.at[pos_idx, None]
        ticks *= in_bounds
        eligible = (
            in_bounds
            & tape.tradable[ticks]
            & (tape.ts[ticks] >= positions.since[pos_idx, None])
        )

        is_pending = positions.status[pos_idx] == PENDING
        for rule, mask in ((self._check_entry, is_pending), (self._trail, ~is_pending)):
            if mask.any():
                rule(pos_idx[mask], ticks[mask], eligible[mask])

    def _check_entry(
        self, pos_idx: np.ndarray, ticks: np.ndarray, eligible: np.ndarray
    ) -> None:
        """Open or reject each position at the first checked tick that meets an entry or rejection condition."""
        positions, tape = self.held, self.tape
        segment = self.era_before[ticks + 1]
        checked_segments = _forward_fill(segment, eligible, self.judged_era[pos_idx])
        checked, self.judged_era[pos_idx] = (
            eligible & (segment != checked_segments[:, :-1]),
            checked_segments[:, -1],
        )

        bid = tape.bid[ticks]
        target = positions.target[pos_idx, None]
        ratio = np.divide(bid, target, out=np.full_like(bid, np.inf), where=target != 0)
        too_high = ratio > self.strategy.entry_ceiling
        decision_col = _first(
            checked & ((bid < target) | too_high | tape.can_enter[ticks])
        )
        positions.waited[pos_idx] += (
            checked & (np.arange(ticks.shape[1]) < decision_col[:, None])
        ).sum(axis=1)

        rows = np.flatnonzero(decision_col < ticks.shape[1])
        decided = pos_idx[rows]
        tick = ticks[rows, decision_col[rows]]
        rejection_masks = [
            tape.bid[tick] < positions.target[decided],
            too_high[rows, decision_col[rows]],
        ]
        positions.status[decided], self.at[decided] = (
            np.select(rejection_masks, REJECTED_STATUSES, OPEN),
            tick + 1,
        )
        positions.decided_at[decided], positions.decided_bid[decided] = (
            tape.ts[tick],
            tape.bid[tick],
        )

        is_open = positions.status[decided] == OPEN
        opened, tick = decided[is_open], tick[is_open]
        (
            positions.open_at[opened],
            positions.open[opened],
            positions.last_bid[opened],
        ) = (tape.ts[tick], tape.ask[tick], tape.bid[tick])
        positions.target[opened] = positions.stop_factor[opened] * tape.ask[tick]
        self._record(ENTRY, opened, tick, positions.target[opened], before=np.nan)

    def _trail(
        self, pos_idx: np.ndarray, ticks: np.ndarray, eligible: np.ndarray
    ) -> None:
        """Update trailing stops on bid changes, closing at the first change below the stop whose spread allows an exit."""
        positions, tape = self.held, self.tape
        bid = tape.bid[ticks]
        previous_bids = _forward_fill(bid, eligible, positions.last_bid[pos_idx])
        bid_changed = eligible & ~(np.abs(bid - previous_bids[:, :-1]) <= EPSILON)
        stop_floors = np.where(
            bid_changed, positions.stop_factor[pos_idx, None] * bid, -np.inf
        )
        stops = np.maximum.accumulate(
            np.column_stack([positions.target[pos_idx], stop_floors]), axis=1
        )
        breached = bid < stops[:, :-1]
        exit_col = _first(bid_changed & breached & tape.can_exit[ticks])
        positions.target[pos_idx], positions.last_bid[pos_idx] = (
            stops[np.arange(len(pos_idx)), exit_col],
            previous_bids[:, -1],
        )
        is_update = (
            bid_changed & ~breached & (np.arange(ticks.shape[1]) < exit_col[:, None])
        )
        self._follow(pos_idx, np.where(is_update, ticks, -1))
        self._record(
            TRAIL,
            pos_idx[:, None],
            ticks,
            np.where(is_update, stops[:, 1:], stops[:, :-1]),
            stops[:, :-1],
        )

        rows = np.flatnonzero(exit_col < ticks.shape[1])
        closed = pos_idx[rows]
        tick = ticks[rows, exit_col[rows]]
        positions.status[closed], positions.close_at[closed], self.at[closed] = (
            CLOSED,
            tape.ts[tick],
            tick + 1,
        )
        positions.close[closed] = positions.last_bid[closed] = tape.bid[tick]

    def _record(
        self,
        cause: str,
        pos_idx: np.ndarray,
        tape_idx: np.ndarray,
        after: np.ndarray,
        before,
    ) -> None:
        if self.moves is not None:
            moved = ~(np.abs(after - before) <= self.least_move * np.abs(before))
            moved_pos_idx = np.broadcast_to(pos_idx, moved.shape)[moved]
            self.moves.append(
                (
                    moved_pos_idx,
                    tape_idx[moved],
                    after[moved],
                    np.full(len(moved_pos_idx), cause),
                )
            )

    def _follow(self, pos_idx: np.ndarray, tape_idx: np.ndarray) -> None:
        """Set ``highest_bid`` and ``updated_at`` from the latest tick in each row of ``tape_idx``; -1 means no tick."""
        last_idx = tape_idx.max(axis=1)
        pos_idx = pos_idx[last_idx >= 0]
        last_idx = last_idx[last_idx >= 0]
        self.held.highest_bid[pos_idx], self.held.updated_at[pos_idx] = (
            self.tape.bid[last_idx],
            self.tape.ts[last_idx],
        )

    def _pass_quiet_blocks(self, pos_idx: np.ndarray) -> None:
        """Skip upcoming blocks that cannot trigger an exit, updating trailing stops from the block statistics."""
        positions = self.held
        blocks = self.blocks
        offsets = np.arange(_LOOKAHEAD_BLOCKS)
        pos_idx = pos_idx[
            positions.last_bid[pos_idx]
            == blocks.bid_before[self.at[pos_idx] // BLOCK_TICKS]
        ]
        block_idx = self.at[pos_idx, None] // BLOCK_TICKS + offsets
        in_bounds = (block_idx + 1) * BLOCK_TICKS <= self.end[pos_idx, None]
        block_idx *= in_bounds
        stop_floors = positions.stop_factor[pos_idx, None] * blocks.high[block_idx]
        stops = np.maximum.accumulate(
            np.column_stack([positions.target[pos_idx], stop_floors]), axis=1
        )
        fully_eligible = in_bounds & (
            blocks.earliest[block_idx] >= positions.since[pos_idx, None]
        )
        has_moves = (stops[:, 1:] > stops[:, :-1]) & (self.moves is not None)
        skip_count = _first(
            ~fully_eligible | has_moves | (blocks.lowest_exit[block_idx] < stops[:, 1:])
        )

        # The last trailing update is known only if its block has no breach. Otherwise that block must be scanned.
        has_update = (offsets < skip_count[:, None]) & (
            blocks.high[block_idx] >= stops[:, :-1]
        )
        is_last = offsets == np.where(has_update, offsets, -1).max(
            axis=1, keepdims=True
        )
        has_breach = blocks.low[block_idx] < stops[:, 1:]
        skip_count = np.minimum(skip_count, _first(is_last & has_breach))
        self._follow(
            pos_idx, np.where(is_last & ~has_breach, blocks.last_move[block_idx], -1)
        )
        self.at[pos_idx] += skip_count * BLOCK_TICKS
        positions.target[pos_idx] = stops[np.arange(len(pos_idx)), skip_count]
        positions.last_bid[pos_idx] = blocks.bid_before[self.at[pos_idx] // BLOCK_TICKS]


class _BlockIndex:
    """Per-block statistics on a tape's bid changes, used for block skipping."""

    def __init__(self, tape: Tape):
        tape_idx = np.arange(len(tape.ts))
        bid_changed = tape.tradable.copy()
        bid_changed[tape.tradable] = (
            np.abs(np.diff(tape.bid[tape.tradable], prepend=np.inf)) > EPSILON
        )

        def reduce_blocks(
            ufunc: np.ufunc, mask: np.ndarray, values: np.ndarray, fill_value: float
        ) -> np.ndarray:
            return ufunc.reduceat(
                np.where(mask, values, fill_value), tape_idx[::BLOCK_TICKS]
            )

        # Treat a raise as earlier than any position's start time so that its block is never skipped.
        self.earliest = reduce_blocks(np.minimum, ~tape.is_raise, tape.ts, UNSET)
        self.low = reduce_blocks(np.minimum, bid_changed, tape.bid, np.inf)
        self.high = reduce_blocks(np.maximum, bid_changed, tape.bid, -np.inf)
        self.lowest_exit = reduce_blocks(
            np.minimum, bid_changed & tape.can_exit, tape.bid, np.inf
        )
        self.last_move = reduce_blocks(np.maximum, bid_changed, tape_idx, -1)
        last_quote_idx = np.maximum.accumulate(
            reduce_blocks(np.maximum, tape.tradable, tape_idx, -1)
        )
        self.bid_before = np.append(tape.bid, np.nan)[np.append(-1, last_quote_idx)]
