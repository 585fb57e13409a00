from itertools import product
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from tests.by_hand import HandTrade
from tests.rows import (
    at,
    make_book_event,
    make_dataframe,
    write_input_file,
    write_input_tables,
    make_tick,
    make_trade,
    collect_sorted_tuples,
)
from trendlake.cli import JOBS
from trendlake.operators import admission, stops, tracking
from trendlake.settings import PRODUCTION
from trendlake.sources.warehouse import Warehouse
from trendlake.streaming.runner import StreamOptions


def run_tracking(spark, trades, ticks, **options):
    positions_df = tracking.trades_to_positions(
        make_dataframe(spark, "trades", trades), PRODUCTION
    )
    return tracking.follow(
        positions_df, make_dataframe(spark, "ticks", ticks), PRODUCTION, **options
    )


def test_entry_and_exit_boundary_conditions(spark):
    open_state = {"open": 100.0, "highest_bid": 100.5}
    cases = [
        (100, {}, [(99.99,)], "too_low"),
        (100, {}, [(100,)], "open"),
        (100, {}, [(101.5,)], "open"),
        (100, {}, [(101.51,)], "too_high"),
        (0, {}, [(1, 1)], "too_high"),
        (100, {}, [(100, 100.2503)], "pending"),
        (100, {}, [(50, None), (None, 50), (-1, 50)], "pending"),
        (100, {}, [(100, 101), (99, 101)], "too_low"),
        (100, open_state, [(100,)], "open"),
        (100.1, open_state, [(100, 100.2503)], "closed"),
        (100, open_state, [(99, 101), (99,)], "open"),
        (100, open_state, [(99, 101), (99.5,)], "closed"),
        (101, open_state, [(100.5,)], "open"),
        (101, {"open": 100.0}, [(100.5,)], "closed"),
        (100, open_state, [(110,), (109.45,)], "open"),
        (100, open_state, [(110,), (109.44,), (120,)], "closed"),
    ]
    trades = [
        make_trade(trade_id, f"Q{trade_id}", target, **state)
        for trade_id, (target, state, _, _) in enumerate(cases)
    ]
    ticks = [
        make_tick(f"Q{trade_id}", seq, *prices)
        for trade_id, case in enumerate(cases)
        for seq, prices in enumerate(case[2])
    ]
    assert collect_sorted_tuples(
        run_tracking(spark, trades, ticks), "id", "status"
    ) == [(trade_id, case[3]) for trade_id, case in enumerate(cases)]


def test_wide_spread_pauses_entry_until_next_snapshot(spark):
    ticks = [
        make_tick("AAA", 1, 100, 101),
        make_tick("AAA", 2, 50),
        make_tick("AAA", 3, None, None, kind="i"),
        make_tick("AAA", 4, 101),
    ]
    result_df = run_tracking(
        spark, [make_trade(1, "AAA", 100)], ticks, wait_for_snapshot=True
    )
    assert collect_sorted_tuples(result_df, "status", "open_at", "open") == [
        ("open", at(4), 101.125)
    ]


def make_low_volatility_ticks(rng: Random, quote: str, count: int) -> list[dict]:
    """Generate ticks with long runs of drift, wide spreads or missing asks, during which a position can stay active."""
    rows, bid, spread = [], 100.0, 0.125
    for seq in range(count):
        if rng.random() < 0.02:
            spread = rng.choice((0.125, 0.125, 1.0, 1.0, -0.125, None))
        bid += rng.choice((-1, 0, 0, 1, 1)) / 64 - (rng.random() < 0.008)
        delay = rng.choice((0,) * 9 + (30,))
        kind = "i" if rng.random() < 0.02 else "o"
        rows.append(
            make_tick(
                quote, seq, bid, spread and bid + spread, ts=at(seq - delay), kind=kind
            )
        )
    return rows


def make_tape(rows: list[dict]) -> stops.Tape:
    columns = {
        name: np.array([row[name] for row in rows])
        for name in ("ts", "seq", "msg_idx", "is_raise")
    }
    bid, ask = (
        np.array([row[name] for row in rows], dtype=float) for name in ("bid", "ask")
    )
    return stops.Tape(
        **columns,
        bid=bid,
        ask=ask,
        tradable=(ask > 0) & ~columns["is_raise"],
        can_enter=(ask - bid) / bid <= 0.0025,
        can_exit=(ask - bid) / ask <= 0.0025,
        is_snapshot=np.array(
            [row["kind"] == "i" and not row["is_raise"] for row in rows]
        ),
        reach=np.maximum.accumulate(columns["ts"]),
    )


def make_positions(trades: list[HandTrade]) -> stops.Positions:
    fill_values = {"double": np.nan, "boolean": False}
    state = {
        name: np.full(len(trades), fill_values.get(dtype, stops.UNSET))
        for name, dtype in tracking.STATE_COLUMN_TYPES.items()
    }
    for name, dtype in {
        "status": object,
        "since": int,
        "target": float,
        "open": float,
        "waited": int,
    }.items():
        state[name] = np.array([getattr(trade, name) for trade in trades], dtype=dtype)
    return stops.Positions(
        **state | {"stop_factor": np.array([trade.keep for trade in trades])}
    )


@pytest.mark.parametrize("seed", range(60))
def test_batched_simulation_matches_tick_by_tick_reference(monkeypatch, seed):
    monkeypatch.setattr(stops, "BLOCK_TICKS", 8)
    rng = Random(seed)
    wait_for_snapshot = seed % 2 == 1
    rows = make_low_volatility_ticks(rng, "AAA", 400)
    rows = [
        row | {"ts": int(row["ts"].timestamp()), "is_raise": rng.random() < 0.01}
        for row in rows
    ]
    expected = [
        HandTrade(
            start["ts"],
            start["bid"] - rng.random(),
            stop_factor,
            open_price,
            waits_for_snapshot=wait_for_snapshot,
        )
        for start, stop_factor, open_price in product(
            rng.sample(rows, 20), (0.995, 0.98), (None, 100.0)
        )
    ]
    positions = make_positions(expected)
    split_idx = rng.randrange(10, 390)
    for batch in (
        rows[:split_idx],
        rows[split_idx - rng.choice((0, 5)) :],
        rows[:split_idx],
    ):
        end = len(batch) * np.isin(positions.status, stops.LIVE)
        stops.PositionSimulator(
            positions,
            np.zeros_like(end),
            end,
            make_tape(batch),
            PRODUCTION,
            wait_for_snapshot,
        ).run()

    for trade, row in product(expected, rows):
        if row["is_raise"]:
            trade.raise_stop(row["ts"], row["bid"])
        else:
            trade.see(row)
    assert list(positions.status) == [trade.status for trade in expected]
    assert list(positions.updated_at) == [
        trade.followed_at or stops.UNSET for trade in expected
    ]
    for name in ("open", "target", "highest_bid", "close", "waited"):
        np.testing.assert_array_equal(
            getattr(positions, name),
            np.array([getattr(trade, name) for trade in expected], float),
        )


@pytest.mark.parametrize("waits", [False, True])
def test_positions_spanning_many_slices_match_reference(sliced_spark, waits):
    rng = Random(5)
    ticks_by_quote = {
        f"Q{i}": make_low_volatility_ticks(rng, f"Q{i}", 160) for i in range(12)
    }
    trades, expected = [], []
    for quote, rows in ticks_by_quote.items():
        for start in rng.sample(rows[:100], 8):
            target = start["bid"] - rng.random()
            open_price = rng.choice((None, 100.0))
            reference = HandTrade(
                start["ts"], target, open=open_price, waits_for_snapshot=waits
            )
            for row in rows:
                reference.see(row)
            expected.append(
                (
                    len(trades),
                    reference.status,
                    reference.target,
                    reference.highest_bid,
                    reference.followed_at or start["ts"],
                    reference.close,
                    reference.waited,
                )
            )
            trades.append(
                make_trade(
                    len(trades),
                    quote,
                    target,
                    open=open_price,
                    open_at=start["ts"],
                    updated_at=start["ts"],
                )
            )
    result_df = run_tracking(
        sliced_spark,
        trades,
        [row for rows in ticks_by_quote.values() for row in rows + rows[::7]],
        wait_for_snapshot=waits,
    )
    assert (
        collect_sorted_tuples(
            result_df,
            "id",
            "status",
            "target",
            "highest_bid",
            "updated_at",
            "close",
            "waited",
        )
        == expected
    )


def test_long_lived_position_needs_few_passes(sliced_spark, monkeypatch):
    rising = [make_tick("AAA", seq, 100 + seq / 1024) for seq in range(400)]
    oscillating = [
        make_tick("AAA", seq, 99.5 + seq % 2, 102) for seq in range(400, 800)
    ]
    below_stop = [
        make_tick("AAA", seq, 99 + seq % 2 / 8, 102) for seq in range(800, 1200)
    ]
    through_slice_spy = Mock(wraps=tracking._through_slice)
    monkeypatch.setattr(tracking, "_through_slice", through_slice_spy)
    result_df = run_tracking(
        sliced_spark,
        [make_trade(1, "AAA", 99.5)],
        [*rising, *oscillating, *below_stop, make_tick("AAA", 1200, 98)],
    )
    assert collect_sorted_tuples(
        result_df, "status", "highest_bid", "updated_at", "close"
    ) == [("closed", 100.5, at(799), 98)]
    assert through_slice_spy.call_count == 4


@pytest.mark.parametrize("is_open", [False, True], ids=["waiting", "open"])
def test_position_with_stop_raises_needs_few_passes_over_100_slices(
    sliced_spark, monkeypatch, is_open
):
    """Every slice contains snapshots and stop raises, and the bid stays just above the rising target."""
    bids = [100.5 * 1.0025 ** (seq / 5) for seq in range(1330)]
    ask_factor = 1.001 if is_open else 1.01
    ticks = [
        make_tick("AAA", seq, bid, bid * ask_factor, kind="io"[seq % 7 > 0])
        for seq, bid in enumerate(bids)
    ]
    stop_raises = [(at(seq), 50.0) for seq in range(5, 1330, 5)]
    open_price = 100.0 if is_open else None
    reference = HandTrade(
        at(), 100, open=open_price, waits_for_snapshot=True
    ).live_through(ticks, stop_raises)
    monkeypatch.setattr(tracking, "_through_slice", Mock(wraps=tracking._through_slice))
    positions_df = tracking.trades_to_positions(
        make_dataframe(
            sliced_spark, "trades", [make_trade(1, "AAA", 100, open=open_price)]
        ),
        PRODUCTION,
    )
    schedule_df = sliced_spark.createDataFrame(
        [("USDT_AAA", *row) for row in stop_raises], ["market", "ts", "average"]
    )
    ticks_df = make_dataframe(sliced_spark, "ticks", ticks)
    result_df = tracking.follow_in_time(
        positions_df, ticks_df, PRODUCTION, schedule_df, wait_for_snapshot=True
    )
    expected = (
        reference.status,
        pytest.approx(reference.target, rel=1e-11),
        reference.highest_bid,
        reference.waited,
    )
    assert reference.ended_at is None and collect_sorted_tuples(
        result_df, "status", "target", "highest_bid", "waited"
    ) == [expected]
    assert tracking._through_slice.call_count == 4


def test_evenly_overlapping_entries_need_two_passes_regardless_of_slice_count(
    sliced_spark, monkeypatch
):
    monkeypatch.setattr(admission, "map_bundles", Mock(wraps=admission.map_bundles))
    duration_expr = "CASE WHEN id = 700 THEN 202 WHEN id < 1500 THEN 6 END"
    entries_df = sliced_spark.range(1600).selectExpr(
        "'AAA' AS quote",
        "id",
        "timestamp_seconds(id) AS since",
        f"timestamp_seconds(id + {duration_expr}) AS until",
    )
    admitted_df = admission.admit_non_overlapping(
        entries_df, ["quote"], "since", entries_df["until"]
    )
    assert [entry_id for (entry_id,) in collect_sorted_tuples(admitted_df, "id")] == [
        *range(0, 701, 7),
        *range(903, 1506, 7),
    ]
    assert admission.map_bundles.call_count == 2


@pytest.mark.parametrize(
    ("session", "batches"), [("spark", 1), ("spark", 3), ("sliced_spark", 1)]
)
def test_logs_each_stop_move_with_its_tick_timestamp(
    request, tmp_path, session, batches
):
    spark = request.getfixturevalue(session)
    bids = [100 + seq / 64 - seq % 3 / 16 for seq in range(600)]
    dirs = write_input_tables(
        tmp_path, {"trades": [make_trade(1, "AAA", 99, open=100.0)]}
    ), str(tmp_path / "out")
    for batch in np.array_split(range(len(bids)), batches):
        write_input_file(
            tmp_path,
            "ticks",
            [make_tick("AAA", seq, bids[seq]) for seq in batch.tolist()],
        )
    JOBS["stream_trade_lifecycle"](spark, *dirs, pace=StreamOptions(max_files=1))
    events = collect_sorted_tuples(
        Warehouse(spark, *dirs).trade_events().read(), "ts", "event", "price"
    )
    assert events == [
        (at(seq), "stop_moved", 0.995 * bids[seq]) for seq in range(0, len(bids), 3)
    ]


def test_fill_costs_account_for_order_book_depth(spark, tmp_path):
    events = [
        make_book_event(1, "i", "ask", 10, 10.0),
        make_book_event(1, "i", "ask", 20, 50.0),
        make_book_event(1, "i", "bid", 9, 100.0),
    ]
    events += [
        make_book_event(2, "o", "bid", 9, 4.0),
        make_book_event(3, "o", "bid", 8, 20.0),
        make_book_event(4, "o", "bid", 99, 99.0),
    ]
    closed_trade = make_trade(
        1, "AAA", 1, open=10.0, close=9.0, open_at=at(1), close_at=at(3)
    )
    costs_df = JOBS["trade_fill_costs"](
        spark,
        write_input_tables(tmp_path, {"trades": [closed_trade], "book_events": events}),
    )
    assert collect_sorted_tuples(
        costs_df, "stake", "outcome", "coins", "fill_ratio"
    ) == [
        (100, "filled", 10, 0.84),
        (1000, "no_exit", 55, None),
        (10_000, "no_entry", None, None),
    ]
