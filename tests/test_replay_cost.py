"""Tests that replaying many parameter combinations avoids redundant computation."""

from unittest.mock import Mock

import numpy as np

from tests.by_hand import HandTrade
from tests.compare import assert_same_rows
from tests.rows import make_dataframe, make_uptrend
from tests.test_tracking import make_positions, make_tape
from trendlake.operators import indicators, stops, tuning
from trendlake.settings import PRODUCTION


def test_entry_check_processes_only_ticks_between_frequent_stop_raises(monkeypatch):
    base_row = {"msg_idx": 0, "kind": "o", "bid": 100.0, "ask": None}
    rows = [
        base_row | {"ts": seq + 1, "seq": seq, "is_raise": seq % 4 > 0}
        for seq in range(400)
    ]
    positions = make_positions([HandTrade(0, 1.0, 0.995)])
    simulator = stops.PositionSimulator(
        positions, np.array([0]), np.array([400]), make_tape(rows), PRODUCTION, False
    )
    monkeypatch.setattr(
        simulator, "_check_entry", check_entry_spy := Mock(wraps=simulator._check_entry)
    )
    simulator.run()
    assert sum(call.args[1].size for call in check_entry_spy.call_args_list) == 100
    assert np.isclose(
        positions.target[0], 99.5 * PRODUCTION.rise_factor**299, rtol=1e-12
    )


def test_single_pass_over_all_window_sizes_matches_separate_runs(spark, monkeypatch):
    def generate_signals(*window_sizes: tuple[int, int, int]):
        return tuning.generate_signals(
            candles, tuning.Grid(window_sizes), PRODUCTION
        ).selectExpr("timestamp", "inline(frames)")

    candles = make_dataframe(spark, "candles", make_uptrend("AAA"))
    window_sizes = ((6, 31, 201), (11, 31, 101), (6, 21, 101))
    monkeypatch.setattr(
        indicators, "rolling", rolling_spy := Mock(wraps=indicators.rolling)
    )
    combined_signals = generate_signals(*window_sizes).toArrow()
    assert rolling_spy.call_count == 1 and len(combined_signals) == 25 + 125 + 125
    first, second, third = map(generate_signals, window_sizes)
    assert_same_rows(combined_signals, first.union(second).union(third))
