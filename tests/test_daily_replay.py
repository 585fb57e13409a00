"""Test daily-replay parameter tuning against a sequential simulation of each parameter set and day."""

from bisect import bisect_right
from collections import defaultdict
from datetime import date, timedelta
from itertools import product

import pytest

from tests.by_hand import HandTrade
from tests.compare import run_sql
from tests.rows import write_input_tables, collect_sorted_tuples
from trendlake.functions.clock import day_bounds
from trendlake.operators import daily_replay
from trendlake.plain_sql import load_plain_sql
from trendlake.plans.research import walk_forward_tuning
from trendlake.sources.warehouse import Warehouse

pytestmark = pytest.mark.concurrent
DAYS = [date(2024, 3, day) for day in range(1, 6)]


def query_signals(
    data_dir: str,
    short_rows: int,
    long_rows: int,
    min_turnover: float,
    max_volatility: float,
) -> list[dict]:
    query = load_plain_sql("shortlist_history")
    replacements = {
        "ROWS 5 ": f"ROWS {short_rows} ",
        "ROWS 200 ": f"ROWS {long_rows} ",
        "179999999999": str(long_rows * 900_000_000 - 1),
    }
    replacements |= {
        "> 195": f"> {long_rows - 5}",
        "> 6000": f"> {min_turnover}",
        "< 0.02": f"< {max_volatility}",
    }
    for old, new in replacements.items():
        query = query.replace(old, new)
    return run_sql(data_dir, f"FROM ({query}) ORDER BY timestamp").to_pylist()


def reference_scores(data_dir: str) -> list[tuple]:
    ticks = defaultdict(list)
    prices = defaultdict(list)
    grid = daily_replay.ParameterGrid()
    for table_name, days in (("tick_archive", DAYS[:-1]), ("ticks", DAYS[-1:])):
        for row in run_sql(
            data_dir, f"SELECT DISTINCT * FROM {table_name}"
        ).to_pylist():
            if row["ts"].date() in days:
                ticks[row["market"], row["ts"].date()].append(row)
    for row in run_sql(
        data_dir, "FROM candles WHERE base = 'USDT' AND period = 900 ORDER BY timestamp"
    ).to_pylist():
        prices[row["quote"]].append(
            (row["timestamp"] + timedelta(minutes=15), row["average"])
        )

    def get_prices_by_run(quote: str, day: date) -> list[tuple]:
        run_times = [
            day_bounds(day)[0] + timedelta(minutes=minutes)
            for minutes in range(0, 1440, 5)
        ]
        available_counts = [
            bisect_right(prices[quote], run_at, key=lambda price: price[0])
            for run_at in run_times
        ]
        return [
            (run_at, prices[quote][count - 1][1])
            for run_at, count in zip(run_times, available_counts)
            if count
        ]

    scores = []
    for short_rows, long_rows, thresholds, stop_bps in product(
        grid.short_rows, grid.long_rows, grid.gates, grid.stops_bps
    ):
        gains, last_trades, stop_ratio = defaultdict(list), {}, 1 - stop_bps / 10_000
        for signal in query_signals(data_dir, short_rows, long_rows, *thresholds):
            quote, signal_at = signal["quote"], signal["timestamp"] + timedelta(
                minutes=15
            )
            last_trade = last_trades.get(
                market_day := (f"USDT_{quote}", signal_at.date())
            )
            if last_trade is None or (last_trade.ended_at or signal_at) < signal_at:
                trade = HandTrade(signal_at, stop_ratio * signal["average"], stop_ratio)
                last_trades[market_day] = trade.live_through(
                    ticks[market_day], get_prices_by_run(quote, signal_at.date())
                )
                gains[signal_at.date()] += (
                    [trade.last_bid / trade.open - 1] if trade.open else []
                )
        scores += [
            (
                day,
                short_rows,
                long_rows,
                *thresholds,
                stop_bps,
                len(gains[day]),
                sum(gains[day]),
            )
            for day in DAYS
        ]
    return sorted(scores)


def test_daily_scores_match_independent_simulation_of_each_parameter_set(
    spark, sample_dir, tmp_path
):
    best_params_df = walk_forward_tuning(spark, sample_dir, str(tmp_path))
    expected = reference_scores(sample_dir)
    scores_df = (
        Warehouse(spark, sample_dir, str(tmp_path))
        .table("tuning_scores", daily_replay.SCORE_SCHEMA)
        .read()
    )
    assert collect_sorted_tuples(scores_df, *scores_df.columns) == [
        (*row[:-1], pytest.approx(row[-1])) for row in expected
    ]
    assert sum(row[-2] for row in expected) > 100
    assert collect_sorted_tuples(best_params_df, "day") == [(day,) for day in DAYS[1:]]


def test_selects_smallest_parameters_when_there_are_no_trades(spark, tmp_path):
    best_params_df = walk_forward_tuning(
        spark, write_input_tables(tmp_path, {"candles": [], "ticks": []})
    )
    assert collect_sorted_tuples(best_params_df, *best_params_df.columns) == [
        (day, 5, 100, 3000, 0.04, 50, 0, 0, 0) for day in DAYS[1:]
    ]


def test_selects_best_parameters_over_prior_days_and_breaks_ties_by_smaller_values(
    spark,
):
    gains = {50: (1.0, -1.0, 9.0), 100: (1.0 + 5e-10, -0.5, 0.25)}
    rows = [
        (DAYS[day], 5, 100, 1.0, 1.0, stop_bps, day, gains[stop_bps][day])
        for stop_bps in gains
        for day in range(3)
    ]
    best_params_df = daily_replay.choices(
        spark.createDataFrame(rows, daily_replay.SCORE_SCHEMA)
    )
    assert collect_sorted_tuples(
        best_params_df, "day", "stop_bps", "train_gain", "test_trades", "test_gain"
    ) == [
        (DAYS[1], 50, 1, 1, -1),
        (DAYS[2], 100, pytest.approx(0.5), 2, 0.25),
    ]
