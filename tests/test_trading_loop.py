"""Test the set-based trading loop and parameter tuning against a sequential reference simulation."""

from collections import defaultdict
from datetime import date, timedelta
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward import awkward_tables
from tests.by_hand import HandTrade
from tests.compare import run_sql
from tests.rows import (
    at,
    make_candle,
    collect_dicts,
    make_dataframe,
    make_tick,
    collect_sorted_tuples,
)
from trendlake.operators import tuning
from trendlake.operators.candles import filter_traded_series
from trendlake.plain_sql import load_plain_sql
from trendlake.plans.research import candle_walk_forward
from trendlake.settings import PRODUCTION
from trendlake.sources.landing import read_input

CYCLES_SQL = f"""
    WITH traded AS (FROM raw_charts WHERE base = 'USDT' AND period = 900),
    wanted AS (
        SELECT traded.* FROM traded JOIN ({load_plain_sql("market_universe")}) USING (quote) WHERE run_at >= first_listed
    ),
    seen AS (
        FROM (WITH raw_charts AS (FROM wanted) FROM ({load_plain_sql("kept_candles")}))
        JOIN (SELECT DISTINCT run_at AS as_of FROM traded) ON run_at IS NULL OR run_at <= as_of
    )
    FROM ({load_plain_sql("standings")})
"""
FEED_TICKS_SQL = f"""
    WITH book_events AS ({load_plain_sql("book_feed_ingest")})
    FROM ({load_plain_sql("top_of_book_series")})
    ORDER BY ts, seq, msg_idx
"""
CYCLE, ADMISSION, TICK = range(3)


def simulate_trading_loop(data_dir: str) -> list[tuple]:
    events = [
        (row["ts"], TICK, row["market"], row)
        for row in run_sql(data_dir, FEED_TICKS_SQL).to_pylist()
    ]
    for row in run_sql(data_dir, CYCLES_SQL).to_pylist():
        events.append((row["as_of"], CYCLE, f"USDT_{row['quote']}", row))
        if row["outcome"] == "passed":
            admission_ts = row["as_of"] + timedelta(
                seconds=120 - row["as_of"].timestamp() % 120
            )
            events.append((admission_ts, ADMISSION, f"USDT_{row['quote']}", row))

    trades = defaultdict(list)
    for row in run_sql(data_dir, load_plain_sql("unclosed_trades")).to_pylist():
        state = {
            name: row[name]
            for name in ("since", "target", "open", "highest_bid", "close")
        }
        trades[row["market"]].append(HandTrade(**state, waits_for_snapshot=True))
    for ts, event_type, market, row in sorted(events, key=lambda event: event[:2]):
        active_trades = [trade for trade in trades[market] if trade.ended_at is None]
        if event_type == ADMISSION and not active_trades:
            trades[market].append(HandTrade(ts, row["target"], waits_for_snapshot=True))
        for trade in active_trades:
            if event_type == CYCLE:
                trade.raise_stop(ts, row["average"])
            elif event_type == TICK:
                trade.see(row)
    return [
        (
            market,
            trade.since,
            trade.status,
            trade.target,
            trade.open,
            trade.ended_at,
            trade.close,
        )
        for market in trades
        for trade in trades[market]
    ]


def test_price_path_falls_back_to_candles_only_outside_tick_range(spark):
    prices = {"open": 10.0, "high": 12.0, "low": 8.0}
    candles = [
        make_candle("AAA", seconds, 10, close=close, **prices)
        for seconds, close in ((-900, 11), (0, 9), (1800, 9))
    ]
    ticks_df = make_dataframe(
        spark, "ticks", [make_tick("AAA", 0, 50, 50), make_tick("AAA", 300, 51, 51)]
    )
    price_path_df = tuning.build_price_path(
        make_dataframe(spark, "candles", candles), ticks_df, PRODUCTION
    )
    mid_prices = [
        (bid + ask) / 2
        for _, bid, ask in collect_sorted_tuples(price_path_df, "ts", "bid", "ask")
    ]
    assert mid_prices == pytest.approx([10, 8, 12, 11, 50, 51, 10, 12, 8, 9])


def test_grid_trades_match_standalone_simulation(spark, awkward_dir):
    candles_df, ticks_df = (
        read_input(spark, awkward_dir, name) for name in ("candles", "ticks")
    )
    price_paths = defaultdict(list)
    stop_raises = defaultdict(dict)
    for row in collect_dicts(
        tuning.build_price_path(
            filter_traded_series(candles_df, PRODUCTION), ticks_df, PRODUCTION
        )
    ):
        price_paths[row["market"]].append(row)
    for row in sorted(awkward_tables()["candles"], key=itemgetter("timestamp")):
        if (row["base"], row["period"]) == ("USDT", 900):
            first_raise_ts = row["timestamp"] + timedelta(
                seconds=900 + -row["timestamp"].timestamp() % 300
            )
            stop_raises[row["quote"]] |= {
                first_raise_ts + timedelta(minutes=delay): row["average"]
                for delay in (0, 5, 10)
            }

    expected, last_trade = [], {}
    signals = run_sql(
        awkward_dir,
        f"FROM ({load_plain_sql('shortlist_history')}) ORDER BY quote, timestamp",
    )
    for signal in signals.to_pylist():
        quote = signal["quote"]
        since = signal["timestamp"] + timedelta(minutes=15)
        if quote not in last_trade or (last_trade[quote].ended_at or since) < since:
            trade = HandTrade(since, 0.99 * signal["average"], keep=0.99).live_through(
                price_paths[f"USDT_{quote}"], stop_raises[quote].items()
            )
            last_trade[quote] = trade
            if trade.open:
                expected.append(
                    (
                        quote,
                        since,
                        trade.ended_at,
                        trade.close and trade.close / trade.open - 1,
                    )
                )

    params_filter = "(short_rows, long_rows, min_turnover, max_volatility, stop_loss) = (6, 201, 6000D, 0.02D, 0.01D)"
    trades_df = tuning.simulate_grid_trades(
        candles_df, ticks_df, tuning.DEFAULT_GRID, PRODUCTION
    ).filter(params_filter)
    assert len(expected) > 50
    assert (
        collect_sorted_tuples(trades_df, "quote", "timestamp", "ended_at", "gain")
        == expected
    )


def test_walk_forward_selects_best_params_from_prior_days(spark):
    def make_trade_row(
        stop_loss: float, day: int, gain: float | None, hours: int = 1
    ) -> tuple:
        return (
            6,
            31,
            201,
            6000.0,
            0.02,
            stop_loss,
            at(day * 86400),
            at(day * 86400 + hours * 3600),
            gain,
            day == 2,
        )

    rows = [
        make_trade_row(0.005, 0, 0.1),
        make_trade_row(0.01, 0, 0.2),
        make_trade_row(0.005, 0, 9.0, hours=20),
    ]
    rows += [
        make_trade_row(0.005, 1, 0.3),
        make_trade_row(0.01, 1, -0.4),
        make_trade_row(0.005, 2, 0.5),
        make_trade_row(0.005, 2, None),
    ]
    trades_df = spark.createDataFrame(
        rows, [*tuning.TUNING_PARAMS, "timestamp", "ended_at", "gain", "inferred"]
    )
    days_df = spark.createDataFrame(
        [(date(2024, 3, day),) for day in range(5, 9)], ["day"]
    )
    report_df = tuning.evaluate_walk_forward(
        trades_df, days_df, train_days=1, min_trades=1, strategy=PRODUCTION
    )
    columns = "day stop_loss train_trades wins mean_gain baseline_gain inferred_trades open_trades".split()
    assert collect_sorted_tuples(report_df, *columns) == [
        (date(2024, 3, 5), None, None, 0, None, 4.55, 0, 0),
        (date(2024, 3, 6), 0.01, 1, 0, -0.4, 0.3, 0, 0),
        (date(2024, 3, 7), 0.005, 2, 1, 0.5, 0.5, 1, 1),
        (date(2024, 3, 8), 0.005, 1, 0, None, None, 0, 0),
    ]


def test_walk_forward_has_no_lookahead_bias(spark, sample_dir, tmp_path):
    changes = {
        "candles": ("timestamp", ("open", "high", "low", "close", "average")),
        "ticks": ("ts", ("ask",)),
    }
    for name, (time_col, columns) in (
        changes | {"tick_archive": changes["ticks"]}
    ).items():
        factor = f"if({time_col} >= TIMESTAMPTZ '2024-03-04 00:00:00+00', 1.001, 1)"
        replacements = ", ".join(
            f"{column} * {factor} AS {column}" for column in columns
        )
        pq.write_table(
            run_sql(sample_dir, f"SELECT * REPLACE ({replacements}) FROM {name}"),
            tmp_path / f"{name}.parquet",
        )
    reports = (
        candle_walk_forward(spark, data_dir) for data_dir in (sample_dir, str(tmp_path))
    )
    rounded_reports = (
        df.withColumn("gain", F.round("train_gain", 12)) for df in reports
    )
    original, perturbed = (
        collect_sorted_tuples(df, "day", *tuning.TUNING_PARAMS, "gain")
        for df in rounded_reports
    )
    assert original[-2][0] == date(2024, 3, 4) and None not in original[-2]
    assert original[:-1] == perturbed[:-1] and original[-1] != perturbed[-1]
