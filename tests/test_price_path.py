"""Tests for the synthetic ticks and stop raises that parameter tuning derives from candles."""

from unittest.mock import Mock

from tests.rows import (
    at,
    make_candle,
    make_dataframe,
    write_input_tables,
    make_tick,
    collect_sorted_tuples,
    make_uptrend,
)
from trendlake.operators import tracking, tuning
from trendlake.operators.slices import Slices
from trendlake.settings import PRODUCTION
from trendlake.sources.landing import read_input


def test_candles_long_before_first_signal_produce_no_ticks_or_stop_raises(
    spark, monkeypatch
):
    candles = make_dataframe(
        spark, "candles", make_uptrend("AAA") + make_uptrend("YOUNG", 50)
    )
    monkeypatch.setattr(
        tracking, "follow_in_time", tracking_spy := Mock(wraps=tracking.follow_in_time)
    )
    tuning.simulate_grid_trades(
        candles,
        make_dataframe(spark, "ticks", []),
        tuning.Grid(((6, 31, 201),)),
        PRODUCTION,
    )
    positions, price_path, _, stop_raises = tracking_spy.call_args.args
    assert collect_sorted_tuples(positions, "since")[0] == (at(-23 * 900),)
    assert collect_sorted_tuples(price_path, "market", "ts") == [
        ("USDT_AAA", at(seconds)) for seconds in range(-25 * 900, 900, 225)
    ]
    assert collect_sorted_tuples(stop_raises, "market", "ts") == [
        ("USDT_AAA", at(seconds)) for seconds in range(-24 * 900, 1800, 300)
    ]


def test_recorded_ticks_override_unaligned_candle_in_either_overlapping_period(spark):
    candles = make_dataframe(
        spark, "candles", [make_candle("AAA", 600, 10), make_candle("BBB", 600, 10)]
    )
    ticks = make_dataframe(
        spark,
        "ticks",
        [make_tick("AAA", 1100, 10), make_tick("BBB", 1, 10, ts=at(-10))],
    )
    assert collect_sorted_tuples(
        tuning.build_price_path(candles, ticks, PRODUCTION).filter("seq < 0"),
        "market",
        "ts",
    ) == [
        *(("USDT_AAA", at(seconds)) for seconds in (600, 825, 1050)),
        *(("USDT_BBB", at(seconds)) for seconds in (1050, 1275)),
    ]


def test_hot_market_filter_is_pushed_down_to_scan(sliced_spark, tmp_path, capsys):
    rows = [
        make_tick(quote, seq, 10)
        for quote, count in (("BUSY", 100), ("CALM", 10))
        for seq in range(count)
    ]
    ticks = read_input(
        sliced_spark, write_input_tables(tmp_path, {"ticks": rows}), "ticks"
    )
    slices = Slices(ticks, ["market"], ["seq"])
    hot_market_ticks = slices.only_cut(slices.tag(ticks))
    hot_market_ticks.explain("formatted")
    assert "EqualTo(market,USDT_BUSY)" in capsys.readouterr().out
    assert collect_sorted_tuples(hot_market_ticks, "market", "seq") == [
        ("USDT_BUSY", seq) for seq in range(100)
    ]
