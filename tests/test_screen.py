from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import (
    at,
    make_candle,
    make_dataframe,
    write_input_tables,
    make_trade,
    collect_sorted_tuples,
    make_uptrend,
)
from trendlake.functions.clock import day_bounds
from trendlake.operators import indicators, screen
from trendlake.plans import ingest, screening
from trendlake.settings import PRODUCTION, Strategy
from trendlake.sources.warehouse import Warehouse


def update_row(rows: list[dict], index: int, **overrides) -> list[dict]:
    rows[index] |= overrides
    return rows


def test_screening_filter_boundaries(spark):
    cases = [
        (make_uptrend("CLEAN"), "passed"),
        (make_uptrend("XBULL"), "instrument"),
        (make_uptrend("Xbull"), "passed"),
        (make_uptrend("USDC"), "instrument"),
        (make_uptrend("STALE", until=-1800), "freshness"),
        (make_uptrend("FRESH", until=-1799), "passed"),
        (update_row(make_uptrend("TINY"), -200, average=1e-6), "price"),
        (update_row(make_uptrend("WAS_TINY"), -201, average=1e-6), "passed"),
        (make_uptrend("SHORT", 195), "completeness"),
        (make_uptrend("ENOUGH", 196), "passed"),
        (make_uptrend("THIN", volume=1.0), "turnover"),
        (update_row(make_uptrend("DIP"), -1, average=120.0), "trend"),
        (update_row(make_uptrend("BLANK"), -1, average=None), "trend"),
        (update_row(make_uptrend("WILD"), -31, high=200.0), "volatility"),
        (update_row(make_uptrend("WAS_WILD"), -32, high=200.0), "passed"),
        (update_row(make_uptrend("ZERO_LOW"), -1, low=0.0), "passed"),
        ([*make_uptrend("LATER"), make_candle("LATER", 1, 1.0)], "passed"),
    ]
    candles = make_dataframe(
        spark, "candles", [row for rows, _ in cases for row in rows]
    )
    outcomes = screen.build_screening_funnel(
        screen.compute_market_metrics(candles, at(), PRODUCTION), PRODUCTION
    )
    assert dict(collect_sorted_tuples(outcomes, "quote", "outcome")) == {
        rows[0]["quote"]: outcome for rows, outcome in cases
    }


def test_rolling_window_includes_current_and_preceding_candles(spark):
    candles = make_dataframe(
        spark,
        "candles",
        [make_candle("AAA", 900 * step**2, step) for step in range(1, 8)],
    )
    indicators_df = indicators.rolling(
        candles,
        indicators.build_series_slices(candles, ["quote"], PRODUCTION),
        PRODUCTION,
    )
    assert [mean for (mean,) in collect_sorted_tuples(indicators_df, "ma_short")] == [
        1,
        1.5,
        2,
        2.5,
        3,
        3.5,
        4.5,
    ]


def test_outlier_does_not_affect_moving_average_after_leaving_window(spark):
    candles = make_dataframe(
        spark,
        "candles",
        [
            make_candle("AAA", 900 * step, 1e30 if step == 0 else 0.5)
            for step in range(202)
        ],
    )
    indicators_df = indicators.rolling(
        candles,
        indicators.build_series_slices(candles, ["quote"], PRODUCTION),
        PRODUCTION,
    )
    assert collect_sorted_tuples(indicators_df, "timestamp", "ma_long")[-1][1] == 0.5


def test_flat_market_fails_trend_filter_despite_floating_point_error(spark):
    rows = [
        make_candle("AAA", -900 * age, 0.1 if age < 10 else 0.01, volume=1e6)
        for age in range(220)
    ]
    metrics = screen.compute_market_metrics(
        make_dataframe(spark, "candles", rows), at(), PRODUCTION
    )
    assert collect_sorted_tuples(
        screen.build_screening_funnel(metrics, PRODUCTION), "outcome"
    ) == [("trend",)]


def test_empty_screen_result_overwrites_shortlist(spark, tmp_path):
    dirs = write_input_tables(tmp_path / "in", {"candles": make_uptrend("AAA")}), str(
        tmp_path / "out"
    )
    assert screening.shortlist_refresh(spark, *dirs).count() == 1
    screening.shortlist_refresh(spark, *dirs, as_of=at(1800))
    assert Warehouse(spark, *dirs).shortlist().read().isEmpty()


@pytest.mark.parametrize(
    "split_bytes", ["128m", "500"], ids=["small store", "large store"]
)
def test_cycle_extends_lookback_to_arbitrarily_old_candles(
    spark, tmp_path, split_bytes
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    old_candles = [
        make_candle("SPOILT", -9e7, 1e6),
        make_candle("SOUND", -9e7, 1.0),
        make_candle("GONE", -9e7, 200.0),
    ]
    tables = {
        "candles": make_uptrend("SPOILT", 200)
        + make_uptrend("SOUND", 200)
        + old_candles,
        "trades": [make_trade(1, "GONE", 100)],
    }
    dirs = write_input_tables(tmp_path / "in", tables), str(tmp_path / "out")
    assert collect_sorted_tuples(
        screening.shortlist_refresh(spark, *dirs), "quote"
    ) == [("SOUND",)]
    assert collect_sorted_tuples(Warehouse(spark, *dirs).read("trades"), "target") == [
        (199,)
    ]


def test_missing_candle_table_fails_instead_of_emptying_shortlist(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        screening.shortlist_refresh(
            spark, str(tmp_path / "mistyped"), str(tmp_path / "out")
        )


def test_screen_supports_custom_base_and_period(spark, tmp_path):
    rows = [
        row | {"base": "BIG", "period": 300, "timestamp": at(300 * (step - 219))}
        for step, row in enumerate(make_uptrend("AAA"))
    ]
    data_dir = write_input_tables(tmp_path, {"candles": rows + make_uptrend("BBB")})
    entries = screening.shortlist_refresh(
        spark, data_dir, strategy=Strategy(base="BIG", period=300)
    )
    assert collect_sorted_tuples(entries, "quote") == [("AAA",)]


@pytest.mark.parametrize("job", [screening.shortlist_history, ingest.candle_rollup])
def test_daily_rerun_overwrites_only_that_day(spark, awkward_dir, tmp_path, job):
    out_dir = str(tmp_path / "out")
    day = date(2024, 3, 4)
    all_days = job(spark, awkward_dir, out_dir)
    other_days = all_days.filter(~F.col("timestamp").between(*day_bounds(day)))
    assert 0 < other_days.count() < all_days.count()
    assert_same_rows(
        job(
            spark,
            write_input_tables(tmp_path / "none", {"candles": []}),
            out_dir,
            day=day,
        ),
        other_days,
    )
    assert_same_rows(job(spark, awkward_dir, out_dir, day=day), all_days)


@pytest.mark.parametrize(
    "settings", [{"short_rows": 40}, {"period": 0}, {"stop_loss": 1.0}]
)
def test_strategy_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Strategy(**settings)
