"""Tests for physical plan properties whose performance impact would not show on small inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    at,
    make_candle,
    make_dataframe,
    write_input_tables,
    make_trade,
    collect_sorted_tuples,
    make_uptrend,
)
from trendlake.cli import JOBS
from trendlake.functions.clock import day_bounds
from trendlake.operators.slices import Slices
from trendlake.plans import history
from trendlake.settings import DEFAULT_AS_OF, PRODUCTION
from trendlake.sources.warehouse import Warehouse


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning columns of each hash-partitioned shuffle in the plan."""
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    ]


def test_screen_pushes_down_filters_and_limits_before_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(JOBS["screen_funnel"](spark, awkward_dir))
    for pushed_filters in re.findall(r"PushedFilters: .*", plan):
        assert all(
            predicate in pushed_filters
            for predicate in (
                "EqualTo(base,USDT)",
                "EqualTo(period,900)",
                "LessThanOrEqual(timestamp",
            )
        )
    assert "close:double" not in plan
    assert "201, Partial" in plan
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "latest_indicators",
        "rolling_indicators",
        "trend_episodes",
        "bid_changes",
        "time_weighted_spread",
        "snapshot_reconciliation",
        "book_depth",
        "equity_curve",
        "signal_forward_returns",
        "trade_performance",
    ],
)
def test_all_windows_and_aggregates_share_one_shuffle(
    spark, awkward_dir, plan_of, name
):
    assert len(get_shuffle_keys(plan_of(JOBS[name](spark, awkward_dir)))) == 1


@pytest.mark.parametrize("name", ["route_ticks", "target_as_of", "trade_excursions"])
def test_range_joins_include_time_bucket_in_join_key(spark, awkward_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, awkward_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert re.search(r"keys \[2\]: .*cell#", plan)


def test_oversized_series_is_always_partitioned_by_slice(
    sliced_spark, awkward_dir, plan_of
):
    plan = plan_of(JOBS["rolling_indicators"](sliced_spark, awkward_dir))
    assert set(get_shuffle_keys(plan)) == {"base, quote, period, slice"}


def test_plan_stays_small_with_hundreds_of_slices(sliced_spark, plan_of):
    df = sliced_spark.range(8000).selectExpr("'hot' AS key", "id")
    slices = Slices(df, ["key"], ["id"], behind=2)
    lagged = slices.rolling(
        df,
        lambda padded, window: padded.withColumn("before", F.lag("id", 2).over(window)),
    )
    assert slices.most_slices == 500
    assert len(plan_of(lagged)) < 50_000
    assert lagged.filter("before = id - 2").count() == 7998


def test_time_range_read_prunes_day_partitions(spark, awkward_dir, tmp_path, plan_of):
    store = Warehouse(spark, str(tmp_path), str(tmp_path)).candles()
    store.append(Warehouse(spark, awkward_dir).input("candles"))
    plan = plan_of(store.read(day_bounds(DEFAULT_AS_OF.date())))
    assert re.search(r"PartitionFilters: .*day#\d+ >= 2024-03-05", plan)


@pytest.fixture(scope="module")
def long_store(spark, tmp_path_factory) -> tuple[str, str]:
    """Build a candle store with an established coin and a new listing with too few candles for the long window."""
    base_dir = tmp_path_factory.mktemp("long_store")
    dirs = write_input_tables(base_dir, {"watchlist": [{"quote": "NEW"}]}), str(
        base_dir / "out"
    )
    Warehouse(spark, *dirs).candles().append(
        make_dataframe(
            spark, "candles", make_uptrend("OLD", 1000) + make_uptrend("NEW", 198)
        )
    )
    return dirs


@pytest.mark.parametrize(
    "name",
    "eligible_symbols latest_indicators liquid_symbols_24h screen_funnel trend_probe watchlist_volumes".split(),
)
def test_screen_jobs_scan_only_recent_day_partitions(spark, long_store, plan_of, name):
    scans = [
        scan
        for scan in plan_of(JOBS[name](spark, *long_store)).split("\n\n")
        if "out/candles" in scan
    ]
    assert scans and all(
        re.search(r"PartitionFilters: .*day#\d+ >= 2024-03-0", scan) for scan in scans
    )


def test_cycle_extends_lookback_only_for_traded_coins_without_recent_candles(
    spark, long_store, tmp_path, plan_of
):
    store = Warehouse(spark, *long_store).candles()
    trades = make_dataframe(
        spark, "trades", [make_trade(1, "NEW", 1), make_trade(2, "UNKNOWN", 1)]
    )
    assert (
        plan_of(history.read_cycle_candles(store, trades, [at()], PRODUCTION)).count(
            "out/candles"
        )
        == 1
    )

    dirs = write_input_tables(tmp_path, {"trades": [make_trade(1, "GONE", 1)]}), str(
        tmp_path / "out"
    )
    candles = [make_candle("GONE", -1e8, 200), *make_uptrend("AAA")]
    Warehouse(spark, *dirs).candles().append(make_dataframe(spark, "candles", candles))
    JOBS["shortlist_refresh"](spark, *dirs)
    assert collect_sorted_tuples(Warehouse(spark, *dirs).read("trades"), "target") == [
        (199,)
    ]
    latest_timestamps = collect_sorted_tuples(
        JOBS["latest_indicators"](spark, *dirs), "quote", "timestamp"
    )
    assert latest_timestamps == [("AAA", at()), ("GONE", at(-1e8))]
