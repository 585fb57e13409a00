"""Test partition pruning: jobs read only the day partitions of the candle store that they need."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import (
    at,
    make_candle,
    make_dataframe,
    write_input_file,
    make_trade,
    collect_sorted_tuples,
    unreadable,
    make_uptrend,
)
from trendlake.operators import screen
from trendlake.plans import history, ingest, screening
from trendlake.settings import PRODUCTION
from trendlake.sources.compaction import compact
from trendlake.sources.landing import read_input
from trendlake.sources.warehouse import Warehouse

pytestmark = pytest.mark.concurrent
DAY = 86400


def build_candle_store(spark, base_dir, *batches: list[dict]) -> tuple[str, str]:
    dirs = str(base_dir), str(base_dir / "out")
    for candles in batches:
        Warehouse(spark, *dirs).candles().append(
            make_dataframe(spark, "candles", candles)
        )
    return dirs


def list_files_outside_days(base_dir, days_ago) -> list:
    excluded_partitions = {f"day={at(-DAY * days).date()}" for days in days_ago}
    return [
        file
        for file in base_dir.glob("out/candles/commit=*/*/*.parquet")
        if file.parent.name not in excluded_partitions
    ]


def make_inactive_coin_candles() -> list[dict]:
    """Build candles for two inactive coins and one active coin.

    A full day has 96 candles and the last day, ending at noon, has 49, so each coin's latest 201 span three days.
    """
    return (
        make_uptrend("GONE", 900, until=-400 * DAY)
        + make_uptrend("LATE", 900, until=-6 * DAY)
        + make_uptrend("LIVE", 1500)
    )


def assert_indicators_read_only_recent_partitions(spark, base_dir) -> None:
    dirs = build_candle_store(
        spark,
        base_dir,
        make_inactive_coin_candles()[::2],
        make_inactive_coin_candles()[1::2],
    )
    compact(Warehouse(spark, *dirs).candles(), at(-400 * DAY).date())
    with unreadable(
        list_files_outside_days(base_dir, [0, 1, 2, 3, 4, 6, 7, 8, 400, 401, 402])
    ):
        actual = collect_sorted_tuples(
            screening.latest_indicators(spark, *dirs), "quote", "ma_long"
        )
    assert actual == [
        ("GONE", 100 + 799 / 8),
        ("LATE", 100 + 799 / 8),
        ("LIVE", 100 + 1399 / 8),
    ]


def test_indicators_read_only_latest_partitions_of_inactive_coins(spark, tmp_path):
    assert_indicators_read_only_recent_partitions(spark, tmp_path)


def test_partitions_are_pruned_when_inactive_coins_exceed_list_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(history, "_FEW_QUOTES", 1)
    assert_indicators_read_only_recent_partitions(spark, tmp_path)


def test_refresh_reads_one_old_partition_for_trade_in_inactive_coin(spark, tmp_path):
    write_input_file(tmp_path, "trades", [make_trade(1, "GONE", 1)])
    dirs = build_candle_store(spark, tmp_path, make_inactive_coin_candles())
    with unreadable(list_files_outside_days(tmp_path, [0, 1, 2, 3, 4, 400])):
        screening.shortlist_refresh(spark, *dirs)
    assert collect_sorted_tuples(Warehouse(spark, *dirs).read("trades"), "target") == [
        ((100 + 899 / 8) * 0.995,)
    ]


def test_historical_as_of_finds_sparse_older_candles(spark, tmp_path):
    sparse_candles = [make_candle("AAA", -days * DAY, days) for days in (31, 60, 92)]
    dirs = build_candle_store(
        spark, tmp_path, make_uptrend("AAA", 1300), sparse_candles
    )
    indicators_df = screening.latest_indicators(spark, *dirs, as_of=at(-30 * DAY))
    assert collect_sorted_tuples(indicators_df, "timestamp", "ma_long") == [
        (at(-31 * DAY), 61)
    ]


def test_cursors_skip_candle_scan_unless_listed_market_has_candles_after_as_of(
    spark, tmp_path
):
    payload = '{"USDT_GONE":{"id":1},"USDT_LIVE":{"id":2},"USDT_X":{"id":3}}'
    write_input_file(
        tmp_path,
        "raw_tickers",
        [{"fetch_id": 1, "run_at": at(-DAY), "payload": payload}],
    )
    dirs = build_candle_store(
        spark,
        tmp_path,
        [
            *make_inactive_coin_candles(),
            make_candle("UNLISTED", 0, 1),
            make_candle("UNLISTED", 900, 1),
        ],
    )
    with unreadable(list_files_outside_days(tmp_path, [])):
        cursors = collect_sorted_tuples(
            ingest.resume_cursors(spark, *dirs), "quote", "start_at"
        )
    assert cursors == [
        ("GONE", at(900 - 400 * DAY)),
        ("LIVE", at(900)),
        ("X", at(300 - 400 * 900)),
    ]
    with unreadable(list_files_outside_days(tmp_path, range(5))):
        cursors = collect_sorted_tuples(
            ingest.resume_cursors(spark, *dirs, as_of=at(-1)), "quote", "start_at"
        )
    assert cursors[:2] == [("GONE", at(900 - 400 * DAY)), ("LIVE", at())]


def test_replay_reads_history_only_for_first_batch_of_runs(spark, tmp_path):
    run_batches = [
        [at(-3 * DAY), at(-3 * DAY + 300)],
        [at(-2 * DAY), at(-DAY)],
        [at(-DAY + 1)],
        [at(), at(5 * DAY)],
    ]
    write_input_file(
        tmp_path,
        "candles",
        [
            *make_inactive_coin_candles(),
            *make_uptrend("NEW", 250),
            *make_uptrend("BACKFILLED", 600),
        ],
    )
    # One coin is backfilled in a single fetch. For the others, one candle per hour arrives a day late.
    late_run_at = F.when(
        F.unix_seconds("timestamp") % 3600 == 0,
        F.timestamp_seconds(F.unix_seconds("timestamp") + DAY),
    )
    run_at = F.when(F.col("quote") == "BACKFILLED", at(-DAY)).otherwise(late_run_at)
    candles_df = read_input(spark, str(tmp_path), "candles").withColumn(
        "run_at", run_at
    )

    def iter_batches_blocking_history_rereads():
        yield run_batches[0]
        with unreadable(tmp_path.glob("candles.parquet/*")):
            yield from run_batches[1:]

    replayed_df = history.replay_standings(
        candles_df, iter_batches_blocking_history_rereads(), PRODUCTION
    )
    assert_same_rows(
        replayed_df,
        screen.compute_market_metrics_by_run(
            candles_df, sum(run_batches, []), PRODUCTION
        ),
    )
    assert history.replay_standings(candles_df, [], PRODUCTION).isEmpty()
