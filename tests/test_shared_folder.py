"""Tests that jobs sharing a warehouse directory, or rerun in it, neither duplicate nor undo each other's work."""

import pytest

from tests.awkward import awkward_tables
from tests.compare import assert_same_rows, run_reference_query
from tests.rows import (
    at,
    make_candle,
    make_chart_element,
    make_book_event,
    write_input_file,
    write_input_tables,
    make_response,
    make_tick,
    make_trade,
    collect_sorted_tuples,
    make_uptrend,
)
from trendlake.cli import JOBS
from trendlake.operators import charts
from trendlake.plans import books, ingest, ledger, screening, steps
from trendlake.settings import Strategy
from trendlake.sources.warehouse import Warehouse

pytestmark = pytest.mark.concurrent


def make_ticker_response(fetch_id: int, seconds: int, quote: str) -> dict:
    return {
        "fetch_id": fetch_id,
        "run_at": at(seconds),
        "payload": f'{{"USDT_{quote}":{{"id":1}}}}',
    }


def corrupt_input_files(data_dir, *table_names: str) -> None:
    """Corrupt the tables' existing input files so that any job that rereads them fails."""
    for name in table_names:
        for file in data_dir.glob(f"{name}.parquet/*"):
            file.write_bytes(b"not parquet")


@pytest.mark.parametrize(("batch_at", "group"), [(300, 36), (900, 2)])
def test_batch_and_streaming_raise_stops_once_per_cycle_without_data_loss(
    spark, tmp_path, monkeypatch, batch_at, group
):
    monkeypatch.setattr(charts, "RUNS_PER_GROUP", group)
    run_offsets = 300, 600, 900
    tables = {
        "candles": make_uptrend("AAA"),
        "trades": [make_trade(1, "AAA", 200)],
        "raw_tickers": [make_ticker_response(1, 0, "AAA")],
        "raw_charts": [
            make_response(
                seconds, "UNLISTED", seconds, [make_chart_element(seconds, 1)]
            )
            for seconds in run_offsets
        ],
    }
    dirs = write_input_tables(tmp_path, tables), str(tmp_path / "out")
    ingest.fetch_cycle(spark, *dirs, as_of=at(batch_at))
    JOBS["incremental_refresh"](spark, *dirs)
    screening.shortlist_refresh(spark, *dirs, as_of=at(600))
    warehouse = Warehouse(spark, *dirs)
    assert collect_sorted_tuples(warehouse.read("trades"), "target") == [
        (200 * 1.0025 * 1.0025 * 1.0025,)
    ]
    assert warehouse.read("candles").count() == len(tables["candles"]) + 3
    for run_at in map(at, run_offsets):
        assert collect_sorted_tuples(warehouse.shortlist().at(run_at), "timestamp") == [
            (run_at,)
        ]
    assert collect_sorted_tuples(warehouse.shortlist().read(), "timestamp") == [
        (at(900),)
    ]


def test_repeated_refresh_overwrites_shortlist_without_raising_stops_again(
    spark, tmp_path
):
    tables = {
        "candles": make_uptrend("AAA"),
        "trades": [make_trade(1, "AAA", 200)],
        "watchlist": [{"quote": "AAA"}],
    }
    dirs = write_input_tables(tmp_path, tables), str(tmp_path / "out")
    assert screening.shortlist_refresh(spark, *dirs).count() == 1
    assert screening.seed_shortlist(spark, *dirs).count() == 1
    assert screening.shortlist_refresh(
        spark, *dirs, strategy=Strategy(min_turnover=1e30)
    ).isEmpty()
    assert Warehouse(spark, *dirs).shortlist().read().isEmpty()
    assert collect_sorted_tuples(Warehouse(spark, *dirs).read("trades"), "target") == [
        (200 * 1.0025,)
    ]


def test_derived_tables_do_not_shadow_input_tables_or_each_other(spark, tmp_path):
    tables = {
        "book_events": [make_book_event(1, "i", "bid", 10, 1.0)],
        "ticks": [make_tick("AAA", 1, 7)],
        "raw_frames": [],
    }
    dirs = write_input_tables(tmp_path, tables), str(tmp_path / "out")
    books.book_feed_ingest(spark, *dirs)
    for name in ("top_of_book_series", "stream_top_of_book"):
        assert collect_sorted_tuples(JOBS[name](spark, *dirs), "bid") == [(10,)]
    assert collect_sorted_tuples(Warehouse(spark, *dirs).read("ticks"), "bid") == [(7,)]


@pytest.mark.parametrize(
    ("name", "source", "time"),
    [
        ("candle_ingest", "raw_charts", "run_at"),
        ("book_feed_ingest", "raw_frames", "received_at"),
    ],
)
def test_incremental_load_parses_only_new_files(
    spark, awkward_dir, tmp_path, name, source, time
):
    tables = awkward_tables()
    timestamps = sorted(row[time] for row in tables[source])
    first_batch = [
        row for row in tables[source] if row[time] <= timestamps[len(timestamps) // 2]
    ]
    dirs = write_input_tables(tmp_path, tables | {source: first_batch}), str(
        tmp_path / "out"
    )
    JOBS[name](spark, *dirs)
    corrupt_input_files(tmp_path, source)
    write_input_file(
        tmp_path,
        source,
        [
            row
            for row in tables[source]
            if row[time] >= timestamps[len(timestamps) // 3]
        ],
    )
    assert_same_rows(JOBS[name](spark, *dirs), run_reference_query(awkward_dir, name))


def test_cycle_ingests_late_responses_and_responses_deferred_until_due_or_listed(
    spark, tmp_path
):
    def make_chart_response(fetch_id: int, quote: str, seconds: int) -> dict:
        return make_response(fetch_id, quote, seconds, [make_chart_element(seconds, 1)])

    responses = [
        make_chart_response(1, "AAA", 300),
        make_chart_response(2, "AAA", 600),
        make_chart_response(3, "BBB", 300),
    ]
    tables = {
        "raw_tickers": [make_ticker_response(1, 0, "AAA")],
        "raw_charts": responses,
    }
    dirs = write_input_tables(tmp_path, tables), str(tmp_path / "out")
    assert collect_sorted_tuples(
        ingest.fetch_cycle(spark, *dirs, as_of=at(300)), "quote", "added"
    ) == [("AAA", 1)]
    corrupt_input_files(tmp_path, "raw_tickers", "raw_charts")
    write_input_tables(
        tmp_path,
        {
            "raw_tickers": [make_ticker_response(2, 600, "BBB")],
            "raw_charts": [make_chart_response(4, "AAA", -90_000)],
        },
    )
    assert collect_sorted_tuples(
        ingest.fetch_cycle(spark, *dirs, as_of=at(600)), "quote", "added"
    ) == [("AAA", 2), ("BBB", 1)]


def test_seed_shortlist_extends_lookback_for_coins_without_recent_price(
    spark, tmp_path
):
    unpriced = [make_candle("OLD", 0, None), make_candle("GONE", -1e7, 0.0)]
    candles = (
        make_uptrend("AAA", 9)
        + make_uptrend("OLD", 1, until=-1e8)
        + make_uptrend("GONE", 1, until=-1e8)
        + unpriced
    )
    data_dir = write_input_tables(
        tmp_path,
        {"candles": candles, "watchlist": [{"quote": row["quote"]} for row in candles]},
    )
    seeded = collect_sorted_tuples(
        screening.seed_shortlist(spark, data_dir), "quote", "average"
    )
    assert seeded == [("AAA", 101), ("GONE", 100), ("OLD", 100)]
