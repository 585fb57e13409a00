"""Test that archiving and expiry limit the data that scheduled jobs process without losing state."""

import shutil

import pytest

from tests.rows import (
    at,
    make_trade_change,
    make_chart_element,
    write_input_file,
    write_input_tables,
    make_response,
    make_trade,
    collect_sorted_tuples,
    unreadable,
)
from trendlake.cli import JOBS
from trendlake.plans import housekeeping, ingest, ledger
from trendlake.sources.table import Table
from trendlake.sources.warehouse import Warehouse

pytestmark = pytest.mark.concurrent
DAY, CUTOFF = 86400, 3600


class ShortRetentionTable(Table):
    FOLDED_APPENDS, RECENT_COMMITS = 3, 1


def make_closed_trade(trade_id: int, seconds: float, **overrides) -> dict:
    return make_trade(trade_id, "OLD", 1, close_at=at(seconds), **overrides)


def copy_without(out_dir: str, excluded_paths: set[str]) -> str:
    """Copy ``out_dir`` without ``excluded_paths`` to simulate a retention policy, and return the copy's path."""
    shutil.copytree(
        out_dir,
        f"{out_dir}_kept",
        ignore=lambda parent, names: [
            name for name in names if f"{parent}/{name}" in excluded_paths
        ],
    )
    return f"{out_dir}_kept"


def copy_without_expired(spark, data_dir: str, out_dir: str) -> tuple[str, str]:
    expired_paths = {
        row.path
        for row in housekeeping.expired_paths(spark, data_dir, out_dir).collect()
    }
    assert expired_paths
    return data_dir, copy_without(out_dir, expired_paths)


def test_trades_closed_strictly_before_cutoff_are_archived_by_utc_day(spark, tmp_path):
    midnight = -DAY / 2
    trades = [
        make_closed_trade(1, midnight - 1e-6, base="BTC"),
        make_closed_trade(2, midnight),
        make_closed_trade(3, CUTOFF),
        make_trade(4, "AAA", 1),
    ]
    dirs = write_input_tables(tmp_path, {"trades": trades}), str(tmp_path / "out")
    expected_tiers = [
        (1, "archive", at(-DAY).date()),
        (2, "archive", at().date()),
        (3, "live", None),
        (4, "live", None),
    ]
    for _ in range(2):
        assert (
            collect_sorted_tuples(
                housekeeping.archive_trades(spark, *dirs), "id", "tier", "day"
            )
            == expected_tiers
        )
    assert Warehouse(spark, *dirs).ledger().version == 1
    later_cutoff_df = housekeeping.archive_trades(
        spark, *dirs, cutoff=at(CUTOFF + 1e-6)
    )
    assert collect_sorted_tuples(later_cutoff_df, "id", "tier", "day") == [
        *expected_tiers[:2],
        (3, "archive", at().date()),
        expected_tiers[3],
    ]
    assert Warehouse(spark, *dirs).read("trades").count() == 4


@pytest.mark.parametrize("merge", ["ledger_merge", "stream_ledger_upsert"])
def test_merge_applies_only_new_changes_to_archived_trades_and_never_restores_deleted_trades(
    spark, tmp_path, merge
):
    changes = [
        make_trade_change(1, 1, close=5.0),
        make_trade_change(2, 1, close=5.0),
        make_trade_change(3, 1, "delete"),
    ]
    tables = {
        "trades": [make_closed_trade(trade_id, 0) for trade_id in (1, 2, 3, 4)],
        "trade_changes": changes,
    }
    dirs = write_input_tables(tmp_path, tables), str(tmp_path / "out")
    ledger.ledger_merge(spark, *dirs)
    housekeeping.archive_trades(spark, *dirs)
    new_changes = [
        make_trade_change(2, 2, close_at=at(-DAY)),
        make_trade_change(3, 2, "insert", target=1.0),
        make_trade_change(4, 1, "delete"),
    ]
    dirs = (
        write_input_tables(
            tmp_path / "later", {"trade_changes": [changes[0], *new_changes]}
        ),
        dirs[1],
    )
    JOBS[merge](spark, *dirs)
    warehouse = Warehouse(spark, *dirs)
    assert collect_sorted_tuples(warehouse.ledger().trades(), "id") == [(2,)]
    assert collect_sorted_tuples(warehouse.read("trades"), "id", "close") == [
        (1, 5),
        (2, 5),
    ]
    assert collect_sorted_tuples(
        housekeeping.archive_trades(spark, *dirs), "id", "day"
    ) == [(1, at().date()), (2, at(-DAY).date())]


def test_incremental_merge_reads_only_new_changes_and_matches_full_merge(
    spark, tmp_path
):
    initial_changes = [
        make_trade_change(1, 2, target=2.0),
        make_trade_change(2, 2, target=7.0),
        make_trade_change(3, 2, "delete"),
    ]
    late_changes = [
        make_trade_change(1, 1, target=1.5, open=3.0),
        make_trade_change(2, 1, "insert", target=6.0, open=8.0),
        make_trade_change(3, 1, "insert"),
    ]
    dirs = write_input_tables(
        tmp_path,
        {"trades": [make_trade(1, "AAA", 1)], "trade_changes": initial_changes},
    ), str(tmp_path / "out")
    assert collect_sorted_tuples(
        ledger.ledger_merge(spark, *dirs), "id", "target", "open"
    ) == [(1, 2, None)]
    with unreadable(tmp_path.glob("trade_changes.parquet/*")):
        write_input_file(tmp_path, "trade_changes", late_changes)
        incremental_results = [
            collect_sorted_tuples(
                ledger.ledger_merge(spark, *dirs), "id", "target", "open"
            )
            for _ in range(2)
        ]
    full_result = collect_sorted_tuples(
        ledger.ledger_merge(spark, dirs[0]), "id", "target", "open"
    )
    assert (
        incremental_results[0]
        == incremental_results[1]
        == full_result
        == [(1, 2, 3), (2, 7, 8)]
    )
    assert Warehouse(spark, *dirs).ledger().version == 2


def test_unlisted_market_candles_are_deferred_until_new_market_is_listed(
    spark, tmp_path
):
    def run_fetch_cycle(seconds: int, *listed_quotes: str) -> list[tuple]:
        payload = (
            "{"
            + ",".join(f'"USDT_{quote}":{{"id":1}}' for quote in listed_quotes)
            + "}"
        )
        write_input_file(
            tmp_path,
            "raw_tickers",
            [{"fetch_id": seconds, "run_at": at(seconds), "payload": payload}],
        )
        responses = [
            make_response(
                seconds + len(quote), quote, seconds, [make_chart_element(seconds, 1)]
            )
            for quote in ("A", "BB")
        ]
        write_input_file(tmp_path, "raw_charts", responses)
        return collect_sorted_tuples(
            ingest.fetch_cycle(spark, *dirs, as_of=at(seconds)), "quote", "added"
        )

    dirs = str(tmp_path), str(tmp_path / "out")
    assert run_fetch_cycle(300, "A") == [("A", 1)]
    with unreadable(tmp_path.glob("out/state/*/parked/**/*.parquet")):
        assert run_fetch_cycle(600, "A") == [("A", 1)]
        commits_before = set(tmp_path.glob("out/**/commit=*"))
        ingest.fetch_cycle(spark, *dirs, as_of=at(900))
    written_tables = {
        commit_dir.parent.name
        for commit_dir in set(tmp_path.glob("out/**/commit=*")) - commits_before
    }
    assert written_tables == {"ledger", "trade_events", "raise_runs", "shortlist"}
    assert run_fetch_cycle(1200, "A", "BB") == [("A", 1), ("BB", 3)]
