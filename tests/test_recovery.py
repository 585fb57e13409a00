"""Tests that batch jobs are idempotent, whether rerun after success or after a crash between any two writes."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from tests.crashes import CrashInjector
from tests.rows import at, write_input_tables, make_trade, collect_sorted_tuples
from trendlake.cli import JOBS
from trendlake.plain_sql import load_plain_sql
from trendlake.plans import ledger
from trendlake.sources.warehouse import Warehouse

pytestmark = pytest.mark.concurrent
WRITER_JOBS = """
    book_feed_ingest candle_ingest candle_store_compaction fetch_cycle ledger_merge ratchet_targets trade_admission
    trade_restart trade_tracking resubscribed_tracking ledger_archive
""".split()
REJECT_QUERIES = {
    "candle_ingest": (
        "raw_charts",
        f"SELECT fetch_id FROM ({load_plain_sql('chart_responses')}) WHERE error IS NOT NULL",
    ),
    "book_feed_ingest": (
        "raw_frames",
        f"SELECT frame_id FROM ({load_plain_sql('parsed_frames')}) WHERE shape = 'malformed'",
    ),
}


@pytest.fixture(scope="module")
def survived(spark, awkward_dir, tmp_path_factory):
    out_dirs = {name: str(tmp_path_factory.mktemp(name)) for name in WRITER_JOBS}
    with CrashInjector().installed() as injector, ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(
                injector.survive, JOBS[name], spark, awkward_dir, out_dirs[name]
            )
            for name in WRITER_JOBS
        }
    return {
        name: (futures[name], Warehouse(spark, awkward_dir, out_dirs[name]))
        for name in WRITER_JOBS
    }


def test_merge_does_not_reinsert_deleted_ids_and_quarantines_invalid_changes(
    spark, tmp_path
):
    def make_change(trade_id: int, op: str) -> dict:
        return {
            "trade_id": trade_id,
            "version": 1,
            "op": op,
            "changed_at": at(),
            "target": 5.0,
        }

    out_dir = str(tmp_path / "out")
    first_inputs = {
        "trades": [make_trade(1, "AAA", 1)],
        "trade_changes": [
            make_change(1, "Update"),
            make_change(2, "delete"),
            make_change(3, "update"),
        ],
    }
    ledger.ledger_merge(
        spark, write_input_tables(tmp_path / "first", first_inputs), out_dir
    )
    second_data_dir = write_input_tables(
        tmp_path / "second",
        first_inputs
        | {"trade_changes": [make_change(2, "insert"), make_change(4, "insert")]},
    )
    assert collect_sorted_tuples(
        ledger.ledger_merge(spark, second_data_dir, out_dir), "id", "target"
    ) == [(1, 1), (4, 5)]
    quarantined = (
        Warehouse(spark, second_data_dir, out_dir).quarantine("trade_changes").read()
    )
    assert collect_sorted_tuples(quarantined, "trade_id", "reason") == [
        (1, "unknown_op"),
        (2, "unknown_trade"),
        (3, "unknown_trade"),
    ]
