"""Tests that shortlist reads are point-in-time correct and manual inserts are never silently dropped."""

import pytest

from tests.rows import (
    at,
    make_entry,
    write_input_tables,
    collect_sorted_tuples,
    make_uptrend,
)
from trendlake.plans import queue, screening
from trendlake.sources.warehouse import Warehouse

pytestmark = pytest.mark.concurrent


def read(quote: str, entry_seconds: float, read_seconds: float) -> dict:
    return {"quote": quote, "timestamp": at(entry_seconds), "read_at": at(read_seconds)}


def test_shortlist_stays_valid_until_superseded_by_empty_refresh(spark, tmp_path):
    dirs = write_input_tables(tmp_path, {"candles": make_uptrend("AAA")}), str(
        tmp_path / "out"
    )
    for seconds in (1e6, 0):
        screening.shortlist_refresh(spark, *dirs, as_of=at(seconds))
    shortlist = Warehouse(spark, *dirs).shortlist()
    assert [
        shortlist.at(at(seconds)).count() for seconds in (-1, 0, 1e6 - 1, 1e6, 1e7)
    ] == [0, 1, 1, 0, 0]


def test_shortlist_validity_interval_boundaries(spark, tmp_path):
    offsets_by_quote = {
        "AAA": (0, 60, 100, 150, 200, 300),
        "aaa": (60,),
        "BBB": (0, 299.999999),
    }
    reads = [
        read("AAA", 0, 100),
        read("AAA", 0, 100),
        read("AAA", 0, 120),
        read("AAA", 0, -1),
        read("AAA", 60, 280),
    ]
    reads += [read("AAA", 100, 100), read("BBB", 0, 300), read("CCC", 0, 1)]
    entries = [
        make_entry(quote, seconds)
        for quote, offsets in offsets_by_quote.items()
        for seconds in offsets
    ]
    data_dir = write_input_tables(
        tmp_path / "in", {"shortlist_entries": entries, "shortlist_reads": reads}
    )
    validity = queue.shortlist_validity(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(
        validity, "quote", "timestamp", "between_runs", "fate", "valid_to"
    ) == [
        ("AAA", at(0), False, "read", at(100)),
        ("AAA", at(60), True, "refused", None),
        ("AAA", at(100), True, "read", at(100)),
        ("AAA", at(150), True, "unread", at(300)),
        ("AAA", at(200), True, "refused", None),
        ("AAA", at(300), False, "unread", at(600)),
        ("BBB", at(0), False, "unread", at(300)),
        ("BBB", at(299.999999), True, "refused", None),
        ("aaa", at(60), True, "unread", at(300)),
    ]

    def get_quotes_as_of(seconds: float) -> str:
        snapshot = queue.shortlist_at(
            spark, str(tmp_path / "no inputs"), str(tmp_path), as_of=at(seconds)
        )
        return " ".join(quote for (quote,) in collect_sorted_tuples(snapshot, "quote"))

    assert list(map(get_quotes_as_of, (-1, 0, 99, 100, 300, 600))) == [
        "",
        "AAA BBB",
        "AAA BBB aaa",
        "BBB aaa",
        "AAA",
        "",
    ]
