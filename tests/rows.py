"""Builders for small input tables. All coins, prices and payloads in the tests are synthetic."""

import json
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trendlake.settings import DEFAULT_AS_OF
from trendlake.sources.schemas import INPUTS, parse_column_types

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(28,8)": pa.decimal128(28, 8),
}


def at(seconds: float = 0) -> datetime:
    """Return the jobs' default as-of timestamp offset by ``seconds``."""
    return DEFAULT_AS_OF + timedelta(seconds=seconds)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in parse_column_types(INPUTS[table_name]).items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_input_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to an input table, setting its mtime so streams read files in write order."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(table_name, rows), table_dir / f"{file_index}.parquet"
    )
    os.utime(table_dir / f"{file_index}.parquet", (at(file_index).timestamp(),) * 2)


def write_input_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for table_name, rows in tables.items():
        write_input_file(data_dir, table_name, rows)
    return str(data_dir)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt ``files`` so that a job fails if it reads any of them inside the block."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"not parquet")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns).orderBy(*columns))
    ]


def make_candle(quote: str, seconds: float, average: float | None, **overrides) -> dict:
    prices = dict.fromkeys(("high", "low", "open", "close", "average"), average)
    return (
        {
            "base": "USDT",
            "quote": quote,
            "period": 900,
            "timestamp": at(seconds),
            "volume": 10.0,
        }
        | prices
        | overrides
    )


def make_uptrend(
    quote: str, count: int = 220, until: float = 0, **overrides
) -> list[dict]:
    """Build candles that pass every production screening filter, oldest first."""
    return [
        make_candle(
            quote, until - 900 * (count - 1 - step), 100 + step / 8, **overrides
        )
        for step in range(count)
    ]


def make_tick(
    quote: str, seq: int, bid: float | None, ask: float | None = 0, **overrides
) -> dict:
    """Build a tick ``seq`` seconds after the default as-of time, with a narrow spread unless ``ask`` is given."""
    top_of_book = {
        "bid": bid,
        "ask": bid + 0.125 if ask == 0 else ask,
        "bid_size": 1.0,
        "ask_size": 1.0,
    }
    return (
        {
            "market": f"USDT_{quote}",
            "seq": seq,
            "msg_idx": 0,
            "ts": at(seq % 2**32),
            "kind": "o",
        }
        | top_of_book
        | overrides
    )


def make_trade(trade_id: int, quote: str, target: float, **overrides) -> dict:
    timestamps = {"open_at": at(), "updated_at": at()}
    return (
        {
            "id": trade_id,
            "base": "USDT",
            "quote": quote,
            "open_average": 100.0,
            "target": target,
        }
        | timestamps
        | overrides
    )


def make_entry(
    quote: str, seconds: float, target: float = 99.5, confidence: float = 1.0
) -> dict:
    return {
        "quote": quote,
        "timestamp": at(seconds),
        "average": 100.0,
        "target": target,
        "confidence": confidence,
    }


def make_book_event(
    seq: int,
    kind: str,
    side: str | None = None,
    price: float | None = None,
    size: float | None = None,
    **overrides,
) -> dict:
    level = {
        "side": side,
        "price": None if price is None else Decimal(f"{price:.8f}"),
        "size": size,
    }
    return (
        {"market": "USDT_AAA", "seq": seq, "msg_idx": 0, "ts": at(seq), "kind": kind}
        | level
        | overrides
    )


def make_chart_element(seconds: float, price: float, **overrides) -> dict:
    numeric_fields = dict.fromkeys(
        ("high", "low", "open", "close", "quoteVolume", "weightedAverage"), str(price)
    )
    return (
        {"date": str(int(at(seconds).timestamp() * 1000)), "volume": "10"}
        | numeric_fields
        | overrides
    )


def make_response(
    fetch_id: int, quote: str, seconds: float, payload: list | str | None, **overrides
) -> dict:
    text = json.dumps(payload) if isinstance(payload, list) else payload
    request = {
        "fetch_id": fetch_id,
        "run_at": at(seconds),
        "base": "USDT",
        "quote": quote,
        "period": 900,
    }
    return request | {"http_status": 200, "payload": text} | overrides


def make_snapshot_frame(
    seq: int,
    bid: float,
    quote: str = "AAA",
    channel: int = 7,
    spread: float = 0.125,
    **overrides,
) -> dict:
    """Build a snapshot frame with one level per side. By default, ``seq`` sets its ID and arrival time."""
    book = {
        "currencyPair": f"USDT_{quote}",
        "orderBook": [{f"{bid + spread:.8f}": "1"}, {f"{bid:.8f}": "1"}],
    }
    return (
        make_feed_frame(seq, [channel, seq, [["i", book]]], market=f"USDT_{quote}")
        | overrides
    )


def make_trade_change(
    trade_id: int, version: int, op: str = "update", **overrides
) -> dict:
    return {
        "trade_id": trade_id,
        "version": version,
        "op": op,
        "changed_at": at(),
    } | overrides


def make_feed_frame(frame_id: int, payload: list | str | None, **overrides) -> dict:
    text = (
        json.dumps(payload, separators=(",", ":"))
        if isinstance(payload, list)
        else payload
    )
    return {
        "frame_id": frame_id,
        "market": "USDT_AAA",
        "received_at": at(frame_id),
        "payload": text,
    } | overrides
