"""Synthetic exchange data covering edge cases: ties, duplicates, nulls, late-arriving rows and malformed payloads.

Prices are multiples of 1/16, so sums are exact in any order and values often fall exactly on thresholds.
"""

import json
from functools import cache
from random import Random

from tests.rows import (
    at,
    make_candle,
    make_chart_element,
    make_entry,
    make_book_event,
    make_feed_frame,
    make_response,
    make_tick,
    make_trade,
)

# Relative row count per coin.
WEIGHTS = {"BIG": 4, "AAA": 1, "aaa": 1, "ΩBB": 1, "CCBULL": 1, "DAI": 1}
DAY = 86400


@cache
def awkward_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    entries = _generate_entries(rng)
    return {
        "candles": _generate_candles(rng),
        "raw_tickers": _generate_tickers(),
        "raw_charts": _add_duplicates(rng, _generate_responses(rng)),
        "raw_frames": _add_duplicates(rng, _generate_frames(rng)),
        "book_events": _add_duplicates(rng, _events(rng)),
        "ticks": _add_duplicates(rng, _generate_ticks(rng)),
        "trades": _generate_trades(rng),
        "trade_changes": _add_duplicates(rng, _generate_changes(rng)),
        "shortlist_entries": entries,
        "shortlist_reads": _add_duplicates(
            rng, [row | {"read_at": at()} for row in rng.sample(entries, 60)]
        ),
        "watchlist": [
            {"quote": quote}
            for quote in ("BIG", "BIG", "aaa", "AAA ", "", None, "VOID")
        ],
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Duplicate 10% of the rows, add 80 copies of a single row, and shuffle."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * 80
    return rng.sample(rows, len(rows))


def _choose_with_outliers(rng: Random, default, *outliers):
    return default if rng.random() < 0.93 else rng.choice(outliers)


def _generate_candles(rng: Random) -> list[dict]:
    rows = []
    for quote, weight in (WEIGHTS | {"TINY": 2}).items():
        price = 60.0 if weight > 1 else 90.0
        count = 260 + 200 * (weight - 1)
        for step in range(2 - count, 2):
            price += (
                rng.choice((-1, 0, 1, 1, 2, 2, _choose_with_outliers(rng, 1, 24))) / 16
            )
            overrides = {
                "high": price + rng.randrange(8) / 16,
                "low": _choose_with_outliers(rng, price - 0.25, None, 0.0, price + 1),
            }
            overrides |= {
                "open": _choose_with_outliers(rng, price, None),
                "volume": _choose_with_outliers(
                    rng, 10.0 * weight + step % 5, None, -1.0
                ),
            }
            average = (
                0.0
                if (quote, step) == ("TINY", -230)
                else _choose_with_outliers(rng, price, price, price, None)
            )
            if rng.random() < 0.99:
                rows.append(
                    make_candle(
                        quote,
                        900 * step + _choose_with_outliers(rng, 0, 0, 0, 0.5),
                        average,
                        **overrides,
                    )
                )
    rows += [row | {"base": "BIG"} for row in rows[:40]] + [
        row | {"period": 0} for row in rows[:3]
    ]
    rows += [make_candle("FLAT", -900 * step, 2.5) for step in range(210)]
    offsets = [rng.randrange(64) for _ in range(100)]
    for correlated_quote, scale in (("TW1", 1), ("TW2", 2), ("TW3", 0.5)):
        rows += [
            make_candle(correlated_quote, -900 * step, scale * (50 + offset / 16))
            for step, offset in enumerate(offsets)
        ]
    return [
        *rows,
        make_candle("VOID", -900, None),
        make_candle("OLD", -30 * DAY, 100.0),
    ]


def _generate_tickers() -> list[dict]:
    markets = [f"USDT_{quote}" for quote in ("BIG", "AAA", "ΩBB", "NEW_X", "")] + [
        "USDT",
        "usdt_aaa",
        "BIG_AAA",
    ]
    full_payload = json.dumps(
        {market: {"id": market_id} for market_id, market in enumerate(markets)}
    )
    payloads = [
        full_payload,
        full_payload,
        full_payload[:-5],
        None,
        "{}",
        '{"USDT_DAI":{"id":1},"USDT_aaa":{}}',
        '{"USDT_aaa":{"id":2}}',
    ]
    return [
        {"fetch_id": fetch_id, "run_at": at(300 + 1500 * fetch_id), "payload": payload}
        for fetch_id, payload in enumerate(payloads)
    ]


def _generate_responses(rng: Random) -> list[dict]:
    rows = [
        make_response(
            0,
            "NEW",
            600,
            [make_chart_element(-900 * step, 100 - step / 16) for step in range(205)],
        )
    ]
    for run_at in range(300, 12300, 300):
        for quote in ("BIG", "AAA", "aaa", "NEW"):
            candle_times = [
                run_at - run_at % 900 - 900 * lag for lag in range(-1, rng.randrange(3))
            ]
            elements = [
                make_chart_element(
                    seconds, 100 + seconds / 3600 + rng.randrange(2) / 16
                )
                for seconds in candle_times
            ]
            payload = _choose_with_outliers(
                rng,
                elements,
                None,
                "<html>",
                [*elements, {}],
                [make_chart_element(0, 0, date="0000")],
            )
            overrides = {
                "http_status": _choose_with_outliers(rng, 200, None, 500),
                "period": _choose_with_outliers(rng, 900, 300),
            }
            rows.append(make_response(len(rows), quote, run_at, payload, **overrides))
    return rows


def _generate_messages(
    rng: Random, count: int
) -> list[tuple[str, list[tuple[str, float, float]]]]:
    """Generate ``(kind, levels)`` order book messages around a random-walk mid price."""
    messages, mid_price, resting_levels = [], 1600, []

    def make_level(side: str) -> tuple[str, float, float]:
        offset = _choose_with_outliers(rng, rng.randrange(1, 5), -1, 0, 9)
        return (
            side,
            (mid_price + offset * (1 if side == "ask" else -1)) / 16,
            _choose_with_outliers(rng, 1.0 + offset % 3, 0.0),
        )

    for _ in range(count):
        mid_price += rng.choice((-2, 0, 0, 0, 2))
        kind = rng.choices(("i", "o", "t"), (1, 14, 1))[0]
        if kind == "i":
            sides = _choose_with_outliers(rng, ["ask", "bid"] * 2, [], ["bid"])
            resting_levels = levels = list(
                {
                    price: (side, price, size)
                    for side, price, size in map(make_level, sides)
                }.values()
            )
        elif kind == "o" and len(resting_levels) > 4:
            levels = [(*resting_levels[0][:2], 0.0)]
            resting_levels = resting_levels[1:]
        else:
            levels = [make_level(rng.choice(("ask", "bid")))] if kind == "o" else []
            resting_levels = resting_levels + levels
        messages.append((kind, levels))
    return messages


def _events(rng: Random) -> list[dict]:
    rows = [
        make_book_event(1, "o", "bid", 1, 1.0, market="USDT_NOBOOK"),
        make_book_event(1, "i", market="USDT_EMPTY"),
    ]
    for quote, weight in WEIGHTS.items():
        for index, (kind, levels) in enumerate(_generate_messages(rng, 60 * weight)):
            seconds = (
                60 * (index - 40 * weight)
                + _choose_with_outliers(rng, 0, -1000, 1000)
                - DAY
            )
            overrides = {
                "market": f"USDT_{quote}",
                "msg_idx": index % 2,
                "ts": at(seconds),
            }
            for side, price, size in levels or [(None, None, None)]:
                rows.append(
                    make_book_event(
                        index // 2,
                        kind,
                        _choose_with_outliers(rng, side, None),
                        price,
                        _choose_with_outliers(rng, size, None),
                        **overrides,
                    )
                )
    return rows


def _encode_message(
    rng: Random, kind: str, levels: list[tuple[str, float, float]], seconds: float
) -> list:
    optional_ts = _choose_with_outliers(
        rng, [str(int(at(seconds).timestamp() * 1000))], []
    )
    if kind == "t":
        return rng.choice((["t", "7", 1], ["note", {"text": '"],["o"'}]))
    if kind == "o":
        side, price, size = levels[0]
        return [
            "o",
            1 if side == "bid" else _choose_with_outliers(rng, 0, 2),
            f"{price:.8f}",
            f"{size:.8f}",
            *optional_ts,
        ]
    book = [
        {
            f"{price:.8f}": f"{size:.8f}"
            for level_side, price, size in levels
            if level_side == side
        }
        for side in ("ask", "bid")
    ]
    return ["i", {"currencyPair": "ANY", "orderBook": book}, *optional_ts]


def _generate_frames(rng: Random) -> list[dict]:
    rows = []
    for channel, (quote, weight) in enumerate((WEIGHTS | {"NEW": 2}).items()):
        messages = _generate_messages(rng, 120 * weight)
        for seq in range(60 * weight):
            seconds = 120 * seq / weight
            frame = [
                channel,
                seq,
                [
                    _encode_message(rng, *message, seconds)
                    for message in messages[2 * seq : 2 * seq + 2]
                ],
            ]
            noise_payloads = (
                [1010],
                None,
                "[7,",
                [channel, seq, [["o", 1]]],
                [99, seq, []],
                json.dumps(frame),
            )
            for payload in _choose_with_outliers(rng, [frame], []) + rng.sample(
                noise_payloads, rng.choice((0, 0, 0, 1))
            ):
                received_at = at(seconds + _choose_with_outliers(rng, 0, 0.001, 400))
                rows.append(
                    make_feed_frame(
                        len(rows),
                        payload,
                        market=f"USDT_{quote}",
                        received_at=received_at,
                    )
                )
    return rows


def _generate_ticks(rng: Random) -> list[dict]:
    rows = []
    for quote, weight in WEIGHTS.items():
        bid, spread = 100.0, 0.125
        for index in range(60 * weight):
            bid += rng.choice((-4, -1, 0, 0, 1, 1, 3)) / 16
            spread = rng.choice(
                (spread, spread, spread, 0.125, 0.125, 0.25, 0.5, -0.125)
            )
            seconds = (
                60 * (2 * index // weight)
                - 600
                + _choose_with_outliers(rng, 0, -300, 300, 0.25)
            )
            bid_ask = _choose_with_outliers(
                rng, (bid, bid + spread), (None, bid), (bid, None), (-1.0, bid)
            )
            overrides = {
                "msg_idx": index % 2,
                "ts": at(seconds),
                "bid_size": _choose_with_outliers(rng, 1.0 + index % 4, 0.0, None),
            }
            rows.append(make_tick(quote, 2**40 + index // 2, *bid_ask, **overrides))
    return rows


def _generate_trades(rng: Random) -> list[dict]:
    rows = []
    for quote, weight in (WEIGHTS | {"VOID": 1, "NONE": 1}).items():
        for index in range(12 * weight):
            open_seconds = 60 * rng.randrange(-40, 30) - rng.choice((0, 0, DAY))
            overrides = {
                "open_at": at(open_seconds),
                "updated_at": at(open_seconds + rng.choice((-60, 0, 300))),
            }
            overrides |= {
                "base": _choose_with_outliers(rng, "USDT", "BIG"),
                "highest_bid": rng.choice((None, 100.0)),
            }
            overrides |= {
                "open": rng.choice(
                    (None, 100.0, _choose_with_outliers(rng, 100.5, 0.0))
                )
            }
            if index % 3:
                close = _choose_with_outliers(rng, 99 + rng.randrange(8) / 4, None)
                overrides |= {
                    "close_at": at(open_seconds + 60 * rng.randrange(-2, 40)),
                    "close": close,
                }
            rows.append(
                make_trade(
                    2 * len(rows),
                    quote,
                    _choose_with_outliers(rng, 98 + rng.randrange(9) / 4, 0.0, -1.0),
                    **overrides,
                )
            )
    return rows


def _generate_changes(rng: Random) -> list[dict]:
    rows = []
    for trade_id in range(70):
        for version in rng.sample(range(90), 60 if trade_id == 6 else rng.randrange(4)):
            op = (
                "update"
                if trade_id == 6
                else rng.choice(
                    ("insert", "update", "update", "update", "delete", "UPDATE")
                )
            )
            values = {
                "base": "USDT",
                "quote": rng.choice(list(WEIGHTS)),
                "target": 99 + version / 16,
                "open": 100.0,
            }
            values = {
                name: rng.choice((value, value, None)) for name, value in values.items()
            }
            values |= _choose_with_outliers(
                rng, {}, {"close_at": at(900), "close": 101.0}
            )
            changed_at = at(300 * rng.randrange(-2, 20))
            rows.append(
                {
                    "trade_id": trade_id,
                    "version": version,
                    "op": op,
                    "changed_at": changed_at,
                }
                | values
            )
    return rows


def _generate_entries(rng: Random) -> list[dict]:
    rows = [
        make_entry(f"Q{index}", 120, confidence=1 + index % 7 / 16)
        for index in range(70)
    ]
    for quote, weight in (WEIGHTS | {"NONE": 3}).items():
        for minute in {2, *rng.sample(range(-15, 115), 18 * weight)}:
            rows.append(
                make_entry(
                    quote,
                    60 * minute,
                    _choose_with_outliers(rng, 98 + rng.randrange(9) / 4, 0.0),
                )
            )
    return rows
