"""Sequential reference implementations of the feed, order book and trading rules for testing distributed operators."""

import json
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime


def best_prices(events: list[dict]) -> list[tuple]:
    """Return ``(market, seq, msg_idx, bid, bid_size, ask, ask_size)`` for the top of book after each message."""
    messages = defaultdict(list)
    for row in events:
        messages[row["market"], row["seq"], row["msg_idx"], row["kind"]].append(row)
    books, ticks = {}, []
    for (market, seq, msg_idx, kind), rows in sorted(messages.items()):
        if kind == "i":
            books[market] = {}
        if (book := books.get(market)) is None:
            continue
        for row in rows:
            if kind in ("i", "o") and None not in (
                row["side"],
                row["price"],
                row["size"],
            ):
                book[row["price"]] = row
                if kind == "o" and row["size"] < 1e-10:
                    del book[row["price"]]
        bids, asks = (
            [
                (float(price), row["size"])
                for price, row in book.items()
                if row["side"] == side
            ]
            for side in ("bid", "ask")
        )
        ticks.append(
            (
                market,
                seq,
                msg_idx,
                *max(bids, default=(None, None)),
                *min(asks, default=(None, None)),
            )
        )
    return ticks


@dataclass
class HandTrade:
    since: datetime | int
    target: float
    keep: float = 0.995
    open: float | None = None
    highest_bid: float | None = None
    close: float | None = None
    waits_for_snapshot: bool = False

    def __post_init__(self):
        self.status = "pending" if self.open is None else "open"
        self.last_bid = self.highest_bid
        self.ended_at = self.followed_at = None
        self.paused, self.waited = False, 0

    def raise_stop(self, ts, average: float | None) -> None:
        if self.ended_at is None and ts > self.since:
            self.target = max(
                [1.0025 * self.target]
                + ([] if average is None else [self.keep * average])
            )

    def see(self, tick: dict) -> None:
        bid, ask = tick["bid"] or 0, tick["ask"] or 0
        self.paused &= tick["kind"] != "i"
        if (
            self.ended_at is not None
            or self.paused
            or min(bid, ask) <= 0
            or tick["ts"] < self.since
        ):
            return
        bid_changed, self.last_bid = (
            self.last_bid is None or abs(bid - self.last_bid) > 1e-10,
            bid,
        )
        if self.status == "pending":
            if bid < self.target or self.target == 0 or bid / self.target > 1.015:
                self.status, self.ended_at = (
                    "too_low" if bid < self.target else "too_high"
                ), tick["ts"]
            elif (ask - bid) / bid > 0.0025:
                self.paused, self.waited = self.waits_for_snapshot, self.waited + 1
            else:
                self.status, self.open, self.target = "open", ask, self.keep * ask
        elif bid_changed and bid >= self.target:
            self.target, self.highest_bid, self.followed_at = (
                max(self.target, self.keep * bid),
                bid,
                tick["ts"],
            )
        elif bid_changed and (ask - bid) / ask <= 0.0025:
            self.status, self.ended_at, self.close = "closed", tick["ts"], bid

    def live_through(
        self, ticks: list[dict], stop_raises: list[tuple] = ()
    ) -> "HandTrade":
        """Replay ticks and ``(ts, average)`` stop raises in time order, applying stop raises first on ties."""
        events = [((row["ts"], 1, row["seq"], row["msg_idx"]), row) for row in ticks]
        events += [((ts, 0), average) for ts, average in stop_raises]
        for (ts, is_tick, *_), event in sorted(events, key=lambda pair: pair[0]):
            if is_tick:
                self.see(event)
            else:
                self.raise_stop(ts, event)
        return self


def parse_frame(payload: str) -> tuple[str, list | None]:
    """Return the frame type and, for data frames, the parsed ``[channel, seq, messages]``."""
    try:
        frame = json.loads(payload)
    except ValueError:
        return "malformed", None
    match frame:
        case [1010, *_]:
            return "heartbeat", None
        case [int(channel), int(seq), list(messages)] if all(
            map(_is_valid_message, messages)
        ):
            if 0 <= channel < 2**32 and 0 <= seq < 2**32:
                return "data", frame
    return "malformed", None


def _all_match(pattern: str, *values) -> bool:
    return all(
        isinstance(value, str) and re.fullmatch(pattern, value) for value in values
    )


def _is_valid_message(message) -> bool:
    match message:
        case ["o", int(), price, size, *optional_ts]:
            numeric_fields = [price, size]
        case [
            "i",
            {"currencyPair": str(), "orderBook": [dict(asks), dict(bids)]},
            *optional_ts,
        ]:
            numeric_fields = [*asks, *asks.values(), *bids, *bids.values()]
        case [str(kind), *_]:
            return kind not in ("i", "o")
        case _:
            return False
    return (
        len(optional_ts) <= 1
        and _all_match(r"\d+", *optional_ts)
        and _all_match(r"-?\d+(\.\d+)?", *numeric_fields)
    )
