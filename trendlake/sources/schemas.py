"""Explicit schemas for the input tables. The library never uses schema inference."""

RAW_TICKERS = "fetch_id bigint, run_at timestamp, payload string"
RAW_CHARTS = "fetch_id bigint, run_at timestamp, base string, quote string, period int, http_status int, payload string"
RAW_FRAMES = "frame_id bigint, market string, received_at timestamp, payload string"

CANDLES = (
    "base string, quote string, period int, timestamp timestamp, "
    "high double, low double, open double, close double, average double, volume double"
)

_MESSAGE_FIELDS = "market string, seq bigint, msg_idx int, ts timestamp, kind string"
BOOK_EVENTS = f"{_MESSAGE_FIELDS}, side string, price decimal(28,8), size double"
TICKS = f"{_MESSAGE_FIELDS}, bid double, bid_size double, ask double, ask_size double"

_TRADE_VALUE_FIELDS = (
    "base string, quote string, open_at timestamp, close_at timestamp, updated_at timestamp, "
    "open_average double, target double, open double, close double, highest_bid double"
)
TRADES = f"id bigint, {_TRADE_VALUE_FIELDS}"
TRADE_CHANGES = f"trade_id bigint, version int, op string, changed_at timestamp, {_TRADE_VALUE_FIELDS}"
# ``target`` is the stop price after the event; ``stored_target`` is the stop price before the event's run. Raise events
# also record the candle price used, and the last feed load and ``seq`` processed for the trade.
TRADE_EVENTS = (
    "id bigint, market string, event string, ts timestamp, price double, target double, stored_target double, "
    "seq bigint, msg_idx int, average double, feed_load int"
)
STOP_HISTORY = (
    "id bigint, move_no bigint, cause string, target double, valid_from timestamp, valid_to timestamp, "
    "seq bigint, msg_idx int"
)

SHORTLIST = "quote string, timestamp timestamp, average double, target double, confidence double"
SHORTLIST_READS = "quote string, timestamp timestamp, read_at timestamp"

INPUTS = {
    "raw_tickers": RAW_TICKERS,
    "raw_charts": RAW_CHARTS,
    "raw_frames": RAW_FRAMES,
    "candles": CANDLES,
    "book_events": BOOK_EVENTS,
    "ticks": TICKS,
    "tick_archive": TICKS,
    "trades": TRADES,
    "trade_changes": TRADE_CHANGES,
    "shortlist_entries": SHORTLIST,
    "shortlist_reads": SHORTLIST_READS,
    "watchlist": "quote string",
}


def parse_column_types(schema: str) -> dict[str, str]:
    """Map column names to types for a flat DDL schema string formatted like those above."""
    return dict(column.split(" ") for column in schema.split(", "))


SERIES_KEY = ("base", "quote", "period")
CANDLE_KEY = (*SERIES_KEY, "timestamp")
CANDLE_LAYOUT = (
    "base",
    "period",
    "quote",
    "timestamp",
)  # sort order within files, chosen for the screening filters
MESSAGE_ORDER = ("seq", "msg_idx")
MESSAGE_KEY = ("market", *MESSAGE_ORDER)
LEVEL_COLUMNS = ("side", "price", "size")
CANDLE_COLUMNS = tuple(parse_column_types(CANDLES))
TRADE_VALUE_COLUMNS = tuple(parse_column_types(_TRADE_VALUE_FIELDS))
