"""Parse the order-book feed.

A frame is either a heartbeat (``[1010]``) or ``[channel, seq, [message, ...]]``. A message is an array that starts
with its kind: ``["i", {"currencyPair": ..., "orderBook": [asks, bids]}, millis]`` is a snapshot,
``["o", flag, price, size, millis]`` is a delta, and other kinds may have any content. The timestamp is optional.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.once import evaluate_once, with_column_once
from trendlake.functions.payloads import parse_strict_json
from trendlake.session import materialize_for_join
from trendlake.sources.schemas import LEVEL_COLUMNS, MESSAGE_KEY

HEARTBEAT_CHANNEL = 1010
SNAPSHOT, DELTA = "i", "o"
BID_FLAG = 1
ARRIVAL_ORDER = ("received_at", "frame_id")


def _comma_separated_pattern(item: str) -> str:
    """Build a regex for one or more comma-separated items.

    Possessive quantifiers prevent a regex stack overflow on large snapshots.
    """
    return rf"(?:{item}(?:,{item})*+)"


_UINT_PATTERN = r"(?:0|[1-9]\d*+)"
_PRICE_PATTERN = r'"-?+\d{1,20}+(?:\.\d++)?+"'
_SIZE_PATTERN = r'"-?+\d{1,200}+(?:\.\d++)?+(?:[eE][+-]?+\d\d?+)?+"'
_MILLIS_PATTERN = r'(?:,"\d{1,14}+")?+'
_SIDE_PATTERN = (
    r"\{" + _comma_separated_pattern(f"{_PRICE_PATTERN}:{_SIZE_PATTERN}") + r"?+\}"
)
_BOOK_PATTERN = rf"\[{_SIDE_PATTERN},{_SIDE_PATTERN}\]"
_DELTA_PATTERN = rf'\["{DELTA}",-?+{_UINT_PATTERN},{_PRICE_PATTERN},{_SIZE_PATTERN}{_MILLIS_PATTERN}\]'
_OTHER_KIND_PATTERN = rf'\[(?!"[{SNAPSHOT}{DELTA}]")'

# Fast path: nearly all frames are compact JSON without escapes. Matching and splitting them with regexes is several
# times faster than parsing them as JSON.
_PLAIN_TEXT_PATTERN = r'"[\w .:-]*+"'
_COMPACT_SNAPSHOT_PATTERN = rf'\["{SNAPSHOT}",\{{"currencyPair":{_PLAIN_TEXT_PATTERN},"orderBook":{_BOOK_PATTERN}\}}{_MILLIS_PATTERN}\]'
_COMPACT_OTHER_PATTERN = rf"{_OTHER_KIND_PATTERN}{_PLAIN_TEXT_PATTERN}(?:,(?:{_PLAIN_TEXT_PATTERN}|{_UINT_PATTERN}))*+\]"
_COMPACT_MESSAGE_PATTERN = (
    f"(?:{_DELTA_PATTERN}|{_COMPACT_SNAPSHOT_PATTERN}|{_COMPACT_OTHER_PATTERN})"
)
_COMPACT_FRAME_PATTERN = rf"\A\[{_UINT_PATTERN},{_UINT_PATTERN},\[{_comma_separated_pattern(_COMPACT_MESSAGE_PATTERN)}\]\]\z"

_HEADER_PATTERN = r"\A\s*+\[\s*+\d++\s*+,\s*+\d++\s*+,\s*+\["
_LEADING_NUMBER_PATTERN = r"\A\s*+\[\s*+\d"


def parse_frames(raw_frames: DataFrame) -> DataFrame:
    """Parse raw frames and set ``shape`` to 'heartbeat', 'malformed' or 'data'.

    Data frames also get ``channel``, ``seq`` and ``messages``, an array of compact JSON strings. One invalid message
    makes the whole frame malformed. ``payload`` is retained only for malformed frames. Supports streaming DataFrames.
    """
    payload = F.col("payload")
    # Compact frames are ASCII, so slice them as bytes to avoid the cost of counting characters.
    header_length = F.instr(payload, ",[") + 1
    compact_body = (
        payload.cast("binary")
        .substr(header_length + 1, F.octet_length(payload) - header_length - 2)
        .cast("string")
    )
    compact_messages = F.split(compact_body, r',(?=\[")')
    messages = F.when(payload.rlike(_COMPACT_FRAME_PATTERN), compact_messages).when(
        payload.rlike(_HEADER_PATTERN), _parse_messages(payload)
    )
    data_columns = {
        "channel": F.substring_index(
            F.substring_index(payload, ",", 1), "[", -1
        ).try_cast("long"),
        "seq": F.substring_index(F.substring_index(payload, ",", 2), ",", -1).try_cast(
            "long"
        ),
        "messages": F.col("messages"),
    }
    frame_type = (
        F.when(
            F.isnull("messages"),
            F.when(_is_heartbeat(payload), "heartbeat").otherwise("malformed"),
        )
        .when(data_columns["channel"] == HEARTBEAT_CHANNEL, "heartbeat")
        .when((data_columns["channel"] < 2**32) & (data_columns["seq"] < 2**32), "data")
        .otherwise("malformed")
    )
    return (
        with_column_once(
            with_column_once(raw_frames, "messages", messages), "shape", frame_type
        )
        .withColumns(
            {
                name: F.when(F.col("shape") == "data", value)
                for name, value in data_columns.items()
            }
        )
        .withColumn("payload", F.when(F.col("shape") == "malformed", payload))
    )


def _is_heartbeat(payload: Column) -> Column:
    first_field = F.when(
        payload.rlike(_LEADING_NUMBER_PATTERN),
        F.get(parse_strict_json(payload, "array<string>"), 0),
    )
    return (payload == f"[{HEARTBEAT_CHANNEL}]") | (
        first_field.try_cast("double") == HEARTBEAT_CHANNEL
    )


def _parse_messages(payload: Column) -> Column:
    """Parse a frame's messages regardless of JSON formatting, returning null if any message is invalid."""

    def extract_messages(fields: Column) -> Column:
        body = F.when(F.array_size(fields) == 3, F.get(fields, 2))
        messages = F.from_json(body, "array<string>")
        all_arrays = parse_strict_json(body, "array<array<string>>").isNotNull()
        return F.when(all_arrays & F.forall(messages, _is_valid_message), messages)

    return evaluate_once(parse_strict_json(payload, "array<string>"), extract_messages)


def _is_valid_message(message: Column) -> Column:
    has_timestamp = message.endswith('"]')
    is_valid_snapshot = (
        message.rlike(rf'(?s)\A\["{SNAPSHOT}",\{{.*\}}{_MILLIS_PATTERN}\]\z')
        & (F.json_array_length(message) == F.when(has_timestamp, 3).otherwise(2))
        & message.contains('"currencyPair":"')
        & F.get_json_object(message, "$[1].orderBook").rlike(rf"\A{_BOOK_PATTERN}\z")
    )
    return (
        message.rlike(rf'\A(?:{_DELTA_PATTERN}\z|{_OTHER_KIND_PATTERN}")')
        | is_valid_snapshot
    )


def get_malformed_frames(frames: DataFrame) -> DataFrame:
    """Return malformed frames with a ``reason``: 'no_payload', 'not_json', 'not_a_frame' or 'bad_content'."""
    payload = F.col("payload")
    reason = (
        F.when(payload.isNull() | (payload == ""), "no_payload")
        .when(parse_strict_json(payload, "string").isNull(), "not_json")
        .when(payload.rlike(_HEADER_PATTERN), "bad_content")
        .otherwise("not_a_frame")
    )
    return frames.filter("shape = 'malformed'").withColumn("reason", reason)


def frame_to_json() -> Column:
    """Serialize a parsed data frame as compact JSON."""
    return F.format_string(
        "[%d,%d,[%s]]", "channel", "seq", F.array_join("messages", ",")
    )


def is_kind(message: Column, kind: str) -> Column:
    return message.startswith(f'["{kind}",')


def snapshot_count() -> Column:
    """Count the snapshot messages in a frame."""
    return F.array_size(
        F.filter("messages", lambda message: is_kind(message, SNAPSHOT))
    )


def get_subscribed_channels(frames: DataFrame) -> DataFrame:
    """Return each market's subscribed channel, taken from its earliest received data frame."""
    first_channel = F.min_by("channel", F.struct(*ARRIVAL_ORDER))
    return (
        frames.filter("shape = 'data'")
        .groupBy("market")
        .agg(first_channel.alias("channel"))
    )


def get_accepted_frames(
    frames: DataFrame, channels: DataFrame | None = None
) -> DataFrame:
    """Return the data frames on each market's subscribed channel, keeping the first arrival per ``seq``."""
    channels = (
        materialize_for_join(get_subscribed_channels(frames))
        if channels is None
        else channels
    )
    return deduplicate_by_seq(frames.join(channels, ["market", "channel"], "left_semi"))


def deduplicate_by_seq(frames: DataFrame) -> DataFrame:
    """Deduplicate data frames by market, channel and ``seq``, keeping the first to arrive."""
    arrival_rank = F.row_number().over(
        Window.partitionBy("market", "channel", "seq").orderBy(*ARRIVAL_ORDER)
    )
    return (
        frames.filter("shape = 'data'")
        .withColumn("arrival", arrival_rank)
        .filter("arrival = 1")
        .drop("arrival")
    )


def classify_frames(frames: DataFrame) -> DataFrame:
    """Label each frame with why it is accepted or dropped: 'kept', 'resent', 'foreign', 'heartbeat' or 'malformed'."""
    channels = materialize_for_join(get_subscribed_channels(frames))
    accepted_frames = get_accepted_frames(frames, channels).select(
        "frame_id", F.lit(True).alias("kept")
    )
    status = (
        F.when(F.col("shape") != "data", F.col("shape"))
        .when(F.col("channel") != F.col("subscribed"), "foreign")
        .when(F.col("kept"), "kept")
        .otherwise("resent")
    )
    return (
        frames.select("frame_id", "market", "channel", "seq", "shape")
        .distinct()
        .join(channels.withColumnRenamed("channel", "subscribed"), "market", "left")
        .join(accepted_frames, "frame_id", "left")
        .select("frame_id", "market", "channel", "seq", status.alias("verdict"))
    )


def explode_messages(frames: DataFrame) -> DataFrame:
    """Return one row per message with ``msg_idx``, ``kind``, the JSON ``msg``, and ``sent_at`` if it is timestamped."""
    message = F.col("msg")
    is_delta = is_kind(message, DELTA)
    is_snapshot = is_kind(message, SNAPSHOT)
    kind = (
        F.when(is_delta, DELTA)
        .when(is_snapshot, SNAPSHOT)
        .otherwise(F.get_json_object(message, "$[0]"))
    )
    has_fifth_field = F.substring_index(message, ",", 4) != message
    has_timestamp = (is_delta & has_fifth_field) | (
        is_snapshot & message.endswith('"]')
    )
    last_quoted_field = F.substring_index(F.substring_index(message, '"', -2), '"', 1)
    return frames.select(
        "frame_id",
        "market",
        "received_at",
        "channel",
        "seq",
        F.posexplode("messages").alias("msg_idx", "msg"),
    ).withColumns(
        {
            "kind": kind,
            "sent_at": F.when(
                has_timestamp, F.timestamp_millis(last_quoted_field.try_cast("long"))
            ),
        }
    )


def book_events(frames: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert the messages in ``frames`` to typed rows: one per snapshot level and one for each other message.

    An empty snapshot produces one row with null level columns, because it still clears the book.
    ``passthrough_cols`` names the frame columns to include in the output.
    """
    message = F.col("msg")

    def get_quoted_field(position: int) -> Column:
        return F.substring_index(F.substring_index(message, '"', 2 * position), '"', -1)

    side = F.when(message.startswith(f'["{DELTA}",{BID_FLAG},'), "bid").otherwise("ask")
    delta = _parse_level(side, price=get_quoted_field(2), size=get_quoted_field(3))
    sides = F.from_json(
        F.get_json_object(message, "$[1].orderBook"), "array<map<string, string>>"
    )
    level_columns = (
        F.when(F.col("kind") == DELTA, delta[name]).otherwise(F.col(name)).alias(name)
        for name in LEVEL_COLUMNS
    )
    return (
        explode_messages(frames)
        .select(
            "*",
            F.when(F.col("kind") == SNAPSHOT, _parse_snapshot_levels(sides)).alias(
                "levels"
            ),
        )
        .select("*", F.inline_outer("levels"))
        .select(
            *MESSAGE_KEY,
            F.coalesce("sent_at", "received_at").alias("ts"),
            "kind",
            *level_columns,
            *passthrough_cols,
        )
    )


def _parse_level(side: Column, price: Column, size: Column) -> Column:
    return F.struct(
        price.try_cast("decimal(28,8)").alias("price"),
        side.alias("side"),
        size.try_cast("double").alias("size"),
    )


def _parse_snapshot_levels(sides: Column) -> Column:
    """Parse ``[asks, bids]`` into price levels, keeping the bid when a price appears on both sides."""

    def parse_side(side: Column, index: Column) -> Column:
        side_name = F.when(index == 0, "ask").otherwise("bid")
        return F.transform(
            F.map_entries(side),
            lambda level: _parse_level(side_name, level["key"], level["value"]),
        )

    def deduplicate_by_price(levels: Column) -> Column:
        return F.filter(
            levels,
            lambda level, index: ~level["price"].eqNullSafe(
                F.get(levels, index + 1)["price"]
            ),
        )

    sorted_levels = F.sort_array(F.flatten(F.transform(sides, parse_side)))
    return evaluate_once(sorted_levels, deduplicate_by_price)
