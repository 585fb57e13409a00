"""Test payload parsing. All payloads are synthetic, and many are deliberately malformed."""

import json
from decimal import Decimal
from random import Random

from tests import by_hand
from tests.rows import (
    at,
    make_chart_element,
    collect_dicts,
    make_feed_frame,
    make_dataframe,
    make_response,
    collect_sorted_tuples,
)
from trendlake.operators import charts, frames, tickers

DELTA = ["o", 1, "10.00000000", "2.00000000", "1709640001000"]


def make_snapshot(asks: dict, bids: dict, *timestamp: str) -> list:
    return ["i", {"currencyPair": "USDT_AAA", "orderBook": [asks, bids]}, *timestamp]


def parse_payloads(spark, *payloads):
    return frames.parse_frames(
        make_dataframe(
            spark,
            "raw_frames",
            [
                make_feed_frame(*id_and_payload)
                for id_and_payload in enumerate(payloads)
            ],
        )
    )


def test_market_list_is_valid_only_if_every_entry_has_integer_id(spark):
    valid_payload = r'{"USDT_A":{"id":1,"more":[]},"USDT_B_C":{"id":2},"USDT_Ω":{"id":3},"USDT":{"id":4},"usdt_d":{"id":5}}'
    invalid_payloads = [
        None,
        "",
        "[]",
        '[{"USDT_X":{"id":1}}]',
        '{"USDT_X":{"id":1}} x',
        '{"USDT_X":{"id":1}',
        "{'USDT_X':{'id':1}}",
    ]
    invalid_payloads += [
        '{"USDT_X":{"id":1},"USDT_Y":%s}' % value
        for value in ("{}", "null", "1", '{"id":"2"}', '{"id":2.5}', '""')
    ]
    rows = [
        {"fetch_id": fetch_id, "run_at": at(), "payload": text}
        for fetch_id, text in enumerate([valid_payload, "{}", *invalid_payloads])
    ]
    parsed_df = tickers.parse_market_lists(make_dataframe(spark, "raw_tickers", rows))
    assert [
        error for _, error in collect_sorted_tuples(parsed_df, "fetch_id", "error")
    ] == [None, None] + ["payload"] * len(invalid_payloads)
    assert collect_sorted_tuples(
        tickers.get_listed_markets(parsed_df, "USDT"), "quote"
    ) == [("A",), ("B",), ("Ω",)]


def test_one_invalid_element_rejects_entire_chart_response(spark):
    valid = make_chart_element(0, 10)
    accepted = [
        [],
        [valid],
        [valid | {"date": 1709640000999, "high": 1e3, "low": "-2E-3", "extra": {}}],
        " [ ] ",
    ]
    invalid_fields = [
        {"high": value}
        for value in (
            "n/a",
            None,
            "",
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "1 2",
            True,
            [1],
        )
    ]
    invalid_fields += [
        {"date": value} for value in ("-1000", "1.5", "253402300800000", "9" * 30)
    ] + [{"quoteVolume": "x"}]
    rejected = [[valid, valid | field] for field in invalid_fields] + [
        [valid, None],
        [valid, 1],
        [valid, [valid]],
        None,
        "",
        "null",
    ]
    rejected += [
        json.dumps(valid),
        json.dumps([valid])[:-1],
        json.dumps([valid]) + "]",
        '{"error":"busy"}',
    ]
    rows = [
        make_response(fetch_id, "AAA", 0, payload)
        for fetch_id, payload in enumerate(accepted + rejected)
    ]
    rows += [
        make_response(100 + index, "AAA", 0, [valid], http_status=status)
        for index, status in enumerate((None, 199, 300))
    ]
    parsed_df = charts.parse_responses(make_dataframe(spark, "raw_charts", rows))
    expected_errors = (
        [None] * len(accepted) + ["payload"] * len(rejected) + ["http"] * 3
    )
    assert [
        error for _, error in collect_sorted_tuples(parsed_df, "fetch_id", "error")
    ] == expected_errors
    versions_df = charts.explode_candle_versions(parsed_df)
    assert collect_sorted_tuples(
        versions_df, "fetch_id", "timestamp", "high", "low"
    ) == [(1, at(), 10, 10), (2, at(), 1000, -0.002)]


def test_zero_dates_are_dropped_without_shifting_element_index(spark):
    payload = [
        make_chart_element(0, 1, date=date) for date in ("0000", "0", 0, 999, 1000)
    ]
    parsed_df = charts.parse_responses(
        make_dataframe(spark, "raw_charts", [make_response(1, "AAA", 0, payload)])
    )
    assert collect_sorted_tuples(
        charts.explode_candle_versions(parsed_df), "element_idx"
    ) == [(4,)]


def test_frames_are_classified_regardless_of_json_formatting(spark):
    snapshot = make_snapshot({"11.00000000": "1.0"}, {})
    payloads_by_shape = {
        "heartbeat": [
            "[1010]",
            " [ 1010 , null ] ",
            "[1010.0]",
            [1010, 1, [DELTA]],
            [1010, 1, [["o"]]],
        ],
        "data": [
            [7, 0, []],
            [2**32 - 1, 2**32 - 1, [DELTA, DELTA[:4], snapshot, [*snapshot, "5"]]],
            json.dumps([7, 1, [DELTA, snapshot]], indent=1),
            [7, 1, [["i", {"orderBook": [{}, {}], "note": 1, "currencyPair": "Ω"}]]],
            [7, 1, [[""], ["open", None, {"deep": [[[]]]}], ["n", '"],["o"']]],
            r'[7,1,[["o",0,"1.00000000","1"]]]',
        ],
        "malformed": [
            *(
                None,
                "",
                "[]",
                "[1010",
                "[1010] x",
                '["1010"]',
                '{"error":"busy"}',
                "[7,1]",
                "[07,1,[]]",
                "[7,1,[]]]",
            ),
            *([channel, 1, []] for channel in ("7", -7, 7.5, 2**32, 10**30)),
            *([7, 1, "[]"], [7, 1, [], []], '[7,1,[["t"],]]', [7, 2**32, [DELTA]]),
            *(
                [7, 1, [DELTA, invalid]]
                for invalid in (
                    None,
                    [],
                    [1],
                    "t",
                    '["t"]',
                    ["o"],
                    ["i"],
                    ["i", {}],
                    [*DELTA, "1"],
                )
            ),
            *(
                [7, 1, [["o", *fields]]]
                for fields in (
                    ["1", "1.0", "1"],
                    [1, 1.0, "1"],
                    [1, "n/a", "1"],
                    [1, "1", "1", 5],
                )
            ),
            *(
                [7, 1, [invalid]]
                for invalid in (
                    make_snapshot({"1.0": 1}, {}),
                    make_snapshot({"x": "1"}, {}),
                    [*snapshot, 5],
                    [*snapshot, {}],
                )
            ),
        ],
    }
    parsed_df = parse_payloads(
        spark,
        *(payload for payloads in payloads_by_shape.values() for payload in payloads),
    )
    expected_shapes = [
        shape for shape, payloads in payloads_by_shape.items() for _ in payloads
    ]
    assert collect_sorted_tuples(parsed_df, "frame_id", "shape") == list(
        enumerate(expected_shapes)
    )
    assert {
        reason
        for (reason,) in collect_sorted_tuples(
            frames.get_malformed_frames(parsed_df), "reason"
        )
    } == {
        "no_payload",
        "not_json",
        "not_a_frame",
        "bad_content",
    }


def test_fuzzed_frames_match_reference_json_parser(spark):
    rng = Random(0)
    delta = ["o", 1, "1.5", "2", "17"]
    snapshot = make_snapshot({"2.5": "1", "3.5": "0"}, {"1.5": "4"}, "17")
    seed_frames = [
        [1010],
        [1010, 1],
        [7, 1, []],
        [7, 12, [delta]],
        [7, 12, [snapshot]],
        [7, 12, [delta, ["t", "x", 3], snapshot]],
    ]
    payloads = []
    for _ in range(20_000):
        text = json.dumps(rng.choice(seed_frames), separators=(",", ":"))
        for _ in range(rng.choice((1, 1, 2, 3))):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *' \n[]{}",:.-01io\\é'])
                + text[position + rng.randrange(3) :]
            )
        payloads.append(text)

    parsed_rows = collect_sorted_tuples(
        parse_payloads(spark, *payloads),
        "frame_id",
        "shape",
        "channel",
        "seq",
        "messages",
    )
    for frame_id, shape, channel, seq, messages in parsed_rows:
        frame = (
            None
            if messages is None
            else [channel, seq, list(map(json.loads, messages))]
        )
        assert (shape, frame) == by_hand.parse_frame(payloads[frame_id]), payloads[
            frame_id
        ]


def test_messages_round_trip(spark):
    messages = [
        DELTA,
        ["t", "a b", 3],
        make_snapshot({}, {"1.00000000": "0"}, "7"),
        ["nöte", 'é\n"],["', {"a": [1.5, None]}],
    ]
    for input_messages in (messages[:3], messages):
        decoded_df = frames.explode_messages(
            parse_payloads(spark, [7, 1, input_messages])
        )
        assert [
            (kind, json.loads(text))
            for _, kind, text in collect_sorted_tuples(
                decoded_df, "msg_idx", "kind", "msg"
            )
        ] == [(message[0], message) for message in input_messages]


def test_first_data_frame_sets_channel_for_all_later_frames(spark):
    parsed_df = parse_payloads(
        spark,
        "[1010]",
        "[9,",
        [7, 5, []],
        [8, 6, [DELTA]],
        [7, 4, [DELTA]],
        [7, 5, [DELTA]],
    )
    verdicts = [
        verdict
        for _, verdict in collect_sorted_tuples(
            frames.classify_frames(parsed_df), "frame_id", "verdict"
        )
    ]
    assert verdicts == ["heartbeat", "malformed", "kept", "foreign", "kept", "resent"]


def test_extracts_book_events_from_snapshots_deltas_and_other_messages(spark):
    two_sided_snapshot = make_snapshot(
        {"10.00000000": "1", "11.00000000": "0"}, {"10.00000000": "3"}, "1709640005000"
    )
    events_df = frames.book_events(
        parse_payloads(
            spark,
            [
                7,
                1,
                [
                    two_sided_snapshot,
                    make_snapshot({}, {}),
                    ["o", 2, "9.00000001", "0"],
                    ["t"],
                ],
            ],
        )
    )
    assert collect_sorted_tuples(
        events_df, "msg_idx", "price", "side", "size", "ts"
    ) == [
        (0, 10, "bid", 3, at(5)),
        (0, 11, "ask", 0, at(5)),
        (1, None, None, None, at()),
        (2, Decimal("9.00000001"), "ask", 0, at()),
        (3, None, None, None, at()),
    ]


def test_decodes_all_levels_of_large_snapshot(spark):
    large_frame = [
        7,
        1,
        [make_snapshot({f"{price}.00000000": "1.5" for price in range(1, 30_001)}, {})],
    ]
    events_df = frames.book_events(
        parse_payloads(spark, large_frame, json.dumps(large_frame))
    )
    assert collect_dicts(events_df.selectExpr("count(price) AS levels")) == [
        {"levels": 60_000}
    ]
