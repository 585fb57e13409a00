from datetime import date

import pytest

from tests.rows import at, write_input_tables, collect_sorted_tuples, make_uptrend
from trendlake.cli import JOBS, build_parser, main
from trendlake.streaming.runner import StreamOptions


def test_runs_job_with_cli_options(spark, tmp_path):
    data_dir = write_input_tables(tmp_path / "in", {"candles": make_uptrend("AAA")})
    save_path = str(tmp_path / "saved")
    options = [
        "--as-of",
        "2024-03-05T13:05+01:00",
        "--strategy",
        '{"stop_loss": 0.5}',
        "--save",
        save_path,
    ]
    main(
        ["shortlist_refresh", data_dir, "--out-dir", str(tmp_path / "out"), *options],
        spark,
    )
    assert collect_sorted_tuples(
        spark.read.parquet(save_path), "quote", "timestamp", "target"
    ) == [("AAA", at(300), 127.375 / 2)]


@pytest.mark.parametrize(
    ("arguments", "option", "value"),
    [
        ("book_state in --as-of 2024-03-05T12:00", "as_of", at()),
        ("candle_rollup in --day 2024-03-04", "day", date(2024, 3, 4)),
        ("trade_tracking in --trade-ids 3 4", "trade_ids", [3, 4]),
        (
            'stream_tick_bars in --pace {"max_files":2}',
            "pace",
            StreamOptions(max_files=2),
        ),
    ],
)
def test_options_are_parsed_as_job_parameter_types(arguments, option, value):
    assert getattr(build_parser().parse_args(arguments.split()), option) == value


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)
