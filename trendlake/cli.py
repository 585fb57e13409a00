"""Command-line interface: ``python -m trendlake JOB DATA_DIR [--out-dir DIR] [options]``."""

import argparse
import dataclasses
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from trendlake.plans import (
    books,
    housekeeping,
    ingest,
    ledger,
    models,
    queue,
    research,
    screening,
    trading,
)
from trendlake.session import build_session
from trendlake.sources.schemas import INPUTS
from trendlake.sources.warehouse import RECORDINGS
from trendlake.streaming import candles as live_candles
from trendlake.streaming import monitoring
from trendlake.streaming import trading as live_trading

_BATCH_MODULES = (
    ingest,
    screening,
    queue,
    books,
    trading,
    ledger,
    housekeeping,
    research,
    models,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (*_BATCH_MODULES, live_candles, live_trading, monitoring)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _make_override_parser(default: object) -> Callable[[str], object]:
    def settings(text: str) -> object:
        return dataclasses.replace(default, **json.loads(text))

    return settings


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type, default = parameter.annotation, parameter.default
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if dataclasses.is_dataclass(param_type):
        fields = ", ".join(field.name for field in dataclasses.fields(param_type))
        kwargs = {
            "type": _make_override_parser(default),
            "metavar": "JSON",
            "help": f"an object that sets any of: {fields}",
        }
    elif parameter.name == "as_of":
        kwargs, default = {
            "type": instant,
            "help": "default: now; give it if the run may be retried",
        }, datetime.now(UTC)
    elif parameter.name == "recording":
        kwargs = {
            "choices": [
                name
                for name, schema in (INPUTS | RECORDINGS).items()
                if schema == INPUTS[default]
            ]
        }
    elif default is parameter.empty:
        kwargs = {"type": param_type, "required": True}
    elif typing.get_origin(param_type) is Sequence:
        kwargs = {
            "type": typing.get_args(param_type)[0],
            "nargs": "+",
            "help": f"default: {default}",
        }
    else:
        kwargs = {
            "type": {datetime: instant, date: date.fromisoformat}.get(
                param_type, param_type
            ),
            "help": f"default: {default}",
        }
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", default=default, **kwargs
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each of the job's keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="trendlake", description="Run one job and show or save its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--sort",
            nargs="+",
            metavar="COLUMN",
            help="order the result by these columns",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show; default: 20"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "out_dir":
                subparser.add_argument(
                    "--out-dir",
                    help="the folder of maintained tables; without it nothing is kept",
                )
            elif parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, save_path, sort_cols, num_rows = JOBS[options.pop("job")], *map(
        options.pop, ("save", "sort", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trendlake").setLevel(logging.INFO)
    result_df = job(spark or build_session(), **options)
    if sort_cols:
        result_df = result_df.sort(sort_cols)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=False)
