"""Fault injection for testing job crash recovery."""

from collections.abc import Callable
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from trendlake.sources.table import Table


class Crash(Exception):
    """A simulated job failure."""


class CrashInjector:
    """Crashes a job right after its first commit to each table and restarts it until it succeeds."""

    def __init__(self):
        self._written: dict[str, set[str]] = {}

    @contextmanager
    def installed(self):
        original_publish = Table._publish

        def publish_and_crash(table: Table, commit) -> None:
            original_publish(table, commit)
            for out_dir, written_paths in list(self._written.items()):
                if (
                    table.path.startswith(f"{out_dir}/")
                    and table.path not in written_paths
                ):
                    written_paths.add(table.path)
                    raise Crash

        with patch.object(Table, "_publish", publish_and_crash):
            yield self

    def survive(self, job: Callable, spark, data_dir: str, out_dir: str, **options):
        self._written[out_dir] = set()
        while True:
            try:
                result = job(spark, data_dir, out_dir, **options)
            except (Crash, StreamingQueryException) as error:
                if "Crash" not in f"{error!r} {error}":
                    raise
            else:
                assert self._written.pop(out_dir), "the job wrote nothing"
                return result
