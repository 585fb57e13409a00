"""Retention jobs that limit table growth by archiving ended trades and listing expired paths."""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.clock import utc_day
from trendlake.operators.admission import ENTRY_KEY
from trendlake.operators.ledger import NOT_INSERTED
from trendlake.plans import steps
from trendlake.session import list_dir_names
from trendlake.settings import (
    DEFAULT_ARCHIVE_CUTOFF,
    DEFAULT_AS_OF,
    PRODUCTION,
    Strategy,
)
from trendlake.sources.commit_log import CommitLog
from trendlake.sources.ledger_store import Ledger, ended_at
from trendlake.sources.schemas import TRADE_VALUE_COLUMNS
from trendlake.sources.warehouse import Warehouse


def archive_trades(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: datetime = DEFAULT_ARCHIVE_CUTOFF,
) -> DataFrame:
    """Move trades closed before ``cutoff`` from the live ledger to the archive, and return both tiers.

    Each row includes its ``tier`` and, if archived, the UTC ``day`` it closed. Records of deleted and rejected trades
    are also moved to the archive and retained. Reports read both tiers; stop raises, admission and tracking read only
    the live tier. All earlier commits to the live ledger expire, but their runs still cannot be reapplied.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    _archive(warehouse, warehouse.ledger(), cutoff)
    return _read_ledger_tiers(warehouse.ledger())


def ledger_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    cutoff: datetime = DEFAULT_ARCHIVE_CUTOFF,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Raise stops for ``as_of``, merge the change log, then archive as in ``archive_trades``.

    Files both written and superseded by this run are deleted. The stop raise and merge are then rerun, which picks up
    any changes that landed in the meantime and is otherwise a no-op.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)

    def apply_pending_updates() -> Ledger:
        ledger = warehouse.ledger()
        if not ledger.has_run(steps.make_cycle_id(as_of, strategy)):
            steps.raise_stops(
                ledger,
                steps.read_latest_prices(warehouse, ledger, as_of, strategy),
                as_of,
                strategy,
            )
        steps.merge_changes(warehouse, ledger, warehouse.input("trade_changes"))
        return ledger

    _archive(warehouse, apply_pending_updates(), cutoff)
    return _read_ledger_tiers(apply_pending_updates())


def expired_paths(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every expired ``path`` of each output ``table``, for deletion by a retention policy.

    Deleting these paths does not affect job performance. New jobs never open them, but a job that is already running
    may still be reading one.
    """
    folder = Warehouse(spark, data_dir, out_dir).folder
    rows = [
        {"table": table_dir.removeprefix(f"{folder}/"), "path": path}
        for table_dir in _find_tables(spark, folder)
        for path in CommitLog(spark, table_dir).expired()
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            rows, pa.schema({"table": pa.string(), "path": pa.string()})
        )
    )


def _archive(warehouse: Warehouse, ledger: Ledger, cutoff: datetime) -> None:
    is_archivable = (ended_at() < cutoff) & ~F.col("removed").eqNullSafe(NOT_INSERTED)
    # If an admission round stopped before logging its read, only the live trade prevents the entry from being
    # admitted twice, so backfill the read log before archiving.
    shortlisted_trades = ledger.read().filter(is_archivable & F.isnotnull("listed_at"))
    if not shortlisted_trades.isEmpty():
        reads = shortlisted_trades.selectExpr(
            "quote", "listed_at AS timestamp", "coalesce(since, open_at) AS read_at"
        )
        warehouse.shortlist_reads(with_landed=False).append_new(reads, ENTRY_KEY)
    ledger.archive(is_archivable)
    ledger.expire()
    ledger.delete_own_expired()


def _read_ledger_tiers(ledger: Ledger) -> DataFrame:
    tier = F.when(F.isnull("ended_at"), "live").otherwise("archive")
    trades = ledger.all_records().filter(F.isnull("removed"))
    return trades.select(
        "id", tier.alias("tier"), utc_day("ended_at").alias("day"), *TRADE_VALUE_COLUMNS
    )


def _find_tables(spark: SparkSession, folder: str, depth: int = 3) -> Iterator[str]:
    names = list_dir_names(spark, folder)
    if "_claims" in names:
        yield folder
    elif depth:
        for name in set(names).difference(("checkpoints", "models")):
            yield from _find_tables(spark, f"{folder}/{name}", depth - 1)
