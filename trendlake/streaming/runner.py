"""Run streaming queries with exactly-once writes to warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trendlake.session import scratch_scope
from trendlake.sources.commit_log import ConcurrentWriteError
from trendlake.sources.landing import stream_input
from trendlake.sources.table import make_run_id
from trendlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batch size options for a streaming query."""

    every: str | None = (
        None  # Trigger interval, e.g. "10 seconds"; if unset, process the available data and stop
    )
    max_files: int | None = (
        None  # Maximum number of files per input in each micro-batch
    )


DRAIN_OPTIONS = StreamOptions()
MAX_CONFLICT_ATTEMPTS = (
    5  # Other jobs also write to the ledger, so a batch is retried on a write conflict
)


def read_input_stream(
    warehouse: Warehouse, input_name: str, options: StreamOptions
) -> DataFrame:
    return stream_input(
        warehouse.spark, warehouse.data_dir, input_name, options.max_files
    )


def run_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    options: StreamOptions,
) -> None:
    """Call ``process_batch`` with each micro-batch of ``stream_df`` and a run ID that is stable across retries.

    Table writes are idempotent per run ID. A handler that writes several tables can therefore be interrupted safely
    at any point, provided it writes each derived table before the tables it was computed from.
    """

    def process_with_retries(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, but the query ID changes too, so run IDs stay unique.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        for attempts_left in reversed(range(MAX_CONFLICT_ATTEMPTS)):
            try:
                with scratch_scope():
                    process_batch(
                        batch_df, make_run_id(stream_name, query_id, batch_id)
                    )
                return
            except ConcurrentWriteError:
                if not attempts_left:
                    raise

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.option(
            "checkpointLocation", f"{warehouse.folder}/checkpoints/{stream_name}"
        )
        .foreachBatch(process_with_retries)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
