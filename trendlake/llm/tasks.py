"""Helpers for mapping Python functions over partitions in size-bounded chunks, and for writing files from tasks."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendlake.session import resolve_hadoop_path

CHUNK_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20
_ROW_BYTES = 64


def map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition in chunks of about ``chunk_bytes``. It must yield columns matching ``schema``.

    Spark's default Arrow batch size suits short rows, and would hold tens of megabytes of text off-heap and again
    in Python. A smaller limit is set on the session unless one is already configured.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_sizes = np.full(len(batch), _ROW_BYTES)
            for column in batch.columns:
                if column.type in (
                    pa.string(),
                    pa.large_string(),
                    pa.binary(),
                    pa.large_binary(),
                ):
                    row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
                elif pa.types.is_list(column.type):
                    row_sizes += (
                        8 * pc.list_value_length(column).fill_null(0).to_numpy()
                    )
            yield from (
                batch[row_slice]
                for row_slice in split_by_weight(row_sizes, chunk_bytes)
            )
            pa.default_memory_pool().release_unused()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(split_batches(batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Workers are reused across tasks. Trimming the system pool also releases memory freed by NumPy and the tokenizer.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as a tuple iterator. It may yield any number of tuples matching ``schema``."""

    def process_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        input_rows = (
            row
            for chunk in chunks
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        )
        buffer, size = [], 0
        for row in func(input_rows):
            buffer.append(row)
            size += _ROW_BYTES + sum(
                len(value)
                for value in row
                if isinstance(value, (str, bytes, list, np.ndarray))
            )
            if size >= CHUNK_BYTES:
                yield zip(*buffer)
                buffer, size = [], 0
        if buffer:
            yield zip(*buffer)

    return map_chunks(df, process_chunks, schema)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices whose total weight, excluding their last element, is below ``limit``."""
    if len(weights):
        boundaries = (
            np.flatnonzero(np.diff((np.cumsum(weights) - weights) // limit)) + 1
        )
        yield from (
            slice(start, end)
            for start, end in pairwise([0, *boundaries.tolist(), len(weights)])
        )


def resolve_task_uri(spark: SparkSession, directory: str) -> str:
    """Return the URI that tasks use to access ``directory``, which must be on a file system that Arrow supports."""
    file_system, path = resolve_hadoop_path(spark, directory)
    return (
        file_system.makeQualified(path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that a failed task leaves no partial file at ``uri``."""
    file_system, path = FileSystem.from_uri(uri)
    directory, _, name = path.rpartition("/")
    file_system.create_dir(directory)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_stream(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_seekable(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a materialized file listing so that each file is read by its own task."""
    return files.repartitionByRange(max(1, files.count()), "file")
