"""Spark session setup and shared scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no statistics, which prevents row group skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Joins on market rely on adaptive execution to split skewed partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams run the same plans in every micro-batch. These two settings let generated code be compiled once and cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_scoped_scratch_dirs: ContextVar[list | None] = ContextVar(
    "scratch folders", default=None
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The library gives the same results without them."""
    builder = SparkSession.builder.appName("trendlake").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_dir_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist.

    The listing is fetched as a single string because each JVM call is slow.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = (
        getattr(spark._jvm, "scala.collection.mutable.ArraySeq")
        .make(paths)
        .mkString("\r\n")
    )
    return sorted(path.rpartition("/")[2] for path in listing.split("\r\n") if path)


def get_dir_size(spark: SparkSession, directory: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach: ``spark.checkpoint.dir``, or a temporary one on a single machine."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="trendlake-")).as_uri()
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    file_system.deleteOnExit(hadoop_path)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared scratch directory that is deleted when the application or enclosing ``scratch_scope`` exits."""
    scratch_dir = f"{get_shared_dir(spark).rstrip('/')}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    if (scoped_dirs := _scoped_scratch_dirs.get()) is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scoped_dirs.append((file_system, hadoop_path))
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in this block so that streaming jobs do not leak them."""
    scoped_dirs = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for file_system, hadoop_path in scoped_dirs:
            file_system.delete(hadoop_path, True)


@contextmanager
def alongside(
    spark: SparkSession, work: Callable[..., object], *arguments
) -> Iterator[Future]:
    """Run independent ``work`` in a background thread during this block, since one small write leaves most cores idle.

    Exiting the block waits for the work to finish and propagates its exception, if any.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(work), *arguments
        )
        yield future
        future.result()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, using ``spark`` if given.

    This truncates lineage like a checkpoint, but downstream steps keep column pruning and accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_for_join(summary: DataFrame) -> DataFrame:
    """Materialize ``summary`` before joining it back to a large table, so the planner knows its actual size.

    Below the broadcast threshold this avoids shuffling the large table; above it, Spark uses a regular shuffle join.
    """
    return materialize(summary)
