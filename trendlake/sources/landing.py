"""Input tables. Each is stored as ``<name>.parquet`` in a data directory, as a single file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.session import resolve_hadoop_path
from trendlake.sources.schemas import INPUTS


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{data_dir}/{name}.parquet")
    return file_system.exists(hadoop_path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUTS[name]).parquet(f"{data_dir}/{name}.parquet")


def is_small_scan(df: DataFrame) -> bool:
    """Return whether the cluster can read all partitions of ``df`` in one wave of tasks."""
    return df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism


def repartition_if_small(payloads: DataFrame) -> DataFrame:
    """Repartition a small input across all cores by its first column, since parsing costs far more than reading.

    Spark creates about one split per core for a small input, but most splits may contain no row group.
    """
    num_partitions = payloads.sparkSession.sparkContext.defaultParallelism
    return (
        payloads.repartition(num_partitions, payloads.columns[0])
        if is_small_scan(payloads)
        else payloads
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read the table's files as a stream, oldest first, with at most ``max_files`` per micro-batch."""
    # By default, Spark ignores files whose modification time is more than a week older than the latest file's.
    reader = spark.readStream.schema(INPUTS[name]).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The streaming file source accepts a single file only through a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
