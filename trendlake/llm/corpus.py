"""Corpus table schemas, readers and projections shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import id_sets
from trendlake.session import resolve_hadoop_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
_SINGLE_SPLIT_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for expensive processing. A single small file is repartitioned to use all cores instead of one."""
    df = read_table(spark, data_dir, table_name)
    file_system, path = resolve_hadoop_path(spark, f"{data_dir}/{table_name}.parquet")
    status = file_system.getFileStatus(path)
    if status.isFile() and status.getLen() < _SINGLE_SPLIT_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def sanitize_text(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def texts(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), sanitize_text().alias("text"))


def normalize_pages(pages: DataFrame) -> DataFrame:
    return pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        sanitize_text("html").alias("html"),
    )


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_ids``, keeping all columns.

    Filter results are joined to documents by id, so rows with a null id cannot be checked and are also dropped. The
    texts are shuffled only if the bitmap of excluded ids is too large to broadcast.
    """
    return id_sets.anti_join(docs.filter(F.isnotnull("doc_id")), excluded_ids)
