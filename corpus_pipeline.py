"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mix and write.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///tokens

Each stage consumes the full output of the previous one, and all but the last preserve the input schema. The first stage
drops rows with null or empty text or a null id, and the second drops duplicate rows. Texts are never truncated, null
languages and sources are treated as regular values, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from trendlake.llm import decontamination, jobs, mixing, quality, simhash, topics
from trendlake.llm.corpus import read_repartitioned, read_table
from trendlake.session import build_session, materialize

TOKEN_FOLDER_SETTING = "spark.trendlake.tokenFolder"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the base checks or the thresholds calibrated on ``labels``."""
    return quality.drop_rejected(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an exact or approximate match of a ``benchmark`` item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents to match the target token shares by source, language and topic."""
    return mixing.resample(docs, mixing.sample_profiles(topics.profile_documents(docs)))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token records to ``spark.trendlake.tokenFolder`` (scratch space if unset) and return their listing."""
    return jobs.export_tokens(docs, spark.conf.get(TOKEN_FOLDER_SETTING, None))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet to avoid recomputation after executor loss."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for the token records")
    args = parser.parse_args()
    spark = build_session(settings={TOKEN_FOLDER_SETTING: args.out_dir})
    run(spark, args.data_dir).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
