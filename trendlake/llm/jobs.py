"""Corpus processing jobs. Each applies one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import (
    collocations,
    decontamination,
    extraction,
    fill_in_middle,
    id_sets,
    lm_scoring,
    mixing,
    pii,
    quality,
    simhash,
    token_records,
    topics,
    toxicity,
    warc,
)
from trendlake.llm.corpus import read_repartitioned, read_table
from trendlake.llm.page_examples import generate_labelled_pages
from trendlake.llm.pii_candidates import BASE_KINDS
from trendlake.llm.pii_examples import generate_labelled_texts
from trendlake.session import create_scratch_dir


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using a model trained on synthetic labelled pages."""
    return extraction.extract(
        read_repartitioned(spark, data_dir, "pages"),
        extraction.train(generate_labelled_pages(spark)),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of its words edited."""
    docs = read_repartitioned(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(docs, benchmark)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate quality with thresholds that reject at most 5% of good documents per language, at 95% confidence."""
    quality_df = quality.evaluate_quality(
        read_repartitioned(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels"),
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return quality_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        broken_rules,
        "level",
        "risk_bound",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document, using a model trained on synthetic labelled texts."""
    pii_df = pii.detect(
        read_repartitioned(spark, data_dir, "documents"),
        pii.train(generate_labelled_texts(spark)),
        with_redacted=False,
    )
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(pii.format_spans(base_spans), 256).alias("base_sha256")
    n_spans = F.size("spans").cast("bigint").alias("n_spans")
    return pii_df.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        pii.format_spans(F.col("spans")).alias("spans"),
        n_spans,
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labelled high-quality and non-toxic as the target."""
    docs = read_repartitioned(spark, data_dir, "documents")
    target_labels = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    return lm_scoring.cross_entropy_difference(
        docs, id_sets.semi_join(docs, target_labels)
    )


def page_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back and return the records.

    Without ``out_dir``, the archives go to a scratch directory that is deleted when the application exits.
    """
    archive_dir = out_dir or create_scratch_dir(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).drop("url", "file", "offset")


def token_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as binary token records, then read back each record's location, length and checksum."""
    return export_tokens(read_table(spark, data_dir, "documents"), out_dir)


def export_tokens(docs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Export ``docs`` as in ``token_files``. Without ``out_dir``, the files are deleted when the application exits."""
    records_dir = out_dir or create_scratch_dir(docs.sparkSession)
    token_records.write_records(docs, records_dir)
    return token_records.read_records(docs.sparkSession, records_dir, with_ids=False)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 60% of the tokens, downsampling large sources, languages and topics in favour of small ones."""
    sampled_df = mixing.sample_profiles(
        topics.profile_documents(read_repartitioned(spark, data_dir, "documents"))
    )
    return (
        sampled_df.withColumn("sampled", F.col("copies") > 0)
        .withColumnRenamed("rate", "probability")
        .drop("copies")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component of near-duplicates."""
    groups_df = simhash.find_near_duplicates(
        read_repartitioned(spark, data_dir, "documents"),
        shingle_words=3,
        max_distance=3,
    )
    return groups_df.withColumn("fingerprint", simhash.to_hex(F.col("fingerprint")))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations of two to four words per language, by association strength."""
    return collocations.mine(read_repartitioned(spark, data_dir, "documents"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fill-in-the-middle example per document and return digests of the example and the restored text."""
    examples = fill_in_middle.restore(
        fill_in_middle.transform(read_repartitioned(spark, data_dir, "documents"))
    )
    digests = {f"{name}_sha256": F.sha2(name, 256) for name in ("output", "restored")}
    return examples.withColumns(digests).drop("output", "restored")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using a model trained without the labels of the 20% held-out split."""
    docs = read_repartitioned(spark, data_dir, "documents")
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~toxicity.is_held_out())
    )
    return toxicity.score(docs, model).select(
        "doc_id", toxicity.is_held_out().alias("held_out"), "score", "predicted"
    )
