import math
from collections import Counter
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows, prose
from trendlake.llm import binomial, jobs, quality
from trendlake.llm.corpus import read_table
from trendlake.plain_sql import load_plain_sql

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        len(b"".join(words).decode()),
        sum(byte in b"#*$%&|<>" for byte in data),
    )
    return (
        doc_id,
        *counts,
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 10 or 5 * n_repeated > len(words),
    )


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    def log_pmf(k: int) -> float:
        return (
            math.log(math.comb(trials, k))
            + k * math.log(probability)
            + (trials - k) * math.log1p(-probability)
        )

    return sum(math.exp(log_pmf(k)) for k in range(successes + 1))


def test_binomial_cdf_and_upper_bound_match_reference(spark):
    cases = spark.createDataFrame(
        [(0, 1), (0, 90), (3, 200), (9, 10), (930, 20_000)], "k bigint, n bigint"
    )
    k, n = F.col("k"), F.col("n")
    rows = cases.select(
        k, n, binomial.cdf(k, n, F.lit(0.05)), binomial.upper_bound(k, n, 0.01)
    ).collect()
    for successes, trials, cdf, bound in rows:
        assert cdf == pytest.approx(binomial_cdf(successes, trials, 0.05), rel=1e-8)
        assert binomial_cdf(successes, trials, bound) == pytest.approx(0.01, rel=1e-4)


def test_job_matches_reference_sql_and_filters_with_few_false_rejections(
    spark, sample_dir
):
    results = jobs.quality_verdicts(spark, sample_dir)
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(load_plain_sql("quality_counts")).fetchall()
    assert sort_rows(results.select(COUNT_COLUMNS).collect()) == sort_rows(expected)
    labelled = results.filter("level > 0 AND NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_cutoffs_bound_false_rejection_rate_per_stratum(spark):
    """Check the risk bound on data where minimizing classification error alone would violate it.

    Good documents have a uniform 0 to 0.5 symbols per word. Bad documents, the majority class, have 0.3 or more.
    """
    rng, rows, labels = Random(0), [], []
    for doc_id in range(18_000):
        is_good = rng.random() < 0.4
        n_symbols = rng.randrange(50) if is_good else rng.randrange(30, 70)
        rows.append(
            (
                doc_id,
                f"{prose(0, 100)}{'#' * n_symbols}",
                f"lang{doc_id % 12}" if doc_id > 100 else "rare",
                "a",
            )
        )
        labels.append((doc_id, int(is_good)))
    metrics = quality.compute_quality_metrics(make_documents(spark, rows))
    calibrations = {
        row.stratum: row
        for row in quality.calibrate_cutoffs(
            metrics, spark.createDataFrame(labels, LABELS_SCHEMA)
        ).collect()
    }
    assert calibrations.pop('["rare"]').level == 0
    for row in calibrations.values():
        true_risk = (
            sum(n_symbols / 100 > row.cutoffs.symbols for n_symbols in range(50)) / 50
        )
        assert (
            row.n_bad_kept < 0.6 * row.n_bad
            and true_risk <= 0.05
            and row.risk_bound <= 0.05
        )
        assert binomial_cdf(row.n_good_rejected, row.n_good, 0.05) <= 0.05 / 13


def test_handles_edge_cases_and_empty_input(shuffling_spark):
    spark = shuffling_spark
    texts = (
        "a " * 12,
        "x y\nx y\n \n \nx y\r\n<b> 5%",
        f"a b c d e f {prose(1)} a b c d e",
    )
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 20)]
    docs = make_documents(spark, rows)
    labels = spark.createDataFrame(
        [(6, 1), (6, 0), (7, None), (None, 1), (99, 0)], LABELS_SCHEMA
    )
    for input_labels in (labels, labels.limit(0)):
        actual = (
            quality.evaluate_quality(docs, input_labels)
            .select(*COUNT_COLUMNS, "kept")
            .collect()
        )
        assert sort_rows(actual) == sort_rows(
            (*(counts := reference_counts(*row[:2])), not counts[-1]) for row in rows
        )
    assert quality.evaluate_quality(docs.limit(0), labels).isEmpty()


def test_binomial_cdf_matches_exact_arithmetic_for_large_samples(spark):
    def exact_cdf(successes: int, trials: int, inverse_p: int) -> float:
        term = total = (inverse_p - 1) ** trials
        for k in range(successes):
            term = term * (trials - k) // ((k + 1) * (inverse_p - 1))
            total += term
        return total / inverse_p**trials

    params = [
        (700, 20_000, 20),
        (950, 20_000, 20),
        (1040, 20_000, 20),
        (20_000, 20_000, 20),
        (390, 800, 2),
    ]
    cases = [(*case, exact_cdf(*case)) for case in params]
    # By symmetry, P(X < n / 2) = 0.5 when p = 0.5 and n is odd.
    cases.append((5 * 10**9, 10**10 + 1, 2, 0.5))
    df = spark.createDataFrame(
        cases, "successes bigint, trials bigint, one_in int, wanted double"
    )
    cdf = binomial.cdf(df.successes, df.trials, 1 / df.one_in)
    for expected, actual in df.select("wanted", cdf).collect():
        assert actual == pytest.approx(expected, rel=1e-8, abs=0)
