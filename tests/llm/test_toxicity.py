"""Tests for the toxicity classifier. The insults and group names in the test data are made-up words."""

import re
import zlib
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows, prose
from trendlake.llm import jobs, toxicity
from trendlake.llm.factorization import Bags, TrainingConfig, FactorizationMachine

pytestmark = pytest.mark.concurrent
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_interaction_corpus(start_id: int, size: int) -> list[tuple[int, str, int]]:
    """Generate rows labelled by the insult/group interaction, so no single word predicts the label."""
    rng, rows = Random(start_id), []
    for doc_id in range(start_id, start_id + size):
        insult, group = rng.randrange(2), rng.randrange(2)
        words = [
            *prose(doc_id, 25).split(),
            ["grubzy", "snarvik"][insult],
            ["Blorfs", "Quuxen"][group],
        ]
        rows.append(
            (doc_id, " ".join(rng.sample(words, len(words))), int(insult == group))
        )
    return rows


def train_model(spark, rows: list[tuple], **options) -> FactorizationMachine:
    labels = spark.createDataFrame(
        [(doc_id, label) for doc_id, _, label in rows], LABELS_SCHEMA
    )
    return toxicity.train(
        make_documents(spark, [row[:2] for row in rows]), labels, **options
    )


def accuracy(spark, model: FactorizationMachine, rows: list[tuple]) -> float:
    predictions = dict(
        toxicity.score(make_documents(spark, [row[:2] for row in rows]), model)
        .drop("score")
        .collect()
    )
    return np.mean([predictions[doc_id] == label for doc_id, _, label in rows])


@pytest.fixture(scope="module")
def model(spark) -> FactorizationMachine:
    return train_model(spark, make_interaction_corpus(0, 600))


def test_learns_interactions_that_linear_model_misses(spark, model):
    held_out = make_interaction_corpus(1000, 400)
    assert accuracy(spark, model, held_out) > 0.98
    assert (
        accuracy(
            spark,
            train_model(
                spark, make_interaction_corpus(0, 600), fitting=TrainingConfig(rank=0)
            ),
            held_out,
        )
        < 0.6
    )


def test_sum_of_squares_formula_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(
        np.arange(9, dtype=np.uint32),
        -0.5,
        rng.normal(size=9),
        rng.normal(0, 0.4, (9, 3)),
    )
    terms = np.array([0, 2, 3, 7, 8])
    values = rng.uniform(1, 2, 5)
    pairs = combinations(zip(terms, values), 2)
    log_odds = -0.5 + fm.weights[terms] @ values
    log_odds += sum(fm.factors[i] @ fm.factors[j] * x * y for (i, x), (j, y) in pairs)
    probabilities = fm.probabilities(Bags(2, np.ones(5, int), terms, values))
    assert probabilities == pytest.approx(1 / (1 + np.exp([0.5, -log_odds])))


def test_term_counts_include_words_and_stems():
    texts = ["", "Ab abc, ABCDEFGHI… “été” étés abc_1", "😀 ?", prose(1, 300)]
    row_indices, _, counts = toxicity.count_terms(pa.array(texts))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\W_]+", text.lower())
        stems = [
            word[:end]
            for word in words
            for end in range(max(3, len(word) - 4), len(word) + 1)
        ]
        assert sorted(counts[row_indices == i]) == sorted(
            [*Counter(words).values(), *Counter(stems).values()]
        )


def test_detects_unseen_insult_variant_at_end_of_long_text(spark):
    suffixes = "a en ung ix ots ul".split()
    rows = [
        (n, prose(n, 30) + f" grubz{suffixes[n % 6]}" * (n % 5 == 0), int(n % 5 == 0))
        for n in range(400)
    ]
    long_text = prose(0, 50_000)
    assert (
        accuracy(
            spark,
            train_model(spark, rows),
            [(1, long_text + " GRUBZERÉ!", 1), (2, long_text, 0)],
        )
        == 1
    )


def test_duplicate_toxic_texts_do_not_cause_false_positives_on_benign_words(spark):
    rows = [
        (n, prose(n, 30) + " grubzy" * (n % 5 == 0), int(n % 5 == 0))
        for n in range(300)
    ]
    rows += [(1000 + n, prose(0, 30) + " grubzy", 1) for n in range(300)]
    assert (
        accuracy(
            spark, train_model(spark, rows), [(1, prose(0, 30), 0), (2, "grubzy", 1)]
        )
        == 1
    )


def test_job_is_accurate_on_holdout_without_label_leakage(spark, sample_dir, tmp_path):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores = jobs.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    label_by_id = dict(labels.select("doc_id", "toxic").collect())
    confusion_matrix = Counter(
        (label_by_id[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in label_by_id
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 30 * confusion_matrix[0, 1]
    )

    flipped = labels.withColumn(
        "toxic",
        F.when(toxicity.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    flipped.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rerun_scores = {
        row.doc_id: row.score
        for row in jobs.toxicity_scores(spark, str(tmp_path)).collect()
    }
    assert rerun_scores == pytest.approx({row.doc_id: row.score for row in scores})


def test_training_sample_respects_row_and_term_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda bags, *_: bags)
    rows = [*make_interaction_corpus(0, 100), (100, prose(100, 5000), 1)]
    assert train_model(spark, rows, max_rows=30).size == 30
    assert 800 < len(train_model(spark, rows, max_terms=1000).terms) <= 1000


def test_scores_edge_cases_and_reloaded_model_reproduces_scores(spark, model, tmp_path):
    docs = make_documents(
        spark, EDGE_CASE_ROWS + [row[:2] for row in make_interaction_corpus(50, 20)]
    )
    scores = toxicity.score(docs, model).collect()
    assert sort_rows((row.doc_id,) for row in scores) == sort_rows(
        docs.select("doc_id").collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    blank_text_scores = [row.score for row in scores if row.doc_id in (1, 2, 3)]
    assert blank_text_scores == pytest.approx([1 / (1 + np.exp(-model.bias))] * 3)
    toxicity.save(spark, model, str(tmp_path / "model"))
    assert (
        toxicity.score(docs, toxicity.load(spark, str(tmp_path / "model"))).collect()
        == scores
    )


def test_training_handles_edge_cases_and_empty_input(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    labels = spark.createDataFrame(
        [(1, 1), (1, 0), (2, 0), (6, None), (7, 5), (None, 1), (2**62, 0), (99, 1)],
        LABELS_SCHEMA,
    )
    assert toxicity.score(docs, toxicity.train(docs, labels)).filter(
        "predicted = 0"
    ).count() == len(EDGE_CASE_ROWS)
    empty_model = toxicity.train(docs.limit(0), labels)
    assert [
        row.score for row in toxicity.score(docs, empty_model).collect()
    ] == pytest.approx([1 / 3] * len(EDGE_CASE_ROWS))
    assert toxicity.score(docs.limit(0), empty_model).isEmpty()


def test_threshold_metrics_match_reference_counts(spark):
    # Scores such as 0.29 and 0.57 equal a threshold, but floating-point error puts score * 100 just below an integer.
    labelled = [
        (doc_id, doc_id / 200, int(doc_id % 7 < doc_id / 40)) for doc_id in range(200)
    ]
    edge_case_scores = [(5, 0.0), (None, 0.5), (900, 0.5), (901, None)]
    edge_case_labels = [(199, 0), (None, 1), (900, 2), (901, 1)]
    scores = spark.createDataFrame(
        [row[:2] for row in labelled] + edge_case_scores, "doc_id bigint, score double"
    )
    labels = spark.createDataFrame(
        [row[::2] for row in labelled] + edge_case_labels, "doc_id bigint, toxic int"
    )
    n_toxic = sum(label for *_, label in labelled)
    expected = []
    for threshold in (step / 100 for step in range(101)):
        flagged = [label for _, score, label in labelled if score >= threshold]
        tp, fp = flagged.count(1), flagged.count(0)
        precision = tp / len(flagged) if flagged else None
        expected.append(
            (threshold, tp, fp, precision, tp / n_toxic, fp / (len(labelled) - n_toxic))
        )
    assert (
        sorted(map(tuple, toxicity.compute_threshold_metrics(scores, labels).collect()))
        == expected
    )
    empty_metrics = toxicity.compute_threshold_metrics(
        scores.limit(0), labels, steps=1
    ).collect()
    assert sorted(map(tuple, empty_metrics)) == [
        (threshold, 0, 0, None, None, None) for threshold in (0, 1)
    ]
