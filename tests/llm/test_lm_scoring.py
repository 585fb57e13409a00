import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, prose
from trendlake.llm import jobs, lm_scoring
from trendlake.llm.corpus import read_table

pytestmark = pytest.mark.concurrent
EDGE, OUTCOMES = -1, 50_258


def build_reference_loss(train_sequences: list[list[int]], order: int):
    def iter_ngrams(ids: list[int]):
        padded = [EDGE] * (order - 1) + ids + [EDGE]
        for i in range(order - 1, len(padded)):
            yield [tuple(padded[i - length : i]) for length in range(order)], padded[i]

    next_token_counts = defaultdict(Counter)
    context_counts = Counter()
    for contexts, token in (
        ngram for ids in train_sequences for ngram in iter_ngrams(ids)
    ):
        context_counts.update(contexts)
        for context in contexts:
            next_token_counts[context][token] += 1

    def token_loss(contexts: list[tuple], token: int) -> float:
        probability = 1 / OUTCOMES
        for context in filter(context_counts.get, contexts):
            counts = next_token_counts[context]
            probability = (counts[token] + len(counts) * probability) / (
                context_counts[context] + len(counts)
            )
        return -math.log2(probability)

    return lambda ids: sum(token_loss(*ngram) for ngram in iter_ngrams(ids)) / (
        len(ids) + 1
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_reference_for_edge_cases_and_unseen_text(
    shuffling_spark, encode, order
):
    target = [(doc_id, prose(doc_id)) for doc_id in range(20)]
    background = [
        *EDGE_CASE_ROWS[:-1],
        *((doc_id, prose(doc_id).upper()) for doc_id in range(30)),
    ]
    eval_rows = [*EDGE_CASE_ROWS, (50, "Quite unseen zebras yodel")]

    def to_blocks(rows: list[tuple]) -> lm_scoring.TokenBlocks:
        return lm_scoring.encode_blocks(
            make_documents(shuffling_spark, rows), block_bytes=1500
        )

    actual = lm_scoring.score(
        to_blocks(eval_rows),
        lm_scoring.fit(to_blocks(target), to_blocks(background), order),
    ).collect()
    target_loss, background_loss = (
        build_reference_loss([encode(row[1]) for row in rows], order)
        for rows in (target, background)
    )
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in eval_rows)
    for row in actual:
        ids = encode(
            next(text for doc_id, text, *_ in eval_rows if doc_id == row.doc_id)
        )
        assert row[1:] == pytest.approx(
            (
                len(ids) + 1,
                target_loss(ids),
                background_loss(ids),
                target_loss(ids) - background_loss(ids),
            )
        )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_leave_one_out_reference(shuffling_spark, encode, order):
    rows = [
        *EDGE_CASE_ROWS[:-1],
        *((doc_id, prose(doc_id, 30)) for doc_id in range(20, 28)),
    ]
    target = [*rows[5:7], *rows[-4:], (20, "Another text under the same id")]
    actual = lm_scoring.cross_entropy_difference(
        *(make_documents(shuffling_spark, dataset) for dataset in (rows, target)), order
    )
    for row in actual.collect():
        ids, corpora = encode(dict(row[:2] for row in rows)[row.doc_id]), []
        for dataset in (target, rows):
            corpora.append([encode(text) for _, text, *_ in dataset])
            if ids in corpora[-1]:
                corpora[-1].remove(ids)
        assert row[2:4] == pytest.approx(
            [build_reference_loss(corpus, order)(ids) for corpus in corpora]
        )


def test_scores_are_independent_of_shard_size(spark):
    train_blocks, eval_blocks = (
        lm_scoring.encode_blocks(
            make_documents(spark, [(seed, prose(seed, 20)) for seed in seeds]),
            block_bytes=300,
        )
        for seeds in (range(3), range(2, 8))
    )
    models = lm_scoring.fit(train_blocks, train_blocks)
    assert sorted(lm_scoring.score(eval_blocks, models, 1).collect()) == sorted(
        lm_scoring.score(eval_blocks, models).collect()
    )


def test_held_out_good_documents_score_lower_than_bad_ones(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    target = docs.join(
        labels.filter(~is_held_out & (F.col("quality") == 1)), "doc_id", "left_semi"
    )
    rows = (
        lm_scoring.cross_entropy_difference(docs, target)
        .join(labels.filter(is_held_out), "doc_id")
        .collect()
    )
    good_scores, bad_scores = (
        [row.score for row in rows if row.quality == quality] for quality in (1, 0)
    )
    assert sum(good < bad for good in good_scores for bad in bad_scores) >= 0.75 * len(
        good_scores
    ) * len(bad_scores)
    assert (
        jobs.target_likeness(spark, sample_dir).filter("NOT isnan(score)").count()
        == docs.count()
    )


def test_scores_do_not_leak_target_membership(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    good_labels = labels.filter("quality = 1")
    aucs = []
    # AUC varies by several points between splits of this small sample, so average over multiple seeds.
    for seed in range(4):
        split = good_labels.select(
            "doc_id", (F.xxhash64("doc_id", F.lit(seed)) > 0).alias("is_target")
        )
        target = docs.join(split.filter("is_target"), "doc_id", "left_semi")
        rows = (
            lm_scoring.cross_entropy_difference(docs, target)
            .join(split, "doc_id")
            .collect()
        )
        target_scores, held_out_scores = (
            [row.score for row in rows if row.is_target == is_target]
            for is_target in (True, False)
        )
        aucs.append(
            sum(a < b for a in target_scores for b in held_out_scores)
            / (len(target_scores) * len(held_out_scores))
        )
    assert sum(aucs) / len(aucs) == pytest.approx(0.5, abs=0.06)


def test_handles_empty_input(spark):
    docs = make_documents(spark, [(1, "some text")])
    (empty_target_result,) = lm_scoring.cross_entropy_difference(
        docs, docs.limit(0)
    ).collect()
    assert empty_target_result.target_loss == pytest.approx(math.log2(OUTCOMES))
    assert lm_scoring.cross_entropy_difference(docs.limit(0), docs).isEmpty()
