import re
from collections import Counter, defaultdict
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows
from trendlake.llm import collocations, jobs, phrase_counts
from trendlake.llm.collocations import MiningCriteria
from trendlake.plain_sql import load_plain_sql

pytestmark = pytest.mark.concurrent


def count_all_phrases(rows: list[tuple], max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            spans = (
                (end - size, end)
                for size in range(1, max_words + 1)
                for end in range(size, len(words) + 1)
            )
            counts["und" if lang is None else lang].update(
                words[start:end] for start, end in spans
            )
    return counts


def mine_brute_force(rows: list[tuple], criteria: MiningCriteria) -> list[tuple]:
    ranked = []
    for lang, counts in count_all_phrases(rows, criteria.max_words).items():
        candidates = {
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= criteria.min_count
        }
        absorbed = {
            subphrase
            for words in candidates
            for subphrase in (
                words[start:end]
                for end in range(len(words) + 1)
                for start in range(end)
            )
            if subphrase != words
            and 100 * counts[words] >= criteria.absorbing_percent * counts[subphrase]
        }
        entries = []
        for words in candidates - absorbed:
            splits = [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            scores = [2_000_000 * counts[words] // sum(split) for split in splits]
            entries.append(
                (
                    -min(scores),
                    -counts[words],
                    " ".join(words).encode(),
                    splits[scores.index(min(scores))],
                )
            )
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        for rank, (neg_score, neg_count, phrase, split) in enumerate(
            sorted(entries)[: criteria.top], 1
        ):
            ranked.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    *split,
                    total_words,
                    -neg_score,
                )
            )
    return sort_rows(ranked)


def make_phrase_corpus(seed: int) -> list[tuple]:
    """Generate a corpus of Zipf-distributed words mixed with fixed phrases drawn from the same vocabulary."""
    rng = Random(seed)
    words = [f"w{index}" for index in range(120)]
    terms = (
        words
        + [" ".join(rng.choices(words[20:], k=rng.randint(2, 6))) for _ in range(25)]
        + list(".,\n")
    )
    weights = [1 / (1 + rank) for rank in range(len(words))] + [
        rng.random() / 8 for _ in terms[len(words) :]
    ]
    texts = (" ".join(rng.choices(terms, weights, k=150)) for _ in range(120))
    return [
        (doc_id, text, rng.choice(["en", "de", None, "und"]))
        for doc_id, text in enumerate(texts)
    ]


def run_mining(spark, rows: list[tuple], criteria: MiningCriteria) -> list[tuple]:
    return sort_rows(collocations.mine(make_documents(spark, rows), criteria).collect())


def test_top_collocations_match_reference_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(load_plain_sql("top_collocations")).to_arrow_table()
    assert len(expected)
    assert_same_rows(jobs.top_collocations(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("shuffles", "criteria"),
    [(False, MiningCriteria(3, 3)), (True, MiningCriteria(40, 4, max_words=5))],
)
def test_pruning_preserves_top_phrases(spark, shuffling_spark, shuffles, criteria):
    rows = make_phrase_corpus(criteria.top)
    assert run_mining(
        shuffling_spark if shuffles else spark, rows, criteria
    ) == mine_brute_force(rows, criteria)


def test_search_prunes_most_phrases_with_valid_bounds(spark):
    rows = make_phrase_corpus(0)
    criteria = MiningCriteria(top=3, min_count=3)
    corpus = phrase_counts.prepare_corpus(make_documents(spark, rows))
    visited = collocations.search(
        corpus, phrase_counts.count_words(corpus), criteria
    ).collect()
    assert sum(row.expanded for row in visited) < len(visited) / 4
    bounds = {(row.lang, row.phrase): row.bound for row in visited}
    counts = count_all_phrases(rows, 4)
    for row in visited:
        assert row.a == counts[row.lang][tuple(row.phrase.split(" "))]
        assert (
            row.score
            <= row.bound
            <= bounds.get(
                (row.lang, row.phrase.rpartition(" ")[0]), collocations.SCORE_SCALE
            )
        )


@pytest.mark.parametrize("top", [3, 7])
def test_tie_absorption_and_overlap_boundary_cases(spark, top):
    # Exactly 80% of "a b" occurrences are in "a b c", so it is absorbed; "d e" in "f d e" is below 80%, so it is kept.
    texts = (
        ["A b\tc"] * 4
        + ["a b, c"]
        + ["f d e"] * 3
        + ["d e"]
        + ["x x x x x"]
        + ["￮ y. 😀 z. É q! rare é"] * 3
    )
    rows = [(1, text, "en") for text in texts[:-1]] + [(2, "￮ y. 😀 z. É q", "en")]
    actual = collocations.mine(
        make_documents(spark, rows), MiningCriteria(top, min_count=3)
    ).orderBy("rank")
    assert [
        (row.phrase, row.a, row.l, row.r, row.score) for row in actual.collect()
    ] == [
        ("d e", 4, 4, 4, 1_000_000),
        ("É q", 3, 3, 3, 1_000_000),
        ("￮ y", 3, 3, 3, 1_000_000),
        ("😀 z", 3, 3, 3, 1_000_000),
        ("f d e", 3, 3, 4, 857_142),
        ("a b c", 4, 5, 5, 800_000),
        ("x x", 4, 5, 5, 800_000),
    ][
        :top
    ]


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "_MAX_CELLS", 2)
    rows = make_phrase_corpus(1)
    criteria = MiningCriteria(top=10, min_count=5)
    assert run_mining(spark, rows, criteria) == mine_brute_force(rows, criteria)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "wordless", "empty"]
)
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    assert run_mining(spark, rows, MiningCriteria(50, 2)) == mine_brute_force(
        rows, MiningCriteria(50, 2)
    )


def test_dice_score_is_exact_beyond_64_bits(spark):
    count, left, right = 2**62, 2**63 - 1, 2**62 + 2
    assert (
        spark.range(1)
        .select(collocations.dice_score(*map(F.lit, (count, left, right))))
        .first()[0]
        == 666_666
    )
    assert (
        spark.range(1)
        .select(collocations.dice_score(*map(F.lit, (count, count, count + 1))))
        .first()[0]
        == 999_999
    )
