from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows
from trendlake.llm import jobs, mixing, topics
from trendlake.llm.mixing import MixConfig

PROFILES_SCHEMA = (
    "doc_id bigint, source string, lang string, topic string, n_tokens bigint"
)
TARGETS = {
    "source": {"0": 2, "1": 1, "2": 1},
    "lang": {"0": 1, "1": 1},
    "topic": {"0": 3, "1": 7},
}


@pytest.fixture(scope="module")
def profiles() -> list[tuple]:
    """Generate profiles skewed toward one source, with language and topic correlated with source."""
    rng = np.random.default_rng(0)
    source = rng.choice(3, 30_000, p=[0.7, 0.2, 0.1])
    lang = rng.random(30_000) < 0.2 + 0.3 * source
    topic = rng.random(30_000) < 0.3 + 0.4 * lang
    cells = zip(source.tolist(), lang.astype(int).tolist(), topic.astype(int).tolist())
    return [
        (doc_id, *map(str, cell), int(rng.integers(50, 150)))
        for doc_id, cell in enumerate(cells)
    ]


def test_rates_match_reference_raking_and_sample_meets_target_marginals(
    shuffling_spark, profiles
):
    tokens = np.zeros((3, 2, 2))
    for _, *cell, n_tokens in profiles:
        tokens[tuple(map(int, cell))] += n_tokens
    weights = [np.array(list(target.values())) for target in TARGETS.values()]
    target_marginals = [
        0.2 * tokens.sum() * axis_weights / axis_weights.sum()
        for axis_weights in weights
    ]
    raked = tokens.copy()
    for axis in [0, 1, 2] * 200:
        other_axes = tuple({0, 1, 2} - {axis})
        raked *= np.expand_dims(
            target_marginals[axis] / raked.sum(axis=other_axes), other_axes
        )

    config = MixConfig(TARGETS, token_share=0.2)
    sampled = mixing.sample_profiles(
        shuffling_spark.createDataFrame(profiles, PROFILES_SCHEMA), config
    )
    for *cell, rate in sampled.select(*TARGETS, "rate").distinct().collect():
        assert rate == pytest.approx((raked / tokens)[tuple(map(int, cell))], rel=1e-3)
    for row in mixing.marginals(sampled, config).collect():
        target = target_marginals[list(TARGETS).index(row.dimension)][int(row.value)]
        assert row.expected_tokens == pytest.approx(target, rel=1e-3)
        assert row.drawn_tokens == pytest.approx(target, rel=0.06)


def test_small_source_is_capped_at_max_copies_and_others_fill_budget(spark, profiles):
    df = spark.createDataFrame(profiles, PROFILES_SCHEMA)
    total_tokens = sum(row[-1] for row in profiles)
    config = MixConfig(
        {"source": {"0": 1, "2": 1}, "lang": 1.0}, token_share=0.6, max_copies=2
    )
    sampled = mixing.sample_profiles(df, config)
    assert set(
        map(tuple, sampled.filter("source > '0'").select("source", "copies").collect())
    ) == {("1", 0), ("2", 2)}
    assert sampled.selectExpr("sum(rate * n_tokens)").first()[0] == pytest.approx(
        0.6 * total_tokens, rel=1e-3
    )
    copies = +Counter(dict(sampled.select("doc_id", "copies").collect()))
    resampled = mixing.resample(df, mixing.sample_profiles(df.repartition(3), config))
    assert Counter(row.doc_id for row in resampled.collect()) == copies


def test_assigns_topic_with_most_keyword_matches(spark):
    rows = [
        (1, "The COURT read the law, twice: a goal."),
        (2, "goal, theory"),
        (3, "lawless"),
        (4, None),
    ]
    actual = (
        topics.profile_documents(make_documents(spark, rows))
        .select("doc_id", "topic", "n_tokens")
        .collect()
    )
    assert sort_rows(actual) == [
        (1, "law", 11),
        (2, "science", 3),
        (3, "general", 1),
        (4, "general", 0),
    ]


def test_job_meets_token_budget(spark, sample_dir):
    share = (
        jobs.source_mix(spark, sample_dir)
        .selectExpr("sum(probability * n_tokens) / sum(n_tokens)")
        .first()[0]
    )
    assert share == pytest.approx(0.6, rel=1e-3)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "no tokens", "empty"]
)
def test_handles_edge_cases_and_empty_input(spark, rows):
    sampled = mixing.sample_profiles(
        topics.profile_documents(make_documents(spark, rows)), MixConfig(max_sweeps=16)
    ).collect()
    assert Counter(row.doc_id for row in sampled) == Counter(row[0] for row in rows)
    assert all(0 <= row.rate <= 1 and row.copies in (0, 1) for row in sampled)


def test_conflicting_targets_log_warning(spark, caplog):
    cells = spark.createDataFrame(
        [("a", "en", 100), ("b", "de", 100)],
        "source string, lang string, n_tokens bigint",
    )
    mixing.rake(
        cells,
        mixing.MixConfig(
            {"source": {"a": 3, "b": 1}, "lang": {"en": 1, "de": 3}}, token_share=0.2
        ),
    )
    assert "targets were not met" in caplog.text
