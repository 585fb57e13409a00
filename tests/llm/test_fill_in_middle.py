import re
from hashlib import sha256
from random import Random

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows, prose
from trendlake.llm import fill_in_middle, jobs
from trendlake.llm.fill_in_middle import FimConfig

pytestmark = pytest.mark.concurrent


def reference_example(
    doc_id: int | None, text: str | None, config: FimConfig = FimConfig()
) -> tuple:
    text, (prefix_marker, middle_marker, suffix_marker) = text or "", config.markers
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(
        (f"{config.seed}" if doc_id is None else f"{config.seed}:{doc_id}").encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(marker in text for marker in config.markers)
        or draws[2] % 100 >= config.cut_percent
    ):
        return doc_id, len(tokens), "plain", None, None, text, text
    low, high = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    prefix, middle, suffix = (
        "".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:])
    )
    context = [prefix_marker + prefix, suffix_marker + suffix]
    form, context = (
        ("spm", context[::-1])
        if draws[3] % 100 < config.spm_percent
        else ("psm", context)
    )
    return (
        doc_id,
        len(tokens),
        form,
        len(prefix),
        len(middle),
        "".join(context) + middle_marker + middle,
        text,
    )


def assert_round_trip(
    spark, rows: list[tuple], config: FimConfig = FimConfig()
) -> None:
    examples = fill_in_middle.transform(make_documents(spark, rows), config)
    expected = (reference_example(*row[:2], config) for row in rows)
    assert sort_rows(fill_in_middle.restore(examples, config).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "recipe", [FimConfig(), FimConfig(7, 100, 50, ("<|é|>", "<M>", "<suffix>"))]
)
def test_round_trips_short_texts_with_marker_fragments(spark, recipe):
    # Fragments form complete markers across adjacent texts, and most prefix/middle/suffix segments are empty.
    rng = Random(0)
    fragments = [
        "<",
        "P",
        ">",
        "<S",
        "M>",
        "<M>",
        "ab",
        "Z",
        " ",
        "é",
        "😀",
        "\n",
        "<|é|",
    ]
    rows = [
        (i - 50, "".join(rng.choices(fragments, k=rng.randint(0, 6))))
        for i in range(3000)
    ]
    assert_round_trip(spark, rows, recipe)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:2], []], ids=["odd", "textless", "empty"]
)
def test_round_trips_edge_cases_and_empty_input(spark, rows):
    assert_round_trip(spark, rows)


def test_round_trips_texts_spanning_multiple_windows(spark):
    assert_round_trip(
        spark,
        [(doc_id, prose(doc_id, 20_000) * 25) for doc_id in range(3)],
        FimConfig(1, 100, 50),
    )


def test_restore_returns_null_for_malformed_examples(spark):
    # These outputs are intentionally malformed.
    malformed = [
        "<P>a<S>c",
        "x<P>a<S>c<M>b",
        "<S>c<P>a<M>b",
        "<P>a<S>c<M>b<M>",
        "",
        None,
    ]
    rows = [
        *(("psm", output, None) for output in malformed),
        ("other", "a", None),
        (None, "a", None),
    ]
    rows += [("psm", "<P>a<S>c<M>b", "abc"), ("spm", "<S><P><M>", "")]
    rows += [("plain", "<M><P>", "<M><P>"), ("plain", None, "")]
    examples = spark.createDataFrame(
        [(*row[:2], 1) for row in rows], "form string, output string, restored int"
    )
    assert sort_rows(
        fill_in_middle.restore(examples.coalesce(1)).collect()
    ) == sort_rows(rows)


def test_config_rejects_overlapping_markers():
    with pytest.raises(ValueError, match="markers"):
        FimConfig(markers=("<P>", "<P><", "<S>"))


def test_job_matches_reference_hashes_for_every_document(spark, sample_dir):
    docs = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    examples = [reference_example(*row) for row in docs]
    expected = [
        (*row[:5], *(sha256(text.encode()).hexdigest() for text in row[5:]))
        for row in examples
    ]
    assert {row[2] for row in expected} == set(fill_in_middle.FORMS)
    assert sort_rows(jobs.infilling_examples(spark, sample_dir).collect()) == sort_rows(
        expected
    )
