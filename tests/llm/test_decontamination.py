import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows, prose
from trendlake.llm import cgk, decontamination, jobs
from trendlake.llm.corpus import read_table

pytestmark = pytest.mark.concurrent
BENCHMARK_SCHEMA = "item_id bigint, text string"


def edit_distance(pattern: list, text: list, anywhere: bool = False) -> int:
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([["zzz"], [], ["zzz", words[index]]])
    return " ".join(words)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=3, max_size=9),
    st.lists(st.integers(0, 2), max_size=20),
)
def test_approximate_matches_agree_with_reference_edit_distance(pattern, text):
    matches = list(cgk.find_approximate_matches(pattern, text, len(pattern) // 3))
    max_edits = len(pattern) // 3
    min_distance = edit_distance(pattern, text, anywhere=True)
    assert [edits for edits, _, _ in matches[:1]] == [min_distance] * (
        min_distance <= max_edits
    )
    assert all(
        edit_distance(pattern, text[start:end]) == edits <= max_edits
        for edits, start, end in matches
    )


def test_meets_recall_target_at_edit_limit_without_false_positives(spark):
    rng = Random(0)
    items = {
        item_id: prose(1000 + item_id, rng.randint(10, 70)) for item_id in range(60)
    }
    rows, expected = [], {}
    for doc_id in range(900):
        item = items[doc_id % 60].split()
        edited_text = apply_random_edits(
            " ".join(item), len(item) // 5 if doc_id < 720 else len(item) // 2, rng
        )
        rows.append(
            (
                doc_id,
                f"{prose(doc_id, doc_id % 7)} {edited_text} {prose(-doc_id, doc_id % 5)}",
            )
        )
        if (edits := edit_distance(item, rows[-1][1].split(), anywhere=True)) <= len(
            item
        ) // 5:
            expected[doc_id, doc_id % 60] = edits
    benchmark = spark.createDataFrame(items.items(), BENCHMARK_SCHEMA)
    matches = decontamination.find_matches(
        make_documents(spark, rows), benchmark, block_items=25
    ).collect()
    assert all(expected[row.doc_id, row.item_id] == row.edits for row in matches)
    assert len(matches) >= 0.99 * len(expected)


def test_spans_locate_all_matches_ignoring_case_and_punctuation(spark):
    long_item = prose(1, 300)
    items = [
        (1, "what is the capital of France"),
        (2, "法国的首都是哪里"),
        (3, long_item),
    ]
    text = f"İ 😀 WHAT is the\ncapital, of france? 请问法国的首都是哪里呢 {long_item}. What is a capital of France"
    matches = decontamination.find_matches(
        make_documents(spark, [(7, text)]),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
    )
    spans = [
        (row.item_id, row.edits, text[row.start : row.end])
        for row in matches.orderBy("start").collect()
    ]
    assert spans[:2] == [
        (1, 0, "WHAT is the\ncapital, of france"),
        (2, 0, "法国的首都是哪里"),
    ]
    assert spans[2:] == [(3, 0, long_item), (1, 1, "What is a capital of France")]


def test_long_items_and_fragments_match_brute_force(spark):
    rng, items, texts = (
        Random(1),
        {size: prose(size, size).split() for size in (128, 129, 640)},
        [],
    )
    for size, words in items.items():
        fragments = (
            words[:64],
            words[: size // 5],
            words[size // 5 :],
            words[size // 5 + 1 :],
            words[64:] + words[:64],
        )
        texts += [
            *map(" ".join, fragments),
            apply_random_edits(" ".join(words), size // 6, rng),
        ]
    rows = [
        (doc_id, f"zzz {text} {'zzz ' * doc_id}") for doc_id, text in enumerate(texts)
    ]
    pairs = (
        (doc_id, size, edit_distance(items[size], text.split(), anywhere=True))
        for doc_id, text in rows
        for size in items
    )
    benchmark = spark.createDataFrame(
        [(size, " ".join(words)) for size, words in items.items()], BENCHMARK_SCHEMA
    )
    matches = decontamination.find_matches(
        make_documents(spark, rows), benchmark
    ).select("doc_id", "item_id", "edits")
    assert sort_rows(matches.collect()) == sort_rows(
        pair for pair in pairs if pair[2] <= pair[1] // 5
    )


def test_flags_contaminated_document_with_null_id(spark):
    docs = make_documents(spark, [(None, prose(1)), (2, prose(2))])
    items = spark.createDataFrame([(1, prose(1))], BENCHMARK_SCHEMA)
    assert dict(
        row[:2] for row in decontamination.flag_contamination(docs, items).collect()
    ) == {None: True, 2: False}


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def read_normalized_texts(table: str) -> list[tuple]:
        rows = read_table(spark, sample_dir, table).collect()
        return [
            (row[0], " {} ".format(" ".join(re.findall(r"\w+", row.text.lower()))))
            for row in rows
        ]

    items = read_normalized_texts("benchmark")
    expected = {
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents")
        for item_id, item_text in items
        if item_text in text
    }
    flagged = jobs.benchmark_contamination(spark, sample_dir).collect()
    actual = {(row.doc_id, item_id) for row in flagged for item_id in row.item_ids}
    assert expected and actual == expected


def test_handles_edge_case_rows_and_empty_input(shuffling_spark):
    spark = shuffling_spark
    tail = " ".join(EDGE_CASE_ROWS[-1][1].split()[-30:])
    items = spark.createDataFrame(
        [(1, prose(6)), (2, prose(6)), (3, tail), (4, None), (5, "?!")],
        BENCHMARK_SCHEMA,
    )
    docs = make_documents(spark, EDGE_CASE_ROWS)
    items_by_doc = {6: [1, 2], 7: [1, 2], 2**62: [3]}
    expected = [
        (
            row[0],
            row[0] in items_by_doc,
            items_by_doc.get(row[0], []),
            0 if row[0] in items_by_doc else None,
        )
        for row in EDGE_CASE_ROWS
    ]
    assert sort_rows(
        decontamination.flag_contamination(docs, items).collect()
    ) == sort_rows(expected)
    assert decontamination.find_matches(docs.limit(0), items).isEmpty()
    assert decontamination.find_matches(docs, items.limit(0)).isEmpty()


def test_rejects_invalid_edit_rate(spark):
    with pytest.raises(ValueError, match="edit_rate"):
        decontamination.find_matches(
            make_documents(spark, []),
            spark.createDataFrame([], BENCHMARK_SCHEMA),
            edit_rate=0.5,
        )
