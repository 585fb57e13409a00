import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows, prose
from trendlake.llm import jobs, token_counts, token_records
from trendlake.llm.corpus import read_table
from trendlake.llm.encoding import Encoder, broadcast_tokenizer
from trendlake.session import materialize

FRAGMENTS = [
    *" \n\t'.!|<a1é漢😀  　\x85\x1c",
    "  ",
    "'s",
    "'re",
    "the",
    "<|endoftext|>",
    "endoftext|>",
]
EDIT_SCHEMA = "start bigint, length bigint, replacement string"


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(broadcast_tokenizer(spark))


def apply_reference_edits(text: str | None, edits: list[tuple]) -> str:
    text = text or ""
    for start, length, replacement in edits:
        start = max(start or 0, 0)
        text = text[:start] + (replacement or "") + text[start + max(length or 0, 0) :]
    return text


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(encode, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["Some Words,  here", "", " ", "é 1.5"]
    ids, offsets = Encoder(broadcast_tokenizer(spark, path)).encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_incremental_token_counts_match_full_recount(spark, encode):
    rng = Random(0)

    def generate_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 2, 5, 400])))

    def generate_edits() -> list[tuple]:
        return [
            (rng.randint(-5, 900), rng.choice([None, 0, 1, 9, 700]), generate_text())
            for _ in range(8)
        ]

    texts = {doc_id: generate_text() for doc_id in range(300)}
    trees = token_counts.build_trees(make_documents(spark, list(texts.items())))
    for _ in range(2):
        edits = {doc_id: generate_edits() for doc_id in texts}
        edits_df = spark.createDataFrame(
            edits.items(), f"doc_id bigint, edits array<struct<{EDIT_SCHEMA}>>"
        )
        trees = materialize(token_counts.apply_edits(trees.join(edits_df, "doc_id")))
        old_texts, texts = texts, {
            doc_id: apply_reference_edits(text, edits[doc_id])
            for doc_id, text in texts.items()
        }
        expected = [
            (doc_id, text, len(encode(old_texts[doc_id])), len(encode(text)))
            for doc_id, text in texts.items()
        ]
        assert (
            sorted(
                map(
                    tuple,
                    trees.select(
                        "doc_id", "text", "n_tokens_before", "n_tokens"
                    ).collect(),
                )
            )
            == expected
        )


def test_edits_retokenize_only_nearby_text_in_edge_case_rows(spark, encode):
    edits = F.expr(
        "array(named_struct('start', 40, 'length', 3, 'replacement', 'new'), NULL)"
    )
    edited = token_counts.apply_edits(
        token_counts.build_trees(make_documents(spark, EDGE_CASE_ROWS)).withColumn(
            "edits", edits
        )
    )
    actual = edited.select(
        "doc_id", "n_tokens", F.col("n_chars_encoded") < 200
    ).collect()
    expected = [
        (row[0], len(encode(apply_reference_edits(row[1], [(40, 3, "new")]))), True)
        for row in EDGE_CASE_ROWS
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert token_counts.apply_edits(
        token_counts.build_trees(make_documents(spark, [])).withColumn("edits", edits)
    ).isEmpty()


def test_edit_log_is_applied_in_version_order(spark, encode):
    rng = Random(1)
    edits = [
        (rng.randrange(600), rng.randrange(4), rng.choice(FRAGMENTS))
        for _ in range(3000)
    ]
    edit_log = [(1, version, *edit) for version, edit in enumerate(edits)] + [
        (9, 0, 0, 0, "x"),
        (None, 0, 0, 0, "x"),
    ]
    edit_log = spark.createDataFrame(
        rng.sample(edit_log, len(edit_log)),
        f"doc_id bigint, version int, {EDIT_SCHEMA}",
    )
    rows = [(1, prose(1)), (1, ""), (2, prose(2)), (None, "no id")]
    edited = token_counts.apply_edit_log(
        token_counts.build_trees(make_documents(spark, rows)), edit_log
    )
    expected = [(1, apply_reference_edits(prose(1), edits)), *rows[1:]]
    actual = edited.select("doc_id", "text", "n_tokens").collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, text, len(encode(text))) for doc_id, text in expected
    )


def test_records_round_trip_in_id_order_and_shuffled(spark, encode, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((doc_id, prose(doc_id)) for doc_id in range(100, 200))]
    output_dir = str(tmp_path / "a b")
    assert (
        token_records.write_records(
            make_documents(spark, rows), output_dir, file_bytes=4000
        ).count()
        > 5
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    sequences = [(row[0], [*encode(row[1]), 0]) for row in sorted_rows]
    offsets = [0, *accumulate(len(ids) for _, ids in sequences)]
    actual = (
        token_records.read_records(spark, output_dir)
        .orderBy("start")
        .select("doc_id", "ids", "start")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (*sequence, start) for sequence, start in zip(sequences, offsets)
    ]

    shuffled_dfs = (
        token_records.read_shuffled(spark, output_dir, seed) for seed in (1, 1, 2)
    )
    baseline, same_seed_rows, other_seed_rows = (
        df.drop("draw").collect() for df in shuffled_dfs
    )
    assert sort_rows(baseline) == sort_rows(sequences)
    assert baseline == same_seed_rows != other_seed_rows


def test_boundary_ids_are_distinguished_from_null(spark, tmp_path):
    ids = [None, -(2**63), 0, 2**63 - 1]
    token_records.write_records(
        make_documents(spark, [(doc_id, "text") for doc_id in ids]), str(tmp_path)
    )
    for read in (token_records.read_records, token_records.read_index):
        assert [
            row.doc_id for row in read(spark, str(tmp_path)).orderBy("start").collect()
        ] == ids


def test_job_reports_record_offsets_lengths_and_checksums(spark, encode, sample_dir):
    start, expected = 0, []
    for row in read_table(spark, sample_dir, "documents").orderBy("doc_id").collect():
        ids = [*encode(row.text), 0]
        expected.append(
            (
                row.doc_id,
                start,
                len(ids),
                zlib.crc32(
                    b"".join(token_id.to_bytes(4, "little") for token_id in ids)
                ),
            )
        )
        start += len(ids)
    assert sorted(map(tuple, jobs.token_files(spark, sample_dir).collect())) == expected


def test_handles_four_byte_token_ids_and_empty_input(spark, encode, tmp_path):
    token_records.write_records(
        make_documents(spark, [(1, "wide")]), str(tmp_path), end_id=70_000
    )
    assert token_records.read_records(spark, str(tmp_path)).first().ids == [
        *encode("wide"),
        70_000,
    ]
    assert jobs.export_tokens(make_documents(spark, [])).collect() == []


def test_existing_records_are_not_overwritten(spark, encode, tmp_path):
    token_records.write_records(make_documents(spark, [(1, "first")]), str(tmp_path))
    with pytest.raises(FileExistsError):
        token_records.write_records(
            make_documents(spark, [(1, "second")]), str(tmp_path)
        )
    assert token_records.read_records(spark, str(tmp_path)).first().ids == [
        *encode("first"),
        0,
    ]


@pytest.mark.parametrize("place", [2, 30, None], ids=["length", "payload", "cut off"])
def test_detects_corrupt_records(spark, tmp_path, place):
    token_records.write_records(make_documents(spark, [(1, prose(1))]), str(tmp_path))
    (file,) = tmp_path.glob("*.rec")
    # Corrupt the file by truncating it or flipping a bit at the given byte offset.
    data = file.read_bytes()
    file.write_bytes(
        data[:-1]
        if place is None
        else data[:place] + bytes([data[place] ^ 1]) + data[place + 1 :]
    )
    with pytest.raises(PythonException, match="CorruptRecordError"):
        token_records.read_records(spark, str(tmp_path)).collect()
