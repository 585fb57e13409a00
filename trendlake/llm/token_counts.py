"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has a segment tree. Its leaves are short runs of pre-tokens (see ``encoding``), and every node stores
the code point and token counts of its subtree. An edit re-encodes only the affected leaves and updates their
ancestors. The trees are serialized in a regular column, so they can be persisted and edited again later.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm import tasks
from trendlake.llm.corpus import doc_id, texts
from trendlake.llm.encoding import ENCODING_CHUNK_BYTES, Encoder, broadcast_tokenizer

TREE_SCHEMA = "doc_id bigint, text string, tree binary, n_tokens bigint"
EDITED_TREE_SCHEMA = f"{TREE_SCHEMA}, n_tokens_before bigint, n_chars_encoded bigint"
PIECES_PER_LEAF = 8
_EDIT_TYPE = "struct<start: bigint, length: bigint, replacement: string>"


def build_trees(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode each text once in full, and return its ``doc_id``, ``text``, ``tree`` and ``n_tokens``.

    A null text becomes an empty string with no tokens. Texts are never truncated. Duplicate rows and rows with a
    null id are preserved, and empty input returns no rows. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def build_partition_trees(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = Encoder(tokenizer)
        for chunk in chunks:
            pieces, piece_offsets = encoder.split(chunk["text"])
            sizes = np.column_stack(
                [pc.utf8_length(pieces), encoder.encode_pieces(pieces).value_lengths()]
            )
            trees = [
                SegmentTree.over(
                    np.add.reduceat(
                        sizes[start:end], np.arange(0, end - start, PIECES_PER_LEAF)
                    )
                )
                for start, end in pairwise(piece_offsets)
            ]
            yield chunk["doc_id"], chunk["text"], [tree.to_bytes() for tree in trees], [
                tree.tokens for tree in trees
            ]

    return tasks.map_chunks(
        texts(docs), build_partition_trees, TREE_SCHEMA, ENCODING_CHUNK_BYTES
    )


def apply_edits(trees: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Apply each row's ``edits``, an array of ``(start, length, replacement)``, to the result of ``build_trees``.

    Edits apply sequentially: each replaces ``length`` code points from ``start`` in the result of the previous edits.
    Returns the updated columns of ``build_trees``, plus ``n_tokens_before`` and ``n_chars_encoded`` (the number of code
    points re-encoded). ``n_tokens`` exactly matches a full encoding of the edited text.

    Ranges are clamped to the text. A null start or length is zero, a null replacement is empty, and a null edit or
    array is a no-op. Rows are independent, so duplicate and null ids are allowed. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(trees.sparkSession, tokenizer_path)

    def apply_partition_edits(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = Encoder(tokenizer)
        for document_id, text, tree, edits in rows:
            yield document_id, *_apply_document_edits(encoder, text, tree, edits or ())

    edits = F.col("edits").cast(f"array<{_EDIT_TYPE}>")
    return tasks.map_rows(
        trees.select(doc_id(), "text", "tree", edits),
        apply_partition_edits,
        EDITED_TREE_SCHEMA,
    )


def apply_edit_log(
    trees: DataFrame, edit_log: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Like ``apply_edits``, but for a log of ``doc_id``, ``version``, ``start``, ``length`` and ``replacement``.

    Edits apply in version order, nulls first, with ties broken by their other fields. They are streamed in sorted order
    after their document, so they need not fit in memory. Edits with unknown or null ids are ignored. If several trees
    share an id, the one whose text sorts last is edited and the others pass through unchanged.
    """
    tokenizer = broadcast_tokenizer(trees.sparkSession, tokenizer_path)

    def apply_partition_edits(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = Encoder(tokenizer)
        for document_id, doc_rows in groupby(rows, itemgetter(0)):
            pending_doc = None
            for is_edit, group in groupby(doc_rows, lambda row: row[2] is None):
                if not is_edit:
                    for _, text, tree, _ in group:
                        if pending_doc:
                            yield document_id, *_apply_document_edits(
                                encoder, *pending_doc, ()
                            )
                        pending_doc = text, tree
                elif pending_doc:
                    yield document_id, *_apply_document_edits(
                        encoder, *pending_doc, map(itemgetter(3), group)
                    )
                    pending_doc = None
            if pending_doc:
                yield document_id, *_apply_document_edits(encoder, *pending_doc, ())

    edit = F.struct("start", "length", "replacement").cast(_EDIT_TYPE).alias("edit")
    edits = edit_log.select(doc_id(), "version", edit).filter("doc_id IS NOT NULL")
    trees_and_edits = trees.select(doc_id(), "text", "tree").unionByName(
        edits, allowMissingColumns=True
    )
    sort_keys = "doc_id", F.col("text").asc_nulls_last(), "version", "edit"
    sorted_rows = trees_and_edits.repartition("doc_id").sortWithinPartitions(*sort_keys)
    return tasks.map_rows(
        sorted_rows.drop("version"), apply_partition_edits, EDITED_TREE_SCHEMA
    )


class SegmentTree:
    """Segment tree of code point and token counts. Node 1 is the root; node ``n`` has children ``2n``, ``2n + 1``."""

    def __init__(self, sums: np.ndarray):
        self._sums = sums
        self._first_leaf = sums.shape[1] // 2
        self._chars = memoryview(sums[0])
        self._tokens = memoryview(sums[1])

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from rows of ``(code points, tokens)``, padded with empty leaves to a power of two."""
        width = 1 << max(0, len(leaves) - 1).bit_length()
        sums = np.zeros((2, 2 * width), np.int32)
        sums[:, width : width + len(leaves)] = leaves.T
        while width > 1:
            sums[:, width // 2 : width] = (
                sums[:, width : 2 * width : 2] + sums[:, width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(sums)

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        return cls(np.frombuffer(data, "<i4").astype(np.int32).reshape(2, -1))

    def to_bytes(self) -> bytes:
        return self._sums.astype("<i4", copy=False).tobytes()

    @property
    def tokens(self) -> int:
        return self._tokens[1]

    def find(self, position: int) -> tuple[int, int, int]:
        """Return the index of the leaf containing the code point at ``position``, and its start and end offsets."""
        node, start = 1, 0
        while node < self._first_leaf:
            node *= 2
            if position >= start + self._chars[node]:
                start += self._chars[node]
                node += 1
        return node - self._first_leaf, start, start + self._chars[node]

    def update(self, leaf: int, chars: int, tokens: int) -> None:
        node = self._first_leaf + leaf
        char_delta = chars - self._chars[node]
        token_delta = tokens - self._tokens[node]
        while node:
            self._chars[node] += char_delta
            self._tokens[node] += token_delta
            node //= 2

    def spliced(
        self, start: int, end: int, leaves: list[tuple[int, int]]
    ) -> "SegmentTree":
        """Return a new tree with ``leaves`` replacing the leaf range ``[start, end)``. Only the sums are recomputed."""
        old_leaves = self._sums[:, self._first_leaf :].T
        merged_leaves = np.concatenate([old_leaves[:start], leaves, old_leaves[end:]])
        return self.over(merged_leaves[merged_leaves[:, 0] > 0])


def _apply_document_edits(
    encoder: Encoder, text: str, tree_bytes: bytes, edits: Iterable[dict | None]
) -> tuple:
    tree = SegmentTree.from_bytes(tree_bytes)
    n_tokens_before, n_chars_encoded = tree.tokens, 0
    for edit in filter(None, edits):
        start = min(max(edit["start"] or 0, 0), len(text))
        end = min(start + max(edit["length"] or 0, 0), len(text))
        # A pre-token boundary depends on both adjacent characters, so include one unchanged character on each side.
        first_leaf, region_start, _ = tree.find(max(start - 1, 0))
        last_leaf, _, region_end = tree.find(max(min(end, len(text) - 1), 0))
        region = (
            text[region_start:start]
            + (edit["replacement"] or "")
            + text[end:region_end]
        )
        leaves = _compute_leaf_sizes(encoder, region, room=last_leaf - first_leaf + 1)
        if len(leaves) == last_leaf - first_leaf + 1:
            for leaf, sizes in enumerate(leaves, first_leaf):
                tree.update(leaf, *sizes)
        else:
            tree = tree.spliced(first_leaf, last_leaf + 1, leaves)
        text = text[:region_start] + region + text[region_end:]
        n_chars_encoded = n_chars_encoded + len(region)
    return text, tree.to_bytes(), tree.tokens, n_tokens_before, n_chars_encoded


def _compute_leaf_sizes(
    encoder: Encoder, region: str, room: int
) -> list[tuple[int, int]]:
    """Split ``region`` into ``room`` leaves (more if they would exceed twice the usual size) and return their sizes."""
    data = region.encode()
    boundaries = np.flatnonzero(encoder.cuts(data))[:-1]
    pieces_per_leaf = max(1, -(-len(boundaries) // room))
    starts = boundaries[
        :: (
            pieces_per_leaf
            if pieces_per_leaf <= 2 * PIECES_PER_LEAF
            else PIECES_PER_LEAF
        )
    ].tolist()
    leaf_texts = [
        data[start:end].decode() for start, end in pairwise([*starts, len(data)])
    ]
    return [
        *zip(map(len, leaf_texts), encoder.count(leaf_texts)),
        *[(0, 0)] * (room - len(leaf_texts)),
    ]
