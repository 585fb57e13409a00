"""Detect exact and near-duplicate copies of benchmark items in training documents.

Texts are compared as sequences of lowercased words, so matching ignores case, punctuation and spacing. Items of similar
length are grouped into a size class. A sliding window of that size starts at every word of a document and is hashed
through the CGK embedding (see ``cgk``). Hash collisions with an item are verified using the exact edit distance.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, partial, reduce
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm import cgk, tasks
from trendlake.llm.corpus import doc_id, texts, sanitize_text, exclude_documents
from trendlake.session import materialize

MATCHES_SCHEMA = "doc_id bigint, item_id bigint, edits int, start bigint, end bigint"
# Maximum item length, in words, of each size class. Each is about 20% larger than the previous one.
WINDOW_SIZES = (
    1,
    2,
    3,
    4,
    5,
    7,
    9,
    11,
    14,
    17,
    21,
    25,
    30,
    36,
    43,
    52,
    62,
    75,
    90,
    108,
    128,
)
# Kana and Han are written without spaces, so each of their characters is treated as a word.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_UNKNOWN_WORD_ID = 0


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.2,
    recall: float = 0.99,
    block_items: int = 5_000,
    seed: int = 0,
) -> DataFrame:
    """Return one row per benchmark match: ``doc_id``, ``item_id``, word ``edits``, ``start`` and ``end``.

    A match is a span within ``edit_rate`` word edits per word of the item. Offsets are in code points, end exclusive.
    There are no false positives. Hash tables are added until the target ``recall`` is reached on simulated copies with
    the maximum allowed edits; recall is higher for closer copies. An item of over 128 words is split into equal
    passages of at most that size, one of which any match must contain, and candidates are verified against the full
    item. The ``benchmark`` (``item_id``, ``text``) is broadcast in blocks of ``block_items`` passages, with one scan of
    ``docs`` per block.

    Texts and items that are null or have no words never match. Documents are never truncated. Duplicate items and
    duplicate documents are each reported, and null ids are passed through. If either table is empty, so is the result.
    Other columns are ignored.
    """
    if not (0 <= edit_rate < 0.5 and 0 < recall < 1):
        raise ValueError(
            "edit_rate must be at least 0 and under 0.5, and recall between 0 and 1"
        )
    spark = docs.sparkSession
    get_hashing = cache(
        partial(cgk.tuned, edit_rate=edit_rate, recall=recall, seed=seed)
    )
    match_dfs = [spark.createDataFrame([], MATCHES_SCHEMA).limit(0)]
    for block in _iter_benchmark_blocks(benchmark, block_items):
        broadcast_index = spark.sparkContext.broadcast(
            cloudpickle.dumps(BenchmarkIndex(block, edit_rate, get_hashing))
        )
        match_dfs.append(
            materialize(
                tasks.map_chunks(
                    texts(docs),
                    partial(_search, shared=broadcast_index),
                    MATCHES_SCHEMA,
                )
            )
        )
        broadcast_index.destroy()
    return reduce(DataFrame.union, match_dfs)


def flag_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return a ``contaminated`` flag, the matching ``item_ids`` and the minimum ``edits`` for each row of ``docs``.

    Rows with the same id share one result, as do all rows with a null id.
    """
    matches_by_doc = (
        find_matches(docs, benchmark, **options)
        .groupBy(F.col("doc_id").alias("leaking"))
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.min("edits").alias("edits"),
        )
    )
    item_ids = F.coalesce("item_ids", F.array()).alias("item_ids")
    flagged = docs.select(doc_id()).join(
        matches_by_doc, F.col("doc_id").eqNullSafe(F.col("leaking")), "left"
    )
    return flagged.select(
        "doc_id", F.col("edits").isNotNull().alias("contaminated"), item_ids, "edits"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents that contain a benchmark item or have a null id, keeping all columns."""
    return exclude_documents(docs, find_matches(docs, benchmark, **options))


def _lowercase(text: str) -> str:
    # The dotted capital I is the only letter whose lowercase form is longer, which would shift all offsets.
    return text.replace("İ", "i").lower()


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_items: int
) -> Iterator[list[tuple[int | None, list[str]]]]:
    """Yield blocks of ``(item_id, words)``, fetching about one block to the driver at a time."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    )
    block, num_passages = [], 0
    for item_id, text in items.repartition(
        1 + items.count() // block_items
    ).toLocalIterator():
        if words := _WORD.findall(_lowercase(text)):
            block.append((item_id, words))
            num_passages += len(_split_passages(words))
        if num_passages >= block_items:
            yield block
            block, num_passages = [], 0
    if block:
        yield block


def _split_passages(words: Sequence) -> list[Sequence]:
    num_passages = -(-len(words) // WINDOW_SIZES[-1])
    return [
        words[i * len(words) // num_passages : (i + 1) * len(words) // num_passages]
        for i in range(num_passages)
    ]


def _search(chunks: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[zip]:
    index = cloudpickle.loads(shared.value)
    for chunk in chunks:
        doc_ids = chunk["doc_id"].to_pylist()
        if rows := [
            (doc_ids[row], *match)
            for row, *match in index.search(chunk["text"].to_pylist())
        ]:
            yield zip(*rows)


class WindowIndex:
    """Hash index over the distinct passages of one size class."""

    def __init__(
        self,
        passages: list[tuple[int, ...]],
        window_size: int,
        edit_rate: float,
        hashing: cgk.Hashing,
    ):
        self.passages = passages
        self.window = window_size
        self.hashing = hashing
        self.reach = window_size + int(edit_rate * window_size)
        # Each edit changes at most two bigrams.
        self.intact_pairs = min(
            len(words) - 1 - 2 * int(edit_rate * len(words)) for words in passages
        )
        keys = hashing.sequence_keys(passages)
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.owners = (order // keys.shape[1]).astype(np.int32)

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the distinct (window start, passage index) pairs that share a hash key, ordered by start."""
        for batch_offset, keys in self.hashing.keys(
            symbols, starts, np.minimum(starts + self.window, text_ends)
        ):
            bucket_starts = np.searchsorted(self.keys, keys)
            windows, tables = np.nonzero(
                self.keys.take(bucket_starts, mode="clip") == keys
            )
            bucket_starts = bucket_starts[windows, tables]
            bucket_sizes = (
                np.searchsorted(self.keys, keys[windows, tables], "right")
                - bucket_starts
            )
            for chunk in tasks.split_by_weight(bucket_sizes, 1 << 20):
                passage_indices = self.owners[
                    _expand_ranges(bucket_starts[chunk], bucket_sizes[chunk])
                ]
                pairs = np.unique(
                    np.repeat(
                        starts[batch_offset + windows[chunk]], bucket_sizes[chunk]
                    )
                    << 32
                    | passage_indices
                )
                yield from zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist())


class BenchmarkIndex:
    """Search index over one block of benchmark items.

    Words are mapped to ids using the block's vocabulary. All out-of-vocabulary words share one id, which does not
    affect edit distances because none of them occurs in any passage.
    """

    def __init__(
        self, block: list[tuple[int | None, list[str]]], edit_rate: float, get_hashing
    ):
        self.edit_rate = edit_rate
        words = sorted(set(chain.from_iterable(words for _, words in block)))
        self.vocabulary = {
            word: word_id for word_id, word in enumerate(words, _UNKNOWN_WORD_ID + 1)
        }
        ids_by_words = defaultdict(set)
        self.holders = defaultdict(set)
        for item_id, words in block:
            ids_by_words[tuple(map(self.vocabulary.get, words))].add(item_id)
        self.items = list(ids_by_words.items())
        for item_index, (item, _) in enumerate(self.items):
            for passage in _split_passages(item):
                self.holders[passage].add(item_index)
        self.classes = []
        class_masks_by_bigram = defaultdict(int, {-1: 0})
        for previous_size, window_size in pairwise((0, *WINDOW_SIZES)):
            if passages := [
                passage
                for passage in self.holders
                if previous_size < len(passage) <= window_size
            ]:
                for left, right in chain.from_iterable(map(pairwise, passages)):
                    class_masks_by_bigram[left << 32 | right] |= 1 << len(self.classes)
                self.classes.append(
                    WindowIndex(
                        passages,
                        window_size,
                        edit_rate,
                        get_hashing(previous_size + 1, window_size),
                    )
                )
        self.pairs, self.pair_classes = map(
            np.array, zip(*sorted(class_masks_by_bigram.items()))
        )

    def search(self, texts: list[str]) -> Iterator[tuple]:
        """Yield ``(row, item_id, edits, start, end)`` for each match in ``texts``."""
        encoded_texts = [self._numbered(text) for text in texts]
        word_spans = {}
        for (row, item_index), regions in self._candidates(encoded_texts).items():
            item, item_ids = self.items[item_index]
            for region_start, region_end in _merge_ranges(regions):
                region_word_ids = encoded_texts[row][region_start:region_end].tolist()
                for edits, start, stop in cgk.find_approximate_matches(
                    item, region_word_ids, int(self.edit_rate * len(item))
                ):
                    if row not in word_spans:
                        word_spans[row] = [
                            word.span()
                            for word in _WORD.finditer(_lowercase(texts[row]))
                        ]
                    match_span = (
                        word_spans[row][region_start + start][0],
                        word_spans[row][region_start + stop - 1][1],
                    )
                    yield from (
                        (row, item_id, edits, *match_span) for item_id in item_ids
                    )

    def _numbered(self, text: str) -> np.ndarray:
        words = _WORD.findall(_lowercase(text))
        return np.fromiter(
            map(self.vocabulary.get, words, repeat(_UNKNOWN_WORD_ID)),
            np.int64,
            len(words),
        )

    def _candidates(
        self, encoded_texts: list[np.ndarray]
    ) -> dict[tuple[int, int], list[list[int]]]:
        """Return word ranges that cover any match around a hash collision, keyed by row and item index."""
        # Left-pad each text so that a window can align with a copy that is missing its first words.
        padding = np.full(
            int(self.edit_rate * self.classes[-1].window), _UNKNOWN_WORD_ID
        )
        word_ids = np.concatenate(
            [part for text in encoded_texts for part in (padding, text)]
        )
        offsets = np.cumsum([0, *(len(padding) + len(text) for text in encoded_texts)])
        rows = np.repeat(np.arange(len(encoded_texts)), np.diff(offsets))
        symbols = cgk.as_symbols(word_ids)
        regions = defaultdict(list)
        for size_class, starts in zip(self.classes, self._possible_starts(word_ids)):
            for start, passage_index in size_class.collisions(
                symbols, starts, offsets[rows[starts] + 1]
            ):
                row = int(rows[start])
                for item_index in self.holders[size_class.passages[passage_index]]:
                    ranges = regions[row, item_index]
                    position = start - int(offsets[row]) - len(padding)
                    max_span = max(
                        size_class.reach,
                        math.ceil(
                            (1 + self.edit_rate) * len(self.items[item_index][0])
                        ),
                    )
                    if (
                        not ranges
                        or not ranges[-1][0]
                        <= max(0, position - max_span)
                        <= ranges[-1][1]
                    ):
                        ranges.append([max(0, position - max_span), 0])
                    ranges[-1][1] = max(ranges[-1][1], position + 2 * max_span)
        return regions

    def _possible_starts(self, word_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each size class, the start positions of the windows that pass the bigram prefilter.

        The other windows share too few bigrams with the class to match any of its passages, so recall is unaffected.
        """
        positions = np.flatnonzero(
            (word_ids[:-1] != _UNKNOWN_WORD_ID) & (word_ids[1:] != _UNKNOWN_WORD_ID)
        )
        bigrams = word_ids[positions] << 32 | word_ids[positions + 1]
        indices = np.searchsorted(self.pairs, bigrams).clip(max=len(self.pairs) - 1)
        class_masks = np.where(
            self.pairs[indices] == bigrams, self.pair_classes[indices], 0
        )
        for class_index, size_class in enumerate(self.classes):
            hit_counts = np.zeros(len(word_ids) + size_class.reach, np.int32)
            hit_counts[positions[class_masks >> class_index & 1 == 1] + 1] = 1
            np.cumsum(hit_counts, out=hit_counts)
            yield np.flatnonzero(
                hit_counts[size_class.reach :] - hit_counts[: len(word_ids)]
                >= size_class.intact_pairs
            )


def _merge_ranges(ranges: list[list[int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if not merged or merged[-1][1] < start:
            merged.append([start, end])
        merged[-1][1] = max(merged[-1][1], end)
    return merged


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )
