"""Exact word and phrase (n-gram) counts per language. Each counting function makes one pass over the corpus.

Text is ASCII-lowercased and split into segments at line breaks and ``.,;:!?``. Words are delimited by spaces and tabs,
and phrases never cross a segment boundary. Tasks pre-aggregate blocks of a few megabytes and emit one packed row per
shard, so each phrase is shuffled once per block regardless of its frequency.

Size-bounded Bloom filters select the phrases to count. A filter gives the same result for every occurrence of a phrase,
so counts are never partial; a false positive only adds the exact count of a phrase that was not requested.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.corpus import sanitize_text
from trendlake.llm.tasks import map_chunks
from trendlake.llm.text_arrays import (
    build_byte_class,
    hash_texts,
    mix64,
    split_words,
    to_utf8_bytes,
)

UNKNOWN_LANGUAGE = "und"
_SEGMENT_DELIMITERS = build_byte_class(b".,;:!?\n\x0b\x0c\r")
_WORD_BYTES = ~(_SEGMENT_DELIMITERS | build_byte_class(b" \t"))

_BLOCK_BYTES = 6 << 20
_WORDS_PER_SHARD = 1_000_000
_SHARDS_PER_TASK = 2
_PHRASES_PER_CELL = 2  # Each phrase sets three bits in a 64-bit Bloom filter cell
_MAX_CELLS = 1 << 21  # Caps each Bloom filter at 16 MB
_PACKED_SCHEMA = "shard int, lang string, phrases string, counts array<int>"


def prepare_corpus(docs: DataFrame) -> DataFrame:
    """Select the sanitized ``lang`` and ``text`` columns that the counting functions expect."""
    lang = F.make_valid_utf8(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    )
    return docs.select(lang.alias("lang"), sanitize_text().alias("text"))


def count_words(corpus: DataFrame) -> DataFrame:
    """Count words per language, returning ``lang``, ``phrase`` (the word) and ``a`` (its count)."""
    return _count(
        corpus, lambda block: [(1, np.arange(len(block.langs)))], total_words=0
    )


@contextmanager
def pair_counts(
    corpus: DataFrame, words: DataFrame, total_words: int
) -> Iterator[DataFrame]:
    """Yield counts of bigrams with both words in ``words``. The result must be evaluated inside the context."""
    with _broadcast_bloom_filter(words) as word_filter:

        def select_bigrams(block: _Block) -> Iterator[tuple[int, np.ndarray]]:
            is_candidate = _might_contain(word_filter.value, block.word_keys)
            yield 2, np.flatnonzero(
                block.joined & is_candidate & np.roll(is_candidate, -1)
            )

        yield _count(corpus, select_bigrams, total_words)


@contextmanager
def extension_counts(
    corpus: DataFrame,
    phrases: DataFrame,
    pairs: DataFrame,
    max_words: int,
    total_words: int,
) -> Iterator[DataFrame]:
    """Yield counts of ``phrases`` extended by one word on either side. The result must be evaluated inside the context.

    Only phrases whose bigrams are all in ``pairs`` are counted, since a phrase cannot be more frequent than its parts.
    """
    with _broadcast_bloom_filter(phrases) as phrase_filter, _broadcast_bloom_filter(
        pairs
    ) as pair_filter:

        def select_extensions(block: _Block) -> Iterator[tuple[int, np.ndarray]]:
            starts = np.flatnonzero(block.joined)
            starts = starts[_might_contain(pair_filter.value, block.keys(starts, 2))]
            is_frequent_pair = block.marks(starts)
            for size in range(2, max_words):
                is_extendable = block.marks(
                    starts[
                        _might_contain(phrase_filter.value, block.keys(starts, size))
                    ]
                )
                starts = starts[is_frequent_pair[starts + size - 1]]
                yield size + 1, starts[
                    is_extendable[starts] | is_extendable[starts + 1]
                ]

        yield _count(corpus, select_extensions, total_words)


class _Block:
    """A tokenized batch of texts with each word's language. ``joined`` flags words in the same segment as the next."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        data, offsets = to_utf8_bytes(pc.ascii_lower(texts))
        self.ids, self.vocabulary, starts, self.offsets = split_words(
            data, offsets, _WORD_BYTES
        )
        encoded = pc.dictionary_encode(langs)
        self.langs = np.repeat(encoded.indices.to_numpy(), np.diff(self.offsets))
        self.lang_names = encoded.dictionary
        self.joined = ~self.marks(
            starts.searchsorted(
                np.append(np.flatnonzero(_SEGMENT_DELIMITERS[data]), offsets)
            )
        )[1:]
        self.word_keys = (
            hash_texts(self.vocabulary)[self.ids]
            + mix64(hash_texts(self.lang_names))[self.langs]
        )

    def marks(self, indices: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(self.ids) + 1, bool)
        mask[indices] = True
        return mask

    def keys(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Hash the language and the ``size``-word phrase beginning at each index in ``starts``."""
        keys = self.word_keys[starts]
        for offset in range(1, size):
            keys = mix64(keys) + self.word_keys[starts + offset]
        return keys

    def packed_counts(
        self, starts: np.ndarray, size: int, shards: int
    ) -> Sequence[pa.Array]:
        """Count the phrases beginning at ``starts`` and return packed rows. Groups by word ids, not by hashes."""
        phrase_ids = self.langs[starts]
        for offset in range(size):
            extended_ids = (
                phrase_ids.astype(np.int64) * len(self.vocabulary)
                + self.ids[starts + offset]
            )
            phrase_ids = pc.dictionary_encode(extended_ids).indices.to_numpy()
        counts = np.bincount(phrase_ids)
        positions = np.empty_like(counts)
        positions[phrase_ids] = starts

        row_keys = (mix64(self.keys(positions, size)) % shards).astype(np.int64) * len(
            self.lang_names
        ) + self.langs[positions]
        # Sort each row's phrases by first word to improve shuffle compression.
        order = np.argsort(row_keys * len(self.vocabulary) + self.ids[positions])
        positions, (row_keys, row_starts) = positions[order], np.unique(
            row_keys[order], return_index=True
        )
        words = (
            self.vocabulary.take(self.ids[positions + offset]) for offset in range(size)
        )
        phrases = pc.binary_join_element_wise(*words, " ")
        row_offsets = np.append(row_starts, len(order))
        return (
            pa.array(row_keys // len(self.lang_names), pa.int32()),
            self.lang_names.take(row_keys % len(self.lang_names)),
            pc.binary_join(pa.ListArray.from_arrays(row_offsets, phrases), "\n"),
            pa.ListArray.from_arrays(row_offsets, counts[order].astype(np.int32)),
        )


def _iter_blocks(chunks: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    def build_block(batches: list[pa.RecordBatch]) -> _Block:
        return _Block(
            *(
                column.combine_chunks()
                for column in pa.Table.from_batches(batches).columns
            )
        )

    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= _BLOCK_BYTES:
            yield build_block(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield build_block(buffer)


def _count(corpus: DataFrame, choose: Callable, total_words: int) -> DataFrame:
    """Count the phrases ``choose`` selects per block as ``(size, starts)``. The shard count scales with corpus size."""
    min_partitions = int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        min_partitions, math.ceil(total_words / (_WORDS_PER_SHARD * _SHARDS_PER_TASK))
    )

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for block in _iter_blocks(chunks):
            for size, starts in choose(block):
                if len(starts):
                    yield block.packed_counts(
                        starts, size, n_partitions * _SHARDS_PER_TASK
                    )

    entries = F.inline(F.arrays_zip(F.split("phrases", "\n").alias("phrase"), "counts"))
    return (
        map_chunks(corpus, count_partition, _PACKED_SCHEMA)
        .repartitionById(n_partitions, "shard")
        .select("shard", "lang", entries)
        .groupBy("shard", "lang", "phrase")
        .agg(F.sum("counts").alias("a"))
        .drop("shard")
    )


@contextmanager
def _broadcast_bloom_filter(phrases: DataFrame) -> Iterator[Broadcast]:
    """Build a Bloom filter of materialized ``phrases`` on the executors, broadcast it, and destroy it on exit."""
    cells = np.zeros(
        min(phrases.count() // _PHRASES_PER_CELL + 1, _MAX_CELLS), np.uint64
    )
    n_cells = len(cells)

    def compute_probes(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for block in _iter_blocks(chunks):
            sizes = np.diff(block.offsets)
            for size in np.unique(sizes):
                cell_indices, bitmasks = _bloom_probes(
                    block.keys(block.offsets[:-1][sizes == size], size), n_cells
                )
                yield cell_indices, bitmasks.view(np.int64)

    probes = map_chunks(
        phrases.select("lang", "phrase"), compute_probes, "cell bigint, bits bigint"
    )
    nonzero_cells = probes.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    cells[nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy().view(np.uint64)
    )
    broadcast_filter = phrases.sparkSession.sparkContext.broadcast(cells)
    try:
        yield broadcast_filter
    finally:
        broadcast_filter.destroy()


def _bloom_probes(keys: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    one = np.uint64(1)
    bitmasks = one << (keys & 63) | one << (keys >> 6 & 63) | one << (keys >> 12 & 63)
    return ((keys >> 32) * n_cells >> 32).view(np.int64), bitmasks


def _might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    cell_indices, bitmasks = _bloom_probes(keys, len(cells))
    return cells[cell_indices] & bitmasks == bitmasks
