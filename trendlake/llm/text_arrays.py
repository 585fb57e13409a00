"""Vectorized scanning, splitting and hashing of a batch of texts, represented as a single UTF-8 byte array."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """All word occurrences in a batch, in order."""

    ids: np.ndarray  # vocabulary index of each word
    vocabulary: pa.Array
    starts: np.ndarray  # starting byte offset of each word
    offsets: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets (each text's start, then the final end). ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``data`` into an Arrow array of strings with the given byte ``lengths``."""
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
    return pa.LargeStringArray.from_buffers(
        len(lengths), pa.py_buffer(offsets), pa.py_buffer(data)
    ).cast(pa.string())


def build_byte_class(members: bytes) -> np.ndarray:
    """Build a boolean lookup table indicating which byte values are in ``members``."""
    return np.isin(np.arange(256), list(members))


def is_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Split each text into words (runs of bytes in the class ``word_bytes``) and dictionary-encode them."""
    in_word = word_bytes[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    encoded = pc.dictionary_encode(
        to_string_array(data[in_word], inclusive_ends + 1 - starts)
    )
    return Words(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        starts,
        starts.searchsorted(offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def compute_prefix_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return prefix sums where ``sums[end] - sums[text_start]`` is a 64-bit hash of that text up to ``end``."""
    positions = np.arange(len(data)) - np.repeat(offsets[:-1] - 1, np.diff(offsets))
    return np.append(
        np.uint64(0), np.cumsum(mix64(positions.view(np.uint64) << 8 | data))
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_bytes(texts)
    return np.diff(compute_prefix_hashes(data, offsets)[offsets])
