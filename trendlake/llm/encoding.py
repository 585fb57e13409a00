"""Encode texts with the tokenizers library, caching results so that each distinct word is tokenized only once.

A byte-level BPE tokenizer first splits a text into pre-tokens and never merges across them. Two kinds of pre-token
boundary can be detected from the two adjacent characters alone: where ASCII whitespace follows non-whitespace, and
where ASCII punctuation follows an ASCII letter or digit. Splitting there gives *pieces* whose concatenated token ids
are exactly those of the whole text. With any other kind of tokenizer, each text is a single piece.
"""

import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 << 20
ENCODING_CHUNK_BYTES = 2 << 20
_CACHE_BYTES = 24 << 20
_PIECES_PER_CALL = 64
_SPACE, _MARK, _WORD = range(3)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    if tokenizer_path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    tokenizer_json = tokenizer_path.read_text(encoding="utf-8")
    return spark.sparkContext.broadcast(
        (tokenizer_json, _bytes_per_token(json.loads(tokenizer_json)))
    )


def _bytes_per_token(config: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by token id, or None if the tokenizer is not a plain byte-level BPE."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or "merges" not in model
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(token["content"].split() != [token["content"]] for token in added_tokens)
        or not all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)],
        np.int32,
    )


class Encoder:
    """Per-task tokenizer with a bounded cache of encoded pieces. No special tokens are added."""

    def __init__(self, shared: Broadcast):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer_json, self._token_bytes = shared.value
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._ranks = self._byte_ranks()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and the ``len(texts) + 1`` offsets that delimit each text."""
        pieces, piece_offsets = self.split(texts)
        token_ids = self.encode_pieces(pieces)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[piece_offsets]

    def count(self, texts: list[str]) -> list[int]:
        """Count the tokens in each text, bypassing the cache. Intended for a few short texts."""
        return [
            len(encoding)
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pieces of ``texts`` and the ``len(texts) + 1`` offsets that delimit each text."""
        data, offsets = _unpack_strings(texts)
        is_boundary = self.cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return _pack_strings(data, boundaries), np.searchsorted(boundaries, offsets)

    def cuts(self, data: bytes) -> np.ndarray:
        """Return a boolean mask of piece boundaries over the ``len(data) + 1`` positions in UTF-8 text."""
        left_ranks, right_ranks = (
            np.frombuffer(data.translate(ranks), np.uint8) for ranks in self._ranks
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = left_ranks[:-1] > right_ranks[1:]
        # All non-ASCII whitespace starts with one of the bytes C2, E1, E2 and E3.
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary[2:-1] &= byte_values[:-2] != 0xC2
        is_boundary[3:-1] &= (byte_values[:-3] < 0xE1) | (byte_values[:-3] > 0xE3)
        return is_boundary

    def encode_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        if self._known.nbytes > _CACHE_BYTES:
            self._forget()
        dict_encoded = pieces.dictionary_encode()
        dict_indices = pc.index_in(self._known, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        new_pieces = dict_encoded.dictionary.take(cache_misses)
        self._known = pa.concat_arrays([self._known, new_pieces])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._ask_library(new_pieces)]
        )
        return self._known_ids.take(cache_indices).take(dict_encoded.indices)

    def _ask_library(self, pieces: pa.Array) -> pa.LargeListArray:
        """Tokenize pieces, concatenating them wherever the boundary is preserved to avoid most per-call overhead."""
        data, offsets = _unpack_strings(pieces)
        is_text_start = ~self.cuts(data)[offsets]
        is_text_start[::_PIECES_PER_CALL] = is_text_start[-1] = True
        texts = _pack_strings(data, offsets[is_text_start]).to_pylist()
        id_lists = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        token_ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        if self._token_bytes is None:
            return pa.LargeListArray.from_arrays(
                np.cumsum([0, *map(len, id_lists)]), token_ids
            )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(np.cumsum(self._token_bytes[token_ids]), offsets, "right"),
            token_ids,
        )

    def _byte_ranks(self) -> tuple[bytes, bytes]:
        """Build rank lookup tables for the bytes left and right of a position. A drop in rank marks a boundary."""
        left_ranks = bytearray([_MARK] * 256)
        right_ranks = bytearray([_WORD] * 256)
        if self._token_bytes is not None:
            added_token_chars = "".join(
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
            for byte in (string.ascii_letters + string.digits).encode():
                left_ranks[byte] = _WORD
            for byte in set(string.punctuation.encode()) - set(
                added_token_chars.encode()
            ):
                right_ranks[byte] = _MARK
            for byte in string.whitespace.encode():
                left_ranks[byte] = right_ranks[byte] = _SPACE
        return bytes(left_ranks), bytes(right_ranks)

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.int32()))


def _unpack_strings(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def _pack_strings(data: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
