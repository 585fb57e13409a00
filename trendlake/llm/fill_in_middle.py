"""Fill-in-the-middle (FIM) training examples: split a text into three segments and move the middle to the end.

Processing is vectorized over batches. All bytes of a segment shift by the same offset, so a batch's shifts are the
cumulative sum of a difference array that is non-zero only at segment boundaries. One scatter builds all examples, and
a gather with the same shifts restores the texts. No shuffle is needed, and random draws are hashes of the id, so a
retried task yields the same examples. The formats follow Bavarian et al., "Efficient Training of Language Models to
Fill in the Middle" (2022).
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.corpus import texts, sanitize_text
from trendlake.llm.tasks import map_chunks
from trendlake.llm.text_arrays import (
    to_string_array,
    build_byte_class,
    is_char_start,
    to_utf8_bytes,
)

EXAMPLES_SCHEMA = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
FORMS = ("plain", "psm", "spm")
_PLAIN, _PSM, _SPM = range(3)
_PREFIX, _MIDDLE, _SUFFIX = range(3)
# For each form, the segments in output order, and the inverse permutation (each segment's position).
_SEGMENT_ORDERS = np.array(
    [
        [_PREFIX, _MIDDLE, _SUFFIX],
        [_PREFIX, _SUFFIX, _MIDDLE],
        [_SUFFIX, _PREFIX, _MIDDLE],
    ]
)
_SEGMENT_POSITIONS = _SEGMENT_ORDERS.argsort(axis=1)
_LETTERS = build_byte_class(string.ascii_letters.encode())
_WINDOW_BYTES = 1 << 20


@dataclass(frozen=True)
class FimConfig:
    """Sampling and marker settings. Change ``seed`` to get different split points, e.g. for another epoch."""

    seed: int = 1
    cut_percent: int = 90  # percentage of texts to split; the rest stay plain
    spm_percent: int = (
        20  # percentage of split texts that use suffix-prefix-middle order
    )
    markers: tuple[str, str, str] = (
        "<P>",
        "<M>",
        "<S>",
    )  # sentinels preceding the prefix, middle and suffix

    def __post_init__(self):
        # Markers matching this pattern cannot overlap, so concatenating segments never creates one by accident.
        if len(set(self.markers)) != 3 or not all(
            re.fullmatch("<[^<>]+>", marker) for marker in self.markers
        ):
            raise ValueError("markers must be three different texts in angle brackets")
        if not (0 <= self.cut_percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("cut_percent and spm_percent must be from 0 to 100")

    @property
    def marker_bytes(self) -> list[np.ndarray]:
        return [np.frombuffer(marker.encode(), np.uint8) for marker in self.markers]

    def marker_widths(self, forms: np.ndarray) -> np.ndarray:
        """Return the byte length of the marker before each segment of each example (0 for plain examples)."""
        return np.outer(forms != _PLAIN, [len(marker) for marker in self.marker_bytes])


def transform(docs: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Convert each row to an example with ``output``, ``form``, token count ``n`` and segment lengths in code points.

    A token is a run of ASCII letters or any other single character. Both split points are sampled uniformly from the
    token boundaries, so segments may be empty. The form is 'psm' (prefix, suffix, middle), 'spm' or 'plain'. A plain
    example is the unchanged text with null lengths. Texts that are null, empty or contain a marker are always plain.
    Texts are never truncated. Rows with the same id, including null, get the same draws. Other columns are ignored.
    """

    def transform_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in chunks:
            draws = chunk["draws"].flatten().to_numpy().reshape(len(chunk), -1)
            yield chunk["doc_id"], *_build_examples(chunk["text"], draws, config)

    return map_chunks(
        texts(docs).withColumn("draws", _random_draws(config.seed)),
        transform_chunks,
        EXAMPLES_SCHEMA,
    )


def restore(examples: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Add or replace the ``restored`` column: the exact original text, rebuilt from only ``output`` and ``form``.

    It is null if the form is null or unknown, or the output does not contain each marker once in that form's order.
    A null output is treated as empty.
    """
    input_df = examples.drop("restored")

    def restore_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in chunks:
            yield *chunk.columns, _restore_texts(
                chunk["output"].fill_null(""), chunk["form"], config
            )

    sanitized_df = input_df.withColumn(
        "output", F.when(F.isnotnull("output"), sanitize_text("output"))
    )
    return map_chunks(
        sanitized_df,
        restore_chunks,
        f"{input_df.schema.toNullable().toDDL()}, restored string",
    )


def _random_draws(seed: int) -> Column:
    """Hash the seed and id into four 32-bit values: two for split points, one for whether to split, one for the form."""
    digest = F.sha2(
        F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256
    )
    return F.array(
        *(
            F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint")
            for i in range(4)
        )
    )


def _build_examples(batch: pa.Array, draws: np.ndarray, config: FimConfig) -> tuple:
    data, offsets = to_utf8_bytes(batch)
    n_tokens, bounds = _cuts(data, offsets, draws[:, :2])
    forms = np.where(draws[:, 3] % 100 < config.spm_percent, _SPM, _PSM)
    forms[(n_tokens == 0) | (draws[:, 2] % 100 >= config.cut_percent)] = _PLAIN
    for marker in config.marker_bytes:
        forms[_find_marker(data, offsets, marker)[0]] = _PLAIN

    lengths = np.diff(bounds)
    marker_widths = config.marker_widths(forms)
    output_ends = (
        np.take_along_axis(lengths + marker_widths, _SEGMENT_ORDERS[forms], axis=1)
        .cumsum()
        .reshape(lengths.shape)
    )
    output_starts = (
        np.take_along_axis(output_ends, _SEGMENT_POSITIONS[forms], axis=1) - lengths
    )
    output = np.empty(len(data) + marker_widths.sum(), np.uint8)
    for window, positions in _iter_output_positions(lengths, output_starts):
        output[positions] = data[window]
    for segment, marker in enumerate(config.marker_bytes):
        output[
            output_starts[forms != _PLAIN, segment, None] + np.arange(-len(marker), 0)
        ] = marker

    char_counts = np.diff(
        bounds - np.flatnonzero(~is_char_start(data)).searchsorted(bounds)
    )
    length_columns = (
        pa.array(char_counts[:, segment], mask=forms == _PLAIN)
        for segment in (_PREFIX, _MIDDLE)
    )
    return (
        n_tokens,
        pa.array(FORMS).take(forms),
        *length_columns,
        to_string_array(output, (lengths + marker_widths).sum(axis=1)),
    )


def _restore_texts(
    batch: pa.Array, form_names: pa.Array, config: FimConfig
) -> pa.Array:
    output, offsets = to_utf8_bytes(batch)
    form_indices = pc.index_in(form_names, pa.array(FORMS))
    forms = form_indices.fill_null(_PLAIN).to_numpy()
    marker_counts, marker_starts = np.zeros((2, len(batch), 3), np.int64)
    for segment, marker in enumerate(config.marker_bytes):
        rows, positions = _find_marker(output, offsets, marker)
        marker_starts[rows, segment], marker_counts[:, segment] = (
            positions,
            np.bincount(rows, minlength=len(batch)),
        )
    # Treat a plain example as a single suffix segment, ignoring any markers it contains.
    marker_counts[forms == _PLAIN], marker_starts[forms == _PLAIN] = (
        1,
        offsets[:-1, None][forms == _PLAIN],
    )

    bounds = np.column_stack(
        [np.take_along_axis(marker_starts, _SEGMENT_ORDERS[forms], axis=1), offsets[1:]]
    )
    widths = np.take_along_axis(np.diff(bounds), _SEGMENT_POSITIONS[forms], axis=1)
    marker_widths = config.marker_widths(forms)
    is_well_formed = ((marker_counts == 1) & (widths >= marker_widths)).all(axis=1) & (
        bounds[:, 0] == offsets[:-1]
    )
    lengths = (widths - marker_widths) * is_well_formed[:, None]
    data = np.empty(lengths.sum(), np.uint8)
    for window, positions in _iter_output_positions(
        lengths, marker_starts + marker_widths
    ):
        data[window] = output[positions]
    return pc.if_else(
        pc.and_(form_indices.is_valid(), is_well_formed),
        to_string_array(data, lengths.sum(axis=1)),
        None,
    )


def _cuts(
    data: np.ndarray, offsets: np.ndarray, draws: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's token count and the byte offsets of its start, two split points and end."""
    is_letter = _LETTERS[data]
    is_token_start = np.append(is_char_start(data), True)
    is_token_start[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_token_start[offsets] = True
    token_bounds = np.flatnonzero(is_token_start)
    first_tokens = token_bounds.searchsorted(offsets)
    n_tokens = np.diff(first_tokens)
    split_points = token_bounds[
        first_tokens[:-1, None] + np.sort(draws % (n_tokens[:, None] + 1))
    ]
    return n_tokens, np.column_stack([offsets[:-1], split_points, offsets[1:]])


def _find_marker(
    data: np.ndarray, offsets: np.ndarray, marker: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start offset of each occurrence of ``marker`` that lies within a single text."""
    positions = np.flatnonzero(data[: 1 - len(marker)] == marker[0])
    for i in range(1, len(marker)):
        positions = positions[data[positions + i] == marker[i]]
    rows = offsets.searchsorted(positions, "right") - 1
    is_within_row = positions + len(marker) <= offsets[rows + 1]
    return rows[is_within_row], positions[is_within_row]


def _iter_output_positions(
    lengths: np.ndarray, output_starts: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield windows of source bytes with their output positions, given segment ``lengths`` and ``output_starts``.

    Positions take eight bytes per source byte, so very long texts are processed in several windows to bound memory.
    """
    source_starts = lengths.cumsum() - lengths.ravel()
    shift_deltas = np.diff(output_starts.ravel() - source_starts, prepend=0)
    total_bytes = int(lengths.sum())
    previous_shift = 0
    for start in range(0, total_bytes, _WINDOW_BYTES):
        end = min(start + _WINDOW_BYTES, total_bytes)
        segments = slice(*source_starts.searchsorted([start, end]))
        differences = np.zeros(end - start, np.int64)
        np.add.at(differences, source_starts[segments] - start, shift_deltas[segments])
        shifts = previous_shift + differences.cumsum()
        yield slice(start, end), np.arange(start, end) + shifts
        previous_shift = shifts[-1]
