"""Toxicity scoring with a factorization machine over hashed terms.

A linear model can weight individual words but cannot capture interactions, such as a harsh word co-occurring with the
name of a group. A factorization machine learns these pairs. The terms of a text are its lowercased words and their
stems, formed by stripping a suffix of up to four characters, so that inflected forms share parameters. Terms are
hashed to 32 bits, and the term-frequency weight saturates from 1 towards 3, so document length has little effect.

Executors extract terms from a bounded sample of labelled texts, on which the model is fitted. Scoring is one scan of
the corpus without a shuffle, and a model has at most ``stages * terms_per_stage`` terms.
"""

from collections.abc import Iterable, Iterator, Sequence
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.llm.corpus import doc_id, texts
from trendlake.llm.factorization import Bags, TrainingConfig, FactorizationMachine, fit
from trendlake.llm.tasks import map_chunks
from trendlake.llm.text_arrays import (
    build_byte_class,
    mix64,
    compute_prefix_hashes,
    split_words,
    is_char_start,
    to_utf8_bytes,
)
from trendlake.session import materialize

NUM_FOLDS = 5
MODEL_SCHEMA = "term bigint, weight double, factors array<double>"  # The row with a null term holds the bias
_WORD_BYTES = build_byte_class(
    (ascii_lowercase + digits).encode() + bytes(range(128, 256))
)
_OTHER_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]"
_LONGEST_ENDING, _SHORTEST_STEM = 4, 3
_TF_WEIGHTS = 3 - 6 / np.arange(2, 258, dtype=np.float32)  # Indexed by term count
_SKETCH_TERMS = (
    8  # Bottom-k sketch size; texts with equal sketches are treated as near-duplicates
)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set. Documents with a null id are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    ).eqNullSafe(0)


def train(
    docs: DataFrame,
    labels: DataFrame,
    fitting: TrainingConfig = TrainingConfig(),
    max_rows: int = 20_000,
    max_terms: int = 16_000_000,
) -> FactorizationMachine:
    """Fit a model to the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Samples up to ``max_rows`` labelled ids in hash order, within a total budget of ``max_terms`` terms; texts are not
    truncated. Conflicting labels resolve to toxic, and null ids and other label values are ignored. Each group of
    duplicates and near-duplicates is weighted as one example. With no labels, the model scores every text 1/3.
    """
    sampled_labels = (
        _resolve_labels(labels)
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    labelled_docs = (
        texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("draw", "label", "text")
    )
    examples = materialize(_build_term_lists(labelled_docs))

    doc_sizes = (
        examples.groupBy("draw")
        .agg(F.sum("n_terms").alias("n_terms"))
        .filter(F.col("n_terms") <= max_terms)
    )
    cumulative_terms = F.sum("n_terms").over(
        Window.partitionBy(F.isnull("draw")).orderBy("draw")
    )
    within_budget = (
        doc_sizes.withColumn("so_far", cumulative_terms)
        .filter(F.col("so_far") <= max_terms)
        .select("draw")
    )
    # Fetch one partition at a time so the driver never holds two copies of the sample.
    return fit(
        *_to_training_arrays(
            examples.join(F.broadcast(within_budget), "draw").toLocalIterator()
        ),
        fitting,
    )


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return each row's toxicity probability as ``score``, with ``predicted`` set to 1 if it is at least 0.5.

    The score depends only on the text, which is never truncated. Null and empty texts get the bias-only score. All
    rows are preserved, including those with null or duplicate ids. Other columns are ignored.
    """

    def score_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in chunks:
            rows, terms, counts = count_terms(chunk["text"], model)
            yield chunk["doc_id"], model.probabilities(
                Bags(len(chunk), rows, model.places(terms), _get_tf_weights(counts))
            )

    scored = map_chunks(texts(docs), score_chunks, "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def compute_threshold_metrics(
    scores: DataFrame, labels: DataFrame, steps: int = 100
) -> DataFrame:
    """Compute classification metrics on the labelled documents at each ``threshold``, to help choose a cutoff.

    Thresholds are inclusive and run from 0 to 1 in ``steps`` increments. Each row has the true positives (``caught``),
    false positives (``wrongly_flagged``), ``precision``, ``recall`` and ``false_positive_rate``; a ratio is null if its
    denominator is zero. Pass only held-out labels; they are resolved as in ``train`` but not sampled. Scores are
    deduplicated by id, keeping the highest. Null ids, null scores and other columns are ignored.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    labelled_scores = (
        scores.groupBy(doc_id())
        .agg(F.max("score").alias("score"))
        .dropna()
        .join(_resolve_labels(labels), "doc_id")
    )
    # Floating-point error can push the product across an integer, so compare against the threshold itself.
    nearest_step = F.round(F.col("score") * steps).cast("bigint")
    step = nearest_step - (F.col("score") < nearest_step / steps).cast("bigint")
    all_steps = scores.sparkSession.range(steps + 1, numPartitions=1).select(
        F.col("id").alias("step")
    )
    binned = labelled_scores.select(step.alias("step"), "label").unionByName(
        all_steps, allowMissingColumns=True
    )
    counts = binned.groupBy("step").agg(
        F.expr("count_if(label = 1) AS toxic"), F.expr("count_if(label = 0) AS clean")
    )

    # These single-partition windows are small: one row per threshold, not per document.
    global_window = Window.partitionBy(F.isnull("step"))
    tp, fp = (
        F.sum(count_col).over(global_window.orderBy(F.desc("step")))
        for count_col in ("toxic", "clean")
    )
    return counts.select(
        (F.col("step") / steps).alias("threshold"),
        tp.alias("caught"),
        fp.alias("wrongly_flagged"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, F.sum("toxic").over(global_window)).alias("recall"),
        F.try_divide(fp, F.sum("clean").over(global_window)).alias(
            "false_positive_rate"
        ),
    )


def save(spark: SparkSession, model: FactorizationMachine, path: str) -> None:
    """Write ``model`` as a new Parquet table."""
    term_rows = zip(
        model.terms.tolist(), model.weights.tolist(), model.factors.tolist()
    )
    bias_row = None, model.bias, [0.0] * model.factors.shape[1]
    spark.createDataFrame([bias_row, *term_rows], MODEL_SCHEMA).coalesce(
        1
    ).write.parquet(path)


def load(spark: SparkSession, path: str) -> FactorizationMachine:
    terms, weights, factors = zip(
        *spark.read.schema(MODEL_SCHEMA).parquet(path).orderBy("term").collect()
    )
    return FactorizationMachine(
        np.array(terms[1:], np.uint32),
        weights[0],
        np.array(weights)[1:],
        np.array(factors)[1:],
    )


def count_terms(
    batch: pa.Array, model: FactorizationMachine | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, term hashes and counts, sorted by row and hash; limited to ``model``'s terms if given."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(batch), _OTHER_PUNCTUATION, " "
    )
    words = split_words(*to_utf8_bytes(normalized), _WORD_BYTES)
    row_bits = np.repeat(np.arange(len(batch)) << 32, np.diff(words.offsets))
    packed_keys = []
    for terms, counts in _hash_word_terms(words.vocabulary):
        positions = np.flatnonzero(
            (counts if model is None else counts & (model.places(terms) >= 0))[
                words.ids
            ]
        )
        packed_keys.append(row_bits[positions] | terms[words.ids[positions]])
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return packed_keys >> 32, packed_keys.astype(np.uint32), counts


def _resolve_labels(labels: DataFrame) -> DataFrame:
    is_toxic = F.col("toxic").try_cast("int")
    return (
        labels.filter(is_toxic.isin(0, 1))
        .groupBy(doc_id())
        .agg(F.max(is_toxic).alias("label"))
        .dropna()
    )


def _hash_word_terms(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield whole-word hashes, then stem hashes per suffix length, each with a mask of words that are long enough."""
    data, offsets = to_utf8_bytes(vocabulary)
    prefix_hashes = compute_prefix_hashes(data, offsets)
    char_starts = np.flatnonzero(np.append(is_char_start(data), True))
    yield mix64(np.diff(prefix_hashes[offsets])).astype(np.uint32), np.ones(
        len(vocabulary), bool
    )
    word_bounds = char_starts.searchsorted(offsets)
    for suffix_len in range(_LONGEST_ENDING + 1):
        stem_hashes = (
            prefix_hashes[char_starts[np.maximum(word_bounds[1:] - suffix_len, 0)]]
            - prefix_hashes[offsets[:-1]]
        )
        yield stem_hashes.astype(np.uint32), np.diff(
            word_bounds
        ) - suffix_len >= _SHORTEST_STEM


def _get_tf_weights(counts: np.ndarray) -> np.ndarray:
    return _TF_WEIGHTS[counts.clip(max=len(_TF_WEIGHTS) - 1)]


def _build_term_lists(labelled_docs: DataFrame) -> DataFrame:
    """Return each text's sorted ``terms`` and their ``counts``, packed as uint32 and uint8 respectively."""

    def pack_terms(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in chunks:
            rows, terms, counts = count_terms(chunk["text"])
            row_bounds, counts = rows.searchsorted(
                np.arange(1, len(chunk))
            ), counts.clip(max=255).astype(np.uint8)
            packed = (
                [part.tobytes() for part in np.split(values, row_bounds)]
                for values in (terms, counts)
            )
            yield chunk["draw"], chunk["label"], *packed

    term_lists = map_chunks(
        labelled_docs, pack_terms, "draw bigint, label int, terms binary, counts binary"
    )
    sketch = F.xxhash64("label", F.substring("terms", 1, 4 * _SKETCH_TERMS))
    return term_lists.withColumns({"sketch": sketch, "n_terms": F.length("counts")})


def _to_training_arrays(
    sample: Iterable[Row],
) -> tuple[Bags, np.ndarray, np.ndarray, np.ndarray]:
    """Build the inputs to ``fit``: bag-of-words features, term hashes, labels and sample weights."""
    terms = bytearray()
    counts = bytearray()
    metadata = []
    for row in sample:
        terms += row.terms
        counts += row.counts
        metadata.append((row.label, row.sketch, row.n_terms))
    labels, sketches, sizes = np.array(metadata, np.int64).reshape(-1, 3).T
    encoded_terms = pc.dictionary_encode(
        np.frombuffer(terms, np.uint32), memory_pool=pa.system_memory_pool()
    )
    del terms
    rows = np.repeat(
        np.arange(len(labels), dtype=np.min_scalar_type(len(labels))), sizes
    )
    bags = Bags(
        len(labels),
        rows,
        encoded_terms.indices.to_numpy(),
        _TF_WEIGHTS[np.frombuffer(counts, np.uint8)],
    )
    _, group_ids, group_sizes = np.unique(
        sketches, return_inverse=True, return_counts=True
    )
    return bags, encoded_terms.dictionary.to_numpy(), labels, 1 / group_sizes[group_ids]
