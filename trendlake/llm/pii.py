"""Detect and redact PII using high-recall candidates, gradient-boosted trees and calibrated thresholds.

Spark ML fits the trees and an isotonic calibration. The fitted model is a few small arrays that tasks apply locally to
each text, so redacting a corpus takes a single scan with no shuffle.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.llm import tasks
from trendlake.llm.corpus import texts, sanitize_text
from trendlake.llm.pii_candidates import (
    BASE_FINDERS,
    CANDIDATE_FINDERS,
    KINDS,
    Span,
    features,
    find_spans,
    stream_spans,
)
from trendlake.session import materialize, create_scratch_dir

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, is_base: boolean, probability: double>>"
_DEFAULT_THRESHOLD = 0.5
_CANDIDATES_PER_BATCH = 10_000


class Tree(NamedTuple):
    """A regression tree stored as arrays indexed by node id. A leaf's left and right children point to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def predict(self, feature_matrix: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(feature_matrix), int)
        row_indices = np.arange(len(feature_matrix))
        while (self.left[nodes] != nodes).any():
            goes_left = (
                feature_matrix[row_indices, self.feature[nodes]]
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.value[nodes]


class SpanModel(NamedTuple):
    """Boosted ``trees``, a calibration curve from ``margins`` to ``probabilities``, and per-kind ``thresholds``."""

    trees: list[Tree]
    margins: np.ndarray
    probabilities: np.ndarray
    thresholds: dict[str, float]

    def probability(self, feature_matrix: np.ndarray) -> np.ndarray:
        return np.interp(
            sum(tree.predict(feature_matrix) for tree in self.trees),
            self.margins,
            self.probabilities,
        )


def train(
    labelled: DataFrame,
    max_texts: int = 20_000,
    min_precision: float = 0.95,
    n_trees: int = 25,
    max_depth: int = 6,
) -> SpanModel:
    """Train on ``labelled`` rows, each with a ``text`` and all its ground-truth ``spans`` (kind, start and end).

    A hash-based sample of at most ``max_texts`` is split by text: 60% to train the trees, 20% to calibrate their
    margins and 20% to tune per-kind thresholds. Each threshold maximizes the F2 score, which favours recall, subject
    to ``min_precision``, and defaults to 0.5 if none qualifies. Raises ``ValueError`` unless every split contains both
    positive and negative candidates.
    """
    candidates = materialize(_labelled_candidates(labelled, max_texts))
    split = F.greatest(F.pmod("text_hash", F.lit(5)), F.lit(2))
    if candidates.select(split, "label").distinct().count() < 6:
        raise ValueError("there are too few true and false candidates to train on")
    vectors = candidates.withColumn("features", array_to_vector("features"))
    train_set, calibration_set, validation_set = (
        vectors.filter(split == split_id) for split_id in (2, 3, 4)
    )
    gbt_model = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, minInstancesPerNode=3, seed=0
    ).fit(train_set)

    def predict_margins(df: DataFrame) -> DataFrame:
        return gbt_model.transform(df).select(
            "kind", "label", vector_to_array("rawPrediction")[1].alias("margin")
        )

    calibrator = IsotonicRegression(
        featuresCol="margin", predictionCol="probability"
    ).fit(predict_margins(calibration_set))
    thresholds = _compute_thresholds(
        calibrator.transform(predict_margins(validation_set)), min_precision
    )
    margins = calibrator.boundaries.toArray()
    probabilities = calibrator.predictions.toArray()
    return SpanModel(
        _extract_trees(labelled.sparkSession, gbt_model),
        margins,
        probabilities,
        thresholds,
    )


def detect(docs: DataFrame, model: SpanModel, with_redacted: bool = True) -> DataFrame:
    """Return each row's ``doc_id``, PII ``spans`` and, if ``with_redacted``, the text with ``[KIND]`` placeholders.

    Offsets are in code points, end exclusive. Spans are ordered by start, then by kind in ``KINDS`` order. Base spans
    are always kept with probability 1, even if they overlap. Candidates at or above their threshold are added in
    descending order of probability, then length, unless they are fully covered by previously selected spans.

    Null text is treated as empty and has no spans. Texts are never truncated. Duplicate rows and null ids are
    preserved, and empty input returns no rows. Other columns are ignored.
    """

    def detect_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in chunks:
            doc_texts = chunk["text"].to_pylist()
            accepted = _filter_candidates(
                model, doc_texts, stream_spans(chunk["text"], CANDIDATE_FINDERS)
            )
            spans = list(
                map(
                    _resolve_overlaps,
                    map(len, doc_texts),
                    find_spans(chunk["text"], BASE_FINDERS),
                    accepted,
                )
            )
            columns = chunk["doc_id"], spans
            yield (
                (*columns, list(map(_redact_text, doc_texts, spans)))
                if with_redacted
                else columns
            )

    return tasks.map_chunks(
        texts(docs),
        detect_partition,
        f"doc_id bigint, spans {SPANS_TYPE}" + ", redacted string" * with_redacted,
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _labelled_candidates(labelled: DataFrame, max_texts: int) -> DataFrame:
    def label_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[zip]:
        for chunk in chunks:
            rows = []
            for example, candidates in zip(
                chunk.to_pylist(), find_spans(chunk["text"], CANDIDATE_FINDERS)
            ):
                true_spans = {
                    Span(span["kind"], span["start"], span["end"])
                    for span in example["spans"] or ()
                    if span
                }
                for span in sorted(candidates):
                    rows.append(
                        (
                            example["text_hash"],
                            span.kind,
                            float(span in true_spans),
                            features(example["text"], span),
                        )
                    )
            if rows:
                yield zip(*rows)

    hashed = labelled.select(sanitize_text().alias("text"), "spans").withColumn(
        "text_hash", F.xxhash64("text")
    )
    schema = "text_hash bigint, kind string, label double, features array<double>"
    return tasks.map_chunks(
        hashed.orderBy("text_hash").limit(max_texts), label_partition, schema
    )


def _extract_trees(
    spark: SparkSession, gbt_model: GBTClassificationModel
) -> list[Tree]:
    """Extract the trees by saving the model and reading it back, since Spark ML exposes the nodes in its saved data."""
    model_path = f"{create_scratch_dir(spark)}/model"
    gbt_model.save(model_path)
    rows = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    trees = []
    for tree_id, weight in enumerate(gbt_model.treeWeights):
        nodes = sorted(
            (row for row in rows if row.treeID == tree_id), key=lambda row: row.id
        )
        splits = map(np.array, zip(*map(_get_node_split, nodes)))
        trees.append(
            Tree(*splits, value=weight * np.array([node.prediction for node in nodes]))
        )
    return trees


def _get_node_split(node: Row) -> tuple[int, float, int, int]:
    if node.leftChild < 0:
        return 0, 0.0, node.id, node.id
    return (
        node.split.featureIndex,
        node.split.leftCategoriesOrThreshold[0],
        node.leftChild,
        node.rightChild,
    )


def _compute_thresholds(scored: DataFrame, min_precision: float) -> dict[str, float]:
    counts = scored.groupBy("kind", "probability").agg(
        F.sum("label").alias("true"), F.count("*").alias("all")
    )
    window = Window.partitionBy("kind").orderBy(F.desc("probability"))
    true_positives = F.sum("true").over(window)
    predicted_positives = F.sum("all").over(window)
    # Any threshold between adjacent probabilities selects the same candidates; the midpoint leaves slack on both sides.
    threshold = (
        F.col("probability") + F.lead("probability", default=0.0).over(window)
    ) / 2
    f2 = (
        5
        * true_positives
        / (4 * F.sum("true").over(Window.partitionBy("kind")) + predicted_positives)
    )
    metrics = counts.select(
        "kind",
        threshold.alias("threshold"),
        f2.alias("f2"),
        (true_positives / predicted_positives).alias("precision"),
    )
    eligible = metrics.filter(F.col("precision") >= min_precision)
    best_thresholds = eligible.groupBy("kind").agg(
        F.max_by("threshold", F.struct("f2", "threshold"))
    )
    return dict.fromkeys(KINDS, _DEFAULT_THRESHOLD) | dict(best_thresholds.collect())


def _filter_candidates(
    model: SpanModel, doc_texts: list[str], candidates: Iterator[tuple[int, Span]]
) -> list[list[tuple]]:
    """Return each text's candidates that meet their threshold.

    Scoring is batched to limit memory use: numeric tables yield more candidates than characters, and few are accepted.
    """
    accepted = [[] for _ in doc_texts]
    while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
        probabilities = model.probability(
            np.array([features(doc_texts[row], span) for row, span in batch])
        )
        for (row, span), probability in zip(batch, probabilities.tolist()):
            if probability >= model.thresholds[span.kind]:
                accepted[row].append((probability, span))
    return accepted


def _resolve_overlaps(
    length: int, base: set[Span], accepted: list[tuple[float, Span]]
) -> list[tuple]:
    if not base and not accepted:
        return []
    ranked = sorted(
        accepted, key=lambda item: (-item[0], item[1].start - item[1].end, item[1])
    )
    covered, spans = np.zeros(length, bool), []
    for is_base, (probability, span) in [
        *((True, (1.0, span)) for span in base),
        *((False, item) for item in ranked),
    ]:
        if is_base or not covered[span.start : span.end].all():
            covered[span.start : span.end] = True
            spans.append((*span, is_base, probability))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _redact_text(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
