"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): for any two fingerprints within
the Hamming radius, some mask clears all differing bits, so the pair shares a bucket in that mask's hash table.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm import id_sets, tasks
from trendlake.llm.corpus import texts, exclude_documents
from trendlake.operators.components import connected_components, union_components
from trendlake.operators.skew import lookup_join
from trendlake.session import materialize

HASH_SEED = 42
MAX_DISTANCE = 8
_SHINGLE_BATCH_SIZE = 2**16 - 1
_BUCKET_KEY = ["mask", "bucket"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row in ``docs``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the minimum id in the
    connected component. There are no false negatives, regardless of ``bucket_rows``; see ``find_spanning_edges``.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Texts are never truncated.
    Duplicate rows are preserved. A row with a null id is also matched, but its component is null unless it is connected
    to a row with an id. Empty input returns no rows. Other columns are ignored.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    fingerprint_groups = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        )
    )
    edges = find_spanning_edges(
        fingerprint_groups.select("fingerprint"), max_distance, bucket_rows
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = fingerprint_groups.join(roots, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components = (
        with_roots.groupBy("root")
        .agg(F.min("first").alias("component_id"), F.sum("n").alias("n"))
        .filter("n > 1")
    )
    component_lookup = lookup_join(
        with_roots,
        materialize(components.drop("n")),
        ["root"],
        spread_by="fingerprint",
        how="inner",
    )
    members = lookup_join(
        fingerprints,
        materialize(component_lookup.select("fingerprint", "component_id")),
        ["fingerprint"],
        "doc_id",
    )
    return members.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all columns.

    Rows are also deduplicated by id, and rows with a null id are dropped.
    """
    members = find_near_duplicates(docs, shingle_words, max_distance)
    id_stats = materialize(
        members.groupBy("doc_id").agg(
            F.max("component_id").alias("leader"), F.count("*").alias("n")
        )
    )
    unique_docs = exclude_documents(docs, id_stats.filter("leader != doc_id OR n > 1"))
    duplicate_ids = id_stats.filter("leader = doc_id AND n > 1")
    # Only the texts of duplicate ids are shuffled.
    return (
        unique_docs
        if duplicate_ids.isEmpty()
        else unique_docs.union(
            id_sets.semi_join(docs, duplicate_ids).dropDuplicates(["doc_id"])
        )
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``doc_id`` and signed 64-bit ``fingerprint`` of every row."""

    def fingerprint_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, fingerprint(text, shingle_words)) for doc_id, text in rows)

    encoded = texts(docs).withColumn("text", F.col("text").cast("binary"))
    return tasks.map_rows(
        encoded, fingerprint_partition, "doc_id bigint, fingerprint bigint"
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes, including duplicates.

    Only A to Z are lowercased, and words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(votes > 0), "little", signed=True)


def to_hex(fingerprints: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprints)), 16, "0")


def build_covering_masks(max_distance: int, fixed_mask: int = 0) -> list[int]:
    """Build signed masks containing ``fixed_mask``, such that any ``max_distance`` other bits are unset in some mask.

    Each free bit gets a non-zero label of ``max_distance + 1`` bits, and each such label ``v`` defines the mask of bits
    whose label has an odd dot product with ``v``. The labels of the differing bits span a proper subspace over GF(2),
    so some ``v`` is orthogonal to all of them. Unit vectors are assigned first so that every mask gets a free bit.
    """
    labels = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    labelled_bits = [(bit, labels[i % len(labels)]) for i, bit in enumerate(free_bits)]
    masks = {
        fixed_mask
        | sum(1 << bit for bit, label in labelled_bits if (label & v).bit_count() % 2)
        for v in labels
    }
    return sorted((mask + 2**63) % 2**64 - 2**63 for mask in masks)


def find_spanning_edges(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``root`` that preserve the near-duplicate graph's connected components.

    Buckets of up to ``bucket_rows`` fingerprints are compared pairwise within a task, which emits a spanning forest.
    Oversized buckets are split with new covering masks over their free bits. Each round halves the free bits, and since
    the fingerprints are distinct, no oversized bucket remains after a few rounds.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or bucket_rows < 2**max_distance:
        raise ValueError(
            f"max_distance must be 0 to {MAX_DISTANCE}, and bucket_rows at least 2 to that power"
        )
    entries = distinct_fingerprints.select(
        "fingerprint",
        F.explode(_long_array_literal(build_covering_masks(max_distance))).alias(
            "mask"
        ),
    )
    buckets = []
    while True:
        entries = entries.withColumn(
            "bucket", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_sizes = materialize(
            entries.groupBy(_BUCKET_KEY)
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        candidates = lookup_join(
            entries, bucket_sizes, _BUCKET_KEY, spread_by="fingerprint", how="inner"
        )
        is_oversized = F.col("size") > bucket_rows
        members = F.sort_array(F.collect_list("fingerprint")).alias("members")
        buckets.append(
            candidates.filter(~is_oversized)
            .groupBy(_BUCKET_KEY)
            .agg(members)
            .select("members")
        )
        masks_to_refine = [
            row.mask
            for row in bucket_sizes.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        ]
        if not masks_to_refine:
            break
        refined_masks = F.array(
            *(
                _long_array_literal(build_covering_masks(max_distance, mask))
                for mask in masks_to_refine
            )
        )
        refined_mask = F.explode(
            F.map_from_arrays(_long_array_literal(masks_to_refine), refined_masks)[
                F.col("mask")
            ]
        ).alias("mask")
        entries = materialize(
            candidates.filter(is_oversized)
            .select("fingerprint", refined_mask)
            .distinct()
        )
    build_forests = partial(_build_spanning_forests, max_distance=max_distance)
    return tasks.map_chunks(
        reduce(DataFrame.union, buckets), build_forests, "node bigint, root bigint"
    )


def _long_array_literal(values: list[int]) -> Column:
    return F.lit(np.array(values, np.int64))


def _build_spanning_forests(
    chunks: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[tuple]:
    for chunk in chunks:
        members = chunk["members"].flatten().to_numpy()
        bucket_sizes = chunk["members"].value_lengths().to_numpy()
        bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        roots = np.arange(len(members))
        left = np.arange(len(members))
        for offset in range(1, bucket_sizes.max()):
            left = left[left + offset < bucket_end[left]]
            matches = left[
                np.bitwise_count(
                    (members[left] ^ members[left + offset]).view(np.uint64)
                )
                <= max_distance
            ]
            union_components(roots, matches, matches + offset)
        is_non_root = roots != np.arange(len(members))
        yield members[is_non_root], members[roots[is_non_root]]
