"""Find coins with correlated price returns.

Each coin is represented by a short vector of returns. Vectors are split into tiles and compared by matrix
multiplication within tasks, so only matching pairs produce rows and each task holds at most two tiles.
"""

import math
from collections.abc import Iterator
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from trendlake.functions.clock import EPOCH, MICROS_PER_SECOND, floor_div
from trendlake.functions.once import evaluate_once, with_column_once
from trendlake.operators.bundles import column_to_numpy, sort_table
from trendlake.operators.components import connected_components, union_components
from trendlake.operators.slices import get_slice_rows
from trendlake.operators.trends import filter_priced_candles
from trendlake.session import materialize
from trendlake.settings import Strategy

# Maximum LSH false negative probability for a pair at the threshold, and for one ten times closer to correlation 1.
MISS_AT_THRESHOLD, MISS_WHEN_CLOSE = 1e-4, 1e-12
_ROWS_PER_VECTOR = 25  # weight of one vector, in rows, when sizing tasks
_MATMUL_BLOCK_ROWS = 512
_MIN_BITS, _VECTORS_PER_BUCKET = 4, 1000
_RINGS_PER_LINK, _MAX_RINGS = 4, 256


def build_return_vectors(
    candles: DataFrame, as_of: datetime, length: int, strategy: Strategy
) -> DataFrame:
    """Build a vector of each quote's last ``length`` log ``returns`` from candles completed by ``as_of``.

    Quotes with a missing candle or constant returns are excluded because their correlation is undefined.
    """
    period = timedelta(seconds=strategy.period)
    last_start = as_of - (as_of - EPOCH) % period - period
    is_aligned = F.unix_micros("timestamp") % (strategy.period * MICROS_PER_SECOND) == 0
    returns = F.zip_with(
        F.slice("prices", 2, length),
        F.slice("prices", 1, length),
        lambda curr, prev: F.log(curr / prev),
    )
    return (
        filter_priced_candles(candles, strategy)
        .filter(
            F.col("timestamp").between(last_start - length * period, last_start)
            & is_aligned
        )
        .groupBy("quote")
        .agg(
            F.sort_array(F.collect_list(F.struct("timestamp", "average")))[
                "average"
            ].alias("prices")
        )
        .filter(F.size("prices") == length + 1)
        .select("quote", returns.alias("returns"))
        .filter(F.array_min("returns") < F.array_max("returns"))
    )


def find_correlated_pairs(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of quotes whose correlation is at least ``threshold``, with the exact correlation.

    Uses random hyperplane locality-sensitive hashing (Charikar, 2002) to compare only quotes that share a bucket.
    The band count is chosen to satisfy ``MISS_AT_THRESHOLD`` and ``MISS_WHEN_CLOSE`` for any number of quotes.
    """
    vectors = materialize(vectors)
    bits = math.ceil(
        math.log2(max(vectors.count() / _VECTORS_PER_BUCKET, 2**_MIN_BITS))
    )
    bands = max(
        _required_band_count(bits, threshold, MISS_AT_THRESHOLD),
        _required_band_count(bits, 1 - (1 - threshold) / 10, MISS_WHEN_CLOSE),
    )

    def add_lsh_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            unit_vectors = _normalize_rows(batch["returns"])
            hyperplanes = np.random.default_rng(0).standard_normal(
                (unit_vectors.shape[1], bands * bits)
            )
            hashes = (unit_vectors @ hyperplanes > 0).reshape(
                len(unit_vectors), bands, bits
            ) @ (1 << np.arange(bits))
            yield batch.append_column(
                "buckets", pa.array(list(hashes * bands + np.arange(bands)))
            )

    def find_pairs_in_tiles(tiles: pa.Table) -> pa.Table:
        tiles = sort_table(tiles, ["quote"])
        earlier_buckets = _to_matrix(tiles["buckets"])[
            :, : tiles["bucket"][0].as_py() % bands
        ]
        pair_tables = []
        for a, b, correlation in _iter_correlated_pairs(tiles, threshold):
            # Deduplicate across bands by emitting a pair only for the first band in which it collides.
            is_first = (earlier_buckets[a] != earlier_buckets[b]).all(axis=1)
            quotes = {
                "quote_a": tiles["quote"].take(a[is_first]),
                "quote_b": tiles["quote"].take(b[is_first]),
            }
            pair_tables.append(
                pa.table(
                    quotes | {"correlation": np.minimum(correlation[is_first], 1.0)}
                )
            )
        return pa.concat_tables(pair_tables)

    hashed = vectors.mapInArrow(
        add_lsh_buckets, "quote string, returns array<double>, buckets array<bigint>"
    )
    return _group_tile_pairs(
        hashed.withColumn("bucket", F.explode("buckets"))
    ).applyInArrow(
        find_pairs_in_tiles, "quote_a string, quote_b string, correlation double"
    )


def find_correlated_groups(vectors: DataFrame, threshold: float) -> DataFrame:
    """Group quotes into connected components, where an edge is a correlation of at least ``threshold``.

    LSH could miss edges, so tile pairs are pruned only by an exact bound. Each tile pair emits only a spanning forest
    of its edges, so it yields no more edges than coins even when many coins are identical.
    """
    vectors = materialize(vectors)

    def build_spanning_forest(tiles: pa.Table) -> pa.Table:
        tiles = sort_table(tiles, ["quote"])
        roots = np.arange(len(tiles))
        for a, b, _ in _iter_correlated_pairs(tiles, threshold):
            union_components(roots, a, b)
        non_roots = np.flatnonzero(roots != np.arange(len(tiles)))
        return pa.table(
            {
                "node": tiles["quote"].take(non_roots),
                "root": tiles["quote"].take(roots[non_roots]),
            }
        )

    edges = _group_tile_pairs_by_angle(vectors, threshold).applyInArrow(
        build_spanning_forest, "node string, root string"
    )
    components = connected_components(edges)
    group_sizes = components.groupBy(F.col("root").alias("group_quote")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        vectors.join(components.withColumnRenamed("node", "quote"), "quote", "left")
        .select("quote", F.coalesce("root", "quote").alias("group_quote"))
        .join(group_sizes, "group_quote", "left")
        .select(
            "quote",
            "group_quote",
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _required_band_count(bits: int, correlation: float, max_miss_prob: float) -> int:
    """Return how many LSH bands of ``bits`` bits keep the false negative probability within ``max_miss_prob``."""
    collision_prob = (1 - math.acos(correlation) / math.pi) ** bits
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(max_miss_prob) / math.log1p(-collision_prob))
    )


def _tile_size(vectors: DataFrame) -> int:
    return max(get_slice_rows(vectors.sparkSession) // _ROWS_PER_VECTOR, 8)


def _group_tile_pairs(vectors: DataFrame) -> GroupedData:
    """Split each ``bucket`` into tiles and group by tile pair, including each tile paired with itself."""
    tile_counts = vectors.groupBy("bucket").agg(
        F.ceil(F.count("*") / _tile_size(vectors)).alias("tiles")
    )
    tiled = vectors.join(tile_counts, "bucket").withColumn(
        "tile", F.pmod(F.xxhash64("quote"), "tiles")
    )
    return _replicate_to_tile_pairs(tiled, F.lit(0), F.col("tiles") - 1).groupBy(
        "bucket", "low", "high"
    )


def _group_tile_pairs_by_angle(vectors: DataFrame, threshold: float) -> GroupedData:
    """Tile vectors by their angle to the market vector and group by the tile pairs that may contain an edge.

    Correlation is the cosine of an angle. By the triangle inequality, two coins whose angles to the market differ by
    more than ``acos(threshold)`` cannot share an edge. Angles are binned into a bounded number of rings.
    """
    mean = F.aggregate("returns", F.lit(0.0), _add) / F.size("returns")
    vectors = with_column_once(
        vectors,
        "centred",
        evaluate_once(mean, lambda avg: F.transform("returns", lambda x: x - avg)),
    )
    vectors = vectors.withColumn(
        "norm", F.sqrt(_dot(F.col("centred"), F.col("centred")))
    )
    sums = (
        vectors.select("norm", F.posexplode("centred"))
        .groupBy("pos")
        .agg(F.sum(F.try_divide("col", "norm")))
    )
    market_vector = np.array([total or 0.0 for _, total in sorted(sums.collect())])
    cosine = F.try_divide(
        _dot(F.col("centred"), F.lit(market_vector)),
        F.col("norm") * float(np.linalg.norm(market_vector)),
    )
    # Widen the rings slightly to allow for floating-point error.
    ring_width = max(
        math.acos(threshold) / _RINGS_PER_LINK + 1e-6, math.pi / _MAX_RINGS
    )
    ring = F.floor(
        F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0))) / ring_width
    ).cast("int")
    binned = vectors.select("quote", "returns", ring.alias("ring"))

    ring_counts = dict(binned.groupBy("ring").count().collect())
    tile_size = _tile_size(vectors)
    offsets = np.cumsum(
        [
            ring_counts.get(ring, 0)
            for ring in range(-_RINGS_PER_LINK - 1, _MAX_RINGS + _RINGS_PER_LINK + 2)
        ]
    )

    def get_ring_offset(ring_delta: int) -> Column:
        return F.get(F.lit(offsets), F.col("ring") + _RINGS_PER_LINK + ring_delta)

    position = get_ring_offset(0) + F.pmod(
        F.xxhash64("quote"), get_ring_offset(1) - get_ring_offset(0)
    )
    min_position = get_ring_offset(-_RINGS_PER_LINK)
    max_position = get_ring_offset(_RINGS_PER_LINK + 1) - 1
    tiled = binned.withColumn("tile", floor_div(position, tile_size))
    return _replicate_to_tile_pairs(
        tiled, floor_div(min_position, tile_size), floor_div(max_position, tile_size)
    ).groupBy("low", "high")


def _replicate_to_tile_pairs(
    tiled: DataFrame, first_tile: Column, last_tile: Column
) -> DataFrame:
    """Replicate each vector per partner tile from ``first_tile`` to ``last_tile``, keyed by ``low`` and ``high``."""
    replicated = tiled.withColumn(
        "partner", F.explode(F.sequence(first_tile, last_tile))
    )
    pair_key = {
        "low": F.least("tile", "partner"),
        "high": F.greatest("tile", "partner"),
    }
    return replicated.withColumns(pair_key).drop("partner")


def _add(one: Column, other: Column) -> Column:
    return one + other


def _dot(one: Column, other: Column) -> Column:
    return F.aggregate(
        F.zip_with(one, other, lambda left, right: left * right), F.lit(0.0), _add
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _normalize_rows(returns: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Mean-centre and L2-normalize each row so that dot products are Pearson correlations."""
    values = _to_matrix(returns)
    centred = values - values.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _iter_correlated_pairs(
    tiles: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices ``a < b`` and correlations that meet ``threshold`` in a tile pair, one block at a time."""
    unit_vectors = _normalize_rows(tiles["returns"])
    tile_ids = column_to_numpy(tiles, "tile")
    left, right = (
        np.flatnonzero(tile_ids == column_to_numpy(tiles, name))
        for name in ("low", "high")
    )
    right_matrix = unit_vectors[right].T
    for block in np.array_split(left, len(left) // _MATMUL_BLOCK_ROWS + 1):
        correlations = unit_vectors[block] @ right_matrix
        rows, columns = np.nonzero(correlations >= threshold)
        a, b = block[rows], right[columns]
        is_unique = (tile_ids[a] != tile_ids[b]) | (a < b)
        yield np.minimum(a, b)[is_unique], np.maximum(a, b)[is_unique], correlations[
            rows, columns
        ][is_unique]
