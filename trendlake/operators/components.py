"""Connected components of a graph."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.bundles import map_bundles
from trendlake.operators.skew import salted_join
from trendlake.operators.slices import Slices
from trendlake.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its component.

    ``input_edges`` point from a ``node`` to a smaller ``root``. Bounded ranges of edges are first flattened within
    tasks. Components that span ranges are then merged by the alternating large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), which converge in a few iterations even on long
    chains. Each step is an aggregation and a salted join, which avoids collecting a node's neighbours in one task.
    """
    input_edges = materialize(input_edges.distinct()).withColumn("graph", F.lit(0))
    slices = Slices(input_edges, ["graph"], ["node", "root"])
    edges = materialize(
        map_bundles(
            slices,
            [slices.tag(input_edges)],
            _flatten_edges,
            input_edges.select("node", "root").schema,
        )
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place, compressing paths so every element points to its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _flatten_edges(edges: pa.Table) -> pa.Table:
    nodes = (
        pa.chunked_array([*edges["node"].chunks, *edges["root"].chunks]).unique().sort()
    )
    roots = np.arange(len(nodes))
    union_components(
        roots,
        *(
            pc.index_in(edges[endpoint], nodes).to_numpy()
            for endpoint in ("node", "root")
        ),
    )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes.take(non_roots), "root": nodes.take(roots[non_roots])}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one edge and never appears as a ``root``."""
    endpoints = edges.select("node", F.lit(1).alias("own")).union(
        edges.select("root", F.lit(0))
    )
    return (
        endpoints.groupBy("node")
        .agg(F.sum("own").alias("own"), F.count("*").alias("n"))
        .filter("own > 0 AND n > 1")
        .isEmpty()
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_neighbours, ["root"], spread_by="node", how="left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = salted_join(
        edges, _get_min_neighbours(edges), ["node"], spread_by="root", how="inner"
    )
    return joined.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()
