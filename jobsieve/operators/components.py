"""Connected components by iterative graph contraction, with no limit on path length.

Each iteration gives the nodes pseudo-random priorities and merges every node into its top-priority neighbour.
This shrinks any graph, including long paths, by a constant factor in expectation, and it never adds
edges (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
Before each contraction, every task compresses paths within bounded chunks of edges, which avoids most
iterations: the loop ends once the remaining edges fit in a single chunk.
"""

from itertools import count
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from jobsieve.functions.vectorized import coalesce_batches, stars
from jobsieve.operators.joins import lookup_join
from jobsieve.sources.scratch import materialize

# Each task compresses paths over this many edges at a time, which bounds its memory use.
EDGES_PER_CHUNK = 1_000_000


def group_by_shared_keys(
    memberships: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Group nodes that are connected through shared keys, given rows of `node` and `key`.

    Returns `node` and `group`, the representative node of its component. Isolated nodes are
    omitted. The nodes of a key are connected to its smallest node rather than pairwise, so the
    cost of a hot key is linear in its number of nodes. `memberships` is read twice.
    """
    hubs = materialize(
        memberships.groupBy("key")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .where(col("hub") != col("last"))
        .drop("last")
    )
    edges = lookup_join(memberships, hubs, ["key"]).select(
        col("node").alias("a"), col("hub").alias("b")
    )
    return connected_components(edges, edges_per_chunk)


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Given edges between `a` and `b`, return each non-isolated `node` and its component as `group`."""
    contractions = []
    for seed in count():
        distinct_edges = materialize(
            edges.where(col("a") != col("b")).select("a", "b").distinct()
        )
        n_chunks = max(ceil(distinct_edges.count() / edges_per_chunk), 1)
        edges = materialize(
            _compress_paths(distinct_edges.coalesce(n_chunks), seed, edges_per_chunk)
        )
        if n_chunks == 1:
            break
        contractions.append(materialize(_select_best_neighbours(edges, seed)))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", contractions[-1], edges),
            "b",
            contractions[-1],
            edges,
        )
    components = edges.union(edges.select("b", "b").distinct()).toDF("node", "group")
    for contraction in reversed(contractions):
        components = _relabel_nodes(
            contraction, "group", materialize(components), contraction
        )
    return components


def _node_priority(column: str, seed: int) -> Column:
    return xxhash64(lit(seed), column)


def _select_best_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's `group` to the node with the lowest priority value among itself and its neighbours."""
    best_endpoint = when(
        _node_priority("a", seed) <= _node_priority("b", seed), col("a")
    ).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), best_endpoint.alias("group")
    )
    return endpoints.groupBy("node").agg(
        min_by("group", _node_priority("group", seed)).alias("group")
    )


def _relabel_nodes(
    df: DataFrame, column: str, node_mapping: DataFrame, count_on: DataFrame
) -> DataFrame:
    """Replace each node in `column` with the node it was merged into, if any."""
    targets = node_mapping.select(
        col("node").alias(column), col("group").alias("_target")
    )
    joined = lookup_join(df, targets, [column], "left", count_on)
    return joined.withColumn(column, coalesce("_target", column)).select(df.columns)


def _compress_paths(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Replace each chunk's paths with star graphs, preserving components without increasing the edge count."""
    ranked = edges.withColumns(
        {"rank_a": _node_priority("a", seed), "rank_b": _node_priority("b", seed)}
    )
    return ranked.mapInArrow(
        lambda batches: map(stars, coalesce_batches(batches, edges_per_chunk)),
        edges.schema.toNullable(),
    )
