"""Shared helpers for similarity joins: tiled pairwise comparison within buckets, and connected components.

A `node` represents `n_copies` identical rows and is identified by their smallest id. Nodes with the same
non-null `clique` are already known to be linked, so they are counted rather than compared. Pairs are
never shuffled: for each node, a tile emits only its link count and one node in the same component.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from jobsieve.functions.vectorized import connected_component_labels
from jobsieve.operators.components import connected_components
from jobsieve.operators.joins import lookup_join
from jobsieve.sources.scratch import materialize

# Takes a tile's rows and a square mask of candidate pairs, and returns the mask of linked pairs.
PairComparator = Callable[[pa.Table, np.ndarray], np.ndarray]

_LINK_REPORT_SCHEMA = "node bigint, n_links bigint, reaches bigint"


def compare_in_tiles(
    entries: DataFrame,
    bucket_cols: Sequence[str],
    load: Column,
    compare: PairComparator,
) -> DataFrame:
    """Apply `compare` to each pair of nodes that share a bucket but not a clique, once per bucket.

    `load` is the fraction of a block that an entry occupies. Oversized buckets are split into multiple
    blocks and each tile holds two of them, so task size stays bounded regardless of bucket skew.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        return _build_link_report(tile, compare(tile, _candidate_pair_mask(tile)))

    return (
        _assign_tiles(entries, bucket_cols, load)
        .groupBy(*bucket_cols, "low", "high")
        .applyInArrow(compare_tile, _LINK_REPORT_SCHEMA)
    )


def assign_components(
    members: DataFrame, id_column: str, nodes: DataFrame, reports: DataFrame
) -> DataFrame:
    """Add `component_id` and `n_links` to `members`, whose `node` and `n_copies` are null for rows without a node."""
    reports = materialize(reports.unionByName(_build_clique_reports(nodes)))
    node_labels = connected_components(
        reports.select(col("node").alias("a"), col("reaches").alias("b"))
    )
    linked_nodes = materialize(
        reports.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(node_labels, "node")
    )
    component_ids = linked_nodes.groupBy("group").agg(
        F.min("node").alias("component_id")
    )
    components = materialize(
        lookup_join(linked_nodes, component_ids, ["group"]).drop("group")
    )
    return lookup_join(members, components, ["node"], "left").withColumns(
        {
            "component_id": coalesce("component_id", "node", id_column),
            "n_links": zeroifnull("n_links") + zeroifnull(col("n_copies") - 1),
        }
    )


def _assign_tiles(
    entries: DataFrame, bucket_cols: Sequence[str], load: Column
) -> DataFrame:
    """Assign each entry to a `block` and replicate it to every tile (`low`, `high`) that contains that block.

    In an oversized bucket, the largest clique gets the last blocks, which are not paired with each other.
    """
    clique_load = when(col("clique").isNotNull(), col("load"))
    bucket_stats = (
        entries.groupBy(*bucket_cols, "clique")
        .agg(F.sum(load).alias("load"), count("*").alias("n_nodes"))
        .groupBy(*bucket_cols)
        .agg(
            F.sum("load").alias("total"),
            F.max(clique_load).alias("main_load"),
            max_by("clique", clique_load).alias("main_clique"),
            F.sum(when(col("clique").isNull(), col("n_nodes")).otherwise(1)).alias(
                "n_parties"
            ),
        )
    )
    is_oversized = col("total") > 1
    main_clique_load = zeroifnull(when(is_oversized, col("main_load")))
    layout = bucket_stats.where(col("n_parties") > 1).select(
        *bucket_cols,
        when(is_oversized, col("main_clique")).alias("main_clique"),
        greatest(ceil(col("total") - main_clique_load), lit(1)).alias("n_open"),
        ceil(main_clique_load).alias("n_closed"),
    )
    n_regular_blocks = col("n_open")
    n_clique_blocks = col("n_closed")
    node_hash = xxhash64("node")
    in_main_clique = col("clique") == col("main_clique")
    block = when(
        in_main_clique, n_regular_blocks + pmod(node_hash, n_clique_blocks)
    ).otherwise(pmod(node_hash, n_regular_blocks))
    paired_blocks = sequence(
        lit(0),
        when(in_main_clique, n_regular_blocks).otherwise(
            n_regular_blocks + n_clique_blocks
        )
        - 1,
    )
    return (
        lookup_join(entries, materialize(layout), bucket_cols)
        .select(
            *entries.columns,
            block.alias("block"),
            explode(paired_blocks).alias("partner"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )


def _candidate_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return an upper-triangular mask of the row pairs to compare in this tile."""
    blocks = tile["block"].to_numpy()
    cliques = tile["clique"].fill_null(0).to_numpy()
    in_clique = tile["clique"].is_valid().to_numpy()
    same_clique = (cliques[:, None] == cliques) & in_clique[:, None] & in_clique
    belongs_to_tile = (blocks[:, None] != blocks) | (tile["low"][0] == tile["high"][0])
    return np.triu(belongs_to_tile & ~same_clique, 1)


def _build_link_report(tile: pa.Table, is_link: np.ndarray) -> pa.Table:
    nodes = tile["node"].to_numpy()
    n_links = (is_link | is_link.T) @ tile["n_copies"].to_numpy()
    representatives = nodes[
        connected_component_labels(*np.nonzero(is_link), len(nodes))
    ]
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "n_links": n_links[has_links],
            "reaches": representatives[has_links],
        }
    )


def _build_clique_reports(nodes: DataFrame) -> DataFrame:
    members = nodes.where(col("clique").isNotNull()).select(
        "clique", "node", "n_copies"
    )
    cliques = members.groupBy("clique").agg(
        F.sum("n_copies").alias("n_rows"), F.min("node").alias("reaches")
    )
    n_links = col("n_rows") - col("n_copies")
    return lookup_join(members, materialize(cliques), ["clique"]).select(
        "node", n_links.alias("n_links"), "reaches"
    )
