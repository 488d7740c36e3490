"""Exact top-k inner product search over vector-approximation files (VA-files).

Based on Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search Methods in
High-Dimensional Spaces", 1998. Each block of vectors has its own quantization grid, and each vector stores its cell
index in every dimension. A search scans the cells to bound the inner products, then scores exact vectors in
descending order of upper bound until no remaining vector can enter the top k. Vector blocks and query batches are
cogrouped into tiles of bounded size, so neither side has to fit in a single task.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from jobsieve.llm.arrays import to_matrix
from jobsieve.operators.joins import get_parallelism
from jobsieve.operators.ordering import top_per_group
from jobsieve.sources.scratch import materialize

CELL_BITS = 6
MAX_BLOCK_ROWS = 16_384

_MIN_BLOCK_ROWS = 512
_QUERIES_PER_BATCH = 64
_BLOCK_SCHEMA = (
    "block bigint, ids array<bigint>, marks array<double>, cells binary, vectors binary"
)
_INT64_INFO = np.iinfo(np.int64)


def is_finite_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all of its components are non-null and finite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(is_finite, lit(False))


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to the integer floor(`scale` * x). Returns null unless `is_finite_vector` holds."""
    return when(
        is_finite_vector(vector),
        transform(vector, lambda x: floor(x.cast("double") * scale)),
    )


def build_approximations(
    vectors: DataFrame, bits: int = CELL_BITS, block_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Build the VA-file from the integer `vector` of each `vec_id`, one row per block. It can be saved as Parquet.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the greatest
    vector. Other columns are ignored.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be between 1 and 8")

    def approximate(block: pa.Table) -> pa.Table:
        return _quantize_block(block, 1 << bits)

    n_rows = vectors.count()
    n_blocks = max(
        ceil(n_rows / block_rows),
        min(get_parallelism(vectors), n_rows // _MIN_BLOCK_ROWS),
        1,
    )
    return materialize(
        _assign_vector_groups(vectors, "block", n_blocks)
        .groupBy("block")
        .applyInArrow(approximate, _BLOCK_SCHEMA)
    )


def search_top_k(
    approximations: DataFrame,
    queries: DataFrame,
    k: int,
    batch_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Return the `k` highest inner products for each query as `query_id`, `rank`, `vec_id` and `score`.

    Queries have the same schema as the indexed vectors. The vector with the query's own id is excluded, and ties are
    broken by the smaller id. A query with fewer than `k` candidates gets fewer rows, and the result is empty if there
    are no queries or no vectors. Missing components are treated as 0, and scores are clamped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search(block: pa.Table, batch: pa.Table) -> pa.Table:
        return _search_tile(block, batch, k)

    n_batches = max(ceil(queries.count() / batch_rows), 1)
    n_blocks = (approximations.agg(F.max("block")).first()[0] or 0) + 1
    blocks = approximations.withColumn("batch", _explode_range(n_batches)).groupBy(
        "block", "batch"
    )
    batches = (
        _assign_vector_groups(queries, "batch", n_batches)
        .withColumn("block", _explode_range(n_blocks))
        .groupBy("block", "batch")
    )
    candidates = blocks.cogroup(batches).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    top_k = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


class ApproximationBlock:
    """Executor-side view of one block (row) of the VA-file."""

    def __init__(self, block: pa.Table):
        self.ids = block["ids"][0].values.to_numpy()
        self._vectors = np.frombuffer(block["vectors"][0].as_buffer(), "<i8").reshape(
            len(self.ids), -1
        )
        self.width = self._vectors.shape[1]
        cells = (
            np.frombuffer(block["cells"][0].as_buffer(), np.uint8)
            .reshape(self._vectors.shape)
            .astype(np.intp)
        )
        boundaries = block["marks"][0].values.to_numpy().reshape(-1, self.width)
        dimensions = np.arange(self.width)
        low = boundaries[cells, dimensions]
        high = boundaries[cells + 1, dimensions]
        self._largest = np.abs(boundaries).max(axis=0)
        # Pad the cells by a margin well above any floating-point rounding error.
        self._centres = (low + high) / 2
        self._radii = (high - low) / 2 + 1e-9 * (np.abs(low) + np.abs(high))

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the score of each query-vector pair, using only the cells."""
        queries = queries.astype(np.float64)
        estimate = queries @ self._centres.T
        margin = np.abs(queries) @ self._radii.T
        return np.clip(estimate - margin, _INT64_INFO.min, _INT64_INFO.max), np.clip(
            estimate + margin, _INT64_INFO.min, _INT64_INFO.max
        )

    def best(
        self,
        query_id: int,
        query: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return the query's top k as a two-row array of ids and scores, pruning with its score bounds."""
        candidates = np.flatnonzero(self.ids != query_id)
        if len(candidates) > k:
            candidates = candidates[
                upper[candidates] >= np.partition(lower[candidates], -k)[-k]
            ]
        pending = candidates[np.argsort(-upper[candidates])]
        top_k, n_to_read = np.empty((2, 0), np.int64), k
        while len(pending) and (
            top_k.shape[1] < k or upper[pending[0]] >= top_k[1, -1]
        ):
            rows = pending[:n_to_read]
            pending = pending[n_to_read:]
            top_k = np.hstack([top_k, [self.ids[rows], self.exact_scores(query, rows)]])
            top_k = top_k[:, np.lexsort((top_k[0], ~top_k[1]))[:k]]
            n_to_read = 2 * n_to_read
        return top_k

    def exact_scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if np.abs(query.astype(np.float64)) @ self._largest < _INT64_INFO.max / 2:
            return self._vectors[rows] @ query
        unclamped_scores = self._vectors[rows].astype(object) @ query.astype(object)
        return np.clip(unclamped_scores, _INT64_INFO.min, _INT64_INFO.max).astype(
            np.int64
        )


def _explode_range(n: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n - 1).cast("long")))


def _assign_vector_groups(
    vectors: DataFrame, group_col: str, n_groups: int
) -> DataFrame:
    """Drop invalid vectors, deduplicate by id, and assign each vector to a group by hashing its id."""
    is_valid = col("vec_id").isNotNull() & is_finite_vector("vector")
    grouped_by_id = vectors.where(is_valid).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    max_vector = F.max(col("vector").cast("array<bigint>")).alias("vector")
    return grouped_by_id.agg(max_vector).withColumn(
        group_col, pmod(xxhash64("vec_id"), n_groups)
    )


def _quantize_block(block: pa.Table, n_cells: int) -> pa.Table:
    """Quantize each dimension at its quantiles, so that its cells hold roughly equal numbers of vectors."""
    vectors = to_matrix(block["vector"])
    boundaries = np.sort(vectors, axis=0)[
        np.linspace(0, len(vectors) - 1, n_cells + 1).round().astype(int)
    ]
    cells = np.stack(
        [
            np.searchsorted(splits, column)
            for splits, column in zip(boundaries[1:-1].T, vectors.T)
        ],
        axis=1,
    )
    return pa.table(
        {
            "block": block["block"][:1],
            "ids": [block["vec_id"].to_numpy()],
            "marks": [boundaries.astype(np.float64).ravel()],
            "cells": [cells.astype(np.uint8).tobytes()],
            "vectors": [vectors.astype("<i8").tobytes()],
        }
    )


def _search_tile(blocks: pa.Table, batch: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(blocks) and len(batch):
        block = ApproximationBlock(blocks)
        for chunk in batch.to_batches(_QUERIES_PER_BATCH):
            queries = to_matrix(chunk["vector"], block.width)
            for query_id, query, lower, upper in zip(
                chunk["vec_id"].to_numpy(), queries, *block.bounds(queries)
            ):
                top_k = block.best(query_id, query, lower, upper, k)
                results.append(np.vstack([np.full(top_k.shape[1], query_id), top_k]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])
