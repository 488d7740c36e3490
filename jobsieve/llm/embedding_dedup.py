"""Near-duplicate detection for embeddings using a pivot-permutation index.

Based on Amato and Savino's metric inverted file (2008) and Tellez, Chavez and Navarro's shared-pivot counts
(2013). Each vector's signature lists its nearest pivots in order, and the vector is added to the inverted lists
of the first few. Vectors that share a list and enough pivots become candidate pairs, which are verified by cosine
similarity. There are no false positives, but a small fraction of true links is missed; see `measure_recall`.

Text embeddings often lie in a narrow cone, where a few pivots would be the nearest to every vector. Pivots are
therefore ranked relative to their centroid, and the number of lists per vector is calibrated on a sample.

Vectors within half the threshold angle of the same pivot are linked by the triangle inequality. They are counted
rather than compared, which avoids quadratic cost on large clusters of near-duplicates.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    exists,
    explode,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from jobsieve.llm.arrays import to_matrix
from jobsieve.llm.links import compare_in_tiles, assign_components
from jobsieve.llm.vector_search import is_finite_vector
from jobsieve.operators.joins import lookup_join
from jobsieve.sources.scratch import leaves_only_result, materialize, temporary_scratch

MIN_COSINE = 0.93

# Maximum number of vector-pivot similarities computed per batch.
_MAX_PRODUCTS_PER_BATCH = 1 << 21
_N_CALIBRATION_VECTORS = 512
_GROUP_COLUMNS = ["label", "width"]


@dataclass(frozen=True)
class IndexSettings:
    """Index tuning parameters. More lists per vector or fewer required shared pivots increase recall and cost."""

    signature_length: int = 16
    lists_per_vector: int = 5
    min_shared_pivots: int = 4
    # Calibration increases `signature_length` and `lists_per_vector` until pairs at the threshold reach this recall.
    trial_recall: float = 0.96
    # Pivots are sampled from the vectors. Their count targets lists of about `list_length`, within the bounds below.
    list_length: int = 256
    min_pivots: int = 256
    max_pivots: int = 16_384
    # Approximate maximum block size. Each tile holds two blocks of an inverted list.
    vectors_per_block: int = 512


@leaves_only_result
def embedding_classes(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link vectors with the same `label` whose `embedding` cosine similarity is at least `min_cosine`.

    Returns one row per `vec_id` with `n_links` (the number of directly linked vectors), `component_id` (the
    smallest id in its connected component) and `kept` (whether it has that id). Similarities use double precision.

    A vector has no links if its label is null, or if it is null, all zeros or has a null or non-finite
    element. Vectors of different dimensions are never linked, and identical vectors always are. Rows with a null
    id are dropped; for duplicate ids, the maximum valid row is used. Other columns are ignored, and empty input
    produces empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < settings.trial_recall <= 1):
        raise ValueError("min_cosine and trial_recall must be above 0 and at most 1")
    members, nodes = _deduplicate_vectors(vectors)
    pivots, settings = _fit_index(nodes, min_cosine, settings)
    indexed = materialize(
        _with_signatures(nodes, pivots, min_cosine, settings.signature_length)
    )
    entries = indexed.withColumn(
        "pivot", explode(F.slice("signature", 1, settings.lists_per_vector))
    )
    compare = partial(_find_linked_pairs, min_cosine=min_cosine, settings=settings)
    reports = compare_in_tiles(
        entries,
        [*_GROUP_COLUMNS, "pivot"],
        lit(1 / settings.vectors_per_block),
        compare,
    )
    components = assign_components(members, "vec_id", indexed, reports)
    return components.select(
        "vec_id",
        "n_links",
        "component_id",
        (col("vec_id") == col("component_id")).alias("kept"),
    )


def measure_recall(
    vectors: DataFrame,
    components: DataFrame,
    min_cosine: float = MIN_COSINE,
    n_probes: int = 1000,
) -> float:
    """Estimate the link recall of `components` against a brute-force search for `n_probes` sampled vectors."""
    with temporary_scratch(vectors.sparkSession):
        _, nodes = _deduplicate_vectors(vectors)
        probes = materialize(
            nodes.orderBy(xxhash64(lit("probe"), "node")).limit(n_probes)
        )
        count_links = partial(
            _count_true_links, probes=probes.toArrow(), min_cosine=min_cosine
        )
        n_true_links = (
            nodes.mapInArrow(count_links, "n_links bigint")
            .agg(F.sum("n_links"))
            .first()[0]
        )
        probe_results = components.join(
            probes.select(col("node").alias("vec_id")), "vec_id"
        )
        return (
            probe_results.agg(F.sum("n_links")).first()[0] / n_true_links
            if n_true_links
            else 1.0
        )


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the id-to-node mapping (null node for invalid rows) and one node per distinct label and vector."""
    is_valid = (
        col("label").isNotNull()
        & is_finite_vector("embedding")
        & exists("embedding", lambda x: x != 0)
    )
    content = F.max(
        when(is_valid, struct("label", size("embedding").alias("width"), "embedding"))
    )
    rows = (
        vectors.where(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(content.alias("content"))
    )
    # Give each invalid row a unique digest to avoid skew on a single join key.
    digest = struct(
        xxhash64("content"),
        F.hash("content"),
        when(col("content").isNull(), col("vec_id")),
    )
    rows = materialize(rows.withColumn("digest", digest))
    nodes = materialize(
        rows.where(col("content").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("n_copies"),
            F.max("content").alias("content"),
        )
    )
    members = lookup_join(
        rows.drop("content"), nodes.drop("content"), ["digest"], "left"
    )
    return members, nodes.select("node", "n_copies", "content.*")


def _fit_index(
    nodes: DataFrame, min_cosine: float, settings: IndexSettings
) -> tuple[np.ndarray, IndexSettings]:
    """Return pivots and calibrated settings, adding pivots to keep lists short as lists per vector increase."""
    max_group_size = (
        nodes.groupBy(_GROUP_COLUMNS).count().agg(F.max("count")).first()[0] or 0
    )

    def get_target_pivot_count(index_settings: IndexSettings) -> int:
        n_lists = (
            max_group_size
            * index_settings.lists_per_vector
            // index_settings.list_length
        )
        return min(max(n_lists, index_settings.min_pivots), index_settings.max_pivots)

    while True:
        n_candidates = get_target_pivot_count(settings)
        pivots, holdout = _fit_pivots(nodes, min_cosine, n_candidates)
        settings = _calibrate_settings(settings, pivots, holdout, min_cosine)
        if get_target_pivot_count(settings) == n_candidates:
            return pivots, settings


def _fit_pivots(
    nodes: DataFrame, min_cosine: float, n_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample unit vectors and return the pivots and a holdout set for calibration.

    Pivots are at least twice the threshold cosine distance apart; noise would dominate the ranking of closer ones.
    """
    sample = nodes.orderBy(xxhash64("node")).limit(
        n_candidates + _N_CALIBRATION_VECTORS
    )
    unit_vectors = _to_unit_vectors(sample.select("embedding").toArrow()["embedding"])
    n_pivots = 0
    for candidate in unit_vectors[:n_candidates]:
        if (unit_vectors[:n_pivots] @ candidate < 2 * min_cosine - 1).all():
            unit_vectors[n_pivots], n_pivots = candidate, n_pivots + 1
    return unit_vectors[:n_pivots], unit_vectors[n_candidates:]


def _calibrate_settings(
    settings: IndexSettings, pivots: np.ndarray, holdout: np.ndarray, min_cosine: float
) -> IndexSettings:
    """Increase the signature length and list count until synthetic neighbors of `holdout` reach the target recall.

    Each vector gets two neighbors: one offset in a random direction, and one in a direction in which the sample varies.
    """
    if len(holdout) < 3:
        return settings
    noise = np.random.default_rng(0).normal(size=holdout.shape)
    for offsets in (
        noise,
        np.roll(holdout, 1, axis=0) - np.roll(holdout, 2, axis=0) + 1e-6 * noise,
    ):
        orthogonal = _l2_normalize(
            offsets - (offsets * holdout).sum(axis=1, keepdims=True) * holdout
        )
        neighbors = min_cosine * holdout + sqrt(1 - min_cosine**2) * orthogonal
        while (
            _estimate_recall(holdout, neighbors, pivots, settings)
            < settings.trial_recall
        ):
            length, n_lists = (
                ceil(1.2 * n)
                for n in (settings.signature_length, settings.lists_per_vector)
            )
            settings = replace(
                settings, signature_length=length, lists_per_vector=n_lists
            )
    return settings


def _estimate_recall(
    vectors: np.ndarray,
    neighbors: np.ndarray,
    pivots: np.ndarray,
    settings: IndexSettings,
) -> float:
    signatures = (
        _compute_signatures(side, pivots, settings.signature_length).tolist()
        for side in (vectors, neighbors)
    )
    n_lists = settings.lists_per_vector
    min_shared = min(settings.min_shared_pivots, len(pivots))
    hits = [
        bool({*a[:n_lists]} & {*b[:n_lists]}) and len({*a} & {*b}) >= min_shared
        for a, b in zip(*signatures)
    ]
    return sum(hits) / len(hits)


def _with_signatures(
    nodes: DataFrame, pivots: np.ndarray, min_cosine: float, length: int
) -> DataFrame:
    """Add `signature` (nearest pivots in order) and `clique` (set if the first is within half the threshold angle)."""

    @arrow_udf("struct<signature: array<int>, cosine: double>")
    def nearest_pivots(embeddings: pa.Array) -> pa.Array:
        batch_size = max(_MAX_PRODUCTS_PER_BATCH // len(pivots), 1)
        starts = range(0, len(embeddings), batch_size)
        return pa.concat_arrays(
            [
                _find_nearest_pivots(embeddings[i : i + batch_size], pivots, length)
                for i in starts
            ]
        )

    is_close = col("nearest.cosine") > sqrt((1 + min_cosine) / 2) + 1e-9
    clique = when(is_close, xxhash64(*_GROUP_COLUMNS, col("nearest.signature")[0]))
    with_nearest = nodes.withColumn("nearest", nearest_pivots("embedding"))
    return with_nearest.select(
        *nodes.columns, "nearest.signature", clique.alias("clique")
    )


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = to_matrix(embeddings).astype(np.float64)
    return _l2_normalize(vectors / np.abs(vectors).max(axis=1, keepdims=True))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_dims = min(left.shape[1], right.shape[1])
    return left[:, :n_dims] @ right[:, :n_dims].T


def _compute_signatures(
    unit_vectors: np.ndarray, pivots: np.ndarray, length: int
) -> np.ndarray:
    """Return the indices of each vector's nearest pivots, ordered by angle measured from the pivot centroid."""
    centroid = pivots.mean(axis=0)
    length = min(length, len(pivots))
    centered_pivots = _l2_normalize(pivots - centroid)
    distances = centered_pivots @ centroid - _cosine_similarities(
        unit_vectors, centered_pivots
    )
    nearest = np.argpartition(distances, length - 1, axis=1)[:, :length]
    return np.take_along_axis(
        nearest, np.argsort(np.take_along_axis(distances, nearest, 1), axis=1), 1
    )


def _find_nearest_pivots(
    embeddings: pa.Array, pivots: np.ndarray, length: int
) -> pa.Array:
    unit_vectors = _to_unit_vectors(embeddings)
    nearest = _compute_signatures(unit_vectors, pivots, length)
    n_dims = min(unit_vectors.shape[1], pivots.shape[1])
    cosines = (unit_vectors[:, :n_dims] * pivots[nearest[:, 0], :n_dims]).sum(axis=1)
    signatures = pa.FixedSizeListArray.from_arrays(
        nearest.ravel(), nearest.shape[1]
    ).cast(pa.list_(pa.int32()))
    return pa.StructArray.from_arrays([signatures, cosines], ["signature", "cosine"])


def _find_linked_pairs(
    tile: pa.Table, is_open: np.ndarray, min_cosine: float, settings: IndexSettings
) -> np.ndarray:
    """Return a mask of linked pairs. A pair that shares several lists is only compared in that of the lowest pivot."""
    signatures = to_matrix(tile["signature"])
    indexed_pivots = signatures[:, : settings.lists_per_vector]
    shares_earlier_list = (
        _count_shared_pivots(indexed_pivots, indexed_pivots < tile["pivot"][0].as_py())
        > 0
    )
    n_shared = _count_shared_pivots(signatures, np.ones(signatures.shape, bool))
    is_candidate = (
        is_open
        & ~shares_earlier_list
        & (n_shared >= min(settings.min_shared_pivots, signatures.shape[1]))
    )
    rows = np.flatnonzero(is_candidate.any(axis=1))
    cols = np.flatnonzero(is_candidate.any(axis=0))
    unit_vectors = _to_unit_vectors(tile["embedding"])
    is_candidate[np.ix_(rows, cols)] &= (
        _cosine_similarities(unit_vectors[rows], unit_vectors[cols]) >= min_cosine
    )
    return is_candidate


def _count_shared_pivots(signatures: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of rows, considering only those selected by `mask`."""
    pivots, columns = np.unique(signatures[mask], return_inverse=True)
    incidence = np.zeros((len(signatures), len(pivots)), np.float32)
    incidence[np.nonzero(mask)[0], columns] = 1
    return incidence @ incidence.T


def _count_true_links(
    batches: Iterable[pa.RecordBatch], probes: pa.Table, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    probe_vectors = _to_unit_vectors(probes["embedding"])
    for batch in batches:
        for nodes in pa.table(batch).to_batches(
            max(_MAX_PRODUCTS_PER_BATCH // len(probes), 1)
        ):
            same = {
                name: np.array(nodes[name])[:, None] == np.array(probes[name])
                for name in (*_GROUP_COLUMNS, "node")
            }
            is_similar = (
                _cosine_similarities(
                    _to_unit_vectors(nodes["embedding"]), probe_vectors
                )
                >= min_cosine
            )
            is_link = is_similar & same["label"] & same["width"] | same["node"]
            n_links = (
                nodes["n_copies"].to_numpy() @ is_link.sum(axis=1) - same["node"].sum()
            )
            yield pa.record_batch({"n_links": [n_links]})
