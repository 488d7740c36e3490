"""K-means clustering of integer vectors using native Spark expressions.

Each iteration inlines the centroids into the query plan as array literals. `zip_with` and `aggregate` compute the
distance to each centroid, `array_min` over (distance, cluster ID) structs selects the nearest, and per-component
sums update the centroids. An iteration is therefore one scan with no Python UDFs, and shuffles one row per task and
cluster regardless of skew. All arithmetic is on integers, so the result does not depend on row or task order.

The squared distance is computed as |x|^2 + |c|^2 - 2 * dot(x, c). This takes one operation per component instead of
three in `zip_with`, which Spark interprets. |x|^2 is the same for all centroids, so it is added only for the nearest.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    concat,
    expr,
    lit,
    sha2,
    size,
    try_sum,
)

from jobsieve.llm.vector_search import quantize
from jobsieve.sources.scratch import materialize

# Centroids are collected to the driver and inlined into the query plan, so their total component count is capped.
MAX_CENTROID_COMPONENTS = 1 << 20
# The squared distance between two integer vectors with at most this L2 norm fits in a 64-bit integer.
MAX_VECTOR_NORM = 1.5e9

Centroids = Sequence[Sequence[int]]


class Clustering(NamedTuple):
    """A k-means result: the final `centroids` indexed by cluster ID, and the cluster assignments in `members`."""

    centroids: Centroids
    members: DataFrame


def cluster_embeddings(
    embeddings: DataFrame,
    n_clusters: int,
    width: int,
    scale: int = 1024,
    n_rounds: int = 10,
    seed: int = 0,
) -> Clustering:
    """Run k-means on `embedding` vectors of dimension `width`, quantizing each component x to floor(`scale` * x).

    `members` contains `vec_id`, `cluster`, the squared `distance` to the centroid, and the per-cluster and overall
    sums of those distances, `cluster_inertia` and `inertia`. A sum that overflows 64 bits is null.

    Rows are dropped if the ID is null or if the vector is null, has the wrong dimension, has a scaled norm above
    `MAX_VECTOR_NORM`, or contains a null or non-finite component. Rows are not deduplicated. Distance ties go to the
    lowest cluster ID, and an empty cluster keeps its centroid. With fewer than `n_clusters` vectors, there are as
    many clusters as vectors; empty input produces no clusters. Other columns are ignored.
    """
    if min(n_clusters, width, scale) < 1 or n_rounds < 0:
        raise ValueError(
            "n_clusters, width and scale must be positive, and n_rounds not negative"
        )
    if n_clusters * width > MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"n_clusters times width must be at most {MAX_CENTROID_COMPONENTS}"
        )
    vectors = materialize(to_integer_vectors(embeddings, width, scale))
    centroids = _init_centroids(vectors, n_clusters, seed)
    for _ in range(n_rounds if centroids else 0):
        centroids, previous_centroids = _update_centroids(centroids, vectors), centroids
        if centroids == previous_centroids:
            break
    return Clustering(
        centroids,
        _with_inertia(materialize(assign_clusters(vectors, centroids).drop("vector"))),
    )


def to_integer_vectors(embeddings: DataFrame, width: int, scale: int) -> DataFrame:
    """Return `vec_id` and the quantized `vector` for rows that are valid input to `cluster_embeddings`."""
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    is_valid = (size("embedding") == width) & (
        squared_norm < (MAX_VECTOR_NORM / scale) ** 2
    )
    valid_df = embeddings.where(col("vec_id").isNotNull() & is_valid)
    return valid_df.select("vec_id", quantize("embedding", scale).alias("vector"))


def assign_clusters(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest `cluster` and the squared `distance` to its centroid to the output of `to_integer_vectors`."""
    # Rebuilt every iteration, so use a SQL string: it takes one JVM call where the Column API would take thousands.
    candidates = (
        f"struct({_partial_distance_sql(centroid)}, {cluster})"
        for cluster, centroid in enumerate(centroids)
    )
    nearest = array_min(
        expr(_array_sql(candidates)).cast("array<struct<beyond: bigint, cluster: int>>")
    )
    distance = aggregate(
        "vector", col("nearest.beyond"), lambda acc, x: acc + x * x
    ).alias("distance")
    return vectors.withColumn("nearest", nearest).select(
        "vec_id", "vector", "nearest.cluster", distance
    )


def _partial_distance_sql(centroid: Sequence[int]) -> str:
    """Build the SQL for a vector's squared distance to `centroid`, minus the vector's own squared norm."""
    products = f"zip_with(vector, {_array_sql(f'{-2 * component}L' for component in centroid)}, (x, y) -> x * y)"
    squared_norm = sum(component * component for component in centroid)
    return (
        f"aggregate({products}, {squared_norm}L, (total, product) -> total + product)"
    )


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def _init_centroids(vectors: DataFrame, n_clusters: int, seed: int) -> Centroids:
    """Sample the vectors with the lowest ID hashes, so that initialization does not depend on partitioning."""
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sample_df = (
        vectors.select(id_hash.alias("lot"), "vector")
        .orderBy("lot", "vector")
        .limit(n_clusters)
    )
    return [row.vector for row in sample_df.collect()]


def _update_centroids(centroids: Centroids, vectors: DataFrame) -> Centroids:
    """Recompute each centroid as the mean of its assigned vectors, rounded down."""
    sums = expr(
        _array_sql(f"sum(vector[{index}])" for index in range(len(centroids[0])))
    )
    totals_df = (
        assign_clusters(vectors, centroids).groupBy("cluster").agg(F.count("*"), sums)
    )
    means = {
        cluster: [total // count for total in components]
        for cluster, count, components in totals_df.collect()
    }
    return [means.get(cluster, centroid) for cluster, centroid in enumerate(centroids)]


def _with_inertia(members: DataFrame) -> DataFrame:
    sums = dict(members.rollup("cluster").agg(try_sum("distance")).collect())
    total_inertia = lit(sums.pop(None, None)).cast("long")
    by_cluster = lit(
        [sums.get(cluster) for cluster in range(max(sums, default=0) + 1)]
    ).cast("array<bigint>")
    return members.withColumns(
        {"cluster_inertia": by_cluster[col("cluster")], "inertia": total_inertia}
    )
