from hashlib import sha256
from math import floor, inf, isfinite, nan
from random import Random

import pytest
from pyspark.sql.functions import lit

from jobsieve.llm import queries
from jobsieve.llm.centroid_clusters import (
    assign_clusters,
    cluster_embeddings,
    to_integer_vectors,
)
from tests.llm.corpora import EMBEDDINGS_SCHEMA, embeddings, table, write_tables
from tests.support import get_executed_plan, read_table_rows


def reference_k_means(
    rows: list[tuple], n_clusters: int, n_dims: int, n_rounds: int, seed: int
) -> tuple[list, list]:
    """Run k-means with arbitrary-precision integers.

    Return the centroids and one (id, cluster, squared distance, cluster inertia, total inertia) tuple per vector.
    """
    vectors = [
        (vec_id, [floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and len(vector or []) == n_dims
        and all(x is not None and isfinite(x) for x in vector)
    ]
    sorted_by_hash = sorted(
        (sha256(f"{seed}:{vec_id}".encode()).hexdigest(), vector)
        for vec_id, vector in vectors
    )
    centroids = [vector for _, vector in sorted_by_hash[:n_clusters]]

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        return min(
            (sum((x - y) ** 2 for x, y in zip(vector, centroid)), cluster_id)
            for cluster_id, centroid in enumerate(centroids)
        )

    for _ in range(n_rounds):
        clusters = [find_nearest_centroid(vector)[1] for _, vector in vectors]
        for cluster_id in set(clusters):
            members = [
                vector
                for (_, vector), cluster in zip(vectors, clusters)
                if cluster == cluster_id
            ]
            centroids[cluster_id] = [
                sum(components) // len(members) for components in zip(*members)
            ]
    assignments = [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in vectors
    ]
    inertias = [
        sum(distance for _, distance, cluster in assignments if cluster == cluster_id)
        for cluster_id in range(len(centroids))
    ]
    return centroids, sorted(
        (vec_id, cluster, distance, inertias[cluster], sum(inertias))
        for vec_id, distance, cluster in assignments
    )


@pytest.mark.parametrize(("n_clusters", "n_rounds"), [(5, 0), (5, 3), (3, 40)])
def test_clusters_match_reference_k_means_on_edge_cases(
    spark, as_if_large, n_clusters, n_rounds
):
    rng = Random(n_rounds)
    rows = [
        (vec_id, [rng.randint(-3, 3) / 1024 for _ in range(3)])
        for vec_id in range(-20, 100)
    ]
    rows += (
        [(vec_id, [0.5, -0.25, 0.0]) for vec_id in range(100, 200)]
        + rows[:3]
        + [(7, [-1.5, 0.0, 2.0])]
    )
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 4,
        [1.0, None, 1.0],
        [nan, 0.0, 0.0],
        [0.0, -inf, 0.0],
    ]
    rows += [*enumerate(invalid_vectors, start=300), (None, [1.0, 1.0, 1.0])]
    input_df = (
        embeddings(spark, rows)
        .repartition(5)
        .withColumns({"cluster": lit("mine"), "vector": lit(1)})
    )
    centroids, assignments = cluster_embeddings(
        input_df, n_clusters, 3, n_rounds=n_rounds, seed=1
    )
    assert (centroids, sorted(map(tuple, assignments.collect()))) == reference_k_means(
        rows, n_clusters, 3, n_rounds, 1
    )


def test_query_matches_reference_k_means(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(sample_dir, "embeddings")
    ]
    centroids, expected = reference_k_means(rows, 8, 64, 10, 3)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    result = queries.embedding_clusters(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert sorted(map(tuple, result.collect())) == [
        (*row, digests[row[1]]) for row in expected
    ]


def test_duplicate_centroid_gets_no_members_and_stays_unchanged(spark):
    centroids, assignments = cluster_embeddings(
        embeddings(spark, [(1, [1.0]), (2, [1.0])]), 8, 1
    )
    assert centroids == [[1024], [1024]]
    assert sorted(map(tuple, assignments.collect())) == [
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
    ]


def test_out_of_range_vectors_are_dropped_and_inertia_is_null_on_overflow(spark):
    rows = [(vec_id, [(-1) ** vec_id * 2.0**20]) for vec_id in range(20)] + [
        (20, [3e38])
    ]
    _, assignments = cluster_embeddings(embeddings(spark, rows), 1, 1)
    assert sorted(map(tuple, assignments.collect())) == [
        (vec_id, 0, 2**60, None, None) for vec_id in range(20)
    ]


def test_distance_is_exact_for_opposite_vectors_near_max_norm(spark):
    rows = [(1, [1_035_000.0, -1_035_000.0]), (2, [-1_035_000.0, 1_035_000.0])]
    _, assignments = cluster_embeddings(embeddings(spark, rows), 1, 2, n_rounds=0)
    assert sorted(row.distance for row in assignments.collect()) == [
        0,
        2 * (2 * 1024 * 1_035_000) ** 2,
    ]


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert (
        queries.embedding_clusters(
            spark, write_tables(tmp_path, embeddings=table(EMBEDDINGS_SCHEMA, []))
        ).collect()
        == []
    )


def test_assignment_plan_has_no_python_udf_join_or_shuffle_and_computes_each_distance_once(
    spark, sample_dir
):
    vectors = to_integer_vectors(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet"), 64, 1024
    )
    plan = get_executed_plan(assign_clusters(vectors, [[0] * 64, [1] * 64]))
    assert plan.count("zip_with") == 2
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Join", "Exchange")
    )
