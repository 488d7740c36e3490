from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import lit

from jobsieve.llm import embedding_dedup
from jobsieve.llm.embedding_dedup import (
    IndexSettings,
    embedding_classes,
    measure_recall,
)
from jobsieve.llm.links import compare_in_tiles
from jobsieve.llm.queries import near_duplicate_vectors
from jobsieve.llm.vector_search import (
    ApproximationBlock,
    build_approximations,
    quantize,
    search_top_k,
)
from tests.llm.corpora import (
    EMBEDDINGS_SCHEMA,
    reference_connected_components,
    embeddings,
    table,
    write_tables,
)
from tests.support import collect_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def random_unit_vectors(rng: np.random.Generator, n: int) -> np.ndarray:
    vectors = rng.normal(size=(n, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarity to the input vectors."""
    orthogonal = random_unit_vectors(rng, len(vectors))
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def expected_components(
    vectors: np.ndarray, labels: np.ndarray
) -> dict[int, tuple[int, int]]:
    normalized = vectors.astype(np.float32).astype(np.float64)
    normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
    adjacency = np.triu(
        (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels), 1
    )
    return reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )


@pytest.mark.parametrize(("bits", "k"), [(1, 3), (6, 500)])
def test_search_matches_brute_force(spark, as_if_large, bits, k):
    rng = np.random.default_rng(bits)
    valid_vectors = dict(
        enumerate(rng.integers(-3, 4, (200, 6)).tolist() + [[1] * 6] * 100)
    )
    valid_vectors |= {
        -1: [],
        -2: [5],
        -3: [0] * 6,
        -4: [1] * 9,
        -5: [2**62] * 6,
        -6: [2**62, -(2**62), 1],
    }
    rows = [
        *valid_vectors.items(),
        (3, valid_vectors[3]),
        (4, [-9]),
        (None, [9] * 6),
        (900, None),
        (901, [1, None]),
    ]
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        {"score": lit("mine"), "block": lit("mine")}
    )
    actual = search_top_k(
        build_approximations(vectors, bits, 64),
        vectors.where("vec_id % 10 <= 0"),
        k,
        batch_rows=16,
    )
    expected = []
    for query_id, query in valid_vectors.items():
        if query_id < 0 or query_id % 10 == 0:
            dot_products = {
                vec_id: sum(a * b for a, b in zip(query, vector))
                for vec_id, vector in valid_vectors.items()
            }
            del dot_products[query_id]
            ranked = sorted(
                (-min(max(product, -(2**63)), 2**63 - 1), vec_id)
                for vec_id, product in dot_products.items()
            )
            expected += [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(ranked[:k], 1)
            ]
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


def test_score_bounds_prune_most_exact_vector_reads(spark, monkeypatch):
    vectors = np.floor(
        256 * random_unit_vectors(np.random.default_rng(0), 1000)
    ).astype(int)
    index = build_approximations(
        spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    )
    block = ApproximationBlock(index.toArrow())
    rows_read = []
    [lower], [upper] = block.bounds(vectors[:1])
    scores = vectors[block.ids] @ vectors[0]
    exact_scores = block.exact_scores
    assert (lower <= scores).all() and (scores <= upper).all()
    monkeypatch.setattr(
        block,
        "exact_scores",
        lambda query, rows: rows_read.extend(rows) or exact_scores(query, rows),
    )
    assert (
        block.best(0, vectors[0], lower, upper, 5)[1].tolist()
        == sorted(scores, reverse=True)[1:6]
    )
    assert len(rows_read) < 50


def test_only_finite_vectors_are_quantized(spark):
    rows = enumerate([[0.5, -0.001], [], None, [None], [nan], [-inf]])
    actual = embeddings(spark, rows).select(quantize("embedding", 256)).collect()
    assert [row[0] for row in actual] == [[128, -1], [], None, None, None, None]


def test_search_without_queries_or_neighbors_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1])], VECTORS_SCHEMA)
    for vectors, queries in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert search_top_k(build_approximations(vectors), queries, 5).collect() == []


def test_recall_is_high_at_threshold_with_no_false_positives(spark):
    rng = np.random.default_rng(0)
    bases = random_unit_vectors(rng, 1500)
    vectors = np.vstack(
        [
            bases,
            3 * rotate_to_cosine(rng, bases[:1000], 0.9301),
            rotate_to_cosine(rng, bases[1000:], 0.9299),
        ]
    )
    df = embeddings(
        spark, [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    )
    clusters = embedding_classes(df)
    expected = expected_components(vectors, np.ones(3000))
    actual = {row["vec_id"]: row["n_links"] for row in collect_rows(clusters)}
    assert all(actual[vec_id] <= n_links for vec_id, (_, n_links) in expected.items())
    assert sum(actual.values()) / 2000 >= 0.95
    assert measure_recall(df, clusters, n_probes=3000) == sum(actual.values()) / 2000


@pytest.fixture
def list_sizes(monkeypatch) -> list[int]:
    """Record the size of each inverted list built during a test."""

    def compare_spy(entries, bucket, *args):
        sizes.extend(row["count"] for row in entries.groupBy(bucket).count().collect())
        return compare_in_tiles(entries, bucket, *args)

    sizes = []
    monkeypatch.setattr(embedding_dedup, "compare_in_tiles", compare_spy)
    return sizes


def test_inverted_lists_keep_target_size_when_vectors_need_more_lists(
    spark, list_sizes
):
    rng = np.random.default_rng(3)
    vectors = rotate_to_cosine(
        rng, np.tile(random_unit_vectors(rng, 1), (2000, 1)), 0.6**0.5
    )
    df = embeddings(
        spark, [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    )
    embedding_classes(
        df, settings=IndexSettings(lists_per_vector=2, list_length=50, min_pivots=1)
    )
    assert sum(list_sizes) > 2 * len(vectors)
    assert np.mean(list_sizes) == pytest.approx(50, rel=0.1)


def test_query_stays_selective_on_anisotropic_embeddings(spark, tmp_path, list_sizes):
    rng = np.random.default_rng(2)
    bases = rotate_to_cosine(
        rng, np.tile(random_unit_vectors(rng, 1), (2000, 1)), 0.8**0.5
    )
    vectors = np.vstack([bases, rotate_to_cosine(rng, bases[:500], 0.9301)])
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    actual = collect_rows(
        near_duplicate_vectors(
            spark, write_tables(tmp_path, embeddings=table(EMBEDDINGS_SCHEMA, rows))
        )
    )
    expected = expected_components(vectors, np.ones(len(vectors)))
    assert all(row["n_links"] <= expected[row["vec_id"]][1] for row in actual)
    assert sum(row["n_links"] for row in actual) >= 0.9 * sum(
        n_links for _, n_links in expected.values()
    )
    assert len(list_sizes) > 100 and max(list_sizes) < len(vectors) / 5


def test_dedup_handles_dense_clusters_and_edge_case_rows(spark, as_if_large):
    rng = np.random.default_rng(1)
    centroids = random_unit_vectors(rng, 3)
    clusters = [
        rotate_to_cosine(rng, np.tile(centroid, (90, 1)), cosine)
        for centroid, cosine in zip(centroids, (1.0, 0.998, 0.99))
    ]
    vectors = np.vstack([*clusters, random_unit_vectors(rng, 100)])
    labels = rng.integers(0, 2, len(vectors))
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    centroid = centroids[0].tolist()
    expected = expected_components(vectors, labels)
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        [*centroid[1:], nan],
        [*centroid[1:], None],
    ]
    singletons = [(centroid, None), *((vector, 0) for vector in invalid_vectors)] * 2
    singletons += [([*centroid, 0.0], 0)]
    rows += [(-i, *row) for i, row in enumerate(singletons, 1)] + [
        rows[0],
        (0, None, 0),
        (None, centroid, 0),
    ]
    expected |= {-i: (-i, 0) for i in range(1, len(singletons) + 1)}
    df = embeddings(spark, rows).withColumns({"node": lit("mine"), "kept": lit(0)})
    actual = collect_rows(
        embedding_classes(df, settings=IndexSettings(vectors_per_block=16))
    )
    assert len(actual) == len(expected)
    assert {
        row["vec_id"]: (row["component_id"], row["n_links"]) for row in actual
    } == expected
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in actual)


def test_empty_input_produces_no_clusters(spark):
    assert embedding_classes(embeddings(spark, [])).collect() == []
