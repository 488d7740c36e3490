from collections import Counter
from itertools import combinations
from random import Random

from jobsieve.operators.vocabulary import distinct_keyword_sets, count_keyword_pairs

MEMBERSHIPS_SCHEMA = "id bigint, keyword string"


def test_pair_counts_match_brute_force_when_a_job_has_every_keyword(spark, as_if_large):
    rng = Random(0)
    keywords = [f"skill {i:03d}" for i in range(120)]
    keyword_sets = [
        keywords,
        keywords,
        keywords[:17],
        *(rng.sample(keywords[:12], rng.randint(1, 4)) for _ in range(80)),
    ]
    rows = [
        (item_id, keyword)
        for item_id, keyword_set in enumerate(keyword_sets)
        for keyword in keyword_set
    ]
    keyword_counts = Counter(keyword for _, keyword in rows)
    pair_counts = Counter(
        pair
        for keyword_set in keyword_sets
        for pair in combinations(sorted(keyword_set), 2)
    )
    actual = count_keyword_pairs(
        spark.createDataFrame(rows + rows[::3], MEMBERSHIPS_SCHEMA), "id"
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (a, b, keyword_counts[a], keyword_counts[b], n)
        for (a, b), n in pair_counts.items()
    )


def test_deduplicates_items_with_identical_keyword_sets(spark):
    rows = [(1, "go"), (1, "sql"), (2, "sql"), (2, "go"), (2, "go"), (3, "go")]
    keyword_sets_df = distinct_keyword_sets(
        spark.createDataFrame(rows, MEMBERSHIPS_SCHEMA), "id"
    )
    actual = keyword_sets_df.select("id", "keyword", "n_keywords", "n_items").collect()
    assert sorted(map(tuple, actual)) == [
        (1, "go", 2, 2),
        (1, "sql", 2, 2),
        (3, "go", 1, 1),
    ]
