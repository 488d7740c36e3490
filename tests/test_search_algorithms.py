"""Test title similarity search and greedy keyword set cover against brute-force implementations."""

from collections import defaultdict
from random import Random

import pytest

from jobsieve.operators import covering, overlaps, similarity
from jobsieve.plans import keywords, market
from tests import brute_force
from tests.brute_force import fold, jaccard, word_set
from tests.support import (
    assert_same_rows,
    make_input_df,
    job,
    collect_rows,
    read_table_rows,
)


@pytest.fixture(scope="module")
def variants():
    """Generate jobs with titles of 1 to 30 words, each a few edits away from one of 12 base titles."""
    rng = Random(3)
    words = [f"w{i}" for i in range(60)]
    base_titles = [
        rng.sample(words, size) for size in (1, 2, 4, 5, 7, 10, 13, 16, 17, 19, 21, 28)
    ]
    jobs = []
    for job_id in rng.sample(range(10_000), 400):
        base_words = [word for word in rng.choice(base_titles) if rng.random() < 0.9]
        title = " ".join(
            base_words
            + rng.sample(
                [*words, f"only{job_id}", f"just{job_id}"] * 2, rng.randrange(3)
            )
        )
        jobs.append(
            job(
                job_id,
                title,
                rng.choice(["Acme", "ACME ", "Acme", ""]),
                rng.choice("aaab"),
            )
        )
    return jobs


def assert_best_recommendations(actual, jobs):
    features_by_id = {
        row["id"]: (word_set(row["title"]), fold(row["company"])) for row in jobs
    }
    best_scores = {
        job_id: max(
            (
                jaccard(words, other_words)
                for other_words, other_company in features_by_id.values()
                if other_company != company
            ),
            default=0,
        )
        for job_id, (words, company) in features_by_id.items()
    }
    expected = {job_id: score for job_id, score in best_scores.items() if score >= 0.7}
    assert len(actual) == len(expected)
    assert {row["id"]: row["similarity"] for row in actual} == expected
    for row in actual:
        (words, company), (other_words, other_company) = (
            features_by_id[row["id"]],
            features_by_id[row["similar_id"]],
        )
        assert (
            company != other_company
            and jaccard(words, other_words) == row["similarity"]
        )


def test_recommends_best_match_for_each_job(spark, data_dir):
    assert_best_recommendations(
        collect_rows(market.similar_jobs(spark, data_dir)),
        read_table_rows(data_dir, "jobs"),
    )


def test_long_titles_skewed_to_one_company_find_only_cross_company_match(
    spark, tmp_path
):
    rng = Random(7)
    template = [f"t{i}" for i in range(18)]
    words = [f"w{i}" for i in range(200)]
    companies = ["Acme"] * 1000 + ["Other"]
    jobs = [
        job(job_id, " ".join(template + rng.sample(words, 2)), company)
        for job_id, company in enumerate(companies)
    ]
    make_input_df(spark, "jobs", jobs).write.parquet(str(tmp_path / "jobs.parquet"))
    actual = collect_rows(market.similar_jobs(spark, str(tmp_path)))
    assert len(actual) == len(jobs)
    assert_best_recommendations(actual, jobs)


@pytest.mark.parametrize("max_subsets", [1, 50, overlaps.MAX_SUBSETS])
def test_recommendations_do_not_depend_on_max_subsets(spark, variants, max_subsets):
    result = similarity.find_similar_jobs(
        make_input_df(spark, "jobs", variants), max_subsets=max_subsets
    )
    assert_best_recommendations(collect_rows(result), variants)


def reference_earlier_near_duplicates(jobs):
    expected, seen = [], defaultdict(list)
    for row in sorted(jobs, key=lambda row: row["id"]):
        words, earlier_jobs = (
            word_set(row["title"]),
            seen[row["source"], fold(row["company"])],
        )
        best_score, negated_id = max(
            (
                (jaccard(words, other_words), -job_id)
                for job_id, other_words in earlier_jobs
            ),
            default=(0, 0),
        )
        if best_score >= 0.8:
            expected.append(
                {"id": row["id"], "earlier_id": -negated_id, "similarity": best_score}
            )
        earlier_jobs.append((row["id"], words))
    return expected


@pytest.mark.parametrize("max_subsets", [1, 50, overlaps.MAX_SUBSETS])
def test_near_duplicates_do_not_depend_on_max_subsets(spark, variants, max_subsets):
    result = similarity.find_near_duplicates(
        make_input_df(spark, "jobs", variants), max_subsets=max_subsets
    )
    assert_same_rows(collect_rows(result), reference_earlier_near_duplicates(variants))


def test_pairs_at_threshold_match_regardless_of_prefix_length(spark):
    rng, jobs = Random(4), []
    for size in range(16, 145):
        words = [f"w{i}" for i in range(size)]
        titles = [
            words,
            words[size // 5 :],
            words[: -size // 5],
            words[size // 9 :] + ["x", "y"],
        ]
        for title in rng.sample(titles, len(titles)):
            jobs.append(job(len(jobs), " ".join(title), f"company {size}"))
    assert_same_rows(
        collect_rows(
            similarity.find_near_duplicates(make_input_df(spark, "jobs", jobs))
        ),
        reference_earlier_near_duplicates(jobs),
    )


@pytest.mark.parametrize("n_own_words", [2, 8])
def test_long_templated_titles_avoid_all_pairs_comparison(
    spark, monkeypatch, n_own_words
):
    rng = Random(6)
    candidate_pairs = overlaps._candidate_pairs
    pair_counts = []
    template = [f"t{i}" for i in range(20 - n_own_words)]
    words = [f"w{i}" for i in range(200)]
    jobs = [
        job(job_id, " ".join(template + rng.sample(words, n_own_words)))
        for job_id in range(1000)
    ]

    def spy_candidate_pairs(*args):
        pairs = candidate_pairs(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(overlaps, "_candidate_pairs", spy_candidate_pairs)
    assert_same_rows(
        collect_rows(
            similarity.find_near_duplicates(make_input_df(spark, "jobs", jobs))
        ),
        reference_earlier_near_duplicates(jobs),
    )
    assert pair_counts[0] < 10 * len(jobs)


def test_boilerplate_in_long_titles_does_not_inflate_candidate_pairs(
    spark, monkeypatch
):
    rng = Random(8)
    candidate_pairs = overlaps._candidate_pairs
    pair_counts = []
    boilerplate = [f"b{i}" for i in range(40)]
    words = [f"w{i}" for i in range(50)]
    n_long = 80
    # The short titles give each regular word a higher document frequency than the boilerplate.
    titles = [
        rng.sample(words, 8) + boilerplate * (job_id < n_long) for job_id in range(1000)
    ]
    jobs = [
        job(job_id, " ".join(title), f"company {job_id % 7}")
        for job_id, title in enumerate(titles)
    ]

    def spy_candidate_pairs(*args):
        pairs = candidate_pairs(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(overlaps, "_candidate_pairs", spy_candidate_pairs)
    assert_best_recommendations(
        collect_rows(similarity.find_similar_jobs(make_input_df(spark, "jobs", jobs))),
        jobs,
    )
    assert pair_counts[0] < 150 * n_long


def test_recommendations_do_not_depend_on_chunking_or_salting(
    spark, variants, as_if_large, set_conf, monkeypatch
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(overlaps, "SUBSETS_PER_CHUNK", 1)
    monkeypatch.setattr(overlaps, "SETS_PER_SALT", 3)
    result = similarity.find_similar_jobs(
        make_input_df(spark, "jobs", variants), max_subsets=400
    )
    assert_best_recommendations(collect_rows(result), variants)


def reference_greedy_set_cover(cards):
    results_by_source = defaultdict(lambda: defaultdict(set))
    for card in brute_force.distinct_complete_cards(cards):
        results_by_source[card["source"]][card["keyword"]].add(card["job_hash"])
    for source, jobs_by_keyword in results_by_source.items():
        all_jobs, covered, pick_no = set().union(*jobs_by_keyword.values()), set(), 0
        while covered != all_jobs:
            keyword = max(
                sorted(jobs_by_keyword),
                key=lambda keyword: len(jobs_by_keyword[keyword] - covered),
            )
            newly_covered = jobs_by_keyword[keyword] - covered
            covered, pick_no = covered | newly_covered, pick_no + 1
            pick = {
                "source": source,
                "pick_no": pick_no,
                "keyword": keyword,
                "n_gained": len(newly_covered),
            }
            yield {**pick, "covered_share": len(covered) / len(all_jobs)}


def test_covering_keywords(spark, data_dir):
    expected = list(reference_greedy_set_cover(read_table_rows(data_dir, "job_cards")))
    assert_same_rows(
        collect_rows(keywords.covering_keywords(spark, data_dir)), expected
    )


@pytest.mark.parametrize("shape", ["tangle", "chain"])
def test_set_cover_matches_greedy_reference_with_many_ties(spark, shape):
    rng = Random(5)
    hits_by_shape = {
        "tangle": [
            (rng.choice("ab"), rng.randrange(25), rng.randrange(80)) for _ in range(400)
        ],
        "chain": [
            ("a", keyword, keyword + step) for keyword in range(9) for step in (0, 1)
        ],
    }
    cards = [
        {
            "seq": seq,
            "source": source,
            "keyword": f"k{keyword}",
            "title_raw": f"t{title}",
            "company_raw": "c",
        }
        for seq, (source, keyword, title) in enumerate(hits_by_shape[shape])
    ]
    cards = make_input_df(spark, "job_cards", cards)
    assert_same_rows(
        collect_rows(covering.select_covering_keywords(cards)),
        list(reference_greedy_set_cover(collect_rows(cards))),
    )
