"""Tests for keyword precision metrics and keyword suggestions."""

from jobsieve.models.keyword_suggestions import suggest_keywords
from jobsieve.plans import keywords
from tests.brute_force import fold, matches, normalize_keywords
from tests.support import make_input_df, read_table_rows


def test_keyword_precision(spark, data_dir):
    label_rows = (
        row
        for row in read_table_rows(data_dir, "job_labels")
        if row["relevant"] is not None
    )
    labels = {
        r["job_id"]: r["relevant"]
        for r in sorted(label_rows, key=lambda r: (r["labeled_at"], r["relevant"]))
    }
    hits_by_keyword = {
        keyword: []
        for run in read_table_rows(data_dir, "crawl_runs")
        for keyword in normalize_keywords(run["keywords"])
    }
    for row in read_table_rows(data_dir, "jobs"):
        title = fold(row["title"])
        matched = [
            keyword
            for keyword in hits_by_keyword
            if keyword in title and matches(title, keyword)
        ]
        for keyword in matched:
            hits_by_keyword[keyword].append((labels.get(row["id"]), len(matched) == 1))
    expected = {}
    for keyword, hits in hits_by_keyword.items():
        n_relevant, n_irrelevant = (
            sum(label is target for label, _ in hits) for target in (True, False)
        )
        precision = (
            n_relevant / (n_relevant + n_irrelevant)
            if n_relevant + n_irrelevant
            else None
        )
        expected[keyword] = (
            len(hits),
            n_relevant,
            n_irrelevant,
            precision,
            hits.count((True, True)),
            hits.count((False, True)),
        )
    assert {
        row[0]: row[1:] for row in keywords.keyword_precision(spark, data_dir).collect()
    } == expected


def test_suggests_variants_for_long_keywords_and_keywords_with_symbols(spark):
    variants = {"analista de banco de dados": "dba", "ci/cd": "cicd", "go": "golang"}
    cards = [
        {
            "source": "s",
            "keyword": keyword,
            "title_raw": f"pre{n} {phrase} post{n}",
            "company_raw": "c",
        }
        for keyword, variant in variants.items()
        for phrase in (keyword, variant)
        for n in range(20)
    ]
    runs_df = make_input_df(
        spark, "crawl_runs", [{"run_id": 1, "keywords": list(variants)}]
    )
    top_suggestions_df = suggest_keywords(
        make_input_df(spark, "job_cards", cards), runs_df
    ).where("place = 1")
    assert {
        row.keyword: row.suggestion for row in top_suggestions_df.collect()
    } == variants
