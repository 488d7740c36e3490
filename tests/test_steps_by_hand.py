"""Test individual pipeline steps and small reports against hand-computed rows. All job data is synthetic."""

import pytest

from jobsieve.plans import cards, ingest, keywords, views
from tests import odd_tables
from tests.brute_force import job_hash
from tests.support import assert_same_rows, at, job, collect_rows

NOON = at("2019-03-01 12:00:00")
LATER = at("2019-03-01 12:00:01")
ADVERT = job_hash("A", "Vendedor", "Loja")
DEVELOPER = job_hash("A", "Dev Java", "Acme")


def card(
    seq: int,
    keyword: str,
    title: str | None,
    company: str | None,
    href: str | None = None,
    **overrides
) -> dict:
    scraped_fields = {
        "title_raw": title,
        "company_raw": company,
        "href": href,
        "fetched_at": NOON,
    }
    return {
        "seq": seq,
        "run_id": 1,
        "source": "A",
        "keyword": keyword,
        "page": 1,
        **scraped_fields,
        **overrides,
    }


def make_submission(submission_id: int, title: str | None, submitted_at: str) -> dict:
    return {
        "submission_id": submission_id,
        "source": "A",
        "title": title,
        "company": "Acme",
        "submitted_at": at(submitted_at),
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    tables = {
        "boards": [
            {"source": "A", "base_url": "https://a.example"},
            {"source": "B", "base_url": "https://b.example"},
        ],
        "crawl_runs": [
            {
                "run_id": 1,
                "source": "A",
                "keywords": [" JAVA", "sql", "go", "dev"],
                "started_at": NOON,
            }
        ],
        "jobs": [
            job(7, "Dev Java", source="A", link=""),
            job(9, "Dev Go", source="a", link="https://x.example"),
        ],
        "job_cards": [
            card(1, "java", " dev\xa0 JAVA\n", "Acme", "/1"),
            *(
                card(seq, keyword, "Vendedor", "Loja", "")
                for seq, keyword in [(2, "java"), (3, "sql"), (4, "go")] * 2
            ),
            card(5, "dev", None, "Acme", "/5", source="C"),
            card(6, "dev", "Dev", "", error="unreadable"),
        ],
        "job_submissions": [
            make_submission(4, "b", "2019-03-01 12:00:00.999"),
            make_submission(3, "DEV JAVA", "2019-03-01 12:00:01"),
            make_submission(5, "a", "2019-03-01 12:00:00"),
            make_submission(6, "B", "2019-03-01 12:00:00"),
            make_submission(1, None, "2019-03-01 12:00:01.5"),
        ],
    }
    return odd_tables.write(tmp_path_factory.mktemp("steps"), tables)


EXPECTED = {
    keywords.sponsored_jobs: (
        "source job_hash first_seq n_unrelated share",
        [("A", ADVERT, 2, 3, 0.75)],
    ),
    views.count_for_source: ("source n_jobs", [("A", 1), ("B", 0), ("", 2)]),
    views.link_or_na: ("id link", [(7, "N/A"), (9, "https://x.example")]),
    cards.filter_keywords: ("seq title matched", [(1, "dev JAVA", ["dev", "java"])]),
    cards.new_jobs: ("job_hash seq n_cards", [(ADVERT, 2, 3)]),
    cards.drop_incomplete: ("seq", [(1,), (2,), (3,), (4,)]),
    cards.absolute_link: (
        "seq link",
        [(1, "https://a.example/1"), *((seq, None) for seq in range(2, 7))],
    ),
    cards.default_fields: (
        "title company",
        [
            ("dev JAVA", "Acme"),
            *[("Vendedor", "Loja")] * 3,
            ("Não encontrado", "Acme"),
            ("Dev", ""),
        ],
    ),
    cards.clean_cards: (
        "seq is_complete job_hash",
        [
            (1, True, DEVELOPER),
            *((seq, True, ADVERT) for seq in (2, 3, 4)),
            (5, False, None),
            (6, False, None),
        ],
    ),
    ingest.assign_ids: ("id submission_id", [(10, 4), (11, 5)]),
    ingest.stamp_times: (
        "submission_id created_at updated_at",
        [
            (1, LATER, LATER),
            (3, LATER, LATER),
            *((submission_id, NOON, NOON) for submission_id in (4, 5, 6)),
        ],
    ),
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_rows(spark, folder, query):
    columns, expected_rows = EXPECTED[query]
    actual = collect_rows(query(spark, folder).select(columns.split()))
    assert_same_rows(actual, [dict(zip(columns.split(), row)) for row in expected_rows])
