"""Test the page-parsing queries against a pure-Python reference ingest that builds full DOM trees."""

from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark import AccumulatorParam
from pyspark.sql.functions import lit

from jobsieve import api
from jobsieve.operators import crawl_health, extraction
from jobsieve.operators.ingest import ingest_pages, save_pages
from jobsieve.plans import crawl, ingest, streams
from jobsieve.sources.store import JobStore, read_jobs
from tests import brute_force
from tests.brute_force import normalize_whitespace
from tests.support import (
    assert_same_rows,
    at,
    make_input_df,
    collect_rows,
    read_table_rows,
)


def load_distinct_pages(data_dir):
    return brute_force.deduplicate_pages(read_table_rows(data_dir, "listing_pages"))


def load_crawl_tables(data_dir):
    return [
        read_table_rows(data_dir, name)
        for name in ("listing_pages", "crawl_runs", "boards")
    ]


def test_extracted_cards(spark, data_dir):
    raw = [
        {"page_id": page["page_id"], **card}
        for page in load_distinct_pages(data_dir)
        for card in page["cards"]
    ]
    assert_same_rows(collect_rows(crawl.extract_fields(spark, data_dir)), raw)
    cleaned = [
        {
            "page_id": page_id,
            "card_no": card_no,
            "title": normalize_whitespace(title),
            "company": normalize_whitespace(company),
            "href": href,
        }
        for page_id, card_no, title, company, href in map(dict.values, raw)
    ]
    assert_same_rows(collect_rows(crawl.extract_cards(spark, data_dir)), cleaned)


def test_page_outcomes(spark, data_dir):
    expected = [
        {
            "page_id": page["page_id"],
            "outcome": (
                "error"
                if brute_force.failed(page)
                else "ok" if page["cards"] else "empty"
            ),
            "n_cards": len(page["cards"]),
        }
        for page in load_distinct_pages(data_dir)
    ]
    assert_same_rows(collect_rows(crawl.page_outcomes(spark, data_dir)), expected)


def test_wasted_requests(spark, data_dir):
    pages = load_distinct_pages(data_dir)
    reasons_by_search = defaultdict(list)
    for page in pages:
        search_pages = [
            other
            for other in pages
            if (other["run_id"], other["keyword"]) == (page["run_id"], page["keyword"])
        ]
        earlier_pages = [
            p
            for p in search_pages
            if p["keyword_index"] == page["keyword_index"] and p["page"] < page["page"]
        ]
        waste_flags = {
            "n_repeated": any(
                other["keyword_index"] < page["keyword_index"] for other in search_pages
            ),
            "n_unpaged": "#" in page["keyword"] and page["page"] > 1,
            "n_past_end": any(
                not brute_force.failed(other) and not other["cards"]
                for other in earlier_pages
            ),
        }
        reasons_by_search[page["source"], page["keyword"]].append(
            next(filter(waste_flags.get, waste_flags), None)
        )
    expected = [
        {
            "source": source,
            "keyword": keyword,
            "n_pages": len(reasons),
            **{
                name: reasons.count(name)
                for name in ("n_repeated", "n_unpaged", "n_past_end")
            },
            "wasted_share": sum(map(bool, reasons)) / len(reasons),
        }
        for (source, keyword), reasons in reasons_by_search.items()
    ]
    assert_same_rows(collect_rows(crawl.wasted_requests(spark, data_dir)), expected)


def test_extract_with_custom_selectors(spark, data_dir):
    expected = []
    for page in read_table_rows(data_dir, "pages"):
        for profile, card_tag, field_tag in [
            ("menu", "li", "a"),
            ("story", "article", "h1"),
        ]:
            for card_no, card in enumerate(
                brute_force.parse_html(page["html"]).descendants(card_tag), start=1
            ):
                element = next(card.descendants(field_tag), None)
                values = {
                    "field_text": element and normalize_whitespace(element.text()),
                    "href": element and element.attributes.get("href"),
                }
                expected.append(
                    {
                        "page_id": page["page_id"],
                        "profile": profile,
                        "card_no": card_no,
                        **values,
                    }
                )
    assert_same_rows(
        collect_rows(crawl.extract_with_selectors(spark, data_dir)), expected
    )


def test_crawl_health(spark, data_dir):
    daily_counts = defaultdict(Counter)
    for page in load_distinct_pages(data_dir):
        daily_counts[page["source"], page["fetched_at"].date()].update(
            n_pages=1,
            n_failed=int(brute_force.failed(page)),
            n_empty=int(not brute_force.failed(page) and not page["cards"]),
            n_cards=len(page["cards"]),
            n_no_title=sum(card["title_raw"] is None for card in page["cards"]),
            n_no_company=sum(card["company_raw"] is None for card in page["cards"]),
        )
    expected = []
    for (source, day), counts in daily_counts.items():
        is_suspect = (
            max(counts["n_no_title"], counts["n_no_company"]) > counts["n_cards"] / 2
        )
        expected.append(
            {"source": source, "day": day, **counts, "layout_suspect": is_suspect}
        )
    assert_same_rows(collect_rows(crawl.crawl_health_daily(spark, data_dir)), expected)


def test_ingest_writes_reported_jobs_and_is_idempotent(spark, data_dir, tmp_path):
    expected_store, expected_report = brute_force.ingest_pages(
        *load_crawl_tables(data_dir), read_table_rows(data_dir, "jobs")
    )
    location = JobStore.create(
        spark, tmp_path / "store", copy_of=f"{data_dir}/jobs.parquet"
    ).location
    assert_same_rows(
        collect_rows(api.ingest_pages(spark, data_dir, location)), expected_report
    )
    assert not any(
        run["saved"]
        for run in collect_rows(api.ingest_pages(spark, data_dir, location))
    )
    assert_same_rows(collect_rows(read_jobs(spark, location)), expected_store)


def test_ingest_query_reports_every_run(spark, odd_dir):
    _, expected = brute_force.ingest_pages(
        *load_crawl_tables(odd_dir), read_table_rows(odd_dir, "jobs")
    )
    assert_same_rows(collect_rows(ingest.ingest_pages(spark, odd_dir)), expected)


def test_crawl_and_export(spark, data_dir):
    stored_jobs, _ = brute_force.ingest_pages(
        *load_crawl_tables(data_dir), read_table_rows(data_dir, "jobs")
    )
    expected = [
        {
            **{
                column: row[column] or ""
                for column in ("source", "title", "company", "link")
            },
            "created_at": (
                f"{row['created_at']:%Y-%m-%d %H:%M:%S}" if row["created_at"] else ""
            ),
        }
        for row in stored_jobs
    ]
    assert_same_rows(collect_rows(ingest.crawl_and_export(spark, data_dir)), expected)


def test_incremental_ingest_stores_one_candidate_per_new_job(spark, data_dir):
    def normalize_row(row):
        normalized_fields = brute_force.fold(row["title"]), brute_force.fold(
            row["company"]
        )
        return (
            row["job_hash"],
            row["source"],
            *normalized_fields,
            row["link"],
            row["created_at"],
        )

    existing_jobs = {
        row["id"]: normalize_row(row) for row in read_table_rows(data_dir, "jobs")
    }
    candidates = {
        normalize_row(candidate)
        for _, candidate in brute_force.iter_candidate_jobs(
            *load_crawl_tables(data_dir)
        )
        if isinstance(candidate, dict)
    }
    result = collect_rows(streams.ingest_incremental(spark, data_dir))
    actual = {(row.pop("is_new"), row.pop("id")): tuple(row.values()) for row in result}
    new_jobs = {job_id: row for (is_new, job_id), row in actual.items() if is_new}
    assert {
        job_id: row for (is_new, job_id), row in actual.items() if not is_new
    } == existing_jobs
    assert set(new_jobs.values()) <= candidates
    assert sorted(row["job_hash"] for row in result) == sorted(
        {row[0] for row in (*candidates, *existing_jobs.values())}
    )
    assert sorted(new_jobs) == [
        max(existing_jobs, default=0) + 1 + index for index in range(len(new_jobs))
    ]


def test_extraction_tolerates_invalid_utf8(spark):
    # Synthetic page containing a Latin-1 byte.
    content = (
        b'<div class="informacoes-header"><a class="link-detalhes-vaga">S\xeanior</a>'
    )
    pages = make_input_df(spark, "listing_pages", [{"page_id": 1}]).withColumn(
        "html", lit(content).cast("string")
    )
    assert (
        extraction.extract_cards(pages).first().title
        == "S\N{REPLACEMENT CHARACTER}nior"
    )


def make_synthetic_pages(spark, n_pages):
    """Build a single-partition DataFrame of synthetic 100 kB pages with one card each."""
    card_template = '<div class="informacoes-header"><a class="link-detalhes-vaga">dados {}</a><span class="emprVaga">c</span>'
    page_defaults = {
        "run_id": 1,
        "source": "s",
        "status": 200,
        "fetched_at": at("2019-03-01"),
    }
    rows = [
        {
            **page_defaults,
            "page_id": page_id,
            "html": card_template.format(page_id) + "x" * 100_000,
        }
        for page_id in range(n_pages)
    ]
    return make_input_df(spark, "listing_pages", rows).coalesce(1)


@pytest.fixture
def batch_sizes(spark, monkeypatch):
    """Track the parser's maximum input (`given`) and output (`returned`) Arrow batch sizes, in pages."""

    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, value1, value2):
            return max(value1, value2)

    max_input_size, max_output_size = (
        spark.sparkContext.accumulator(0, MaxAccumulatorParam()) for _ in range(2)
    )
    map_in_arrow = type(spark.range(0)).mapInArrow

    def record_sizes(batches, accumulator):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    def spy_map_in_arrow(pages, parse, schema):
        return map_in_arrow(
            pages,
            lambda batches: record_sizes(
                parse(record_sizes(batches, max_input_size)), max_output_size
            ),
            schema,
        )

    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", spy_map_in_arrow)
    return SimpleNamespace(given=max_input_size, returned=max_output_size)


def test_large_page_batch_is_parsed_in_chunks(spark, batch_sizes):
    cards = extraction.extract_cards(make_synthetic_pages(spark, 60)).collect()
    assert sorted((card.page_id, card.title) for card in cards) == [
        (page_id, f"dados {page_id}") for page_id in range(60)
    ]
    assert 0 < batch_sizes.returned.value <= 12


def test_health_report_limits_arrow_batch_size(spark, batch_sizes):
    (day,) = crawl_health.daily_crawl_health(make_synthetic_pages(spark, 60)).collect()
    assert (day.n_pages, day.n_cards, day.n_no_title) == (60, 60, 0)
    assert 0 < batch_sizes.given.value <= 12


@pytest.mark.parametrize("save", [ingest_pages, save_pages])
def test_ingest_limits_arrow_batch_size(spark, tmp_path, batch_sizes, save):
    store = JobStore.create(spark, tmp_path)
    runs = make_input_df(
        spark, "crawl_runs", [{"run_id": 1, "source": "s", "keywords": ["dados"]}]
    )
    save(
        store,
        make_synthetic_pages(spark, 60),
        runs,
        make_input_df(spark, "boards", [{"source": "s", "base_url": "b"}]),
    )
    assert store.count() == 60
    assert 0 < batch_sizes.given.value <= 12
