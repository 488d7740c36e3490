"""Test that the store is queryable as a named table and that the SQL functions match the ingest logic."""

from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import col, concat, timestamp_seconds, upper, when

from jobsieve.functions import keywords, links, search, text, times
from jobsieve.functions.markup import CardLayout, Field, Selector
from jobsieve.operators import cards, extraction
from jobsieve.plans import crawl
from jobsieve.plans import store as store_plans
from jobsieve.sources.schemas import JOBS_SCHEMA
from jobsieve.sources.store import JobStore
from jobsieve.sources.tables import TableReader
from jobsieve.sql.functions import card_table_function, register_functions
from jobsieve.sql.named_store import create_jobs_table
from tests import brute_force
from tests.support import (
    arrow_table,
    assert_same_rows,
    get_file_mtimes,
    job,
    get_executed_plan,
    collect_rows,
    submit,
    read_table_rows,
)


def test_named_table_reflects_writes_from_another_session(spark, tmp_path):
    def read_titles() -> str:
        return "".join(
            row.title for row in reader.table("named_jobs").orderBy("id").collect()
        )

    def uppercase_title(job_id: int) -> None:
        writer.rewrite(
            spark.range(job_id, job_id + 1),
            lambda jobs: jobs.withColumn("title", upper("title")),
        )

    location = tmp_path / "my store"
    reader = spark.newSession()
    location.mkdir()
    for job_id, title in enumerate("ab", start=1):
        pq.write_table(
            arrow_table("jobs", [job(job_id, title)]),
            location / f"part {job_id}+.parquet",
        )
    create_jobs_table(reader, "named_jobs", location)
    assert reader.table("named_jobs").schema == JOBS_SCHEMA and read_titles() == "ab"
    writer = JobStore.open(spark, location)
    for mutate, expected in [
        (lambda: submit(writer, "c"), "abc"),
        (lambda: uppercase_title(1), "Abc"),
        (writer.reorganize, "Abc"),
        (lambda: uppercase_title(3), "AbC"),
        (writer.clear, ""),
        (lambda: submit(writer, "d"), "d"),
    ]:
        mutate()
        mtimes_before = get_file_mtimes(location)
        assert read_titles() == expected
        assert get_file_mtimes(location) == mtimes_before


def test_named_table_creates_missing_store_and_prunes_partitions_by_source(
    spark, tmp_path
):
    store = create_jobs_table(spark, "new_jobs", tmp_path / "store", temporary=True)
    assert (
        spark.table("new_jobs").schema == JOBS_SCHEMA
        and spark.table("new_jobs").isEmpty()
    )
    submit(store, "a", source="wanted")
    store.reorganize()
    submit(store, "b", source="other")
    copy = JobStore.create(spark, tmp_path / "copy", copy_of=store.location)
    create_jobs_table(spark, "copied_jobs", copy.location, temporary=True)
    assert spark.table("copied_jobs").count() == 2
    # Corrupt the files of the other source and the superseded batch so the query fails if it reads them.
    for file in (tmp_path / "store").glob("versions/*/batch=added-*/*/*/*.parquet"):
        file.write_bytes(b"spoilt")
    assert [
        row.title
        for row in spark.sql("SELECT * FROM new_jobs WHERE source = 'wanted'").collect()
    ] == ["a"]


def test_scalar_functions_match_ingest_without_python_udfs(spark):
    rng = Random(0)
    fragments = [
        *" \t\n\xa0 ​%_\\'#+",
        "c#",
        "c++",
        "TI",
        "Tião",
        "java",
        "É",
        "Não encontrado",
        "Não informado",
    ]

    def random_text(max_fragments: int) -> str | None:
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        )

    rows = [
        (
            random_text(1),
            random_text(6),
            random_text(2),
            [random_text(2) for _ in range(6)] if i % 9 else None,
            i or None,
        )
        for i in range(2000)
    ]
    input_df = spark.createDataFrame(
        rows,
        "source string, title string, company string, words array<string>, status int",
    )
    input_df = input_df.selectExpr(
        "*", "title AS title_raw", "company AS company_raw", "string(NULL) AS error"
    )
    input_df = input_df.withColumn(
        "moment", timestamp_seconds(1_540_000_000 + 7777 * col("status"))
    )
    source, title, company = map(col, ["source", "title", "company"])
    usable_keywords = keywords.usable_keywords("words")
    has_fields = concat(source, title, company).isNotNull()
    expected = {
        "clean_text(title)": text.normalize_whitespace(title),
        "fold_text(title)": text.folded(title),
        "job_hash(source, title, company)": when(
            has_fields, text.job_hash(source, title, company)
        ),
        "page_failed(status, error)": extraction.page_failed(),
        "is_complete_card(title, company)": cards.is_complete(),
        "usable_keywords(words)": usable_keywords,
        "matching_keywords(title, words)": keywords.matching_keywords(
            text.folded(title), usable_keywords
        ),
        "matches_keywords(title, words)": keywords.matches_any(
            text.folded(title), usable_keywords
        ),
        "absolute_link(source, company)": links.absolute_link(source, company),
        r"contains_text(title, 'i_O')": search.contains_text(title, "i_O"),
        r"contains_text(title, '\\%É')": search.contains_text(title, "\\%É"),
        "time_text(moment)": times.time_text("moment", times.LOCAL_ZONE),
        "time_text(moment, 'UTC')": times.time_text("moment"),
    }
    register_functions(spark)
    result = spark.sql(f"SELECT {', '.join(expected)} FROM {{given}}", given=input_df)
    assert list(map(tuple, result.collect())) == list(
        map(tuple, input_df.select(*expected.values()).collect())
    )
    assert "EvalPython" not in get_executed_plan(result)


def test_lateral_udtf_call_matches_ingest_extraction(spark, data_dir):
    register_functions(spark)
    result = spark.sql(
        "SELECT DISTINCT page_id, c.* FROM {pages}, LATERAL job_cards(html) c WHERE NOT page_failed(status, error)",
        pages=TableReader(spark, data_dir).read("listing_pages"),
    )
    assert_same_rows(
        collect_rows(result), collect_rows(crawl.extract_fields(spark, data_dir))
    )


def test_udtf_handles_custom_layouts_and_invalid_utf8(spark):
    spark.udtf.register(
        "items",
        card_table_function(
            CardLayout(Selector("li"), {"label": Field(Selector("b"))})
        ),
    )
    # Synthetic page containing a Latin-1 byte.
    for html_expr in (":page", "string(:page)"):
        result = spark.sql(
            f"SELECT * FROM items({html_expr})",
            args={"page": b"<li><b>S\xeanior</b></li><li>"},
        )
        assert list(map(tuple, result.collect())) == [
            (1, "S\N{REPLACEMENT CHARACTER}nior"),
            (2, None),
        ]


def test_store_coverage_matches_reference_counts(spark, data_dir):
    pages, runs, jobs = (
        read_table_rows(data_dir, name)
        for name in ("listing_pages", "crawl_runs", "jobs")
    )
    n_cards = Counter()
    candidate_hashes = defaultdict(set)
    for page in brute_force.deduplicate_pages(pages):
        n_cards[page["source"]] += sum(map(brute_force.is_complete, page["cards"]))
    for candidate in (
        candidate
        for _, candidate in brute_force.iter_candidate_jobs(pages, runs, [])
        if isinstance(candidate, dict)
    ):
        candidate_hashes[candidate["source"]].add(candidate["job_hash"])
    submission_fields = (
        (row["source"], row["title"], row["company"])
        for row in read_table_rows(data_dir, "job_submissions")
    )
    submitted = {
        brute_force.job_hash(*fields): fields[0]
        for fields in submission_fields
        if None not in fields
    }
    loaded = {row["job_hash"]: row["source"] for row in jobs}
    expected = [
        (
            stage,
            source,
            [*stored.values()].count(source),
            n,
            len(candidate_hashes[source]),
            len(candidate_hashes[source] - stored.keys()),
        )
        for stage, stored in {
            "loaded": loaded,
            "inserted": submitted | loaded,
            "cleared": {},
        }.items()
        for source, n in n_cards.items()
    ]
    assert sorted(
        map(tuple, store_plans.sql_store_coverage(spark, data_dir).collect())
    ) == sorted(expected)
