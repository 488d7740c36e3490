"""DuckDB reference SQL for the `views` queries."""

from jobsieve.plans.common_sql import (
    SEARCH_HITS,
    format_timestamp_sql,
    matches_search_sql,
    local,
)

_LOCAL_TEXT = format_timestamp_sql(local("created_at"))
_SHOWN_LINK = "coalesce(nullif(link, ''), 'N/A')"
_RANK_COLUMN = "row_number() OVER (ORDER BY created_local DESC NULLS LAST, id) AS place"
_IS_RECENT = "created_at > TIMESTAMPTZ '2019-02-27 12:00:00+00'"

SCAN_JOBS = "SELECT * FROM jobs"

FILTER_SOURCE = "SELECT * FROM jobs WHERE source = 'Mural Anil'"

LISTING_VIEW = (
    f"SELECT id, source, title, company, link, {_LOCAL_TEXT} AS created_local FROM jobs"
)

LOCAL_TIME = f"SELECT id, {_LOCAL_TEXT} AS created_local FROM jobs"

LINK_OR_NA = f"SELECT id, {_SHOWN_LINK} AS link FROM jobs"

LIST_JOBS = (
    f"SELECT {_RANK_COLUMN}, * REPLACE ({_SHOWN_LINK} AS link) FROM ({LISTING_VIEW})"
)

LATEST_JOBS = f"{LIST_JOBS} QUALIFY place <= 10"

LATEST_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id)::INT AS place,
       id, source AS fonte, title AS titulo, company AS empresa, {_LOCAL_TEXT} AS data
FROM jobs
QUALIFY place <= 20
"""

SEARCH_JOBS = f"""SELECT * FROM jobs WHERE source = 'Mural Anil' AND {matches_search_sql("'Sênior'")}"""

SEARCH_LISTING = f"""SELECT {_RANK_COLUMN}, * FROM ({LISTING_VIEW}) WHERE {matches_search_sql("'sistema_'")}"""

SAVED_SEARCH_DIGEST = f"""
WITH {SEARCH_HITS}
SELECT search_id,
       count(id) AS n_jobs,
       coalesce(list(id ORDER BY created_at DESC NULLS LAST, id) FILTER (id IS NOT NULL), [])[:10] AS newest_ids
FROM searches LEFT JOIN hits USING (search_id)
GROUP BY search_id
"""

COUNT_JOBS = "SELECT count(*) AS n_jobs FROM jobs"

COUNT_FOR_SOURCE = """
SELECT source, (SELECT count(*) FROM jobs WHERE asked.source IN ('', jobs.source)) AS n_jobs
FROM (SELECT source FROM boards UNION SELECT '') asked
"""

COUNT_BY_SOURCE = "SELECT source, count(*) AS n_jobs FROM jobs GROUP BY source"

COUNT_LAST_24H = f"SELECT count(*) AS n_jobs FROM jobs WHERE {_IS_RECENT}"

RECENCY_CUTOFF = (
    f"SELECT id, created_at, coalesce({_IS_RECENT}, false) AS is_recent FROM jobs"
)

TOP_COMPANIES = """
SELECT row_number() OVER (ORDER BY count(*) DESC, company)::INT AS place, company, count(*) AS n_jobs
FROM jobs
GROUP BY company
QUALIFY place <= 10
"""

SUMMARY_REPORT = f"""
SELECT 'total' AS section, 1 AS place, NULL::VARCHAR AS label, count(*) AS n_jobs FROM jobs
UNION ALL
SELECT 'last_24h', 1, NULL, n_jobs FROM ({COUNT_LAST_24H})
UNION ALL
SELECT 'source', row_number() OVER (ORDER BY n_jobs DESC, source)::INT, * FROM ({COUNT_BY_SOURCE})
UNION ALL
SELECT 'company', * FROM ({TOP_COMPANIES})
"""
