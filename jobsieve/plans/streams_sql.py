"""DuckDB reference SQL for the final results of the `streams` queries, computed in batch over the full tables."""

from jobsieve.plans.common_sql import (
    CARDS,
    PAGES,
    RUN_KEYWORDS,
    SEARCH_HITS,
    SUBMISSIONS,
    to_utc_sql,
)
from jobsieve.plans.views_sql import SUMMARY_REPORT

STREAM_INSERT_JOBS = f"""
WITH {SUBMISSIONS},
counted AS (
    SELECT coalesce(s.source, '') AS source,
           count(id) AS saved,
           count(s.job_hash) - count(id) AS duplicates,
           count(*) - count(s.job_hash) AS errors
    FROM submissions s LEFT JOIN inserted USING (submission_id)
    GROUP BY 1
)
SELECT *, saved + (SELECT count(*) FROM jobs WHERE source = c.source) AS total FROM counted c
"""

STREAM_SUMMARY = f"SELECT * FROM ({SUMMARY_REPORT}) WHERE section != 'last_24h'"

STREAM_LAST_24H = f"""
SELECT source, {to_utc_sql("hour")} AS as_of, count(*) AS n_jobs
FROM (
    SELECT source, {to_utc_sql("created_at")} AS created, date_trunc('hour', created) + to_hours(unnest(range(26))) AS hour
    FROM jobs
)
WHERE created > hour - INTERVAL 24 HOUR AND created <= hour
GROUP BY ALL
"""

STREAM_SEARCH_ALERTS = f"WITH {SEARCH_HITS} SELECT search_id, id AS job_id, source, title, company FROM hits"

STREAM_FETCH_ERRORS = f"""
WITH {PAGES}
SELECT source, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       count(*) AS n_pages,
       count(error) AS n_transport_errors,
       count(*) FILTER (failed AND error IS NULL) AS n_http_errors,
       avg(failed::INT) AS error_rate
FROM captures
GROUP BY ALL
"""

STREAM_RUN_PROGRESS = f"""
WITH {PAGES}, {RUN_KEYWORDS},
planned AS (
    SELECT run_id, count(keyword) * greatest(coalesce(page_limit, 1), 0) AS n_planned
    FROM crawl_runs LEFT JOIN run_keywords USING (run_id)
    GROUP BY run_id, page_limit
)
SELECT run_id, n_planned,
       count(DISTINCT (keyword_index, page)) AS n_fetched,
       count(*) FILTER (failed) AS n_failed,
       max(fetched_at) AS last_fetched_at,
       n_fetched >= n_planned AS finished
FROM planned JOIN captures USING (run_id)
GROUP BY run_id, n_planned
"""

STREAM_LISTING_SPELLS = f"""
WITH {CARDS},
paused AS (
    SELECT job_hash, fetched_at,
           epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY job_hash ORDER BY fetched_at) AS pause
    FROM complete
),
numbered AS (
    SELECT *, count(*) FILTER (pause >= 168 * 3600e6) OVER (PARTITION BY job_hash ORDER BY fetched_at) AS spell
    FROM paused
)
SELECT job_hash, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS n_cards
FROM numbered
GROUP BY job_hash, spell
"""
