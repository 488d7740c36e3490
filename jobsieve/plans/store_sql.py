"""DuckDB reference SQL for the `store` queries."""

from jobsieve.plans.common_sql import (
    CARDS,
    LAST_ID,
    RUN_KEYWORDS,
    SUBMISSIONS,
    clean_sql,
    normalize_sql,
    job_hash,
    matches,
)

CREATE_JOBS_TABLE = "SELECT * FROM jobs"

TABLE_STATUS = """
SELECT location, if(n_jobs > 0, 'populated', 'empty') AS status, n_jobs, n_jobs > 0 AS ok
FROM (SELECT 'jobs' AS location, count(*) AS n_jobs FROM jobs UNION ALL SELECT 'peer_jobs', count(*) FROM peer_jobs)
"""

CLEAR_JOBS = f"SELECT 0::BIGINT AS n_jobs, {LAST_ID} AS last_id"

CLEAR_AND_RELOAD = f"""
WITH {SUBMISSIONS}
SELECT {LAST_ID} + row_number() OVER (ORDER BY submission_id) AS id,
       source, title, company, link, job_hash, created_at, created_at AS updated_at
FROM first_submissions
"""

COMPACT_STORE = f"""
WITH {SUBMISSIONS},
added AS (
    SELECT {LAST_ID} + row_number() OVER (ORDER BY is_late, submission_id) AS id, source, created_at, is_late
    FROM (
        SELECT *, submitted_at >= TIMESTAMPTZ '2019-04-01 00:00:00+00' AS is_late FROM submissions
        WHERE job_hash IS NOT NULL AND job_hash NOT IN (SELECT job_hash FROM jobs)
        QUALIFY row_number() OVER (PARTITION BY job_hash ORDER BY is_late, submission_id) = 1
    )
)
SELECT source, coalesce(strftime(timezone('UTC', created_at), '%Y-%m'), 'undated') AS month,
       count(*) AS n_jobs, min(id) AS min_id, max(id) AS max_id, count(*) FILTER (is_late) AS n_added
FROM (SELECT * FROM added UNION ALL SELECT id, source, created_at, false FROM jobs)
GROUP BY ALL
"""

MERGE_JOB_STORES = f"""
WITH replaced AS (
    SELECT j.id, p.* EXCLUDE (id), 'replaced' AS action
    FROM peer_jobs p JOIN jobs j ON p.job_hash = j.job_hash
    WHERE p.created_at < coalesce(j.created_at, 'infinity')
)
SELECT * FROM replaced
UNION ALL
SELECT *, 'kept' FROM jobs WHERE id NOT IN (SELECT id FROM replaced)
UNION ALL
SELECT {LAST_ID} + row_number() OVER (ORDER BY id), * EXCLUDE (id), 'added'
FROM peer_jobs WHERE job_hash NOT IN (SELECT job_hash FROM jobs)
"""

REFRESH_LAST_SEEN = f"""
WITH {CARDS}
SELECT id,
       coalesce(last(c.link ORDER BY fetched_at, seq) FILTER (c.link IS NOT NULL), j.link) AS link,
       created_at,
       greatest(updated_at, date_trunc('second', max(fetched_at))) AS updated_at,
       count(seq) AS n_sightings
FROM jobs j LEFT JOIN complete c USING (job_hash)
GROUP BY id, j.link, created_at, j.updated_at
"""

REFILTER_STORE = f"""
WITH {RUN_KEYWORDS},
tested AS (
    SELECT id, source, keyword, {matches("title_folded", "keyword")} AS is_match
    FROM (SELECT id, source, {normalize_sql("title")} AS title_folded FROM jobs)
    LEFT JOIN (SELECT DISTINCT source, keyword, short_rule FROM run_keywords) USING (source)
)
SELECT id, source,
       (count(*) FILTER (is_match))::INT AS n_keywords,
       if(count(keyword) > 0 AND n_keywords = 0, 'archived', 'kept') AS action
FROM tested
GROUP BY id, source
"""

AUDIT_STORE = f"""
WITH checked AS (
    SELECT id,
           job_hash != {job_hash()} AS stale_hash,
           id > min(id) OVER (PARTITION BY {job_hash()}) AS repeated_job,
           title != {clean_sql("title")} OR company != {clean_sql("company")} AS unclean_text,
           {clean_sql("title")} = '' OR {clean_sql("company")} = '' AS blank_text,
           source NOT IN (SELECT source FROM boards) AS unknown_source,
           coalesce(link, '') = '' AS missing_link,
           link != '' AND id > min(id) OVER (PARTITION BY link) AS repeated_link,
           created_at IS NULL OR updated_at IS NULL AS missing_time,
           created_at != updated_at AS changed_time
    FROM jobs
)
SELECT id, problem
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (id)) INTO NAME problem VALUE is_broken)
WHERE is_broken
"""
