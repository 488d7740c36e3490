"""DuckDB reference SQL for the `ingest` queries, excluding those that require an HTML parser."""

from jobsieve.plans.common_sql import CARD_OUTCOMES, LAST_ID, SUBMISSIONS

INGEST_CARDS = f"""
WITH {CARD_OUTCOMES}
SELECT * FROM jobs
UNION ALL
SELECT {LAST_ID} + row_number() OVER (ORDER BY seq), source, title, company, link, job_hash,
       date_trunc('second', fetched_at), date_trunc('second', fetched_at)
FROM saved
"""

RUN_REPORT = f"""
WITH {CARD_OUTCOMES},
searching AS (SELECT DISTINCT run_id, source FROM run_keywords),
totals AS (
    SELECT run_id,
           (SELECT count(*) FROM jobs WHERE source = r.source)
           + (SELECT count(*) FROM saved WHERE source = r.source AND run_id <= r.run_id) AS total
    FROM searching r
)
SELECT run_id,
       count(*) FILTER (outcome = 'saved') AS saved,
       count(*) FILTER (outcome = 'duplicate') AS duplicates,
       count(*) FILTER (outcome = 'error') AS errors,
       count(*) FILTER (outcome = 'filtered') AS filtered,
       coalesce(max(total), 0) AS total
FROM crawl_runs LEFT JOIN (totals LEFT JOIN outcomes USING (run_id)) USING (run_id)
GROUP BY run_id
"""

INGEST_RESTART = f"""
WITH {CARD_OUTCOMES},
handled AS (
    SELECT * FROM (SELECT unnest([1, 2, 3]) AS attempt, * FROM outcomes)
    WHERE attempt > 1 OR fetched_at < TIMESTAMPTZ '2019-04-01 00:00:00+00'
),
added AS (
    SELECT attempt, seq, source, {LAST_ID} + row_number() OVER (ORDER BY attempt, seq) AS id
    FROM (
        SELECT * FROM handled
        WHERE outcome IN ('saved', 'duplicate') AND job_hash NOT IN (SELECT job_hash FROM jobs)
        QUALIFY row_number() OVER (PARTITION BY job_hash ORDER BY attempt, seq) = 1
    )
),
stored AS (SELECT 0 AS attempt, source, id FROM jobs UNION ALL SELECT attempt, source, id FROM added),
counted AS (
    SELECT attempt, source,
           count(id) AS saved,
           count(*) FILTER (outcome IN ('saved', 'duplicate') AND id IS NULL) AS duplicates,
           count(*) FILTER (outcome = 'filtered') AS filtered,
           count(*) FILTER (outcome = 'error') AS errors
    FROM (SELECT DISTINCT unnest([1, 2, 3]) AS attempt, source FROM cards)
    LEFT JOIN handled USING (attempt, source)
    LEFT JOIN added USING (attempt, source, seq)
    GROUP BY ALL
)
SELECT c.*,
       (SELECT count(*) FROM stored WHERE source = c.source AND attempt <= c.attempt) AS total,
       (SELECT max(id) FROM stored WHERE source = c.source AND attempt <= c.attempt) AS max_id
FROM counted c
"""

INSERT_JOBS = f"""
WITH {SUBMISSIONS}
SELECT submission_id,
       CASE WHEN s.job_hash IS NULL THEN 'error' WHEN id IS NULL THEN 'duplicate' ELSE 'saved' END AS outcome,
       s.job_hash, id
FROM submissions s LEFT JOIN inserted USING (submission_id)
"""

INGEST_CONCURRENT = f"""
WITH {CARD_OUTCOMES}, {SUBMISSIONS}
SELECT *, NULL::VARCHAR AS writer, false AS contested FROM jobs
UNION ALL
SELECT id, source, title, company, link, job_hash, created_at, created_at,
       'insert', job_hash IN (SELECT job_hash FROM saved)
FROM inserted
UNION ALL
SELECT {LAST_ID} + (SELECT count(*) FROM inserted) + row_number() OVER (ORDER BY seq), source, title, company, link,
       job_hash, date_trunc('second', fetched_at), date_trunc('second', fetched_at), 'crawl', false
FROM saved WHERE job_hash NOT IN (SELECT job_hash FROM inserted)
"""

ASSIGN_IDS = f"WITH {SUBMISSIONS} SELECT id, submission_id, job_hash FROM inserted"

STAMP_TIMES = f"WITH {SUBMISSIONS} SELECT submission_id, created_at, created_at AS updated_at FROM submissions"
