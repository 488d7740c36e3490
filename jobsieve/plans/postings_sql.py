"""DuckDB reference SQL for the `postings` queries."""

from jobsieve.plans.common_sql import CARDS, to_utc_sql

WEEKLY_LISTING_CHANGES = f"""
WITH {CARDS},
listed AS (
    SELECT *, week_start - lag(week_start) OVER job AS days_since, lead(week_start) OVER job - week_start AS days_until
    FROM (SELECT DISTINCT source, job_hash, date_trunc('week', {to_utc_sql("fetched_at")})::DATE AS week_start FROM complete)
    WINDOW job AS (PARTITION BY source, job_hash ORDER BY week_start)
)
SELECT source, week_start,
       count(*) AS n_listed,
       count(*) FILTER (days_since IS NULL) AS n_new,
       count(*) FILTER (days_since = 7) AS n_stayed,
       count(*) FILTER (days_since > 7) AS n_returned,
       (SELECT count(*) FROM listed b
        WHERE b.source = l.source AND b.week_start = l.week_start - 7 AND b.days_until IS DISTINCT FROM 7) AS n_gone
FROM listed l
GROUP BY source, week_start
"""

OPEN_JOBS_DAILY = f"""
WITH {CARDS},
spans AS (
    SELECT source, min({to_utc_sql("fetched_at")})::DATE AS first_day, max({to_utc_sql("fetched_at")})::DATE AS last_day
    FROM complete
    GROUP BY source, job_hash
)
SELECT source, first_day + age AS day,
       count(*) AS n_open,
       count(*) FILTER (age = 0) AS n_opened,
       count(*) FILTER (first_day + age = last_day) AS n_last_seen,
       avg(age) AS mean_age_days
FROM (SELECT *, unnest(range(last_day - first_day + 1))::INT AS age FROM spans)
GROUP BY 1, 2
"""

REPOSTED_JOBS = f"""
WITH {CARDS}
SELECT job_hash, count(*) AS n_paths,
       first(path ORDER BY seen, path) AS first_path, last(path ORDER BY seen, path) AS newest_path,
       min(seen) AS first_seen, max(seen) AS reposted_at
FROM (SELECT job_hash, path, min(fetched_at) AS seen FROM complete WHERE path IS NOT NULL GROUP BY ALL)
GROUP BY job_hash
HAVING count(*) > 1
"""

LINK_HISTORY = f"""
WITH {CARDS},
starts AS (
    SELECT *, row_number() OVER in_time AS card_no, count(*) OVER (PARTITION BY source, path) AS n_path_cards
    FROM complete
    WHERE path IS NOT NULL
    WINDOW in_time AS (PARTITION BY source, path ORDER BY fetched_at, seq)
    QUALIFY job_hash IS DISTINCT FROM lag(job_hash) OVER in_time
)
SELECT source, path, (row_number() OVER versions)::INT AS version_no, title, company,
       fetched_at AS valid_from,
       lead(fetched_at) OVER versions AS valid_to,
       coalesce(lead(card_no) OVER versions, n_path_cards + 1) - card_no AS n_cards
FROM starts
WINDOW versions AS (PARTITION BY source, path ORDER BY card_no)
"""

POSTING_FAMILIES = f"""
WITH RECURSIVE {CARDS},
postings AS (SELECT DISTINCT job_hash, source, path, lower(title) AS title, lower(company) AS company FROM complete),
links AS (
    SELECT a.job_hash AS here, b.job_hash AS there FROM postings a JOIN postings b USING (source, path)
    UNION
    SELECT a.job_hash, b.job_hash FROM postings a JOIN postings b USING (title, company) WHERE company != ''
),
reached(job_hash, other) AS (
    SELECT job_hash, job_hash FROM postings
    UNION
    SELECT job_hash, there FROM reached JOIN links ON other = here
)
SELECT job_hash, min(other) AS family, count(*) AS family_size FROM reached GROUP BY job_hash
"""
