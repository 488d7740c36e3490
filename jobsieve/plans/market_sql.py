"""DuckDB reference SQL for the `market` queries. Recommendations are omitted because ties make them ambiguous."""

from jobsieve.plans.common_sql import normalize_sql, local, word_set_sql

DAILY_NEW_JOBS = f"""
WITH dated AS (SELECT id, source, {local("created_at")}::DATE AS day FROM jobs WHERE created_at IS NOT NULL),
calendar AS (
    SELECT source, min(day) + unnest(range(max(day) - min(day) + 1))::INT AS day FROM dated GROUP BY source
)
SELECT source, day, count(id) AS n_jobs,
       (sum(count(id)) OVER (PARTITION BY source ORDER BY day ROWS 6 PRECEDING))::BIGINT AS n_last_7_days,
       (sum(count(id)) OVER (PARTITION BY source ORDER BY day))::BIGINT AS n_so_far
FROM calendar LEFT JOIN dated USING (source, day)
GROUP BY source, day
"""

TOP_COMPANIES_MONTHLY = f"""
WITH ranked AS (
    SELECT source, month_start,
           (row_number() OVER (PARTITION BY source, month_start ORDER BY count(*) DESC, company))::INT AS place,
           company, count(*) AS n_jobs,
           count(*) / sum(count(*)) OVER (PARTITION BY source, month_start) AS share
    FROM (SELECT *, date_trunc('month', {local("created_at")})::DATE AS month_start FROM jobs)
    WHERE month_start IS NOT NULL
    GROUP BY source, month_start, company
)
SELECT r.*, earlier.place AS previous_place
FROM ranked r
LEFT JOIN ranked earlier
    ON (earlier.source, earlier.company) = (r.source, r.company)
    AND earlier.month_start + INTERVAL 1 MONTH = r.month_start
WHERE r.place <= 10
"""

BOARD_OVERLAP = f"""
WITH openings AS (
    SELECT {normalize_sql("title")} AS opening, {normalize_sql("company")} AS employer, source, epoch(min(created_at)) AS seen
    FROM jobs
    WHERE employer != ''
    GROUP BY ALL
)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS n_shared,
       count(*) FILTER (a.seen < b.seen) AS n_a_first,
       count(*) FILTER (b.seen < a.seen) AS n_b_first,
       avg(b.seen - a.seen) AS mean_lag_seconds
FROM openings a JOIN openings b USING (opening, employer)
WHERE a.source < b.source
GROUP BY ALL
"""

COMPANY_SPELLINGS = f"""
SELECT {normalize_sql("company")} AS company_folded,
       first(company ORDER BY n_spelled DESC, company) AS display_name,
       count(DISTINCT company) AS n_spellings, count(*) AS n_jobs, count(DISTINCT source) AS n_sources,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM (SELECT *, count(*) OVER (PARTITION BY company) AS n_spelled FROM jobs)
GROUP BY company_folded
"""

COMPANY_ALIAS_GROUPS = rf"""
WITH RECURSIVE companies AS (
    SELECT company, count(*) AS n_jobs, regexp_replace(
        strip_accents(regexp_replace({normalize_sql("company")}, ' (ltda|ltda\.|s/a|s\.a\.)$', '')), '[^a-z0-9]', '', 'g'
    ) AS name
    FROM jobs
    GROUP BY company
),
links AS (
    SELECT a.company AS here, b.company AS there
    FROM companies a JOIN companies b ON abs(length(a.name) - length(b.name)) <= 1
    WHERE (a.name = b.name AND a.name != '')
       OR (least(length(a.name), length(b.name)) >= 8 AND levenshtein(a.name, b.name) = 1)
),
reached(company, other) AS (
    SELECT company, company FROM companies
    UNION
    SELECT company, there FROM reached JOIN links ON other = here
)
SELECT c.company, c.n_jobs,
       first(o.company ORDER BY o.n_jobs DESC, o.company) AS group_name, sum(o.n_jobs)::BIGINT AS group_jobs
FROM companies c JOIN reached USING (company) JOIN companies o ON o.company = other
GROUP BY ALL
"""

NEAR_DUPLICATE_JOBS = f"""
WITH titles AS (SELECT id, source, {normalize_sql("company")} AS employer, {word_set_sql("title")} AS words FROM jobs),
pairs AS (
    SELECT a.id, b.id AS earlier_id, len(list_intersect(a.words, b.words)) AS n_both,
           len(a.words) + len(b.words) - n_both AS n_either
    FROM titles a JOIN titles b USING (source, employer)
    WHERE b.id < a.id
)
SELECT id, earlier_id, n_both / n_either AS similarity
FROM pairs
WHERE n_both > 0 AND 5 * n_both >= 4 * n_either
QUALIFY row_number() OVER (PARTITION BY id ORDER BY similarity DESC, earlier_id) = 1
"""
