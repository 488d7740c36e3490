"""DuckDB reference SQL for the `keywords` queries. The greedy set cover has no SQL equivalent."""

from jobsieve.plans.common_sql import (
    CARD_MATCHES,
    CARD_OUTCOMES,
    CARDS,
    RUN_KEYWORDS,
    WORD_CHAR_PATTERN,
    normalize_sql,
    local,
    matches,
)

_JOB_MATCHES = f"""{RUN_KEYWORDS},
weekly_jobs AS (
    SELECT *, {normalize_sql("title")} AS title_folded, date_trunc('week', {local("created_at")})::DATE AS week_start
    FROM jobs
),
job_matches AS (
    SELECT * FROM weekly_jobs
    JOIN (SELECT DISTINCT keyword, short_rule FROM run_keywords) ON {matches("title_folded", "keyword")}
)"""

KEYWORD_YIELD = f"""
WITH {CARD_OUTCOMES},
shared AS (
    SELECT s.seq FROM saved s JOIN outcomes o USING (job_hash) WHERE o.outcome = 'duplicate' AND o.keyword != s.keyword
)
SELECT keyword,
       count(*) AS n_cards,
       count(*) FILTER (outcome = 'saved') AS saved,
       count(*) FILTER (outcome = 'duplicate') AS duplicates,
       count(*) FILTER (outcome = 'filtered') AS filtered,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'error') AS errors,
       count(*) FILTER (outcome = 'saved' AND seq NOT IN (SELECT seq FROM shared)) AS n_only_here,
       saved / n_cards AS save_rate
FROM outcomes
GROUP BY keyword
"""

PAGE_DEPTH_YIELD = f"""
WITH {CARD_MATCHES},
depths AS (SELECT source, min(page) AS page FROM kept ANTI JOIN jobs USING (job_hash) GROUP BY source, job_hash),
counted AS (
    SELECT source, page, count(*) AS n_cards,
           (SELECT count(*) FROM depths d WHERE d.source = c.source AND d.page = c.page) AS n_new_jobs
    FROM cards c
    GROUP BY source, page
)
SELECT *, sum(n_new_jobs) OVER (PARTITION BY source ORDER BY page)
          / nullif(sum(n_new_jobs) OVER (PARTITION BY source), 0) AS reached_share
FROM counted
"""

KEYWORD_RESULT_OVERLAP = f"""
WITH {CARDS},
results AS (SELECT keyword, job_hash, count(*) OVER (PARTITION BY keyword) AS n FROM complete GROUP BY 1, 2)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM results a JOIN results b ON a.job_hash = b.job_hash AND a.keyword < b.keyword
GROUP BY 1, 2, 3, 4
"""

SPONSORED_JOBS = f"""
WITH {CARDS}
SELECT source, job_hash, min(seq) AS first_seq, count(DISTINCT (run_id, keyword)) AS n_unrelated,
       n_unrelated / n_searches AS share
FROM complete
JOIN (SELECT source, count(DISTINCT (run_id, keyword)) AS n_searches FROM cards GROUP BY source) USING (source)
WHERE NOT contains(lower(title), keyword)
GROUP BY source, job_hash, n_searches
HAVING n_unrelated >= 3 AND share >= 0.2
"""

FILTERED_TITLE_WORDS = f"""
WITH {CARD_MATCHES},
uses AS (
    SELECT DISTINCT keyword, job_hash, unnest(regexp_extract_all(lower(title), '{WORD_CHAR_PATTERN}+')) AS word
    FROM complete ANTI JOIN kept USING (seq)
)
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, word)::INT AS place,
       word, count(*) AS n_jobs
FROM uses
GROUP BY keyword, word
QUALIFY place <= 20
"""

BACKFILL_KEYWORD_RULE = f"""
WITH {CARDS}, {RUN_KEYWORDS},
admitted AS (
    SELECT job_hash, short_rule, min(seq) AS seq
    FROM (complete ANTI JOIN jobs USING (job_hash))
    JOIN (SELECT run_id, keyword, unnest([true, false]) AS short_rule FROM run_keywords) k USING (run_id)
    WHERE {matches("lower(title)", "k.keyword")}
    GROUP BY job_hash, short_rule
    QUALIFY count(*) OVER (PARTITION BY job_hash) = 1
)
SELECT job_hash, if(short_rule, 'lost', 'gained') AS effect, seq, source, title, company
FROM admitted JOIN complete USING (job_hash, seq)
"""

KEYWORD_DEMAND_WEEKLY = f"""
WITH {_JOB_MATCHES}
SELECT keyword, week_start, count(*) AS n_jobs, count(DISTINCT {normalize_sql("company")}) AS n_companies,
       count(*) / (SELECT count(*) FROM weekly_jobs w WHERE w.week_start = m.week_start) AS share
FROM job_matches m
WHERE week_start IS NOT NULL
GROUP BY keyword, week_start
"""

KEYWORD_COOCCURRENCE = f"""
WITH {_JOB_MATCHES},
counted AS (SELECT id, keyword, count(*) OVER (PARTITION BY keyword) AS n FROM job_matches)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
       count(*) * (SELECT count(*) FROM jobs) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.id = b.id AND a.keyword < b.keyword
GROUP BY 1, 2, 3, 4
"""
