"""DuckDB SQL reference implementations of the queries in `cards`."""

from jobsieve.plans import common_sql
from jobsieve.plans.common_sql import CARD_MATCHES, CARDS, clean_sql, normalize_sql

CLEAN_TEXT = f"""
SELECT DISTINCT seq, coalesce({clean_sql("title_raw")}, '') AS title, coalesce({clean_sql("company_raw")}, '') AS company
FROM job_cards
"""

NORMALIZE_TEXT = f"""
SELECT DISTINCT seq, coalesce({normalize_sql("title_raw")}, '') AS title, coalesce({normalize_sql("company_raw")}, '') AS company
FROM job_cards
"""

DEFAULT_FIELDS = f"WITH {CARDS} SELECT seq, title, company FROM cards"

DROP_INCOMPLETE = f"WITH {CARDS} SELECT seq, source, title, company FROM complete"

JOB_HASH = f"WITH {CARDS} SELECT seq, job_hash FROM complete"

ABSOLUTE_LINK = f"WITH {CARDS} SELECT seq, link FROM cards"

CLEAN_CARDS = f"""
WITH {CARDS}
SELECT seq, title, company, link, is_complete, if(is_complete, job_hash, NULL) AS job_hash FROM cards
"""

_MATCHED_KEYWORDS_QUERY = f"WITH {CARD_MATCHES} SELECT seq, run_id, title, list(keyword ORDER BY keyword) AS matched FROM card_matches"

FILTER_KEYWORDS = f"{_MATCHED_KEYWORDS_QUERY} GROUP BY ALL"

MATCH_SHORT_KEYWORD = (
    f"{_MATCHED_KEYWORDS_QUERY} WHERE length(keyword) <= 2 GROUP BY ALL"
)

MATCH_LONG_KEYWORD = f"{_MATCHED_KEYWORDS_QUERY} WHERE length(keyword) > 2 GROUP BY ALL"

DEDUP_FIRST_SEEN = f"""
WITH {CARDS}
SELECT job_hash, seq, source, title, company, href, count(*) OVER (PARTITION BY job_hash) AS n_cards
FROM complete
QUALIFY seq = min(seq) OVER (PARTITION BY job_hash)
"""

JOBS_EXIST = f"""
WITH {CARDS}
SELECT seq, job_hash, id IS NOT NULL AS is_stored, id AS job_id FROM complete LEFT JOIN jobs USING (job_hash)
"""

NEW_JOBS = f"SELECT * FROM ({DEDUP_FIRST_SEEN}) WHERE job_hash NOT IN (SELECT job_hash FROM jobs)"

CARD_OUTCOMES = f"""
WITH {common_sql.CARD_OUTCOMES}
SELECT seq, run_id, outcome, if(outcome IN ('saved', 'duplicate'), job_hash, NULL) AS job_hash FROM outcomes
"""

TOP_HIRING_COMPANIES = f"""
WITH {CARD_MATCHES}
SELECT row_number() OVER (ORDER BY count(*) DESC, company)::INT AS place, company, count(*) AS n_jobs
FROM (SELECT arg_min(company, seq) AS company FROM kept GROUP BY job_hash)
GROUP BY company
QUALIFY place <= 10
"""
