"""DuckDB SQL reference implementations of the queries in `crawl`, except those that need an HTML parser."""

from jobsieve.plans.common_sql import PAGES, RUN_KEYWORDS

_URL_EXPR = (
    "base_url || '/vagas-de-' || replace(keyword, ' ', '-') || '?pagina=' || page"
)

_REQUESTS = f"""{RUN_KEYWORDS},
requests AS (
    SELECT run_id, keyword_index, page, keyword, {_URL_EXPR} AS url
    FROM run_keywords
    JOIN (SELECT run_id, unnest(range(1, coalesce(page_limit, 1) + 1))::INT AS page FROM crawl_runs) USING (run_id)
    LEFT JOIN boards USING (source)
)"""

NORMALIZE_KEYWORDS = (
    f"WITH {RUN_KEYWORDS} SELECT run_id, keyword_index, keyword FROM run_keywords"
)

SEARCH_URL = f"SELECT DISTINCT page_id, {_URL_EXPR} AS url FROM listing_pages LEFT JOIN boards USING (source)"

REQUEST_PLAN = f"WITH {_REQUESTS} SELECT * FROM requests"

REFETCH_PLAN = f"""
WITH {_REQUESTS}, {PAGES}
SELECT run_id, keyword_index, page, r.keyword, url,
       if(count(page_id) = 0, 'missing', 'failed') AS reason,
       last(status ORDER BY page_id) AS last_status
FROM requests r LEFT JOIN captures USING (run_id, keyword_index, page)
WHERE run_id NOT IN (SELECT run_id FROM job_cards)
GROUP BY ALL
HAVING count(*) FILTER (NOT failed) = 0
"""

FETCH_OUTAGES = f"""
WITH {PAGES},
ordered AS (
    SELECT *,
           count(*) FILTER (NOT failed) OVER in_time AS successes_so_far,
           lead(fetched_at) OVER in_time AS next_at
    FROM captures
    WINDOW in_time AS (PARTITION BY source ORDER BY fetched_at, page_id)
)
SELECT source,
       first(page_id ORDER BY fetched_at, page_id) AS first_page_id,
       min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at,
       count(*) AS n_pages,
       count(DISTINCT run_id) AS n_runs,
       last(next_at ORDER BY fetched_at, page_id) AS recovered_at
FROM ordered
WHERE failed
GROUP BY source, successes_so_far
HAVING count(*) >= 3
"""
