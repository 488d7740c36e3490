"""Measure the store's coverage of crawled jobs, using plain SQL over the raw pages."""

from pyspark.sql import DataFrame

STORE_COVERAGE = """
WITH cards AS (
    SELECT page_id, card_no, run_id, source, title_raw, company_raw
    FROM (SELECT * FROM {pages} WHERE NOT page_failed(status, error)), LATERAL job_cards(html)
    WHERE is_complete_card(title_raw, company_raw)
),
screened AS (
    SELECT DISTINCT page_id, card_no, cards.source,
        CASE WHEN matches_keywords(title_raw, keywords) THEN job_hash(cards.source, title_raw, company_raw) END AS offer
    FROM cards LEFT JOIN {runs} USING (run_id)
),
offers AS (SELECT source, offer, count(*) AS n_cards FROM screened GROUP BY source, offer),
tally AS (
    SELECT offers.source, true AS is_crawled, 0 AS n_stored, n_cards, offer, stored.job_hash AS stored_offer
    FROM offers LEFT JOIN IDENTIFIER(:jobs) stored ON offer = stored.job_hash
    UNION ALL SELECT source, false, count(*), 0, NULL, NULL FROM IDENTIFIER(:jobs) GROUP BY source
    UNION ALL SELECT DISTINCT source, true, 0, 0, NULL, NULL FROM {pages}
)
SELECT source, sum(n_stored) AS n_stored, sum(n_cards) AS n_cards, count(offer) AS n_offered,
    count(offer) - count(stored_offer) AS n_missing
FROM tally GROUP BY source HAVING bool_or(is_crawled)
"""


def store_coverage(
    jobs_table: str, pages_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Reconcile `jobs_table` against crawled pages. Call `register_functions` on the session first.

    Returns one row per crawled `source` with `n_stored` (stored jobs), `n_cards` (complete cards), `n_offered`
    (distinct jobs among the cards that pass their run's keyword filter) and `n_missing` (offered jobs absent from
    the table). Duplicate pages are counted once.
    """
    return pages_df.sparkSession.sql(
        STORE_COVERAGE, args={"jobs": jobs_table}, pages=pages_df, runs=runs_df
    )
