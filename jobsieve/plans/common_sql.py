"""DuckDB expressions and CTEs shared by the `_sql` modules. Each rule is written as simply as SQL allows."""

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"


def trim_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def clean_sql(text: str) -> str:
    return f"trim(regexp_replace({text}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def normalize_sql(text: str) -> str:
    return f"lower({clean_sql(text)})"


def job_hash(title: str = "title", company: str = "company") -> str:
    return f"md5(source || ':' || {normalize_sql(title)} || ':' || {normalize_sql(company)})"


def word_set_sql(title: str) -> str:
    words = f"regexp_extract_all(lower({title}), '{WORD_CHAR_PATTERN}+')"
    return f"list_distinct(list_filter({words}, lambda w: NOT regexp_full_match(w, '[0-9]+')))"


def to_utc_sql(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})"


def local(timestamp: str) -> str:
    return f"timezone('America/Sao_Paulo', {timestamp})"


def format_timestamp_sql(naive_timestamp: str) -> str:
    return f"strftime({naive_timestamp}, '%Y-%m-%d %H:%M:%S')"


def matches(title: str, keyword: str) -> str:
    """Build a predicate that tests the keyword at every position in the title and checks word boundaries."""

    def is_word_char(char: str) -> str:
        return f"regexp_matches({char}, '{WORD_CHAR_PATTERN}')"

    prev_is_word = is_word_char(f"substr(' ' || {title}, i, 1)")
    next_is_word = is_word_char(f"substr({title}, i + length({keyword}), 1)")
    first_is_word = is_word_char(f"left({keyword}, 1)")
    last_is_word = is_word_char(f"right({keyword}, 1)")
    return f"""CASE WHEN contains({title}, {keyword}) THEN len(list_filter(
        range(1, length({title}) + 1),
        lambda i: substr({title}, i, length({keyword})) = {keyword} AND if(
            length({keyword}) <= 2 AND short_rule,
            {prev_is_word} != {first_is_word} AND {next_is_word} != {last_is_word},
            NOT {prev_is_word} AND NOT {next_is_word})
    )) > 0 ELSE false END"""


def matches_search_sql(search_text: str) -> str:
    """Build a predicate that checks whether a job's title or company contains the search text."""

    def ascii_lower(text: str) -> str:
        return f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

    pattern = f"'%' || {ascii_lower(search_text)} || '%'"
    return f"({ascii_lower('title')} LIKE {pattern} OR {ascii_lower('company')} LIKE {pattern})"


LAST_ID = "(SELECT coalesce(max(id), 0) FROM jobs)"

RUN_KEYWORDS = f"""
run_keywords AS (
    SELECT run_id, source, keyword, true AS short_rule,
           row_number() OVER (PARTITION BY run_id ORDER BY entry_no)::INT AS keyword_index
    FROM (
        SELECT run_id, source, generate_subscripts(keywords, 1) AS entry_no,
               lower({trim_sql("unnest(keywords)")}) AS keyword
        FROM crawl_runs
    )
    WHERE keyword != ''
)"""

CARDS = f"""
cards AS (
    SELECT *,
           error IS NULL AND title != 'Não encontrado' AND company != 'Não informado' AS is_complete,
           {job_hash()} AS job_hash
    FROM (
        SELECT DISTINCT c.*,
               coalesce({clean_sql("title_raw")}, 'Não encontrado') AS title,
               coalesce({clean_sql("company_raw")}, 'Não informado') AS company,
               base_url || nullif(href, '') AS link,
               nullif(split_part(href, '?', 1), '') AS path
        FROM job_cards c LEFT JOIN boards USING (source)
    )
),
complete AS (SELECT * FROM cards WHERE is_complete)"""

CARD_MATCHES = f"""{CARDS}, {RUN_KEYWORDS},
card_matches AS (
    SELECT DISTINCT seq, run_id, title, k.keyword
    FROM complete JOIN run_keywords k USING (run_id)
    WHERE {matches("lower(title)", "k.keyword")}
),
kept AS (SELECT * FROM complete WHERE seq IN (SELECT seq FROM card_matches))"""

CARD_OUTCOMES = f"""{CARD_MATCHES},
saved AS (
    SELECT * FROM kept
    WHERE job_hash NOT IN (SELECT job_hash FROM jobs)
    QUALIFY seq = min(seq) OVER (PARTITION BY job_hash)
),
outcomes AS (
    SELECT *, CASE
        WHEN error IS NOT NULL THEN 'error'
        WHEN NOT is_complete THEN 'skipped'
        WHEN seq NOT IN (SELECT seq FROM kept) THEN 'filtered'
        WHEN seq IN (SELECT seq FROM saved) THEN 'saved'
        ELSE 'duplicate' END AS outcome
    FROM cards
)"""

SUBMISSIONS = f"""
submissions AS (
    SELECT DISTINCT *, {job_hash()} AS job_hash, date_trunc('second', submitted_at) AS created_at
    FROM job_submissions
),
first_submissions AS (
    SELECT * FROM submissions
    WHERE job_hash IS NOT NULL
    QUALIFY submission_id = min(submission_id) OVER (PARTITION BY job_hash)
),
inserted AS (
    SELECT {LAST_ID} + row_number() OVER (ORDER BY submission_id) AS id, *
    FROM first_submissions
    WHERE job_hash NOT IN (SELECT job_hash FROM jobs)
)"""

PAGES = """
captures AS (
    SELECT DISTINCT * EXCLUDE (html), error IS NOT NULL OR coalesce(status BETWEEN 400 AND 599, false) AS failed
    FROM listing_pages
)"""

SEARCH_HITS = f"""
searches AS (
    SELECT search_id, {trim_sql("keyword")} AS search_text, coalesce({trim_sql("source")}, '') AS wanted
    FROM saved_searches
    WHERE search_text != ''
),
hits AS (
    SELECT search_id, jobs.* FROM searches JOIN jobs ON wanted IN ('', source) AND {matches_search_sql("search_text")}
)"""
