"""Ingest rules exposed as Spark SQL functions.

The scalar functions are SQL UDFs, so Spark inlines them and they need no Python worker. Each returns the same values
as its counterpart in `jobsieve.functions`. Only `job_cards`, a UDTF for lateral joins, runs Python:

    SELECT page_id, clean_text(title_raw) FROM listing_pages, LATERAL job_cards(html)
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf
from pyspark.sql.udtf import UserDefinedTableFunction

from jobsieve.functions import keywords
from jobsieve.functions.markup import CardLayout, Page
from jobsieve.functions.sql_text import string_literal
from jobsieve.functions.text import WHITE_SPACE, WHITE_SPACE_CLASS
from jobsieve.functions.times import LOCAL_ZONE
from jobsieve.operators.cards import MISSING_COMPANY, MISSING_TITLE
from jobsieve.operators.extraction import JOB_CARD_LAYOUT, card_schema


class SqlFunction(NamedTuple):
    signature: str
    returns: str
    comment: str
    body: str


def _keyword_match_sql(title: str, keyword: str) -> str:
    """Build the SQL equivalent of `keywords.matches` for a normalized title and keyword.

    The expression is inlined because Spark does not allow SQL UDF calls inside a lambda.
    """
    match_input = f"concat({keyword}, '\\t', substr({title}, greatest(position({keyword}, {title}) - 1, 1)))"
    return f"""contains({title}, {keyword}) AND if(
        length({keyword}) <= {keywords.SHORT_KEYWORD_LENGTH},
        {match_input} RLIKE {string_literal(keywords.WORD_BOUNDARY_PATTERN)},
        {match_input} RLIKE {string_literal(keywords.STANDALONE_KEYWORD_PATTERN)})"""


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


# Listed in dependency order: a function may only call those defined before it.
SCALAR_FUNCTIONS = [
    SqlFunction(
        "clean_text(text STRING)",
        "STRING",
        "The text trimmed, with each run of Unicode white space made one space. Null becomes empty.",
        f"trim(regexp_replace(coalesce(text, ''), {string_literal(WHITE_SPACE_CLASS + '+')}, ' '))",
    ),
    SqlFunction(
        "fold_text(text STRING)",
        "STRING",
        "The text cleaned and lower-cased. Accents stay.",
        "lower(clean_text(text))",
    ),
    SqlFunction(
        "job_hash(source STRING, title STRING, company STRING)",
        "STRING",
        "The hash that identifies a job in the store. Null if a field is null.",
        """CASE WHEN title IS NOT NULL AND company IS NOT NULL
            THEN md5(concat(source, ':', fold_text(title), ':', fold_text(company))) END""",
    ),
    SqlFunction(
        "page_failed(status INT, error STRING)",
        "BOOLEAN",
        "Whether a request failed in transport or with an HTTP error. Never null.",
        "error IS NOT NULL OR coalesce(status >= 400 AND status <= 599, false)",
    ),
    SqlFunction(
        "is_complete_card(title STRING, company STRING)",
        "BOOLEAN",
        "Whether a raw card has a title and a company, even empty ones, that are no placeholders. Never null.",
        f"""title IS NOT NULL AND clean_text(title) != {string_literal(MISSING_TITLE)}
            AND company IS NOT NULL AND clean_text(company) != {string_literal(MISSING_COMPANY)}""",
    ),
    SqlFunction(
        "usable_keywords(keywords ARRAY<STRING>)",
        "ARRAY<STRING>",
        "Keywords as typed, trimmed and lower-cased, without null and blank entries. Never null.",
        f"""filter(
            transform(coalesce(keywords, array()), typed -> lower(btrim(typed, {string_literal(WHITE_SPACE)}))),
            keyword -> keyword != '')""",
    ),
    SqlFunction(
        "keywords_in_folded(folded_title STRING, usable ARRAY<STRING>)",
        "ARRAY<STRING>",
        "matching_keywords for a title that is folded and keywords that are usable already.",
        f"sort_array(array_distinct(filter(usable, keyword -> {_keyword_match_sql('folded_title', 'keyword')})))",
    ),
    SqlFunction(
        "matching_keywords(title STRING, keywords ARRAY<STRING>)",
        "ARRAY<STRING>",
        "The distinct usable keywords that the title holds as whole words or phrases, sorted.",
        "keywords_in_folded(fold_text(title), usable_keywords(keywords))",
    ),
    SqlFunction(
        "matches_keywords(title STRING, keywords ARRAY<STRING>)",
        "BOOLEAN",
        "Whether the title passes the filter of a run with these keywords. Never null.",
        "size(matching_keywords(title, keywords)) > 0",
    ),
    SqlFunction(
        "absolute_link(base_url STRING, href STRING)",
        "STRING",
        "The address of a board followed by the href. Null if either is missing or the href is empty.",
        "CASE WHEN href != '' THEN concat(base_url, href) END",
    ),
    SqlFunction(
        "contains_text(text STRING, search_text STRING)",
        "BOOLEAN",
        "Whether a search finds the text: % and _ are wildcards, and only ASCII letters ignore case.",
        rf"{_ascii_lower('text')} LIKE concat('%', replace({_ascii_lower('search_text')}, '\\', '\\\\'), '%')",
    ),
    SqlFunction(
        f"time_text(moment TIMESTAMP, zone STRING DEFAULT {string_literal(LOCAL_ZONE)})",
        "STRING",
        "The time as yyyy-MM-dd HH:mm:ss on the clock of a zone, whatever that of the session.",
        """CAST(TIMESTAMP_NTZ '1970-01-01 00:00:00'
            + CAST(unix_seconds(from_utc_timestamp(moment, zone)) AS INTERVAL SECOND) AS STRING)""",
    ),
]


def register_functions(
    spark: SparkSession, layout: CardLayout = JOB_CARD_LAYOUT
) -> None:
    """Register `SCALAR_FUNCTIONS` and the `job_cards` UDTF in the session.

    Use `DESCRIBE FUNCTION EXTENDED` to view a scalar function's documentation.
    """
    for signature, return_type, comment, body in SCALAR_FUNCTIONS:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {return_type}"
            f" COMMENT {string_literal(comment)} RETURN {body}"
        )
    spark.udtf.register("job_cards", card_table_function(layout))


def card_table_function(layout: CardLayout) -> UserDefinedTableFunction:
    """Build a UDTF that parses a page's HTML (string or bytes) into `card_no` and the raw fields of each card.

    A missing element or attribute yields null, and an empty one yields ''. A null page yields no rows.
    """

    class Cards:
        def eval(self, html: str | bytes | None) -> Iterator[tuple]:
            yield from Page(
                html
                if isinstance(html, str)
                else (html or b"").decode(errors="replace")
            ).cards(layout)

    return udtf(Cards, returnType=card_schema(layout), useArrow=False).asDeterministic()
