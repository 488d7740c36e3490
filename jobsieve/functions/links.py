"""URL expressions for search result pages and job postings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    replace,
    substring_index,
    when,
)

# Path and query template for a board's search result page, formatted with the keyword and page number.
SEARCH_PATH = "/vagas-de-%s?pagina=%d"
# Displayed in listings when a job has no link.
MISSING_LINK_PLACEHOLDER = "N/A"


def build_search_url(
    base_url: Column, keyword: Column, page: Column, search_path: str = SEARCH_PATH
) -> Column:
    """Build the URL of a search result page. Spaces in the keyword become hyphens; nothing is URL-encoded."""
    slug = replace(keyword, lit(" "), lit("-"))
    return concat(base_url, format_string(search_path, slug, page))


def absolute_link(base_url: Column, href: Column) -> Column:
    """Prepend the board's base URL to the href. Return null if either is null or the href is empty."""
    return when(href != "", concat(base_url, href))


def strip_query_string(href: Column | str) -> Column:
    """Remove the query string, which only holds tracking parameters. Return null if the result is empty."""
    path = substring_index(href, "?", 1)
    return when(path != "", path)


def link_or_placeholder(link: Column) -> Column:
    """Return the link, or a placeholder if it is null or empty."""
    return when(link != "", link).otherwise(MISSING_LINK_PLACEHOLDER)
