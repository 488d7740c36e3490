"""Whole-word keyword matching, used to filter crawled job titles during ingestion."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    exists,
    greatest,
    length,
    lit,
    lower,
    position,
    sort_array,
    substr,
    transform,
    when,
)

from jobsieve.functions.text import NON_WORD_CHAR, WORD_CHAR, trim_whitespace

SHORT_KEYWORD_LENGTH = 2

# Keywords vary by row, so a regex built from the keyword would be recompiled for every row. These
# constant patterns match against '<keyword><tab><title>' instead and find the keyword by backreference.
_CHAR_BEFORE_BOUNDARY = f"(?:{NON_WORD_CHAR}(?={WORD_CHAR})|{WORD_CHAR}(?!{WORD_CHAR}))"
STANDALONE_KEYWORD_PATTERN = (
    rf"(?s)\A([^\t]++).*?(?=.\1){NON_WORD_CHAR}\1(?!{WORD_CHAR})"
)
WORD_BOUNDARY_PATTERN = (
    rf"(?s)\A((.?).)(?=\t).*?(?=.\1){_CHAR_BEFORE_BOUNDARY}\2{_CHAR_BEFORE_BOUNDARY}"
)


def usable_keywords(keywords: Column | str) -> Column:
    """Trim and lowercase an array of raw keywords, dropping null and blank entries.

    Order and duplicates are preserved because each entry is searched in turn. A null array becomes empty.
    """
    normalized = transform(keywords, lambda keyword: lower(trim_whitespace(keyword)))
    return coalesce(F.filter(normalized, lambda keyword: keyword != ""), array())


def is_short(keyword: Column) -> Column:
    """Return whether the short-keyword rule applies to the keyword; see `matches`."""
    return length(keyword) <= SHORT_KEYWORD_LENGTH


def matches(title: Column, keyword: Column, short_rule: bool = True) -> Column:
    """Return whether a normalized title contains a normalized keyword as a literal whole word or phrase.

    The keyword must not be adjacent to a word character, so 'java' does not match 'javascript'. Keywords of one
    or two characters require a word boundary at each end instead. This only differs when the keyword starts or
    ends with a symbol, which must then be adjacent to a word character: 'c#' matches 'c#7' but not 'c# pleno'.
    Existing stores were populated with this rule; `short_rule=False` applies the same rule to all keywords.
    """
    search_start = greatest(position(keyword, title) - 1, lit(1))
    regex_input = concat(keyword, lit("\t"), substr(title, search_start))
    is_whole_word = regex_input.rlike(STANDALONE_KEYWORD_PATTERN)
    if short_rule:
        is_whole_word = when(
            is_short(keyword), regex_input.rlike(WORD_BOUNDARY_PATTERN)
        ).otherwise(is_whole_word)
    return title.contains(keyword) & is_whole_word


def matches_any(title: Column, keywords: Column, short_rule: bool = True) -> Column:
    """Return whether a normalized title matches any normalized keyword in the array. Never returns null."""
    has_match = exists(keywords, lambda keyword: matches(title, keyword, short_rule))
    return coalesce(has_match, lit(False))


def matching_keywords(title: Column, keywords: Column) -> Column:
    """Return a sorted array of the distinct keywords that match a normalized title."""
    return sort_array(
        array_distinct(F.filter(keywords, lambda keyword: matches(title, keyword)))
    )
