"""Suggest new search keywords that are near-synonyms of the current ones.

Some titles returned by a search do not contain its keyword. A phrase in those titles is a likely
synonym of the keyword, as 'golang' is of 'go', if it scores well on two measures:

- affinity: it occurs far more often in that search's results than in those of other searches;
- context similarity: its neighbouring words are distributed like those of the keyword.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    asc,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    when,
)

from jobsieve.functions.keywords import matches
from jobsieve.functions.text import WORD_CHAR
from jobsieve.operators.cards import filter_complete_cards
from jobsieve.operators.joins import lookup_join, with_size_stats
from jobsieve.operators.ordering import top_per_group
from jobsieve.operators.vocabulary import match_vocabulary, build_vocabulary
from jobsieve.sources.scratch import materialize

# Maximum number of terms in a suggested phrase. Current keywords may have any number of terms.
MAX_PHRASE_TERMS = 3
MIN_SIMILARITY = 0.4
# Pseudocount added to each phrase's occurrences in other searches, so that rare phrases score low.
SMOOTHING_PSEUDOCOUNT = 5
# Portuguese stop words. A suggested phrase cannot start or end with one.
STOP_WORDS = ["a", "com", "da", "de", "do", "e", "em", "o", "para", "por"]

# A term is a word, including accents, or a name such as 'c++', '.net' or 'back-end', without a suffix
# such as '(a)'. Numbers and other symbols match with an empty capture group and act as phrase delimiters.
_WORD_PATTERN = rf"[{WORD_CHAR}\p{{M}}]++"
_TERM_OR_DELIMITER_PATTERN = rf"[0-9]++(?!{WORD_CHAR})|(\.?{_WORD_PATTERN}(?:[.-]{_WORD_PATTERN})*+[+#]*+)(?:\([ao]\))?|[^ ]"


def suggest_keywords(
    cards: DataFrame,
    runs: DataFrame,
    per_keyword: int = 5,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the top phrases for each current keyword, ranked by `place`, excluding any that a current keyword matches.

    `similarity`, from 0 to 1, is the geometric mean of affinity and context similarity. `n_occurrences` counts
    the phrase in the search's distinct result titles that do not contain the keyword.
    """
    keywords = build_vocabulary(runs)
    scored = _score_similarities(materialize(_count_contexts(cards))).where(
        col("similarity") >= min_similarity
    )
    candidates = materialize(scored.join(keywords, "keyword", "left_semi"))
    matched = match_vocabulary(
        candidates.select("suggestion", col("suggestion").alias("title_folded")),
        keywords,
    )
    unmatched = candidates.join(matched.select("suggestion"), "suggestion", "left_anti")
    order = [desc("similarity"), asc("suggestion")]
    # Among phrases that share a term, such as 'golang' and 'golang sênior', keep only the best supported.
    terms = array_distinct(split("suggestion", " "))
    support_score = col("similarity") * sqrt("n_occurrences")
    top_per_term = top_per_group(
        unmatched.withColumn("term", explode(terms)),
        ["keyword", "term"],
        [-support_score, *order],
        1,
    )
    deduplicated = (
        top_per_term.groupBy(unmatched.columns)
        .count()
        .where(col("count") == size(terms))
    )
    top_suggestions = top_per_group(deduplicated, ["keyword"], order, per_keyword)
    return top_suggestions.select(
        "keyword", "place", "suggestion", "similarity", "n_occurrences"
    )


def _count_contexts(cards: DataFrame) -> DataFrame:
    """Per search keyword, count the neighbouring terms of the keyword and of each phrase in titles that lack it."""
    titles = filter_complete_cards(cards).select("keyword", "title_folded").distinct()
    terms = regexp_extract_all(
        concat(lit("| "), "title_folded", lit(" |")), lit(_TERM_OR_DELIMITER_PATTERN), 1
    )
    has_keyword = matches(col("title_folded"), col("keyword"), short_rule=False)
    start = col("start")
    end = col("start") + col("length")
    phrase_terms = F.slice("terms", start + 1, col("length"))
    has_edge_stop_word = get("terms", start).isin(STOP_WORDS) | get(
        "terms", end - 1
    ).isin(STOP_WORDS)
    neighbours = array(
        concat(get("terms", start - 1), lit(" _")), concat(lit("_ "), get("terms", end))
    )
    keyword_terms = regexp_extract_all("keyword", lit(_TERM_OR_DELIMITER_PATTERN), 1)
    is_keyword_title = col("has_keyword")
    phrase_text = array_join(phrase_terms, " ")
    lengths = when(is_keyword_title, array(size("own_terms"))).otherwise(
        sequence(lit(1), lit(MAX_PHRASE_TERMS))
    )
    is_candidate_phrase = (
        ~has_edge_stop_word
        & ~array_contains(phrase_terms, "")
        & (phrase_text != col("keyword"))
    )
    return (
        titles.select(
            "keyword",
            has_keyword.alias("has_keyword"),
            terms.alias("terms"),
            keyword_terms.alias("own_terms"),
        )
        .withColumn("start", explode(sequence(lit(0), size("terms") - 1)))
        .withColumn("length", explode(lengths))
        .where(
            when(is_keyword_title, phrase_terms == col("own_terms")).otherwise(
                is_candidate_phrase
            )
        )
        .withColumn(
            "phrase", when(is_keyword_title, col("keyword")).otherwise(phrase_text)
        )
        .select("keyword", "phrase", explode(neighbours).alias("context"))
        .groupBy("keyword", "phrase", "context")
        .agg((count("*") / 2).alias("n"))
    )


def _score_similarities(counts: DataFrame) -> DataFrame:
    """Score each keyword's phrases. Context similarity is the Bhattacharyya coefficient of the neighbour distributions."""
    is_keyword = col("phrase") == col("keyword")
    phrase_contexts = counts.where(~is_keyword)
    keyword_contexts = counts.where(is_keyword).select(
        "keyword", "context", col("n").alias("n_own")
    )
    pairs = (
        lookup_join(
            phrase_contexts,
            with_size_stats(keyword_contexts),
            ["keyword", "context"],
            "left",
        )
        .groupBy("keyword", "phrase")
        .agg(
            F.sum("n").alias("n"), F.sum(sqrt(col("n") * col("n_own"))).alias("overlap")
        )
    )
    phrase_totals = phrase_contexts.groupBy("phrase").agg(F.sum("n").alias("n_phrase"))
    search_totals = counts.groupBy("keyword").agg(
        F.sum(when(is_keyword, col("n"))).alias("n_own"),
        F.sum(when(~is_keyword, col("n"))).alias("n_search"),
    )
    expected_share = col("n_search") / (
        phrase_contexts.agg(F.sum("n")).scalar() + SMOOTHING_PSEUDOCOUNT
    )
    observed_share = col("n") / (col("n_phrase") + SMOOTHING_PSEUDOCOUNT)
    affinity = greatest(
        (observed_share - expected_share) / (1 - expected_share), lit(0)
    )
    context_similarity = col("overlap") / sqrt(col("n") * col("n_own"))
    return lookup_join(
        pairs.join(phrase_totals, "phrase"),
        with_size_stats(search_totals),
        ["keyword"],
        count_on=phrase_contexts,
    ).select(
        "keyword",
        col("phrase").alias("suggestion"),
        F.round(sqrt(affinity * context_similarity), 6).alias("similarity"),
        col("n").cast("long").alias("n_occurrences"),
    )
