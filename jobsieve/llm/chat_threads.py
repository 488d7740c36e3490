"""Reconstruct reply threads from quoted text and strip the quotes, using only built-in DataFrame functions.

A line's quote level is its number of leading `>` markers; lines in a fenced code block inherit the level of the
fence. The passages at each level are normalized, hashed and joined to earlier messages in the conversation that
contain them as unquoted text. The resulting reply tree is ordered depth-first.
Short conversations are processed within one partition (`short_threads`) and long ones are distributed across many
(`long_threads`), with identical results. Texts are read once, and quotes are shuffled only as hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    format_string,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from jobsieve.functions.text import folded, trim_whitespace
from jobsieve.llm import long_threads, short_threads
from jobsieve.operators.joins import lookup_join
from jobsieve.sources.scratch import leaves_only_result, materialize

# ChatML template for one message, formatted with its role and body.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"
MIN_PASSAGE_LENGTH = 10
MESSAGES_PER_PART = 256

_QUOTE_PREFIX_CHARS = " \t>"
# Matches a fenced code block with the quote prefix substituted for %s. An unclosed block ends where that prefix does.
_FENCED_BLOCK_PATTERN = (
    r"^(?<marks>%s)[ \t]*+(?<fence>`{3,}+(?!.*`)|~{3,}+).*+"
    r"(?:\n\k<marks>(?![ \t]*+\k<fence>).*+)*+(?:\n\k<marks>.*+)?"
)
_FENCED_BLOCK_OR_LINE_PATTERN = (
    "(?md)" + _FENCED_BLOCK_PATTERN % r"(?:[ \t]*+>)*+" + "|^.*+"
)
# Matches a quoted line or its attribution ("On Monday, Ana wrote:"). Group 1 captures code blocks to preserve them.
_QUOTATION_PATTERN = (
    f"(?md)({_FENCED_BLOCK_PATTERN % ''})"
    + r"|^(?:[ \t]*+>.*\n?|.*wrote:[ \t\r]*+\n(?=\s*+>))"
)


@leaves_only_result
def thread_messages(
    messages: DataFrame,
    min_length: int = MIN_PASSAGE_LENGTH,
    short_limit: int = short_threads.MAX_MESSAGES,
) -> DataFrame:
    """Return each message's `conv_id`, `turn`, `role`, quote-stripped `body` and position in the reply tree.

    `reply_to` is the turn of the earlier message quoted at the lowest `quote_level`, so a reply to a missing
    message attaches to that message's parent. Candidates are ranked by an exact match on the level's full text,
    then by how much is quoted, then by recency. Whole messages, lines and sentences are matched, ignoring case and
    line wrapping. A line or sentence shorter than `min_length` characters counts only if exactly one earlier message
    contains it. Text found in several messages is attributed to the latest one that replies to the message quoted
    one level deeper, falling back to the latest overall. `n_unmatched` counts quoted lines in levels with no match.

    `position` is the zero-based depth-first order, with siblings ordered by turn. `depth` is 0 for a message with
    no matched quotes, so a conversation without quotes keeps its turn order. Conversations with more than
    `short_limit` rows are distributed across tasks, which affects performance but not the result.

    Messages with a null `conv_id` form one conversation. Null turns sort last, and ties on turn are broken by role
    and text hash. Duplicate rows count once. A null text produces an empty body, and texts are never truncated.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 0 <= short_limit <= short_threads.MAX_MESSAGES:
        raise ValueError(
            f"short_limit must be between 0 and {short_threads.MAX_MESSAGES}"
        )
    threaded_df = _resolve_threads(
        materialize(_parse_messages(messages, min_length)), short_limit
    )
    unmatched = F.filter(
        "quoted_lines",
        lambda level: ~array_contains(coalesce("found_levels", array()), level),
    )
    thread_cols = [
        "key.conv_id",
        "position",
        "depth",
        "key.turn",
        "reply_to",
        "quote_level",
    ]
    return threaded_df.select(
        *thread_cols, "key.role", "body", size(unmatched).alias("n_unmatched")
    )


def format_chats(
    threaded_df: DataFrame,
    template: str = CHAT_TEMPLATE,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Render the output of `thread_messages` as `chat`, `turns` and `replies_to` per `conv_id` and `part`.

    Conversations are split into parts of at most `messages_per_part` messages to bound row size. A null role is
    rendered as 'unknown'. `n_unmatched` is the total number of unmatched quoted lines in the part. Other columns
    are ignored, and empty input produces empty output.
    """
    rendered = format_string(
        template, coalesce("role", lit(UNKNOWN_ROLE)), "body"
    ).alias("rendered")
    sorted_messages = sort_array(
        collect_list(struct("position", "turn", "reply_to", rendered))
    ).alias("messages")
    parts = threaded_df.groupBy(
        "conv_id", floor(col("position") / messages_per_part).alias("part")
    )
    return parts.agg(sorted_messages, F.sum("n_unmatched").alias("n_unmatched")).select(
        "conv_id",
        "part",
        col("messages.turn").alias("turns"),
        col("messages.reply_to").alias("replies_to"),
        array_join("messages.rendered", "").alias("chat"),
        "n_unmatched",
    )


def _resolve_threads(parsed_df: DataFrame, short_limit: int) -> DataFrame:
    parsed_df = parsed_df.withColumn("conversation", struct("key.conv_id"))
    long_conversations = materialize(
        parsed_df.groupBy("conversation").count().where(col("count") > short_limit)
    )
    if long_conversations.isEmpty():
        return short_threads.place_messages(parsed_df)
    joined_df = lookup_join(parsed_df, long_conversations, ["conversation"], "left")
    is_long = col("count").isNotNull()
    short_threads_df = short_threads.place_messages(joined_df.where(~is_long))
    return short_threads_df.unionByName(
        long_threads.resolve_threads(joined_df.where(is_long))
    )


def _parse_messages(messages: DataFrame, min_length: int) -> DataFrame:
    """Parse each message into `key`, `body`, the levels of its `quoted_lines`, and `passages` with `level` and `length`.

    Whole messages are hashed in a separate namespace from lines and sentences, and only the latter can be flagged
    as too short to match reliably. `fills_level` is true when a passage covers all the text at its quote level.
    """

    def with_quote_level(text: Column) -> Column:
        level = regexp_count(
            regexp_extract(text, rf"\A[{_QUOTE_PREFIX_CHARS}]*+", 0), lit(">")
        )
        return struct(level.alias("level"), text.alias("text"))

    def parse_lines(segment: Column) -> Column:
        def parse_line(line: Column) -> Column:
            return struct(
                segment["level"].alias("level"),
                folded(ltrim(line, lit(_QUOTE_PREFIX_CHARS))).alias("words"),
            )

        return transform(split(segment["text"], "\n"), parse_line)

    def collect_level_lines(level: Column) -> Column:
        lines = F.filter(
            "lines", lambda line: (line["level"] == level) & (line["words"] != "")
        )["words"]
        return struct(level.alias("level"), lines.alias("lines"))

    def extract_blocks(level: Column) -> Column:
        """Return the text of each contiguous block of lines at this quote level."""
        masked = transform(
            "lines",
            lambda line: when(line["level"] == level, line["words"]).otherwise("\n"),
        )
        return transform(
            split(array_join(array_remove(masked, ""), " "), "\n"),
            lambda block: trim(block),
        )

    def extract_passages(quote: Column) -> Column:
        def hash_passages(
            texts: Column, kind: str, min_chars: int, fills_level: bool = False
        ) -> Column:
            def build_passage(words: Column) -> Column:
                return struct(
                    quote["level"].alias("level"),
                    length(words).alias("length"),
                    xxhash64(lit(kind), words).alias("passage"),
                    lit(fills_level).alias("fills_level"),
                    (length(words) < min_chars).alias("is_short"),
                )

            return transform(array_remove(texts, ""), build_passage)

        full_text = array_join(quote["lines"], " ")
        # Lines match partial quotes, and sentences match quotes that were rewrapped to a different width.
        fragments = array_union(quote["lines"], split(full_text, r" (?<=[.!?] )"))
        # A message may be quoted without its own attribution lines, or alongside other messages.
        bodies = when(quote["level"] == 0, array(folded("body"))).otherwise(
            extract_blocks(quote["level"])
        )
        return concat(
            hash_passages(fragments, "part", min_length),
            hash_passages(array(full_text), "message", 1, fills_level=True),
            hash_passages(array_except(bodies, array(full_text)), "message", 1),
        )

    # Use a struct as the join key: unlike plain columns, null struct fields compare equal in a join.
    key = struct("conv_id", "turn", "role", xxhash64("text").alias("text_hash")).alias(
        "key"
    )
    text = coalesce("text", lit(""))
    segments = transform(
        regexp_extract_all(text, lit(_FENCED_BLOCK_OR_LINE_PATTERN), 0),
        with_quote_level,
    )
    body = trim_whitespace(regexp_replace(text, _QUOTATION_PATTERN, "$1")).alias("body")
    lines_df = messages.select(
        key, body, flatten(transform(segments, parse_lines)).alias("lines")
    )
    quoted_lines = F.filter(
        "lines", lambda line: (line["level"] > 0) & (line["words"] != "")
    )["level"]
    passages = flatten(
        transform(
            transform(array_distinct("lines.level"), collect_level_lines),
            extract_passages,
        )
    )
    return lines_df.select(
        "key", "body", quoted_lines.alias("quoted_lines"), passages.alias("passages")
    )
