"""Reply resolution and message ordering for conversations that fit in one task, with one shuffle by conversation.

Message bodies, original passages and quoted passages are each shuffled once. The join of quotes to their originals
and all later steps reuse that partitioning. A set of messages within a conversation is stored as an integer bitmask.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    asc_nulls_last,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    collect_list,
    concat,
    dense_rank,
    get,
    inline_outer,
    lit,
    rank,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from jobsieve.session import changed_setting
from jobsieve.sources.scratch import materialize

MAX_MESSAGES = 63

# Unless this is disabled, Spark adds a shuffle when the join keys are a strict superset of the partitioning keys.
_CO_PARTITION_CONF_KEY = "spark.sql.requireAllClusterKeysForCoPartition"


def place_messages(parsed: DataFrame) -> DataFrame:
    """Deduplicate parsed messages and resolve each one's parent, position and depth in its thread.

    Each `conversation` must have at most `MAX_MESSAGES` messages.
    """
    messages = _number_messages(parsed, "body", "quoted_lines")
    with_quotes = messages.join(
        _match_quotes(parsed).hint("merge"), ["conversation", "message"], "left"
    )
    threaded = _compute_depth_first_order(_with_parents(with_quotes)).select(
        "key",
        "body",
        "quoted_lines",
        "found_levels",
        "reply_to",
        "quote_level",
        "position",
        "depth",
    )
    with changed_setting(parsed.sparkSession, _CO_PARTITION_CONF_KEY, "false"):
        return materialize(threaded)


def _number_messages(parsed: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` for each distinct message and add `message`, its zero-based index within the conversation."""
    window = Window.partitionBy("conversation").orderBy(
        asc_nulls_last("key.turn"), "key.role", "key.text_hash"
    )
    rank_columns = {
        "message": dense_rank().over(window) - 1,
        "is_copy": rank().over(window) < row_number().over(window),
    }
    return (
        parsed.select("conversation", "key", *columns)
        .withColumns(rank_columns)
        .where("not is_copy")
    )


def _match_quotes(parsed: DataFrame) -> DataFrame:
    """Aggregate each message's quoted passages into `quotes`, by level and set of earlier source messages (`holders`)."""

    def explode_passages(quoted: bool) -> DataFrame:
        filtered = F.filter(
            "passages", lambda passage: (passage["level"] > 0) == quoted
        ).alias("passages")
        return _number_messages(parsed, filtered).select(
            "conversation", "message", inline_outer("passages")
        )

    join_keys = ["passage", "conversation"]
    message_bit = _message_bit_mask(col("message"))
    originals = (
        explode_passages(quoted=False)
        .groupBy(join_keys)
        .agg(bit_or(message_bit).alias("holders"))
    )
    n_sources = bit_count("holders")
    return (
        explode_passages(quoted=True)
        .join(originals.hint("merge"), join_keys)
        .withColumn("holders", col("holders").bitwiseAND(message_bit - 1))
        .where((n_sources == 1) | (n_sources > 1) & ~col("is_short"))
        .groupBy("conversation", "message", "level", "holders")
        .agg(
            bool_or("fills_level").alias("fills_level"), F.sum("length").alias("length")
        )
        .groupBy("conversation", "message")
        .agg(
            collect_list(struct("level", "holders", "fills_level", "length")).alias(
                "quotes"
            )
        )
    )


def _with_parents(messages: DataFrame) -> DataFrame:
    """Resolve each message's `parent` in two passes.

    The first pass attributes each quote to its latest source message, giving every message a provisional parent.
    The second prefers sources that reply to the quote's `context`, the message quoted at the next nesting level.
    """
    empty_mask = lit(0).cast("long")
    lowest_level = col("quote_level")
    context_reply_bits = transform(
        "readings",
        lambda candidate, index: when(
            candidate["first"] == col("context"), _message_bit_mask(index)
        ),
    )
    return (
        messages.withColumn("found_levels", sort_array(array_distinct("quotes.level")))
        .withColumn("quote_level", get("found_levels", 0))
        .withColumns(
            {
                "first": _select_most_quoted(lowest_level, empty_mask),
                "context": _select_most_quoted(get("found_levels", 1), empty_mask),
            }
        )
        .withColumn(
            "readings", collect_list(struct("first")).over(_conversation_window())
        )
        .withColumn(
            "preferred",
            aggregate(
                array_compact(context_reply_bits),
                empty_mask,
                lambda acc, bit: acc + bit,
            ),
        )
        .withColumn("parent", _select_most_quoted(lowest_level, col("preferred")))
    )


def _select_most_quoted(level: Column, preferred_mask: Column) -> Column:
    """Return the most-quoted message at `level`.

    Each quote is attributed to its latest source in `preferred_mask`, falling back to its latest source overall.
    """

    def resolve_source(quote: Column) -> Column:
        preferred_sources = quote["holders"].bitwiseAND(preferred_mask)
        return (
            F.length(
                F.bin(
                    when(preferred_sources != 0, preferred_sources).otherwise(
                        quote["holders"]
                    )
                )
            )
            - 1
        )

    def score_parent(parent: Column) -> Column:
        parent_quotes = F.filter(quotes, lambda quote: resolve_source(quote) == parent)
        length = aggregate(
            parent_quotes["length"], lit(0).cast("long"), lambda acc, x: acc + x
        )
        return struct(
            array_max(parent_quotes["fills_level"]).alias("fills"),
            length.alias("length"),
            parent.alias("parent"),
        )

    quotes = F.filter("quotes", lambda quote: quote["level"] == level)
    return array_max(
        transform(array_distinct(transform(quotes, resolve_source)), score_parent)
    )["parent"]


def _compute_depth_first_order(messages: DataFrame) -> DataFrame:
    """Order messages by their `path` from the root, so replies follow their parent and siblings are in turn order."""

    def prepend_parent(path: Column, _: Column) -> Column:
        parent = get("thread", path[0])["parent"]
        return when(parent.isNull(), path).otherwise(concat(array(parent), path))

    position = row_number().over(Window.partitionBy("conversation").orderBy("path")) - 1
    return (
        messages.withColumn(
            "thread",
            collect_list(struct("parent", "key.turn")).over(_conversation_window()),
        )
        .withColumn("path", aggregate("thread", array("message"), prepend_parent))
        .withColumn("reply_to", get("thread", col("parent"))["turn"])
        .withColumns(
            {
                "position": position.cast("long"),
                "depth": (size("path") - 1).cast("long"),
            }
        )
    )


def _conversation_window() -> WindowSpec:
    window = Window.partitionBy("conversation").orderBy("message")
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _message_bit_mask(message_index: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), message_index)
