"""Link and order the messages in conversations of any length, without collecting a conversation in one place.

Quotes are joined to their source messages, with skewed passage keys salted. Each reply tree is then ordered
depth-first by pointer jumping over its Euler tour.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    inline_outer,
    lit,
    max_by,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from jobsieve.operators.joins import lookup_join
from jobsieve.operators.ordering import number_rows, with_running_total
from jobsieve.sources.scratch import leaves_only_result, materialize

# Euler tour steps are processed in blocks of 2 ** _BLOCK_BITS.
_BLOCK_BITS = 8
_COUNT_COLUMNS = ["n_entries", "n_exits"]
_PASSAGE_KEY = ["conversation", "passage"]


def resolve_threads(parsed: DataFrame) -> DataFrame:
    """Deduplicate parsed messages and add each one's reply target and thread position."""
    threaded = (
        parsed.select("key", "body", "quoted_lines")
        .dropDuplicates(["key"])
        .join(_places(parsed), "key")
    )
    return threaded.drop("message", "parent", "context")


@leaves_only_result
def _places(parsed: DataFrame) -> DataFrame:
    """Return the reply target and thread position for each message `key`."""
    sort_keys = ["key.conv_id", asc_nulls_last("key.turn"), "key.role", "key.text_hash"]
    numbered = number_rows(
        parsed.select("key").distinct(), sort_keys, "message", start=0
    ).rows
    passages = (
        parsed.select("key", "passages")
        .dropDuplicates(["key"])
        .join(numbered, "key")
        .select(
            "message",
            "key.turn",
            xxhash64("key.conv_id").alias("conversation"),
            inline("passages"),
        )
    )
    links = materialize(
        numbered.join(_find_parents(materialize(passages)), "message", "left")
    )
    return links.join(
        _compute_depth_first_order(links.select("message", "key.conv_id", "parent")),
        "message",
    )


def _find_parents(passages: DataFrame) -> DataFrame:
    """Return the `parent`, parent turn and quote level for each message that quotes an earlier one."""
    sources = passages.where(col("level") == 0).select(*_PASSAGE_KEY, "message", "turn")
    first_sources = sources.groupBy(_PASSAGE_KEY).agg(
        F.min("message").alias("parent"),
        F.min("turn").alias("reply_to"),
        (count("*") > 1).alias("is_ambiguous"),
    )
    quotes = lookup_join(
        passages.where(col("level") > 0).drop("turn"), first_sources, _PASSAGE_KEY
    )
    quotes = materialize(quotes.where(col("parent") < col("message")))
    if quotes.where("is_ambiguous").isEmpty():
        return _select_most_quoted(quotes)
    return _resolve_ambiguous_quotes(
        quotes.where("not is_ambiguous"), quotes.where("is_ambiguous"), sources
    )


def _resolve_ambiguous_quotes(
    resolved: DataFrame, ambiguous: DataFrame, sources: DataFrame
) -> DataFrame:
    """Select each message's parent in two passes when quotes match multiple source messages.

    The first pass attributes each ambiguous quote to its latest preceding source, giving provisional parents.
    The second prefers sources that reply to the quote's `context`, the message quoted inside it.
    """
    candidates = materialize(
        lookup_join(
            sources,
            materialize(ambiguous.select(_PASSAGE_KEY).distinct()),
            _PASSAGE_KEY,
        )
    )
    latest = _with_latest_source(ambiguous, candidates, _PASSAGE_KEY)
    latest = materialize(
        latest.where(~col("is_short") | (col("n_holders") == 1)).select(
            resolved.columns
        )
    )
    first_pass = materialize(_select_most_quoted(resolved.union(latest)))
    nested = first_pass.where(col("context").isNotNull()).selectExpr(
        "message", "quote_level AS level", "context"
    )
    to_recheck = materialize(latest.join(nested, ["message", "level"]))
    if to_recheck.isEmpty():
        return first_pass
    candidate_replies = candidates.join(
        first_pass.selectExpr("message", "parent AS context"), "message"
    )
    rematched = _with_latest_source(
        to_recheck, candidate_replies, [*_PASSAGE_KEY, "context"]
    ).select(resolved.columns)
    unchanged = resolved.unionByName(
        latest.join(nested, ["message", "level"], "left_anti")
    )
    second_pass = _select_most_quoted(
        unchanged.join(to_recheck, "message", "left_semi").unionByName(rematched)
    )
    return first_pass.join(to_recheck, "message", "left_anti").union(second_pass)


def _with_latest_source(
    quotes: DataFrame, sources: DataFrame, keys: list[str]
) -> DataFrame:
    """Attribute each quote to the latest of the `n_holders` preceding sources with the same join key, if any.

    A running count of sources per key identifies the match, which avoids a many-to-many join.
    """
    quote_events = quotes.select(*keys, "message", lit(0).alias("holds")).distinct()
    events = quote_events.unionByName(
        sources.withColumn("holds", lit(1)), allowMissingColumns=True
    )
    counts = with_running_total(
        events, keys, ["message", "holds"], "holds", "n_holders"
    )
    ranked = counts.where("holds = 1").select(
        *keys, "n_holders", struct("message", "turn").alias("holder")
    )
    matches = lookup_join(
        counts.where("holds = 0").select(*keys, "message", "n_holders"),
        ranked,
        [*keys, "n_holders"],
    )
    fallback = struct(col("parent").alias("message"), col("reply_to").alias("turn"))
    joined = quotes.join(matches, [*keys, "message"], "left").withColumn(
        "holder", coalesce("holder", fallback)
    )
    return joined.withColumns(
        {"parent": col("holder.message"), "reply_to": col("holder.turn")}
    )


def _select_most_quoted(quotes: DataFrame) -> DataFrame:
    """Select the top-ranked source at each message's lowest quote level as its parent.

    The top-ranked source at the next level becomes `context`, and `found_levels` lists all matched levels.
    """
    scores = quotes.groupBy(
        "message", col("level").alias("quote_level"), "parent", "reply_to"
    ).agg(bool_or("fills_level").alias("fills_level"), F.sum("length").alias("length"))
    best = max_by(
        struct("quote_level", "parent", "reply_to"),
        struct("fills_level", "length", "parent"),
    )
    best_per_level = scores.groupBy("message", "quote_level").agg(best.alias("best"))
    levels = best_per_level.groupBy("message").agg(
        sort_array(collect_list("best")).alias("levels")
    )
    return levels.select(
        "message",
        *(
            col("levels")[0][name].alias(name)
            for name in ("parent", "reply_to", "quote_level")
        ),
        get("levels.parent", 1).alias("context"),
        col("levels.quote_level").alias("found_levels"),
    )


def _compute_depth_first_order(links: DataFrame) -> DataFrame:
    """Compute each message's `position` and `depth` from prefix sums of entries and exits on the Euler tour.

    Most replies are close to their parent, so only the few steps where the tour leaves a block are
    shuffled on each iteration. One final jump then resolves all other steps.
    """
    steps = materialize(_jump_pointers_within_blocks(_build_euler_tour(links)))
    boundaries = materialize(
        steps.join(
            steps.select(col("before").alias("step")).distinct(), "step", "left_semi"
        )
    )
    while not boundaries.where(col("before").isNotNull()).isEmpty():
        boundaries = materialize(_jump_pointers(boundaries, boundaries))
    return _jump_pointers(steps.where(col("step") % 2 == 0), boundaries).select(
        shiftright("step", 1).alias("message"),
        (col("n_entries") - 1).alias("position"),
        (col("n_entries") - col("n_exits") - 1).alias("depth"),
    )


def _jump_pointers(steps: DataFrame, predecessors: DataFrame) -> DataFrame:
    """Run one round of pointer jumping: each step adds its predecessor's counts and takes its `before` pointer."""
    jumped = steps.join(
        predecessors.toDF("before", "further", "more_entries", "more_exits"), "before"
    ).select(
        "step",
        "further",
        col("n_entries") + col("more_entries"),
        col("n_exits") + col("more_exits"),
    )
    return steps.where(col("before").isNull()).union(jumped)


def _jump_pointers_within_blocks(steps: DataFrame) -> DataFrame:
    """Apply all pointer jumps that stay within a block, using a single shuffle."""

    def jump_block(block: Column, _: Column) -> Column:
        def jump_step(step: Column) -> Column:
            predecessor = get(block, (step["before"] % (1 << _BLOCK_BITS)).cast("int"))
            counts = (
                (step[name] + predecessor[name]).alias(name) for name in _COUNT_COLUMNS
            )
            jumped = struct(
                step["step"].alias("step"),
                predecessor["before"].alias("before"),
                *counts,
            )
            return when(
                shiftright(step["before"], _BLOCK_BITS) == col("block"), jumped
            ).otherwise(step)

        return transform(block, jump_step)

    sorted_steps = sort_array(collect_list(struct(*steps.columns))).alias("steps")
    blocks = steps.groupBy(shiftright("step", _BLOCK_BITS).alias("block")).agg(
        sorted_steps
    )
    return blocks.select(
        inline_outer(aggregate(lit([*range(_BLOCK_BITS)]), col("steps"), jump_block))
    )


def _build_euler_tour(links: DataFrame) -> DataFrame:
    """Build each reply tree's Euler tour as a linked list of `step` and its predecessor, `before`.

    Step 2m enters message m and step 2m + 1 exits it.
    """
    siblings = number_rows(links, ["conv_id", "parent", "message"], "rank").rows
    siblings = siblings.withColumn("family", struct("conv_id", "parent"))
    prev_siblings = siblings.select(
        "family", (col("rank") + 1).alias("rank"), col("message").alias("elder")
    )
    last_replies = links.groupBy(col("parent").alias("message")).agg(
        F.max("message").alias("last_reply")
    )
    entry_step = 2 * col("message")
    one = lit(1).cast("long")
    zero = lit(0).cast("long")
    before_entry = coalesce(2 * col("elder") + 1, 2 * col("parent"))
    before_exit = coalesce(2 * col("last_reply") + 1, entry_step)
    entries = siblings.join(prev_siblings, ["family", "rank"], "left").select(
        entry_step, before_entry, one, zero
    )
    exits = links.join(last_replies, "message", "left").select(
        entry_step + 1, before_exit, zero, one
    )
    return entries.union(exits).toDF("step", "before", *_COUNT_COLUMNS)
