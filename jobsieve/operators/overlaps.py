"""Exact set-similarity search that returns each set's best candidates instead of all similar pairs.

Two sets are similar if their intersection omits only a few words from each. Each set therefore emits
its subsets that omit few words, and each subset keeps its best owner jobs per set size. This takes one
aggregation and a join back, so it runs in linear time regardless of how many sets share a subset.

The few sets with too many such subsets are compared with the sets that share several of their rarest words
(prefix filtering with longer prefixes; Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012).
Word frequency is computed over these long sets only: their boilerplate is rare globally but common among them.
"""

from fractions import Fraction
from itertools import count
from math import ceil, comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bit_count,
    bool_or,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from jobsieve.functions.bits import bit_mask
from jobsieve.functions.vectorized import (
    coalesce_batches,
    count_subsets,
    generate_candidate_subsets,
)
from jobsieve.operators.joins import (
    lookup_join,
    with_size_stats,
    repartition_for_fanout,
)
from jobsieve.sources.scratch import materialize

# Tuning parameters that do not affect results. Sets with more than MAX_SUBSETS subsets use prefix filtering.
MAX_SUBSETS = 3000
SUBSETS_PER_CHUNK = 2_000_000
PREFIX_WORDS = 3
LONG_PREFIX_WORDS = 4
MAX_PREFIXES = 256
SETS_PER_SALT = 128

# Cores and subsets are each keyed by two 64-bit hashes.
CORE_KEY = ["key_1", "key_2"]
_SUBSET_KEY = ["head", "tail"]
OWNER_COLUMNS = ["low_tag", "low_id", "high_tag", "high_id"]
_CANDIDATE_COLUMNS = [*CORE_KEY, "size", "shared", "partner_size", *OWNER_COLUMNS]
_COMPARISON_COLUMNS = ["size", "rest", "bits", "left"]


def find_overlap_candidates(
    cores: DataFrame, threshold: Fraction, max_subsets: int
) -> DataFrame:
    """Return the best `OWNER_COLUMNS` per core, `shared` word count and `partner_size` that meet the threshold.

    Each input row has the core key, the set's `size`, its words in `core` (rarest first) and its own
    `OWNER_COLUMNS`. A candidate may underestimate an overlap, but the exact overlap is also returned.
    """
    max_short_size = next(
        size for size in count(1) if _count_subsets(size + 1, threshold) > max_subsets
    )
    self_matches = cores.withColumns(
        {"shared": F.size("core"), "partner_size": col("size")}
    ).select(_CANDIDATE_COLUMNS)
    return (
        self_matches.unionByName(_match_by_subsets(cores, threshold, max_short_size))
        .unionByName(_match_by_rare_words(cores, threshold, max_short_size))
        .where(
            reaches(
                col("shared"),
                col("size") + col("partner_size") - col("shared"),
                threshold,
            )
        )
        .groupBy(*CORE_KEY, "shared", "partner_size")
        .agg(*best_owner_aggregates())
    )


def best_owner_aggregates() -> list[Column]:
    """Return aggregate expressions that select the jobs with the lowest and the highest tag."""
    aggregates = [
        F.min("low_tag"),
        min_by("low_id", "low_tag"),
        F.max("high_tag"),
        max_by("high_id", "high_tag"),
    ]
    return [aggregate.alias(name) for aggregate, name in zip(aggregates, OWNER_COLUMNS)]


def reaches(numerator: Column, denominator: Column, threshold: Fraction) -> Column:
    """Check whether `numerator / denominator` is at least the threshold, without floating-point error."""
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _count_subsets(size: int, threshold: Fraction) -> int:
    return sum(
        comb(size, subset_size)
        for subset_size in range(ceil(threshold * size), size + 1)
    )


def _match_by_subsets(
    cores: DataFrame, threshold: Fraction, max_short_size: int
) -> DataFrame:
    """Find match candidates among sets of up to `max_short_size` words.

    Most subsets belong to a single core. To avoid shuffling those, cores are first sorted by subset
    prefix, and each task then enumerates only the subsets that are likely to have a match.
    """
    # Two different sets cannot meet the threshold with fewer words in common.
    min_shared = ceil(threshold / (1 - threshold))
    n_words = min(PREFIX_WORDS, min_shared)
    short_cores = cores.where(
        (col("size") <= max_short_size) & (F.size("core") >= min_shared)
    )
    prefixes = _generate_prefixes(
        short_cores.withColumn("n_head_words", lit(n_words)), threshold, n_words
    ).drop("n_head_words")
    sorted_prefixes = prefixes.repartitionByRange(
        "head", "low_id"
    ).sortWithinPartitions("head")
    float_threshold = float(threshold)
    chunk_size = SUBSETS_PER_CHUNK

    def enumerate_subsets(batches):
        return (
            generate_candidate_subsets(chunk, float_threshold)
            for chunk in coalesce_batches(batches, chunk_size, count_subsets)
        )

    schema = (
        prefixes.drop("rest", "spare", "shared")
        .schema.add("tail", "long")
        .add("shared", "integer")
    )
    subsets = materialize(sorted_prefixes.mapInArrow(enumerate_subsets, schema))
    owners = subsets.groupBy(*_SUBSET_KEY, col("size").alias("partner_size")).agg(
        *best_owner_aggregates()
    )
    return lookup_join(subsets.drop(*OWNER_COLUMNS), owners, _SUBSET_KEY).select(
        _CANDIDATE_COLUMNS
    )


def _generate_prefixes(
    cores: DataFrame, threshold: Fraction, max_prefix_length: int
) -> DataFrame:
    """Return one row per core and subset prefix, with the prefix hash (`head`) and the suffix (`rest`).

    `spare` is the number of suffix words that may still be dropped. Each core gives its prefix length
    in `n_head_words`, which must not exceed `max_prefix_length`.
    """
    core_length = F.size("core")
    skipped = col("skipped")
    n_words = col("n_head_words")
    max_dropped = core_length - _min_overlap(col("size"), threshold)
    prefixes = repartition_for_fanout(cores.where(core_length >= n_words), "low_id")
    prefixes = prefixes.withColumns({"head": n_words.cast("long"), "skipped": lit(0)})
    for position in range(max_prefix_length):
        needs_more_words = n_words > position
        max_skipped = when(
            needs_more_words, least(max_dropped, core_length - n_words)
        ).otherwise(skipped)
        extended_hash = xxhash64("head", get("core", skipped + position))
        prefixes = prefixes.withColumn(
            "skipped", explode(sequence(skipped, max_skipped))
        )
        prefixes = prefixes.withColumn(
            "head", when(needs_more_words, extended_hash).otherwise(col("head"))
        )
    return prefixes.select(
        *CORE_KEY,
        "size",
        *OWNER_COLUMNS,
        "head",
        "n_head_words",
        F.slice("core", skipped + n_words + 1, core_length).alias("rest"),
        (max_dropped - skipped).alias("spare"),
        (core_length - skipped).alias("shared"),
    )


def _min_overlap(size: Column, threshold: Fraction) -> Column:
    return F.ceil(size * threshold.numerator / threshold.denominator).cast("int")


def _match_by_rare_words(
    cores: DataFrame, threshold: Fraction, max_short_size: int
) -> DataFrame:
    """Find match candidates where at least one set has more than `max_short_size` words.

    Given the prefix of their rarest shared words, two sets can only overlap further in their suffixes. Sets
    with the same prefix, size and suffix are therefore deduplicated into one row, called a *stub*. Few sets
    share a prefix of rare words, and a boilerplate prefix has boilerplate suffixes, so even hot keys have few stubs.
    """
    prefixes = materialize(
        _candidate_prefixes(
            _rank_words_by_long_set_frequency(cores, threshold, max_short_size),
            threshold,
            max_short_size,
        )
    )
    stubs = materialize(
        prefixes.groupBy(*_SUBSET_KEY, "size", "rest", "left", "is_long").agg(
            *best_owner_aggregates()
        )
    )
    total_size = col("size") + col("partner_size")
    min_unshared = bit_count(col("bits").bitwiseXOR(col("partner_bits")))
    max_shared = least(
        "left", "partner_left", (col("left") + col("partner_left") - min_unshared) / 2
    )
    shared = col("left") - F.size(array_except("rest", "partner_rest"))
    candidates = (
        _candidate_pairs(stubs, threshold)
        .where(reaches(max_shared, total_size - max_shared, threshold))
        .groupBy(*_SUBSET_KEY, shared.alias("shared"), "partner_size")
        .agg(F.max("size").alias("size"), *best_owner_aggregates())
        .where(reaches(col("shared"), total_size - col("shared"), threshold))
    )
    return lookup_join(
        prefixes.select(*CORE_KEY, *_SUBSET_KEY), materialize(candidates), _SUBSET_KEY
    ).select(_CANDIDATE_COLUMNS)


def _rank_words_by_long_set_frequency(
    cores: DataFrame, threshold: Fraction, max_short_size: int
) -> DataFrame:
    """Return the cores that may match a long set, keeping only words found in long sets, rarest among those first."""
    size = col("size")
    group_columns = [*CORE_KEY, "size", *OWNER_COLUMNS]
    has_enough_words = reaches(
        F.size("core"), greatest(size, lit(max_short_size + 1)), threshold
    )
    words = cores.where(has_enough_words).select(
        *group_columns, explode("core").alias("word")
    )
    word_counts = with_size_stats(
        words.where(size > max_short_size).groupBy("word").count()
    )
    return materialize(
        lookup_join(words, word_counts, ["word"])
        .groupBy(*group_columns)
        .agg(sort_array(collect_list(struct("count", "word")))["word"].alias("core"))
        .where(has_enough_words)
    )


def _candidate_prefixes(
    cores: DataFrame, threshold: Fraction, max_short_size: int
) -> DataFrame:
    """Return the prefixes on which two sets can match when one has more than `max_short_size` words.

    The longer set of a pair determines the prefix length, and has `is_long` set only for that length. `left`
    is the number of words in the prefix and suffix, and `tail` distinguishes the stubs that share a prefix.
    """
    size = col("size")
    n_remaining = col("left")
    min_shared = ceil(threshold * (max_short_size + 1))
    max_partner_size = floor(size * threshold.denominator / threshold.numerator)
    own_prefix_length = _prefix_length(
        greatest(size, lit(max_short_size + 1)), threshold, min_shared
    )
    prefix_lengths = sequence(
        _prefix_length(max_partner_size, threshold, min_shared), own_prefix_length
    )
    prefixes = (
        _generate_prefixes(
            cores.withColumn("n_head_words", explode(prefix_lengths)),
            threshold,
            LONG_PREFIX_WORDS,
        )
        .withColumnRenamed("shared", "left")
        .where(
            (size > max_short_size)
            | reaches(n_remaining, size + (max_short_size + 1) - n_remaining, threshold)
        )
        .withColumn(
            "is_long",
            (size > max_short_size) & (col("n_head_words") == own_prefix_length),
        )
    )
    shared_prefixes = materialize(
        prefixes.groupBy("head")
        .agg(
            F.min("size").alias("smallest"),
            ((F.count("*") > 1) & bool_or("is_long")).alias("is_met"),
        )
        .where("is_met")
    )
    return (
        lookup_join(prefixes, shared_prefixes, ["head"])
        .where(reaches(n_remaining, size + col("smallest") - n_remaining, threshold))
        .select(
            *CORE_KEY,
            *OWNER_COLUMNS,
            "head",
            xxhash64("size", "rest").alias("tail"),
            "size",
            "rest",
            "left",
            "is_long",
        )
    )


def _prefix_length(size: Column, threshold: Fraction, max_length: int) -> Column:
    """Return the largest prefix length (at least 1) that gives a set of this size at most `MAX_PREFIXES` prefixes."""
    droppable = size - _min_overlap(size, threshold)
    length = lit(1)
    for n_words in range(2, min(LONG_PREFIX_WORDS, max_length) + 1):
        drop_limit = next(
            n_dropped
            for n_dropped in count()
            if comb(n_dropped + n_words, n_words) > MAX_PREFIXES
        )
        length = when(droppable < drop_limit, n_words).otherwise(length)
    return length


def _candidate_pairs(stubs: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join the stubs on their prefix, salting each prefix in proportion to its row count to limit skew.

    At least one side of a pair must be long. At least one must also be *tight*, meaning it has enough words
    left to match a set of its own size, which always holds for the smaller of two similar sets. `bits` is a
    64-bit sketch of the suffix.
    """
    suffix_bitmap = F.aggregate(
        "rest", lit(0).cast("long"), lambda acc, word: acc.bitwiseOR(bit_mask(word))
    )
    is_tight = reaches(col("left"), 2 * col("size") - col("left"), threshold)
    salt_counts = stubs.groupBy("head").agg(
        F.ceil(F.count("*") / SETS_PER_SALT).alias("n_salts")
    )
    stubs = lookup_join(stubs, salt_counts, ["head"]).withColumns(
        {"bits": suffix_bitmap, "is_tight": is_tight}
    )
    join_keys = ["head", "is_long", "is_tight", "salt"]
    probes = stubs.withColumn("salt", pmod("tail", "n_salts")).select(
        *join_keys, "tail", *_COMPARISON_COLUMNS
    )
    partners = stubs.withColumn("salt", explode(sequence(lit(0), col("n_salts") - 1)))
    for flag in ("is_long", "is_tight"):
        partners = partners.withColumn(
            flag, explode(array_distinct(array(lit(True), ~col(flag))))
        )
    partners = partners.select(
        *join_keys,
        *OWNER_COLUMNS,
        *(col(name).alias(f"partner_{name}") for name in _COMPARISON_COLUMNS),
    )
    return repartition_for_fanout(probes, *join_keys).join(
        repartition_for_fanout(partners, *join_keys).hint("merge"), join_keys
    )
