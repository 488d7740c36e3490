"""Resample sources to match target weights, measured in words.

A source's target divided by its size gives the expected number of copies of each of its documents. Fractional
copies are rounded with the pivotal method (Deville and Tillé, 1998): two documents pool their fractions
and one, chosen at random, takes as much as its capacity allows, leaving one of them with a whole copy or none.
The total word count is preserved. Each node of a reduction tree passes at most one unrounded document to the
next level, so a large source is distributed over many tasks and still ends within half a document of its target.

That error is significant when one document makes up a large share of its source. Such documents are therefore
rounded first, and the fractions of the shorter ones are adjusted to compensate.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from jobsieve.operators.joins import lookup_join
from jobsieve.operators.ordering import number_rows
from jobsieve.sources.scratch import leaves_only_result, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FAN_IN = 1024
# Documents are rounded in size tiers: those over 1/4 of their source, those over 1/32, and then the rest.
TIER_DIVISORS = (4, 32)


@leaves_only_result
def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place", start=0
    ).rows
    weight = lit([float(weight) for weight in cycle])[
        (col("place") % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
    tiers: Sequence[int] = TIER_DIVISORS,
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, its source's `source_size` and `target`, and `n_copies`.

    A budget of `volume` times the total word count is split among sources by their `weight` in `weights` (0 if
    missing). Each target is capped at `max_copies` times the source's size, and the excess is redistributed to
    the other sources. The plan depends only on the rows and the seed, not on row order or partitioning. `tiers`
    are ascending divisors, as in `TIER_DIVISORS`; if empty, all documents in a source have exactly the same
    expected number of copies.

    A null source is treated as a regular source. Null or blank texts have size 0 and get no copies, and long
    texts are not truncated. Duplicate rows (same id, source and text, compared null-safely) are all counted and
    get the same number of copies. Other columns are ignored. Empty input produces empty output.
    """
    plan = _plan_copies(
        docs, weights, volume, max_copies, seed, fan_in, tiers
    ).withColumn("row", _explode_copies("n_rows"))
    return plan.select(
        "unit.doc_id", "unit.source", "size", "source_size", "target", "n_copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    tiers: Sequence[int] = TIER_DIVISORS,
) -> DataFrame:
    """Repeat each row `n_copies` times, as computed by `plan_mix`, preserving all columns."""
    plan = _plan_copies(docs, weights, volume, max_copies, seed, FAN_IN, tiers).where(
        col("n_copies") > 0
    )
    rows = docs.select(struct("*").alias("row"), _unit_key()).join(
        plan.select("unit", "n_copies"), "unit"
    )
    return rows.withColumn("copy", _explode_copies("n_copies")).select("row.*")


def pivotal_round(
    words: list[float], capacities: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Round `words` in place until all but at most one entry are 0 or at capacity, preserving expected values."""
    pivot = 0
    for i in range(1, len(words)):
        total = words[pivot] + words[i]
        upper = min(capacities[pivot], total)
        lower = total - min(capacities[i], total)
        pivot_wins = draws[i] * (upper - lower) < words[pivot] - lower
        winner, loser = (pivot, i) if pivot_wins else (i, pivot)
        words[winner] = min(capacities[winner], total)
        words[loser] = total - words[winner]
        pivot = loser if words[loser] else winner
    return words


def _unit_key() -> Column:
    """Build the join key for a sampling unit. Unlike plain columns, struct fields are compared null-safely."""
    return struct("doc_id", "source", xxhash64("text").alias("text_hash")).alias("unit")


def _explode_copies(count_col: str) -> Column:
    return explode(sequence(lit(1), count_col))


@leaves_only_result
def _plan_copies(
    docs: DataFrame,
    weights: DataFrame,
    volume: float,
    max_copies: int,
    seed: int,
    fan_in: int,
    tiers: Sequence[int],
) -> DataFrame:
    if volume < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "volume must not be negative, max_copies at least 1 and fan_in at least 2"
        )
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    units = materialize(
        docs.groupBy(_unit_key(), word_count.alias("size"))
        .agg(F.count("*").alias("n_rows"))
        .withColumns(
            {"origin": struct("unit.source"), "mass": col("size") * col("n_rows")}
        )
    )
    max_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        units.groupBy("origin")
        .agg(
            F.sum("mass").alias("source_size"),
            F.count("*").alias("n_units"),
            F.max("mass").alias("largest_mass"),
        )
        .join(max_weights.where(col("weight") > 0), "origin", "left")
    )
    first_tier, max_source_units = sources.agg(
        coalesce(F.min(_size_tier("largest_mass", tiers)), lit(len(tiers))),
        zeroifnull(F.max("n_units")),
    ).first()
    budgets = _with_targets(sources, volume, max_copies).withColumns(
        {"words_left": col("target"), "mass_left": col("source_size")}
    )
    tier_plans = []
    for tier, max_per_source in enumerate(
        [*tiers[first_tier:], max_source_units], first_tier
    ):
        if tier_plans:
            budgets = materialize(_subtract_allocated(budgets, tier_plans[-1]))
        shares = _with_fractional_copies(
            lookup_join(units, budgets, ["origin"]).where(
                _size_tier("mass", tiers) == tier
            )
        )
        rounded = _reduce_fractions(shares, max_per_source, seed, fan_in)
        n_copies = col("n_whole") + (2 * col("words") > col("mass")).cast("int")
        tier_plans.append(rounded.withColumn("n_copies", n_copies.cast("int")))
    return reduce(DataFrame.unionByName, tier_plans).select(
        "unit", "size", "n_rows", "source_size", "target", "n_copies"
    )


def _size_tier(mass_col: str, tiers: Sequence[int]) -> Column:
    return sum(
        (
            (col(mass_col) * divisor <= col("source_size")).cast("int")
            for divisor in tiers
        ),
        lit(0),
    )


def _with_fractional_copies(units: DataFrame) -> DataFrame:
    """Add `n_whole`, the guaranteed number of copies, and `words`, the fractional copy measured in words."""
    base_rate = zeroifnull(when(col("size") > 0, try_divide("target", "source_size")))
    rate = least(
        greatest(try_divide("words_left", "mass_left"), floor(base_rate)),
        ceil(base_rate),
    )
    copy_columns = {"n_whole": floor(rate), "words": (rate - floor(rate)) * col("mass")}
    return units.withColumns(copy_columns).drop("words_left", "mass_left")


def _subtract_allocated(budgets: DataFrame, allocated: DataFrame) -> DataFrame:
    """Deduct allocated documents from each source's remaining target (`words_left`) and size (`mass_left`)."""
    words = col("mass") * col("n_copies")
    totals = allocated.groupBy("origin").agg(
        F.sum(words).alias("words"), F.sum("mass").alias("mass")
    )
    remaining = {
        f"{name}_left": col(f"{name}_left") - zeroifnull(name)
        for name in ("words", "mass")
    }
    return (
        budgets.join(totals, "origin", "left")
        .withColumns(remaining)
        .select(budgets.columns)
    )


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    cap = col("source_size") * float(max_copies)
    weight = zeroifnull("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining = F.sum("source_size") * volume - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "origin",
                "source_size",
                "n_units",
                least(cap, weight * level).alias("target"),
            )
        level = next_level


def _reduce_fractions(
    units: DataFrame, max_per_source: int, seed: int, fan_in: int
) -> DataFrame:
    """Round `words` to 0 or `mass` with a tree reduction, leaving at most one fractional row per source."""
    is_fractional = (col("words") > 0) & (col("words") < col("mass"))
    finalized = []
    for level in count(1):
        finalized.append(units.where(~is_fractional))
        unit_hash = xxhash64(lit(seed), lit(level), "unit")
        bucketed = units.where(is_fractional).withColumns(
            {
                "lot": unit_hash,
                "node": pmod(
                    unit_hash,
                    ceil(least("n_units", lit(max_per_source)) / float(fan_in**level)),
                ),
                "draw": shiftrightunsigned(xxhash64(unit_hash), 11) / float(1 << 53),
            }
        )
        rounded = bucketed.groupBy("origin", "node").applyInArrow(
            _round_node, bucketed.schema
        )
        units = materialize(rounded.select(units.columns))
        if fan_in**level >= max_per_source:
            return reduce(DataFrame.unionByName, finalized, units)


def _round_node(units: pa.Table) -> pa.Table:
    """Apply pivotal rounding to one node, longest documents first so that the unrounded one tends to be short."""
    units = units.sort_by([("mass", "descending"), ("lot", "ascending")])
    words = pivotal_round(
        *(units[name].to_pylist() for name in ("words", "mass", "draw"))
    )
    return units.set_column(
        units.column_names.index("words"),
        units.field("words"),
        pa.array(words, pa.float64()),
    )
