"""Bitwise column expressions on 64-bit integers."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, monotonically_increasing_id

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
MAX_ROWS_PER_PARTITION = 1 << 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of the row within its partition."""
    return monotonically_increasing_id() % MAX_ROWS_PER_PARTITION


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with a single bit set, selected by the lowest six bits of `bit_index`."""
    return call_function(
        "shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )
