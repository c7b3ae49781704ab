"""Helper expressions for boolean logic, integer arithmetic and counting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_as_false(predicate: Column) -> Column:
    """Coalesce a null predicate to false."""
    return F.coalesce(predicate, F.lit(False))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate towards zero. Exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with one bit set, selected by the low six bits of ``bit_index``."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )


def share(predicate: Column) -> Column:
    """Aggregate function: return the fraction of rows in a group where the predicate is true."""
    return F.count_if(predicate) / F.count("*")


def distinct_sketch(column: str) -> Column:
    """Aggregate function: build a mergeable HyperLogLog sketch of about 8 kB, with a standard error of 0.8%."""
    return F.hll_sketch_agg(column, lgConfigK=14)
