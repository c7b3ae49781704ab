"""Key lookups on sorted tables, using range predicate pushdown for data skipping."""

from __future__ import annotations

from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from seqgrid.plans.shapes import null_safe_join

_MAX_RANGES = 32
_QUANTILES = 256
_PAGE_ROWS = 1_000


def sorted_writer(df: DataFrame, key: str) -> DataFrameWriter:
    """Return a writer that sorts by ``key`` and uses small Parquet pages, so key filters can skip pages."""
    return df.sortWithinPartitions(key).write.option(
        "parquet.page.row.count.limit", _PAGE_ROWS
    )


class KeyLookup:
    """A set of keys to look up in tables sorted by the first key column."""

    def __init__(self, keys: DataFrame) -> None:
        self._keys = keys

    def near(self, df: DataFrame) -> DataFrame:
        """Filter to a few ranges covering the keys. The predicate is pushed down to skip non-matching pages."""
        return df.filter(self._in_range)

    def pick_from(self, df: DataFrame) -> DataFrame:
        """Return only the rows that exactly match one of the keys."""
        return null_safe_join(
            self.near(df), self._keys.distinct(), self._keys.columns, "left_semi"
        )

    @cached_property
    def _in_range(self) -> Column:
        return _build_range_filter(self._keys, self._keys.columns[0])


def _build_range_filter(keys: DataFrame, key_col: str) -> Column:
    """Build a predicate that covers all key values with a few ranges.

    Integer keys are split at their largest gaps so that outliers do not widen the ranges.
    """
    key, boundaries = F.col(key_col), []
    if isinstance(keys.schema[key_col].dataType, IntegralType):
        probabilities = F.expr(
            f"array({', '.join(f'{n / _QUANTILES}D' for n in range(_QUANTILES + 1))})"
        )
        quantiles = sorted(
            set(keys.agg(F.percentile_approx(key, probabilities)).first()[0] or [])
        )
        gaps = sorted(zip(quantiles, quantiles[1:]), key=lambda gap: gap[0] - gap[1])[
            : _MAX_RANGES - 1
        ]
        boundaries = [(lower + upper) // 2 for lower, upper in gaps]
    range_id = F.expr(
        " + ".join(
            [
                f"int(isnull(`{key_col}`))",
                *(f"int(`{key_col}` > {boundary}L)" for boundary in boundaries),
            ]
        )
    )
    range_bounds = keys.groupBy(range_id).agg(F.min(key), F.max(key)).collect()
    predicates = (
        key.isNull() if low is None else key.between(low, high)
        for _, low, high in range_bounds
    )
    return reduce(or_, predicates, F.lit(False))
