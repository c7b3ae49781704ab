"""Running aggregates over ordered groups of any size.

Small groups use plain window functions. Large groups are split into slices: each slice is reduced
to a partial aggregate, a second window runs over those aggregates, and each row merges the value
carried over from other slices with the running value within its own slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqgrid.functions.scalars import null_as_false
from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import null_safe_join
from seqgrid.plans.slices import (
    SLICE_COLUMN,
    SplitPoints,
    ColumnNames,
    as_column_names,
    find_split_points,
)


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value`` over the rows preceding or following the current row."""

    value: Column
    over_frame: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    includes_row: bool = True
    looks_ahead: bool = False
    is_lag: bool = False

    def over(self, partition_cols: Sequence[str], order_cols: Sequence[str]) -> Column:
        """Return this aggregate as a window expression."""
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc if self.looks_ahead else F.asc, order_cols)
        )
        if self.is_lag:
            return F.lag(self.value).over(window)
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.includes_row else -1
        )
        return self.over_frame(self.value).over(frame)


def running_count(predicate: Column) -> RunningAggregate:
    """Count the rows matching ``predicate``, up to and including the current row."""
    return RunningAggregate(
        null_as_false(predicate).cast("long"),
        over_frame=F.sum,
        over_slice=lambda value, _: F.sum(value),
        merge=lambda local_count, offset: local_count + F.coalesce(offset, F.lit(0)),
    )


def last_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return RunningAggregate(
        value,
        over_frame=lambda value: F.last(value, ignorenulls=True),
        over_slice=lambda value, sort_key: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        merge=F.coalesce,
    )


def last_non_null_before(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return replace(last_non_null(value), includes_row=False)


def previous_row(*columns: str | Column) -> RunningAggregate:
    """Return the previous row's ``columns`` as a struct, or null for the first row of a group."""
    return replace(last_non_null_before(F.struct(*columns)), is_lag=True)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum value after the current row."""
    return RunningAggregate(
        value,
        F.min,
        lambda value, _: F.min(value),
        F.least,
        includes_row=False,
        looks_ahead=True,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and ordered within each group. Create instances with ``order_within_groups``."""

    _short: DataFrame
    _long: DataFrame | None
    _keys: Sequence[str]
    _order: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added so far."""
        return (
            self._short
            if self._long is None
            else self._short.unionByName(self._long.drop(SLICE_COLUMN))
        )

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add columns that depend only on the current row."""
        sliced_df = None if self._long is None else self._long.withColumns(columns)
        return replace(self, _short=self._short.withColumns(columns), _long=sliced_df)

    def with_running(self, **columns: RunningAggregate) -> OrderedGroups:
        """Add running aggregate columns. Subsequent calls can reference them and reuse the same shuffle."""
        unsliced_df = self._short.withColumns(
            {
                name: aggregate.over(self._keys, self._order)
                for name, aggregate in columns.items()
            }
        )
        return replace(
            self,
            _short=unsliced_df,
            _long=None if self._long is None else self._across_slices(columns),
        )

    def _across_slices(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        partition_cols = [*self._keys, SLICE_COLUMN]
        sort_key = F.struct(*self._order)
        partial_aggs = []
        carry_exprs = {}
        merged_exprs = {}
        for name, aggregate in columns.items():
            carry_col = f"_carried_{name}"
            partial_aggs.append(
                aggregate.over_slice(aggregate.value, sort_key).alias(carry_col)
            )
            carry_exprs[carry_col] = replace(
                aggregate, value=F.col(carry_col), includes_row=False
            ).over(self._keys, [SLICE_COLUMN])
            merged_exprs[name] = aggregate.merge(
                aggregate.over(partition_cols, self._order), F.col(carry_col)
            )
        carry_df = materialize(
            self._long.groupBy(*partition_cols)
            .agg(*partial_aggs)
            .withColumns(carry_exprs)
        )
        return (
            null_safe_join(self._long, carry_df, partition_cols)
            .withColumns(merged_exprs)
            .drop(*carry_exprs)
        )


def order_within_groups(
    df: DataFrame,
    keys: ColumnNames,
    order_cols: ColumnNames,
    *,
    cuts: SplitPoints | None = None,
    drop_repeats: bool = True,
) -> OrderedGroups:
    """Group ``df`` by key and order each group by ``order_cols``, ascending with nulls first.

    Rows with the same key and ordering values must be exact duplicates. They are deduplicated unless
    ``drop_repeats`` is false. Omitting ``cuts`` triggers a Spark job to detect large groups.
    """
    keys = as_column_names(keys)
    order_cols = as_column_names(order_cols)
    cuts = cuts or find_split_points(df, keys, order_cols)
    cuts.require(keys, order_cols)
    unsliced_df, sliced_df = cuts.split(df)
    if drop_repeats:
        unsliced_df = _deduplicate(unsliced_df, keys, order_cols)
        if cuts.has_floods:
            # Duplicates of a row cannot be split across slices, so combine them map-side before the shuffle.
            sliced_df = sliced_df.dropDuplicates([*keys, SLICE_COLUMN, *order_cols])
        elif sliced_df is not None:
            sliced_df = _deduplicate(sliced_df, [*keys, SLICE_COLUMN], order_cols)
    return OrderedGroups(unsliced_df, sliced_df, keys, order_cols)


def _deduplicate(
    df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    is_first_occurrence = F.row_number().over(window) == 1
    for name in order_cols:
        is_first_occurrence |= ~F.lag(name).over(window).eqNullSafe(F.col(name))
    return (
        df.withColumn("_is_new", is_first_occurrence).filter("_is_new").drop("_is_new")
    )
