"""Operators for deduplicating, filtering and numbering ordered events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqgrid.functions.scalars import null_as_false, bit_mask
from seqgrid.operators.arguments import require_at_least
from seqgrid.plans.running import running_count, order_within_groups, last_non_null
from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import null_safe_join
from seqgrid.plans.slices import (
    SplitPoints,
    ColumnNames,
    as_column_names,
    find_split_points,
)


def drop_repeats(
    df: DataFrame,
    keys: Sequence[str],
    seq: ColumnNames,
    *,
    cuts: SplitPoints | None = None,
) -> DataFrame:
    """Deduplicate an event log with at-least-once delivery.

    Unlike ``distinct``, this does not build a hash table of all rows, and it leaves the output
    partitioned and sorted by key for downstream operations.
    """
    return order_within_groups(df, keys, seq, cuts=cuts).rows


def first_write_wins(df: DataFrame, keys: Sequence[str], seq: ColumnNames) -> DataFrame:
    """Return the earliest row for each key. Also supports streaming DataFrames in update mode."""
    sort_key = sequence_sort_key(seq)
    earliest_values = (
        F.min_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*earliest_values).select(*df.columns)


def until_terminal(
    df: DataFrame, keys: Sequence[str], seq: ColumnNames, is_terminal: Column
) -> DataFrame:
    """Keep each key's rows up to and including its first terminal row, or all of them if it has none."""
    sort_key = sequence_sort_key(seq)
    terminal_positions = (
        df.filter(is_terminal).groupBy(*keys).agg(F.min(sort_key).alias("_end"))
    )
    return (
        null_safe_join(df, terminal_positions, keys)
        .filter(F.col("_end").isNull() | (sort_key <= F.col("_end")))
        .drop("_end")
    )


def round_robin(
    df: DataFrame,
    keys: Sequence[str],
    seq: ColumnNames,
    n: int,
    *,
    cuts: SplitPoints | None = None,
) -> DataFrame:
    """Add ``step``, a 1-based row number per key, and ``slot``, assigned round-robin from 0 to ``n - 1``."""
    require_at_least(1, n=n)
    numbered = (
        order_within_groups(df, keys, seq, cuts=cuts)
        .with_running(step=running_count(F.lit(True)))
        .rows
    )
    return numbered.withColumn("slot", (F.col("step") - 1) % n)


def ordered_funnel(
    df: DataFrame, keys: Sequence[str], seq: str, stages: Mapping[str, Column]
) -> DataFrame:
    """Compute each key's progress through a funnel whose stages must occur in order.

    ``stages`` maps output column names to stage predicates, in funnel order. Each column holds the
    minimum matching ``seq`` strictly greater than the previous stage's, or null. Out-of-order events
    are ignored and do not prevent a later match. ``depth`` counts the stages reached; keys at
    depth 0 are included.
    """
    if not stages:
        raise ValueError("a funnel needs at least one stage")
    split_points = find_split_points(df, keys, seq)
    events = split_points.short_rows(df)
    is_after_previous = F.lit(True)
    for index, is_stage in enumerate(stages.values()):
        stage_seq = F.min(F.when(is_stage & is_after_previous, F.col(seq))).over(
            Window.partitionBy(*keys)
        )
        events = events.withColumn(f"_stage_{index}", stage_seq)
        is_after_previous = F.col(seq) > F.col(f"_stage_{index}")
    funnel = events.groupBy(*keys).agg(
        *(F.min(f"_stage_{index}").alias(name) for index, name in enumerate(stages))
    )
    if split_points.needed:
        funnel = funnel.unionByName(
            _funnel_by_joins(split_points.long_rows(df), keys, seq, stages)
        )
    return funnel.select(
        *keys,
        sum(F.col(name).isNotNull().cast("long") for name in stages).alias("depth"),
        *stages,
    )


def exclude_blocked(
    actions: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    seq: ColumnNames,
    blocked: Column,
) -> DataFrame:
    """As-of anti join: drop the actions whose key was blocked by the latest change at or before them.

    Keys start unblocked. ``blocked`` distinguishes blocking from unblocking rows in ``changes``;
    blocking takes precedence when ``seq`` is tied. Duplicate actions are all kept or all dropped.
    """
    order_cols = as_column_names(seq)
    states = changes.select(*keys, *order_cols, null_as_false(blocked).alias("_blocks"))
    timeline = actions.unionByName(states, allowMissingColumns=True).withColumns(
        {
            "_turn": F.coalesce(F.col("_blocks").cast("int"), F.lit(2)),
            # Break ties by source partition ID so that heavily duplicated rows can also be split into slices.
            "_origin": F.spark_partition_id(),
        }
    )
    ordered = order_within_groups(
        timeline, keys, [*order_cols, "_turn", "_origin"], drop_repeats=False
    )
    flagged = ordered.with_running(_is_blocked=last_non_null(F.col("_blocks"))).rows
    return flagged.filter(
        F.col("_blocks").isNull() & ~null_as_false(F.col("_is_blocked"))
    ).select(*actions.columns)


def with_successor(
    df: DataFrame, keys: Sequence[str], index_col: str, output_col: str
) -> DataFrame:
    """Add a struct of the row with the same key at ``index_col + 1``, or null if there is none.

    Each row is grouped under both its own index and the previous one, which avoids sending all rows
    for a key to a single task.
    """
    row = F.struct(*(column for column in df.columns if column not in keys))
    is_current = F.col("_back") == 0
    paired = (
        df.withColumn("_back", F.explode(F.lit([0, 1])))
        .groupBy(*keys, (F.col(index_col) - F.col("_back")).alias("_number"))
        .agg(
            F.first(F.when(is_current, row), ignorenulls=True).alias("_own"),
            F.first(F.when(~is_current, row), ignorenulls=True).alias(output_col),
        )
    )
    return paired.filter(F.col("_own").isNotNull()).select(*keys, "_own.*", output_col)


def tally_distinct(
    df: DataFrame, group_cols: Sequence[str | Column], seq: str
) -> DataFrame:
    """Return partial distinct event counts as ``group_cols`` and ``n``, for the caller to sum.

    ``group_cols`` and the integer ``seq`` must uniquely identify an event. Each event sets one bit in
    a bitmap covering 64 consecutive sequence numbers, so map-side aggregation shrinks the log,
    whereas ``distinct`` would shuffle a row for every event.
    """
    grouped = df.groupBy(*group_cols, F.shiftright(seq, 6).alias("_word"))
    return grouped.agg(
        F.bit_count(F.bit_or(bit_mask(F.col(seq)))).cast("long").alias("n")
    ).drop("_word")


def sequence_sort_key(seq: ColumnNames) -> Column:
    """Return a single sort key equivalent to ordering by the ``seq`` columns."""
    names = as_column_names(seq)
    return F.col(names[0]) if len(names) == 1 else F.struct(*names)


def _funnel_by_joins(
    df: DataFrame, keys: Sequence[str], seq: str, stages: Mapping[str, Column]
) -> DataFrame:
    """Compute the funnel for skewed keys, aggregating per stage to avoid sending a whole key to one task."""
    stage_names = list(stages)
    events = materialize(
        df.select(*keys, seq, F.array(*stages.values()).alias("_is_stage"))
    )
    is_stage = F.col("_is_stage")
    stage_dfs = [
        events.groupBy(*keys).agg(
            F.min(F.when(is_stage[0], F.col(seq))).alias(stage_names[0])
        )
    ]
    for index in range(1, len(stage_names)):
        candidates = null_safe_join(
            events.filter(is_stage[index]), stage_dfs[-1], keys, "inner"
        )
        eligible_events = candidates.filter(F.col(seq) > F.col(stage_names[index - 1]))
        stage_dfs.append(
            eligible_events.groupBy(*keys).agg(F.min(seq).alias(stage_names[index]))
        )
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), stage_dfs)
    return unioned.groupBy(*keys).agg(
        *(F.min(name).alias(name) for name in stage_names)
    )
