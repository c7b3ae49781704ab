"""Ordered folds for stateful logic in which an event's effect depends on all preceding events.

Small groups are collected into a sorted array and folded by an array expression in the JVM.
Large groups are never collected in full, and often reach a final state in their first slice.
Otherwise, their slices are collected and pruned in parallel, and the state is propagated through
the remaining events in chunks of bounded size. Each chunk's result is written before the next starts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqgrid.functions.arrays import scan
from seqgrid.functions.scalars import integer_divide
from seqgrid.plans.scratch import materialize, new_scratch_dir
from seqgrid.plans.shapes import (
    null_safe_join,
    repartition_by_keys,
    with_costly_columns,
)
from seqgrid.plans.slices import SLICE_COLUMN, SplitPoints, get_slice_rows

_SLICES_PER_CHUNK = 8


@dataclass(frozen=True)
class Fold:
    """A reduction of sorted events to a state. Its expressions may reference the group's columns.

    ``advance`` applies an array of events to a state and returns the next state. ``thin`` prunes an
    array of events without changing its effect on any state. ``is_final`` checks whether a state is
    final, meaning that no further event can change its result.
    """

    initial: Column
    advance: Callable[[Column, Column], Column]
    thin: Callable[[Column], Column] = lambda events: events
    is_final: Callable[[Column], Column] = lambda _: F.lit(False)

    @cached_property
    def from_start(self) -> Column:
        """The result of applying the row's ``events`` to the initial state. A null array leaves it unchanged."""
        events = F.col("events")
        return F.when(events.isNull(), self.initial).otherwise(
            self.advance(self.initial, events)
        )


def compute_final_states(
    events: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    fold: Fold,
    split_points: SplitPoints,
) -> DataFrame:
    """Fold each group's distinct events and add the result to ``groups`` as ``state``.

    ``groups`` has one row per non-null key. The non-key columns of ``events`` are the event fields,
    the first of which is the sort key.
    """
    unsliced_events, sliced_events = _split_by_group_size(events, keys, split_points)
    if sliced_events is None:
        return _fold_unsliced(events, groups, keys, fold)

    states = _fold_unsliced(
        unsliced_events, split_points.short_rows(groups), keys, fold
    )
    first_slice_states = _fold_unsliced(
        sliced_events.filter(F.col(SLICE_COLUMN) == 0).drop(SLICE_COLUMN),
        split_points.long_rows(groups),
        keys,
        fold,
    )
    first_slice_states = materialize(
        first_slice_states.withColumn("_is_final", fold.is_final(F.col("state")))
    )
    states = states.unionByName(
        first_slice_states.filter("_is_final").drop("_is_final")
    )
    active_states = first_slice_states.filter(~F.col("_is_final")).drop("_is_final")
    if active_states.isEmpty():
        return states

    remaining_events = null_safe_join(
        sliced_events.filter(F.col(SLICE_COLUMN) > 0),
        active_states.select(*keys),
        keys,
        "left_semi",
    )
    end_states = _propagate_states(
        _collect_sorted_events(remaining_events, [*keys, SLICE_COLUMN]),
        active_states,
        keys,
        fold,
    )
    latest_states = end_states.groupBy(*keys).agg(
        F.max_by("state", SLICE_COLUMN).alias("_last")
    )
    updated_states = null_safe_join(active_states, latest_states, keys).withColumn(
        "state", F.coalesce("_last", "state")
    )
    return states.unionByName(updated_states.drop("_last"))


def compute_summarized_states(
    df: DataFrame,
    keys: Sequence[str],
    event: Column,
    summarize: Callable[[DataFrame, Sequence[Column]], DataFrame],
    fold: Fold,
    split_points: SplitPoints,
) -> DataFrame:
    """Like ``compute_final_states``, but derive both the group columns and the events from ``df``.

    ``event`` is a struct, or null for non-event rows. ``summarize`` must aggregate to one row per key
    and include the aggregate expressions passed to it, so that small groups are scanned only once.
    """
    summaries = summarize(
        split_points.short_rows(df),
        [F.sort_array(F.collect_set(event)).alias("events")],
    )
    states = with_costly_columns(summaries, state=fold.from_start).drop("events")
    if not split_points.needed:
        return states
    skewed_df = split_points.long_rows(df)
    events = (
        skewed_df.select(*keys, event.alias("_event"))
        .dropna(subset="_event")
        .select(*keys, "_event.*")
    )
    return states.unionByName(
        compute_final_states(
            events, materialize(summarize(skewed_df, [])), keys, fold, split_points
        )
    )


def compute_slice_start_states(
    events: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    fold: Fold,
    split_points: SplitPoints,
) -> DataFrame:
    """Return one row per slice with the group's columns, the slice's ``events`` and its starting ``state``.

    Each slice can then produce per-event output independently. The fold must leave final states
    entirely unchanged.
    """
    unsliced_events, sliced_events = _split_by_group_size(events, keys, split_points)
    initial_states = groups.withColumn("state", fold.initial)
    unsliced_result = null_safe_join(
        _collect_sorted_events(repartition_by_keys(unsliced_events, keys), keys),
        initial_states,
        keys,
        "inner",
    )
    if sliced_events is None:
        return unsliced_result

    initial_states = materialize(split_points.long_rows(initial_states))
    slices = materialize(_collect_sorted_events(sliced_events, [*keys, SLICE_COLUMN]))
    # Propagation stops at a final state, so forward-fill that state to all later slices.
    end_states = null_safe_join(
        slices.select(*keys, SLICE_COLUMN),
        _propagate_states(slices, initial_states, keys, fold),
        [*keys, SLICE_COLUMN],
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_states = end_states.select(
        *keys,
        SLICE_COLUMN,
        F.last("state", ignorenulls=True).over(preceding_window).alias("_entry"),
    )
    start_states = (
        null_safe_join(start_states, initial_states, keys)
        .withColumn("state", F.coalesce("_entry", "state"))
        .drop("_entry")
    )
    sliced_result = repartition_by_keys(
        null_safe_join(slices, start_states, [*keys, SLICE_COLUMN], "inner"),
        [*keys, SLICE_COLUMN],
    )
    return unsliced_result.unionByName(sliced_result.drop(SLICE_COLUMN))


def _split_by_group_size(
    events: DataFrame, keys: Sequence[str], split_points: SplitPoints
) -> tuple[DataFrame, DataFrame | None]:
    split_points.require(keys, events.drop(*keys).columns[0])
    unsliced_events, sliced_events = split_points.split(events)
    return unsliced_events, (
        sliced_events.distinct() if split_points.has_floods else sliced_events
    )


def _collect_sorted_events(events: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    event = F.struct(*(name for name in events.columns if name not in group_cols))
    return events.groupBy(*group_cols).agg(
        F.sort_array(F.collect_set(event)).alias("events")
    )


def _fold_unsliced(
    events: DataFrame, groups: DataFrame, keys: Sequence[str], fold: Fold
) -> DataFrame:
    # Force a sort-merge join: Spark underestimates array sizes and would otherwise broadcast the events.
    event_arrays = _collect_sorted_events(repartition_by_keys(events, keys), keys).hint(
        "merge"
    )
    joined = repartition_by_keys(groups, keys).join(event_arrays, list(keys), "left")
    return with_costly_columns(joined, state=fold.from_start).drop("events")


def _propagate_states(
    slices: DataFrame, initial_states: DataFrame, keys: Sequence[str], fold: Fold
) -> DataFrame:
    """Compute the state after each slice, starting from ``initial_states``.

    Each group is processed up to and including the chunk in which its state becomes final.
    """
    spark = slices.sparkSession
    scratch_dir = new_scratch_dir(spark, "relay")
    groups = initial_states.drop("state")
    chunks = _prune_and_chunk_slices(
        null_safe_join(slices, groups, keys, "inner"), groups.columns, keys, fold
    )
    chunks.write.partitionBy("leg").parquet(f"{scratch_dir}/legs")
    chunks = spark.read.schema(chunks.schema).parquet(f"{scratch_dir}/legs")

    states = scan(
        F.col("_slices"),
        F.col("state"),
        lambda state, event_slice: fold.advance(state, event_slice.events),
    )
    is_final = fold.is_final(F.col("state")).alias("_is_final")
    current_chunk = null_safe_join(
        chunks.filter(F.col("leg") == 0),
        initial_states.select(*keys, "state"),
        keys,
        "inner",
    )
    for chunk_index in count():
        chunk_states = with_costly_columns(current_chunk, _states=states).withColumn(
            "state", F.element_at("_states", -1)
        )
        chunk_states = chunk_states.select(
            *keys, f"_slices.{SLICE_COLUMN}", "_states", "state", is_final
        )
        chunk_states.write.parquet(f"{scratch_dir}/states/leg={chunk_index}")
        active_states = (
            spark.read.schema(chunk_states.schema)
            .parquet(f"{scratch_dir}/states/leg={chunk_index}")
            .filter(~F.col("_is_final"))
        )
        current_chunk = null_safe_join(
            chunks.filter(F.col("leg") == chunk_index + 1),
            active_states.select(*keys, "state"),
            keys,
            "inner",
        )
        if current_chunk.isEmpty():
            break

    end_states = F.arrays_zip(
        SLICE_COLUMN, F.slice("_states", 2, F.size(SLICE_COLUMN)).alias("state")
    )
    return (
        spark.read.schema(chunk_states.schema)
        .parquet(f"{scratch_dir}/states")
        .select(*keys, F.inline(end_states))
    )


def _prune_and_chunk_slices(
    slices: DataFrame, group_cols: Sequence[str], keys: Sequence[str], fold: Fold
) -> DataFrame:
    """Prune each slice's events, then group consecutive slices into chunks with a bounded number of events."""
    pruned = with_costly_columns(
        repartition_by_keys(slices, [*keys, SLICE_COLUMN]),
        events=fold.thin(F.col("events")),
    )
    pruned = materialize(pruned.withColumn("_size", F.size("events") + 1))

    window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    size_bucket = integer_divide(
        F.sum("_size").over(window),
        _SLICES_PER_CHUNK * get_slice_rows(slices.sparkSession),
    )
    chunk_indices = pruned.select(
        *keys, SLICE_COLUMN, size_bucket.alias("_filled")
    ).select(
        *keys,
        SLICE_COLUMN,
        (F.dense_rank().over(Window.partitionBy(*keys).orderBy("_filled")) - 1).alias(
            "leg"
        ),
    )
    return (
        null_safe_join(pruned, chunk_indices, [*keys, SLICE_COLUMN], "inner")
        .groupBy(*group_cols, "leg")
        .agg(
            F.sort_array(F.collect_list(F.struct(SLICE_COLUMN, "events"))).alias(
                "_slices"
            )
        )
    )
