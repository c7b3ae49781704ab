"""Sessionize ordered events and compute session outcomes and metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqgrid.functions.scalars import null_as_false
from seqgrid.functions.times import whole_units
from seqgrid.operators.arguments import require_at_least
from seqgrid.operators.sequences import until_terminal
from seqgrid.plans.running import running_count, order_within_groups, previous_row
from seqgrid.plans.slices import SplitPoints, ColumnNames, as_column_names


def sessionize_on_reset(
    df: DataFrame,
    keys: Sequence[str],
    seq: ColumnNames,
    is_reset: Column,
    *,
    cuts: SplitPoints | None = None,
) -> DataFrame:
    """Add ``session_no``. Each reset row starts a new session; rows before the first reset are in session 0."""
    return (
        order_within_groups(df, keys, seq, cuts=cuts)
        .with_running(session_no=running_count(is_reset))
        .rows
    )


def sessionize_on_change(
    df: DataFrame,
    keys: Sequence[str],
    seq: ColumnNames,
    mode: str,
    *,
    cuts: SplitPoints | None = None,
) -> DataFrame:
    """Add a 0-based ``session_no`` that increments when ``mode`` differs from the previous row (null-safe)."""
    previous = F.col("_before")
    has_changed = previous.isNotNull() & ~previous[mode].eqNullSafe(F.col(mode))
    ordered = order_within_groups(df, keys, seq, cuts=cuts).with_running(
        _before=previous_row(mode)
    )
    return ordered.with_running(session_no=running_count(has_changed)).rows.drop(
        "_before"
    )


def session_outcome(
    df: DataFrame,
    keys: Sequence[str],
    seq: ColumnNames,
    is_step: Column,
    is_success: Column,
    is_failure: Column,
    budget: int,
) -> DataFrame:
    """Return the ``outcome`` and the number of ``steps`` taken for each key.

    The first successful or failed step within ``budget`` steps sets the outcome to ``success`` or
    ``failure``; failure takes precedence if a step matches both. Otherwise the outcome is
    ``exhausted`` if the budget was reached and ``open`` if not. Duplicate rows are counted, so
    deduplicate the input first.
    """
    require_at_least(1, budget=budget)
    is_step = null_as_false(is_step)
    rank = F.col("_rank")
    window = Window.partitionBy(*keys).orderBy(~is_step, *as_column_names(seq))
    # Spark pushes the rank limit below the shuffle, so even long sessions shuffle few rows.
    within_budget = df.withColumn("_rank", F.row_number().over(window)).filter(
        rank <= budget
    )

    terminal_rank = F.when(is_step & (is_failure | is_success), rank)
    terminal_outcome = F.min_by(
        F.when(is_failure, "failure").otherwise("success"), terminal_rank
    )
    n_steps = F.count_if(is_step)
    return within_budget.groupBy(*keys).agg(
        F.coalesce(
            terminal_outcome, F.when(n_steps == budget, "exhausted").otherwise("open")
        ).alias("outcome"),
        F.coalesce(F.min(terminal_rank), n_steps).alias("steps"),
    )


def session_elapsed(
    df: DataFrame,
    keys: Sequence[str],
    seq: ColumnNames,
    ts: str,
    starts_clock: Column,
    is_terminal: Column,
) -> DataFrame:
    """Return each key's session duration in whole ``seconds``, or 0 if no row matches ``starts_clock``.

    Rows after the first terminal row are ignored. Duration is measured from the minimum ``ts`` of
    rows matching ``starts_clock`` to the maximum ``ts`` of any row, so it is never negative.
    """
    elapsed = whole_units(F.min(F.when(starts_clock, F.col(ts))), F.max(ts), "second")
    session_events = until_terminal(df, keys, seq, is_terminal)
    return session_events.groupBy(*keys).agg(
        F.coalesce(elapsed, F.lit(0)).alias("seconds")
    )


def coverage_completion(
    df: DataFrame,
    keys: Sequence[str],
    item: str,
    seq: str,
    target: Column | int,
    *,
    cuts: SplitPoints | None = None,
) -> DataFrame:
    """Count each key's distinct non-null items and find the event at which the count reaches ``target``.

    Returns the keys, ``n_distinct`` and ``completed_seq``, which is null if the target is never
    reached. A ``target`` column must be constant within a key.
    """
    has_item = F.col(item).isNotNull()
    first_occurrences = df.groupBy(*keys, item, F.lit(target).alias("_target")).agg(
        F.min(seq).alias(seq)
    )
    running_counts = order_within_groups(
        first_occurrences, keys, seq, cuts=cuts, drop_repeats=False
    ).with_running(_covered=running_count(has_item))
    return running_counts.rows.groupBy(*keys).agg(
        F.count(item).alias("n_distinct"),
        F.min(
            F.when(has_item & (F.col("_covered") == F.col("_target")), F.col(seq))
        ).alias("completed_seq"),
    )
