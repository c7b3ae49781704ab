"""Streaming versions of the sequence and grid operators.

Operators that take a ``folder`` store their checkpoint and tables there and return a ``LiveTable``.
After each micro-batch, that table matches the batch operator's result over all rows received so far.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqgrid.functions.scalars import null_as_false, integer_divide
from seqgrid.functions.times import interval, midnight
from seqgrid.operators.arguments import require_at_least
from seqgrid.operators.quotas import capped_toggle
from seqgrid.operators.runs import first_run
from seqgrid.operators.sequences import first_write_wins, sequence_sort_key
from seqgrid.operators.sessions import session_outcome
from seqgrid.plans.ranges import KeyLookup
from seqgrid.plans.running import running_count, order_within_groups, last_non_null
from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import null_safe_join
from seqgrid.plans.slices import ColumnNames, as_column_names
from seqgrid.streaming.live import (
    STARTS_AT_COLUMN,
    LiveTable,
    build_keyed_schema,
    maintain_decisions,
    maintain_episodes,
    open_result_table,
)


def stream_first_write_wins(
    stream: DataFrame, keys: Sequence[str], seq: ColumnNames, folder: str
) -> LiveTable:
    """Maintain the earliest full row per key. Each batch writes its own earliest rows without reading state."""
    table = open_result_table(
        stream, folder, stream.schema, keys, lowest=sequence_sort_key(seq)
    )
    return LiveTable(
        stream,
        folder,
        table,
        lambda batch, version: table.upsert(
            version, first_write_wins(batch, keys, seq)
        ),
    )


def stream_first_run(
    stream: DataFrame, keys: Sequence[str], label: str, seq: str, k: int, folder: str
) -> LiveTable:
    """Maintain one alert per grid for the earliest claim to complete ``k`` in a line. A cell's first claim wins."""
    require_at_least(1, k=k)
    claims = stream.select(*keys, "r", "c", label, seq).dropna(subset=["r", "c", label])
    schema = build_keyed_schema(
        claims, [*keys, label, F.col(seq).alias("completed_seq")], "r bigint, c bigint"
    )

    def find_first_run(history: DataFrame, _: DataFrame) -> DataFrame:
        return first_run(
            first_write_wins(history, [*keys, "r", "c"], seq), keys, label, seq, k
        )

    return maintain_decisions(
        claims, keys, seq, "completed_seq", schema, find_first_run, folder
    )


def stream_session_outcome(
    stream: DataFrame,
    keys: Sequence[str],
    seq: ColumnNames,
    is_reset: Column,
    is_success: Column,
    is_failure: Column,
    budget: int,
    folder: str,
) -> LiveTable:
    """Maintain sessions that succeeded, failed or exhausted their step budget. Each non-reset row is one step."""
    require_at_least(1, budget=budget)
    position = F.struct(*as_column_names(seq))
    schema = build_keyed_schema(
        stream,
        [*keys, position.alias(STARTS_AT_COLUMN)],
        "session_no bigint, outcome string, steps bigint",
    )

    def replay_sessions(df: DataFrame) -> DataFrame:
        df = df.withColumn(
            "_earlier", F.coalesce(F.col("base.session_no") - 1, F.lit(0))
        ).drop("base")
        running_aggs = {
            "_resets": running_count(is_reset),
            STARTS_AT_COLUMN: last_non_null(F.when(is_reset, position)),
        }
        numbered = order_within_groups(df, keys, seq).with_running(**running_aggs).rows
        sessions = numbered.withColumn(
            "session_no", F.col("_earlier") + F.col("_resets")
        )
        session_keys = [*keys, "session_no", STARTS_AT_COLUMN]
        outcomes = session_outcome(
            sessions,
            session_keys,
            seq,
            ~null_as_false(is_reset),
            is_success,
            is_failure,
            budget,
        )
        return outcomes.filter(F.col("outcome") != "open")

    return maintain_episodes(
        stream, keys, position, "session_no", schema, replay_sessions, folder
    )


def stream_capped_toggle(
    stream: DataFrame,
    keys: Sequence[str],
    seq: str,
    item: ColumnNames,
    cap: int | DataFrame,
    folder: str,
    screen: Callable[[DataFrame], DataFrame] = lambda requests: requests,
) -> LiveTable:
    """Maintain one decision per toggle request. ``cap`` is an integer or a static table, as in ``capped_toggle``.

    The stored decisions serve as state. Those before a key's earliest new request determine which
    items were active at that point, and only later ones are recomputed. ``screen`` filters invalid
    requests out of a batch and may join other tables to do so.
    """
    item_columns = as_column_names(item)
    request_columns = [*keys, seq, *item_columns]
    requests = stream.select(*request_columns)
    schema = build_keyed_schema(
        stream, request_columns, "action string, active bigint, remaining bigint"
    )
    table = open_result_table(stream, folder, schema, [*keys, seq])

    def apply_batch(batch: DataFrame, version: int) -> None:
        # Materialize to separate the filter's joins from the aggregation, so a hot key can be split in both.
        new_requests = materialize(screen(materialize(batch)))
        batch_keys = new_requests.groupBy(*keys).agg(F.min(seq).alias("_since"))
        lookup = KeyLookup(new_requests.select(*keys))
        existing = null_safe_join(
            table.read(before=version, only=lookup), batch_keys, keys, "inner"
        )
        is_unaffected = F.col(seq) < F.col("_since")
        active_items = (
            existing.filter(is_unaffected)
            .groupBy(*keys, *item_columns)
            .agg(F.max_by("action", seq).alias("action"))
            .filter(F.col("action") == "on")
            .groupBy(*keys)
            .agg(F.collect_list(F.struct(*item_columns)).alias("held"))
        )
        caps = (
            lookup.near(cap)
            if isinstance(cap, DataFrame)
            else batch_keys.select(*keys, F.lit(cap).alias("cap"))
        )
        pending = materialize(
            new_requests.unionByName(
                existing.filter(~is_unaffected).select(*request_columns)
            )
        )
        table.upsert(
            version,
            capped_toggle(
                pending,
                keys,
                seq,
                item_columns,
                null_safe_join(caps, active_items, keys),
            ),
        )

    return LiveTable(requests, folder, table, apply_batch)


def stream_idle_sessions(
    stream: DataFrame, keys: Sequence[str], ts: str, idle_timeout: str, folder: str
) -> LiveTable:
    """Sessionize events per key, starting a new session after a gap longer than ``idle_timeout``.

    ``idle_timeout`` is an interval such as ``"30 minutes"``, and every input row counts as an event.
    Each batch is pre-aggregated to one span per key and time bucket of that size, so a hot key's row
    count is bounded by its time range. The spans are then merged with stored sessions within the timeout.
    """
    gap = interval(idle_timeout)
    start = F.col("started_at")
    end = F.col("ended_at")
    bounds = [F.col(ts).alias("started_at"), F.col(ts).alias("ended_at")]
    schema = build_keyed_schema(stream, [*keys, *bounds], "n_events bigint")
    table = open_result_table(stream, folder, schema, [*keys, "started_at"])

    def merge_spans(spans: DataFrame, group_id: Column) -> DataFrame:
        aggs = [
            F.min(start).alias("started_at"),
            F.max(end).alias("ended_at"),
            F.sum("n_events").alias("n_events"),
        ]
        return spans.withColumn("_group", group_id).groupBy(*keys, "_group").agg(*aggs)

    def apply_batch(batch: DataFrame, version: int) -> None:
        events = batch.select(*keys, *bounds, F.lit(1).alias("n_events"))
        new_spans = materialize(
            merge_spans(events, integer_divide(start - midnight(date.min), gap)).select(
                *schema.names
            )
        )
        time_ranges = new_spans.groupBy(*keys).agg(
            (F.min(start) - gap).alias("_from"), (F.max(end) + gap).alias("_to")
        )
        existing = null_safe_join(
            table.read(before=version, only=KeyLookup(new_spans.select(*keys))),
            time_ranges,
            keys,
            "inner",
        )
        overlapping = existing.filter(
            (end >= F.col("_from")) & (start <= F.col("_to"))
        ).select(*schema.names)

        window = Window.partitionBy(*keys).orderBy(start, end)
        is_same_session = null_as_false(
            start - F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
            <= gap
        )
        spans = new_spans.union(overlapping).withColumn("_opens", ~is_same_session)
        table.upsert(
            version,
            merge_spans(spans, F.count_if("_opens").over(window)),
            retract=overlapping,
        )

    return LiveTable(stream, folder, table, apply_batch)
