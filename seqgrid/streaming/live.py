"""Result tables maintained incrementally by Structured Streaming.

Events arrive late and out of order, and a late row can invalidate published results. An append-only
sink cannot retract rows, so each micro-batch upserts into a keyed table instead. The batch ID is
used as the commit version, which makes retries after a failure idempotent.

Adaptive query execution (AQE) does not apply to the stream itself, so each batch is materialized
before it is joined with other tables. This lets Spark split skewed partitions.

Spark's state store is not used. State lives in tables sorted by key, and each batch reads only the
ranges around its own keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seqgrid.functions.scalars import null_as_false
from seqgrid.functions.times import midnight, whole_units
from seqgrid.plans.ranges import KeyLookup
from seqgrid.plans.scratch import materialize, scratch_scope
from seqgrid.plans.shapes import null_safe_join
from seqgrid.sources.commits import VERSION_COLUMN, CommitLog, UpsertTable

STARTS_AT_COLUMN = "starts_at"


@dataclass(frozen=True)
class LiveTable:
    """A source stream, its micro-batch handler, and the result table that the handler maintains."""

    stream: DataFrame
    folder: str
    table: UpsertTable
    apply_batch: Callable[[DataFrame, int], None]
    bookkeeping_columns: Sequence[str] = ()

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query, resuming from its checkpoint. Arguments are passed to ``DataStreamWriter.trigger``."""
        writer = self.stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .foreachBatch(self._run_batch)
            .start()
        )

    def read(self) -> DataFrame:
        """Return the result of all batches processed so far."""
        return self.table.read().drop(*self.bookkeeping_columns)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def without_repeats(
        self, dedup_keys: Sequence[str], arrival_column: str
    ) -> LiveTable:
        """Return a copy of this table that deduplicates its input, however late a duplicate arrives.

        ``dedup_keys`` uniquely identify a row. Duplicates must also share the timestamp in
        ``arrival_column``, because a batch is checked only against keys stored for its own arrival minutes.
        """
        minute = whole_units(midnight(date.min), F.col(arrival_column), "minute").alias(
            "minute"
        )
        schema = self.stream.select(minute, *dedup_keys).schema
        seen_log = CommitLog(
            self.stream.sparkSession, f"{self.folder}/seen", schema, "minute"
        )

        def apply_new_rows(batch: DataFrame, version: int) -> None:
            new_rows = materialize(batch.distinct().select("*", minute))
            if seen_log.versions(before=version):
                seen_keys = seen_log.read(
                    before=version, only=KeyLookup(new_rows.select("minute"))
                )
                new_rows = materialize(
                    null_safe_join(
                        new_rows, seen_keys.select(*dedup_keys), dedup_keys, "left_anti"
                    )
                )
            seen_log.commit(version, new_rows)
            self.apply_batch(new_rows.drop("minute"), version)

        return replace(self, apply_batch=apply_new_rows)

    def _run_batch(self, batch: DataFrame, version: int) -> None:
        with scratch_scope(self.stream.sparkSession):
            self.apply_batch(batch, version)


def open_result_table(
    stream: DataFrame,
    folder: str,
    schema: StructType | str,
    keys: Sequence[str],
    lowest: Column | None = None,
) -> UpsertTable:
    """Open the result table of the streaming job stored under ``folder``."""
    return UpsertTable(stream.sparkSession, f"{folder}/result", schema, keys, lowest)


def build_keyed_schema(
    stream: DataFrame, columns: Sequence[str | Column], extra_ddl: str
) -> StructType:
    """Build a schema from the selected stream columns, followed by the fields in ``extra_ddl``."""
    return StructType([*stream.select(*columns).schema, *StructType.fromDDL(extra_ddl)])


def maintain_totals(
    stream: DataFrame,
    keys: Sequence[str],
    schema: str,
    aggregate: Callable[[DataFrame], DataFrame],
    folder: str,
) -> LiveTable:
    """Maintain running totals per key. ``aggregate`` reduces a batch to one row of increments per key."""
    table = open_result_table(stream, folder, schema, keys)
    sums = [F.sum(name).alias(name) for name in table.columns if name not in keys]

    def apply_batch(batch: DataFrame, version: int) -> None:
        increments = aggregate(batch).withColumn("_is_new", F.lit(True))
        combined = increments.unionByName(
            table.read(before=version), allowMissingColumns=True
        )
        table.upsert(
            version,
            combined.groupBy(*keys)
            .agg(*sums, F.some("_is_new").alias("_is_new"))
            .filter("_is_new"),
        )

    return LiveTable(stream, folder, table, apply_batch)


def maintain_decisions(
    stream: DataFrame,
    keys: Sequence[str],
    seq: str,
    decided_at: str,
    schema: StructType,
    decide: Callable[[DataFrame, DataFrame], DataFrame],
    folder: str,
    subjects: DataFrame | None = None,
) -> LiveTable:
    """Maintain at most one decision per key. Rows ordered after the deciding row cannot change it.

    ``decide`` takes the full history of a set of keys and the keys themselves. It returns one row per
    decided key, with the deciding ``seq`` in ``decided_at``. Only keys that are undecided or have just
    received a late row preceding their decision are evaluated. If a static ``subjects`` table is
    given, only its keys are evaluated and ``decide`` receives the matching subject rows.
    """
    log = _open_history_log(stream, keys, folder)
    table = open_result_table(stream, folder, schema, keys)

    def apply_batch(batch: DataFrame, version: int) -> None:
        batch_keys, lookup = _append_batch(log, batch, version, keys, F.col(seq))
        existing = table.read(before=version, only=lookup).select(*keys, decided_at)
        pending = null_safe_join(batch_keys, existing, keys).filter(
            ~null_as_false(F.col("_since") >= F.col(decided_at))
        )
        if subjects is not None:
            pending = null_safe_join(pending, lookup.near(subjects), keys, "inner")
        pending = materialize(pending)
        history = lookup.near(log.read(before=version + 1)).drop(VERSION_COLUMN)
        pending_history = materialize(
            null_safe_join(history, pending, keys, "left_semi")
        )
        decisions = decide(pending_history, pending.drop("_since", decided_at))
        table.upsert(
            version, decisions, retract=pending.filter(F.col(decided_at).isNotNull())
        )

    return LiveTable(stream, folder, table, apply_batch)


def maintain_episodes(
    stream: DataFrame,
    keys: Sequence[str],
    position: Column,
    episode_no: str,
    schema: StructType,
    replay: Callable[[DataFrame], DataFrame],
    folder: str,
) -> LiveTable:
    """Maintain numbered episodes per key: runs of rows, such as sessions, that later rows do not affect.

    Each result row stores the position of its first row in ``STARTS_AT_COLUMN``. For each key, a batch
    recomputes from the latest stored episode that started before its earliest new row. ``replay``
    receives the rows from that point, with that episode in a ``base`` struct (null for a full replay),
    and its output replaces the episodes from that point. Earlier history is not reprocessed.
    """
    log = _open_history_log(stream, keys, folder)
    table = open_result_table(stream, folder, schema, [*keys, episode_no])

    def filter_from_base(
        df: DataFrame, bases: DataFrame, row_position: Column
    ) -> DataFrame:
        return null_safe_join(df, bases, keys, "inner").filter(
            F.col("base").isNull() | (row_position >= F.col("base")[STARTS_AT_COLUMN])
        )

    def apply_batch(batch: DataFrame, version: int) -> None:
        batch_keys, lookup = _append_batch(log, batch, version, keys, position)
        existing = table.read(before=version, only=lookup)
        prior_episodes = null_safe_join(existing, batch_keys, keys, "inner").filter(
            F.col(STARTS_AT_COLUMN) < F.col("_since")
        )
        latest_prior = prior_episodes.groupBy(*keys).agg(
            F.max_by(F.struct(*schema.names), episode_no).alias("base")
        )
        bases = materialize(
            null_safe_join(batch_keys.select(*keys), latest_prior, keys)
        )
        history = lookup.near(log.read(before=version + 1)).drop(VERSION_COLUMN)
        episodes = replay(materialize(filter_from_base(history, bases, position)))
        table.upsert(
            version,
            episodes,
            retract=filter_from_base(existing, bases, F.col(STARTS_AT_COLUMN)),
        )

    return LiveTable(stream, folder, table, apply_batch, [STARTS_AT_COLUMN])


def _open_history_log(stream: DataFrame, keys: Sequence[str], folder: str) -> CommitLog:
    return CommitLog(stream.sparkSession, f"{folder}/history", stream.schema, keys[0])


def _append_batch(
    log: CommitLog,
    batch: DataFrame,
    version: int,
    keys: Sequence[str],
    position: Column,
) -> tuple[DataFrame, KeyLookup]:
    """Commit a batch. Return its keys with their minimum position as ``_since``, and a ``KeyLookup`` for them."""
    committed = log.commit(version, batch)
    return committed.groupBy(*keys).agg(F.min(position).alias("_since")), KeyLookup(
        committed.select(*keys)
    )
