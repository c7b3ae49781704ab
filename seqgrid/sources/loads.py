"""Weekly incremental loads from an event log into an upsert table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from seqgrid.functions.times import midnight, week_start
from seqgrid.plans.ranges import KeyLookup
from seqgrid.plans.scratch import materialize_partitioned, scratch_scope
from seqgrid.sources.commits import UpsertTable
from seqgrid.sources.files import exists, touch

_WEEK_COLUMN = "load_monday"


@dataclass(frozen=True)
class WeeklyLoad:
    """One calendar week of a log by ``received_at``, with that column dropped. Duplicates share their original's load.

    ``keys`` has one row per value of the table's first key column in this load, and ``stored`` holds
    the table's rows for those keys prior to this load. ``earlier_rows`` returns the rows of previous
    loads, starting from a given Monday.
    """

    monday: date
    rows: DataFrame
    earlier_rows: Callable[[date], DataFrame]
    keys: DataFrame
    stored: DataFrame


def apply_weekly_loads(
    log_df: DataFrame,
    table: UpsertTable,
    compute_changes: Callable[[WeeklyLoad], DataFrame],
    per_key: Sequence[Column] = (),
) -> DataFrame:
    """Upsert the result of ``compute_changes`` for each pending load, oldest first, and return the table.

    Each load is one commit, versioned by its Monday (e.g. 20250303), with a marker file recording its
    row count and checksum. A rerun reprocesses from the first week that no longer matches its
    marker, so late-arriving files are never skipped.

    The checksum scan also computes each load's ``keys``, with the ``per_key`` aggregates. Filters on
    ``timestamp_ntz`` are not pushed down to Parquet, so a second scan writes the pending loads partitioned by week.
    """
    spark = log_df.sparkSession
    received_at = F.col("received_at")
    key = table.keys[0]
    log_with_week = log_df.withColumn(_WEEK_COLUMN, week_start(received_at))

    def get_marker_path(week: Row) -> str:
        return f"{table.log.folder(_week_to_version(week.monday))}/_receipt-{week.n_rows}-{week.checksum}"

    def get_rows_between(start: date, end: date) -> DataFrame:
        source_df = pending_df if start >= pending_weeks[0].monday else log_with_week
        return source_df.filter(
            (F.col(_WEEK_COLUMN) >= start) & (F.col(_WEEK_COLUMN) < end)
        ).drop(_WEEK_COLUMN, "received_at")

    with scratch_scope(spark):
        checksum = F.sum(F.xxhash64(*log_df.columns).cast("decimal(20)")).alias(
            "checksum"
        )
        key_stats = materialize_partitioned(
            log_with_week.groupBy(_WEEK_COLUMN, key).agg(
                F.count("*").alias("n_rows"), checksum, *per_key
            ),
            _WEEK_COLUMN,
        )
        week_stats = (
            key_stats.groupBy(_WEEK_COLUMN)
            .sum("n_rows", "checksum")
            .toDF("monday", "n_rows", "checksum")
        )
        pending_weeks = list(
            dropwhile(
                lambda week: exists(spark, get_marker_path(week)),
                sorted(week_stats.collect()),
            )
        )
        if not pending_weeks:
            return table.read()

        pending_df = materialize_partitioned(
            log_with_week.filter(received_at >= midnight(pending_weeks[0].monday)).drop(
                "received_at"
            ),
            _WEEK_COLUMN,
        )
        table.log.roll_back(_week_to_version(pending_weeks[0].monday))
        for week in pending_weeks:
            monday, version = week.monday, _week_to_version(week.monday)
            week_df, get_earlier_rows = get_rows_between(
                monday, monday + timedelta(weeks=1)
            ), partial(get_rows_between, end=monday)
            keys_df = key_stats.filter(F.col(_WEEK_COLUMN) == monday).drop(
                _WEEK_COLUMN, "n_rows", "checksum"
            )
            with scratch_scope(spark):
                existing_df = table.read(
                    before=version, only=KeyLookup(keys_df.select(key))
                )
                table.upsert(
                    version,
                    compute_changes(
                        WeeklyLoad(
                            monday, week_df, get_earlier_rows, keys_df, existing_df
                        )
                    ),
                )
            touch(spark, get_marker_path(week))
    return table.read()


def _week_to_version(monday: date) -> int:
    return monday.year * 10_000 + monday.month * 100 + monday.day
