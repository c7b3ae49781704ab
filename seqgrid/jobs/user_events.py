"""Jobs that compute per-user streaks, funnels and sessions from the site's general event log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.functions.times import week_start
from seqgrid.operators import runs, sequences, sessions
from seqgrid.sources.tables import read_table

USER_KEY = ["user_id"]
SESSION_KEY = ["user_id", "session_no"]
FIRST_DAY = date(2024, 1, 1)
FUNNEL_STEPS = ("signup", "view", "click", "purchase")
STEP_BUDGET = 3


def is_event_type(*event_types: str) -> Column:
    """Return whether an event has one of the given types. A null ``event_type`` evaluates to false."""
    return F.col("event_type").isNotNull() & F.col("event_type").isin(*event_types)


def streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with the same event type on four or more consecutive days."""
    events = read_table(spark, data_dir, "events").withColumn(
        "day", F.date_diff(F.col("ts").cast("date"), F.lit(FIRST_DAY))
    )
    return runs.streaks(events, USER_KEY, "day", "event_type", min_length=4)


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered signup, view, click and purchase funnel per user and calendar week."""
    events = read_table(spark, data_dir, "events").filter(F.col("ts").isNotNull())
    stages = {f"{stage}_seq": is_event_type(stage) for stage in FUNNEL_STEPS}
    return sequences.ordered_funnel(
        events.withColumn("week", week_start(F.col("ts"))),
        [*USER_KEY, "week"],
        "event_id",
        stages,
    )


def exclude_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out clicks made while a user is blocked. An error blocks a user until their next signup."""
    events = read_table(spark, data_dir, "events")
    clicks = events.filter(is_event_type("click")).select("event_id", "user_id", "ts")
    state_changes = events.filter(is_event_type("error", "signup"))
    return sequences.exclude_blocked(
        clicks, state_changes, USER_KEY, "event_id", blocked=is_event_type("error")
    )


def session_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each signup-delimited session ends in a purchase or an error within three steps."""
    order_by = ["event_id", "event_type"]
    return sessions.session_outcome(
        _signup_sessions(spark, data_dir, order_by),
        SESSION_KEY,
        order_by,
        is_step=~is_event_type("signup"),
        is_success=is_event_type("purchase"),
        is_failure=is_event_type("error"),
        budget=STEP_BUDGET,
    )


def session_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed time from each session's first click to its first purchase or error."""
    order_by = ["event_id", "event_type", "ts"]
    return sessions.session_elapsed(
        _signup_sessions(spark, data_dir, order_by),
        SESSION_KEY,
        order_by,
        "ts",
        starts_clock=is_event_type("click", "purchase", "error"),
        is_terminal=is_event_type("purchase", "error"),
    )


def _signup_sessions(
    spark: SparkSession, data_dir: str, order_by: list[str]
) -> DataFrame:
    events = read_table(spark, data_dir, "events").select(*USER_KEY, *order_by)
    return sessions.sessionize_on_reset(
        events, USER_KEY, order_by, is_event_type("signup")
    )
