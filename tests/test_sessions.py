from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from seqgrid import operators as ops
from tests.support import assert_same_rows

SESSION_KEYS = ["key", "session_no"]
LOG = """
    passive@0 active@2 success@7.9 active@9
    reset@10 failure@11
    reset@12 active@13 active@14 active@15.5
    reset@16 passive@17
    reset@18
"""


def is_kind(*kinds):
    return F.col("kind").isin(*kinds)


@pytest.fixture(scope="module")
def sessions(spark):
    entries = enumerate(entry.split("@") for entry in LOG.split())
    rows = [
        (None, seq, datetime(2025, 3, 9, 2) + timedelta(seconds=float(sec)), kind)
        for seq, (kind, sec) in entries
    ]
    df = spark.createDataFrame(
        rows, "key string, seq long, ts timestamp_ntz, kind string"
    )
    return ops.sessionize_on_reset(df, ["key"], "seq", is_kind("reset"))


def test_session_outcome_respects_step_budget(sessions):
    outcomes = ops.session_outcome(
        sessions,
        SESSION_KEYS,
        "seq",
        ~is_kind("reset"),
        is_kind("success"),
        is_kind("failure"),
        3,
    )
    expected = [
        (0, "success", 3),
        (1, "failure", 1),
        (2, "exhausted", 3),
        (3, "open", 1),
        (4, "open", 0),
    ]
    assert_same_rows(outcomes.drop("key"), expected)


def test_failure_takes_precedence_over_success_on_same_step(sessions):
    outcomes = ops.session_outcome(
        sessions,
        SESSION_KEYS,
        "seq",
        ~is_kind("reset"),
        is_kind("active"),
        is_kind("active"),
        3,
    )
    assert_same_rows(outcomes.filter("session_no = 0"), [(None, 0, "failure", 2)])


def test_session_elapsed_measures_from_start_event_to_terminal_event(sessions):
    is_start_event = is_kind("active", "success", "failure")
    elapsed = ops.session_elapsed(
        sessions,
        SESSION_KEYS,
        "seq",
        "ts",
        is_start_event,
        is_kind("success", "failure"),
    )
    assert_same_rows(elapsed.drop("key"), enumerate([5, 0, 2, 0, 0]))


def test_mode_change_starts_new_session(spark, either_plan):
    modes = Random(0).choices(["a", "b", None], weights=[8, 1, 3], k=300)
    df = spark.createDataFrame(
        [(1, seq, mode) for seq, mode in enumerate(modes)],
        "key long, seq long, mode string",
    )
    expected = [
        session_no for session_no, (_, run) in enumerate(groupby(modes)) for _ in run
    ]
    assert_same_rows(
        ops.sessionize_on_change(df, ["key"], "seq", "mode").select(
            "seq", "session_no"
        ),
        enumerate(expected),
    )


def test_coverage_counts_each_item_once(spark, either_plan):
    items = [None, *(n // 2 for n in range(200))]
    df = spark.createDataFrame(
        [("a", *entry) for entry in enumerate(items)] + [("b", 1, None)],
        "key string, seq long, item long",
    )
    assert_same_rows(
        ops.coverage_completion(df, ["key"], "item", "seq", 90),
        [("a", 100, 179), ("b", 0, None)],
    )
