import pytest
from pyspark.sql import functions as F

from seqgrid import operators as ops
from tests.support import assert_same_rows


def actions(spark, kinds, key="a"):
    return spark.createDataFrame(
        [(key, seq, kind) for seq, kind in enumerate(kinds, 1)],
        "key string, seq long, kind string",
    )


def test_first_write_wins_keeps_all_columns_of_earliest_row(spark):
    rows = [
        ("a", 2, "late", {"x": 2}),
        ("a", 1, None, {"x": 1}),
        (None, 5, "only", None),
        ("a", 1, None, {"x": 1}),
    ]
    df = spark.createDataFrame(
        rows, "key string, seq long, note string, extras map<string, long>"
    )
    earliest_rows = ops.first_write_wins(df, ["key"], "seq").orderBy("seq").collect()
    assert list(map(tuple, earliest_rows)) == rows[1:3]


def test_drop_repeats_handles_map_columns_and_many_duplicates(spark, either_plan):
    rows = [(None, None, {"x": 1})] * 200 + [(None, 1, {"x": 2}), ("a", 1, None)] * 2
    df = spark.createDataFrame(rows, "key string, seq long, extras map<string, long>")
    deduplicated = ops.drop_repeats(df, ["key"], "seq").select("key", "seq", "extras.x")
    assert_same_rows(deduplicated, [(None, None, 1), (None, 1, 2), ("a", 1, None)])


def test_until_terminal_includes_the_terminal_row(spark):
    df = actions(spark, [None, "stop", "go", "stop"], key=None).union(
        actions(spark, ["go", None])
    )
    truncated = ops.until_terminal(df, ["key"], "seq", F.col("kind") == "stop")
    assert_same_rows(
        truncated.select("key", "seq"), [(None, 1), (None, 2), ("a", 1), ("a", 2)]
    )


def test_round_robin_ignores_gaps_and_duplicates(spark, either_plan):
    df = spark.createDataFrame(
        [("a", n * n) for n in range(200)] * 2, "key string, seq long"
    )
    assert_same_rows(
        ops.round_robin(df, ["key"], "seq", 3),
        [("a", n * n, n + 1, n % 3) for n in range(200)],
    )


def test_funnel_skips_out_of_order_stages_and_matches_later_occurrences(spark):
    df = actions(spark, "100212").union(actions(spark, "12", key=None))
    stages = {f"stage_{n}": F.col("kind") == n for n in "012"}
    assert_same_rows(
        ops.ordered_funnel(df, ["key"], "seq", stages),
        [("a", 3, 2, 5, 6), (None, 0, None, None, None)],
    )


def test_exclude_blocked_uses_latest_block_state(spark):
    df = actions(spark, ["act", "block", "block", "act", "unblock", "act"])
    is_action = F.col("kind") == "act"
    allowed = ops.exclude_blocked(
        df.filter(is_action),
        df.filter(~is_action),
        ["key"],
        "seq",
        F.col("kind") == "block",
    )
    assert_same_rows(allowed, [("a", 1, "act"), ("a", 6, "act")])


def test_block_takes_precedence_at_equal_seq(spark):
    changes = spark.createDataFrame(
        [("a", 1, True), ("a", 1, False), ("a", 2, False)],
        "key string, seq long, blocks boolean",
    )
    allowed = ops.exclude_blocked(
        actions(spark, ["x", "y"]), changes, ["key"], "seq", F.col("blocks")
    )
    assert_same_rows(allowed, [("a", 2, "y")])


def test_with_successor_returns_null_at_gaps(spark):
    paired = ops.with_successor(
        actions(spark, "wxyz").filter("seq <> 3"), ["key"], "seq", "next"
    )
    assert_same_rows(
        paired.select("kind", "next.kind"), [("w", "x"), ("x", None), ("z", None)]
    )


def test_tally_distinct_handles_bitmap_word_boundaries_and_negative_values(spark):
    numbers = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    df = spark.createDataFrame([("a", n) for n in numbers * 3], "key string, seq long")
    assert ops.tally_distinct(df, ["key"], "seq").agg(F.sum("n")).first()[0] == len(
        numbers
    )


@pytest.mark.parametrize(
    "call",
    [
        lambda df: ops.round_robin(df, ["key"], "seq", 0),
        lambda df: ops.round_robin(df, [], "seq", 2),
        lambda df: ops.ordered_funnel(df, ["key"], "seq", {}),
        lambda df: ops.capped_toggle(df, ["key"], "seq", "kind", -1),
        lambda df: ops.streaks(df, ["key"], "seq", "kind", 1.5),
    ],
)
def test_invalid_arguments_fail_fast(spark, call):
    with pytest.raises(ValueError):
        call(actions(spark, "x"))
