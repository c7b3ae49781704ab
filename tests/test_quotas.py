from random import Random

from seqgrid.operators import capped_toggle
from tests.support import assert_same_rows


def create_requests_df(spark, items, key="a"):
    return spark.createDataFrame(
        [(key, seq, item) for seq, item in enumerate(items)],
        "key string, seq long, item string",
    )


def reference_toggle(items, cap):
    active = set()
    for seq, item in enumerate(items):
        action = "off" if item in active else "on" if len(active) < cap else "rejected"
        active ^= set() if action == "rejected" else {item}
        yield seq, item, action, len(active), cap - len(active)


def test_rejected_request_is_not_queued(spark):
    decisions = (
        capped_toggle(create_requests_df(spark, "abcaccb"), ["key"], "seq", "item", 2)
        .orderBy("seq")
        .collect()
    )
    assert [row.action for row in decisions] == [
        "on",
        "on",
        "rejected",
        "off",
        "on",
        "off",
        "off",
    ]
    assert [row.remaining for row in decisions] == [1, 0, 0, 1, 0, 1, 2]


def test_zero_cap_rejects_all_requests(spark):
    assert_same_rows(
        capped_toggle(create_requests_df(spark, "aa"), ["key"], "seq", "item", 0).drop(
            "key"
        ),
        reference_toggle("aa", 0),
    )


def test_handles_large_null_key_group_with_repeated_toggles_and_duplicates(
    spark, either_plan
):
    rng = Random(0)
    items = [
        item
        for _ in range(700)
        for item in [rng.choice([*"abcde", None])] * rng.choice([1, 1, 1, 2, 7, 8])
    ]
    df = create_requests_df(spark, items, key=None)
    assert_same_rows(
        capped_toggle(df.union(df), ["key"], "seq", "item", 3).drop("key"),
        reference_toggle(items, 3),
    )
