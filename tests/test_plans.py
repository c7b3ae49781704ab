"""Test physical plans for shuffles, table scans and skew handling."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from seqgrid import operators as ops
from seqgrid.functions.arrays import scan, compress_runs
from seqgrid.jobs.catalog import all_jobs
from seqgrid.plans import slices as slices_module
from seqgrid.plans.running import (
    running_count,
    order_within_groups,
    last_non_null,
    last_non_null_before,
    min_after,
    previous_row,
)
from seqgrid.plans.scratch import (
    materialize,
    materialize_partitioned,
    new_scratch_dir,
    scratch_scope,
)
from seqgrid.plans.slices import (
    NO_SPLIT_POINTS,
    SLICE_COLUMN,
    SLICE_ROWS_SETTING,
    find_split_points,
)
from seqgrid.sources.files import list_dir
from tests.support import assert_same_rows, physical_plan, settings, write_tables

EXPECTED_ROWS_FOR_EMPTY_INPUT = {
    "outcome_summary": [("all", None, None, 0, 0, 0, 0, 0, None, None)]
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def plans_run(monkeypatch):
    """Capture the physical plan of every Parquet write during a test, including scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have a null key and `seq` is unevenly distributed."""
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, id % 1000) AS key",
        "id * id * id AS seq",
        "if(id % 1700 = 0, hash(id), NULL) AS rare",
    )


@pytest.mark.parametrize("name", all_jobs())
def test_job_handles_empty_input_and_avoids_slow_plan_nodes(
    spark, empty_dir, plans_run, name
):
    result = all_jobs()[name](spark, empty_dir)
    plans = "".join([*plans_run, physical_plan(result)])
    assert not any(
        node in plans for node in ("CartesianProduct", "NestedLoop", "BatchEvalPython")
    )
    assert result.collect() == EXPECTED_ROWS_FOR_EMPTY_INPUT.get(name, [])


@pytest.mark.parametrize(
    ("name", "tables", "most_shuffles"),
    [
        ("visit_round_results", ["page_actions"], 2),
        ("reconcile_marks", ["boards", "cell_events", "mine_draws"], 3),
        ("densify_grid", ["boards", "cell_events"], 4),
        ("ordered_funnel", ["events"], 1),
    ],
)
def test_job_scans_each_large_table_once(
    spark, sample_dir, plans_run, name, tables, most_shuffles
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans = physical_plan(all_jobs()[name](spark, sample_dir)) + "".join(plans_run)
    assert [plans.count(f"/{table}.parquet") for table in tables] == [1] * len(tables)
    assert plans.count("Exchange hashpartitioning") <= most_shuffles


def test_large_groups_are_split_even_when_split_points_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(slices_module, "MAX_BROADCAST_CUTS", 10)
    df = spark.range(60_000).selectExpr("id % 2000 AS key", "id AS seq")
    with settings(spark, {SLICE_ROWS_SETTING: "10"}):
        small_groups, large_groups = find_split_points(df, "key", "seq").split(df)
    assert "Broadcast" not in physical_plan(small_groups) and small_groups.isEmpty()
    assert large_groups.groupBy("key", SLICE_COLUMN).count().agg(
        F.sum("count"), F.max("count")
    ).first() == (60_000, 10)


def test_large_group_rows_are_computed_once(spark, sample_dir, tiny_slices, plans_run):
    clicks = spark.read.parquet(f"{sample_dir}/cell_events.parquet")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        ordered = order_within_groups(clicks, "board_id", "seq").with_running(
            a=last_non_null(F.col("r"))
        )
        plans = physical_plan(ordered.with_running(b=previous_row("a")).rows) + "".join(
            plans_run
        )
    # One scan each for the sample, the small groups and the large groups.
    assert plans.count("/cell_events.parquet") == 3


def test_only_large_groups_are_split_into_small_ordered_slices(spark, skewed):
    assert not find_split_points(skewed, "key", "seq").needed
    with settings(spark, {SLICE_ROWS_SETTING: "500"}):
        small_groups, large_groups = find_split_points(skewed, "key", "seq").split(
            skewed
        )
    slices = large_groups.groupBy(SLICE_COLUMN).agg(
        F.count("*").alias("n"), F.min("seq").alias("low"), F.max("seq").alias("high")
    )
    slices = slices.orderBy(SLICE_COLUMN).collect()
    assert small_groups.count() == 20_000 and sum(stats.n for stats in slices) == 10_000
    assert max(stats.n for stats in slices) < 1500
    assert all(
        previous.high < current.low for previous, current in zip(slices, slices[1:])
    )


def test_running_values_match_with_and_without_slicing(spark, skewed):
    def compute_running_values():
        rare = F.col("rare")
        columns = {
            "n": running_count(rare > 0),
            "a": last_non_null(rare),
            "b": last_non_null_before(rare),
            "c": min_after(rare),
        }
        return (
            order_within_groups(skewed, "key", "seq")
            .with_running(**columns)
            .with_running(d=previous_row("n", "rare"))
            .rows
        )

    unsliced = compute_running_values()
    with settings(spark, {SLICE_ROWS_SETTING: "500"}):
        assert_same_rows(compute_running_values(), unsliced)


def test_mark_members_uses_skew_join_for_hot_key(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        marked = ops.mark_members(skewed, skewed, ["key"])
        assert sum(row.is_member for row in marked.collect()) == 20_000
        assert "skew=true" in physical_plan(marked)


def test_sessionization_and_outcomes_share_one_shuffle(skewed):
    is_rare = F.col("rare").isNotNull()
    sessions = ops.sessionize_on_reset(
        skewed, ["key"], "seq", is_rare, cuts=NO_SPLIT_POINTS
    )
    outcomes = ops.session_outcome(
        sessions, ["key", "session_no"], "seq", ~is_rare, is_rare, is_rare, 3
    )
    assert physical_plan(outcomes).count("Exchange") == 1


def test_sample_exact_applies_group_limit_before_shuffle(skewed):
    plan = physical_plan(ops.sample_exact(skewed, ["key"], "seq", 10, seed=0))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_games_are_evaluated_in_jvm_with_column_pruning_and_filter_pushdown(
    spark, sample_dir
):
    plan = physical_plan(all_jobs()["opening_book"](spark, sample_dir))
    assert "Python" not in plan
    assert "EqualTo(button,left)" in plan
    assert "struct<board_id:bigint,seq:bigint,button:string,r:bigint,c:bigint>" in plan


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    configured = make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_dir(configured, "stage").startswith("hdfs:///shared/stage-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(make_fake_session({}), "stage")


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = materialize(outer_df).inputFiles()[0]
        assert list_dir(spark, scoped_file)
    assert not list_dir(spark, scoped_file)
    assert outer_df.count() == 3


def test_materialize_partitioned_preserves_rows_and_session_conf(spark):
    df = spark.range(0, 100, 1, 1).selectExpr("nullif(id % 40, 0) AS part", "id")
    original_conf = spark.conf.getAll
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        assert_same_rows(materialize_partitioned(df, "part"), df)
        assert spark.conf.getAll == original_conf | {
            "spark.sql.maxConcurrentOutputFileWriters": "3"
        }


@pytest.mark.parametrize("n", [0, 1, 64, 130])
def test_scan_returns_every_accumulator_state(spark, n):
    totals = scan(
        F.array_repeat(F.lit(2), n), F.lit(0), lambda total, value: total + value
    )
    assert spark.range(1).select(totals).first()[0] == list(range(0, 2 * n + 1, 2))


def test_compress_runs_preserves_endpoints_and_parity(spark):
    values = F.lit([10, 20, 21, 30, 31, 32, 40, 41, 42, 43, 10, 11, 12, 13, 14])
    compressed = compress_runs(values, lambda value: F.floor(value / 10))
    assert spark.range(1).select(compressed).first()[0] == [
        10,
        20,
        21,
        30,
        31,
        32,
        40,
        43,
        10,
        11,
        14,
    ]
