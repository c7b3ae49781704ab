from collections import Counter

import pytest
from pyspark.sql import functions as F

from seqgrid import operators as ops
from seqgrid.jobs.clicks import sample_exact
from tests.support import assert_same_rows, run_query

MASK = [[1, 0, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1]]
NEIGHBOR_COUNTS = [[0, 2, 1, 1], [1, 2, 1, 2], [0, 1, 2, 1]]


def create_offsets_df(spark, *values):
    return spark.createDataFrame(
        [(None, value) for value in values], "grid string, offset long"
    )


def as_matrix(cells_df, value_col):
    rows = (
        ops.pivot_grid(cells_df, ["grid"], F.first(value_col), 4, as_array=True)
        .orderBy("r")
        .collect()
    )
    return [row.cells for row in rows]


def test_builds_dense_grid_with_neighbor_counts_from_offsets(spark):
    sparse_df = ops.bin_to_grid(
        create_offsets_df(spark, 0, 6, 11, -1, 12, None),
        ["grid"],
        F.col("offset"),
        4,
        [F.count("*").alias("n")],
    )
    dense_df = ops.densify_grid(sparse_df, ["grid"], 3, 4, "n", 0)
    assert as_matrix(dense_df, "n") == MASK
    assert (
        as_matrix(ops.neighbor_count(dense_df, ["grid"], F.col("n") > 0), "n_neighbors")
        == NEIGHBOR_COUNTS
    )


def test_densify_grid_emits_each_cell_once_across_blocks(spark):
    cell_values = {
        (0, 0): "a",
        (15, 16): "b",
        (16, 15): "c",
        (32, 39): "d",
        (33, 0): "outside",
        (-1, 5): "outside",
    }
    cells_df = spark.createDataFrame(
        [(1, *cell, value) for cell, value in cell_values.items()],
        "grid int, r int, c int, v string",
    )
    expected = [
        (1, r, c, cell_values.get((r, c), "-")) for r in range(33) for c in range(40)
    ]
    assert_same_rows(ops.densify_grid(cells_df, ["grid"], 33, 40, "v", "-"), expected)


def test_explode_and_pivot_round_trip(spark):
    matrices_df = spark.createDataFrame(
        [(None, MASK)], "grid string, matrix array<array<long>>"
    )
    assert (
        as_matrix(ops.explode_cells(matrices_df, ["grid"], "matrix"), "value") == MASK
    )


def test_reconciles_marks_against_ground_truth(spark):
    all_cells_df = create_offsets_df(spark, 0, 1, 2, 6, None)
    marks_df = create_offsets_df(spark, 0, 1, 1, None)
    ground_truth_df = create_offsets_df(spark, 0, 6, 11, None)
    result_df = ops.reconcile_marks(
        all_cells_df, marks_df, ground_truth_df, ["offset"]
    ).drop("grid")
    assert_same_rows(
        result_df,
        [
            (0, "confirmed"),
            (1, "false_mark"),
            (2, "clear"),
            (6, "missed"),
            (None, "clear"),
        ],
    )


def test_membership_preserves_row_count_and_never_matches_null_keys(spark):
    df = create_offsets_df(spark, 0, 0, 1, None)
    mask_df = create_offsets_df(spark, 0, 0, None)
    assert_same_rows(
        ops.mark_members(df, mask_df, ["offset"]).drop("grid"),
        [(0, True), (0, True), (1, False), (None, False)],
    )
    overlaid_df = ops.overlay_values(df, mask_df, ["offset"], "grid", F.lit("flag"))
    assert_same_rows(overlaid_df, [("flag", 0), ("flag", 0), (None, 1), (None, None)])


@pytest.mark.parametrize(("n", "drawn"), [(0, 0), (10, 10), (100, 81)])
def test_sample_has_exact_size(spark, n, drawn):
    sample = ops.sample_exact(spark.range(81), [], "id", n, seed=1).collect()
    assert len({row.id for row in sample}) == drawn
    assert sorted(row.draw_no for row in sample) == list(range(1, drawn + 1))


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    df = spark.range(20_000).selectExpr("id div 10 AS key", "id % 10 AS id")
    sample = ops.sample_exact(df, ["key"], "id", 3, seed=1).collect()
    assert all(520 < n < 680 for n in Counter(row.id for row in sample).values())
    assert_same_rows(
        ops.sample_exact(df.repartition(5), ["key"], "id", 3, seed=1), sample
    )
    assert set(ops.sample_exact(df, ["key"], "id", 3, seed=2).collect()) != set(sample)


def test_samples_up_to_ten_distinct_clicks_per_player(spark, data_dir):
    clicks = set(
        run_query(
            data_dir, "SELECT player_id, board_id, seq FROM cell_events"
        ).fetchall()
    )
    click_counts = Counter(player for player, _, _ in clicks)
    sample = sample_exact(spark, data_dir).collect()
    assert len(
        {(row.player_id, row.board_id, row.seq) for row in sample} & clicks
    ) == len(sample)
    expected = [
        (player, n + 1, n_clicks)
        for player, n_clicks in click_counts.items()
        for n in range(min(10, n_clicks))
    ]
    assert_same_rows((row[:3] for row in sample), expected)
