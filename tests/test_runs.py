from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from seqgrid import operators as ops
from seqgrid.plans.tiles import TILE_SIDE_SETTING
from tests.plain_games import neighbors_of, run_lengths
from tests.support import assert_same_rows, settings

CELLS_SCHEMA = "grid long, r long, c long, label long, seq long"
few_examples = hypothesis_settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def random_grids(rng, coord_range, n_grids=25):
    """Generate random grids, each a mapping from cell to label in claim order."""
    cells = list(product(coord_range, coord_range))
    return {
        grid
        or None: {
            cell: rng.choice([0, 0, 1])
            for cell in rng.sample(cells, rng.randrange(len(cells) + 1))
        }
        for grid in range(n_grids)
    }


def create_cells_df(spark, grids):
    rows = [
        (grid, *cell, label, seq)
        for grid, labels in grids.items()
        for seq, (cell, label) in enumerate(labels.items())
    ]
    return spark.createDataFrame(rows, CELLS_SCHEMA)


def test_streaks_ignore_duplicates_and_end_at_gaps(spark):
    df = spark.createDataFrame(
        [(None, pos, "x") for pos in (1, 2, 2, 3, 5, 6, None)],
        "key long, pos long, label string",
    )
    assert_same_rows(
        ops.streaks(df, ["key"], "pos", "label", 3), [(None, "x", 1, 3, 3)]
    )


def test_streaks_are_merged_across_blocks(spark, tiny_slices):
    df = (
        spark.range(-500, 500)
        .filter("id <> 31")
        .selectExpr("1 AS key", "id AS pos", "0 AS label")
    )
    assert_same_rows(
        ops.streaks(df, ["key"], "pos", "label", 100),
        [(1, 0, -500, 30, 531), (1, 0, 32, 499, 468)],
    )


def test_grid_runs_can_be_limited_to_given_axes(spark):
    cells = create_cells_df(spark, {1: dict.fromkeys(product(range(2), range(2)), 0)})
    assert_same_rows(
        ops.grid_runs(cells, ["grid"], "label", 2, ["anti"]),
        [(1, "anti", 1, 0, 0, 1, 2)],
    )
    with pytest.raises(ValueError, match="axes"):
        ops.grid_runs(cells, ["grid"], "label", 2, ["ring"])


def test_first_run_reports_seq_where_required_length_is_reached(spark):
    cells = create_cells_df(
        spark, {1: dict.fromkeys([(0, 0), (0, 2), (0, 1), (0, 3), (0, -1)], 0)}
    )
    assert_same_rows(
        ops.first_run(cells, ["grid"], "label", "seq", 3), [(1, 0, 2, 0, 1)]
    )


@few_examples
@given(
    rng=st.randoms(use_true_random=True),
    k=st.integers(1, 6),
    side=st.sampled_from([2, 4, 8]),
)
def test_first_run_matches_sequential_replay(spark, rng, k, side):
    grids = random_grids(rng, range(-5, 6))
    expected = []
    for grid, labels in grids.items():
        claimed = {}
        for seq, (cell, label) in enumerate(labels.items()):
            claimed[cell] = label
            if max(run_lengths(claimed, cell, label)) >= k:
                expected.append((grid, label, seq, *cell))
                break
    with settings(spark, {TILE_SIDE_SETTING: str(side)}):
        assert_same_rows(
            ops.first_run(create_cells_df(spark, grids), ["grid"], "label", "seq", k),
            expected,
        )


@few_examples
@given(
    rng=st.randoms(use_true_random=True),
    k=st.integers(2, 7),
    side=st.sampled_from([2, 4, 8]),
)
def test_open_threats_match_brute_force_search(spark, rng, k, side):
    grids = random_grids(rng, range(-6, 7))
    expected = []
    for grid, labels in grids.items():
        for cell, label in product(
            {neighbor for claimed in labels for neighbor in neighbors_of(claimed)}
            - set(labels),
            (0, 1),
        ):
            winning_lengths = [n for n in run_lengths(labels, cell, label) if n >= k]
            if winning_lengths:
                expected.append(
                    (grid, *cell, label, len(winning_lengths), max(winning_lengths))
                )
    with settings(spark, {TILE_SIDE_SETTING: str(side)}):
        assert_same_rows(
            ops.open_threats(create_cells_df(spark, grids), ["grid"], "label", k),
            expected,
        )


@few_examples
@given(rng=st.randoms(use_true_random=True), size=st.integers(1, 4))
def test_complete_lines_match_full_length_runs(spark, rng, size):
    cells = create_cells_df(spark, random_grids(rng, range(size), n_grids=200))
    full_runs = ops.grid_runs(cells, ["grid"], "label", size).select(
        "grid", "axis", "line", "label"
    )
    assert_same_rows(ops.complete_lines(cells, ["grid"], "label", size), full_runs)
