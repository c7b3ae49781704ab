from collections import defaultdict

from pyspark.sql import functions as F

from seqgrid import operators as ops
from seqgrid.jobs.claims import distance_to_mask
from seqgrid.jobs.definitions import sql_definition
from seqgrid.plans.slices import SLICE_ROWS_SETTING
from seqgrid.sources.commits import CommitLog
from tests.plain_games import neighbors_of
from tests.support import assert_same_rows, run_query, settings

# A path that exits a tile and re-enters it further down, plus an isolated cell.
HAIRPIN = (
    [(0, c) for c in range(15)] + [(1, 15)] + [(2, c) for c in reversed(range(15))]
)
OUTLIER_CELL = (-(10**12), 3)


def reference_distances(sources, passable):
    distances, frontier = {}, sources & passable
    while frontier:
        distances.update(
            dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        )
        frontier = {
            neighbor for cell in frontier for neighbor in neighbors_of(cell)
        } & passable - set(distances)
    return distances


def hairpin_cells(spark):
    rows = [(None, *cell, 0, seq) for seq, cell in enumerate([*HAIRPIN, OUTLIER_CELL])]
    return spark.createDataFrame(
        rows, "grid string, r long, c long, label long, seq long"
    )


def test_regions_are_merged_across_tiles(spark, tiny_slices):
    regions = ops.label_regions(hairpin_cells(spark), ["grid"], "label", "seq")
    assert_same_rows(
        regions,
        [
            (None, 0, 0, 31, 0, 2, 0, 15),
            (None, 31, 0, 1, OUTLIER_CELL[0], OUTLIER_CELL[0], 3, 3),
        ],
    )


def test_shortest_path_can_exit_and_reenter_a_tile(spark, tiny_slices):
    distances = ops.distance_to_sources(
        hairpin_cells(spark), ["grid"], F.col("seq") == 0
    )
    assert_same_rows(
        distances.drop("grid"),
        [(*cell, n) for n, cell in enumerate(HAIRPIN)] + [(*OUTLIER_CELL, None)],
    )


def test_distances_propagate_across_hundreds_of_tiles(spark):
    path = spark.range(150_000).selectExpr(
        "'long' AS grid", "id AS r", "-id AS c", "0L AS label", "id AS seq"
    )
    distances = ops.distance_to_sources(
        path.union(hairpin_cells(spark)), ["grid"], F.col("seq") == 0
    )
    summary = distances.groupBy("grid").agg(
        F.count("*"), F.max("distance"), F.count_if(F.expr("distance = r"))
    )
    assert_same_rows(summary, [("long", 150_000, 149_999, 150_000), (None, 32, 30, 1)])


def test_dense_area_does_not_slow_sparse_path_and_only_improvements_are_committed(
    spark, tiny_slices, monkeypatch
):
    dense = {(r, c) for r in range(-15, 1) for c in range(-15, 1)}
    passable = dense | {(0, c) for c in range(250)}
    committed, original_commit = [], CommitLog.commit
    monkeypatch.setattr(
        CommitLog,
        "commit",
        lambda *args: committed.append(original_commit(*args)) or committed[-1],
    )
    with settings(spark, {SLICE_ROWS_SETTING: "200"}):
        cells = spark.createDataFrame(
            [(1, *cell) for cell in passable], "grid long, r long, c long"
        )
        distances = ops.distance_to_sources(cells, ["grid"], F.expr("r = 0 AND c = 0"))

    assert_same_rows(
        distances,
        [(1, *cell, n) for cell, n in reference_distances({(0, 0)}, passable).items()],
    )
    updates = [row for df in committed for row in df.collect()]
    assert len(committed) <= 8 and len(updates) == len(set(updates))


def test_distance_to_mask_matches_reference_bfs(spark, data_dir, either_plan):
    passable_by_grid = defaultdict(set)
    sources = defaultdict(set)
    for cells, sql in (
        (passable_by_grid, sql_definition("first_write_wins")),
        (sources, "FROM grid_masks"),
    ):
        for grid, r, c, *_ in run_query(data_dir, sql).fetchall():
            cells[grid].add((r, c))
    distances = {
        grid: reference_distances(sources[grid], passable)
        for grid, passable in passable_by_grid.items()
    }
    expected = [
        (grid, *cell, distances[grid].get(cell))
        for grid, passable in passable_by_grid.items()
        for cell in passable
    ]
    assert_same_rows(distance_to_mask(spark, data_dir), expected)


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(1, n, n + 1) for n in range(99)]
        + [(1, 500, n) for n in range(501, 540)]
        + [(2, 1, 1)]
    )
    roots = ops.connected_components(
        spark.createDataFrame(edges, "key long, a long, b long"), ["key"]
    )
    components = (
        roots.groupBy("key", "root").agg(F.min("node"), F.count("*")).drop("root")
    )
    assert_same_rows(components, [(1, 0, 100), (1, 500, 40), (2, 1, 1)])
