"""Connected-component labelling and shortest-path distances on sparse grids of any size.

Cells are adjacent if their rows and columns each differ by at most 1 (8-connectivity). Traversing one
step per Spark job would take as many jobs as a region's diameter. Instead, each tile is traversed in one
task, with a one-cell margin (halo), and Spark only iterates over data that crosses tile boundaries.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.functions.scalars import null_as_false
from seqgrid.operators.graphs import connected_components
from seqgrid.operators.grids import NEIGHBOR_OFFSETS
from seqgrid.plans.scratch import materialize, new_scratch_dir
from seqgrid.plans.shapes import (
    null_safe_join,
    register_pickle_by_value,
    repartition_by_keys,
)
from seqgrid.plans.slices import get_slice_rows
from seqgrid.plans.tiles import HOME_PATCH, PATCH, TILE_COLUMNS, Tiling
from seqgrid.sources.commits import CommitLog

register_pickle_by_value(__name__)

# Within a tile, each cell is encoded as a flat index so that its neighbours are at fixed offsets. The
# stride exceeds the side length of any patch, and is odd so that indexes distribute well in a hash table.
_ROW_STRIDE = 3**20
_FLAT_NEIGHBOR_OFFSETS = tuple(dr * _ROW_STRIDE + dc for dr, dc in NEIGHBOR_OFFSETS)
_UNREACHED = -1


def label_regions(
    cells: DataFrame, keys: Sequence[str], label_col: str, seq: str
) -> DataFrame:
    """Find the connected regions of cells that share a label.

    Cells must be unique, and ``seq`` unique within a grid. Returns the keys, the region's minimum
    ``seq`` as ``first_seq``, the label, ``n_cells`` and the bounding box ``min_r``, ``max_r``, ``min_c``
    and ``max_c``.
    """
    tiling = Tiling.of(cells.sparkSession)
    r, c = F.col("r"), F.col("c")
    tile_keys = [*keys, *TILE_COLUMNS]
    valid_cells = cells.select(
        *keys, "r", "c", label_col, F.col(seq).alias("seq")
    ).dropna(subset=["r", "c", label_col])
    tiles = (
        repartition_by_keys(tiling.assign(valid_cells, margin=1), tile_keys)
        .groupBy(*tile_keys, label_col)
        .agg(
            F.collect_list(
                F.struct("r", "c", "seq", _cell_index_in_tile(tiling).alias("number"))
            ).alias("_cell")
        )
    )
    labeled_tiles = tiles.withColumn(
        "_piece", label_cell_components(F.col("_cell.number"), F.lit(_ROW_STRIDE))
    )
    component_cells = labeled_tiles.select(
        *tile_keys, label_col, F.inline(F.arrays_zip("_cell", "_piece"))
    ).select("*", "_cell.*")

    is_owned = tiling.holds_cell(r, c)
    local_components = materialize(
        component_cells.groupBy(*tile_keys, label_col, "_piece")
        .agg(
            F.min(F.when(is_owned, F.col("seq"))).alias("first_seq"),
            F.count_if(is_owned).alias("n_cells"),
            F.min(r).alias("min_r"),
            F.max(r).alias("max_r"),
            F.min(c).alias("min_c"),
            F.max(c).alias("max_c"),
            F.collect_list(F.when(~is_owned, F.col("seq"))).alias("_margin_cells"),
            F.collect_list(
                F.when(is_owned & tiling.on_border(r, c), F.col("seq"))
            ).alias("_border_cells"),
        )
        .where(F.col("n_cells") > 0)
    )

    # Connect each local component to the components in adjacent tiles that own its margin cells.
    margin_cells = local_components.select(
        *keys, F.col("first_seq").alias("a"), F.explode("_margin_cells").alias("_cell")
    )
    border_cells = local_components.select(
        *keys, F.col("first_seq").alias("b"), F.explode("_border_cells").alias("_cell")
    )
    edges = null_safe_join(margin_cells, border_cells, [*keys, "_cell"], "inner").where(
        F.col("a") < F.col("b")
    )
    roots = connected_components(edges, keys).withColumnRenamed("node", "first_seq")

    spans_tiles = F.size("_margin_cells") > 0
    merged_regions = (
        null_safe_join(
            local_components.where(spans_tiles), roots, [*keys, "first_seq"], "inner"
        )
        .groupBy(*keys, label_col, "root")
        .agg(
            F.sum("n_cells").alias("n_cells"),
            *(F.min(name).alias(name) for name in ("first_seq", "min_r", "min_c")),
            *(F.max(name).alias(name) for name in ("max_r", "max_c")),
        )
    )
    output_cols = [
        *keys,
        "first_seq",
        label_col,
        "n_cells",
        "min_r",
        "max_r",
        "min_c",
        "max_c",
    ]
    return (
        local_components.where(~spans_tiles)
        .select(*output_cols)
        .union(merged_regions.select(*output_cols))
    )


def distance_to_sources(
    cells: DataFrame, keys: Sequence[str], is_source: Column
) -> DataFrame:
    """Compute each cell's shortest-path ``distance`` in steps to the nearest source, or null if unreachable.

    Cells must be unique. Each grid is partitioned into patches as large as one task allows, so most
    grids fit in one patch and need a single search. In larger grids, patches propagate candidate
    distances to the cells across their boundaries. Each iteration searches only the patches that
    received a shorter distance, and commits only the candidates that improve on a known distance.
    """
    valid_cells = materialize(
        cells.select(
            *keys, "r", "c", null_as_false(is_source).alias("is_source")
        ).dropna(subset=["r", "c"])
    )
    patch_cells = Tiling.of(cells.sparkSession).in_patches(
        valid_cells, keys, get_slice_rows(cells.sparkSession)
    )
    patch_keys = [*keys, PATCH]
    cell_keys = [*keys, PATCH, "r", "c"]
    distance = F.col("distance")
    is_margin = F.col(HOME_PATCH) != F.col(PATCH)
    patches = materialize(
        repartition_by_keys(patch_cells, patch_keys)
        .groupBy(*patch_keys)
        .agg(
            F.collect_list(F.struct("r", "c", "is_source", HOME_PATCH)).alias("_cell"),
            F.some(is_margin).alias("_has_neighbors"),
        )
    )
    distances_udf = F.pandas_udf(_shortest_distances_batch, "array<bigint>")
    patch_distances = distances_udf(
        "_cell.r",
        "_cell.c",
        "_cell.is_source",
        "_start.r",
        "_start.c",
        "_start.distance",
    )

    def get_min_distances(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy(*cell_keys).agg(F.min(distance).alias("distance"))

    def search_patches(target_patches: DataFrame, candidates: DataFrame) -> DataFrame:
        starts = (
            get_min_distances(candidates)
            .groupBy(*patch_keys)
            .agg(F.collect_list(F.struct("r", "c", distance)).alias("_start"))
        )
        with_distances = null_safe_join(target_patches, starts, patch_keys).withColumn(
            "distance", patch_distances
        )
        exploded = with_distances.select(
            *patch_keys, F.inline(F.arrays_zip("_cell", distance))
        )
        return exploded.select(
            *patch_keys,
            "_cell.*",
            F.nullif(distance, F.lit(_UNREACHED)).alias("distance"),
        )

    schema = patch_cells.select(
        *cell_keys, F.lit(0).cast("long").alias("distance")
    ).schema
    distance_log = CommitLog(
        cells.sparkSession,
        new_scratch_dir(cells.sparkSession, "offers"),
        schema,
        keys[0],
    )
    connected_patches = materialize(patches.where("_has_neighbors"))
    active_patches = connected_patches.where(F.array_contains("_cell.is_source", True))
    for iteration in count():
        known_distances = distance_log.read(before=iteration)
        margin_distances = (
            search_patches(active_patches, known_distances)
            .where(is_margin & distance.isNotNull())
            .withColumn(PATCH, F.col(HOME_PATCH))
        )
        compared = null_safe_join(
            get_min_distances(margin_distances),
            get_min_distances(known_distances).withColumnRenamed("distance", "_known"),
            cell_keys,
        )
        improved = distance_log.commit(
            iteration, compared.where(~null_as_false(F.col("_known") <= distance))
        )
        if improved.isEmpty():
            return (
                search_patches(patches, known_distances)
                .where(~is_margin)
                .select(*keys, "r", "c", distance)
            )
        active_patches = null_safe_join(
            connected_patches,
            improved.select(*patch_keys).distinct(),
            patch_keys,
            "left_semi",
        )


def label_cell_components(cell_indexes: Column, row_stride: Column) -> Column:
    """Return the 0-based component id of each cell in an array of flat indexes (``r * row_stride + c``)."""
    return F.pandas_udf(_flood_fill_batch, "array<int>")(cell_indexes, row_stride)


def _cell_index_in_tile(tiling: Tiling) -> Column:
    origin_r, origin_c = (F.col(name) * tiling.side for name in TILE_COLUMNS)
    return (F.col("r") - origin_r).cast("long") * _ROW_STRIDE + (F.col("c") - origin_c)


def _flood_fill_batch(areas: pd.Series, row_strides: pd.Series) -> pd.Series:
    return pd.Series(
        [
            _flood_fill(cells.tolist(), stride)
            for cells, stride in zip(areas, row_strides)
        ],
        dtype=object,
    )


def _flood_fill(cells: list[int], row_stride: int) -> list[int]:
    offsets = [dr * row_stride + dc for dr, dc in NEIGHBOR_OFFSETS]
    unvisited = set(cells)
    region_by_cell = {}
    n_regions = 0
    while unvisited:
        region = [unvisited.pop()]
        for cell in region:
            neighbors = unvisited.intersection([cell + offset for offset in offsets])
            unvisited -= neighbors
            region += neighbors
        region_by_cell.update(dict.fromkeys(region, n_regions))
        n_regions += 1
    return [region_by_cell[cell] for cell in cells]


def _shortest_distances_batch(
    r: pd.Series,
    c: pd.Series,
    is_source: pd.Series,
    start_r: pd.Series,
    start_c: pd.Series,
    start_distances: pd.Series,
) -> pd.Series:
    return pd.Series(
        list(
            map(
                _shortest_distances_in_patch,
                r,
                c,
                is_source,
                zip(start_r, start_c, start_distances),
            )
        ),
        dtype=object,
    )


def _shortest_distances_in_patch(
    r: np.ndarray,
    c: np.ndarray,
    is_source: np.ndarray,
    starts: tuple[np.ndarray | None, ...],
) -> list[int]:
    """Run Dijkstra's algorithm within one patch, seeded with its sources and the distances in ``starts``."""

    def to_flat_indexes(rows: np.ndarray, columns: np.ndarray) -> list[int]:
        return (
            (rows - r.min()).astype(np.int64) * _ROW_STRIDE + (columns - c.min())
        ).tolist()

    cells, (start_r, start_c, start_distances) = to_flat_indexes(r, c), starts
    queue = [(0, source) for source in to_flat_indexes(r[is_source], c[is_source])]
    if start_distances is not None:
        queue += zip(start_distances.tolist(), to_flat_indexes(start_r, start_c))
    heapq.heapify(queue)
    unqueued, distances = set(cells), {}
    while queue:
        distance, cell = heapq.heappop(queue)
        distances.setdefault(cell, distance)
        for neighbor in unqueued.intersection(
            [cell + offset for offset in _FLAT_NEIGHBOR_OFFSETS]
        ):
            unqueued.remove(neighbor)
            heapq.heappush(queue, (distance + 1, neighbor))
    return [distances.get(cell, _UNREACHED) for cell in cells]
