"""Operators for reshaping cell tables and counting neighbours.

A cell table has key columns that identify a grid, and ``r`` and ``c`` for the row and column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.functions.scalars import null_as_false, integer_divide
from seqgrid.operators.arguments import require_at_least
from seqgrid.plans.shapes import null_safe_join, repartition_by_keys

NEIGHBOR_OFFSETS = tuple((dr, dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1) if dr or dc)
_BLOCK_SIDE = 16


def bin_to_grid(
    df: DataFrame,
    keys: Sequence[str],
    offset: Column,
    width: int,
    aggs: Sequence[Column],
) -> DataFrame:
    """Map a linear offset onto rows of ``width`` cells and aggregate per cell. Negative offsets are dropped."""
    require_at_least(1, width=width)
    offset = offset.cast("long")
    r = integer_divide(offset, width).alias("r")
    c = (offset % width).alias("c")
    return df.filter(offset >= 0).groupBy(*keys, r, c).agg(*aggs)


def densify_grid(
    cells: DataFrame,
    keys: Sequence[str],
    height: Column | int,
    width: Column | int,
    value_col: str,
    fill: object,
    grids: DataFrame | None = None,
) -> DataFrame:
    """Return exactly ``height * width`` rows per grid, using ``fill`` for missing cells.

    Cells must be unique; out-of-bounds cells are dropped. ``grids`` has one row per grid to fill
    and defaults to the grids present in ``cells``. Its columns are preserved, and ``height`` and ``width``
    may reference them. The join runs per block of cells, so the densified cells are never shuffled.
    """
    grids = cells.select(*keys).distinct() if grids is None else grids
    r = F.col("r").cast("long")
    c = F.col("c").cast("long")
    index_in_block = r % _BLOCK_SIDE * _BLOCK_SIDE + c % _BLOCK_SIDE
    block_values = (
        cells.filter((r >= 0) & (c >= 0))
        .groupBy(
            *keys,
            (r - r % _BLOCK_SIDE).alias("_top"),
            (c - c % _BLOCK_SIDE).alias("_left"),
        )
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(index_in_block, value_col))
            ).alias("_values")
        )
    )
    blocks = repartition_by_keys(grids, keys).withColumn(
        "_top", _explode_range(0, height, _BLOCK_SIDE)
    )
    blocks = blocks.withColumn("_left", _explode_range(0, width, _BLOCK_SIDE))
    dense = null_safe_join(blocks, block_values.hint("merge"), [*keys, "_top", "_left"])
    for axis, start, size in (
        ("r", F.col("_top"), height),
        ("c", F.col("_left"), width),
    ):
        dense = dense.withColumn(
            axis, _explode_range(start, F.least(start + _BLOCK_SIDE, F.lit(size)))
        )
    return dense.select(
        *grids.columns,
        "r",
        "c",
        F.coalesce(F.col("_values")[index_in_block], F.lit(fill)).alias(value_col),
    )


def explode_cells(
    df: DataFrame, keys: Sequence[str], matrix_col: str, value_col: str = "value"
) -> DataFrame:
    """Explode a nested array into one row per element. Null elements are kept and ragged rows are not padded."""
    rows = df.select(*keys, F.posexplode(matrix_col).alias("r", "_row"))
    cells = rows.select(*keys, "r", F.posexplode("_row").alias("c", value_col))
    return cells.withColumns(
        {"r": F.col("r").cast("long"), "c": F.col("c").cast("long")}
    )


def pivot_grid(
    cells: DataFrame,
    keys: Sequence[str],
    agg_expr: Column,
    width: int,
    fill: object = None,
    *,
    as_array: bool = False,
    column_name: Callable[[int], str] = "c{}".format,
) -> DataFrame:
    """Pivot cells to wide format: one row per key and ``r``, with ``agg_expr`` for each ``c`` below ``width``.

    The values are returned as ``width`` columns, or as one array column named ``cells`` if ``as_array`` is set.
    """
    require_at_least(1, width=width)
    pivoted = cells.groupBy(*keys, "r").pivot("c", list(range(width))).agg(agg_expr)
    value_cols = [
        F.coalesce(F.col(str(c)), F.lit(fill)).alias(column_name(c))
        for c in range(width)
    ]
    return pivoted.select(
        *keys, "r", *([F.array(*value_cols).alias("cells")] if as_array else value_cols)
    )


def neighbor_count(
    cells: DataFrame,
    keys: Sequence[str],
    is_marked: Column,
    output_col: str = "n_neighbors",
) -> DataFrame:
    """Add the number of marked cells among each cell's eight neighbours. Cells must be unique; edges do not wrap.

    Each marked cell emits a row for every neighbouring position. A single aggregation by position
    combines those rows with the original cells, so this scales to grids of any size.
    """
    cell_keys = [*keys, "r", "c"]
    payload_cols = [column for column in cells.columns if column not in cell_keys]
    offsets = F.when(
        null_as_false(is_marked), F.lit([[0, 0], *map(list, NEIGHBOR_OFFSETS)])
    ).otherwise(F.lit([[0, 0]]))
    dr, dc = F.col("_step")[0], F.col("_step")[1]
    is_original = (dr == 0) & (dc == 0)
    exploded = (
        cells.dropna(subset=["r", "c"])
        .withColumn("_step", F.explode(offsets))
        .select(
            *keys,
            (F.col("r") + dr).alias("r"),
            (F.col("c") + dc).alias("c"),
            is_original.alias("_is_cell"),
            *(
                F.when(is_original, F.col(column)).alias(column)
                for column in payload_cols
            ),
        )
    )
    aggregated = exploded.groupBy(*cell_keys).agg(
        F.some("_is_cell").alias("_exists"),
        F.count_if(~F.col("_is_cell")).alias(output_col),
        *(F.first(column, ignorenulls=True).alias(column) for column in payload_cols),
    )
    return aggregated.filter("_exists").select(*cells.columns, output_col)


def _explode_range(start: Column | int, end: Column | int, step: int = 1) -> Column:
    """Generate one row per value from ``start`` (inclusive) to ``end`` (exclusive)."""
    start, end = F.lit(start).cast("long"), F.lit(end)
    return F.explode(F.when(start < end, F.sequence(start, end - 1, F.lit(step))))
