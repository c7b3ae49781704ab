"""Detect runs of equal labels (gaps and islands) in sequences and along grid lines.

Each cell belongs to four lines, identified by ``axis`` and ``line``, and has a position on each:

====  =====  ========
axis  line   position
====  =====  ========
row   r      c
col   c      r
diag  r - c  r
anti  r + c  r
====  =====  ========

Grids are repartitioned by tile once, before cells are exploded by axis. Runs are detected within
each tile, and only segments that touch a tile boundary are merged across tiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seqgrid.functions.scalars import null_as_false
from seqgrid.operators.arguments import require_at_least
from seqgrid.plans.shapes import null_safe_join, repartition_by_keys
from seqgrid.plans.tiles import TILE_COLUMNS, Tiling

AXES = ("row", "col", "diag", "anti")


def streaks(
    df: DataFrame, keys: Sequence[str], pos: str, label: str, min_length: int = 1
) -> DataFrame:
    """Find maximal runs of the same label at consecutive integer positions.

    Duplicates count once, and rows with a null position or label are ignored. Returns the keys, the
    label, ``start_pos``, ``end_pos`` and ``length``.
    """
    require_at_least(1, min_length=min_length)
    tiling = Tiling(Tiling.of(df.sparkSession).side ** 2)
    start = F.col("start_pos")
    end = F.col("end_pos")
    block = F.col("_block")
    points = (
        df.dropna(subset=[pos, label])
        .select(*keys, label, F.col(pos).cast("long").alias("start_pos"))
        .distinct()
    )
    spans = points.withColumns({"end_pos": start, "_block": tiling.index(start)})
    segments = _merge_adjacent_spans(spans, [*keys, label, "_block"])
    touches_boundary = (tiling.index(start - 1) != block) | (
        tiling.index(end + 1) != block
    )
    return _merge_boundary_segments(
        segments, [*keys, label], touches_boundary, min_length
    )


def grid_runs(
    cells: DataFrame,
    keys: Sequence[str],
    label: str,
    min_length: int = 1,
    axes: Sequence[str] = AXES,
) -> DataFrame:
    """Find maximal runs of the same label along the given axes of sparse grids with unique cells.

    Returns the keys, ``axis``, ``line``, the label, ``start_pos``, ``end_pos`` and ``length``.
    """
    require_at_least(1, min_length=min_length)
    tiling = Tiling.of(cells.sparkSession)
    segments = _find_segments_in_tiles(cells, keys, label, tiling, axes)
    touches_boundary = _reaches_tile_edge(tiling, F.col("start_pos"), F.col("end_pos"))
    runs = _merge_boundary_segments(
        segments, [*keys, "axis", "line", label], touches_boundary, min_length
    )
    return runs.withColumn("axis", _axis_name())


def first_run(
    cells: DataFrame, keys: Sequence[str], label: str, seq: str, k: int
) -> DataFrame:
    """Find the earliest cell in each grid that completed a run of ``k`` equal labels.

    Cells must be unique. Returns the keys, the label, ``completed_seq``, ``r`` and ``c``. A run can
    grow beyond ``k``, so each sliding window of ``k`` cells is considered complete at its maximum
    ``seq``, and the window that completes first is selected.
    """
    require_at_least(1, k=k)
    labeled_cells = cells.select(*keys, "r", "c", label, seq).dropna(
        subset=["r", "c", label]
    )
    lines = _explode_axes(
        repartition_by_keys(
            Tiling.of(cells.sparkSession).assign(labeled_cells, margin=k // 2),
            [*keys, *TILE_COLUMNS],
        ),
        AXES,
    )
    line_window = _ordered_window([*keys, *TILE_COLUMNS, "axis", "line", label], "pos")
    sliding_window = line_window.rowsBetween(1 - k, 0)
    completed_runs = lines.withColumns(
        {
            "_span": F.col("pos") - F.lag("pos", k - 1).over(line_window),
            "completed_seq": F.max(seq).over(sliding_window),
            "_completed_pos": F.max_by("pos", seq).over(sliding_window),
        }
    ).filter(F.col("_span") == k - 1)
    r, c = _cell_at(F.col("_completed_pos"))
    return completed_runs.groupBy(*keys).agg(
        F.min_by(label, "completed_seq").alias(label),
        F.min("completed_seq").alias("completed_seq"),
        F.min_by(r, "completed_seq").alias("r"),
        F.min_by(c, "completed_seq").alias("c"),
    )


def open_threats(
    cells: DataFrame, keys: Sequence[str], label: str, k: int
) -> DataFrame:
    """Find empty cells where a label would complete a run of at least ``k``. Cells must be unique.

    Returns the keys, ``r``, ``c``, the label, ``n_axes`` (the number of axes with such a run) and
    ``longest`` (the maximum run length).
    """
    require_at_least(2, k=k)
    tiling = Tiling.of(cells.sparkSession)
    line_keys = [*keys, "axis", "line", label]
    start, end = F.col("start_pos"), F.col("end_pos")

    # Most segments cannot reach length k even when merged with a neighbor across a one-cell gap.
    # Prune them within the tile, unless the combined span touches the tile boundary.
    window = _ordered_window([*line_keys, *TILE_COLUMNS], "start_pos")
    extended_start = F.when(
        F.lag(end).over(window) == start - 2, F.lag(start).over(window)
    ).otherwise(start - 1)
    extended_end = F.when(
        F.lead(start).over(window) == end + 2, F.lead(end).over(window)
    ).otherwise(end + 1)
    is_candidate = (
        F.greatest(end - extended_start, extended_end - start) + 1 >= k
    ) | _reaches_tile_edge(tiling, extended_start, extended_end)
    segments = (
        _find_segments_in_tiles(cells, keys, label, tiling, AXES)
        .withColumn("_matters", is_candidate)
        .filter("_matters")
    )
    runs = _merge_boundary_segments(
        segments, line_keys, _reaches_tile_edge(tiling, start, end), min_length=1
    )

    r, c = _cell_at(F.col("pos"))
    cell_keys = [*keys, "r", "c"]
    adjacent_cells = runs.withColumn(
        "pos", F.explode(F.array(start - 1, end + 1))
    ).withColumns({"r": r, "c": c})
    threats = (
        adjacent_cells.repartition(*cell_keys)
        .groupBy(*cell_keys, label, "axis")
        .agg((F.sum("length") + 1).alias("_run"))
        .filter(F.col("_run") >= k)
        .groupBy(*cell_keys, label)
        .agg(F.count("*").alias("n_axes"), F.max("_run").alias("longest"))
    )
    return null_safe_join(
        threats,
        cells.dropna(subset=["r", "c", label]).select(*cell_keys),
        cell_keys,
        "left_anti",
    )


def complete_lines(
    cells: DataFrame, keys: Sequence[str], label: str, size: Column | int
) -> DataFrame:
    """Find the rows, columns and main diagonals of a square grid that are filled with a single label.

    Cells must be unique; out-of-bounds cells are ignored. Returns the keys, ``axis``, ``line``
    and the label.
    """
    max_index = F.col("_size") - 1
    valid_cells = cells.select(
        *keys, "r", "c", label, F.lit(size).alias("_size")
    ).filter(
        F.col(label).isNotNull()
        & F.col("r").between(0, max_index)
        & F.col("c").between(0, max_index)
    )
    axis, line = F.col("axis"), F.col("line")
    is_full_length = F.when(axis == AXES.index("diag"), line == 0).when(
        axis == AXES.index("anti"), line == max_index
    )
    return (
        _explode_axes(valid_cells, AXES)
        .filter(is_full_length.otherwise(True))
        .groupBy(*keys, "axis", "line", label, "_size")
        .agg(F.count("*").alias("_filled"))
        .filter(F.col("_filled") == F.col("_size"))
        .select(*keys, _axis_name().alias("axis"), "line", label)
    )


def _explode_axes(cells: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Explode cells by axis, replacing ``r`` and ``c`` with ``axis`` (an ``AXES`` index), ``line`` and ``pos``."""
    if not axes or not set(axes) <= set(AXES):
        raise ValueError(f"axes must be among {AXES}, got {axes!r}")
    r = F.col("r").cast("long")
    c = F.col("c").cast("long")
    coords_by_axis = {
        "row": (r, c),
        "col": (c, r),
        "diag": (r - c, r),
        "anti": (r + c, r),
    }
    lines = (
        F.struct(
            F.lit(AXES.index(axis)).alias("axis"), line.alias("line"), pos.alias("pos")
        )
        for axis, (line, pos) in coords_by_axis.items()
        if axis in axes
    )
    return cells.select("*", F.inline(F.array(*lines))).drop("r", "c")


def _axis_name() -> Column:
    return F.lit(list(AXES))[F.col("axis")]


def _cell_at(pos: Column) -> tuple[Column, Column]:
    """Convert a position on the current row's ``axis`` and ``line`` to ``(r, c)`` grid coordinates."""
    line = F.col("line")
    is_row, is_col, is_diag = (
        F.col("axis") == AXES.index(axis) for axis in ("row", "col", "diag")
    )
    r = F.when(is_row, line).otherwise(pos)
    c = (
        F.when(is_row, pos)
        .when(is_col, line)
        .when(is_diag, pos - line)
        .otherwise(line - pos)
    )
    return r, c


def _reaches_tile_edge(tiling: Tiling, start: Column, end: Column) -> Column:
    """Check whether the position before ``start`` or after ``end`` is outside the current row's tile."""
    return ~(
        tiling.holds_cell(*_cell_at(start - 1)) & tiling.holds_cell(*_cell_at(end + 1))
    )


def _ordered_window(partition_cols: Sequence[str], order_col: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(order_col)


def _find_segments_in_tiles(
    cells: DataFrame,
    keys: Sequence[str],
    label: str,
    tiling: Tiling,
    axes: Sequence[str],
) -> DataFrame:
    labeled_cells = cells.select(*keys, "r", "c", label).dropna(
        subset=["r", "c", label]
    )
    lines = _explode_axes(
        repartition_by_keys(tiling.assign(labeled_cells), [*keys, *TILE_COLUMNS]), axes
    )
    spans = lines.withColumnRenamed("pos", "start_pos").withColumn(
        "end_pos", F.col("start_pos")
    )
    return _merge_adjacent_spans(spans, [*keys, "axis", "line", label, *TILE_COLUMNS])


def _merge_adjacent_spans(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge adjacent, non-overlapping spans within each group. Both window operations share one sort."""
    window = _ordered_window(group_cols, "start_pos")
    start, end = F.col("start_pos"), F.col("end_pos")
    endpoints = spans.withColumns(
        {
            "_opens": ~null_as_false(F.lag(end).over(window) == start - 1),
            "_closes": ~null_as_false(F.lead(start).over(window) == end + 1),
        }
    ).filter(F.col("_opens") | F.col("_closes"))
    merged = endpoints.withColumn(
        "_first", F.when(F.col("_opens"), start).otherwise(F.lag(start).over(window))
    )
    return merged.filter("_closes").select(
        *group_cols, F.col("_first").alias("start_pos"), "end_pos"
    )


def _merge_boundary_segments(
    segments: DataFrame,
    line_keys: Sequence[str],
    touches_boundary: Column,
    min_length: int,
) -> DataFrame:
    """Merge segments across tile boundaries and filter by length. Each interior segment forms its own group."""
    length = F.col("end_pos") - F.col("start_pos") + 1
    candidates = segments.filter(touches_boundary | (length >= min_length)).select(
        *line_keys,
        "start_pos",
        "end_pos",
        F.when(~touches_boundary, F.col("start_pos")).alias("_apart"),
    )
    runs = (
        _merge_adjacent_spans(candidates, [*line_keys, "_apart"])
        .drop("_apart")
        .withColumn("length", length)
    )
    return runs.filter(F.col("length") >= min_length)
