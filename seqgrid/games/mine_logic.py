"""Constraint propagation over minesweeper hints.

Two inference rules are used throughout. If all mines around a hint are known, its other neighbors
are safe. If all safe neighbors of a hint are known, its other neighbors are mines.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.functions.arrays import let
from seqgrid.games.boards import (
    BOARD_KEY,
    column_of,
    is_valid_cell,
    n_cells,
    row_of,
    row_stride,
    neighbor_indexes,
)
from seqgrid.plans.shapes import register_pickle_by_value, with_costly_columns

register_pickle_by_value(__name__)


def deduction_closure(boards: DataFrame, start_cell: Column) -> DataFrame:
    """Apply both rules from ``start_cell`` to a fixed point, revealing every cell proved safe.

    ``status`` is ``mine`` if the start cell is a mine, ``solved`` if all safe cells are deduced, and
    ``stuck`` otherwise. ``n_safe`` and ``n_mines`` count the cells known at the fixed point.
    """
    deduce_udf = F.pandas_udf(_deduce_boards, "n_safe bigint, n_mines bigint")
    with_counts = boards.withColumn(
        "_known", deduce_udf("height", "width", "mines", start_cell)
    )
    n_safe = F.col("_known.n_safe")
    status = (
        F.when(n_safe == 0, "mine")
        .when(n_safe == n_cells() - F.size("mines"), "solved")
        .otherwise("stuck")
    )
    return with_counts.select(*BOARD_KEY, status.alias("status"), "_known.*")


def classify_reveals(games: DataFrame) -> DataFrame:
    """Return one row per cell a player revealed on an evaluated board, including any mine hit.

    ``is_guess`` is true if applying each rule once to the hints visible at the time did not prove the
    cell safe. ``n_hints`` counts the adjacent hints visible then, and ``is_hit`` flags a mine.
    """
    sentinel_step = n_cells() + 1

    def get_neighbor_values(array_col: str, cell: Column) -> list[Column]:
        return [F.get(array_col, neighbor) for neighbor in neighbor_indexes(cell)]

    def get_reveal_step(cell: Column) -> Column:
        is_safe = is_valid_cell(cell) & ~F.array_contains("mines", cell)
        step = let(
            F.array_position("revealed_spots", cell),
            lambda step: F.when(step > 0, step).otherwise(sentinel_step),
        )
        return F.when(is_safe, step)

    def get_resolution_steps(steps_col: str) -> Column:
        return F.transform(
            "_shown",
            lambda step, cell: F.when(
                step < sentinel_step,
                F.greatest(step, *get_neighbor_values(steps_col, cell)),
            ),
        )

    def get_mine_deduction_step(_: Column, cell: Column) -> Column:
        return F.when(
            F.array_contains("mines", cell),
            F.least(sentinel_step, *get_neighbor_values("_surrounded", cell)),
        )

    def classify_reveal(cell: Column, index: Column) -> Column:
        is_hit = index == F.col("revealed")
        return F.struct(
            row_of(cell).alias("r"),
            column_of(cell).alias("c"),
            (
                is_hit
                | (
                    F.least(sentinel_step, *get_neighbor_values("_explained", cell))
                    > index
                )
            ).alias("is_guess"),
            F.size(
                F.filter(
                    F.array(*get_neighbor_values("_shown", cell)),
                    lambda step: step <= index,
                )
            ).alias("n_hints"),
            is_hit.alias("is_hit"),
        )

    # Each array maps a cell index to the number of reveals after which the condition held for that cell.
    step_columns = {
        "_shown": F.transform(
            F.sequence(F.lit(0), F.col("height") * row_stride() - 1), get_reveal_step
        ),
        "_surrounded": get_resolution_steps("_shown"),
        "_proved_mine": F.transform("_shown", get_mine_deduction_step),
        "_explained": get_resolution_steps("_proved_mine"),
    }
    with_steps = games
    for name, steps in step_columns.items():
        with_steps = with_costly_columns(with_steps, **{name: steps})
    revealed_cells = F.array_compact(
        F.array_append("revealed_spots", F.col("fatal_spot"))
    )
    return with_steps.select(
        *games.columns, F.inline(F.transform(revealed_cells, classify_reveal))
    )


def _deduce_boards(
    heights: pd.Series, widths: pd.Series, mines: pd.Series, starts: pd.Series
) -> pd.DataFrame:
    counts = [
        _deduce(h, w, mine_cells.tolist(), start)
        for h, w, mine_cells, start in zip(heights, widths, mines, starts)
    ]
    return pd.DataFrame(counts, columns=["n_safe", "n_mines"])


def _deduce(
    height: int, width: int, mine_cells: list[int], start_cell: int
) -> tuple[int, int]:
    """Count the deducible safe cells and mines. Cell sets are integer bitmasks with one bit per cell index."""
    stride = width + 1

    def dilate(mask: int) -> int:
        mask |= mask << 1 | mask >> 1
        return mask | mask << stride | mask >> stride

    mines = sum(1 << cell for cell in mine_cells)
    all_safe = sum(((1 << width) - 1) << (r * stride) for r in range(height)) & ~mines
    known_safe = all_safe & 1 << start_cell
    known_mines = 0
    while True:
        unknown_safe = all_safe & ~known_safe
        unknown_mines = mines & ~known_mines
        new_safe = unknown_safe & dilate(known_safe & ~dilate(unknown_mines))
        new_mines = unknown_mines & dilate(known_safe & ~dilate(unknown_safe))
        if not new_safe and not new_mines:
            return known_safe.bit_count(), known_mines.bit_count()
        known_safe = known_safe | new_safe
        known_mines = known_mines | new_mines
