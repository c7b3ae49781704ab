"""Game constants and board geometry.

These expressions read the row's ``game``, ``height`` and ``width`` columns.

Arrays store a cell as a *cell index* (``spot`` in column names): its row-major index on a board with
one padding column. Neighbors are then at fixed offsets, and stepping off the side of the board lands
in the padding column instead of wrapping into the next row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.functions.arrays import empty_array, let
from seqgrid.functions.scalars import integer_divide

GRAVITY = "gravity"
TICTACTOE = "tictactoe"
MINESWEEPER = "minesweeper"
TWO_SEAT_GAMES = (GRAVITY, TICTACTOE)
GAMES = (GRAVITY, TICTACTOE, MINESWEEPER)

# The left button places a piece or reveals a cell; the right button toggles a flag.
LEFT = "left"
RIGHT = "right"

BOARD_KEY = ("board_id",)


@cache
def is_game(*games: str) -> Column:
    """Check whether the row's game is one of ``games``."""
    return F.col("game").isin(*games)


@cache
def n_cells() -> Column:
    """Return the number of cells on the board."""
    return F.col("height") * F.col("width")


def on_board(r: Column, c: Column) -> Column:
    """Check whether coordinates are in bounds. Never true if a coordinate is null."""
    return (r >= 0) & (r < F.col("height")) & (c >= 0) & (c < F.col("width"))


@cache
def first_label() -> Column:
    """Return the first player's label: 1 in gravity, 0 in tictactoe. The second player's is one higher."""
    return is_game(GRAVITY).cast("long")


def label_at_step(step: Column) -> Column:
    """Return the label of the player who moves at the given 1-based step."""
    return first_label() + (step - 1) % 2


@cache
def row_stride() -> Column:
    """Return the index difference between a cell and the one below it."""
    return F.col("width") + 1


def cell_index_at(r: Column, c: Column) -> Column:
    """Convert row and column coordinates to a cell index."""
    return r * row_stride() + c


def offset_to_cell_index(offset: Column) -> Column:
    """Convert an unpadded offset ``r * width + c`` to a cell index."""
    return offset + integer_divide(offset, F.col("width"))


def cell_index_to_offset(cell_index: Column) -> Column:
    """Convert a cell index to its unpadded offset ``r * width + c``."""
    return cell_index - row_of(cell_index)


def row_of(cell_index: Column) -> Column:
    """Return the board row of a cell index."""
    return integer_divide(cell_index, row_stride())


def column_of(cell_index: Column) -> Column:
    """Return the board column of a cell index."""
    return cell_index % row_stride()


def is_valid_cell(cell_index: Column) -> Column:
    """Check whether an index refers to a cell on the board."""
    return (
        (cell_index >= 0)
        & (row_of(cell_index) < F.col("height"))
        & (column_of(cell_index) < F.col("width"))
    )


@cache
def all_spots() -> Column:
    """Return all cell indexes of the board in row-major order."""
    return F.transform(
        F.sequence(F.lit(0), n_cells() - 1), lambda offset: offset_to_cell_index(offset)
    )


def neighbor_indexes(cell_index: Column) -> list[Column]:
    """Return the indexes of a cell's eight neighbors, which may be out of bounds."""
    above = cell_index - row_stride()
    below = cell_index + row_stride()
    return [
        above - 1,
        above,
        above + 1,
        cell_index - 1,
        cell_index + 1,
        below - 1,
        below,
        below + 1,
    ]


def count_neighbors(cell_index: Column, candidates: Column) -> Column:
    """Count the neighbors of ``cell_index`` that appear in ``candidates``."""
    return sum(
        F.array_contains(candidates, neighbor).cast("long")
        for neighbor in neighbor_indexes(cell_index)
    )


def offsets_to_cell_indexes(offsets: Column) -> Column:
    """Convert offsets to sorted, distinct cell indexes, dropping null and out-of-bounds offsets."""
    valid_offsets = F.filter(
        F.coalesce(offsets, empty_array("bigint")),
        lambda offset: (offset >= 0) & (offset < n_cells()),
    )
    return F.transform(
        F.sort_array(F.array_distinct(valid_offsets)),
        lambda offset: offset_to_cell_index(offset),
    )


def filter_in_bounds_clicks(
    clicks: DataFrame, boards: DataFrame, *board_columns: str
) -> DataFrame:
    """Join clicks to their boards and keep those in bounds, adding any requested ``board_columns``."""
    joined = clicks.join(
        boards.select(*BOARD_KEY, "height", "width", *board_columns), list(BOARD_KEY)
    )
    return joined.filter(on_board(F.col("r"), F.col("c"))).drop("height", "width")


def explode_cells(boards: DataFrame) -> DataFrame:
    """Explode each board into one row per cell, adding ``r``, ``c`` and ``spot``."""
    return (
        boards.withColumn("r", F.explode(F.sequence(F.lit(0), F.col("height") - 1)))
        .withColumn("c", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .withColumn("spot", cell_index_at(F.col("r"), F.col("c")))
    )


def build_board_matrix(value_at: Callable[[Column], Column]) -> Column:
    """Build the board as an array of rows, top row first, applying ``value_at`` to each cell index."""
    rows, columns = (
        F.sequence(F.lit(0), F.col(dim) - 1) for dim in ("height", "width")
    )
    return F.transform(
        rows,
        lambda r: F.transform(columns, lambda c: let(cell_index_at(r, c), value_at)),
    )
