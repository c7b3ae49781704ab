"""Reproduction of the game page's win detection bug in gravity games, and analysis of its effects.

Elsewhere in this package, any line of ``run_length`` or more wins. The page detects a horizontal win
only if the right arm (the player's consecutive pieces to the right of the move) completes the line by
itself, or both arms sum to exactly ``run_length - 1``. A move that fills a gap in a longer row and
wins on no other axis goes undetected, and play continues.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.functions.arrays import let
from seqgrid.games import lines
from seqgrid.games.boards import BOARD_KEY, column_of, row_of
from seqgrid.plans.shapes import with_costly_columns


def find_undetected_wins(games: DataFrame) -> DataFrame:
    """Return wins that the page fails to detect, with the winning move and its ``left_arm`` and ``right_arm``."""
    won_games = with_costly_columns(
        games.filter(F.col("outcome") == "win"),
        _last=F.element_at("spots", -1),
        _pieces=lines.cells_for_seat(F.col("spots"), (F.col("steps") - 1) % 2),
    )
    pieces = F.col("_pieces")
    last_move = F.col("_last")
    left, right = _arm_lengths(pieces, last_move, lines.line_strides()["row"])
    move_columns = {
        "r": row_of(last_move),
        "c": column_of(last_move),
        "left_arm": left,
        "right_arm": right,
    }
    undetected_wins = won_games.filter(~_is_win_detected(pieces, last_move))
    return undetected_wins.withColumns(move_columns).select(
        *BOARD_KEY, "winner", "steps", *move_columns
    )


def announced_step(spots: Column) -> Column:
    """Return the first step at which the page announces a win, or null. It never precedes the actual win."""

    def is_announced(step: Column) -> Column:
        player_cells = lines.cells_for_seat(F.slice(spots, 1, step), (step - 1) % 2)
        return let(
            player_cells,
            lambda pieces: _is_win_detected(pieces, F.element_at(pieces, -1)),
        )

    return F.array_min(
        F.filter(F.sequence(lines.winning_step(spots), F.size(spots)), is_announced)
    )


def _arm_lengths(pieces: Column, cell: Column, stride: Column) -> tuple[Column, Column]:
    return lines.arm_length(pieces, cell, -stride), lines.arm_length(
        pieces, cell, stride
    )


def _is_win_detected(pieces: Column, cell: Column) -> Column:
    n_required = F.col("run_length") - 1
    strides = lines.line_strides()
    left, right = _arm_lengths(pieces, cell, strides.pop("row"))
    wins_on_other_axis = F.exists(
        F.array(*strides.values()),
        lambda stride: sum(_arm_lengths(pieces, cell, stride)) >= n_required,
    )
    return (right == n_required) | (left + right == n_required) | wins_on_other_axis
