"""Replay of all three game types in a single pass over their clicks."""

from __future__ import annotations

from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.games import lines, minesweeper, two_seat
from seqgrid.games.boards import BOARD_KEY, MINESWEEPER, is_game
from seqgrid.plans.folds import Fold, compute_final_states
from seqgrid.plans.shapes import with_costly_columns
from seqgrid.plans.slices import SplitPoints, find_split_points

# Schema of the ``playing`` fold's state.
GAME_STATE_SCHEMA = """struct<
    placed: struct<spots: array<bigint>, seqs: array<bigint>>,
    swept: struct<revealed: array<bigint>, flags: array<bigint>, end: struct<seq: bigint, spot: bigint>>
>"""


def replay_games(
    clicks: DataFrame, boards: DataFrame, split_points: SplitPoints | None = None
) -> DataFrame:
    """Replay clicks, adding the final ``state`` of ``playing`` and the ``with_results`` columns to each board.

    ``boards`` must have a ``mines`` column. Boards with an existing non-null ``state`` resume from it.
    """
    presses = minesweeper.select_button_presses(clicks, BOARD_KEY)
    fold = playing()
    split_points = split_points or find_split_points(presses, BOARD_KEY, "seq")
    if "state" in boards.columns:
        boards = boards.withColumnRenamed("state", "_resumed")
        fold = _resume_fold()
    return with_results(
        compute_final_states(presses, boards, BOARD_KEY, fold, split_points).drop(
            "_resumed"
        )
    )


def with_results(
    states: DataFrame, win_rule: two_seat.WinRule = lines.winning_step
) -> DataFrame:
    """Add ``outcome``, ``winner``, ``steps`` and ``end_seq``, derived from the ``state`` of ``playing``.

    In minesweeper, ``steps`` counts the revealed cells and ``winner`` is null. Also add ``spots``
    for two-player games, and ``revealed_spots``, ``flag_spots`` and ``mines_left`` for minesweeper.
    """
    results = with_costly_columns(
        states,
        _marks=F.when(
            ~is_game(MINESWEEPER), two_seat.conclusion("state.placed", win_rule)
        ),
        _sweep=minesweeper.conclusion("state.swept"),
    )
    return results.select(
        *states.columns,
        _if_minesweeper(F.col("_sweep.outcome"), F.col("_marks.outcome")).alias(
            "outcome"
        ),
        _if_minesweeper(F.col("_sweep.revealed"), F.col("_marks.steps")).alias("steps"),
        _if_minesweeper(F.col("_sweep.end_seq"), F.col("_marks.end_seq")).alias(
            "end_seq"
        ),
        *(
            "_marks.winner",
            "_marks.spots",
            "_sweep.revealed_spots",
            "_sweep.flag_spots",
            "_sweep.mines_left",
        ),
    )


def owner_won() -> Column:
    """Return whether the signed-in player won a replayed game. That player moves first in two-player games."""
    return _if_minesweeper(F.col("outcome") == "win", two_seat.first_seat_won())


@cache
def playing() -> Fold:
    """Return a fold that holds both two-player and minesweeper state and updates the one for the board's game."""
    two_seat_fold = two_seat.placing()
    minesweeper_fold = minesweeper.sweeping()

    def make_state(two_seat_state: Column, minesweeper_state: Column) -> Column:
        return F.struct(
            two_seat_state.alias("placed"), minesweeper_state.alias("swept")
        )

    def filter_left_clicks(presses: Column) -> Column:
        return F.filter(presses, lambda press: press.is_left)

    return Fold(
        initial=make_state(two_seat_fold.initial, minesweeper_fold.initial),
        advance=lambda state, presses: _if_minesweeper(
            make_state(state.placed, minesweeper_fold.advance(state.swept, presses)),
            make_state(
                two_seat_fold.advance(state.placed, filter_left_clicks(presses)),
                state.swept,
            ),
        ),
        thin=lambda presses: _if_minesweeper(
            minesweeper_fold.thin(presses),
            two_seat_fold.thin(filter_left_clicks(presses)),
        ),
        is_final=lambda state: _if_minesweeper(
            minesweeper_fold.is_final(state.swept), two_seat_fold.is_final(state.placed)
        ),
    )


@cache
def _resume_fold() -> Fold:
    return replace(playing(), initial=F.coalesce("_resumed", playing().initial))


def _if_minesweeper(value: Column, otherwise: Column) -> Column:
    return F.when(is_game(MINESWEEPER), value).otherwise(otherwise)
