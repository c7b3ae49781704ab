"""Compute gravity and tictactoe results from click events.

Whether a click places a piece does not depend on who wins, so evaluation has two stages: a fold
collects the placements, then a search for the earliest complete line truncates them at the winning move.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.functions.arrays import empty_array, let
from seqgrid.functions.scalars import null_as_false
from seqgrid.games import lines
from seqgrid.games.boards import (
    BOARD_KEY,
    LEFT,
    first_label,
    label_at_step,
    build_board_matrix,
    n_cells,
    on_board,
    row_stride,
    cell_index_at,
)
from seqgrid.operators.sequences import drop_repeats
from seqgrid.plans.folds import Fold, compute_final_states
from seqgrid.plans.shapes import null_safe_join, with_costly_columns
from seqgrid.plans.slices import SplitPoints, find_split_points

# Maps the ordered cell indexes of all placements to the winning step, or null if there is none.
WinRule = Callable[[Column], Column]


def play_two_seat(
    clicks: DataFrame,
    boards: DataFrame,
    cuts: SplitPoints | None = None,
    win_rule: WinRule = lines.winning_step,
) -> DataFrame:
    """Replay each two-player board and add the ``conclusion`` fields. A board without clicks is ``open``."""
    left_clicks = clicks.filter(F.col("button") == LEFT).select(
        *BOARD_KEY, "seq", "r", "c"
    )
    cuts = cuts or find_split_points(left_clicks, BOARD_KEY, "seq")
    final_states = compute_final_states(left_clicks, boards, BOARD_KEY, placing(), cuts)
    return with_costly_columns(
        final_states, state=conclusion("state", win_rule)
    ).select(*boards.columns, "state.*")


@cache
def placing() -> Fold:
    """Build the fold that collects the ``spots`` and ``seqs`` of left clicks on empty, supported cells."""

    def apply_click(state: Column, click: Column) -> Column:
        is_supported = ~lines.needs_support(click.spot) | F.array_contains(
            state.spots, click.spot + row_stride()
        )
        next_state = _moves(
            F.array_append(state.spots, click.spot),
            F.array_append(state.seqs, click.seq),
        )
        return F.when(
            ~F.array_contains(state.spots, click.spot) & is_supported, next_state
        ).otherwise(state)

    def advance(state: Column, clicks: Column) -> Column:
        indexed_clicks = F.transform(
            _filter_on_board(clicks),
            lambda click: F.struct(
                click.seq.alias("seq"), cell_index_at(click.r, click.c).alias("spot")
            ),
        )
        return F.aggregate(indexed_clicks, state, apply_click)

    def is_game_over(state: Column) -> Column:
        return (F.size(state.spots) == n_cells()) | lines.winning_step(
            state.spots
        ).isNotNull()

    return Fold(
        _moves(empty_array("bigint"), empty_array("bigint")),
        advance,
        _candidate_placements,
        is_game_over,
    )


@cache
def conclusion(state: str, win_rule: WinRule = lines.winning_step) -> Column:
    """Build a struct of the game's moves and result from the column holding the ``placing`` state.

    ``spots`` and ``seqs`` list the moves up to and including the winning one, and ``steps`` counts them.
    ``outcome`` is ``win`` (even if that move fills the board), ``draw`` or ``open``. ``winner`` is the
    winning label and ``end_seq`` identifies the click that ended the game; each is null if there is none.
    """
    placements = F.col(state)

    def build_result(winning_step: Column) -> Column:
        steps = F.coalesce(winning_step, F.size(placements.spots))
        is_won = winning_step.isNotNull()
        is_full = steps == n_cells()
        return F.struct(
            F.slice(placements.spots, 1, steps).alias("spots"),
            F.slice(placements.seqs, 1, steps).alias("seqs"),
            F.when(is_won, "win")
            .when(is_full, "draw")
            .otherwise("open")
            .alias("outcome"),
            label_at_step(winning_step).alias("winner"),
            steps.alias("steps"),
            F.when(is_won | is_full, F.get(placements.seqs, steps - 1)).alias(
                "end_seq"
            ),
        )

    return let(win_rule(placements.spots), build_result)


def first_seat_won() -> Column:
    """Return whether the first player won an evaluated two-player board."""
    return null_as_false(F.col("winner") == first_label())


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count evaluated boards, in total and by outcome."""
    return [
        F.count("*").alias("n_boards"),
        F.count_if(F.col("winner") == first_label()).alias("n_first"),
        F.count_if(F.col("winner") != first_label()).alias("n_second"),
        F.count_if(F.col("outcome") == "draw").alias("n_draw"),
        F.count_if(F.col("outcome") == "open").alias("n_open"),
    ]


def classify_clicks(clicks: DataFrame, boards: DataFrame) -> DataFrame:
    """Label each distinct click on a two-player board as accepted or with its rejection reason."""
    split_points = find_split_points(clicks, BOARD_KEY, "seq")
    games = play_two_seat(clicks, boards, split_points)
    r, c, seq = F.col("r"), F.col("c"), F.col("seq")
    move_history = games.select(
        *BOARD_KEY, "config_id", "game", "height", "width", "spots", "seqs", "end_seq"
    )
    is_valid = null_as_false((F.col("button") == LEFT) & on_board(r, c))
    deduplicated = drop_repeats(
        clicks.select(*BOARD_KEY, "seq", "button", "r", "c"),
        BOARD_KEY,
        "seq",
        cuts=split_points,
    )
    joined = (
        null_safe_join(deduplicated, move_history.hint("merge"), BOARD_KEY, "inner")
        .withColumn(
            "_step", F.when(is_valid, F.array_position("spots", cell_index_at(r, c)))
        )
        .withColumn("_taken_at", F.get("seqs", F.col("_step") - 1))
    )
    is_move = F.col("_taken_at") == seq
    verdict = (
        F.when(~is_valid, "invalid")
        .when(seq > F.col("end_seq"), "after_end")
        .when(F.col("_taken_at") < seq, "occupied")
        .when(is_move, "accepted")
        .otherwise("unsupported")
    )
    step = F.when(is_move, F.col("_step"))
    return joined.select(
        *BOARD_KEY,
        "config_id",
        seq,
        r,
        c,
        verdict.alias("verdict"),
        step.alias("step"),
        label_at_step(step).alias("label"),
    )


def position_matrix() -> Column:
    """Return an evaluated board's final position as a label matrix, top row first, with null for empty cells."""
    return build_board_matrix(
        lambda cell_index: let(
            F.array_position("spots", cell_index),
            lambda step: F.when(step > 0, label_at_step(step)),
        )
    )


def _moves(cell_indexes: Column, seqs: Column) -> Column:
    return F.struct(cell_indexes.alias("spots"), seqs.alias("seqs"))


def _filter_on_board(clicks: Column) -> Column:
    return F.filter(clicks, lambda click: on_board(click.r, click.c))


def _candidate_placements(clicks: Column) -> Column:
    """Keep the clicks that would place a piece for at least one possible starting board state.

    Once a click on a cell is kept, further clicks on it are redundant until a click on the cell below is kept.
    This bounds the output at ``width * height * (height + 1) / 2`` clicks, regardless of input size.
    """

    def add_candidate(state: Column, click: Column) -> Column:
        cell_index = cell_index_at(click.r, click.c)
        attempted_cells = F.array_append(
            F.array_remove(state.spots, cell_index - row_stride()), cell_index
        )
        next_state = _moves(attempted_cells, F.array_append(state.seqs, click.seq))
        return F.when(F.array_contains(state.spots, cell_index), state).otherwise(
            next_state
        )

    def select_candidates(state: Column) -> Column:
        return F.filter(clicks, lambda click: F.array_contains(state.seqs, click.seq))

    return F.aggregate(
        _filter_on_board(clicks),
        _moves(empty_array("bigint"), empty_array("bigint")),
        add_candidate,
        select_candidates,
    )
