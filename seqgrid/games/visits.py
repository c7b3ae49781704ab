"""Split page visit logs into rounds of play and compute each round's result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.functions.scalars import null_as_false
from seqgrid.functions.times import whole_units
from seqgrid.games import lines, minesweeper, page_rule, two_seat
from seqgrid.games.boards import (
    GAMES,
    GRAVITY,
    LEFT,
    MINESWEEPER,
    RIGHT,
    TICTACTOE,
    is_game,
    on_board,
    offsets_to_cell_indexes,
)
from seqgrid.games.results import playing, with_results
from seqgrid.operators.sequences import with_successor
from seqgrid.plans.folds import compute_summarized_states
from seqgrid.plans.running import (
    running_count,
    order_within_groups,
    last_non_null_before,
)
from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import (
    null_safe_join,
    repartition_by_keys,
    with_costly_columns,
)
from seqgrid.plans.slices import SplitPoints, find_split_points

VISIT_KEY = ("visit_id",)
ROUND_KEY = ("visit_id", "round_no")
ROUND_RESULT_COLUMNS = ("game", "outcome", "winner", "steps")

# The page's default game and its board configuration for each game.
FIRST_GAME = GRAVITY
PAGE_BOARD_CONFIGS = {
    GRAVITY: {"height": 8, "width": 10, "run_length": 4, "mine_count": 0},
    TICTACTOE: {"height": 3, "width": 3, "run_length": 3, "mine_count": 0},
    MINESWEEPER: {"height": 9, "width": 9, "run_length": 0, "mine_count": 10},
}


def number_rounds(
    actions: DataFrame,
    split_points: SplitPoints | None = None,
    first_game: Column | str = FIRST_GAME,
) -> DataFrame:
    """Add ``round_no``, ``game`` and ``opens_round`` to each distinct page action.

    A restart begins a new round of the same game, and selecting another game's tab begins a round of that
    game. Selecting the active tab has no effect. Rows before the first restart or game switch are round 0.
    """
    selected_game = F.when(
        (F.col("kind") == "tab") & F.col("tab").isin(*GAMES), F.col("tab")
    )
    active_game = F.coalesce("_last_chosen", F.lit(first_game))
    opens_round = null_as_false(
        (F.col("kind") == "restart") | (selected_game != active_game)
    )
    ordered = order_within_groups(
        actions, VISIT_KEY, "seq", cuts=split_points
    ).with_running(_last_chosen=last_non_null_before(selected_game))
    numbered = ordered.with_running(round_no=running_count(opens_round)).rows
    return numbered.withColumns(
        {"game": F.coalesce(selected_game, active_game), "opens_round": opens_round}
    ).drop("_last_chosen")


def summarize_rounds(numbered: DataFrame) -> DataFrame:
    """Aggregate ``number_rounds`` output to one row per round with its trigger, ``seq`` range and counts."""
    return numbered.groupBy(*ROUND_KEY, "game").agg(
        F.when(F.some(F.col("kind") == "restart"), "restart")
        .when(F.some("opens_round"), "tab")
        .otherwise("start")
        .alias("opened_by"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count("*").alias("n_actions"),
        F.count_if(F.col("kind").isin(LEFT, RIGHT)).alias("n_clicks"),
    )


def replay_rounds(
    actions: DataFrame, win_rule: two_seat.WinRule = lines.winning_step
) -> DataFrame:
    """Replay each round on a new board from ``PAGE_BOARD_CONFIGS`` and add the ``with_results`` columns.

    Mines are read from the row that opened the round, whose ``seq`` is ``opening_seq``. A
    minesweeper round without mines has outcome ``unknown`` and null ``steps``. ``first_left_seq``
    identifies the first in-bounds left click and ``last_seq`` the round's last row.
    """
    actions = actions.select(*VISIT_KEY, "seq", "kind", "tab", "r", "c", "mine_offsets")
    split_points = find_split_points(actions, VISIT_KEY, "seq")
    if split_points.needed:
        numbered = materialize(number_rounds(actions, split_points))
        split_points = find_split_points(numbered, ROUND_KEY, "seq")
    else:
        numbered = number_rounds(repartition_by_keys(actions, VISIT_KEY), split_points)

    kind = F.col("kind")
    click = F.when(
        kind.isin(LEFT, RIGHT),
        F.struct("seq", "r", "c", (kind == LEFT).alias("is_left")),
    )
    results = with_results(
        compute_summarized_states(
            numbered, ROUND_KEY, click, _build_round_boards, playing(), split_points
        ),
        win_rule,
    )
    is_unknown = is_game(MINESWEEPER) & (F.size("mines") == 0)
    outcome = F.when(is_unknown, "unknown").otherwise(F.col("outcome"))
    return results.withColumns(
        {"outcome": outcome, "steps": F.when(~is_unknown, F.col("steps"))}
    )


def round_displays(actions: DataFrame) -> DataFrame:
    """Return each round's result and final board as displayed, using the page's own win rule."""
    final_board = F.when(is_game(MINESWEEPER), minesweeper.display_matrix()).otherwise(
        two_seat.position_matrix().cast("array<array<string>>")
    )
    display = F.when(F.col("outcome") != "unknown", final_board).alias("display")
    return replay_rounds(actions, page_rule.announced_step).select(
        *ROUND_KEY, *ROUND_RESULT_COLUMNS, display
    )


def round_times(actions: DataFrame) -> DataFrame:
    """Return the elapsed time and remaining mine count at the end of each minesweeper round.

    The timer runs from the first in-bounds left click to the click that ends the game. In an
    unfinished round it runs until the next round starts or, if there is none, until the visit's last row.
    """
    rounds = replay_rounds(actions).select(
        *ROUND_KEY,
        "game",
        "outcome",
        "opening_seq",
        "first_left_seq",
        "end_seq",
        "last_seq",
        "mines_left",
    )
    is_known = F.col("outcome") != "unknown"
    has_started = is_known & F.col("first_left_seq").isNotNull()
    timer_bounds = {
        "start": F.col("first_left_seq"),
        "stop": F.coalesce("end_seq", "next.opening_seq", "last_seq"),
    }
    timed_rounds = with_successor(rounds, VISIT_KEY, "round_no", "next").filter(
        is_game(MINESWEEPER)
    )
    timestamps = actions.select(*VISIT_KEY, "seq", "ts").distinct()
    for bound, seq in timer_bounds.items():
        join_keys = [*VISIT_KEY, f"{bound}_seq"]
        timed_rounds = null_safe_join(
            timed_rounds.withColumn(f"{bound}_seq", F.when(has_started, seq)),
            timestamps.toDF(*join_keys, f"{bound}_ts"),
            join_keys,
        )
    seconds = F.greatest(
        whole_units(F.col("start_ts"), F.col("stop_ts"), "second"), F.lit(0)
    )
    counters = {"seconds": seconds, "mines_left": F.col("mines_left")}
    counter_columns = (
        F.when(is_known, value).alias(name) for name, value in counters.items()
    )
    return timed_rounds.select(
        *ROUND_KEY, "outcome", "start_seq", "stop_seq", *counter_columns
    )


def diff_rounds(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rounds that differ between two ``replay_rounds`` results, matched on visit and ``opening_seq``."""
    match_keys = [*VISIT_KEY, "opening_seq"]
    sides = ("old", "new")
    old, new = (
        rounds.select(*match_keys, F.struct(*ROUND_RESULT_COLUMNS).alias(side))
        for side, rounds in zip(sides, (old, new))
    )
    combined = old.unionByName(new, allowMissingColumns=True)
    paired = combined.groupBy(*match_keys).agg(
        *(F.max(side).alias(side) for side in sides)
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    result_columns = (
        F.col(side)[name].alias(f"{side}_{name}")
        for side in sides
        for name in ROUND_RESULT_COLUMNS
    )
    return paired.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *match_keys, change_type.alias("change"), *result_columns
    )


def _build_round_boards(numbered: DataFrame, more: Sequence[Column]) -> DataFrame:
    """Build one row per round with its board configuration, mines and the extra aggregates in ``more``."""
    config_columns = {
        name: _page_setting(name) for name in PAGE_BOARD_CONFIGS[FIRST_GAME]
    }
    opens_round = F.col("opens_round")
    seq = F.col("seq")
    is_left_on_board = (F.col("kind") == LEFT) & on_board(F.col("r"), F.col("c"))
    rounds = (
        numbered.withColumns(config_columns)
        .groupBy(*ROUND_KEY, "game")
        .agg(
            F.first(F.when(opens_round, F.col("mine_offsets")), ignorenulls=True).alias(
                "mines"
            ),
            F.min(F.when(opens_round, seq)).alias("opening_seq"),
            F.min(F.when(is_left_on_board, seq)).alias("first_left_seq"),
            F.max(seq).alias("last_seq"),
            *more,
        )
    )
    return with_costly_columns(
        rounds.withColumns(config_columns),
        mines=offsets_to_cell_indexes(F.col("mines")),
    )


def _page_setting(name: str) -> Column:
    values = [PAGE_BOARD_CONFIGS[game][name] for game in GAMES]
    return F.map_from_arrays(F.lit(list(GAMES)), F.lit(values))[F.col("game")].cast(
        "long"
    )
