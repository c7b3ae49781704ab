"""Streaming queries for game results, rounds and hourly activity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqgrid.functions.times import hour_start
from seqgrid.games.boards import BOARD_KEY, LEFT, RIGHT, on_board
from seqgrid.games.minesweeper import play_minesweeper
from seqgrid.games.two_seat import play_two_seat
from seqgrid.games.visits import FIRST_GAME, VISIT_KEY, number_rounds, summarize_rounds
from seqgrid.operators.sequences import with_successor
from seqgrid.plans.ranges import KeyLookup
from seqgrid.streaming.live import (
    STARTS_AT_COLUMN,
    LiveTable,
    build_keyed_schema,
    maintain_decisions,
    maintain_episodes,
    maintain_totals,
)


def stream_two_player_results(
    clicks: DataFrame, boards: DataFrame, output_dir: str
) -> LiveTable:
    """Maintain a table of won and drawn games for a static table of two-player boards."""
    placements = clicks.filter(F.col("button") == LEFT).select(
        *BOARD_KEY, "seq", "button", "r", "c"
    )
    result_ddl = (
        "game string, outcome string, winner bigint, steps bigint, end_seq bigint"
    )
    return _stream_finished_games(
        placements, boards, play_two_seat, result_ddl, output_dir
    )


def stream_minesweeper_results(
    clicks: DataFrame, boards: DataFrame, output_dir: str
) -> LiveTable:
    """Maintain a table of won and lost games for a static table of minesweeper boards with their mines."""
    game_clicks = clicks.filter(F.col("button").isin(LEFT, RIGHT)).select(
        *BOARD_KEY, "seq", "button", "r", "c", "ts"
    )
    result_ddl = "outcome string, revealed bigint, mines_left bigint, end_seq bigint, seconds bigint"
    return _stream_finished_games(
        game_clicks, boards, play_minesweeper, result_ddl, output_dir
    )


def stream_closed_rounds(actions: DataFrame, output_dir: str) -> LiveTable:
    """Maintain a table of each visit's rounds that were closed by a restart or a game switch."""
    actions = actions.select(*VISIT_KEY, "seq", "kind", "tab")
    schema = build_keyed_schema(
        actions,
        [*VISIT_KEY, F.col("seq").alias(STARTS_AT_COLUMN)],
        "round_no bigint, game string, closed_by string, first_seq bigint, last_seq bigint, n_actions bigint",
    )

    def compute_closed_rounds(df: DataFrame) -> DataFrame:
        # Null out the kind of the base round's first action so that replaying it does not start a new round.
        resumed_actions = df.select(
            *VISIT_KEY,
            "seq",
            "tab",
            F.when(
                ~F.col("seq").eqNullSafe(F.col("base.first_seq")), F.col("kind")
            ).alias("kind"),
            F.coalesce("base.game", F.lit(FIRST_GAME)).alias("base_game"),
            F.coalesce("base.round_no", F.lit(0)).alias("base_no"),
        )
        numbered_actions = number_rounds(resumed_actions, first_game=F.col("base_game"))
        rounds = summarize_rounds(
            numbered_actions.withColumn(
                "round_no", F.col("base_no") + F.col("round_no")
            )
        )
        closed_rounds = with_successor(rounds, VISIT_KEY, "round_no", "next").filter(
            F.col("next").isNotNull()
        )
        return closed_rounds.withColumns(
            {"closed_by": F.col("next.opened_by"), STARTS_AT_COLUMN: F.col("first_seq")}
        )

    return maintain_episodes(
        actions,
        VISIT_KEY,
        F.col("seq"),
        "round_no",
        schema,
        compute_closed_rounds,
        output_dir,
    )


def stream_hourly_activity(
    clicks: DataFrame, boards: DataFrame, output_dir: str
) -> LiveTable:
    """Maintain counts of clicks, flag clicks and off-board clicks per game and hour. Rows are not deduplicated."""
    r, c = F.col("r"), F.col("c")
    is_off_board = (
        r.isNull() | c.isNull() | (F.col("game").isNotNull() & ~on_board(r, c))
    )
    metric_conditions = {
        "n_events": F.lit(True),
        "n_flags": F.col("button") == RIGHT,
        "n_off_board": is_off_board,
    }
    agg_exprs = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in metric_conditions.items()
    ]

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate per cell so that repeated clicks from a stuck button add only a few rows to the join.
        cell_counts = batch_df.groupBy(
            *BOARD_KEY, hour_start(F.col("ts")).alias("hour_start"), "button", r, c
        ).count()
        game = F.coalesce("game", F.lit("unknown")).alias("game")
        pruned_boards = KeyLookup(batch_df.select(*BOARD_KEY)).near(boards)
        return (
            cell_counts.join(pruned_boards, "board_id", "left")
            .groupBy(game, "hour_start")
            .agg(*agg_exprs)
        )

    schema = "game string, hour_start timestamp_ntz, n_events bigint, n_flags bigint, n_off_board bigint"
    return maintain_totals(
        clicks, ["game", "hour_start"], schema, aggregate_batch, output_dir
    )


def _stream_finished_games(
    clicks: DataFrame,
    boards: DataFrame,
    replay_fn: Callable[[DataFrame, DataFrame], DataFrame],
    result_ddl: str,
    output_dir: str,
) -> LiveTable:
    def compute_finished_games(
        click_history: DataFrame, pending_boards: DataFrame
    ) -> DataFrame:
        return replay_fn(click_history, pending_boards).filter(
            F.col("outcome") != "open"
        )

    schema = build_keyed_schema(clicks, BOARD_KEY, result_ddl)
    return maintain_decisions(
        clicks,
        BOARD_KEY,
        "seq",
        "end_seq",
        schema,
        compute_finished_games,
        output_dir,
        subjects=boards,
    )
