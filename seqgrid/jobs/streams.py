"""Incremental streaming jobs. Each processes new data since its last run with the same ``output_dir``, then stops.

To run a job continuously, call ``start`` on the ``LiveTable`` that ``seqgrid.streaming`` returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.games.boards import (
    BOARD_KEY,
    MINESWEEPER,
    RIGHT,
    TWO_SEAT_GAMES,
    filter_in_bounds_clicks,
)
from seqgrid.games.minesweeper import flag_limits
from seqgrid.jobs.claims import (
    CELL_KEY,
    GRID_KEY,
    WINNING_RUN_LENGTH,
    filter_valid_claims,
)
from seqgrid.jobs.user_events import STEP_BUDGET, USER_KEY, is_event_type
from seqgrid.plans.ranges import KeyLookup
from seqgrid.sources.boards import read_boards, read_boards_with_mines
from seqgrid.sources.streams import read_stream
from seqgrid.sources.tables import output_path
from seqgrid.streaming import games, operators

IDLE_TIMEOUT = "30 minutes"
CLICK_KEY = (*BOARD_KEY, "seq")


def stream_first_write_wins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the first claim of each cell."""
    job_dir = output_path(spark, output_dir, "stream_first_write_wins")
    claims = filter_valid_claims(read_stream(spark, data_dir, "grid_claims", job_dir))
    claims = claims.select(*CELL_KEY, "seq", "label", "player_id")
    return operators.stream_first_write_wins(
        claims, CELL_KEY, "seq", job_dir
    ).catch_up()


def stream_first_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per grid when its claims first form a line of four."""
    job_dir = output_path(spark, output_dir, "stream_first_run")
    claims = read_stream(spark, data_dir, "grid_claims", job_dir)
    return operators.stream_first_run(
        claims, GRID_KEY, "label", "seq", WINNING_RUN_LENGTH, job_dir
    ).catch_up()


def stream_session_outcome(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each user session once it ends in a purchase, ends in an error or reaches the three-step limit."""
    job_dir = output_path(spark, output_dir, "stream_session_outcome")
    order_by = ["event_id", "event_type"]
    return operators.stream_session_outcome(
        read_stream(spark, data_dir, "events", job_dir, arrival="ts").select(
            *USER_KEY, *order_by
        ),
        USER_KEY,
        order_by,
        is_reset=is_event_type("signup"),
        is_success=is_event_type("purchase"),
        is_failure=is_event_type("error"),
        budget=STEP_BUDGET,
        folder=job_dir,
    ).catch_up()


def stream_capped_toggle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or reject each flag toggle, capping active flags at the board's mine count."""
    job_dir = output_path(spark, output_dir, "stream_capped_toggle")
    boards = read_boards(spark, data_dir, [MINESWEEPER])
    decisions = operators.stream_capped_toggle(
        read_stream(spark, data_dir, "cell_events", job_dir).filter(
            F.col("button") == RIGHT
        ),
        BOARD_KEY,
        "seq",
        ["r", "c"],
        flag_limits(boards),
        job_dir,
        screen=lambda clicks: filter_in_bounds_clicks(
            clicks, KeyLookup(clicks.select(*BOARD_KEY)).near(boards)
        ),
    )
    return decisions.catch_up()


def stream_mark_game_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish gravity and tictactoe wins and draws."""
    job_dir = output_path(spark, output_dir, "stream_mark_game_results")
    clicks = read_stream(spark, data_dir, "cell_events", job_dir)
    return games.stream_two_player_results(
        clicks, read_boards(spark, data_dir, TWO_SEAT_GAMES), job_dir
    ).catch_up()


def stream_minesweeper_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish minesweeper wins and losses, evaluated against the stored mine layouts."""
    job_dir = output_path(spark, output_dir, "stream_minesweeper_results")
    clicks = read_stream(spark, data_dir, "cell_events", job_dir)
    return games.stream_minesweeper_results(
        clicks, read_boards_with_mines(spark, data_dir), job_dir
    ).catch_up()


def stream_visit_rounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each round of a page visit once a restart or a game switch closes it."""
    job_dir = output_path(spark, output_dir, "stream_visit_rounds")
    return games.stream_closed_rounds(
        read_stream(spark, data_dir, "page_actions", job_dir), job_dir
    ).catch_up()


def stream_click_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of clicks, flag clicks and out-of-bounds clicks for each game."""
    job_dir = output_path(spark, output_dir, "stream_click_activity")
    clicks = read_stream(spark, data_dir, "cell_events", job_dir).drop("player_id")
    activity = games.stream_hourly_activity(
        clicks, read_boards(spark, data_dir), job_dir
    )
    return activity.without_repeats(CLICK_KEY, "received_at").catch_up()


def stream_idle_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each player's clicks with a 30-minute inactivity timeout."""
    job_dir = output_path(spark, output_dir, "stream_idle_sessions")
    signed_in = read_stream(spark, data_dir, "cell_events", job_dir).filter(
        F.col("player_id").isNotNull()
    )
    clicks = signed_in.select(*CLICK_KEY, "received_at", "player_id", "ts")
    sessions = operators.stream_idle_sessions(
        clicks, ["player_id"], "ts", IDLE_TIMEOUT, job_dir
    )
    return sessions.without_repeats(CLICK_KEY, "received_at").catch_up()
