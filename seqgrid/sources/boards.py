"""Readers for boards enriched with their dimensions, mines and game results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seqgrid.games.boards import BOARD_KEY, GAMES, MINESWEEPER, is_game
from seqgrid.games.minesweeper import play_minesweeper, with_mines
from seqgrid.games.results import replay_games
from seqgrid.games.two_seat import play_two_seat
from seqgrid.plans.slices import SplitPoints, find_split_points
from seqgrid.sources.tables import read_table


def read_boards(
    spark: SparkSession, data_dir: str, games: Sequence[str] = GAMES
) -> DataFrame:
    """Read the boards of the given games, joined with their configurations."""
    configs = read_table(spark, data_dir, "board_configs").filter(is_game(*games))
    return read_table(spark, data_dir, "boards").join(configs, "config_id")


def read_boards_with_mines(
    spark: SparkSession, data_dir: str, games: Sequence[str] = (MINESWEEPER,)
) -> DataFrame:
    """Read boards as in ``read_boards``, adding each board's hidden mine positions as ``mines``."""
    draws, configs = (
        read_table(spark, data_dir, table) for table in ("mine_draws", "board_configs")
    )
    return with_mines(read_boards(spark, data_dir, games), draws, configs)


def read_clicks(
    spark: SparkSession, data_dir: str, games: Sequence[str]
) -> tuple[DataFrame, SplitPoints]:
    """Return the clicks for the given games and the split points for boards with very high click counts."""
    clicks = read_table(spark, data_dir, "cell_events")
    game_clicks = clicks.join(
        read_boards(spark, data_dir, games), list(BOARD_KEY), "left_semi"
    )
    return game_clicks, find_split_points(clicks, BOARD_KEY, "seq")


def read_two_player_games(
    spark: SparkSession, data_dir: str, games: Sequence[str]
) -> DataFrame:
    """Read the boards of the given two-player games and compute their results from the click log."""
    clicks, split_points = read_clicks(spark, data_dir, games)
    return play_two_seat(clicks, read_boards(spark, data_dir, games), split_points)


def read_minesweeper_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the minesweeper boards and compute their results from the click log and hidden mines."""
    clicks, split_points = read_clicks(spark, data_dir, [MINESWEEPER])
    return play_minesweeper(
        clicks, read_boards_with_mines(spark, data_dir), split_points
    )


def read_all_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the boards of all supported games and compute their results from the click log."""
    return replay_games(
        read_table(spark, data_dir, "cell_events"),
        read_boards_with_mines(spark, data_dir, GAMES),
    )
