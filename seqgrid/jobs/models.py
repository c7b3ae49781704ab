"""Machine learning jobs. Game models train on the first three weeks of logs and predict on the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.functions.times import midnight
from seqgrid.games.boards import BOARD_KEY, GRAVITY, MINESWEEPER
from seqgrid.games.mine_logic import classify_reveals
from seqgrid.games.minesweeper import classify_clicks, play_minesweeper
from seqgrid.models import gravity, habits
from seqgrid.models.mine_risk import predict_frontier_mine_risk
from seqgrid.sources.boards import (
    read_clicks,
    read_boards_with_mines,
    read_two_player_games,
)
from seqgrid.sources.tables import read_table

TRAINING_END_DATE = date(2025, 3, 24)
MIN_CLICKS_PER_PLAYER = 20


def win_probability_model(
    spark: SparkSession, data_dir: str, training_ends: date = TRAINING_END_DATE
) -> DataFrame:
    """Predict from the first six moves whether the first player will win a gravity game."""
    games = read_two_player_games(spark, data_dir, [GRAVITY])
    return gravity.predict_first_player_win(
        games, _opened_before(training_ends), n_moves=6
    )


def next_move_model(
    spark: SparkSession, data_dir: str, training_ends: date = TRAINING_END_DATE
) -> DataFrame:
    """Predict which column a human player chooses next in a gravity game."""
    return gravity.predict_next_columns(
        read_two_player_games(spark, data_dir, [GRAVITY]), _opened_before(training_ends)
    )


def mine_risk_model(
    spark: SparkSession, data_dir: str, training_ends: date = TRAINING_END_DATE
) -> DataFrame:
    """Use a board's first ten hints to predict the mine probability of each adjacent unrevealed cell."""
    clicks = read_table(spark, data_dir, "cell_events")
    boards = read_boards_with_mines(spark, data_dir)
    return predict_frontier_mine_risk(
        clicks, boards, _opened_before(training_ends), n_visible=10
    )


def bot_player_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bot classifier on the click behavior of labeled accounts and score all active players."""
    clicks_with_gaps = habits.with_click_gaps(
        read_table(spark, data_dir, "cell_events")
    )
    return habits.predict_bot_probability(
        clicks_with_gaps, read_table(spark, data_dir, "players"), MIN_CLICKS_PER_PLAYER
    )


def play_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four play styles by click timing, flag usage and repeated clicks."""
    clicks_with_gaps = habits.with_click_gaps(
        read_table(spark, data_dir, "cell_events")
    )
    return habits.cluster_play_styles(
        clicks_with_gaps, n_styles=4, min_pairs=MIN_CLICKS_PER_PLAYER
    )


def unusual_play_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank minesweeper players whose guesses and timing suggest that they can see the hidden mines."""
    clicks, split_points = read_clicks(spark, data_dir, [MINESWEEPER])
    boards = read_boards_with_mines(spark, data_dir)
    reveal_clicks = classify_clicks(clicks, boards, split_points).filter(
        F.col("verdict").isin("revealed", "hit_mine")
    )
    reveals_with_gaps = habits.with_click_gaps(clicks, split_points).join(
        reveal_clicks, [*BOARD_KEY, "seq"], "left_semi"
    )
    suspects = habits.rank_suspects(
        classify_reveals(play_minesweeper(clicks, boards, split_points)),
        reveals_with_gaps,
    )
    return suspects.join(
        read_table(spark, data_dir, "players").select("player_id", "handle"),
        "player_id",
        "left",
    )


def _opened_before(day: date) -> Column:
    return F.col("opened_at") < midnight(day)
