"""Jobs that analyse gravity and tictactoe results, moves, positions and mistakes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqgrid.games import mistakes, page_rule, positions, puzzles, two_seat
from seqgrid.games.boards import GRAVITY, TICTACTOE, TWO_SEAT_GAMES, label_at_step
from seqgrid.sources.boards import read_boards, read_clicks, read_two_player_games
from seqgrid.sources.tables import publish_table, read_table

RESULT_COLUMNS = ("board_id", "outcome", "winner", "steps", "end_seq")
OPENING_DEPTH = 4


def gravity_game_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every gravity board as won, drawn or open, and write the results."""
    games = read_two_player_games(spark, data_dir, [GRAVITY])
    return publish_table(
        games.select(*RESULT_COLUMNS), output_dir, "gravity_game_results"
    )


def tictactoe_game_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every tictactoe board, of any size, as won, drawn or open, and write the results."""
    games = read_two_player_games(spark, data_dir, [TICTACTOE])
    return publish_table(
        games.select(*RESULT_COLUMNS), output_dir, "tictactoe_game_results"
    )


def move_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write accepted clicks as numbered moves, and rejected clicks with their rejection reasons.

    The ``lane=moves`` and ``lane=refused`` partitions are written in one pass, and each can be read as a table.
    """
    boards = read_boards(spark, data_dir, TWO_SEAT_GAMES)
    verdicts = two_seat.classify_clicks(
        read_table(spark, data_dir, "cell_events"), boards
    ).drop("config_id")
    lane = F.when(F.col("verdict") == "accepted", "moves").otherwise("refused")
    return publish_table(
        verdicts.withColumn("lane", lane), output_dir, "move_verdicts", ["lane"]
    ).drop("lane")


def click_verdict_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each verdict's share of clicks per configuration, including clicks the page silently ignores."""
    boards = read_boards(spark, data_dir, TWO_SEAT_GAMES)
    counts = (
        two_seat.classify_clicks(read_table(spark, data_dir, "cell_events"), boards)
        .groupBy("config_id", "verdict")
        .agg(
            F.count_distinct("board_id").alias("n_boards"),
            F.count("*").alias("n_clicks"),
        )
    )
    return counts.withColumn(
        "share",
        F.col("n_clicks") / F.sum("n_clicks").over(Window.partitionBy("config_id")),
    )


def mark_game_final_boards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the final position of every board as a nested array, with the label that would move next."""
    boards = read_two_player_games(spark, data_dir, TWO_SEAT_GAMES).select(
        "board_id",
        "game",
        two_seat.position_matrix().alias("matrix"),
        "steps",
        label_at_step(F.col("steps") + 1).alias("turn"),
    )
    return publish_table(boards, output_dir, "mark_game_final_boards", ["game"])


def missed_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find moves that missed an immediate win or failed to block one."""
    return mistakes.find_mistakes(
        read_two_player_games(spark, data_dir, TWO_SEAT_GAMES)
    )


def forced_win_puzzles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the played positions with a forced win in two moves, their solutions and how often players found one."""
    forced_wins = puzzles.find_forced_wins(
        read_two_player_games(spark, data_dir, TWO_SEAT_GAMES)
    )
    return publish_table(forced_wins, output_dir, "forced_win_puzzles")


def overlong_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gravity wins that the page fails to detect because the winning line exceeds the required length."""
    return page_rule.find_undetected_wins(
        read_two_player_games(spark, data_dir, [GRAVITY])
    )


def gravity_page_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gravity results as displayed by the page, which continues the game after an undetected win."""
    clicks, splits = read_clicks(spark, data_dir, [GRAVITY])
    games = two_seat.play_two_seat(
        clicks,
        read_boards(spark, data_dir, [GRAVITY]),
        splits,
        page_rule.announced_step,
    )
    return games.select(*RESULT_COLUMNS)


def opening_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games and outcomes for each opening of up to four moves."""
    return positions.count_openings(
        read_two_player_games(spark, data_dir, TWO_SEAT_GAMES), OPENING_DEPTH
    )


def duplicate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finished games with identical move sequences, which can indicate scripted play."""
    return positions.find_duplicate_games(
        read_two_player_games(spark, data_dir, TWO_SEAT_GAMES)
    )


def approx_distinct_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct positions reached at each move number."""
    return positions.estimate_distinct_positions(
        read_two_player_games(spark, data_dir, TWO_SEAT_GAMES)
    )


def position_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tictactoe positions and their outcomes, treating rotations and reflections as equivalent."""
    return positions.position_frequencies(
        read_two_player_games(spark, data_dir, [TICTACTOE])
    )


def position_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minimax position values from finished tictactoe games, using only observed moves."""
    return positions.position_values(
        read_two_player_games(spark, data_dir, [TICTACTOE])
    )
