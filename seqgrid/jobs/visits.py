"""Jobs that analyse page visits from the page action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqgrid.functions.scalars import null_as_false
from seqgrid.games import visits
from seqgrid.games.visits import ROUND_KEY, ROUND_RESULT_COLUMNS, VISIT_KEY
from seqgrid.operators import sequences, sessions
from seqgrid.sources.tables import publish_table, read_table


def visit_rounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each visit into rounds at restarts and game switches, and write the round summaries."""
    numbered = visits.number_rounds(
        read_table(spark, data_dir, "page_actions").select(
            *VISIT_KEY, "seq", "kind", "tab"
        )
    )
    return publish_table(visits.summarize_rounds(numbered), output_dir, "visit_rounds")


def visit_round_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay every round of every visit and write the results partitioned by game."""
    results = visits.replay_rounds(read_table(spark, data_dir, "page_actions"))
    return publish_table(
        results.select(*ROUND_KEY, *ROUND_RESULT_COLUMNS),
        output_dir,
        "visit_round_results",
        ["game"],
    )


def visit_round_displays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the final board and result displayed by the page for each round of a visit."""
    displays = visits.round_displays(read_table(spark, data_dir, "page_actions"))
    return publish_table(displays, output_dir, "visit_round_displays")


def visit_round_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final timer value in seconds and remaining mine count for each minesweeper round of a visit."""
    return visits.round_times(read_table(spark, data_dir, "page_actions"))


def game_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition matrix from each game and outcome to the next game played or an exit."""
    results = visits.replay_rounds(read_table(spark, data_dir, "page_actions"))
    next_game = F.coalesce("next.game", F.lit("exit")).alias("next_game")
    counts = (
        sequences.with_successor(
            results.select(*ROUND_KEY, "game", "outcome"), VISIT_KEY, "round_no", "next"
        )
        .groupBy("game", "outcome", next_game)
        .agg(F.count("*").alias("n_rounds"))
    )
    return counts.withColumn(
        "share",
        F.col("n_rounds")
        / F.sum("n_rounds").over(Window.partitionBy("game", "outcome")),
    )


def until_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's actions up to and including its first restart."""
    actions = read_table(spark, data_dir, "page_actions").select(
        *VISIT_KEY,
        "seq",
        "ts",
        "kind",
        "r",
        "c",
        null_as_false(F.col("kind") == "restart").alias("is_terminal"),
    )
    return sequences.until_terminal(
        actions, VISIT_KEY, "seq", F.col("kind") == "restart"
    ).distinct()


def sessionize_on_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's actions across all visits, starting a new session at every page load and restart."""
    order_by = ["ts", *VISIT_KEY, "seq"]
    actions = read_table(spark, data_dir, "page_actions").select(
        "player_id", *order_by, F.col("kind").isin("load", "restart").alias("is_reset")
    )
    sessionized = sessions.sessionize_on_reset(
        actions, ["player_id"], order_by, F.col("is_reset")
    )
    return sessionized.select(*VISIT_KEY, "seq", "player_id", "session_no")
