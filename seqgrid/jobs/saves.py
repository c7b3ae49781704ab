"""Jobs that validate and analyse saved boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.games.boards import TICTACTOE, is_game
from seqgrid.games.saves import audit_saves, evaluate_saves, encode_pieces
from seqgrid.operators import grids, runs
from seqgrid.operators.similarity import similar_sets
from seqgrid.plans.shapes import with_costly_columns
from seqgrid.sources.tables import publish_table, read_table

MIN_SIMILARITY = 0.8


def saved_board_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate saved boards against the shape, labels, stacking rule and turn order of their game.

    Valid saves are written to ``lane=ok`` and invalid saves, with their status, to ``lane=quarantine``.
    """
    saves = read_table(spark, data_dir, "saved_boards").distinct()
    audited = audit_saves(saves, read_table(spark, data_dir, "board_configs"))
    lane = F.when(F.col("status") == "ok", "ok").otherwise("quarantine")
    published = publish_table(
        audited.withColumn("lane", lane), output_dir, "audited_saves", ["lane"]
    )
    return published.select("save_id", "status", "pieces")


def saved_board_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify valid saves as resumable, won, drawn or unreachable through legal play."""
    configs = read_table(spark, data_dir, "board_configs")
    audited = audit_saves(
        read_table(spark, data_dir, "saved_boards").distinct(), configs
    )
    valid_saves = audited.filter(F.col("status") == "ok").join(configs, "config_id")
    return evaluate_saves(valid_saves).select("save_id", "game", "outcome", "winner")


def explode_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each saved board into one row per cell, including empty cells."""
    saves = (
        read_table(spark, data_dir, "saved_boards")
        .select("save_id", "matrix")
        .distinct()
    )
    return grids.explode_cells(saves, ["save_id"], "matrix", "label")


def complete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every row, column or main diagonal filled by a single label in a saved tictactoe board."""
    configs = read_table(spark, data_dir, "board_configs").filter(is_game(TICTACTOE))
    saves = read_table(spark, data_dir, "saved_boards").join(configs, "config_id")
    cells = grids.explode_cells(
        saves.select("save_id", "height", "matrix").distinct(),
        ["save_id", "height"],
        "matrix",
        "label",
    )
    return runs.complete_lines(cells, ["save_id"], "label", F.col("height"))


def similar_saved_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate pairs of saved boards. Identical positions are deduplicated to the lowest ``save_id``."""
    min_save_id = F.min("save_id").alias("save_id")
    matrices = (
        read_table(spark, data_dir, "saved_boards")
        .groupBy("config_id", "matrix")
        .agg(min_save_id)
    )
    encoded = with_costly_columns(matrices, pieces=encode_pieces(F.col("matrix")))
    positions = encoded.groupBy("config_id", "pieces").agg(min_save_id)
    pairs = similar_sets(positions, ["config_id"], "save_id", "pieces", MIN_SIMILARITY)
    return pairs.select(
        F.col("id_a").alias("save_a"),
        F.col("id_b").alias("save_b"),
        "config_id",
        "similarity",
    )
