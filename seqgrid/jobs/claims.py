"""Jobs for the open grids, where teams claim cells and the earliest claim determines each cell's owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.operators import grids, masks, regions, runs, sequences
from seqgrid.plans.slices import find_split_points
from seqgrid.sources.tables import read_table

GRID_KEY = ["grid_id"]
CELL_KEY = ["grid_id", "r", "c"]
WINNING_RUN_LENGTH = 4
MASKED_LABEL = -1


def filter_valid_claims(claims: DataFrame) -> DataFrame:
    """Keep claims with non-null coordinates and team label. Invalid claims neither own nor block a cell."""
    return claims.filter(
        F.col("r").isNotNull() & F.col("c").isNotNull() & F.col("label").isNotNull()
    )


def first_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the earliest valid claim for each cell."""
    owners = sequences.first_write_wins(_read_claims(spark, data_dir), CELL_KEY, "seq")
    return owners.select(*CELL_KEY, "seq", "label", "player_id", "received_at")


def round_robin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each grid's accepted claims in order and assign them round-robin to two slots."""
    split_points = find_split_points(_read_claims(spark, data_dir), GRID_KEY, "seq")
    owners = first_write_wins(spark, data_dir).select(*GRID_KEY, "seq")
    return sequences.round_robin(owners, GRID_KEY, "seq", 2, cuts=split_points)


def neighbor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each owned cell's neighbors that belong to team 0."""
    cells = first_write_wins(spark, data_dir).select(
        *CELL_KEY, (F.col("label") == 0).alias("is_marked")
    )
    return grids.neighbor_count(cells, GRID_KEY, F.col("is_marked"))


def grid_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every run of four or more same-team cells along a row, column or diagonal."""
    return runs.grid_runs(
        first_write_wins(spark, data_dir), GRID_KEY, "label", WINNING_RUN_LENGTH
    )


def first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find, for each grid, the earliest claim that completed four in a line."""
    return runs.first_run(
        first_write_wins(spark, data_dir), GRID_KEY, "label", "seq", WINNING_RUN_LENGTH
    )


def open_threats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unclaimed cells where one more claim would give a team four in a line."""
    return runs.open_threats(
        first_write_wins(spark, data_dir), GRID_KEY, "label", WINNING_RUN_LENGTH
    )


def label_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each team's cells, with their sizes and bounding boxes."""
    return regions.label_regions(
        first_write_wins(spark, data_dir), GRID_KEY, "label", "seq"
    )


def distance_to_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owned cell's shortest-path distance to a moderated cell, traversing only owned cells."""
    cells = masks.mark_members(
        first_write_wins(spark, data_dir),
        read_table(spark, data_dir, "grid_masks"),
        CELL_KEY,
    )
    return regions.distance_to_sources(cells, GRID_KEY, F.col("is_member"))


def overlay_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the label to -1 for claims on moderated cells, preserving all rows."""
    claims, mask = (
        read_table(spark, data_dir, table) for table in ("grid_claims", "grid_masks")
    )
    return masks.overlay_values(claims, mask, CELL_KEY, "label", F.lit(MASKED_LABEL))


def _read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_claims(read_table(spark, data_dir, "grid_claims"))
