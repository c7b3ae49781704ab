"""Detection of missed wins and missed blocks in two-player games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqgrid.functions.arrays import let
from seqgrid.games import lines
from seqgrid.games.boards import BOARD_KEY, label_at_step
from seqgrid.plans.shapes import with_costly_columns


def with_winning_cells(games: DataFrame) -> DataFrame:
    """Explode replayed boards into one row per move, with its ``step``, ``spot`` and the winning cells before it.

    ``wins`` lists the indexes of the cells where the current player would have won, and ``threats``
    lists those where the opponent would have.
    """
    moves_before_win = F.slice(
        "spots", 1, F.col("steps") - (F.col("outcome") == "win").cast("int")
    )
    moves = with_costly_columns(
        games, _chances=let(moves_before_win, lines.winning_chances)
    ).select("*", F.posexplode("spots").alias("_index", "spot"))
    step = F.col("_index").cast("long") + 1
    seat = F.col("_index") % 2
    chances = F.col("_chances")
    return moves.withColumns(
        {
            "step": step,
            "wins": lines.winning_cells(chances, seat, step),
            "threats": lines.winning_cells(chances, 1 - seat, step),
        }
    ).drop("_index", "_chances")


def find_mistakes(games: DataFrame) -> DataFrame:
    """Return moves that missed an immediate win or, if there was none, failed to block an immediate threat."""
    could_win = F.size("wins") > 0
    played_cell = F.col("spot")
    target_cells = F.when(could_win, F.col("wins")).otherwise(F.col("threats"))
    return (
        with_winning_cells(games)
        .filter(
            (F.size(target_cells) > 0) & ~F.array_contains(target_cells, played_cell)
        )
        .select(
            *BOARD_KEY,
            "step",
            label_at_step(F.col("step")).alias("label"),
            F.when(could_win, "missed_win").otherwise("missed_block").alias("mistake"),
            F.size(target_cells).cast("long").alias("n_cells"),
        )
    )
