"""Validation of saved games. Each save stores its board in the nested array column ``matrix``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.functions.arrays import empty_array, flat_map, let
from seqgrid.functions.scalars import null_as_false
from seqgrid.games.boards import (
    GRAVITY,
    TWO_SEAT_GAMES,
    first_label,
    is_game,
    label_at_step,
    n_cells,
    offset_to_cell_index,
)
from seqgrid.games.lines import has_line
from seqgrid.plans.shapes import with_costly_columns


def audit_saves(saves: DataFrame, configs: DataFrame) -> DataFrame:
    """Validate each save, adding its ``pieces`` count and a ``status``: the first failed check, or ``ok``."""
    matrix = F.col("matrix")
    labels = F.col("_labels")
    n_pieces = F.size("_labels").cast("long")
    non_null_values = F.coalesce(
        F.array_compact(F.flatten(F.array_compact(matrix))), empty_array("bigint")
    )

    def has_floating_piece(row: Column, r: Column) -> Column:
        above_gap = F.zip_with(
            row,
            F.get(matrix, r + 1),
            lambda cell, below: cell.isNotNull() & below.isNull(),
        )
        return null_as_false(F.array_contains(above_gap, True))

    has_valid_shape = (F.size(matrix) == F.col("height")) & F.forall(
        matrix, lambda row: F.size(row) == F.col("width")
    )
    n_second_player = F.size(F.array_remove(labels, first_label()))
    counters_match = (F.col("counters.steps") == n_pieces) & (
        F.col("counters.turn") == label_at_step(n_pieces + 1)
    )
    status = (
        F.when(~null_as_false(is_game(*TWO_SEAT_GAMES)), "bad_config")
        .when(~null_as_false(has_valid_shape), "bad_shape")
        .when(
            F.exists(
                labels, lambda label: ~label.between(first_label(), first_label() + 1)
            ),
            "bad_label",
        )
        .when(
            is_game(GRAVITY)
            & F.array_contains(F.transform(matrix, has_floating_piece), True),
            "floating",
        )
        .when(~(n_pieces - 2 * n_second_player).between(0, 1), "bad_balance")
        .when(~null_as_false(counters_match), "bad_counters")
        .otherwise("ok")
    )
    enriched_saves = with_costly_columns(
        saves.join(configs, "config_id", "left"), _labels=non_null_values
    )
    return enriched_saves.select(
        *saves.columns, status.alias("status"), n_pieces.alias("pieces")
    )


def evaluate_saves(saves: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``winner`` to well-formed saves that are already joined to their configuration.

    A position is ``impossible`` if the player to move already has a winning line, since play stops at a win.
    """

    def cells_for_label(label: Column) -> Column:
        cells = F.transform(
            F.flatten("matrix"),
            lambda value, offset: F.when(value == label, offset_to_cell_index(offset)),
        )
        return F.array_compact(cells)

    last_player = label_at_step(F.col("pieces") + 2)
    next_player = label_at_step(F.col("pieces") + 1)
    outcome = (
        F.when(let(cells_for_label(next_player), has_line), "impossible")
        .when(let(cells_for_label(last_player), has_line), "win")
        .when(F.col("pieces") == n_cells(), "draw")
        .otherwise("open")
    )
    evaluated_saves = with_costly_columns(saves, outcome=outcome)
    return evaluated_saves.withColumn(
        "winner", F.when(F.col("outcome") == "win", last_player)
    )


def encode_pieces(matrix: Column) -> Column:
    """Encode the non-null values of a possibly malformed matrix as ``r:c:label`` strings in row-major order."""

    def encode_row(row: Column, r: Column) -> Column:
        encoded = F.transform(
            row,
            lambda label, c: F.when(label.isNotNull(), F.concat_ws(":", r, c, label)),
        )
        return F.coalesce(F.array_compact(encoded), empty_array("string"))

    return flat_map(matrix, encode_row)
