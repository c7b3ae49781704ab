"""Predict the probability that a covered cell adjacent to the first few hints contains a mine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.functions.arrays import empty_array, flat_map, let
from seqgrid.games.boards import (
    BOARD_KEY,
    column_of,
    count_neighbors,
    is_valid_cell,
    n_cells,
    row_of,
    neighbor_indexes,
)
from seqgrid.games.minesweeper import first_left_clicks
from seqgrid.models.logistic import fit_logistic_regression
from seqgrid.plans.scratch import reliable_checkpoint, materialize
from seqgrid.plans.shapes import with_costly_columns

_FEATURES = (
    "proved_safe",
    "proved_mine",
    "highest_share",
    "lowest_share",
    "n_open_hints",
    "density",
)


def predict_frontier_mine_risk(
    clicks: DataFrame, boards: DataFrame, is_training: Column, n_visible: int
) -> DataFrame:
    """Predict ``p_mine`` for the covered neighbours of the first ``n_visible`` safe cells clicked on each board.

    Boards with fewer such cells are skipped. ``is_training`` selects the training boards, and
    predictions are returned for the rest. Features depend on mine locations only through the visible hints.
    """
    safe_clicks = first_left_clicks(clicks, boards).filter(
        ~F.array_contains("mines", F.col("spot"))
    )
    revealed_boards = (
        safe_clicks.groupBy(
            *BOARD_KEY,
            "height",
            "width",
            "mine_count",
            "mines",
            is_training.alias("is_training"),
        )
        .agg(
            F.slice(
                F.sort_array(F.collect_list(F.struct("seq", "spot"))).spot, 1, n_visible
            ).alias("visible")
        )
        .filter(F.size("visible") == n_visible)
    )

    def compute_hint(spot: Column) -> Column:
        covered = F.array_except(
            F.filter(
                F.array(*neighbor_indexes(spot)),
                lambda neighbor: is_valid_cell(neighbor),
            ),
            "visible",
        )
        return _build_hint(count_neighbors(spot, F.col("mines")), covered)

    states = with_costly_columns(
        revealed_boards, hints=F.transform("visible", compute_hint)
    )
    states = with_costly_columns(
        states,
        edge=F.array_distinct(F.flatten("hints.cells")),
        _deduced=propagate_constraints(F.col("hints")),
    )
    states = states.drop("hints").select("*", "_deduced.*")

    examples = materialize(
        states.select(
            *BOARD_KEY, "is_training", F.inline(F.transform("edge", _build_example))
        )
    )
    training_counts = reliable_checkpoint(
        examples.filter("is_training").groupBy(*_FEATURES, "is_mine").count()
    )
    mine_probability = fit_logistic_regression(
        training_counts, _FEATURES, "is_mine", F.col("count")
    )
    return examples.filter(~F.col("is_training")).select(
        *BOARD_KEY, "r", "c", "is_mine", mine_probability.alias("p_mine")
    )


def propagate_constraints(hints: Column) -> Column:
    """Return the unresolved ``hints`` and the ``proved_mines``, given structs of ``lacking`` and ``cells``.

    A hint is resolved when its cells are all safe or all mines. Each iteration removes those cells from
    every hint. Any iteration that changes the state eliminates a hint, so one per hint reaches the fixed point.
    """

    def build_state(unresolved_hints: Column, proved_mines: Column) -> Column:
        return F.struct(
            unresolved_hints.alias("hints"), proved_mines.alias("proved_mines")
        )

    def is_resolved(hint: Column) -> Column:
        return (hint.lacking == 0) | (hint.lacking == F.size(hint.cells))

    def eliminate_cells(state: Column, cells: Column, mines: Column) -> Column:
        def reduce_hint(hint: Column) -> Column:
            return _build_hint(
                hint.lacking - F.size(F.array_intersect(hint.cells, mines)),
                F.array_except(hint.cells, cells),
            )

        unresolved_hints = F.filter(state.hints, lambda hint: ~is_resolved(hint))
        return build_state(
            F.transform(unresolved_hints, reduce_hint),
            F.array_union(state.proved_mines, mines),
        )

    def propagate_once(state: Column, _: Column) -> Column:
        resolved = F.filter(state.hints, is_resolved)
        mines = flat_map(
            F.filter(resolved, lambda hint: hint.lacking > 0), lambda hint: hint.cells
        )
        next_state = let(
            F.array(F.flatten(resolved.cells), mines),
            lambda deduced: eliminate_cells(state, deduced[0], deduced[1]),
        )
        return F.when(F.exists(state.hints, is_resolved), next_state).otherwise(state)

    return F.aggregate(hints, build_state(hints, empty_array("bigint")), propagate_once)


def _build_hint(remaining_mines: Column, cells: Column) -> Column:
    """Build a hint struct from its unresolved cells and the number of mines remaining among them."""
    return F.struct(remaining_mines.alias("lacking"), cells.alias("cells"))


def _build_example(spot: Column) -> Column:
    def build_row(mine_ratios: Column) -> Column:
        proved_mine = F.array_contains("proved_mines", spot)
        return F.struct(
            row_of(spot).alias("r"),
            column_of(spot).alias("c"),
            F.array_contains("mines", spot).alias("is_mine"),
            ((F.size(mine_ratios) == 0) & ~proved_mine).alias("proved_safe"),
            proved_mine.alias("proved_mine"),
            F.coalesce(F.array_max(mine_ratios), F.lit(0.0)).alias("highest_share"),
            F.coalesce(F.array_min(mine_ratios), F.lit(0.0)).alias("lowest_share"),
            F.size(mine_ratios).alias("n_open_hints"),
            (F.col("mine_count") / n_cells()).alias("density"),
        )

    unresolved_hints = F.filter(
        "hints", lambda hint: F.array_contains(hint.cells, spot)
    )
    return let(
        F.transform(unresolved_hints, lambda hint: hint.lacking / F.size(hint.cells)),
        build_row,
    )
