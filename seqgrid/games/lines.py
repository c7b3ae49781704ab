"""Line and win detection for two-player boards, as expressions over an array of moves.

``spots`` always holds the cell indexes of the moves in play order, so seats alternate and a move's
step is its 1-based array position. The expressions read the board's ``run_length`` and dimensions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from seqgrid.functions.arrays import flat_map, let
from seqgrid.games.boards import GRAVITY, is_game, is_valid_cell, row_stride


def line_strides() -> dict[str, Column]:
    """Return the index difference between adjacent cells along each axis."""
    return {
        "row": F.lit(1).cast("long"),
        "col": row_stride(),
        "diag": row_stride() + 1,
        "anti": row_stride() - 1,
    }


def cells_for_seat(spots: Column, seat: Column) -> Column:
    """Return the cells occupied by ``seat``: 0 for the first player, 1 for the second."""
    return F.filter(spots, lambda _, index: index % 2 == seat)


def needs_support(cell: Column) -> Column:
    """Check whether a cell is playable only once the cell below it is occupied."""
    return is_game(GRAVITY) & (cell < (F.col("height") - 1) * row_stride())


def arm_length(pieces: Column, cell: Column, stride: Column) -> Column:
    """Count the consecutive pieces next to a cell in one direction, capped at ``run_length - 1``."""
    limit = F.col("run_length")
    stop_distances = F.filter(
        F.sequence(F.lit(1), limit),
        lambda n: (n == limit) | ~F.array_contains(pieces, cell + n * stride),
    )
    return F.array_min(stop_distances) - 1


def has_line(pieces: Column) -> Column:
    """Check whether ``pieces`` contains a line of ``run_length`` consecutive cells."""

    def is_line_start(start: Column, stride: Column) -> Column:
        line = F.sequence(start + (F.col("run_length") - 1) * stride, start, -stride)
        return F.forall(line, lambda cell: F.array_contains(pieces, cell))

    strides = F.array(*line_strides().values())
    return F.exists(
        pieces,
        lambda start: F.exists(strides, lambda stride: is_line_start(start, stride)),
    )


def winning_step(spots: Column) -> Column:
    """Return the first step at which a seat completes a line of ``run_length`` cells, or null."""

    def find_completion_steps(_: Column, pieces: Column, shape: Column) -> Column:
        starts = F.filter(
            pieces,
            lambda start: F.forall(
                shape, lambda offset: F.array_contains(pieces, start + offset)
            ),
        )
        return F.transform(
            starts,
            lambda start: F.array_max(
                F.transform(
                    shape, lambda offset: F.array_position(spots, start + offset)
                )
            ),
        )

    return F.array_min(_flat_map_seats_and_shapes(spots, find_completion_steps))


def winning_chances(spots: Column) -> Column:
    """Find the threats (immediate winning moves) for each seat in a move sequence with no winner.

    Returns structs of ``seat``, ``spot``, ``first_step`` and ``last_step``. Throughout that inclusive
    step range, the cell was playable and would have completed a line for that seat. A cell can
    appear more than once.
    """

    def build_threat(seat: Column, line: Column, gap: Column) -> Column:
        last_piece_step = F.array_max(
            F.transform(
                F.array_remove(line, gap), lambda cell: F.array_position(spots, cell)
            )
        )
        support_step = F.when(
            needs_support(gap), _step_taken_or_next(spots, gap + row_stride())
        ).otherwise(0)
        return F.struct(
            seat.alias("seat"),
            gap.alias("spot"),
            (F.greatest(last_piece_step, support_step) + 1).alias("first_step"),
            _step_taken_or_next(spots, gap).alias("last_step"),
        )

    def find_threats(seat: Column, pieces: Column, shape: Column) -> Column:
        def find_gaps(line: Column) -> Column:
            return F.filter(line, lambda cell: ~F.array_contains(pieces, cell))

        def can_be_first_piece(cell: Column) -> Column:
            has_next_piece = F.array_contains(pieces, cell + stride) | F.array_contains(
                pieces, cell + 2 * stride
            )
            return has_next_piece | (F.col("run_length") < 3)

        # A line missing one piece starts either at its first piece or at the gap just before it.
        stride = F.coalesce(F.try_element_at(shape, F.lit(-2)), F.lit(0))
        starts = flat_map(
            F.filter(pieces, can_be_first_piece),
            lambda cell: F.array(cell, cell - stride),
        )
        lines = F.transform(
            starts, lambda start: F.transform(shape, lambda offset: start + offset)
        )
        single_gap_lines = F.filter(lines, lambda line: F.size(find_gaps(line)) == 1)
        return F.transform(
            single_gap_lines,
            lambda line: let(
                find_gaps(line)[0], lambda gap: build_threat(seat, line, gap)
            ),
        )

    candidates = _flat_map_seats_and_shapes(spots, find_threats)
    return F.filter(
        candidates,
        lambda threat: is_valid_cell(threat.spot)
        & (threat.first_step <= threat.last_step),
    )


def winning_cells(threats: Column, seat: Column, step: Column) -> Column:
    """Return the distinct cells where ``seat`` could win immediately before move ``step``."""
    active_threats = F.filter(
        threats,
        lambda threat: (threat.seat == seat)
        & step.between(threat.first_step, threat.last_step),
    )
    return F.array_distinct(active_threats.spot)


def _step_taken_or_next(spots: Column, cell: Column) -> Column:
    """Return the step at which a cell was occupied, or the next step if it is still empty."""
    return F.coalesce(
        F.nullif(F.array_position(spots, cell), F.lit(0)), F.size(spots) + 1
    )


def _flat_map_seats_and_shapes(
    spots: Column, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Flat-map ``func(seat, pieces, shape)`` over seats and shapes. A shape is a line's offsets, descending to 0."""
    max_distance = F.col("run_length") - 1
    strides = F.array(*line_strides().values())

    def apply_to_shape(seat: Column, pieces: Column, stride: Column) -> Column:
        return let(
            F.sequence(max_distance * stride, F.lit(0), -stride),
            lambda shape: func(seat, pieces, shape),
        )

    def apply_to_seat(seat: Column) -> Column:
        return let(
            cells_for_seat(spots, seat),
            lambda pieces: flat_map(
                strides, lambda stride: apply_to_shape(seat, pieces, stride)
            ),
        )

    return flat_map(F.lit([0, 1]), apply_to_seat)
