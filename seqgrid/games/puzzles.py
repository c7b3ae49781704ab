"""Puzzles from played two-player games: positions where the current player can force a win in two moves."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqgrid.games.boards import GRAVITY, is_game, label_at_step, cell_index_to_offset
from seqgrid.games.positions import EMPTY_CELL, position_texts
from seqgrid.plans.shapes import register_pickle_by_value, with_costly_columns

register_pickle_by_value(__name__)


def find_forced_wins(games: DataFrame) -> DataFrame:
    """Return one row per configuration and replayed position with a forced win in two but no immediate win.

    A solution is a move after which the opponent can move but cannot win, and every reply lets the
    player win on the next turn. ``solutions`` holds the offsets of these moves. ``n_boards`` counts the
    boards on which a move was made from the position, and ``n_solved`` those on which it was a solution.

    Positions are solved within the existing partitions of ``games``, so only puzzles are shuffled.
    """
    index = F.col("_index")
    position_key = ["config_id", "game", "width", "run_length", "position", "label"]
    # A player with fewer pieces than this cannot complete a line in two moves.
    has_enough_pieces = index >= 2 * (F.col("run_length") - 2)
    candidates = (
        games.select("*", F.posexplode(position_texts()).alias("_index", "position"))
        .filter(has_enough_pieces & (index < F.col("steps")))
        .withColumns(
            {
                "label": label_at_step(index + 1),
                "move": cell_index_to_offset(F.get("spots", index)),
            }
        )
        .select(*position_key, "move")
    )

    solve_udf = F.arrow_udf(_solve_positions, "array<bigint>")
    solutions = solve_udf(
        "position",
        F.col("label").cast("string"),
        "width",
        "run_length",
        is_game(GRAVITY),
    )
    is_solved = F.array_contains("solutions", F.col("move"))
    return (
        with_costly_columns(candidates, solutions=solutions)
        .filter(F.size("solutions") > 0)
        .groupBy(*position_key, "solutions")
        .agg(F.count("*").alias("n_boards"), F.count_if(is_solved).alias("n_solved"))
        .select("config_id", "position", "label", "solutions", "n_boards", "n_solved")
    )


def _solve_positions(
    texts: pa.Array,
    movers: pa.Array,
    widths: pa.Array,
    runs: pa.Array,
    stacks: pa.Array,
) -> pa.Array:
    """Solve an Arrow batch of positions, memoizing results so duplicates in the batch are solved only once."""
    columns = (column.to_pylist() for column in (texts, movers, widths, runs, stacks))
    return pa.array(map(cache(_solve_position), *columns), pa.list_(pa.int64()))


def _solve_position(
    text: str, mover: str, width: int, run_length: int, is_stacked: bool
) -> list[int]:
    """Return the solution offsets for one position. Cell sets are bitboards with one bit per cell index."""
    stride = width + 1
    bitboards = {mover: 0, EMPTY_CELL: 0, "other": 0}
    for offset, label in enumerate(text):
        bitboards[label if label in bitboards else "other"] |= (
            1 << offset + offset // width
        )
    own_pieces, empty, opponent_pieces = bitboards.values()

    def legal_moves(empty: int) -> int:
        return empty & ~(empty >> stride) if is_stacked else empty

    def iter_gaps(pieces: int) -> Iterator[int]:
        """Yield the empty-cell mask of each line filled by ``pieces`` except for one or two empty cells."""
        for step in (1, stride - 1, stride, stride + 1):
            # Bitboards of the start cells of lines missing zero, one or two pieces so far.
            complete, missing_one, missing_two = -1, 0, 0
            line_mask = 0
            for n in range(run_length):
                occupied = pieces >> n * step
                free = empty >> n * step
                missing_two = (missing_two & occupied) | (missing_one & free)
                missing_one = (missing_one & occupied) | (complete & free)
                complete &= occupied
                line_mask |= 1 << n * step
            for start in _iter_set_bits(missing_one | missing_two):
                yield (start * line_mask) & empty

    def forces_win(move: int) -> bool:
        replies = legal_moves(empty ^ move)
        wins = _completing_cells(own_gaps, move)
        if not (
            replies
            and wins
            and all(
                legal_moves(empty ^ move ^ reply) & wins
                for reply in _iter_set_bits(replies)
            )
        ):
            return False
        return not replies & _completing_cells(iter_gaps(opponent_pieces))

    own_gaps = list(iter_gaps(own_pieces))
    if not own_gaps or legal_moves(empty) & _completing_cells(own_gaps):
        return []
    solution_cells = (
        move.bit_length() - 1
        for move in _iter_set_bits(legal_moves(empty))
        if forces_win(move)
    )
    return [cell - cell // stride for cell in solution_cells]


def _completing_cells(gaps: Iterable[int], move: int = 0) -> int:
    """Return a bitboard of the cells that each complete a line after the same player makes ``move``."""
    return sum(
        {remaining for gap in gaps if (remaining := gap & ~move).bit_count() == 1}
    )


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield bits & -bits
        bits &= bits - 1
