"""Statistics on the move sequences and positions of replayed two-player games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.functions.arrays import let, scan
from seqgrid.functions.scalars import distinct_sketch, integer_divide
from seqgrid.games.boards import (
    BOARD_KEY,
    column_of,
    label_at_step,
    n_cells,
    cell_index_to_offset,
    row_of,
    cell_index_at,
)
from seqgrid.games.two_seat import outcome_counts
from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import (
    null_safe_join,
    repartition_by_keys,
    with_costly_columns,
)

EMPTY_CELL = "."

_JOINS_PER_STAGE = 6
_OUTCOME_COUNTS = ("n_boards", "n_first", "n_second", "n_draw", "n_open")


def count_openings(games: DataFrame, max_depth: int) -> DataFrame:
    """Count boards and their outcomes by opening sequence, formatted like ``7:4 6:4``."""
    moves = F.transform(
        F.slice("spots", 1, max_depth),
        lambda cell: F.concat_ws(":", row_of(cell), column_of(cell)),
    )
    depth = F.col("_index").cast("long") + 1
    return (
        with_costly_columns(games, _moves=moves)
        .select("*", F.posexplode("_moves").alias("_index", "_move"))
        .groupBy(
            "config_id",
            F.array_join(F.slice("_moves", 1, depth), " ").alias("opening"),
            depth.alias("depth"),
        )
        .agg(*outcome_counts())
    )


def find_duplicate_games(games: DataFrame) -> DataFrame:
    """Return finished boards whose move sequence matches another board's, exactly or mirrored left to right."""
    mirrored = F.transform(
        "spots",
        lambda cell: cell_index_at(row_of(cell), F.col("width") - 1 - column_of(cell)),
    )
    finished = materialize(
        games.filter(F.col("outcome") != "open").select(
            *BOARD_KEY,
            "config_id",
            "opened_at",
            "steps",
            F.least("spots", mirrored).alias("_course"),
        )
    )
    groups = finished.groupBy("config_id", "_course").agg(
        F.min_by("board_id", F.struct("opened_at", "board_id")).alias("first_board_id"),
        F.count("*").alias("group_size"),
    )
    duplicates = null_safe_join(
        finished,
        groups.filter(F.col("group_size") > 1),
        ["config_id", "_course"],
        "inner",
    )
    return duplicates.select(*BOARD_KEY, "first_board_id", "group_size", "steps")


def estimate_distinct_positions(games: DataFrame) -> DataFrame:
    """Count boards and estimate the number of distinct positions per configuration and step.

    Positions are fingerprinted with Zobrist hashing, the XOR of one hash per piece. The fingerprint
    is independent of move order, and its cost does not depend on board size.
    """
    piece_hashes = F.transform("spots", lambda cell, index: F.xxhash64(cell, index % 2))
    fingerprints = let(
        piece_hashes,
        lambda hashes: scan(
            hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
        ),
    )
    estimate = F.hll_sketch_estimate(distinct_sketch("_fingerprint"))
    return (
        games.select(
            "config_id", F.posexplode(fingerprints).alias("step", "_fingerprint")
        )
        .filter(F.col("step") > 0)
        .groupBy("config_id", F.col("step").cast("long").alias("step"))
        .agg(
            F.count("*").alias("n_boards"),
            F.least(estimate, F.count("*")).alias("n_positions"),
        )
    )


def position_frequencies(games: DataFrame) -> DataFrame:
    """Count boards and outcomes per tictactoe position, treating rotations and reflections as equivalent.

    Raw positions are pre-aggregated so the eight symmetries are computed once per distinct position.
    """
    positions = games.select(
        "*", F.posexplode(position_texts()).alias("pieces", "position")
    ).filter(F.col("pieces") > 0)
    position_counts = positions.groupBy("config_id", "width", "position", "pieces").agg(
        *outcome_counts()
    )
    canonical = let(F.split("position", ""), _canonical_position)
    return (
        repartition_by_keys(position_counts, ["position"])
        .groupBy(
            "config_id",
            canonical.alias("position"),
            F.col("pieces").cast("long").alias("pieces"),
        )
        .agg(*(F.sum(name).alias(name) for name in _OUTCOME_COUNTS))
    )


def position_values(games: DataFrame) -> DataFrame:
    """Compute the minimax score of each position in the finished tictactoe games.

    Only observed moves are considered. The score is 1 if the first player wins, -1 if the second
    does and 0 for a draw. A position with one successor inherits that successor's score, so scores
    are propagated backward only through *forks*: positions with more than one observed successor.
    """
    position_key = ["config_id", "position"]
    result = F.coalesce(1 - 2 * F.col("winner"), F.lit(0)).alias("result")
    finished = games.filter(F.col("outcome") != "open")
    sequences = finished.select(
        "config_id", "game", "height", "width", "spots", result
    ).distinct()
    sequences = with_costly_columns(
        repartition_by_keys(sequences, ["spots"]), _texts=position_texts()
    )
    transitions = materialize(
        sequences.select(
            "*", F.posexplode("_texts").alias("pieces", "position")
        ).select(
            *position_key,
            "pieces",
            "result",
            F.col("spots").alias("course"),
            F.get("_texts", F.col("pieces") + 1).alias("successor"),
        )
    )
    positions = materialize(
        transitions.groupBy(*position_key, "pieces").agg(
            F.count_distinct("successor").alias("n_successors"),
            F.first(F.struct("course", "result")).alias("example"),
        )
    )

    forks = positions.filter(F.col("n_successors") > 1)
    forks_by_sequence = materialize(
        transitions.join(forks.select(*position_key), position_key)
        .groupBy("config_id", "course", "result")
        .agg(
            F.sort_array(F.collect_list(F.struct("pieces", "position"))).alias("forks")
        )
    )
    scores = _score_forks(forks_by_sequence).withColumnRenamed(
        "position", "deciding_fork"
    )

    # All games through a position share the same moves until the next fork, so any of them can be used to find it.
    remaining_forks = F.filter("forks", lambda fork: fork.pieces >= F.col("pieces"))
    with_forks = positions.select("*", "example.*").join(
        forks_by_sequence.drop("result"), ["config_id", "course"], "left"
    )
    scored = null_safe_join(
        with_forks.withColumn("deciding_fork", F.get(remaining_forks, 0).position),
        scores,
        ["config_id", "deciding_fork"],
    )
    return scored.select(
        *position_key, "n_successors", F.coalesce("score", "result").alias("score")
    )


def position_texts() -> Column:
    """Encode the empty board and the position after each move as row-major strings of label digits and ``.``."""

    def encode_move(cell: Column, index: Column) -> Column:
        char_pos = (cell_index_to_offset(cell) + 1).cast("int")
        return F.struct(
            char_pos.alias("place"),
            label_at_step(index + 1).cast("string").alias("label"),
        )

    empty_board = F.repeat(F.lit(EMPTY_CELL), n_cells().cast("int"))
    return let(
        F.transform("spots", encode_move),
        lambda moves: scan(
            moves,
            empty_board,
            lambda text, move: F.overlay(text, move.label, move.place),
        ),
    )


def _score_forks(forks_by_sequence: DataFrame) -> DataFrame:
    """Run minimax over the forks. Each iteration resolves at least one more level, in descending piece count."""
    next_fork = F.get("forks", F.col("_index") + 1).position
    edges = materialize(
        forks_by_sequence.select("*", F.posexplode("forks").alias("_index", "fork"))
        .select(
            "config_id",
            "fork.*",
            next_fork.alias("following"),
            F.when(next_fork.isNull(), F.col("result")).alias("result"),
        )
        .distinct()
    )
    edge_score = F.coalesce("result", "score")
    best_score = (
        F.when(F.col("pieces") % 2 == 0, F.max(edge_score))
        .otherwise(F.min(edge_score))
        .alias("score")
    )
    n_levels = (
        edges.groupBy("config_id")
        .agg(F.count_distinct("pieces").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        or 0
    )

    scores = edges.select(
        "config_id", "position", F.col("result").alias("score")
    ).limit(0)
    for iteration in range(n_levels):
        if iteration and iteration % _JOINS_PER_STAGE == 0:
            scores = materialize(scores)
        joined = null_safe_join(
            edges,
            scores.withColumnRenamed("position", "following"),
            ["config_id", "following"],
        )
        scores = (
            joined.groupBy("config_id", "position", "pieces")
            .agg(best_score)
            .drop("pieces")
        )
    return scores


def _canonical_position(cells: Column) -> Column:
    """Return the smallest string among the eight rotations and reflections of a square board's cell array."""
    size = F.col("width")
    last = size * size - 1
    # Each symmetry traverses the board from one corner, along one of the two edges that meet there.
    corners = [
        (F.lit(0), 1, size),
        (size - 1, -1, size),
        (last - size + 1, 1, -size),
        (last, -1, -size),
    ]
    traversals = [
        F.array(corner, F.lit(inner_stride), F.lit(outer_stride))
        for corner, horizontal, vertical in corners
        for inner_stride, outer_stride in (
            (horizontal, vertical),
            (vertical, horizontal),
        )
    ]

    def encode_board(traversal: Column) -> Column:
        return F.array_join(
            F.transform(
                cells,
                lambda _, n: cells[
                    traversal[0]
                    + n % size * traversal[1]
                    + integer_divide(n, size) * traversal[2]
                ],
            ),
            "",
        )

    return F.array_min(F.transform(F.array(*traversals), encode_board))
