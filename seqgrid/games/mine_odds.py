"""Mine probability for each unrevealed cell, over all layouts consistent with the visible hints.

Unrevealed cells adjacent to the same hints are interchangeable, so Spark first groups them into
*equivalence classes*. A forward-backward algorithm over each board's classes then weights the layouts.
A state is the remaining mine count of each hint, and its weight is a vector indexed by
the number of mines placed so far.

The states are the particles of a discrete particle filter with optimal resampling (Fearnhead and
Clifford, 2003), which bounds time and memory on any board without biasing the weights. Real games have
far fewer states than particles, in which case the result is exact.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.games.boards import (
    BOARD_KEY,
    column_of,
    count_neighbors,
    neighbor_indexes,
    explode_cells,
)
from seqgrid.plans.shapes import register_pickle_by_value, with_costly_columns

register_pickle_by_value(__name__)

PARTICLES = 16_384


class _TransitionLayer(NamedTuple):
    """Transitions for one class. ``moves`` maps each mine count to source states, target states and weights."""

    index: int
    n_states: int
    moves: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def mine_probabilities(games: DataFrame) -> DataFrame:
    """Compute ``p_mine`` for each unrevealed cell of evaluated boards with exactly ``mine_count`` mines."""

    # Index hints along the board's longer side so that the frontier of each pass spans the shorter side.
    def hint_sort_key(cell: Column) -> Column:
        return F.struct(
            F.when(F.col("width") > F.col("height"), column_of(cell)).alias("column"),
            cell.alias("spot"),
        )

    with_sorted_hints = with_costly_columns(
        games,
        revealed_spots=F.sort_array(F.transform("revealed_spots", hint_sort_key)).spot,
    )
    hint_values = F.transform(
        "revealed_spots", lambda cell: count_neighbors(cell, F.col("mines"))
    )
    visible_boards = with_costly_columns(with_sorted_hints, _shown=hint_values).drop(
        "mines"
    )
    adjacent_hints = F.array(
        *(
            F.array_position("revealed_spots", cell) - 1
            for cell in neighbor_indexes(F.col("spot"))
        )
    )
    board_columns = [*BOARD_KEY, "mine_count", "_shown"]
    classes = (
        explode_cells(visible_boards)
        .where(~F.array_contains("revealed_spots", F.col("spot")))
        .groupBy(*board_columns, F.array_remove(adjacent_hints, -1).alias("hints"))
        .agg(
            F.count("*").alias("size"),
            F.collect_list(F.struct("r", "c")).alias("cells"),
        )
        .groupBy(*board_columns)
        .agg(
            F.sort_array(F.collect_list(F.struct("hints", "size", "cells"))).alias(
                "_class"
            )
        )
    )
    probability_udf = F.pandas_udf(_batch_class_probabilities, "array<double>")
    with_probs = classes.withColumn(
        "p_mine", probability_udf("_class.hints", "_class.size", "_shown", "mine_count")
    )
    per_class = with_probs.select(
        *BOARD_KEY, F.inline(F.arrays_zip("_class", "p_mine"))
    )
    return per_class.select(*BOARD_KEY, F.inline("_class.cells"), "p_mine")


def _batch_class_probabilities(
    hints: pd.Series, sizes: pd.Series, shown: pd.Series, mine_counts: pd.Series
) -> pd.Series:
    probs = [
        compute_class_probabilities(
            [class_hints.tolist() for class_hints in board_hints],
            board_sizes.tolist(),
            hint_values.tolist(),
            n_mines,
        )
        for board_hints, board_sizes, hint_values, n_mines in zip(
            hints, sizes, shown, mine_counts
        )
    ]
    return pd.Series(probs, dtype=object)


def compute_class_probabilities(
    hints: list[list[int]],
    sizes: list[int],
    shown: list[int],
    n_mines: int,
    particles: int = PARTICLES,
) -> list[float]:
    """Return the per-cell mine probability of each class. ``hints`` holds each class's indexes into ``shown``."""
    # Resampling can randomly drop every feasible state. If it does, retry with more particles.
    attempts = (
        _run_particle_filter(hints, sizes, shown, n_mines, particles << attempt)
        for attempt in count()
    )
    layers = next(filter(None, attempts))

    # Checkpoint forward weights at the start of each segment and recompute the rest in the backward pass.
    segment_size = math.isqrt(len(layers))
    forward = accumulate(layers, _propagate_weights, initial=np.eye(1, n_mines + 1))
    checkpoints = [
        (start, weights)
        for start, weights in zip(range(len(layers)), forward)
        if start % segment_size == 0
    ]
    probs = [0.0] * len(sizes)
    next_backward = np.eye(1, n_mines + 1, n_mines)
    while checkpoints:
        start, checkpoint = checkpoints.pop()
        segment = layers[start : start + segment_size]
        for layer, weights in reversed(
            list(
                zip(
                    segment, accumulate(segment, _propagate_weights, initial=checkpoint)
                )
            )
        ):
            backward = np.zeros_like(weights)
            mass = np.zeros(n_mines + 1)
            for n_placed, (src, dst, transition_weights) in layer.moves.items():
                suffix_weights = transition_weights * next_backward[dst, n_placed:]
                backward[src, : n_mines + 1 - n_placed] += suffix_weights
                mass[n_placed] = (
                    weights[src, : n_mines + 1 - n_placed] * suffix_weights
                ).sum()
            probs[layer.index] = min(
                1.0,
                float(mass @ np.arange(n_mines + 1) / mass.sum() / sizes[layer.index]),
            )
            next_backward = backward
    return probs


def _propagate_weights(weights: np.ndarray, layer: _TransitionLayer) -> np.ndarray:
    next_weights = np.zeros((layer.n_states, weights.shape[1]))
    for n_placed, (src, dst, transition_weights) in layer.moves.items():
        next_weights[dst, n_placed:] += (
            transition_weights * weights[src, : weights.shape[1] - n_placed]
        )
    return next_weights


def _run_particle_filter(
    hints: list[list[int]],
    sizes: list[int],
    shown: list[int],
    n_mines: int,
    particles: int,
) -> list[_TransitionLayer]:
    """Return the transitions between retained states for each class, or an empty list if no state is feasible."""
    rng = np.random.default_rng(0)
    density = (n_mines + 0.5) / (sum(sizes) + 1)
    capacity = np.zeros(len(shown), int)
    for class_hints, size in zip(hints, sizes):
        capacity[class_hints] += size
    # Key each state by a random linear hash of its remaining mine counts.
    hint_keys = rng.integers(1 << 63, size=len(shown))
    remaining = np.array([shown], np.int8)
    keys = np.zeros(1, np.int64)
    mass = np.ones(1)
    layers = []
    for index in _min_frontier_order(hints):
        class_hints = hints[index]
        counts = np.arange(min(sizes[index], n_mines) + 1)
        capacity[class_hints] -= sizes[index]
        next_remaining = remaining[:, class_hints] - counts[:, None, None]
        n_placed, src = np.nonzero(
            ((next_remaining >= 0) & (next_remaining <= capacity[class_hints])).all(
                axis=2
            )
        )
        if not len(n_placed):
            return []
        next_keys = keys[src] - n_placed * hint_keys[class_hints].sum()
        keys, first_indexes, dst = np.unique(
            next_keys, return_index=True, return_inverse=True
        )
        transition_weights = _binomial_pmf(sizes[index], density)[n_placed]
        transition_weights /= mass[src] @ transition_weights
        mass = np.bincount(dst, mass[src] * transition_weights)

        factors = _resampling_factors(mass, particles, rng)
        is_retained = factors > 0
        state_ids = np.cumsum(factors > 0, dtype=np.int32) - 1
        transitions = {}
        for n in set(n_placed.tolist()):
            mask = (n_placed == n) & is_retained[dst]
            transitions[n] = (
                src[mask].astype(np.int32),
                state_ids[dst[mask]],
                (transition_weights[mask] * factors[dst[mask]])[:, None],
            )
        layers.append(_TransitionLayer(index, state_ids[-1] + 1, transitions))

        keys = keys[is_retained]
        mass = (mass * factors)[is_retained]
        first_indexes = first_indexes[is_retained]
        remaining = remaining[src[first_indexes]]
        remaining[:, class_hints] = next_remaining[
            n_placed[first_indexes], src[first_indexes]
        ]
    return layers


def _resampling_factors(
    mass: np.ndarray, particles: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a reweighting factor per state with expected value 1. At most ``particles`` factors are positive."""
    if len(mass) <= particles:
        return np.ones(len(mass))
    sorted_mass = np.sort(mass)[::-1]
    thresholds = np.cumsum(sorted_mass[::-1])[::-1][:particles] / np.arange(
        particles, 0, -1
    )
    inclusion_probs = np.minimum(
        1, mass / thresholds[np.argmax(sorted_mass[:particles] <= thresholds)]
    )
    is_sampled = (
        np.diff(np.floor(np.cumsum(inclusion_probs) + rng.random()), prepend=0) > 0
    )
    return np.divide(1, inclusion_probs, out=np.zeros(len(mass)), where=is_sampled)


def _min_frontier_order(hints: list[list[int]]) -> list[int]:
    """Greedily order classes to keep the frontier of partially processed hints small, limiting the state count."""
    unvisited_by_hint = defaultdict(set)
    for index, class_hints in enumerate(hints):
        for hint in class_hints:
            unvisited_by_hint[hint].add(index)
    pending = set(range(len(hints)))
    adjacent = set()
    seen_hints = set()
    order = []
    while pending:
        best = min(
            adjacent or pending,
            key=lambda i: (
                sum(
                    (h not in seen_hints) - 1 / len(unvisited_by_hint[h])
                    for h in hints[i]
                ),
                i,
            ),
        )
        for hint in hints[best]:
            unvisited_by_hint[hint].remove(best)
            adjacent |= unvisited_by_hint[hint]
        seen_hints.update(hints[best])
        pending.remove(best)
        adjacent.discard(best)
        order.append(best)
    return order


def _binomial_pmf(size: int, density: float) -> np.ndarray:
    """Return the binomial PMF. For a fixed mine total, it weights layouts like raw counts but cannot overflow."""
    log_coeffs = (
        math.lgamma(size + 1) - math.lgamma(k + 1) - math.lgamma(size - k + 1)
        for k in range(size + 1)
    )
    return np.exp(
        [
            log_coeff + k * math.log(density) + (size - k) * math.log1p(-density)
            for k, log_coeff in enumerate(log_coeffs)
        ]
    )
