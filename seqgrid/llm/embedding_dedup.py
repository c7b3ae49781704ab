"""Find near-duplicate embeddings with an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with a cosine similarity of at least ``t`` are at most ``epsilon = sqrt(2 - 2t)`` apart,
as are their projections onto the leading principal axes. Vectors are sorted by their cell in a grid
of width epsilon. Intervals of the sorted sequence are joined recursively, and interval pairs whose
bounding boxes are more than epsilon apart are pruned.

Spark joins handle the recursion down to blocks that fit in one task. Each task splits its blocks into
small tiles, compares them in double precision and returns neighbour counts and a spanning forest
instead of all pairs.

The result is always exact, but pruning depends on the data. It is effective when the leading axes
spread the vectors over several cells, and negligible when the variance is similar in all directions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.llm.components import union_trees, with_component_ids
from seqgrid.llm.ordering import materialize_with_rank
from seqgrid.operators.arguments import require_at_least
from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import (
    null_safe_join,
    register_pickle_by_value,
    repartition_by_keys,
    with_costly_columns,
)

register_pickle_by_value(__name__)

_INTERVALS_PER_SPLIT = 16
_TILE_ROWS = 256
# Tolerance that keeps projection rounding errors from pruning a matching pair.
_ROUNDING_MARGIN = 1e-6


def embedding_groups(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector: str = "embedding",
    grid_dimensions: int = 8,
    block_values: int = 1 << 22,
) -> DataFrame:
    """Group near-duplicate vectors, returning the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their cosine similarity is at least ``threshold``. ``n_links`` is the number
    of other rows linked directly, ``component_id`` is the lowest id in the connected component, and
    ``kept`` flags the rows with that id.

    Vectors that are null, empty or all zero, or that contain a null or non-finite value, are never
    linked. Vectors of different lengths are not linked to each other. Duplicate rows are all returned
    and are linked to each other. ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input produces an empty result.

    ``block_values`` (the maximum number of vector elements per block) and ``grid_dimensions`` only
    affect performance.
    """
    require_at_least(1, grid_dimensions=grid_dimensions, block_values=block_values)
    if not -1 <= threshold <= 1:
        raise ValueError(f"threshold must lie between -1 and 1, got {threshold!r}")
    rows = vectors.select(
        F.col(id_column).alias("id"),
        F.when(_is_valid_vector(vector), F.col(vector)).alias("vector"),
    )
    distinct_vectors = materialize(
        rows.dropna(subset="vector").groupBy("vector").agg(F.count("*").alias("copies"))
    )

    sorted_vectors, n_blocks = _sort_by_grid(
        distinct_vectors, _epsilon(threshold), grid_dimensions, block_values
    )
    blocks_by_pair = _candidate_block_pairs(
        sorted_vectors, n_blocks, _epsilon(threshold), grid_dimensions
    ).select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    matches = materialize(
        repartition_by_keys(
            sorted_vectors.join(materialize(blocks_by_pair), "block"), ["a", "b"]
        )
        .groupBy("a", "b", F.size("vector"))
        .applyInArrow(
            lambda table: _join_blocks(table, threshold),
            "node bigint, root bigint, n_near bigint",
        )
    )

    neighbour_counts = matches.groupBy("node").agg(F.sum("n_near").alias("n_near"))
    nodes = sorted_vectors.select("vector", "node", "copies").join(
        neighbour_counts, "node", "left"
    )
    n_links = F.coalesce("n_near", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    members = materialize(
        null_safe_join(rows, nodes, ["vector"]).select(
            "id", "node", n_links.alias("n_links")
        )
    )
    edges = matches.select("node", "root").toDF("a", "b")
    return (
        with_component_ids(members.filter(F.col("n_links") > 0), "id", edges)
        .unionByName(
            members.filter(F.col("n_links") == 0).withColumn(
                "component_id", F.col("id")
            )
        )
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
        .select(F.col("id").alias(id_column), "n_links", "component_id", "kept")
    )


def _is_valid_vector(vector: str) -> Column:
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _epsilon(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold) + _ROUNDING_MARGIN


def _sort_by_grid(
    distinct_vectors: DataFrame, epsilon: float, n_axes: int, block_values: int
) -> tuple[DataFrame, int]:
    """Add each vector's projected ``point``, grid-order rank ``node`` and ``block``. Also return the block count."""
    dim = (
        distinct_vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
        or 1
    )
    axes = distinct_vectors.sparkSession.sparkContext.broadcast(
        _principal_axes(distinct_vectors, dim, n_axes)
    )

    @F.arrow_udf("array<double>")
    def projection_udf(vectors: pa.Array) -> pa.Array:
        points = np.zeros((len(vectors), n_axes))
        lengths = pc.list_value_length(vectors).to_numpy()
        for length in np.unique(lengths):
            unit_vectors = _normalize_rows(vectors.filter(lengths == length))
            points[lengths == length] = unit_vectors[:, :dim] @ axes.value[:length]
        # Round so that the sort order stays the same if a task is retried on a different CPU.
        return pa.ListArray.from_arrays(
            np.arange(0, points.size + 1, n_axes), points.round(9).ravel()
        )

    cell = F.transform("point", lambda coordinate: F.floor(coordinate / epsilon))
    projected = with_costly_columns(
        distinct_vectors, point=projection_udf("vector")
    ).withColumn("cell", cell)
    sorted_vectors, n_vectors = materialize_with_rank(projected, ["cell", "point"])
    # Each vector is shuffled once per neighbouring block, so use the largest blocks that still keep all tasks busy.
    n_tasks = int(
        distinct_vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_rows = max(
        1, min(block_values // dim, math.ceil(n_vectors / math.isqrt(2 * n_tasks)))
    )
    with_blocks = sorted_vectors.withColumn(
        "block", F.expr(f"rank div {block_rows}")
    ).withColumnRenamed("rank", "node")
    return with_blocks.drop("cell"), math.ceil(n_vectors / block_rows)


def _principal_axes(distinct_vectors: DataFrame, dim: int, n_axes: int) -> np.ndarray:
    """Return the leading principal axes of the vectors of length ``dim`` as columns, zero-padded to ``n_axes``."""

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.pad(
                _normalize_rows(batch["vector"]), [(0, 0), (1, 0)], constant_values=1
            )
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "moment": moments.ravel()}
        )

    same_dim_vectors = distinct_vectors.select("vector").filter(F.size("vector") == dim)
    totals = (
        same_dim_vectors.mapInArrow(accumulate_moments, "cell bigint, moment double")
        .groupBy("cell")
        .agg(F.sum("moment"))
        .toArrow()
    )
    moments = np.zeros((dim + 1, dim + 1))
    moments.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    count = max(1, moments[0, 0])
    sums = moments[0, 1:]
    leading_axes = np.linalg.eigh(
        moments[1:, 1:] - np.outer(sums, sums) / count
    ).eigenvectors[:, ::-1][:, :n_axes]
    return np.pad(leading_axes, [(0, 0), (0, n_axes - leading_axes.shape[1])])


def _candidate_block_pairs(
    sorted_vectors: DataFrame, n_blocks: int, epsilon: float, n_axes: int
) -> DataFrame:
    """Return the block pairs ``a <= b`` whose bounding boxes are within ``epsilon``, using a recursive self-join."""
    coordinates = [F.col("point")[axis] for axis in range(n_axes)]
    corners = [
        F.array(*map(F.min, coordinates)).alias("low"),
        F.array(*map(F.max, coordinates)).alias("high"),
    ]
    block_corners = materialize(sorted_vectors.groupBy("block").agg(*corners)).select(
        "block", F.explode(F.array("low", "high")).alias("point")
    )

    def squared_gap(axis: int) -> Column:
        low_a, high_a, low_b, high_b = (
            F.col(name)[axis] for name in ("low_a", "high_a", "low_b", "high_b")
        )
        return F.greatest(low_a - high_b, low_b - high_a, F.lit(0.0)) ** 2

    def find_interval_pairs(width: int) -> DataFrame:
        if width >= n_blocks:
            return (
                sorted_vectors.sparkSession.range(0, 1, numPartitions=1)
                .select("id", "id")
                .toDF("a", "b")
            )
        boxes = block_corners.groupBy(F.expr(f"block div {width}").alias("part")).agg(
            *corners
        )
        boxes = boxes.select(F.expr(f"part div {_INTERVALS_PER_SPLIT}"), "*")
        pairs = find_interval_pairs(width * _INTERVALS_PER_SPLIT)
        for side in "ab":
            pairs = pairs.join(
                boxes.toDF(side, f"part_{side}", f"low_{side}", f"high_{side}"), side
            )
        is_within_epsilon = sum(map(squared_gap, range(n_axes))) <= epsilon**2
        return (
            pairs.filter((F.col("part_a") <= F.col("part_b")) & is_within_epsilon)
            .select("part_a", "part_b")
            .toDF("a", "b")
        )

    return find_interval_pairs(1)


def _join_blocks(table: pa.Table, threshold: float) -> pa.Table:
    """Join two blocks, or self-join one, and return each linked vector's neighbour count and union-find root."""
    table = table.sort_by("node")
    node, block, copies = (
        table[name].to_numpy() for name in ("node", "block", "copies")
    )
    unit_vectors = _normalize_rows(table["vector"])
    left, right = (
        range(*np.searchsorted(block, table[side][0].as_py() + np.arange(2)))
        for side in "ab"
    )

    neighbour_counts = np.zeros(len(node), np.int64)
    roots = np.arange(len(node))
    for a, b in _candidate_tile_pairs(
        _to_matrix(table["point"]), left, right, _epsilon(threshold)
    ):
        is_linked = unit_vectors[a] @ unit_vectors[b].T >= threshold
        if a == b:
            is_linked = np.triu(is_linked, 1)
        if is_linked.any():
            neighbour_counts[a] += is_linked @ copies[b]
            neighbour_counts[b] += copies[a] @ is_linked
            offsets_a, offsets_b = np.nonzero(is_linked & (roots[a, None] != roots[b]))
            union_trees(roots, a.start + offsets_a, b.start + offsets_b)
    return pa.table(
        {"node": node, "root": node[roots], "n_near": neighbour_counts}
    ).filter(neighbour_counts > 0)


def _candidate_tile_pairs(
    points: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two intervals of ``points`` and yield the tile pairs that may contain matches."""
    get_bounding_box = cache(partial(_bounding_box, points))
    stack = [(left, right)] if left and right else []
    while stack:
        a, b = stack.pop()
        (low_a, high_a), (low_b, high_b) = get_bounding_box(a), get_bounding_box(b)
        if (
            np.linalg.norm(np.maximum(low_a - high_b, low_b - high_a).clip(min=0))
            > epsilon
        ):
            continue
        if max(len(a), len(b)) <= _TILE_ROWS:
            yield slice(a.start, a.stop), slice(b.start, b.stop)
        else:
            stack += [
                (x, y)
                for x in _split_interval(a)
                for y in _split_interval(b)
                if x.start <= y.start
            ]


def _bounding_box(points: np.ndarray, interval: range) -> tuple[np.ndarray, np.ndarray]:
    interval_points = points[interval.start : interval.stop]
    return interval_points.min(axis=0), interval_points.max(axis=0)


def _split_interval(interval: range) -> list[range]:
    middle = len(interval) // 2
    return (
        [interval]
        if len(interval) <= _TILE_ROWS
        else [interval[:middle], interval[middle:]]
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(list_array)
        .cast(pa.float64())
        .to_numpy()
        .reshape(len(list_array), -1)
    )


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = _to_matrix(vectors)
    # Scaling by a power of two is exact and prevents overflow and underflow when squaring.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
