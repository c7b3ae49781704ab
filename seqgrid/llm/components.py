"""Group near duplicates by computing connected components over the edges from a similarity join."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqgrid.llm.ordering import materialize_with_rank
from seqgrid.llm.tokens import mix64
from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import null_safe_join, register_pickle_by_value

register_pickle_by_value(__name__)

TASK_LINKS_SETTING = "spark.seqgrid.taskLinks"
DEFAULT_TASK_LINKS = 500_000


def union_trees(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the trees of each ``a[i]`` and ``b[i]`` in place. ``roots`` maps each index to the lowest in its tree."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_component_ids(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the lowest id among the rows whose ``node`` is reachable over the ``a``-``b`` edges.

    Each iteration sorts the edges, splits them into batches of at most ``spark.seqgrid.taskLinks``
    and contracts every batch into stars around randomly chosen hubs. Each node is then remapped to
    its hub with the lowest ``priority`` value. This eliminates at least a constant fraction of the
    nodes, and usually almost all of them.
    """
    max_edges_per_task = int(
        df.sparkSession.conf.get(TASK_LINKS_SETTING, str(DEFAULT_TASK_LINKS))
    )
    roots = None
    for seed in count():
        canonical_edges = edges.filter(F.col("a") != F.col("b")).select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges, n_edges = materialize_with_rank(canonical_edges.distinct(), ["a", "b"])
        stars = materialize(
            _contract_to_stars(
                edges.withColumn("batch", F.expr(f"rank div {max_edges_per_task}")),
                seed,
            )
        )
        node_mapping = stars.groupBy("node").agg(
            F.min_by("hub", "priority").alias("root")
        )
        roots = materialize(
            node_mapping if roots is None else _remap_nodes(roots, "root", node_mapping)
        )
        if n_edges <= max_edges_per_task:
            break
        edges = _remap_nodes(
            _remap_nodes(
                stars.select(F.col("node").alias("a"), F.col("hub").alias("b")),
                "a",
                node_mapping,
            ),
            "b",
            node_mapping,
        )

    with_roots = _remap_nodes(df.withColumn("root", F.col("node")), "root", roots)
    return null_safe_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min(id_column).alias("component_id")),
        ["root"],
    ).drop("root")


def _contract_to_stars(edges: DataFrame, seed: int) -> DataFrame:
    def contract_batch(batch: pa.Table) -> pa.Table:
        endpoints = np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()])
        hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(
            np.int64
        )
        priorities, first_indexes, inverse_indexes = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        hubs = np.arange(len(first_indexes))
        union_trees(hubs, *inverse_indexes.reshape(2, -1))
        return pa.table(
            {
                "node": endpoints[first_indexes],
                "hub": endpoints[first_indexes][hubs],
                "priority": priorities[hubs],
            }
        )

    return edges.groupBy("batch").applyInArrow(
        contract_batch, "node bigint, hub bigint, priority bigint"
    )


def _remap_nodes(df: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    targets = node_mapping.select(
        F.col("node").alias(column), F.col("root").alias("_target")
    )
    return (
        null_safe_join(df, targets, [column])
        .withColumn(column, F.coalesce("_target", column))
        .drop("_target")
    )
