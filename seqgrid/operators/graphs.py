"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import null_safe_join


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each ``node`` of the undirected edges ``a``-``b`` to a ``root`` that identifies its component.

    Each key is a separate graph. Uses randomised contraction (Bögeholz, Brand and Todor, 2020):
    each node is replaced by the node with the lowest hash among itself and its neighbours. Each
    iteration removes a constant fraction of the nodes regardless of topology, so even long chains
    need only a logarithmic number of iterations.
    """
    roots = None
    for seed in count():
        endpoints = F.array(
            F.struct(F.col("a").alias("node"), "a", "b"),
            F.struct(F.col("b").alias("node"), "a", "b"),
        )
        min_hash_node = F.when(
            F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b"), F.col("a")
        ).otherwise(F.col("b"))
        representatives = materialize(
            edges.select(*keys, F.inline(endpoints))
            .groupBy(*keys, "node")
            .agg(
                F.min_by(min_hash_node, F.xxhash64(F.lit(seed), min_hash_node)).alias(
                    "root"
                )
            )
        )
        roots = (
            representatives
            if roots is None
            else _remap_nodes(roots, "root", representatives, keys)
        )
        contracted = _remap_nodes(
            _remap_nodes(edges, "a", representatives, keys), "b", representatives, keys
        ).filter(F.col("a") != F.col("b"))
        edges = materialize(
            contracted.select(
                *keys, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
        if edges.isEmpty():
            return roots


def _remap_nodes(
    df: DataFrame, column: str, representatives: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmatched nodes unchanged."""
    mapping = representatives.select(
        *keys, F.col("node").alias(column), F.col("root").alias("_next")
    )
    return (
        null_safe_join(df, mapping, [*keys, column])
        .withColumn(column, F.coalesce("_next", column))
        .drop("_next")
    )
