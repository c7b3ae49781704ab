"""Set similarity joins using MinHash locality-sensitive hashing (LSH) to avoid all-pairs comparison."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqgrid.functions.scalars import bit_mask
from seqgrid.operators.arguments import require_at_least
from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import (
    null_safe_join,
    register_pickle_by_value,
    repartition_by_keys,
)

register_pickle_by_value(__name__)

_SETS_PER_BLOCK = 1_000


def similar_sets(
    df: DataFrame,
    keys: Sequence[str],
    set_id: str,
    items: str,
    threshold: float,
    miss_rate: float = 0.005,
    band_length: int = 8,
) -> DataFrame:
    """Find pairs of sets with matching keys whose Jaccard similarity is at least ``threshold``.

    ``set_id`` must be unique and ``items`` must be an array of distinct values; deduplicate identical
    sets first. Returns the keys, ``id_a`` and ``id_b`` (with ``id_a < id_b``), and the exact
    ``similarity``. Candidates come from MinHash LSH, so the false negative rate is ``miss_rate`` at
    the threshold and much lower for more similar pairs. There are no false positives.

    Whether a pair is found depends only on its two sets and the arguments. ``band_length`` is the
    number of hashes per band: longer bands reduce collisions between unrelated sets but require
    more bands.
    """
    require_at_least(1, band_length=band_length)
    if not 0 < threshold < 1 or not 0 < miss_rate < 1:
        raise ValueError(
            f"threshold and miss_rate must lie between 0 and 1, got {threshold} and {miss_rate}"
        )
    sets = materialize(
        df.where(F.size(items) > 0).select(
            *keys, F.col(set_id).alias("id"), F.col(items).alias("items")
        )
    )
    n_bands = math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_length)))

    pairs = _candidate_pairs(
        _assign_lsh_buckets(sets, keys, n_bands, band_length), threshold
    )
    pairs = null_safe_join(
        pairs,
        sets.withColumnsRenamed({"id": "id_a", "items": "items_a"}),
        ["id_a"],
        "inner",
    )
    pairs = null_safe_join(
        pairs,
        sets.withColumnsRenamed({"id": "id_b", "items": "items_b"}),
        [*keys, "id_b"],
        "inner",
    )
    intersection_size = F.size(F.array_intersect("items_a", "items_b"))
    similarity = intersection_size / (
        F.size("items_a") + F.size("items_b") - intersection_size
    )
    return pairs.select(*keys, "id_a", "id_b", similarity.alias("similarity")).where(
        F.col("similarity") >= threshold
    )


def _assign_lsh_buckets(
    sets: DataFrame, keys: Sequence[str], n_bands: int, band_length: int
) -> DataFrame:
    """Return one row per set and band, with its ``bucket``, ``size`` and a 64-bit XOR ``sketch`` of its items."""

    @F.pandas_udf("array<bigint>")
    def compute_buckets(hashes: pd.Series) -> pd.Series:
        return _band_hashes(hashes, n_bands, band_length)

    hashed = repartition_by_keys(sets, ["id"]).select(
        "id", F.transform("items", lambda item: F.xxhash64(*keys, item)).alias("hashes")
    )
    sketch = F.aggregate(
        "hashes",
        F.lit(0).cast("long"),
        lambda acc, item: acc.bitwiseXOR(bit_mask(item)),
    )
    signatures = hashed.select(
        "id",
        F.size("hashes").alias("size"),
        sketch.alias("sketch"),
        compute_buckets("hashes").alias("bucket"),
    )
    return materialize(signatures).withColumn("bucket", F.explode("bucket"))


def _candidate_pairs(bucketed_sets: DataFrame, threshold: float) -> DataFrame:
    """Return pairs that share an LSH bucket and pass the size and sketch filters.

    Both filters use lower bounds on the symmetric difference, so they add no false negatives. Large
    buckets are salted into blocks, which separate tasks compare against the full bucket.
    """
    n_blocks = F.ceil(F.col("count") / _SETS_PER_BLOCK).alias("n_blocks")
    shared_buckets = (
        bucketed_sets.groupBy("bucket")
        .count()
        .where(F.col("count") > 1)
        .select("bucket", n_blocks)
    )
    bucketed_sets = materialize(
        null_safe_join(bucketed_sets, shared_buckets, ["bucket"], "inner")
    )
    a = repartition_by_keys(
        bucketed_sets.withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks")),
        ["bucket", "block"],
    ).alias("a")
    b = bucketed_sets.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    ).alias("b")

    min_difference = F.greatest(
        F.abs(F.col("a.size") - F.col("b.size")),
        F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch"))),
    )
    total_size = F.col("a.size") + F.col("b.size")
    may_be_similar = (total_size - min_difference) / (
        total_size + min_difference
    ) >= threshold
    pairs = a.join(b.hint("merge"), ["bucket", "block"]).where(
        (F.col("a.id") < F.col("b.id")) & may_be_similar
    )
    return pairs.select(
        F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")
    ).distinct()


def _band_hashes(sets: pd.Series, n_bands: int, band_length: int) -> pd.Series:
    """Compute one hash per band, the sum of its MinHash values, for each non-empty array of item hashes."""
    item_hashes = np.concatenate(sets.tolist()).view(np.uint64)
    offsets = np.cumsum([0, *map(len, sets)])[:-1]
    multipliers = (
        np.random.default_rng(0).integers(
            1 << 63, size=(n_bands, band_length, 1), dtype=np.uint64
        )
        * 2
        + 1
    )
    bands = [
        np.minimum.reduceat(item_hashes * band, offsets, axis=1).sum(axis=0)
        for band in multipliers
    ]
    return pd.Series(list(np.stack(bands, axis=1).view(np.int64)))
