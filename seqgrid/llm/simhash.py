"""Near-duplicate text detection using SimHash fingerprints and a binary trie self-join.

The distinct fingerprints form the leaves of a binary trie. Node pairs are traversed top-down and
pruned once the Hamming distance between their prefixes exceeds the error budget.

Allowing the full budget at the root would produce too many candidate pairs in the upper levels.
Instead, the 64 bits are treated as a ring of ``max_distance + 1`` blocks, with one trie starting at
each block. By the cycle lemma, two fingerprints within the distance differ in fewer than ``j`` bits
of the first ``j`` blocks, for every ``j``, in at least one of those tries. The budget can therefore
start at zero and increase by one per block without missing any match.

Spark joins expand each pair until both nodes fit in a single task, regardless of fingerprint skew.
The tasks complete the traversal locally and return a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.llm.batches import rebatch_by_group
from seqgrid.llm.columns import ROW, pack_row, unpack_row
from seqgrid.llm.components import union_trees, with_component_ids
from seqgrid.operators.arguments import require_at_least
from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import (
    null_safe_join,
    register_pickle_by_value,
    repartition_by_keys,
)

register_pickle_by_value(__name__)

_BITS = 64
_HASH_SEED = 42
_BITS_PER_JOIN = 4
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 14


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a long.

    Text is ASCII-lowercased and tokenized on ASCII whitespace. A bit is set if it is set in more
    than half of the XXH64 hashes of the space-joined shingles, including duplicates. A text shorter
    than ``shingle_words`` words is a single shingle. Null or blank text returns 0.
    """
    require_at_least(1, shingle_words=shingle_words)

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = (_fingerprint(text.as_py() or b"", shingle_words) for text in texts)
        return pa.array(np.fromiter(values, np.int64, len(texts)))

    return compute_fingerprints(text.cast("binary"))


def simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Texts match if their fingerprints are within Hamming distance ``max_distance``, and groups are
    the connected components of the matches. Null and empty texts have fingerprint 0 and are matched
    like any other. Texts are never truncated, and a tied vote leaves a bit unset. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the group is null. Other columns are
    ignored, and empty input returns no rows.
    """
    fingerprints = docs.select(
        F.col(id_column).alias("id"),
        simhash(F.col(text_column), shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(
        materialize(fingerprints), max_distance
    ).withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per ``simhash_groups`` group, keeping the row with the minimum id.

    This also holds for duplicate rows and for duplicate or null ids: a hash of the text breaks ties.
    All columns pass through unchanged, regardless of their names.
    """
    rows = pack_row(docs, id=F.col(id_column), checksum=F.xxhash64(text_column))
    fingerprints = rows.select(
        "id",
        "checksum",
        simhash(F.col(ROW)[text_column], shingle_words).alias("fingerprint"),
    )
    groups = group_fingerprints(
        materialize(fingerprints.select(_precedence().alias("id"), "fingerprint")),
        max_distance,
    )
    canonical_keys = (
        groups.filter(F.col("id") == F.col("component_id"))
        .groupBy("id.id", "id.checksum")
        .count()
    )
    canonical_rows = null_safe_join(
        rows, materialize(canonical_keys), ["id", "checksum"], "inner"
    )
    # Only exact duplicates go through a second shuffle.
    deduplicated = canonical_rows.filter(F.col("count") > 1).dropDuplicates(
        ["id", "checksum"]
    )
    return unpack_row(
        canonical_rows.filter(F.col("count") == 1).unionByName(deduplicated)
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, task_leaves: int = 50_000
) -> DataFrame:
    """Add ``component_id`` to a DataFrame with ``id`` and non-null ``fingerprint`` columns.

    ``task_leaves`` is the maximum number of fingerprints per trie node processed in a single task.
    It does not affect the result.
    """
    require_at_least(1, task_leaves=task_leaves)
    if not 0 <= max_distance < _BITS:
        raise ValueError(
            f"max_distance must lie between 0 and {_BITS - 1}, got {max_distance!r}"
        )
    # Round block boundaries down so that the first ``j`` blocks are at least as long in every other trie.
    budgets = [
        (depth * (max_distance + 1) - 1) // _BITS for depth in range(1, _BITS + 1)
    ]
    paths = [
        _rotate_left(F.col("node"), budgets.index(block))
        for block in range(max_distance + 1)
    ]
    rows = fingerprints.withColumn("node", F.col("fingerprint"))
    leaves = materialize(rows.select("node").distinct()).select(
        "node", F.posexplode(F.array(*paths)).alias("trie", "path")
    )
    edges = (
        repartition_by_keys(
            _leaves_by_node_pair(leaves, budgets, task_leaves), ["pair"]
        )
        .sortWithinPartitions("pair")
        .mapInArrow(partial(_spanning_edges, budgets), "a bigint, b bigint")
    )
    return with_component_ids(rows, "id", edges).drop("node")


def _precedence() -> Column:
    return F.struct(F.col("id").isNull().alias("lacks_id"), "id", "checksum")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0]


def _rotate_left(bits: Column, shift: int) -> Column:
    return F.shiftleft(bits, shift).bitwiseOR(
        F.shiftrightunsigned(bits, (_BITS - shift) % _BITS)
    )


def _path_prefix(depth: int) -> Column:
    return F.shiftrightunsigned("path", _BITS - depth)


def _leaves_by_node_pair(
    leaves: DataFrame, budgets: Sequence[int], task_leaves: int
) -> DataFrame:
    """Expand candidate node pairs until each fits in a task, and return the leaves by ``pair`` and ``side``."""
    depth = budgets.count(0)
    nodes = leaves.groupBy("trie", _path_prefix(depth).alias("a")).agg(
        F.count("*").alias("n_leaves")
    )
    pairs = nodes.withColumn("b", F.col("a"))
    results = []
    while True:
        can_match = (F.col("a") != F.col("b")) | (F.col("n_leaves") > 1)
        pair_id = F.monotonically_increasing_id() * _BITS + len(results)
        pairs = materialize(pairs.filter(can_match).withColumn("pair", pair_id))
        is_large = F.col("n_leaves") > task_leaves
        sides = pairs.select(
            "*",
            F.posexplode(F.array_distinct(F.array("a", "b"))).alias("side", "prefix"),
        )
        leaves = leaves.withColumn("prefix", _path_prefix(depth))
        results.append(
            leaves.join(sides.filter(~is_large), ["trie", "prefix"]).select(
                "pair", "side", "path", "node"
            )
        )
        if pairs.filter(is_large).isEmpty():
            return reduce(DataFrame.unionByName, results)
        leaves = materialize(
            leaves.join(sides.filter(is_large), ["trie", "prefix"], "left_semi")
        )
        depth = min(_BITS, depth + _BITS_PER_JOIN)
        pairs = _expand_node_pairs(
            pairs.filter(is_large), leaves, depth, budgets[depth - 1]
        )


def _expand_node_pairs(
    pairs: DataFrame, leaves: DataFrame, depth: int, budget: int
) -> DataFrame:
    children = leaves.groupBy("trie", "prefix", _path_prefix(depth)).count()
    for side in "ab":
        pairs = pairs.join(
            children.toDF("trie", side, f"child_{side}", f"n_{side}"), ["trie", side]
        )
    is_canonical_order = (F.col("a") != F.col("b")) | (
        F.col("child_a") <= F.col("child_b")
    )
    is_within_budget = (
        F.bit_count(F.col("child_a").bitwiseXOR(F.col("child_b"))) <= budget
    )
    return pairs.filter(is_canonical_order & is_within_budget).select(
        "trie",
        F.col("child_a").alias("a"),
        F.col("child_b").alias("b"),
        F.greatest("n_a", "n_b").alias("n_leaves"),
    )


def _spanning_edges(
    budgets: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_group(batches, "pair"):
        pair, side, path, node = (
            table[name].to_numpy() for name in ("pair", "side", "path", "node")
        )
        order = np.lexsort((path.view(np.uint64), side, pair))
        path = path[order].view(np.uint64)
        node = node[order]
        start = np.unique(pair, return_index=True)[1]
        end = np.append(start[1:], len(pair))
        split = end - np.add.reduceat(side, start)
        initial_pairs = np.stack(
            [
                start,
                split,
                np.where(split < end, split, start),
                end,
                np.zeros_like(start),
            ]
        )

        roots = np.arange(len(node))
        for a, b in _find_leaf_pairs_within_distance(
            path, initial_pairs.astype(np.int32), budgets
        ):
            union_trees(roots, a, b)
        is_non_root = node != node[roots]
        yield pa.record_batch({"a": node[roots][is_non_root], "b": node[is_non_root]})


def _find_leaf_pairs_within_distance(
    paths: np.ndarray, initial_pairs: np.ndarray, budgets: Sequence[int]
) -> Iterator[np.ndarray]:
    """Traverse the trie from ``initial_pairs`` and yield the indexes of leaf pairs within the error budget.

    A node is a range of the sorted paths. Each pair is an array column holding two ranges and their
    accumulated Hamming distance. Batched depth-first traversal bounds memory usage.
    """
    bit_prefix_sums = np.zeros((_BITS, len(paths) + 1), np.int32)
    np.cumsum(
        np.unpackbits(paths.astype(">u8").view(np.uint8)).reshape(-1, _BITS).T,
        axis=1,
        out=bit_prefix_sums[:, 1:],
    )
    stack = [(0, initial_pairs)]
    while stack:
        depth, pairs = stack.pop()
        # Single-leaf nodes cannot branch further, so compare all their remaining bits at once.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaves = pairs[[0, 2]][:, is_leaf_pair]
        yield leaves[
            :, np.bitwise_count(paths[leaves[0]] ^ paths[leaves[1]]) <= budgets[-1]
        ]
        if is_leaf_pair.all():
            continue

        start_a, end_a, start_b, end_b, distances = pairs[:, ~is_leaf_pair]
        prefix_sums = bit_prefix_sums[depth]
        split_a = end_a - (prefix_sums[end_a] - prefix_sums[start_a])
        split_b = end_b - (prefix_sums[end_b] - prefix_sums[start_b])
        children = np.hstack(
            [
                (start_a, split_a, start_b, split_b, distances),
                (split_a, end_a, split_b, end_b, distances),
                (start_a, split_a, split_b, end_b, distances + 1),
                (split_a, end_a, start_b, split_b, distances + 1),
            ]
        )
        start_a, end_a, start_b, end_b, distances = children
        is_valid_pair = (start_a < end_a) & (start_b < end_b) & (start_a <= start_b)
        children = children[:, is_valid_pair & (distances <= budgets[depth])]
        for batch_start in range(0, children.shape[1], _PAIR_BATCH_SIZE):
            stack.append(
                (depth + 1, children[:, batch_start : batch_start + _PAIR_BATCH_SIZE])
            )
