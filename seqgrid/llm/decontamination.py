"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is low between a short item and a long document even if
the document contains the whole item. As in LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016), sets
are therefore partitioned by size, and each partition's size bounds convert the containment threshold
into a bound on Jaccard similarity.

Items are partitioned by shingle count, in powers of two. For each partition, document signatures are
computed over blocks a few times as long as the partition's smallest item. If an item with ``n``
shingles has containment ``t``, each of its MinHash values matches that of some block of ``b``
shingles with probability at least ``t * n / (n + b)``. This bound holds regardless of document
length and shingle position, and it determines the signature length.

Common phrases such as "which of the following is true" occur in many items and documents, and their
MinHash values would make all of those candidate pairs. Each item's signature therefore excludes its
most common shingles, up to half of the total, and ``t`` is lowered to the fraction of the remaining
shingles that a document at the threshold must still contain.

The corpus is scanned once. A size-capped Bloom filter restricts the join to documents that may share
a MinHash value with an item. Candidate pairs are then verified against the actual words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqgrid.llm.batches import text_chunks
from seqgrid.llm.columns import pack_row, unpack_row
from seqgrid.llm.tokens import (
    GOLDEN_RATIO,
    TokenHashes,
    fold_alphanumeric,
    mix64,
    words_of,
)
from seqgrid.operators.arguments import require_at_least
from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import (
    null_safe_join,
    register_pickle_by_value,
    with_costly_columns,
)

register_pickle_by_value(__name__)

_BLOCK_TO_ITEM_RATIO = 4
# A shingle is considered common if it occurs in at least this many items.
_COMMON_SHINGLE_ITEMS = 8
# Excluding common shingles from a signature never lowers the threshold below this fraction of its value.
_MIN_THRESHOLD_FRACTION = 0.75
_ITEMS_PER_VERIFICATION = 1024
_BLOOM_NUM_HASHES = 6
_BLOOM_BITS_PER_KEY = 128
# Cap the Bloom filter at 32 MB. Beyond its capacity, more false positives reach the join.
_MAX_FILTER_ADDRESS_BITS = 28


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the document id, ``item_id`` and ``containment`` for pairs whose containment is at least ``threshold``.

    ``items`` must have the columns ``item_id`` and ``text``. Words are lowercased alphanumeric runs,
    and containment is the exact fraction of the item's distinct shingles found in the document. The
    false negative rate at the threshold is below ``miss_rate``, and there are no false positives.

    Items shorter than one shingle are matched as a whole phrase. Null texts and texts without words
    never match. Texts are not truncated. Results are deduplicated, and ids may be null. Other
    columns are ignored. If either input is empty, the result is empty.
    """
    require_at_least(1, shingle_words=shingle_words)
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")
    min_retained_fraction = max(
        0.5, (1 - threshold) / (1 - threshold * _MIN_THRESHOLD_FRACTION)
    )
    adjusted_threshold = 1 - (1 - threshold) / min_retained_fraction
    n_hashes = math.ceil(
        math.log(miss_rate)
        / math.log1p(-adjusted_threshold / (1 + _BLOCK_TO_ITEM_RATIO))
    )
    multipliers = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | np.uint64(1)

    item_shingles = materialize(_shingle_items(items, shingle_words))
    item_signatures = materialize(
        _with_item_signatures(
            _drop_common_shingles(item_shingles, min_retained_fraction), multipliers
        )
    )
    candidate_docs = materialize(
        _prefilter_docs(
            docs.select(id_column, text).toDF("id", "text"),
            item_signatures,
            multipliers,
        )
    )
    return (
        _with_containment(_candidates(candidate_docs, item_signatures), candidate_docs)
        .filter(F.col("containment") >= threshold)
        .select(F.col("id").alias(id_column), "item_id", "containment")
        .distinct()
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    **search_options: float,
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not match to any item.

    Each row is evaluated on its own text, even if its id is null or shared with a contaminated row.
    Uncontaminated duplicates are retained, and all columns pass through unchanged regardless of name.
    """
    packed = pack_row(
        docs,
        identity=F.struct(F.col(id_column).alias("id"), F.xxhash64(text)),
        text=F.col(text),
    )
    contaminated = find_contamination(
        packed, items, id_column="identity", **search_options
    ).select("identity")
    return unpack_row(
        null_safe_join(
            packed.drop("text"), materialize(contaminated), ["identity"], "left_anti"
        )
    )


def _shingle_items(items: DataFrame, shingle_words: int) -> DataFrame:
    """Add a surrogate key ``item`` and distinct hashed ``shingles`` of ``width`` words. Drop items with no words."""

    def shingle_text(text: str) -> dict:
        words = words_of([text], fold_alphanumeric)
        width = min(shingle_words, len(words.hashes))
        return {
            "width": width,
            "shingles": (
                np.unique(words.ngrams(width).hashes).view(np.int64) if width else []
            ),
        }

    @F.arrow_udf("width int, shingles array<bigint>")
    def shingle_udf(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"width": pa.int32(), "shingles": pa.list_(pa.int64())})
        return pa.array(
            [shingle_text(text.as_py() or "") for text in texts], result_type
        )

    return (
        with_costly_columns(
            items.select("item_id", F.col("text").alias("item_text")),
            own=shingle_udf("item_text"),
        )
        .filter(F.col("own.width") > 0)
        .select(
            F.monotonically_increasing_id().alias("item"),
            "item_id",
            "item_text",
            "own.*",
        )
    )


def _drop_common_shingles(
    item_shingles: DataFrame, min_retained_fraction: float
) -> DataFrame:
    """Drop each item's common ``shingles``, most frequent first, keeping at least ``min_retained_fraction``."""
    occurrences = item_shingles.select("item", F.explode("shingles").alias("shingle"))
    common_shingles = (
        occurrences.groupBy("shingle")
        .count()
        .filter(F.col("count") >= _COMMON_SHINGLE_ITEMS)
    )
    sorted_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "shingle")), asc=False
    ).shingle
    common_by_item = (
        null_safe_join(occurrences, common_shingles, ["shingle"], "inner")
        .groupBy("item")
        .agg(sorted_by_frequency.alias("stock"))
    )
    to_drop = F.slice(
        "stock", 1, (F.size("shingles") * (1 - min_retained_fraction)).cast("int")
    )
    retained = F.coalesce(F.array_except("shingles", to_drop), "shingles")
    return (
        item_shingles.join(materialize(common_by_item), "item", "left")
        .withColumn("shingles", retained)
        .drop("stock")
    )


def _with_item_signatures(
    item_shingles: DataFrame, multipliers: np.ndarray
) -> DataFrame:
    """Add each item's signature ``keys`` and the ``block`` length of its size partition."""

    def compute_signature(shingles: np.ndarray) -> dict:
        block = _BLOCK_TO_ITEM_RATIO << (len(shingles).bit_length() - 1)
        keys = _keys(
            _minhash_signatures(shingles.view(np.uint64), [0], multipliers), block
        )
        return {"block": block, "keys": keys.view(np.int64)}

    @F.arrow_udf("block int, keys array<bigint>")
    def signature_udf(shingle_sets: pa.Array) -> pa.Array:
        result_type = pa.struct({"block": pa.int32(), "keys": pa.list_(pa.int64())})
        return pa.array(
            [
                compute_signature(shingles.values.to_numpy())
                for shingles in shingle_sets
            ],
            result_type,
        )

    item_signatures = with_costly_columns(
        item_shingles, signature=signature_udf("shingles")
    )
    return item_signatures.select(
        "item", "item_id", "item_text", "width", "signature.*"
    )


def _prefilter_docs(
    docs: DataFrame, signed: DataFrame, multipliers: np.ndarray
) -> DataFrame:
    """Return the documents that pass the Bloom filter of item signatures, along with their matching ``keys``."""
    width_stats = (
        signed.groupBy("width")
        .agg(F.sort_array(F.collect_set("block")), F.count("*"))
        .collect()
    )
    partitions = {width: blocks for width, blocks, _ in width_stats}
    n_keys = len(multipliers) * sum(n_items for _, _, n_items in width_stats)
    address_bits = min(
        _MAX_FILTER_ADDRESS_BITS, (_BLOOM_BITS_PER_KEY * (n_keys + 1)).bit_length()
    )
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(signed, address_bits)
    )

    def probe_bloom_filter(texts: list[str]) -> list[set[int]]:
        matches: list[set[int]] = [set() for _ in texts]
        for keys, text_indexes in _block_keys(
            words_of(texts, fold_alphanumeric), partitions, multipliers
        ):
            for probe in range(_BLOOM_NUM_HASHES):
                bit_indexes = _bloom_bit_indexes(keys, probe, address_bits)
                hits = np.flatnonzero(
                    (bloom.value[bit_indexes >> 6] >> (bit_indexes & 63)) & 1
                )
                keys = keys[hits]
                text_indexes = text_indexes[hits]
            for text_index, key in zip(
                text_indexes.tolist(), keys.view(np.int64).tolist()
            ):
                matches[text_index].add(key)
        return matches

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [
                sorted(matches)
                for texts in text_chunks(batch["text"])
                for matches in probe_bloom_filter(texts)
            ]
            is_candidate = pa.array(map(bool, keys), pa.bool_())
            yield batch.append_column(
                "keys", pa.array(keys, pa.list_(pa.int64()))
            ).filter(is_candidate)

    schema = docs.withColumn("keys", F.lit(None).cast("array<bigint>")).schema
    return docs.mapInArrow(filter_batches, schema).withColumn(
        "suspect", F.monotonically_increasing_id()
    )


def _block_keys(
    words: TokenHashes, partitions: Mapping[int, Sequence[int]], multipliers: np.ndarray
) -> Iterator[TokenHashes]:
    """Yield the signature keys of all blocks for each size partition. Longer blocks are merged from shorter ones."""
    for width, blocks in partitions.items():
        shingles, text_indexes = words.ngrams(width)
        counts = np.bincount(text_indexes)
        offsets = np.arange(len(text_indexes)) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        signatures = None
        for block in blocks:
            starts = np.flatnonzero(offsets % block == 0)
            offsets = offsets[starts]
            text_indexes = text_indexes[starts]
            if signatures is None:
                signatures = _minhash_signatures(shingles, starts, multipliers)
            else:
                signatures = np.minimum.reduceat(signatures, starts, axis=1)
            yield TokenHashes(
                _keys(signatures, block), np.tile(text_indexes, len(multipliers))
            )


def _minhash_signatures(
    shingles: np.ndarray, starts: Sequence[int], multipliers: np.ndarray
) -> np.ndarray:
    """Compute MinHash signatures for the blocks beginning at ``starts``, with shape ``(n_hashes, n_blocks)``."""
    return np.stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
    )


def _keys(signatures: np.ndarray, block: int) -> np.ndarray:
    """Build join keys, offset by block length so that MinHash values match only within a size partition."""
    return signatures.ravel() + np.uint64(block)


def _bloom_bit_indexes(keys: np.ndarray, probe: int, address_bits: int) -> np.ndarray:
    multiplier = np.uint64(pow(GOLDEN_RATIO, probe + 1, 1 << 64))
    return ((keys * multiplier) >> np.uint64(64 - address_bits)).view(np.int64)


def _build_bloom_filter(signed: DataFrame, address_bits: int) -> np.ndarray:
    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["keys"].flatten().to_numpy().view(np.uint64)
            for probe in range(_BLOOM_NUM_HASHES):
                bit_indexes = _bloom_bit_indexes(keys, probe, address_bits)
                yield pa.record_batch(
                    {"word": bit_indexes >> 6, "bits": 1 << (bit_indexes & 63)}
                )

    bit_masks = signed.select("keys").mapInArrow(
        compute_bit_masks, "word bigint, bits bigint"
    )
    words = bit_masks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bloom = np.zeros(1 << (address_bits - 6), np.int64)
    bloom[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom


def _candidates(suspects: DataFrame, signed: DataFrame) -> DataFrame:
    """Pair each candidate document (``suspect``) with every item that shares one of its signature keys."""
    return (
        suspects.select("suspect", F.explode("keys").alias("key"))
        .join(signed.select("item", F.explode("keys").alias("key")), "key")
        .select("suspect", "item")
        .distinct()
        .join(signed.select("item", "item_id", "item_text", "width"), "item")
    )


def _with_containment(candidate_pairs: DataFrame, suspects: DataFrame) -> DataFrame:
    """Return the ``id``, ``item_id`` and exact ``containment`` of each candidate pair.

    A document may contain an entire benchmark, so items are batched to avoid copying its text once per item.
    """

    def compute_containment(items: list[str], text: str, width: int) -> list[float]:
        shingle_sets = [set(_shingles(item, width)) for item in items]
        matched = set().union(*shingle_sets).intersection(_shingles(text, width))
        return [len(shingles & matched) / len(shingles) for shingles in shingle_sets]

    @F.arrow_udf("array<double>")
    def containment_udf(
        item_batches: pa.Array, texts: pa.Array, widths: pa.Array
    ) -> pa.Array:
        rows = zip(item_batches, texts, widths)
        return pa.array(
            [compute_containment(*(value.as_py() for value in row)) for row in rows],
            pa.list_(pa.float64()),
        )

    batched = (
        candidate_pairs.groupBy(
            "suspect",
            "width",
            F.expr(f"item div {_ITEMS_PER_VERIFICATION}").alias("bundle"),
        )
        .agg(F.collect_list(F.struct("item_id", "item_text")).alias("items"))
        .join(suspects, "suspect")
    )
    return (
        with_costly_columns(
            batched, containment=containment_udf("items.item_text", "text", "width")
        )
        .select("id", F.inline(F.arrays_zip("items", "containment")))
        .select("id", "items.item_id", "containment")
    )


def _shingles(text: str, width: int) -> Iterator[tuple[str, ...]]:
    words = text.translate(
        {ord(character): fold_alphanumeric(character) for character in set(text)}
    ).split()
    return zip(*(islice(words, offset, None) for offset in range(width)))
