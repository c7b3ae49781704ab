"""Size-balanced sharding using a fixed set of virtual slots.

Each record is assigned to a slot by a stable hash, and a small persisted map assigns slots to
shards. When the corpus or the shard count changes, slot sizes are recomputed and a new version of
the map reassigns a few slots, so most records stay on the same shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.llm.columns import ROW, pack_row, unpack_row
from seqgrid.llm.ordering import with_offsets
from seqgrid.llm.slot_map import SlotMap
from seqgrid.plans.scratch import materialize

RECORD_OVERHEAD_BYTES = 8
# Groups larger than this fraction of a shard must be split to keep shards balanced.
_MAX_UNSPLIT_GROUP_FRACTION = 0.25


def record_bytes(text_column: str) -> Column:
    """Return the UTF-8 byte length of the text (0 if null) plus a fixed per-record overhead."""
    return (
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )


def file_address(df: DataFrame) -> Column | None:
    """Return each row's file path and row index for a direct Parquet read, or None for any other source."""
    try:
        metadata = df.metadataColumn("_metadata")
        has_row_index = "row_index" in df.select(metadata).schema[0].dataType.names
    except AnalysisException:
        return None
    return F.struct(metadata.file_path, metadata.row_index) if has_row_index else None


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    map_dir: str,
    *,
    size: Column,
    identity: Sequence[str] = ("doc_id",),
    group: Sequence[str] = (),
    address: Column | None = None,
    n_slots: int = 4096,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add ``virtual_slot``, ``shard``, ``position`` and ``map_version`` to every row.

    The latest slot map in ``map_dir`` is rebalanced for these rows and ``n_shards``, and saved as a
    new version if it changed. ``n_slots`` applies only to the first version. Shards are balanced to
    within ``tolerance`` of their mean ``size``, as far as slot granularity allows.

    Rows with the same ``group`` key are colocated on one shard, unless the group exceeds a quarter
    of a shard, in which case it is distributed by ``identity``. ``position`` is a contiguous
    zero-based row index within each shard, ordered by a hash of ``identity``.

    Rows with a duplicate identity are all kept. They are salted and assigned independently, so any
    number of duplicates is spread out. This costs one extra write of all rows, unless ``address``
    distinguishes them and is stable across reads, as ``file_address`` is.

    Nulls are hashed like any other value, and a null or negative size counts as 0. Rows are never
    split or truncated. Empty input still produces a map. Existing columns with an output column's
    name are overwritten.
    """
    rows = pack_row(
        docs,
        size=F.greatest(size.cast("long"), F.lit(0)),
        record=F.xxhash64(*identity),
        group=F.xxhash64(*(group or identity)),
        address=F.lit(0) if address is None else F.xxhash64(address),
    )
    record_sizes = materialize(rows.drop(ROW))
    if has_duplicates := _has_duplicates(record_sizes, "record"):
        if address is None or _has_duplicates(record_sizes, "record", "address"):
            rows = materialize(
                rows.withColumn("address", F.xxhash64(F.monotonically_increasing_id()))
            )
            record_sizes = rows.drop(ROW)
        record_sizes = materialize(
            _salt_duplicates(record_sizes, is_grouped=bool(group))
        )

    slot_map = _update_slot_map(record_sizes, map_dir, n_shards, n_slots, tolerance)
    if has_duplicates:
        # The assignments grow with the corpus, so never broadcast them.
        assignments = _apply_slot_map(record_sizes, slot_map).hint("shuffle_hash")
        assigned = rows.select(ROW, F.col("record").alias("original"), "address").join(
            assignments, ["original", "address"]
        )
    else:
        assigned = _apply_slot_map(rows, slot_map)
    return unpack_row(
        assigned,
        virtual_slot=F.col("slot"),
        shard=F.col("shard"),
        position=F.col("offset"),
        map_version=F.lit(slot_map.version),
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet table partitioned by shard.

    Multiple tasks may write to one shard. Reading its files in name order yields rows in position order.
    """
    assigned.orderBy("shard", "position").write.partitionBy("shard").parquet(path)


def _has_duplicates(df: DataFrame, *columns: str) -> bool:
    return not df.groupBy(*columns).count().filter(F.col("count") > 1).isEmpty()


def _salt_duplicates(record_sizes: DataFrame, is_grouped: bool) -> DataFrame:
    """Salt each duplicate's ``record`` hash with its occurrence index. The first keeps the ``original`` hash."""
    salted_key = F.when(F.col("offset") == 0, F.col("record")).otherwise(
        F.xxhash64("record", "offset")
    )
    return with_offsets(record_sizes, "record", "address", F.lit(1)).select(
        F.col("record").alias("original"),
        "address",
        "size",
        salted_key.alias("record"),
        "group" if is_grouped else salted_key.alias("group"),
    )


def _apply_slot_map(df: DataFrame, slot_map: SlotMap) -> DataFrame:
    shard_lookup = F.expr(f"array({', '.join(map(str, slot_map.shards))})")
    assigned = df.withColumn("slot", _virtual_slot(slot_map)).withColumn(
        "shard", F.get(shard_lookup, "slot")
    )
    return with_offsets(assigned, "shard", "record", F.lit(1))


def _virtual_slot(slot_map: SlotMap) -> Column:
    key = F.when(F.col("group").isin(slot_map.split_groups), F.col("record")).otherwise(
        F.col("group")
    )
    return F.pmod(key, F.lit(len(slot_map.shards))).cast("int")


def _update_slot_map(
    record_sizes: DataFrame, map_dir: str, n_shards: int, n_slots: int, tolerance: float
) -> SlotMap:
    stored_map = SlotMap.load(record_sizes.sparkSession, map_dir)
    current_map = stored_map or SlotMap.striped(n_slots, n_shards)

    total_size = record_sizes.agg(F.sum("size")).first()[0] or 0
    # At most ``n_shards / _MAX_UNSPLIT_GROUP_FRACTION`` groups can be oversized, so they are safe to collect.
    is_oversized = F.col("size") * n_shards > total_size * _MAX_UNSPLIT_GROUP_FRACTION
    is_divisible = (F.min("record") < F.max("record")).alias("is_divisible")
    group_sizes = record_sizes.groupBy("group").agg(
        F.sum("size").alias("size"), is_divisible
    )
    oversized_groups = [
        row.group
        for row in group_sizes.filter(is_oversized & F.col("is_divisible")).collect()
    ]
    updated_map = replace(
        current_map, split_groups=sorted({*current_map.split_groups, *oversized_groups})
    )

    slot_bytes = dict(
        record_sizes.groupBy(_virtual_slot(updated_map)).agg(F.sum("size")).collect()
    )
    updated_map = updated_map.rebalanced(slot_bytes, n_shards, tolerance)
    if updated_map != stored_map:
        updated_map = replace(updated_map, version=current_map.version + 1)
        updated_map.store(record_sizes.sparkSession, map_dir)
    return updated_map
