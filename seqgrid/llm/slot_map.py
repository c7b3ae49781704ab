"""Versioned mapping from virtual slots to shards."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import SparkSession

from seqgrid.operators.arguments import require_at_least
from seqgrid.sources.files import is_write_complete, list_dir, archive_existing

_SCHEMA = pa.schema(
    {
        "version": pa.int32(),
        "n_shards": pa.int32(),
        "shards": pa.list_(pa.int32()),
        "split_groups": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SlotMap:
    """Maps each slot to ``shards[slot]``. Records in ``split_groups`` are hashed by record instead of by group."""

    version: int
    n_shards: int
    shards: list[int]
    split_groups: list[int]

    @classmethod
    def striped(cls, n_slots: int, n_shards: int) -> SlotMap:
        """Create version 0, which assigns slots round-robin before their sizes are known."""
        require_at_least(1, n_slots=n_slots, n_shards=n_shards)
        return cls(0, n_shards, [slot % n_shards for slot in range(n_slots)], [])

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> SlotMap | None:
        """Load the given version, or the latest by default. Skip incomplete writes and return None if not found."""
        paths = [f"{map_dir}/{entry.name}" for entry in list_dir(spark, map_dir)]
        for path in reversed(
            paths if version is None else [_version_path(map_dir, version)]
        ):
            if is_write_complete(spark, path):
                return cls(**spark.read.parquet(path).first().asDict())
        return None

    def store(self, spark: SparkSession, map_dir: str) -> None:
        """Write this version to ``map_dir``, archiving any incomplete write. Fail if the version already exists."""
        path = _version_path(map_dir, self.version)
        if not is_write_complete(spark, path):
            archive_existing(spark, path)
        spark.createDataFrame(
            pa.Table.from_pylist([asdict(self)], _SCHEMA)
        ).write.parquet(path)

    def rebalanced(
        self, slot_bytes: Mapping[int, int], n_shards: int, tolerance: float
    ) -> SlotMap:
        """Return a copy with ``n_shards`` shards within ``tolerance`` of their mean size, moving few slots.

        Slots on removed shards are reassigned first. Then slots are moved greedily from larger shards
        to the least-loaded one, choosing the slot that best balances the two, until no move helps.
        """
        if not 1 <= n_shards <= len(self.shards):
            raise ValueError(
                f"n_shards must lie between 1 and the {len(self.shards)} slots, got {n_shards!r}"
            )
        assignment = _ShardAssignment(slot_bytes, n_shards)
        for slot, shard in enumerate(self.shards):
            if shard < n_shards:
                assignment.put(slot, shard)
        unassigned_slots = [
            slot for slot, shard in enumerate(self.shards) if shard >= n_shards
        ]
        for slot in sorted(unassigned_slots, key=assignment.size_of, reverse=True):
            assignment.put(
                slot,
                assignment.lightest() if assignment.size_of(slot) else slot % n_shards,
            )

        mean = sum(assignment.loads) / n_shards
        while max(
            abs(load - mean) for load in assignment.loads
        ) > tolerance * mean and (move := assignment.best_move()):
            assignment.put(*move)
        return replace(
            self,
            n_shards=n_shards,
            shards=[assignment.shard_of[slot] for slot in range(len(self.shards))],
        )


class _ShardAssignment:
    """Mutable slot-to-shard assignment that tracks each shard's load in bytes."""

    def __init__(self, slot_bytes: Mapping[int, int], n_shards: int) -> None:
        self.shard_of: dict[int, int] = {}
        self.loads = [0] * n_shards
        self._slot_bytes = slot_bytes
        self._slots: list[set[int]] = [set() for _ in range(n_shards)]

    def size_of(self, slot: int) -> int:
        return self._slot_bytes.get(slot, 0)

    def lightest(self) -> int:
        return self.loads.index(min(self.loads))

    def put(self, slot: int, shard: int) -> None:
        if slot in self.shard_of:
            self._slots[self.shard_of[slot]].remove(slot)
            self.loads[self.shard_of[slot]] -= self.size_of(slot)
        self.shard_of[slot] = shard
        self._slots[shard].add(slot)
        self.loads[shard] += self.size_of(slot)

    def best_move(self) -> tuple[int, int] | None:
        """Return the next (slot, target shard) move, or None. Every move reduces the sum of squared loads."""
        target = self.lightest()
        for source in sorted(
            range(len(self.loads)), key=self.loads.__getitem__, reverse=True
        ):
            load_diff = self.loads[source] - self.loads[target]
            if candidates := [
                slot
                for slot in self._slots[source]
                if 0 < self.size_of(slot) < load_diff
            ]:
                return (
                    min(
                        (abs(2 * self.size_of(slot) - load_diff), slot)
                        for slot in candidates
                    )[1],
                    target,
                )
        return None


def _version_path(map_dir: str, version: int) -> str:
    return f"{map_dir}/v{version:06d}"
