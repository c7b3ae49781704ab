"""Partition a large sparse grid into square tiles for parallel processing.

A tile contains a bounded number of cells regardless of grid size. Tile 0 is centred on the origin,
so a small grid near the origin is never split.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import null_safe_join

TILE_COLUMNS = ("_tile_r", "_tile_c")
PATCH, HOME_PATCH = "_patch", "_home_patch"
TILE_SIDE_SETTING = "spark.seqgrid.tileSide"
DEFAULT_TILE_SIDE = 256
_SIDES = tuple(1 << bits for bits in range(1, 31))
# Alternating bits offset the origin a third of the way into its quadtree node at every level.
_QUADTREE_SHIFT = 0x55555555


@dataclass(frozen=True)
class Tiling:
    """A partitioning of both axes into intervals of ``side`` positions."""

    side: int

    def __post_init__(self) -> None:
        if self.side not in _SIDES:
            raise ValueError(
                f"the side of a tile must be a power of two from 2 to 2**30, got {self.side}"
            )

    @classmethod
    def of(cls, spark: SparkSession) -> Tiling:
        """Create a tiling from the session configuration."""
        return cls(int(spark.conf.get(TILE_SIDE_SETTING, str(DEFAULT_TILE_SIDE))))

    def index(self, position: Column) -> Column:
        """Return the tile index of a position along one axis."""
        return F.shiftright(
            position.cast("long") + self.side // 2, self.side.bit_length() - 1
        )

    def holds_cell(self, r: Column, c: Column) -> Column:
        """Check whether a cell is in the tile identified by the row's ``TILE_COLUMNS``."""
        return (self.index(r) == F.col(TILE_COLUMNS[0])) & (
            self.index(c) == F.col(TILE_COLUMNS[1])
        )

    def on_border(self, r: Column, c: Column) -> Column:
        """Check whether a cell is adjacent to another tile."""
        return (self.index(r - 1) != self.index(r + 1)) | (
            self.index(c - 1) != self.index(c + 1)
        )

    def assign(self, cells: DataFrame, margin: int = 0) -> DataFrame:
        """Add ``TILE_COLUMNS``, replicating each cell to every tile within ``margin`` positions of it."""
        for name, position in zip(TILE_COLUMNS, (F.col("r"), F.col("c"))):
            first_tile = self.index(position - margin)
            last_tile = self.index(position + margin)
            cells = cells.withColumn(
                name,
                F.explode(F.sequence(first_tile, last_tile)) if margin else first_tile,
            )
        return cells

    def in_patches(
        self, cells: DataFrame, keys: Sequence[str], max_cells: int
    ) -> DataFrame:
        """Replicate each cell to its own ``PATCH`` and every patch it borders, recording its own in ``HOME_PATCH``.

        A patch is the largest node of a quadtree over the tiles with at most ``max_cells`` cells, falling
        back to a single tile. Sparse regions therefore get large patches and dense regions small ones.
        """
        tile_keys = [*keys, *TILE_COLUMNS]
        level = F.col("_level")
        node_coords = (
            F.call_function("shiftright", F.col(name) + _QUADTREE_SHIFT, level).alias(
                name
            )
            for name in TILE_COLUMNS
        )
        levels = F.sequence(F.lit(0), F.lit((_SIDES[-1] // self.side).bit_length() - 1))
        tile_counts = materialize(self.assign(cells).groupBy(*tile_keys).count())
        tile_nodes = tile_counts.withColumn("_level", F.explode(levels)).withColumn(
            PATCH, F.struct(level, *node_coords)
        )
        candidate_patches = tile_nodes.groupBy(*keys, PATCH).agg(
            F.sum("count").alias("count")
        )
        candidate_patches = candidate_patches.filter(
            (F.col("count") <= max_cells) | (F.col(PATCH)["_level"] == 0)
        )
        tile_to_patch = (
            null_safe_join(tile_nodes, candidate_patches, [*keys, PATCH], "left_semi")
            .groupBy(*tile_keys)
            .agg(F.max(PATCH).alias(PATCH))
        )
        tile_to_patch = materialize(tile_to_patch)

        assigned_cells = null_safe_join(
            self.assign(cells),
            tile_to_patch.withColumnRenamed(PATCH, HOME_PATCH),
            tile_keys,
            "inner",
        ).drop(*TILE_COLUMNS)
        border_cells = self.assign(
            assigned_cells.filter(self.on_border(F.col("r"), F.col("c"))), margin=1
        )
        halo_cells = null_safe_join(
            border_cells, tile_to_patch, tile_keys, "inner"
        ).filter(F.col(PATCH) != F.col(HOME_PATCH))
        return assigned_cells.withColumn(PATCH, F.col(HOME_PATCH)).unionByName(
            halo_cells.drop(*TILE_COLUMNS).distinct()
        )
