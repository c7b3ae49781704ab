"""Split very large ordered groups into slices that can be processed in parallel.

A window or ``collect_list`` processes a whole group in one task. ``find_split_points`` first detects
large groups in a sample. Small groups keep the simple single-shuffle plan; large groups are split at
sampled values of the sort key. Split points only affect which task processes a row, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqgrid.functions.scalars import bit_mask
from seqgrid.plans.scratch import materialize

SLICE_COLUMN = "_slice"
SLICE_ROWS_SETTING = "spark.seqgrid.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

# Broadcast up to this many split points (tens of megabytes). Above that, use a sort-merge join.
MAX_BROADCAST_CUTS = 1_000_000
_MAX_BLOOM_FILTER_WORDS = 1 << 14
_SAMPLES_PER_SLICE = 16

ColumnNames = str | Sequence[str]


def as_column_names(names: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def get_slice_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split, which is also the target slice size."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class SplitPoints:
    """The large groups of a table and the points at which to split them.

    Split points computed for a table are valid for any subset of its rows. Operators accept them as
    an argument, so they can be computed on a raw log instead of an expensive derived table.

    ``points`` has one row per large group. ``is_long`` tests a small Bloom filter of those groups. As a
    plain predicate it is pushed down through joins to the scan; a false positive only turns a small group
    into a single slice. ``has_floods`` indicates that duplicates of a single row would fill a slice.
    """

    keys: Sequence[str] = ()
    order: Sequence[str] = ()
    points: DataFrame | None = None
    is_long: Column | None = None
    search_depth: int = 0
    has_floods: bool = False

    @property
    def needed(self) -> bool:
        """Whether any group is large enough to need splitting."""
        return self.points is not None

    def require(self, keys: ColumnNames, order_by: ColumnNames) -> None:
        """Raise ``ValueError`` if these split points were computed for different keys or sort columns."""
        if self.needed and (self.keys, self.order) != (
            as_column_names(keys),
            as_column_names(order_by),
        ):
            raise ValueError(
                f"the cuts are for {self.keys} ordered by {self.order}, not {keys} ordered by {order_by}"
            )

    def short_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows in small groups. ``df`` can be any DataFrame with the key columns."""
        return df.filter(~self.is_long) if self.needed else df

    def long_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows in large groups. ``df`` can be any DataFrame with the key columns."""
        return df.filter(self.is_long) if self.needed else df.limit(0)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows in small groups and the rows in large groups (``None`` if no group is large).

        Large groups get ``SLICE_COLUMN``, a zero-based index that increases in each group's sort
        order. Their rows are materialized because every sliced plan reads them several times.
        """
        if not self.needed:
            return df, None
        join_condition = F.xxhash64(*self.keys) == F.col("_group")
        sliced_df = (
            self.long_rows(df)
            .join(self.points, join_condition, "left")
            .withColumn(SLICE_COLUMN, F.lit(0))
        )
        # Unrolling the binary search into projections keeps it in codegen and avoids copying the array.
        for bit in reversed(range(self.search_depth)):
            is_at_or_after_split = F.get(
                "_points", F.col(SLICE_COLUMN) + ((1 << bit) - 1)
            ) <= F.struct(*self.order)
            sliced_df = sliced_df.withColumn(
                SLICE_COLUMN,
                F.col(SLICE_COLUMN)
                + F.when(is_at_or_after_split, 1 << bit).otherwise(0),
            )
        return self.short_rows(df), materialize(sliced_df.drop("_group", "_points"))


NO_SPLIT_POINTS = SplitPoints()


def find_split_points(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames
) -> SplitPoints:
    """Detect any number of large groups in ``df`` and choose their split points. Triggers a Spark job."""
    keys = as_column_names(keys)
    order_by = as_column_names(order_by)
    if not keys or not order_by:
        raise ValueError("at least one key column and one order column are needed")
    rows_per_slice = get_slice_rows(df.sparkSession)
    samples_per_slice = min(rows_per_slice, _SAMPLES_PER_SLICE)
    fraction = samples_per_slice / rows_per_slice
    sample_df = df.sample(fraction, seed=0).select(
        F.xxhash64(*keys).alias("_group"), F.struct(*order_by).alias("_point")
    )
    if (
        sample_df.groupBy("_group")
        .count()
        .filter(F.col("count") > samples_per_slice)
        .isEmpty()
    ):
        return NO_SPLIT_POINTS

    group_window = Window.partitionBy("_group")
    n_samples = F.count("*").over(group_window)
    row_number = F.row_number().over(group_window.orderBy("_point"))
    # Slices of at least sqrt(group size) rows keep the split point array no longer than a slice.
    stride = F.greatest(F.lit(samples_per_slice), F.ceil(F.sqrt(n_samples * fraction)))
    points = materialize(
        sample_df.withColumn(
            "_is_cut", (n_samples > samples_per_slice) & (row_number % stride == 0)
        )
        .filter("_is_cut")
        .groupBy("_group")
        .agg(
            F.sort_array(F.collect_set("_point")).alias("_points"),
            F.count("*").alias("_n_cuts"),
        )
    )
    n_points = F.size("_points")
    agg_exprs = (
        F.count("*"),
        F.sum(n_points),
        F.max(n_points),
        F.some(n_points < F.col("_n_cuts")),
    )
    n_groups, total_points, max_points, has_heavy_duplicates = points.agg(
        *agg_exprs
    ).first()
    if not n_groups:
        return NO_SPLIT_POINTS
    hinted_points = points.drop("_n_cuts").hint(
        "broadcast" if total_points <= MAX_BROADCAST_CUTS else "merge"
    )
    return SplitPoints(
        keys,
        order_by,
        hinted_points,
        _bloom_filter_predicate(points, n_groups, keys),
        max_points.bit_length(),
        has_heavy_duplicates,
    )


def _bloom_filter_predicate(
    points: DataFrame, n_groups: int, keys: Sequence[str]
) -> Column:
    """Build a predicate matching all groups in ``points``, with rare false positives. Each group sets four bits of one word."""
    n_words = min(_MAX_BLOOM_FILTER_WORDS, 4 * n_groups)

    def get_word_index_and_mask(group_hash: Column) -> tuple[Column, Column]:
        bits = (bit_mask(F.shiftright(group_hash, 6 * n)) for n in range(4))
        return F.pmod(F.shiftright(group_hash, 24), F.lit(n_words)).cast("int"), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    word_index, mask = get_word_index_and_mask(F.col("_group"))
    words = dict(points.groupBy(word_index).agg(F.bit_or(mask)).collect())
    bloom_filter = F.expr(
        f"array({', '.join(f'{words.get(index, 0)}L' for index in range(n_words))})"
    )
    word_index, mask = get_word_index_and_mask(F.xxhash64(*keys))
    return F.get(bloom_filter, word_index).bitwiseAND(mask) == mask
