"""Distributed ranks and running totals for tables and groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqgrid.plans.scratch import materialize

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_SERIAL_BITS = 33


def materialize_with_rank(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Materialize ``df`` with ``rank``, a zero-based row number ordered by ``order_by``. Also return the row count."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("rank", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("rank", _SERIAL_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                row_counts.get(index, 0)
                for index in range(max(row_counts, default=0) + 1)
            ),
            initial=0,
        )
    )
    offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return (
        sorted_df.withColumn(
            "rank", offset + F.col("rank").bitwiseAND((1 << _SERIAL_BITS) - 1)
        ),
        offsets[-1],
    )


def with_offsets(
    df: DataFrame, key: str, hash_column: str, weight: Column
) -> DataFrame:
    """Add ``offset``, the exclusive running total of ``weight`` per key, ordered by the 64-bit ``hash_column``.

    To avoid skew, the leading bits of the hash split each key into more buckets than there are
    tasks. Only a key's per-bucket totals are processed in a single task.
    """
    n_bits = (
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    bucketed_df = df.withColumns(
        {
            "_bucket": F.shiftright(hash_column, 64 - n_bits),
            "_weight": weight.cast("long"),
        }
    )

    def sum_preceding_weights(partition_by: Sequence[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_weight").over(window) - F.col("_weight")

    bucket_totals_df = bucketed_df.groupBy(key, "_bucket").agg(
        F.sum("_weight").alias("_weight")
    )
    bucket_offsets_df = bucket_totals_df.select(
        key, "_bucket", sum_preceding_weights([key], "_bucket").alias("offset")
    )
    return (
        bucketed_df.join(bucket_offsets_df, [key, "_bucket"])
        .withColumn(
            "offset",
            F.col("offset") + sum_preceding_weights([key, "_bucket"], hash_column),
        )
        .drop("_bucket", "_weight")
    )
