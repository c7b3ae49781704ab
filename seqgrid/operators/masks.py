"""Exact-size sampling, membership flags and reconciliation against a set of marked keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqgrid.operators.arguments import require_at_least
from seqgrid.plans.shapes import null_safe_join
from seqgrid.plans.slices import ColumnNames, as_column_names

CLEAR = "clear"


def sample_exact(
    df: DataFrame, keys: Sequence[str], row_id: ColumnNames, n: int, seed: int
) -> DataFrame:
    """Sample ``n`` rows per key without replacement, or all rows of a smaller group, numbered by ``draw_no``.

    ``row_id`` must be unique within a key. Rows are ranked by a hash of the seed, keys and id, so the
    sample is independent of row order and partitioning. Spark keeps only the top ``n`` rows per key in each
    input partition before the shuffle, for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    require_at_least(0, n=n)
    id_cols = as_column_names(row_id)
    sample_window = Window.partitionBy(*keys).orderBy(
        F.xxhash64(F.lit(seed).cast("long"), *keys, *id_cols), *id_cols
    )
    sampled = df.withColumn("draw_no", F.row_number().over(sample_window)).filter(
        F.col("draw_no") <= n
    )
    return sampled.withColumn("draw_no", F.col("draw_no").cast("long"))


def mark_members(
    df: DataFrame, members: DataFrame, on: Sequence[str], output_col: str = "is_member"
) -> DataFrame:
    """Add a non-null flag indicating whether a row's ``on`` values occur in ``members``.

    Duplicates in ``members`` do not change the row count. Null join keys never match.
    """
    distinct_members = (
        members.select(*on).dropna().distinct().withColumn(output_col, F.lit(True))
    )
    return null_safe_join(df, distinct_members, on).withColumn(
        output_col, F.col(output_col).isNotNull()
    )


def overlay_values(
    df: DataFrame, mask: DataFrame, on: Sequence[str], column: str, value: Column
) -> DataFrame:
    """Overwrite ``column`` with ``value`` in the rows whose ``on`` values occur in ``mask``."""
    marked = mark_members(df, mask, on, "_is_masked")
    return marked.withColumn(
        column, F.when(F.col("_is_masked"), value).otherwise(F.col(column))
    ).drop("_is_masked")


def verdict(is_marked: Column, is_true: Column) -> Column:
    """Classify as ``confirmed`` (both hold), ``false_mark`` (marked only), ``missed`` (true only) or ``clear``."""
    marked_verdict = F.when(is_true, "confirmed").otherwise("false_mark")
    return F.when(is_marked, marked_verdict).when(is_true, "missed").otherwise(CLEAR)


def mark_verdicts(
    marks: DataFrame, ground_truth: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return one ``verdict`` per key in either table: ``confirmed`` (in both), ``false_mark`` or ``missed``."""
    tagged_keys = (
        marks.select(*on, F.lit(True).alias("_is_mark"))
        .union(ground_truth.select(*on, F.lit(False)))
        .dropna()
    )
    return tagged_keys.groupBy(*on).agg(
        verdict(F.some("_is_mark"), ~F.every("_is_mark")).alias("verdict")
    )


def reconcile_marks(
    df: DataFrame, marks: DataFrame, ground_truth: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add the verdict from ``mark_verdicts`` to every row of ``df``, defaulting to ``clear`` for unmatched rows."""
    return null_safe_join(df, mark_verdicts(marks, ground_truth, on), on).fillna(
        {"verdict": CLEAR}
    )
