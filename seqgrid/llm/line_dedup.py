"""Remove boilerplate lines that appear on many different sites.

Distinct sites per line hash are estimated with a HyperLogLog sketch. Tasks build partial sketches
that the aggregation merges, so a line on millions of sites costs no more than one on a thousand.
An exact distinct count is computed only when the estimate is too close to the threshold to be reliable.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.llm.columns import ROW, pack_row, unpack_row
from seqgrid.operators.arguments import require_at_least
from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import null_safe_join, with_costly_columns

_WHITESPACE = " \t\r\f\v"
# Estimates this many standard errors from the threshold are accepted without an exact count.
_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    *,
    min_sites: int = 5,
    site: str = "source",
    id_column: str = "doc_id",
    text: str = "text",
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites, and add ``n_lines`` and ``n_removed``.

    Lines are trimmed and compared by a 64-bit hash. Blank lines are always kept, and repeats within
    a single site count only once toward the threshold. Rows with a null site count as one site.

    All rows are returned, including duplicates and rows with a null id. Null text stays null and has
    zero lines, empty text counts as one blank line, and text that is all boilerplate becomes empty.
    Texts are never truncated. Other columns are preserved unless their names collide with an output
    column. Empty input returns no rows.
    """
    packed_df = pack_row(
        docs, document=F.xxhash64(id_column, text), site=F.xxhash64(site)
    )
    lines = _split_lines(F.col(ROW)[text])
    occurrences_df = materialize(
        packed_df.select(
            "document", "site", F.posexplode(lines).alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(_WHITESPACE)))
        .filter(F.col("line") != "")
        .withColumn("line", F.xxhash64("line"))
    )
    removals_df = (
        null_safe_join(
            occurrences_df,
            find_frequent_lines(occurrences_df, min_sites, sketch_bits),
            ["line"],
            "left_semi",
        )
        .groupBy("document")
        .agg(F.collect_set("position").alias("removed"))
    )

    # Force a sort-merge join: removals grow with the corpus, so never broadcast them, even if the size estimate is small.
    joined_df = with_costly_columns(
        null_safe_join(packed_df, removals_df.hint("merge"), ["document"]), lines=lines
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: F.get("lines", position)), "\n"
    )
    return unpack_row(
        joined_df,
        **{
            text: F.when(F.col("removed").isNotNull(), cleaned_text).otherwise(
                F.col(ROW)[text]
            )
        },
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)).cast("long"),
        n_removed=F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
    )


def find_frequent_lines(
    occurrences_df: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Return the ``line`` values that occur with at least ``min_sites`` distinct ``site`` values.

    ``n_sites`` is an exact count when ``is_exact`` is true and an estimate otherwise. Each sketch has
    ``2 ** sketch_bits`` registers; with fewer registers, more lines need an exact count.
    """
    require_at_least(1, min_sites=min_sites)
    margin = 1 + min_sites * _MARGIN_STD_ERRORS * 1.04 / 2 ** (sketch_bits / 2)
    approx_counts_df = materialize(
        occurrences_df.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias(
                "n_sites"
            )
        )
        .filter(F.col("n_sites") >= min_sites - margin)
    )
    is_near_threshold = F.col("n_sites") <= min_sites + margin
    exact_counts_df = (
        null_safe_join(
            occurrences_df,
            approx_counts_df.filter(is_near_threshold),
            ["line"],
            "left_semi",
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("n_sites"), F.lit(True).alias("is_exact"))
        .filter(F.col("n_sites") >= min_sites)
    )
    return materialize(
        exact_counts_df.unionByName(
            approx_counts_df.filter(~is_near_threshold).withColumn(
                "is_exact", F.lit(False)
            )
        )
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")
