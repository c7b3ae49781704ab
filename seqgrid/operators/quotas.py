"""Track a set of active items subject to a quota, such as flags on a board or seats on hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.functions.arrays import empty_array, scan, compress_runs
from seqgrid.operators.arguments import require_at_least
from seqgrid.plans.folds import Fold, compute_slice_start_states
from seqgrid.plans.shapes import with_costly_columns
from seqgrid.plans.slices import (
    SplitPoints,
    ColumnNames,
    as_column_names,
    find_split_points,
)


def capped_toggle(
    df: DataFrame,
    keys: Sequence[str],
    seq: str,
    item: ColumnNames,
    cap: int | DataFrame,
    *,
    cuts: SplitPoints | None = None,
) -> DataFrame:
    """Apply item toggle requests in ``seq`` order, counting duplicate rows once.

    An active item turns ``off``, even at the cap. An inactive item turns ``on`` if the active count is
    below the cap and is ``rejected`` otherwise. Returns the keys, ``seq``, the item columns, ``action``,
    and the ``active`` and ``remaining`` counts after each request.

    ``cap`` is an integer, or a DataFrame with the keys and a ``cap`` column; keys missing from it
    produce no rows. The DataFrame may also have ``held``, an array of structs of the item columns,
    listing the initially active items.
    """
    item_cols = as_column_names(item)
    if isinstance(cap, DataFrame):
        quotas = cap
    else:
        require_at_least(0, cap=cap)
        quotas = df.select(*keys).distinct().withColumn("cap", F.lit(cap))

    requests = df.select(*keys, seq, F.struct(*item_cols).alias("item"))
    empty_state = empty_array(requests.schema["item"].dataType.simpleString())
    fold = Fold(
        initial=(
            F.coalesce("held", empty_state) if "held" in quotas.columns else empty_state
        ),
        advance=lambda held, events: F.aggregate(events, held, _apply_toggle),
        thin=lambda events: compress_runs(events, lambda event: event.item),
    )
    cuts = cuts or find_split_points(requests, keys, seq)
    slices = with_costly_columns(
        compute_slice_start_states(requests, quotas, keys, fold, cuts),
        _sizes=scan(F.col("events"), F.col("state"), _apply_toggle, emit=F.size),
    )

    def build_result(event: Column, index: Column) -> Column:
        n_before = F.col("_sizes")[index]
        n_after = F.col("_sizes")[index + 1].cast("long")
        return F.struct(
            event[seq].alias(seq),
            *(event.item[name].alias(name) for name in item_cols),
            F.when(n_after > n_before, "on")
            .when(n_after < n_before, "off")
            .otherwise("rejected")
            .alias("action"),
            n_after.alias("active"),
            (F.col("cap") - n_after).alias("remaining"),
        )

    return slices.select(*keys, F.inline(F.transform("events", build_result)))


def _apply_toggle(held: Column, request: Column) -> Column:
    return (
        F.when(F.array_contains(held, request.item), F.array_remove(held, request.item))
        .when(F.size(held) < F.col("cap"), F.array_append(held, request.item))
        .otherwise(held)
    )
