"""Join, shuffle and projection helpers that control the physical plan."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``keys`` using null-safe equality.

    A null-safe join gets its own shuffle on both sides. Adaptive query execution (AQE) needs this to
    split a skewed key in ``df``; it cannot do so when a join shares its shuffle with an aggregation.
    """
    if not keys:
        raise ValueError("at least one key column is needed")
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, ahead of compute-heavy work on small inputs.

    Without an explicit partition count, AQE would coalesce these partitions because they look small.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def with_costly_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns that must be evaluated exactly once per row.

    The optimizer inlines an ordinary projection into downstream filters and lambdas, where it would
    be re-evaluated for every reference. It never inlines the output of a generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), F.inline(F.array(values))
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so the module does not have to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
