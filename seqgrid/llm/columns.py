"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"


def pack_row(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all columns of ``df`` into the ``ROW`` struct and add the operator's working columns."""
    return df.select(
        F.struct("*").alias(ROW),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def unpack_row(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Unpack the ``ROW`` struct and add the result columns, replacing any with the same name (case-insensitive)."""
    columns = {
        name.lower(): F.col(ROW)[name].alias(name)
        for name in df.schema[ROW].dataType.names
    }
    columns |= {
        name.lower(): column.alias(name) for name, column in result_columns.items()
    }
    return df.select(*columns.values())
