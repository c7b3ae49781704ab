"""Helpers for reading corpus tables and creating small in-memory DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.sources.tables import input_path

_NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the following corpus tables, including any extra columns.

    - ``documents``: ``doc_id``, ``text``, ``lang``, ``source``
    - ``labels``: ``doc_id``, ``quality``
    - ``benchmark``: ``item_id``, ``text``
    - ``embeddings``: ``vec_id``, ``embedding``
    - ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
    """
    return spark.read.parquet(input_path(data_dir, table_name))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so Spark can read it without starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set excluded from all training. Null ids are held out."""
    return F.coalesce(
        F.crc32(F.col(id_column).cast("string")) % _NUM_FOLDS == 0, F.lit(True)
    )
