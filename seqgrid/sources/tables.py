"""Parquet I/O for batch jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seqgrid.plans.scratch import new_scratch_dir
from seqgrid.sources.files import replacement_for
from seqgrid.sources.schemas import SCHEMAS


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which is either a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))


def output_path(spark: SparkSession, output_dir: str | None, table: str) -> str:
    """Return an output table's path under ``output_dir``, or a new scratch directory if that is not set."""
    return f"{output_dir}/{table}" if output_dir else new_scratch_dir(spark, table)


def publish_table(
    df: DataFrame, output_dir: str | None, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an output table with ``df`` and return the stored rows.

    The previous version stays in place until the new one is complete, and is then archived, not
    deleted. With ``partition_by``, rows are rebalanced first, so that a small partition gets one file
    and a large one is written by many tasks.
    """
    path = output_path(df.sparkSession, output_dir, table)
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    with replacement_for(df.sparkSession, path) as staging_path:
        output_df.write.partitionBy(*partition_by).parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
