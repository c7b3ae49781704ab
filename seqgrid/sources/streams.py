"""Read a stored log as a Structured Streaming source."""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession

from seqgrid.sources.files import (
    exists,
    is_dir,
    list_dir,
    replacement_for,
    set_modification_time,
)
from seqgrid.sources.schemas import SCHEMAS
from seqgrid.sources.tables import input_path, read_table

BACKLOG_BATCHES_SETTING = "spark.seqgrid.backlogBatches"
DEFAULT_BACKLOG_BATCHES = 3
_BYTES_PER_CHUNK = 4 << 20
_ARRIVALS_DIR = "arrivals"


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    work_dir: str,
    arrival: str = "received_at",
) -> DataFrame:
    """Stream an input table with its declared schema, processing the backlog in a few micro-batches.

    A directory is streamed directly, and later runs pick up newly added files. A single-file table
    is range-partitioned by ``arrival`` and staged under ``work_dir``. Later runs stage any rows
    added to the file, and raise ``ValueError`` if rows were removed.
    """
    n_batches = int(
        spark.conf.get(BACKLOG_BATCHES_SETTING, str(DEFAULT_BACKLOG_BATCHES))
    )
    path = latest_dir = input_path(data_dir, table)
    if not is_dir(spark, path):
        latest_dir = _stage_new_rows(
            read_table(spark, data_dir, table), path, arrival, n_batches, work_dir
        )
        path = f"{work_dir}/{_ARRIVALS_DIR}/*"
    files_per_batch = max(1, math.ceil(len(list_dir(spark, latest_dir)) / n_batches))
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(path)


def _stage_new_rows(
    df: DataFrame, path: str, arrival: str, n_batches: int, work_dir: str
) -> str:
    """Stage the rows added in this version of the file, unless already staged, and return their directory."""
    spark, (source_file,) = df.sparkSession, list_dir(df.sparkSession, path)
    arrivals_dir = f"{work_dir}/{_ARRIVALS_DIR}"
    version_dir = f"{arrivals_dir}/{source_file.modified}-{source_file.size}"
    if exists(spark, version_dir):
        return version_dir

    if previous_dirs := [
        f"{arrivals_dir}/{entry.name}" for entry in list_dir(spark, arrivals_dir)
    ]:
        staged_df = spark.read.schema(df.schema).parquet(*previous_dirs)
        if not staged_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"{path} has lost rows that the stream took in; start again with a new output folder"
            )
        df = df.exceptAll(staged_df)
    n_partitions = n_batches * math.ceil(
        source_file.size / n_batches / _BYTES_PER_CHUNK
    )
    with replacement_for(spark, version_dir, draft_dir=work_dir) as staging_path:
        df.repartitionByRange(n_partitions, arrival).write.parquet(staging_path)
        # The file source processes files in order of modification time.
        for age, part_file in enumerate(reversed(list_dir(spark, staging_path))):
            set_modification_time(
                spark,
                f"{staging_path}/{part_file.name}",
                int(time.time() - 2 * age) * 1000,
            )
    return version_dir
