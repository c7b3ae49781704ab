"""Materialize intermediate results to shared storage so that long-running jobs survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from seqgrid.sources.files import remove_dir

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16

_scoped_scratch_dirs: ContextVar[list[str]] = ContextVar("folders_in_scope")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the session's checkpoint directory."""
    path = f"{_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    _scoped_scratch_dirs.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in this context on exit. Results must be written before then.

    Directories created outside a scope are retained because a lazily evaluated DataFrame may still
    read them.
    """
    token = _scoped_scratch_dirs.set(scratch_dirs := [])
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for path in scratch_dirs:
            remove_dir(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage and gives Spark accurate size statistics for choosing between
    broadcast and shuffle joins downstream.
    """
    path = new_scratch_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_partitioned(df: DataFrame, partition_col: str) -> DataFrame:
    """Like ``materialize``, but partition the output by ``partition_col`` to enable partition pruning.

    Tasks use concurrent output writers and fall back to sorting only when they reach the open file limit.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, "stage")
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    try:
        df.write.partitionBy(partition_col).parquet(path)
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, which is faster than writing a table.

    A checkpoint retains Spark's size estimate for ``df``. These estimates grow without bound in
    iterative joins, so use ``materialize`` in that case.
    """
    sc = df.sparkSession.sparkContext
    root = _checkpoint_root(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return df.checkpoint()


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="seqgrid-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
