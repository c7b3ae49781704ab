"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or directory."""

    name: str
    size: int
    modified: int


def list_dir(spark: SparkSession, path: str) -> list[FileEntry]:
    """List non-hidden entries, sorted by name. A file returns its own entry; a missing path returns an empty list."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    entries = (
        FileEntry(
            status.getPath().getName(), status.getLen(), status.getModificationTime()
        )
        for status in statuses
    )
    return sorted(entry for entry in entries if not entry.name.startswith(("_", ".")))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Check whether the path is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Check whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


def archive_existing(spark: SparkSession, path: str) -> None:
    """Move any existing data at ``path`` to the hidden sibling directory ``_replaced``, ahead of a new write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        _move(
            spark,
            path,
            f"{hadoop_path.getParent().toString()}/_replaced/{hadoop_path.getName()}-{timestamp}",
        )


@contextmanager
def replacement_for(
    spark: SparkSession, path: str, draft_dir: str | None = None
) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` only if the ``with`` block succeeds.

    Until then, readers see the previous data. The hidden staging directory is next to ``path`` or in ``draft_dir``.
    """
    _, hadoop_path = _get_fs_and_path(spark, path)
    staging_path = (
        f"{draft_dir or hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    try:
        yield staging_path
        archive_existing(spark, path)
        _move(spark, staging_path, path)
    finally:
        remove_dir(spark, staging_path)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _move(spark: SparkSession, path: str, new_path: str) -> None:
    (fs, hadoop_path), (_, new_hadoop_path) = _get_fs_and_path(
        spark, path
    ), _get_fs_and_path(spark, new_path)
    if not (
        fs.mkdirs(new_hadoop_path.getParent())
        and fs.rename(hadoop_path, new_hadoop_path)
    ):
        raise OSError(f"could not move {path} to {new_path}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
