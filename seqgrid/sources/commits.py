"""Versioned Parquet tables for fault-tolerant incremental loads and streams.

Each commit is a ``version=N`` directory that becomes visible only once its write completes. A job
computes commit N from its input and the commits before N. Reruns are therefore idempotent: they write
the same rows to the same directory, with no data loss or duplicates.

Files are sorted by key, so a lookup of a few keys skips most of them. Every eight commits are compacted
into one sorted run, every eight runs into a larger one, and so on. The number of directories that a read
opens thus grows only logarithmically with the number of commits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from seqgrid.plans.ranges import KeyLookup, sorted_writer
from seqgrid.sources.files import is_write_complete, list_dir, archive_existing

VERSION_COLUMN = "version"
COMMITS_PER_MERGE = 8
_RETRACTED_COLUMN = "is_retracted"


class CommitLog:
    """An append-only, single-writer table. ``condense`` optionally reduces the rows during compaction."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self.spark = spark
        self.path = path
        self._key = key
        self._condense = condense
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._versioned = StructType(
            [*self.schema, StructField(VERSION_COLUMN, LongType())]
        )
        self._known: list[int] | None = None

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed versions, oldest first. With ``before``, the cached directory listing is reused."""
        if before is None or self._known is None:
            self._known = self._begun()
            # Commits are written in order, so only the latest can be incomplete.
            while self._known and not is_write_complete(
                self.spark, self.folder(self._known[-1])
            ):
                self._known.pop()
        return [
            version for version in self._known if before is None or version < before
        ]

    def folder(self, version: int) -> str:
        """Return the directory path of a commit."""
        return f"{self.path}/{VERSION_COLUMN}={version}"

    def commit(self, version: int, df: DataFrame) -> DataFrame:
        """Write a commit, replacing any previous attempt, and return its stored rows."""
        previous_versions = self.versions(before=version)
        self._merge_runs(previous_versions)
        self._write(df.select(*self.schema.names), self.folder(version))
        self._known = [*previous_versions, version]
        return self._read_parts([version], []).drop(VERSION_COLUMN)

    def roll_back(self, first: int) -> None:
        """Archive commit ``first`` and all later commits."""
        for version in reversed(self._begun()):
            if version >= first:
                archive_existing(self.spark, self.folder(version))
        self._known = None

    def read(
        self, before: int | None = None, only: KeyLookup | None = None
    ) -> DataFrame:
        """Read all completed commits, or those preceding ``before``, including the ``version`` column."""
        versions = self.versions(before)
        df = self._read_last(versions)
        return only.pick_from(df) if only and versions else df

    def _begun(self) -> list[int]:
        version_strings = (
            entry.name.partition(f"{VERSION_COLUMN}=")[2]
            for entry in list_dir(self.spark, self.path)
        )
        return sorted(map(int, filter(None, version_strings)))

    def _read_last(
        self, versions: Sequence[int], n_commits: int | None = None
    ) -> DataFrame:
        """Read the last ``n_commits`` of ``versions`` (all by default), using the largest compacted runs available."""
        uncompacted_versions, run_paths, end = [], [], len(versions)
        while end > (0 if n_commits is None else len(versions) - n_commits):
            available_lengths = (
                length
                for length in reversed(_run_lengths(end))
                if self._has_run(versions[end - 1], length)
            )
            length = next(available_lengths, 1)
            if length == 1:
                uncompacted_versions.append(versions[end - 1])
            else:
                run_paths.append(self._run_folder(versions[end - 1], length))
            end -= length
        return self._read_parts(uncompacted_versions, run_paths)

    def _read_parts(
        self, uncompacted_versions: Sequence[int], run_paths: Sequence[str]
    ) -> DataFrame:
        if uncompacted_versions:
            reader = self.spark.read.schema(self._versioned).option(
                "basePath", self.path
            )
            df = reader.parquet(*map(self.folder, uncompacted_versions))
        else:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._versioned
            )
            df = self.spark.range(1).select(*null_columns).limit(0)
        return (
            df.union(self.spark.read.schema(self._versioned).parquet(*run_paths))
            if run_paths
            else df
        )

    def _merge_runs(self, versions: Sequence[int]) -> None:
        for length in _run_lengths(len(versions))[-1:]:
            if not self._has_run(versions[-1], length):
                compacted_df = self._condense(self._read_last(versions, length)).select(
                    *self._versioned.names
                )
                # Salt with the row hash so that a hot key can span several range partitions.
                partitioned_df = compacted_df.repartitionByRange(
                    self._key, F.xxhash64(*compacted_df.columns)
                )
                self._write(partitioned_df, self._run_folder(versions[-1], length))

    def _has_run(self, last_version: int, length: int) -> bool:
        return is_write_complete(self.spark, self._run_folder(last_version, length))

    def _run_folder(self, last_version: int, length: int) -> str:
        """Return a run's path. It is nested in its last commit, so replacing that commit invalidates the run."""
        return f"{self.folder(last_version)}/_merged/{length}"

    def _write(self, df: DataFrame, folder: str) -> None:
        archive_existing(self.spark, folder)
        sorted_writer(df, self._key).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(folder)


class UpsertTable:
    """A keyed, merge-on-read table whose commits contain only changed rows.

    Each key resolves to its most recently committed row. With ``lowest``, it resolves instead to the
    row that minimizes that expression, so a writer does not need to read the existing data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        lowest: Column | None = None,
    ) -> None:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        log_schema = StructType(
            [*schema, StructField(_RETRACTED_COLUMN, BooleanType())]
        )
        self.keys, self.columns = list(keys), schema.names
        self.log = CommitLog(spark, path, log_schema, keys[0], self._deciding_rows)
        self._precedence = (
            F.col(_RETRACTED_COLUMN).cast("long") - 2 * F.col(VERSION_COLUMN)
            if lowest is None
            else lowest
        )

    def upsert(
        self, version: int, df: DataFrame, retract: DataFrame | None = None
    ) -> None:
        """Upsert the rows of ``df`` and delete the keys in ``retract`` that are not in ``df``."""
        changes = df.select(*self.columns, F.lit(False).alias(_RETRACTED_COLUMN))
        if retract is not None:
            tombstones = retract.select(
                *self.keys, F.lit(True).alias(_RETRACTED_COLUMN)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.log.commit(version, changes)

    def read(
        self, before: int | None = None, only: KeyLookup | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding ``before``. ``only`` must start with the first key column."""
        return (
            self._deciding_rows(self.log.read(before, only))
            .filter(~F.col(_RETRACTED_COLUMN))
            .select(*self.columns)
        )

    def _deciding_rows(self, changes: DataFrame) -> DataFrame:
        value_columns = [name for name in changes.columns if name not in self.keys]
        return changes.groupBy(*self.keys).agg(
            *(F.min_by(name, self._precedence).alias(name) for name in value_columns)
        )


def _run_lengths(n_commits: int) -> list[int]:
    """Return the lengths of the runs that end after ``n_commits`` commits, in ascending order."""
    powers = (
        COMMITS_PER_MERGE**exponent for exponent in range(1, n_commits.bit_length())
    )
    return [length for length in powers if n_commits % length == 0]
