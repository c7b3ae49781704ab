"""Helpers to build input tables and to compare results."""

from __future__ import annotations

import json
from collections import Counter, defaultdict, namedtuple
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from seqgrid.sources.schemas import SCHEMAS
from tests.plain_games import Board

Task = namedtuple("Task", "rows_scanned rows_shuffled")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@cache
def arrow_schema(table: str) -> pa.Schema:
    type_mapping = {
        "timestamp_ntz": "timestamp",
        "array<array<bigint>>": "bigint[][]",
        "array<bigint>": "bigint[]",
        "struct<steps: bigint, turn: bigint>": "struct(steps bigint, turn bigint)",
    }
    ddl = SCHEMAS[table]
    for spark_type, duckdb_type in type_mapping.items():
        ddl = ddl.replace(spark_type, duckdb_type)
    return pa.table(
        duckdb.connect().execute(f"CREATE TABLE t ({ddl})").table("t")
    ).schema


def write_parquet_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    schema = arrow_schema(table)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables as Parquet, leaving those not given in `tables` empty."""
    for table in SCHEMAS:
        write_parquet_rows(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def run_query(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(sql)


@cache
def played_boards(data_dir: str) -> dict[int, Board]:
    """Replay every board with a matching config in pure Python and return the boards by ID."""
    boards_sql = """
        SELECT board_id, game, height, width, run_length, mine_count FROM boards JOIN board_configs USING (config_id)
    """
    boards = {
        board_id: Board(*config)
        for board_id, *config in run_query(data_dir, boards_sql).fetchall()
    }
    offsets = defaultdict(
        list,
        run_query(
            data_dir, "SELECT board_id, list(cell_offset) FROM mine_draws GROUP BY 1"
        ).fetchall(),
    )
    for board_id, board in boards.items():
        board.hide_mines(offsets[board_id])
    clicks_sql = "SELECT DISTINCT board_id, seq, button, r, c, ts FROM cell_events ORDER BY board_id, seq"
    for board_id, *click in run_query(data_dir, clicks_sql).fetchall():
        if board_id in boards:
            boards[board_id].click(*click)
    return boards


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, rounding floats to nine decimal places."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:5]}; {len(missing)} missing: {missing[:5]}"


def area_under_roc(pairs: Iterable[tuple[bool, float]]) -> float:
    labels, scores = map(np.array, zip(*pairs))
    negatives = np.sort(scores[~labels])
    positives = scores[labels]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def task_log(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Capture a Spark event log for the block. On exit, fill the yielded list with the row counts each task read."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    tasks = []
    folder.mkdir()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield tasks
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "tasks").read_text().splitlines():
        if line.startswith('{"Event":"SparkListenerTaskEnd"') and (
            metrics := json.loads(line).get("Task Metrics")
        ):
            input_metrics = metrics["Input Metrics"]
            shuffle_metrics = metrics["Shuffle Read Metrics"]
            tasks.append(
                Task(
                    input_metrics["Records Read"], shuffle_metrics["Total Records Read"]
                )
            )


def _normalize_value(value: object) -> object:
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value
