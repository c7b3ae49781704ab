"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id bigint, text string"
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ("ta", "ka", "na", "ri", "mo", "su", "he", "yo"),
    "bb": ("sch", "ung", "ver", "ein", "ötz", "pf", "ich", "ge"),
    "cc": ("ли", "ко", "ст", "ва", "но", "жи", "ру", "да"),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def create_arrow_table(rows: Iterable[tuple], schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str = TEXTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema_ddl)).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("theirs") for name in names})


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every corpus table as Parquet. Tables that are not provided are written empty."""
    for table, schema_ddl in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(table, ()), schema_ddl),
            folder / f"{table}.parquet",
        )
    return str(folder)


def query_corpus(data_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(sql).fetchall()


def reference_component_ids(n_nodes: int, edges: Iterable[Sequence[int]]) -> list[int]:
    """Return the minimum node ID in the connected component of each node in ``range(n_nodes)``."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in list(components[b]):
                components[node] = components[a]
    return [int(min(component)) for component in components]
