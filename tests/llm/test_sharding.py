"""Tests for shard balance, row positions and data movement between slot map versions."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from seqgrid.llm.sharding import assign_shards, file_address, record_bytes, write_shards
from seqgrid.llm.slot_map import SlotMap
from tests.llm.corpora import create_df, with_conflicting_columns
from tests.support import assert_same_rows


def assert_balanced(sizes_by_shard, n_shards, tolerance):
    loads = Counter()
    for shard, size in sizes_by_shard:
        loads[shard] += size
    assert sorted(loads) == list(range(n_shards))
    assert all(
        load == pytest.approx(loads.total() / n_shards, rel=tolerance)
        for load in loads.values()
    )


def assert_positions_are_contiguous(rows):
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, position)
        for shard, count in counts.items()
        for position in range(count)
    ]
    assert_same_rows([(row.shard, row.position) for row in rows], expected)


@pytest.mark.parametrize(
    ("n_shards", "most_moved"), [(24, 0), (25, 0.05), (23, 0.05), (48, 0.55)]
)
def test_resharding_keeps_data_movement_near_minimum(n_shards, most_moved):
    rng = random.Random(0)
    sizes = {slot: int(rng.lognormvariate(8, 1)) for slot in range(4096)}
    before = SlotMap.striped(4096, 24).rebalanced(sizes, 24, 0.005)
    after = before.rebalanced(sizes, n_shards, 0.005)

    assert_balanced(zip(after.shards, sizes.values()), n_shards, 0.005)
    moved_size = sum(
        size
        for slot, size in sizes.items()
        if before.shards[slot] != after.shards[slot]
    )
    assert moved_size <= most_moved * sum(sizes.values())


def test_oversized_slot_does_not_unbalance_other_shards():
    sizes = {0: 10_000, **dict.fromkeys(range(1, 31), 10)}
    shards = SlotMap.striped(31, 4).rebalanced(sizes, 4, 0.005).shards
    assert sorted(Counter(shards).values()) == [1, 10, 10, 10]


def test_slot_map_retains_versions_and_ignores_incomplete_writes(spark, tmp_path):
    v1 = SlotMap(1, 2, [0, 1], [])
    v2 = SlotMap(2, 2, [1, 0], [-5])
    assert SlotMap.load(spark, str(tmp_path)) is None
    for slot_map in (v1, v2):
        slot_map.store(spark, str(tmp_path))
    (tmp_path / "v000002" / "_SUCCESS").unlink()
    assert SlotMap.load(spark, str(tmp_path)) == v1

    v2.store(spark, str(tmp_path))
    assert (
        SlotMap.load(spark, str(tmp_path)),
        SlotMap.load(spark, str(tmp_path), version=1),
    ) == (v2, v1)
    with pytest.raises(AnalysisException):
        v2.store(spark, str(tmp_path))


def test_shards_stay_balanced_with_hot_key(spark, tmp_path):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "repeat(string(if(id % 3 = 0, 777, id % 2000)), 20) AS text"
    )

    def run_sharding(n_shards):
        return assign_shards(
            docs,
            n_shards,
            str(tmp_path / "map"),
            size=record_bytes("text"),
            group=["text"],
        )

    sharded = run_sharding(6)
    rows = sorted(sharded.collect())
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert len(shards_by_text.pop("777" * 20)) == 6 and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
    assert_balanced([(row.shard, len(row.text) + 8) for row in rows], 6, 0.005)
    assert_positions_are_contiguous(rows)
    assert sorted(run_sharding(6).collect()) == rows

    resharded = sorted(run_sharding(7).collect())
    assert_balanced([(row.shard, len(row.text) + 8) for row in resharded], 7, 0.005)
    assert {row.map_version for row in resharded} == {2}
    assert [row.virtual_slot for row in resharded] == [row.virtual_slot for row in rows]
    assert (
        sum(old.shard != new.shard for old, new in zip(rows, resharded))
        < 1.1 * len(rows) / 7
    )

    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    positions = [
        position
        for file in files
        for position in pq.ParquetFile(file).read()["position"].to_pylist()
    ]
    assert positions == list(range(sum(row.shard == 3 for row in rows)))


def test_duplicates_are_distributed_identically_with_or_without_file_address(
    spark, tmp_path
):
    ids = spark.range(6000).selectExpr("if(id % 3 = 0, NULL, id div 3) AS doc_id")
    docs = ids.selectExpr("doc_id", "repeat('x', 20 + nvl(doc_id, 0) % 7) AS text")
    docs.write.parquet(str(tmp_path / "docs"))
    docs.groupBy(*docs.columns).count().write.parquet(str(tmp_path / "counted"))
    parquet_docs = spark.read.parquet(str(tmp_path / "docs"))
    exploded_docs = spark.read.parquet(str(tmp_path / "counted")).selectExpr(
        "*", "explode(sequence(1, count))"
    )

    def run_sharding(docs):
        return assign_shards(
            docs,
            6,
            str(tmp_path / "map"),
            size=record_bytes("text"),
            address=file_address(docs),
        )

    sharded = run_sharding(parquet_docs)
    rows = sharded.collect()
    shards_by_id = defaultdict(set)
    for row in rows:
        shards_by_id[row.doc_id].add(row.shard)
    assert_same_rows([row[:2] for row in rows], docs.collect())
    assert_balanced([(row.shard, len(row.text) + 8) for row in rows], 6, 0.005)
    assert_positions_are_contiguous(rows)
    assert len(shards_by_id.pop(None)) == 6 and sum(
        len(shards) == 2 for shards in shards_by_id.values()
    ) > 0.75 * len(shards_by_id)
    assert set(parquet_docs.inputFiles()) <= set(sharded.inputFiles())

    assert file_address(docs) is None
    assert_same_rows(run_sharding(docs), rows)
    assert_same_rows(run_sharding(exploded_docs.select(*docs.columns)), rows)


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [(1, "é"), (1, "é"), (None, ""), (None, None), (2, "x" * 2_000_000)]
    docs = with_conflicting_columns(
        create_df(spark, rows), "size", "slot", "offset", "group", "Shard"
    )
    sharded = assign_shards(docs, 3, str(tmp_path), size=record_bytes("text"))

    assert sharded.columns == [
        *docs.columns[:-1],
        "shard",
        "virtual_slot",
        "position",
        "map_version",
    ]
    actual = sharded.select(
        "doc_id", record_bytes("text"), "offset", "shard", "position"
    ).collect()
    expected_sizes = [(1, 10), (1, 10), (None, 8), (None, 8), (2, 2_000_008)]
    assert_same_rows(
        [row[:3] for row in actual], [(*row, "theirs") for row in expected_sizes]
    )
    assert_positions_are_contiguous(actual)
