"""Tests for the batching, tokenization, ranking and connected components helpers used by the corpus operators."""

import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seqgrid.llm.batches import text_chunks, rebatch_by_group
from seqgrid.llm.columns import pack_row, unpack_row
from seqgrid.llm.components import TASK_LINKS_SETTING, union_trees, with_component_ids
from seqgrid.llm.ordering import materialize_with_rank, with_offsets
from seqgrid.llm.tokens import CodePointBatch, fold_alphanumeric
from tests.llm.corpora import create_df, reference_component_ids
from tests.support import assert_same_rows, settings


def test_chunking_keeps_texts_intact_and_in_order():
    texts = ["a" * 100_000, None, "b" * 300_000, "", "c"]
    chunks = list(text_chunks(pa.array(texts)))
    assert len(chunks) == 2
    assert sum(chunks, []) == [text or "" for text in texts]


@given(st.lists(st.integers(0, 5)), st.lists(st.integers(0, 30)))
def test_rebatching_does_not_split_groups(keys, split_points):
    batch = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        batch[start:end] for start, end in pairwise([0, *sorted(split_points), 1000])
    ]
    rebatched_keys = [
        table["key"].to_pylist() for table in rebatch_by_group(batches, "key")
    ]
    assert sum(rebatched_keys, []) == sorted(keys)
    assert all(
        previous[-1] < current[0] for previous, current in pairwise(rebatched_keys)
    )


@given(st.lists(st.text("abAé1 ,\n\0", max_size=20)), st.integers(1, 4))
def test_ngram_hashes_match_iff_words_match(texts, ngram_size):
    expected = []
    for text_index, text in enumerate(texts):
        words = "".join(map(fold_alphanumeric, text)).split()
        expected += [
            (text_index, tuple(words[start : start + ngram_size]))
            for start in range(len(words) - ngram_size + 1)
        ]
    hashes, text_indices = (
        CodePointBatch(texts).words(fold_alphanumeric).ngrams(ngram_size)
    )
    ngrams = [ngram for _, ngram in expected]
    assert text_indices.tolist() == [text_index for text_index, _ in expected]
    assert len(set(zip(hashes, ngrams))) == len(set(hashes)) == len(set(ngrams))


def test_word_hash_is_consistent_across_chunks():
    standalone, in_context = (
        CodePointBatch(texts).words(fold_alphanumeric)
        for texts in (["word"], ["x" * 999, "a Word!"])
    )
    assert standalone.hashes[-1] == in_context.hashes[-1]


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_trees_uses_minimum_index_as_root(edges):
    roots = np.arange(20)
    for edge_batch in (edges[::2], edges[1::2]):
        union_trees(roots, *np.array(edge_batch, int).reshape(-1, 2).T)
    assert roots.tolist() == reference_component_ids(20, edges)


def test_connected_components_of_chain_and_star_across_tasks(spark):
    nodes = random.Random(0).sample(range(150), 150)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], leaf) for leaf in nodes[61:140]),
        (nodes[0], nodes[0]),
    ]
    df = create_df(spark, [(node, -node) for node in nodes], "id bigint, node bigint")
    with settings(spark, {TASK_LINKS_SETTING: "25"}):
        labelled = with_component_ids(
            df,
            "id",
            create_df(spark, [(-a, -b) for a, b in edges], "a bigint, b bigint"),
        )
    assert_same_rows(
        labelled.select("id", "component_id"),
        enumerate(reference_component_ids(150, edges)),
    )


def test_ranks_are_contiguous_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked, n_rows = materialize_with_rank(
            spark.range(500).select((499 - F.col("id")).alias("value")), ["value"]
        )
    assert n_rows == 500 and len(ranked.inputFiles()) > 1
    assert_same_rows(ranked, [(n, n) for n in range(500)])


def test_offsets_are_running_totals_in_hash_order(spark):
    df = spark.range(600).select(
        F.least("id", F.lit(2)).alias("key"), F.xxhash64("id").alias("draw"), "id"
    )
    rows = sorted(
        with_offsets(df, "key", "draw", F.col("id")).filter("key = 2").collect()
    )
    assert [row.offset for row in rows] == list(
        accumulate((row.id for row in rows[:-1]), initial=0)
    )


def test_pack_and_unpack_handle_arbitrary_column_names(spark):
    df = spark.range(1).select(
        *(F.lit(n).alias(name) for n, name in enumerate(["row", "a.b", "Score", "x y"]))
    )
    result = unpack_row(pack_row(df, score=F.lit(9)), score=F.col("score"))
    assert result.first().asDict() == {"row": 0, "a.b": 1, "score": 9, "x y": 3}
