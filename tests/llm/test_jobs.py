"""Tests for the corpus jobs on sample and empty tables."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from seqgrid.llm import jobs, licenses, line_dedup
from seqgrid.llm.cli import JOBS, main
from seqgrid.llm.tables import read_corpus_table
from seqgrid.plans.scratch import materialize
from tests.llm.corpora import query_corpus, write_corpus
from tests.support import assert_same_rows, physical_plan


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_return_empty_result(spark, tmp_path, name):
    assert JOBS[name](spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.benchmark_contamination, jobs.BENCHMARK_CONTAMINATION_SQL),
        (jobs.without_boilerplate, jobs.WITHOUT_BOILERPLATE_SQL),
    ],
    ids=["contamination", "boilerplate"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    expected = query_corpus(sample_dir, sql)
    assert 0 < sum(row[-1] > 0 for row in expected) < len(expected)
    assert_same_rows(job(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("module", "job"),
    [(licenses, jobs.document_licenses), (line_dedup, jobs.without_boilerplate)],
)
def test_job_does_not_run_python_on_executors(
    spark, sample_dir, monkeypatch, module, job
):
    captured_dfs = []
    monkeypatch.setattr(
        module, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    captured_dfs.append(job(spark, sample_dir))
    assert not any(
        node in physical_plan(df)
        for df in captured_dfs
        for node in ("Python", "Arrow", "ExistingRDD")
    )


def test_language_holdout_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    docs = query_corpus(sample_dir, "FROM documents")
    masked = [
        (doc_id, text, "leak" if is_held_out(doc_id) else lang, None, 0)
        for doc_id, text, lang, *_ in docs
    ]
    labels = {doc_id: lang for doc_id, _, lang, *_ in docs}
    actual = jobs.document_languages(
        spark, write_corpus(tmp_path, documents=masked)
    ).collect()

    assert_same_rows(
        [row[:2] for row in actual],
        [(doc_id, is_held_out(doc_id)) for doc_id in labels],
    )
    assert {row.lang_pred for row in actual} == set(labels.values()) and all(
        0 <= row.score <= 1 for row in actual
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in actual if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_holdout_recall_without_label_leakage(spark, sample_dir, tmp_path):
    labels = dict(query_corpus(sample_dir, "SELECT doc_id, quality FROM labels"))
    actual = jobs.quality_scores(spark, sample_dir).collect()
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in actual
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0

    flipped = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in labels.items()
    ]
    flipped_dir = write_corpus(
        tmp_path, documents=query_corpus(sample_dir, "FROM documents"), labels=flipped
    )
    assert_same_rows(jobs.quality_scores(spark, flipped_dir), actual)


def test_source_totals_are_within_half_a_document_of_target(spark, sample_dir):
    aggregations = [
        F.sum("size").alias("words"),
        F.sum("taken").alias("taken"),
        F.max("size").alias("longest"),
    ]
    mix = jobs.source_mix(spark, sample_dir)
    sources = sorted(
        mix.groupBy("source", "source_size", "target").agg(*aggregations).collect()
    )

    assert mix.filter(F.col("taken") > 3 * F.col("size")).isEmpty()
    assert sum(row.target for row in sources) == pytest.approx(
        sum(row.words for row in sources)
    )
    assert all(
        row.source_size == row.words
        and abs(row.taken - row.target) <= row.longest / 2 + 1
        for row in sources
    )
    per_weight = [
        row.target / (5, 2, 1)[n % 3]
        for n, row in enumerate(sources)
        if row.target < 3 * row.words
    ]
    assert per_weight == pytest.approx(per_weight[:1] * len(per_weight))


def test_exact_duplicates_share_fingerprint_and_group(spark, sample_dir):
    actual = {
        doc_id: rest
        for doc_id, *rest in jobs.near_duplicate_texts(spark, sample_dir).collect()
    }
    canonical_ids = query_corpus(
        sample_dir, "SELECT doc_id, min(doc_id) OVER (PARTITION BY text) FROM documents"
    )
    assert all(
        actual[doc_id] == actual[canonical_id] for doc_id, canonical_id in canonical_ids
    )
    assert all(
        f"{int(digest, 16):016x}" == digest and group <= doc_id
        for doc_id, (digest, group) in actual.items()
    )


def test_detects_license_notices(spark, sample_dir):
    actual = (
        jobs.document_licenses(spark, sample_dir)
        .filter(F.size("licenses") > 0)
        .select("doc_id")
    )
    expected = query_corpus(
        sample_dir,
        "SELECT doc_id FROM documents WHERE regexp_matches(text, 'Licens|rights res')",
    )
    assert expected
    assert_same_rows(actual, expected)


def test_cli_writes_balanced_shard_assignments(spark, sample_dir, tmp_path):
    for _ in range(2):
        main(
            [
                "run",
                "shard_assignments",
                "--input",
                sample_dir,
                "--output",
                str(tmp_path),
            ]
        )
    rows = spark.read.parquet(str(tmp_path / "shard_assignments")).collect()
    loads = Counter()
    for row in rows:
        loads[row.shard] += row.size

    texts = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", F.col("text").cast("binary"))
        .collect()
    )
    assert_same_rows(
        [row[:3] for row in rows],
        [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts],
    )
    assert sorted(loads) == list(range(24)) and max(loads.values()) < 1.02 * min(
        loads.values()
    )
    assert [path.name for path in (tmp_path / "slot_map").iterdir()] == ["v000001"]
