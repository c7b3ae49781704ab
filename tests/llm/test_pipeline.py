"""Tests for the pipeline on a corpus with injected data quality issues."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from seqgrid.plans.scratch import materialize
from tests.llm.corpora import (
    SCHEMAS,
    SYLLABLES,
    create_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows


def test_pipeline_applies_each_stage_and_retains_clean_documents(
    spark, tmp_path, monkeypatch
):
    rng, languages = random.Random(0), list(SYLLABLES)
    benchmark_text = generate_text(rng, 30)
    clean = [
        (generate_text(rng, 3000 if n < 2 else 100, languages[n % 3]), languages[n % 3])
        for n in range(600)
    ]
    no_letters = [(None, "aa"), ("", None), ("1 2 3", "bb")]
    duplicates = [clean[5], (clean[6][0].upper(), "aa"), (f"{clean[0][0]} tana", "aa")]
    contaminated = [
        (f"{generate_text(rng, 200)} {benchmark_text} {generate_text(rng, 200)}", "aa")
    ]
    rows = [
        (n, *doc, f"source {n // 3 % 2}", 0)
        for n, doc in enumerate(clean + contaminated + duplicates + no_letters)
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(0, benchmark_text)])

    outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda docs: outputs.append(materialize(docs)) or outputs[-1],
    )
    sharded = corpus_pipeline.run(spark, data_dir).collect()
    identified, deduplicated, decontaminated, mixed = (
        sorted(map(tuple, docs.collect())) for docs in outputs[:-1]
    )

    assert (identified, deduplicated, decontaminated) == (
        rows[:604],
        rows[:601],
        rows[:600],
    )
    assert set(mixed) < set(decontaminated) and max(Counter(mixed).values()) == 2
    word_counts = Counter()
    for _, text, _, source, _ in mixed:
        word_counts[source] += len(text.split())
    assert word_counts["source 0"] / word_counts.total() == pytest.approx(
        5 / 7, abs=0.03
    )
    assert sorted(row[:5] for row in sharded) == mixed and {
        row.shard for row in sharded
    } == set(range(24))


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [0, 1, 1, 2, 5]),
        ("simhash_near_dedup", [0, 1, 2, 3, 5]),
        ("decontamination", [0, 1, 1, 3, 4, 5]),
        ("source_mixing", [0] * 3 + [1] * 6 + [2, 3, 4] * 3 + [5]),
        ("sharding", [0, 1, 1, 2, 3, 4, 5]),
    ],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, stage, kept
):
    rng = random.Random(1)
    rows = [
        (None, generate_text(rng, 40), None, None, None),
        (1, generate_text(rng, 40), "aa", "small", 0),
        (2, generate_text(rng, 40), "aa", "small", 0),
        (3, None, "aa", "small", None),
        (4, "", None, "small", 0),
        (5, generate_text(rng, 200_000), "aa", "large", 0),
    ]
    conflicting_columns = [
        "row",
        "id",
        "size",
        "score",
        "fingerprint",
        "count",
        "pattern",
        "slot",
        "offset",
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*rows, rows[1]], SCHEMAS["documents"]), *conflicting_columns
    )
    actual = dict(corpus_pipeline.STAGES)[stage](
        spark, docs, write_corpus(tmp_path, benchmark=[(0, rows[2][1])])
    )

    assert actual.columns[: len(docs.columns)] == docs.columns
    assert_same_rows(
        actual.select(*docs.columns),
        [(*rows[n], *["theirs"] * len(conflicting_columns)) for n in kept],
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
