"""Tests for boilerplate removal based on each line's distinct site count."""

from pyspark.sql import functions as F

from seqgrid.llm.line_dedup import remove_boilerplate, find_frequent_lines
from tests.llm.corpora import create_df, with_conflicting_columns
from tests.support import assert_same_rows


def test_uses_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    # Line n appears on n distinct sites, twice per site.
    lines = spark.range(1, 500).select(
        F.col("id").alias("line"), F.explode(F.expr("sequence(1, 2 * id)")).alias("n")
    )
    occurrences = lines.select(
        "line", F.xxhash64("line", F.col("n") % F.col("line")).alias("site")
    )
    actual = find_frequent_lines(occurrences, min_sites=200, sketch_bits=6).collect()

    assert sorted(row.line for row in actual) == list(range(200, 500))
    assert all(row.n_sites == row.line for row in actual if row.is_exact)
    assert any(row.n_sites != row.line for row in actual if not row.is_exact)


def test_removes_only_lines_meeting_min_sites(spark):
    long_text = "\n".join(f"line {n}\nMenu" for n in range(50_000))
    cases = [
        (
            (1, "Menu\nfirst\n\nOur footer\nTwo sites", "a"),
            ("first\n\nOur footer\nTwo sites", 5, 1),
        ),
        ((2, "Our footer\nOur footer\n", "a"), ("Our footer\nOur footer\n", 3, 0)),
        (
            (3, "second\r\n\tMenu \r\n\nTwo sites\nMenu", "b"),
            ("second\r\n\nTwo sites", 5, 2),
        ),
        ((3, "menu\n\nsame id", "c"), ("menu\n\nsame id", 3, 0)),
        ((None, "Menu", None), ("", 1, 1)),
        ((None, "Menu", None), ("", 1, 1)),
        ((5, None, "c"), (None, 0, 0)),
        ((6, "", "d"), ("", 1, 0)),
        ((7, long_text, "a"), (long_text.replace("\nMenu", ""), 100_000, 50_000)),
    ]
    docs = create_df(
        spark, [row for row, _ in cases], "doc_id bigint, text string, source string"
    )
    cleaned = remove_boilerplate(
        with_conflicting_columns(docs, "lines", "removed", "site", "n_lines"),
        min_sites=3,
    )

    assert_same_rows(
        cleaned.select("doc_id", "source", "lines", "text", "n_lines", "n_removed"),
        [
            (doc_id, source, "theirs", *expected)
            for (doc_id, _, source), expected in cases
        ],
    )
