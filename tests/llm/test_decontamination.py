"""Test the containment search against a brute-force comparison of every benchmark item and document."""

import random
import re

from seqgrid.llm import decontamination
from seqgrid.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    SCHEMAS,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_contamination(docs, items):
    def extract_shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    item_shingles = [(item_id, extract_shingles(text)) for item_id, text in items]
    for doc_id, text in docs:
        doc_shingles = extract_shingles(text)
        scored_pairs = (
            (doc_id, item_id, len(shingles & doc_shingles) / len(shingles))
            for item_id, shingles in item_shingles
        )
        yield from (pair for pair in scored_pairs if pair[2] >= 0.8)


def contaminated_corpus():
    """Return documents and items of varying length, inserted verbatim, reformatted, truncated, edited and split."""
    rng = random.Random(0)
    items = [
        generate_text(rng, n_words)
        for n_words in (5, 6, 9, 14, 19, 24, 36, 54, 104, 404, 2004)
    ]
    docs = [generate_text(rng, 300) for _ in range(30)] + items
    for item in items:
        words = item.split()
        threshold_length = 4 + -(-4 * (len(words) - 4) // 5)
        middle = len(words) // 2
        passages = [
            ",\n".join(words).upper(),
            " ".join(words[:threshold_length]),
            " ".join(words[: threshold_length - 1]),
            " ".join([*words[:middle], "edited", *words[middle + 1 :]]),
            " ".join([*words[:middle], generate_text(rng, 3000), *words[middle:]]),
        ]
        docs += [
            f"{generate_text(rng, rng.randrange(400))} “{passage}” {generate_text(rng, 200)}"
            for passage in passages
        ]
    docs.append(f"{generate_text(rng, 100_000)} {items[0]}. {items[3]}")
    return list(enumerate(docs)), list(enumerate(items))


def test_matches_brute_force_reference(spark):
    docs, items = contaminated_corpus()
    expected = list(reference_contamination(docs, items))
    assert {0.8, 1.0} < {containment for *_, containment in expected}
    assert_same_rows(
        find_contamination(
            create_df(spark, docs), create_df(spark, items, SCHEMAS["benchmark"])
        ),
        expected,
    )


def test_undersized_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_ADDRESS_BITS", 8)
    docs, items = contaminated_corpus()
    docs, items = docs[:60], items[2:]
    matches = find_contamination(
        create_df(spark, docs), create_df(spark, items, SCHEMAS["benchmark"])
    )
    assert_same_rows(matches, reference_contamination(docs, items))


def test_boilerplate_does_not_inflate_candidates_or_hide_contamination(
    spark, monkeypatch
):
    rng = random.Random(0)
    boilerplate = generate_text(rng, 24)
    items = list(
        enumerate(f"{boilerplate} {generate_text(rng, 20)}" for _ in range(200))
    )
    # Each contaminated document is exactly at the threshold and omits only non-boilerplate words.
    contaminated = [
        f"{generate_text(rng, 100)} {' '.join(text.split()[:-8])} end"
        for _, text in items[:50]
    ]
    docs = list(
        enumerate(
            [
                *contaminated,
                *(f"{generate_text(rng, 50)} {boilerplate} end" for _ in range(300)),
            ]
        )
    )

    calls = []
    find_candidates = decontamination._candidates
    monkeypatch.setattr(
        decontamination,
        "_candidates",
        lambda *args: calls.append(args) or find_candidates(*args),
    )
    matches = find_contamination(
        create_df(spark, docs), create_df(spark, items, SCHEMAS["benchmark"])
    )
    assert_same_rows(matches, [(n, n, 0.8) for n in range(50)])
    assert find_candidates(*calls[0]).count() < 100


def test_detects_items_that_are_mostly_boilerplate(spark):
    rng = random.Random(0)
    boilerplate = generate_text(rng, 40)
    items = list(
        enumerate(
            f"{boilerplate} {generate_text(rng, n_words)}" for n_words in range(20)
        )
    )
    docs = [
        (0, f"{generate_text(rng, 500)} {boilerplate} end"),
        (1, generate_text(rng, 500)),
    ]
    expected = list(reference_contamination(docs, items))
    assert len(expected) == 10
    assert_same_rows(
        find_contamination(
            create_df(spark, docs), create_df(spark, items, SCHEMAS["benchmark"])
        ),
        expected,
    )


def test_document_with_entire_benchmark_avoids_per_item_verification(
    spark, monkeypatch
):
    rng = random.Random(0)
    items = [generate_text(rng, 30) for _ in range(3000)]
    doc = "\n".join(items)
    inputs_by_column = {}
    original_fn = decontamination.with_costly_columns

    def record_inputs(df, **columns):
        inputs_by_column.update(dict.fromkeys(columns, df))
        return original_fn(df, **columns)

    monkeypatch.setattr(decontamination, "with_costly_columns", record_inputs)
    matches = find_contamination(
        create_df(spark, [(7, doc)]),
        create_df(spark, enumerate(items), SCHEMAS["benchmark"]),
    )
    assert_same_rows(matches, [(7, n, 1.0) for n in range(len(items))])
    assert inputs_by_column["containment"].count() < len(items) / 20


def test_handles_edge_case_documents_and_items(spark):
    item_text = "one two three four five six"
    items = create_df(
        spark,
        [(1, item_text), (1, item_text), (None, "Short phrase"), (3, None), (4, "?!")],
        SCHEMAS["benchmark"],
    )
    clean = [
        (1, "phrase short"),
        (None, "short, clean phrase"),
        (2, None),
        (3, ""),
        (4, "?!"),
        (4, "?!"),
    ]
    contaminated = [(1, item_text), (1, item_text), (None, "A short-phrase.")]
    docs = with_conflicting_columns(
        create_df(spark, clean + contaminated),
        "id",
        "item_id",
        "keys",
        "row",
        "identity",
    )

    assert_same_rows(
        find_contamination(docs, with_conflicting_columns(items, "item", "width")),
        [(1, 1, 1.0), (None, None, 1.0)],
    )
    assert_same_rows(
        drop_contaminated(docs, items), [(*row, *["theirs"] * 5) for row in clean]
    )
