"""Tests for source targets, min-cost max-flow (checked by brute force) and document sampling."""

import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seqgrid.llm.mix_plan import capped_targets, route_tokens
from seqgrid.llm.mixing import mix_sources, word_count
from tests.llm.corpora import create_df, with_conflicting_columns
from tests.support import assert_same_rows

MEMBERS_SCHEMA = "doc_id bigint, sources array<string>, tokens bigint"
PATTERNS = [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")]


def test_redistributes_excess_target_from_capped_sources():
    sizes = {"a": 10, "b": 100, None: 890, "empty": 0, "unwanted": 5}
    weights = {"a": 5, "b": 2, None: 1, "empty": 5}
    assert capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 300,
        None: 670,
        "empty": 0,
        "unwanted": 0,
    }
    assert capped_targets({"a": 10, "b": 10}, {"a": 3, "b": 1}, 20, 3) == {
        "a": 15,
        "b": 5,
    }


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(
        st.sampled_from(PATTERNS), st.sampled_from([1, 2, 4]), min_size=1, max_size=3
    ),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 6))),
)
def test_route_tokens_finds_min_cost_max_flow(sizes, quotas):
    def score_flows(flows):
        received = Counter()
        used = dict(zip(sizes, map(sum, flows)))
        for pattern, amounts in zip(sizes, flows):
            received.update(dict(zip(pattern, amounts)))
        is_feasible = received <= Counter(quotas) and all(
            used[pattern] <= 2 * sizes[pattern] for pattern in sizes
        )
        return (
            is_feasible,
            received.total(),
            -sum(used[pattern] ** 2 / sizes[pattern] for pattern in sizes),
        )

    def enumerate_allocations(pattern):
        allocations = product(*(range(quotas[source] + 1) for source in pattern))
        return [
            allocation
            for allocation in allocations
            if sum(allocation) <= 2 * sizes[pattern]
        ]

    flow = route_tokens(sizes, quotas, max_epochs=2)
    actual = [[flow[source].get(pattern, 0) for source in pattern] for pattern in sizes]
    assert score_flows(actual) == max(
        map(score_flows, product(*map(enumerate_allocations, sizes)))
    )


def test_reroutes_existing_flow_to_free_capacity():
    flow = route_tokens(
        {("a", "b"): 1600, ("a",): 1600}, {"a": 1600, "b": 1600}, max_epochs=1
    )
    assert flow == {"a": {("a",): 1600}, "b": {("a", "b"): 1600}}


def test_overlapping_sources_reach_targets_with_few_repeats(spark):
    rng = random.Random(0)
    memberships = [["web"]] * 6 + [
        ["web", "wiki"],
        ["wiki", "web", "web"],
        ["books", "wiki"],
        ["books"],
    ]
    docs = create_df(
        spark,
        [(n, memberships[n % 10], rng.randint(1, 40)) for n in range(3000)],
        MEMBERS_SCHEMA,
    )

    def build_mix(docs, seed):
        weights = {"web": 3, "wiki": 4, "books": 3}
        return mix_sources(
            docs, weights, sources=F.col("sources"), size=F.col("tokens"), seed=seed
        )

    mix = build_mix(docs, seed=1)
    decisions = mix.decisions().collect()
    tokens_by_source = Counter()
    for row in decisions:
        assert set(row.taken_for) <= set(row.sources) and row.taken == row.tokens * len(
            row.taken_for
        )
        for source in row.taken_for:
            tokens_by_source[source] += row.tokens
    total = sum(row.tokens for row in decisions)
    for quota, share in zip(sorted(mix.quotas.collect()), (0.3, 0.3, 0.4), strict=True):
        assert quota.target == pytest.approx(share * total) and quota.routed == round(
            quota.target
        )
        assert abs(tokens_by_source[quota.source] - quota.target) <= 2 * 40
    assert {len(row.taken_for) for row in decisions if row.sources == ["web"]} == {0, 1}
    assert {len(row.taken_for) for row in decisions if row.sources != ["web"]} == {1, 2}
    assert_same_rows(
        mix.documents(), [row[:3] for row in decisions for _ in row.taken_for]
    )

    assert_same_rows(build_mix(docs.repartition(5), seed=1).decisions(), decisions)
    assert sorted(build_mix(docs, seed=2).decisions().collect()) != sorted(decisions)


@pytest.mark.parametrize("seed", [0, 1])
def test_short_documents_reduce_quota_error_from_long_document_at_cutoff(spark, seed):
    rng = random.Random(0)
    weights = {f"source {n}": 3 + n for n in range(8)}
    sizes = [*[4000] * 6, *(rng.randint(1, 100) for _ in range(500))]
    docs = create_df(
        spark,
        [
            (n, [source], size)
            for n, (source, size) in enumerate(product(weights, sizes))
        ],
        MEMBERS_SCHEMA,
    )

    def compute_relative_errors(tolerance):
        mix = mix_sources(
            docs,
            weights,
            sources=F.col("sources"),
            size=F.col("tokens"),
            tolerance=tolerance,
            seed=seed,
        )
        tokens_by_source = dict(
            mix.decisions().groupBy(F.col("sources")[0]).sum("taken").collect()
        )
        return [
            abs(tokens_by_source[quota.source] / quota.routed - 1)
            for quota in mix.quotas.collect()
        ]

    coarse_errors = compute_relative_errors(tolerance=1)
    refined_errors = compute_relative_errors(tolerance=0.002)
    assert sum(error > 0.02 for error in coarse_errors) >= 2
    assert sum(error <= 0.002 for error in refined_errors) >= 7
    assert all(after <= before for before, after in zip(coarse_errors, refined_errors))


def test_selects_long_document_only_when_short_documents_cannot_fill_quota(spark):
    sizes = {
        **{f"rich {n}": [1900, *[250] * 4] for n in range(12)},
        **{f"poor {n}": [1000, 100] for n in range(12)},
    }
    members = [
        (source, size) for source, doc_sizes in sizes.items() for size in doc_sizes
    ]
    docs = create_df(
        spark,
        [(n, [source], size) for n, (source, size) in enumerate(members)],
        MEMBERS_SCHEMA,
    )
    mix = mix_sources(
        docs,
        dict.fromkeys(sizes, 1),
        sources=F.col("sources"),
        size=F.col("tokens"),
        total_share=0.5,
    )
    assert dict(
        mix.decisions().groupBy(F.col("sources")[0]).sum("taken").collect()
    ) == dict.fromkeys(sizes, 1000)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [None], 5),
        (1, [None], 5),
        (None, ["a"], 90),
        (2, None, 7),
        (3, [], 7),
        (4, ["b"], 30),
    ]
    docs = create_df(spark, [*rows, (5, ["b"], None), (6, ["b"], -4)], MEMBERS_SCHEMA)
    docs = with_conflicting_columns(docs, "size", "pattern", "source", "taken")
    mix = mix_sources(
        docs, {None: 9, "a": 1}, sources=F.col("sources"), size=F.col("tokens")
    )

    assert_same_rows(
        mix.quotas, [("a", 90, 100.0, 100), ("b", 30, 0.0, 0), (None, 10, 30.0, 30)]
    )
    assert_same_rows(
        mix.decisions().select("doc_id", "taken", "taken_for"),
        [
            *[(1, 15, [None] * 3)] * 2,
            (None, 90, ["a"]),
            *((doc_id, 0, []) for doc_id in range(2, 7)),
        ],
    )
    assert_same_rows(
        mix.documents(), [(*row, *["theirs"] * 4) for row in [*rows[:2] * 3, rows[2]]]
    )


def test_raises_when_max_patterns_is_exceeded(spark):
    docs = create_df(spark, [(n, [str(n)], 1) for n in range(4)], MEMBERS_SCHEMA)
    with pytest.raises(ValueError, match="more than 3"):
        mix_sources(
            docs, {}, sources=F.col("sources"), size=F.col("tokens"), max_patterns=3
        )


def test_word_count_splits_on_ascii_whitespace(spark):
    docs = create_df(
        spark, enumerate([None, "", " \n", "a\xa0b\vc ", "word " * 200_000])
    )
    assert_same_rows(
        docs.select("doc_id", word_count("text")), enumerate([0, 0, 0, 2, 200_000])
    )
