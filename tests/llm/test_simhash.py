"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from seqgrid.llm.simhash import drop_near_duplicates, group_fingerprints, simhash_groups
from tests.llm.corpora import (
    create_df,
    reference_component_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_component_ids(len(fingerprints), edges)


def signed(bits):
    return bits - (bits >> 63 << 64)


def flip_random_bits(rng, bits, n_flips):
    return bits ^ sum(1 << position for position in rng.sample(range(64), n_flips))


def assert_groups_match_brute_force(spark, fingerprints, max_distance, **options):
    df = create_df(
        spark, enumerate(map(signed, fingerprints)), "id bigint, fingerprint bigint"
    )
    groups = group_fingerprints(df, max_distance, **options).select(
        "id", "component_id"
    )
    assert_same_rows(groups, enumerate(brute_force_groups(fingerprints, max_distance)))


@pytest.mark.parametrize("max_distance", [0, 4, 7])
def test_links_exactly_the_pairs_within_max_hamming_distance(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(600)] + [0, (1 << 64) - 1]
    fingerprints += [
        flip_random_bits(rng, bits, max_distance + n % 3 // 2)
        for n, bits in enumerate(fingerprints)
    ]
    assert_groups_match_brute_force(spark, fingerprints, max_distance)


def test_links_pairs_with_bit_flips_at_block_boundaries(spark):
    rng = random.Random(3)
    boundary_bits = [
        (64 * block // 5 + offset) % 64 for block in range(5) for offset in (-1, 0, 1)
    ]
    fingerprints = []
    for positions in combinations(boundary_bits, 4):
        fingerprints += [
            bits := rng.getrandbits(64),
            bits ^ sum(1 << 63 - position for position in positions),
        ]
    df = create_df(
        spark, enumerate(map(signed, fingerprints)), "id bigint, fingerprint bigint"
    )
    groups = group_fingerprints(df).select("id", "component_id")
    assert_same_rows(groups, [(n, n - n % 2) for n in range(len(fingerprints))])


def test_cluster_exceeding_task_limit_matches_brute_force(spark):
    rng = random.Random(1)
    center = rng.getrandbits(64)
    fingerprints = [center >> 44 << 44 | rng.getrandbits(44) for _ in range(300)]
    fingerprints += [
        flip_random_bits(rng, bits, rng.randint(3, 5)) for bits in fingerprints
    ]
    fingerprints += [
        flip_random_bits(rng, center, rng.randint(2, 8)) for _ in range(300)
    ]
    assert_groups_match_brute_force(spark, fingerprints, 4, task_leaves=40)


def test_fingerprints_and_groups_match_reference_for_edge_case_texts(spark):
    long_text = generate_text(random.Random(2), 70_000)
    texts = [long_text, f"{long_text} more", None, "", " \t\n", "One", "oNE", "É", "é"]
    texts += ["a b c", "a\vb\fc", "a\xa0b c", "a b c d e"]
    rows = [*enumerate(texts), (5, "One")]
    fingerprints = list(map(plain_fingerprint, texts))
    groups = brute_force_groups(fingerprints, 4)
    docs = with_conflicting_columns(
        create_df(spark, rows), "fingerprint", "id", "node", "component_id"
    )

    assert groups[:9] == [0, 0, 2, 2, 2, 5, 5, 7, 8]
    assert_same_rows(
        simhash_groups(docs), [(n, signed(fingerprints[n]), groups[n]) for n, _ in rows]
    )


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (generate_text(random.Random(seed), 50) for seed in range(4))
    rows = [
        (None, a),
        (7, a),
        (3, a),
        (3, a),
        (3, a.upper()),
        (3, b),
        (None, c),
        (None, c),
    ]
    rows += [(9, d), (8, None), (10, "")]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(
            create_df(spark, rows), "row", "id", "count", "checksum"
        )
    )

    assert deduplicated.columns == ["doc_id", "text", "row", "id", "count", "checksum"]
    actual = [
        (row.doc_id, row.text and row.text.lower(), row.id)
        for row in deduplicated.collect()
    ]
    assert_same_rows(
        actual,
        [(*row, "theirs") for row in [(3, a), (3, b), (None, c), (9, d), (8, None)]],
    )
