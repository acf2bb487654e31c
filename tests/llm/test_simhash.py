"""Tests for SimHash near-duplicate detection against a brute-force pairwise reference."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    collect_column_by_id,
    documents,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, make_df, to_tuples
from tillbook.llm import queries
from tillbook.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicates,
    simhash,
)


def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components_reference(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(fingerprints, max_distance):
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return connected_components_reference(fingerprints, edges)


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference_implementation(spark, width):
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "One  TWO",
        "a b c d",
        "a\x0bb\x0cc\rd",
        "a\xa0b c\x1cd É",
    ]
    texts += ["a b " * 50, generate_text(0, 70_000)]
    hashed_df = documents(spark, texts).select(
        "doc_id", simhash("text", width).alias("bits")
    )
    actual = [bits % 2**64 for bits in collect_column_by_id(hashed_df, "bits")]
    assert actual == [plain_fingerprint(text, width) for text in texts]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_edges_yield_same_components_as_brute_force(spark, distance):
    rng = random.Random(distance)
    values = [0, -1, -(2**63), 2**63 - 1]
    while len(values) < 150:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(((rng.choice(values) ^ flip_mask) + 2**63) % 2**64 - 2**63)
    fingerprints_df = make_df(
        spark, [(value,) for value in set(values)], "fingerprint bigint"
    )
    edges = to_tuples(build_fingerprint_edges(fingerprints_df, distance))
    assert len(edges) == len(set(edges))
    assert connected_components_reference(values, edges) == brute_force_groups(
        {v: v for v in values}, distance
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents")
    fingerprints = {row["doc_id"]: plain_fingerprint(row["text"]) for row in rows}
    components = brute_force_groups(fingerprints, 2)
    assert_same_rows(
        queries.simhash_near_dedup(spark, sample_dir),
        [
            (n, f"{bits:016x}", components[n], components[n] == n)
            for n, bits in fingerprints.items()
        ],
    )


def test_large_component_is_not_split_with_shuffle_joins(spark, shuffled_joins):
    original = generate_text(5, 400)
    texts = [f"{original} {generate_text(n, n % 4)}" for n in range(480)] + [
        None,
        "",
        generate_text(6, 400),
    ]
    components = brute_force_groups(dict(enumerate(map(plain_fingerprint, texts))), 2)
    assert sum(component_id == 0 for component_id in components.values()) > 400
    result_df = near_duplicates(documents(spark, texts))
    assert_same_rows(
        result_df.select("doc_id", "component_id"), list(components.items())
    )


def test_keeps_one_row_per_component_with_duplicate_and_null_ids(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "A  b c"), (2, "a b c"), (2, "x y z")]
    rows += [(None, "x y z"), (None, "alone"), (None, "alone")]
    deduped_df = drop_near_duplicates(documents(spark, rows)).selectExpr(
        "doc_id", "right(text, 3)"
    )
    assert_same_rows(deduped_df, [(1, "b c"), (2, "y z"), (None, "one")])
