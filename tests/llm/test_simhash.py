"""Test SimHash fingerprints, pigeonhole blocking and connected components."""

import random
import re
from itertools import combinations, pairwise

import pytest
import xxhash

from peerrank.llm.components import connected_components
from peerrank.llm.simhash import (
    block_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from peerrank.runtime import MAX_GROUP_ROWS_SETTING
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_words,
    make_text,
    with_conflicting_columns,
)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]


def test_groups_match_all_pairs_comparison(table, configure):
    configure(MAX_GROUP_ROWS_SETTING, "20")
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É\u00a0b\x0bC\x1cd",
        "a b c d",
        make_text(9, 40_000),
    ]
    texts += [make_text(0, 300)] * 60
    for seed in range(120):
        words = make_words(seed % 6, 300)
        words[seed : seed + seed % 5] = ["changed"]
        texts.append(" ".join(words))
    fingerprints = {n: reference_simhash(text) for n, text in enumerate(texts)}
    roots = find_component_roots(fingerprints, find_near_duplicate_pairs(fingerprints))
    assert len(set(roots.values())) < len(set(fingerprints.values()))

    groups_df = near_duplicate_groups(
        with_conflicting_columns(table(list(enumerate(texts)), DOCS_SCHEMA))
    )
    actual = [
        (n, fingerprint % 2**64, root)
        for n, fingerprint, root in collect_sorted_rows(groups_df)
    ]
    assert actual == [(n, fingerprints[n], roots[n]) for n in fingerprints]


def test_tiling_skewed_bucket_preserves_connectivity_without_quadratic_edge_count(
    table,
):
    rng = random.Random(3)
    fingerprints = dict(
        enumerate({sum(1 << b for b in rng.sample(range(36), 6)) for _ in range(400)})
    )
    nodes_df = table(list(fingerprints.items()), "node bigint, fingerprint bigint")
    expected = find_component_roots(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert (
        find_component_roots(
            fingerprints, find_near_duplicate_edges(nodes_df, 4, tile_rows=32).collect()
        )
        == expected
    )

    dense_df = table([(n, n) for n in range(512)], "node bigint, fingerprint bigint")
    assert find_near_duplicate_edges(dense_df, 4, tile_rows=2048).count() < 5 * 512


@pytest.mark.parametrize("n_fingerprints", [0, 10**6, 10**9, 10**11])
@pytest.mark.parametrize("distance", [0, 3, 4])
def test_fingerprints_within_hamming_distance_match_under_some_mask(
    distance, n_fingerprints
):
    masks = block_masks(distance, n_fingerprints)
    rng = random.Random(4)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(flipped_bits & mask == 0 for mask in masks)
    assert all(n_fingerprints >> (mask % 2**64).bit_count() <= 512 for mask in masks)


def test_connected_components_of_path_and_star_graphs(table):
    path = random.Random(5).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in pairwise(path)] + [
        (99, n) for n in range(50, 90)
    ]
    actual = collect_sorted_rows(
        connected_components(table(edges, "node bigint, target bigint"))
    )
    assert actual == [(n, 0) for n in range(1, 40)] + [
        (n, 50) for n in [*range(51, 90), 99]
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(table):
    first, second = make_text(1, 50), make_text(2, 50)
    rows = [
        (5, first),
        (3, first.upper().replace("É", "é")),
        (3, first),
        (4, second),
        (4, second),
    ]
    docs = with_conflicting_columns(
        table([*rows, (None, first), (8, None), (9, "")], DOCS_SCHEMA)
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, first),
        (3, first),
        (4, second),
        (8, None),
    ]
