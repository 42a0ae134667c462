"""Near-duplicate document detection with SimHash (Charikar, 2002; Manku et al., 2007)."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from peerrank.functions.sql import aggregate, with_columns, literal
from peerrank.llm.batches import text_column
from peerrank.llm.components import connected_components, find_component_roots
from peerrank.llm.keys import Salting, deduplicate_by_id, exclude_ids
from peerrank.operators.joins import salted_join
from peerrank.runtime import materialize

HASH_SEED = 42
# Blocks are sized so that at most roughly this many unrelated fingerprints share a bucket.
TARGET_BUCKET_ROWS = 128

_HASH_BATCH_SIZE = 1 << 15
_EDGE_BATCH_SIZE = 1 << 20


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`.

    Texts are split on ASCII whitespace with A-Z lowercased. A fingerprint bit is set if it is set
    in the XXH64 of more than half the shingles, counting duplicates. Two documents share an edge if
    their fingerprints are within Hamming distance `max_distance`, and `component_id` is the
    smallest id in the connected component. No matching pair is missed.

    A text shorter than a shingle counts as one shingle. Null and blank texts have fingerprint zero,
    which is matched like any other. Rows with the same id share a component; rows with a null id
    have no component and add no edges. Texts are never truncated, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingles need a word, and the distance lies between 0 and 63 bits"
        )
    fingerprint_col = text_column(
        lambda: partial(_compute_fingerprints, width=shingle_words), "bigint"
    )
    fingerprints = materialize(
        docs.select("doc_id", fingerprint_col.alias("fingerprint")), "fingerprints"
    )
    # Deduplicate first so that only distinct fingerprints are compared.
    nodes = aggregate(
        fingerprints.dropna(), ["fingerprint"], node="bigint(min(doc_id))"
    )
    nodes = materialize(nodes, "nodes")
    roots = connected_components(
        find_near_duplicate_edges(nodes, max_distance, tile_rows)
    )
    labels = nodes.join(roots, "node", "left")
    return salted_join(fingerprints, labels, ["fingerprint"], "left").selectExpr(
        "doc_id",
        "fingerprint",
        "nvl2(doc_id, coalesce(root, node), NULL) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group, plus all rows with a null id."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return deduplicate_by_id(exclude_ids(docs, groups.filter("doc_id != component_id")))


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges (`node`, `target`) connecting all nodes with fingerprints within `max_distance`.

    Fingerprints are bucketed by their bit blocks. A bucket larger than `tile_rows` is salted into
    parts, and each pair of parts is compared in its own tile. Each tile emits a spanning forest of
    its matching pairs, so the edge count is bounded by the number of bucket entries.
    """
    masks = block_masks(max_distance, nodes.count())
    bucket_keys = f"transform({literal(masks)}, mask -> fingerprint & mask)"
    entries = nodes.selectExpr(
        "fingerprint", "node", f"posexplode({bucket_keys}) AS (blocks, bucket)"
    )
    salted = Salting.of(entries, ["blocks", "bucket"], tile_rows).deal(
        entries, "fingerprint"
    )
    other_salts = "filter(sequence(0, parts - 1), part -> part != salt OR parts = 1)"
    replicated = with_columns(salted, other=f"explode({other_salts})")
    tiles = aggregate(
        with_columns(
            replicated, low="least(salt, other)", high="greatest(salt, other)"
        ),
        ["blocks", "bucket", "low", "high"],
        members="sort_array(collect_list(struct(node, fingerprint)))",
    )
    candidate_tiles = tiles.filter("size(members) > 1").select("members")
    build_edges = partial(_build_spanning_edges, max_distance=max_distance)
    return candidate_tiles.mapInArrow(build_edges, "node bigint, target bigint")


def block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return signed bit masks such that near-duplicate fingerprints match under at least one.

    If 64 bits are split into `max_distance + k` blocks, near duplicates match on at least `k`. A
    larger `k` means more masks but longer keys, which keeps buckets small in a larger corpus.
    """
    n_matching = 1
    while (
        n_fingerprints >> 64 * n_matching // (max_distance + n_matching)
        > TARGET_BUCKET_ROWS
    ):
        n_matching += 1
    n_blocks = max_distance + n_matching
    boundaries = [64 * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    return [
        mask - (mask >> 63 << 64) for mask in map(sum, combinations(blocks, n_matching))
    ]


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [_compute_fingerprint(text.lower().split(), width) for text in encoded_texts],
        pa.int64(),
    )


def _compute_fingerprint(words: list[bytes], width: int) -> int:
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(width, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), sys.byteorder, signed=True
    )


def _build_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = batch.column("members")
        nodes, fingerprints = (field.to_numpy() for field in tiles.flatten().flatten())
        tile_sizes = tiles.value_lengths().to_numpy()
        roots = nodes[
            _find_tile_components(
                fingerprints.view(np.uint64), tile_sizes, max_distance
            )
        ]
        yield pa.record_batch(
            {"node": nodes[nodes > roots], "target": roots[nodes > roots]}
        )


def _find_tile_components(
    fingerprints: np.ndarray, tile_sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return, for each entry, the first index in its connected component within its tile.

    Tiles are stored consecutively and processed together: each pass compares every entry with the
    one `gap` positions later.
    """
    tile_end = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    roots = indices = np.arange(len(fingerprints))
    edges, n_edges, gap = [], 0, 0
    while len(indices):
        gap += 1
        indices = indices[indices + gap < tile_end[indices]]
        matches = indices[
            np.bitwise_count(fingerprints[indices] ^ fingerprints[indices + gap])
            <= max_distance
        ]
        edges.append(roots[np.stack([matches, matches + gap])])
        n_edges += len(matches)
        if n_edges >= _EDGE_BATCH_SIZE or not len(indices):
            roots = find_component_roots(
                len(fingerprints), *np.concatenate(edges, axis=1)
            )[roots]
            edges, n_edges = [], 0
    return roots
