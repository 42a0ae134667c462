"""Executor-side rescoring of row batches with one feature permuted.

Trees only compare values against split points, so each value is encoded as a bin index: the number
of split points below it for its slot in the feature vector.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class BinnedTrees(NamedTuple):
    """Gradient-boosted trees that split on bin indices.

    Attributes:
        points: The ascending split points of each used slot, ordered as in the binned vector.
        roots: The root node of each tree. A node is either a leaf value or a tuple of
            (index in the binned vector, highest bin that goes left, left child, right child).
        weights: The weight of each tree.
    """

    points: dict[int, list[float]]
    roots: list[tuple | float]
    weights: list[float]


def parse_binned_trees(description: str, weights: Sequence[float]) -> BinnedTrees:
    """Parse MLlib's `toDebugString` output into trees that split on bin indices."""
    matches = _NODE_PATTERN.findall(description)
    split_points = {}
    for slot, point in sorted(
        {(int(slot), float(point)) for slot, point, _ in matches if slot}
    ):
        split_points.setdefault(slot, []).append(point)
    slots, nodes = list(split_points), iter(matches)

    def parse_node() -> tuple | float:
        slot, point, leaf = next(nodes)
        if leaf:
            return float(leaf)
        return (
            slots.index(int(slot)),
            split_points[int(slot)].index(float(point)),
            parse_node(),
            parse_node(),
        )

    return BinnedTrees(split_points, [parse_node() for _ in weights], list(weights))


def bin_features(vectors: pa.Array, trees: BinnedTrees) -> pa.Array:
    """Convert each vector to bin indices, keeping only the slots that the trees use."""
    values = _to_feature_major(vectors)
    bins = [
        np.searchsorted(points, values[slot]) for slot, points in trees.points.items()
    ]
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(bins)
    return pa.ListArray.from_arrays(
        offsets, np.column_stack(bins).astype(np.int32).ravel()
    )


def calls_lost(
    batches: Iterator[pa.RecordBatch],
    trees: BinnedTrees,
    positions: list[int],
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    """Count the net correct predictions lost when each feature is permuted.

    The input columns are the original bins, the permuted bins, the label and whether the original
    prediction was correct. `positions` maps each binned slot to its feature, so that a value and
    its missing indicator are permuted together.
    """
    lost_counts = dict.fromkeys(positions, 0)
    for batch in batches:
        original, permuted = map(_to_feature_major, batch.columns[:2])
        labels, was_correct = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns[2:]
        )
        for position in lost_counts:
            slot_mask = np.equal(positions, position)
            changed_rows = np.flatnonzero(
                (original[slot_mask] != permuted[slot_mask]).any(axis=0)
            )
            bins = original.take(changed_rows, axis=1)
            bins[slot_mask] = permuted[slot_mask].take(changed_rows, axis=1)
            is_correct = (_predict_probabilities(trees, bins) >= threshold) == labels[
                changed_rows
            ]
            lost_counts[position] += int(
                was_correct[changed_rows].sum() - is_correct.sum()
            )
    yield pa.record_batch(
        {"position": list(lost_counts), "lost": list(lost_counts.values())}
    )


def _to_feature_major(list_array: pa.Array) -> np.ndarray:
    return np.ascontiguousarray(
        list_array.flatten().to_numpy().reshape(len(list_array), -1).T
    )


def _predict_probabilities(trees: BinnedTrees, bins: np.ndarray) -> np.ndarray:
    def evaluate_node(node: tuple | float) -> np.ndarray | float:
        if isinstance(node, float):
            return node
        slot_index, max_left_bin, left, right = node
        return np.where(
            bins[slot_index] <= max_left_bin, evaluate_node(left), evaluate_node(right)
        )

    margins = sum(
        weight * evaluate_node(root) for root, weight in zip(trees.roots, trees.weights)
    )
    return 1 - 1 / (1 + np.exp(2 * margins))
