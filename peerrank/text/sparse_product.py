"""Per-partition product A.T @ A @ X for a sparse matrix A, given as Arrow batches of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def partial_gram_product(
    vectors: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Multiply this partition's A.T @ A by each row of `vectors`; yield (term_id, x0, x1, ...)."""
    n_terms = vectors.shape[1]
    products = np.zeros_like(vectors)
    for batch in batches:
        term_ids = batch["term_ids"].flatten().to_numpy().astype(np.intp)
        weights = batch["weights"].flatten().to_numpy()
        row_indices = batch["term_ids"].value_parent_indices().to_numpy()
        for vector, product in zip(vectors, products):
            projected = np.bincount(row_indices, weights * vector[term_ids])
            product += np.bincount(term_ids, weights * projected[row_indices], n_terms)
    column_names = ["term_id", *(f"x{i}" for i in range(len(vectors)))]
    yield pa.record_batch(
        [np.arange(n_terms, dtype=np.int32), *products], names=column_names
    )
