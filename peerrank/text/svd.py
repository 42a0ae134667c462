"""Truncated singular value decomposition of a tall, sparse, distributed matrix.

Uses randomized block Krylov iteration (Musco and Musco, 2015). Each pass over the rows multiplies
A.T @ A by a block of vectors, so a few passes replace the hundreds of single-vector passes in
MLlib's `computeSVD`. Executors only return matrices with one row per term, so their size is
bounded by the vocabulary regardless of the number of documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from peerrank.runtime import register_pickle_by_value
from peerrank.text import sparse_product

BLOCK_PER_COMPONENT = 3
MAX_PASSES = 30
# Up to this many partial results (a few MB each) are summed on the driver to avoid a shuffle.
MAX_FETCHED_SHARES = 4
# Convergence tolerance for a component's residual norm, relative to its eigenvalue.
TOLERANCE = 1e-3
# Eigenvalues and directions below this fraction of the largest are treated as numerical noise.
_NOISE_THRESHOLD = 1e-10

register_pickle_by_value(sparse_product)


def truncated_svd(
    rows: DataFrame, n_terms: int, n_components: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and the right singular vectors as (n_terms, n_components).

    `rows` has the array columns `term_ids` and `weights` and is scanned once per pass. Each vector
    is signed so that its largest-magnitude entry is positive. Components beyond the rank are zero.
    """
    singular_values = np.zeros(n_components)
    singular_vectors = np.zeros((n_terms, n_components))
    if n_terms:
        multiply = partial(
            _gram_product, rows, rows.rdd.getNumPartitions() <= MAX_FETCHED_SHARES
        )
        eigenvalues, eigenvectors = leading_eigenpairs(
            multiply, n_terms, n_components, seed
        )
        rank = np.count_nonzero(eigenvalues > _NOISE_THRESHOLD * eigenvalues[0])
        max_abs_entries = eigenvectors[
            np.abs(eigenvectors).argmax(axis=0), np.arange(len(eigenvalues))
        ]
        singular_values[:rank] = np.sqrt(eigenvalues[:rank])
        singular_vectors[:, :rank] = (eigenvectors * np.sign(max_abs_entries))[:, :rank]
    return singular_values, singular_vectors


def leading_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray], dim: int, n_components: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the largest eigenpairs of the positive semi-definite linear operator `multiply`."""
    block_size = min(dim, BLOCK_PER_COMPONENT * n_components)
    basis = products = np.empty((dim, 0))
    candidates = np.random.default_rng(seed).standard_normal((dim, block_size))
    for _ in range(MAX_PASSES):
        block = _orthonormalize_against(candidates, basis)
        basis = np.hstack([basis, block])
        products = np.hstack([products, multiply(block)])
        eigenvalues, coeffs = np.linalg.eigh(basis.T @ products)
        eigenvalues = eigenvalues[::-1][:block_size]
        coeffs = coeffs[:, ::-1][:, :block_size].copy()
        eigenvectors = basis @ coeffs
        residuals = products @ coeffs - eigenvectors * eigenvalues
        residual_norms = np.linalg.norm(residuals, axis=0)
        noise_floor = _NOISE_THRESHOLD * eigenvalues[0]
        if (residual_norms <= TOLERANCE * eigenvalues + noise_floor)[
            :n_components
        ].all():
            break
        candidates = residuals[:, residual_norms > noise_floor]
    else:
        raise ArithmeticError(
            f"the decomposition has not converged after {MAX_PASSES} passes"
        )
    return eigenvalues[:n_components], eigenvectors[:, :n_components]


def _orthonormalize_against(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize `candidates` against `basis`, using two passes for numerical stability."""
    for _ in range(2):
        candidates = candidates - basis @ (basis.T @ candidates)
        candidates /= np.linalg.norm(candidates, axis=0)
        eigenvalues, eigenvectors = np.linalg.eigh(candidates.T @ candidates)
        independent = eigenvalues > _NOISE_THRESHOLD
        candidates = candidates @ (
            eigenvectors[:, independent] / np.sqrt(eigenvalues[independent])
        )
    return candidates


def _gram_product(
    rows: DataFrame, sum_on_driver: bool, block: np.ndarray
) -> np.ndarray:
    """Compute A.T @ A @ `block`, summing per-partition results on the driver or in a shuffle."""
    columns = [f"x{i}" for i in range(block.shape[1])]
    schema = ", ".join(["term_id int", *(f"{column} double" for column in columns)])
    map_partition = partial(
        sparse_product.partial_gram_product, np.ascontiguousarray(block.T)
    )
    partials_df = rows.mapInArrow(map_partition, schema)
    if not sum_on_driver:
        partials_df = partials_df.groupBy("term_id").sum(*columns)
    term_ids, *products = (
        column.to_numpy() for column in partials_df.toArrow().columns
    )
    return np.column_stack(
        [np.bincount(term_ids, product, len(block)) for product in products]
    )
