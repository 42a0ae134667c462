"""A linear-chain conditional random field (CRF) with binary tags (Lafferty et al., 2001).

A binary CRF reduces to a score for each tagged token and a single transition weight, `coupling`,
for each pair of consecutive tagged tokens. Sequences are concatenated in flat arrays, and
`linked[t]` indicates whether tokens `t` and `t + 1` belong to the same sequence.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Scores are clipped to this value to keep products of odds finite.
_MAX_SCORE = 100.0
_MESSAGE_PRECISION = 1e-10


@dataclass(frozen=True)
class Posterior:
    """The forward and backward messages of all tokens, as odds of being tagged."""

    odds: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    linked: np.ndarray
    stay: float

    @classmethod
    def of(cls, scores: np.ndarray, coupling: float, linked: np.ndarray) -> Posterior:
        """Run the forward-backward algorithm."""
        odds, transition = (
            np.exp(np.minimum(x, _MAX_SCORE)) for x in (scores, coupling)
        )
        backward = _propagate_messages(
            odds[::-1], transition, np.roll(linked, 1)[::-1]
        )[::-1]
        return cls(
            odds,
            _propagate_messages(odds, transition, linked),
            backward,
            linked,
            transition,
        )

    def marginals(self) -> np.ndarray:
        """Return each token's probability of being tagged."""
        odds = self.odds * self.forward * self.backward
        return odds / (1 + odds)

    def log_partition(self) -> float:
        """Return the log of the total weight of all tag sequences."""
        return np.log1p(self.odds * self.forward).sum()

    def expected_pairs(self) -> float:
        """Return the expected number of pairs of consecutive tagged tokens."""
        left = (self.odds * self.forward)[:-1]
        right = (self.odds * self.backward)[1:]
        joint = left * self.stay * right
        return (joint / (1 + left + right + joint)).sum(where=self.linked[:-1])


def fit(
    features: np.ndarray,
    type_ids: np.ndarray,
    tags: np.ndarray,
    linked: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float, float]:
    """Return the feature weights, bias and coupling that maximize the L2-penalized likelihood.

    Token `t` has type `type_ids[t]`, and that column of `features` holds its feature indices.
    """
    n_weights = features.max() + 1
    n_types = features.shape[1]
    tagged_pairs = (tags[:-1] & tags[1:] & linked[:-1]).sum()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (bias, coupling) = params[:-2], params[-2:]
        scores = (weights[features].sum(axis=0) + bias)[type_ids]
        posterior = Posterior.of(scores, coupling, linked)
        loss = posterior.log_partition() - scores[tags].sum() - coupling * tagged_pairs
        errors = np.bincount(type_ids, posterior.marginals() - tags, n_types)
        weight_grad = np.bincount(
            features.ravel(), np.tile(errors, len(features)), n_weights
        )
        gradient = np.append(
            weight_grad, [errors.sum(), posterior.expected_pairs() - tagged_pairs]
        )
        # The bias is not penalized, so unseen words are as unlikely to be tagged as typical ones.
        penalized = np.append(weights, [0, coupling])
        return (
            loss + penalty / 2 * (penalized @ penalized),
            gradient + penalty * penalized,
        )

    prior = np.log((tags.sum() + 1) / ((~tags).sum() + 1))
    params = _minimize(objective, np.append(np.zeros(n_weights), [prior, 0]))
    return params[:-2], float(params[-2]), float(params[-1])


def fit_logistic(
    inputs: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression (a CRF without transitions), regularizing weights toward `prior`."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores, delta = inputs @ weights, weights - prior
        loss = np.logaddexp(0, scores).sum() - scores[labels].sum() + delta @ delta / 2
        return loss, (sigmoid(scores) - labels) @ inputs + delta

    return _minimize(objective, prior)


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -scores))


def _propagate_messages(
    odds: np.ndarray, transition: float, linked: np.ndarray
) -> np.ndarray:
    """Return the factor by which the preceding tokens scale each token's odds.

    Messages are updated in parallel and recomputed whenever their input changes. This converges
    to the result of the standard sequential pass in a few vectorized operations.
    """
    messages = np.ones(len(odds))
    senders = np.flatnonzero(linked)
    while len(senders):
        belief = odds[senders] * messages[senders]
        receivers = senders + 1
        updated = (1 + transition * belief) / (1 + belief)
        changed = receivers[
            np.abs(updated - messages[receivers]) > _MESSAGE_PRECISION * updated
        ]
        messages[receivers] = updated
        senders = changed[linked[changed]]
    return messages


def _minimize(
    objective: Callable, params: np.ndarray, tolerance: float = 1e-3
) -> np.ndarray:
    """Run backtracking L-BFGS until the relative gain over three steps is at most `tolerance`."""
    loss, gradient = objective(params)
    history, losses = deque(maxlen=8), [loss]
    while gradient.any() and (
        len(losses) < 4 or losses[-4] - loss > tolerance * abs(loss)
    ):
        direction = _lbfgs_direction(gradient, history)
        step = direction * min(1, 4 / np.abs(direction).max())
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial
        losses.append(loss)
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / np.abs(gradient).max()
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - (grad_diff @ direction) / (step @ grad_diff)) * step
    return direction
