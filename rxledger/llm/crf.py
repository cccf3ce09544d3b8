"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

The score of a label sequence is the sum of a bias and the feature weights over its positive tokens,
plus a transition weight (``coupling``) for each pair of adjacent positive tokens. With two labels,
the other transition weights can be absorbed into the bias. Sequences are concatenated, and
``bounds`` holds their offsets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rxledger.llm.arrays import index_in

_MAX_SCORE = 30.0
_NEGLIGIBLE_WEIGHT = 0.02


class ChainCrf(NamedTuple):
    """A fitted CRF with ``weights`` for its hashed ``features``. Unknown features have weight 0."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each token's positive-label probability. ``features`` has one column per token."""
        weights = np.append(self.weights, 0.0)[
            index_in(features.ravel(), self.features)
        ]
        scores = self.bias + weights.reshape(features.shape).sum(axis=0)
        return forward_backward(scores, self.coupling, bounds)[0]


def forward_backward(
    scores: np.ndarray, coupling: float, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the exact marginals ``P(y[t] = 1)`` and ``P(y[t - 1] = y[t] = 1)`` for each token."""
    emission = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    has_previous = np.ones(len(scores) + 1, bool)
    has_previous[bounds] = False
    transition = np.where(has_previous, np.exp(coupling), 1.0)
    forward = _solve_odds_recurrence(
        emission * transition[:-1], emission, np.ones(len(scores))
    )
    backward = _solve_odds_recurrence(
        (emission * transition[1:])[::-1], emission[::-1], np.ones(len(scores))
    )[::-1]
    odds = forward * backward / emission
    previous = np.roll(forward, 1)
    pair_odds = previous * transition[:-1] * backward
    return odds / (1 + odds), has_previous[:-1] * pair_odds / (
        1 + previous + backward + pair_odds
    )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    bounds: np.ndarray,
    sample_weight: np.ndarray,
    l2_penalty: float = 0.3,
    iterations: int = 50,
) -> ChainCrf:
    """Fit a CRF by maximizing the L2-regularized log-likelihood, weighted per sequence.

    Resilient propagation (Rprop) adapts each weight's step size, so it handles both rare and
    frequent features.
    """
    vocab, index = np.unique(features.ravel(), return_inverse=True)
    sample_weight = np.repeat(sample_weight, np.diff(bounds))
    label_pairs = np.append(labels & np.roll(labels, 1), False)
    label_pairs[bounds] = False
    parameters = np.zeros(len(vocab) + 2)
    parameters[-2] = np.log((sample_weight @ labels + 0.01) / (sample_weight.sum() + 1))
    steps = np.full(len(parameters), 0.1)
    last_signs = np.zeros(len(parameters))
    for _ in range(iterations):
        weights, (bias, coupling) = parameters[:-2], parameters[-2:]
        scores = bias + weights[index].reshape(features.shape).sum(axis=0)
        token_probs, pair_probs = forward_backward(scores, coupling, bounds)
        errors = sample_weight * (labels - token_probs)
        feature_grad = np.bincount(index, np.tile(errors, len(features)), len(vocab))
        coupling_grad = (
            sample_weight @ (label_pairs[:-1] - pair_probs) - l2_penalty * coupling
        )
        signs = np.sign(
            np.append(
                feature_grad - l2_penalty * weights, [errors.sum(), coupling_grad]
            )
        )
        agreement = signs * last_signs
        steps = np.minimum(
            steps * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
        )
        last_signs = np.where(agreement < 0, 0, signs)
        parameters += steps * last_signs
    keep_mask = np.abs(parameters[:-2]) > _NEGLIGIBLE_WEIGHT
    return ChainCrf(
        vocab[keep_mask], parameters[:-2][keep_mask], *parameters[-2:].tolist()
    )


def _solve_odds_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)``, starting from zero.

    Two steps compose into one of the same form, so recursive halving replaces a sequential loop.
    """
    if len(a) < 2:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = b.copy()
    x[odd] = _solve_odds_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = x[1:-1:2]
    x[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return x
