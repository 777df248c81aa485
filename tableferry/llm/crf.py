"""A linear-chain conditional random field (CRF) with binary labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 150


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF where label 1 has the emission score ``features @ weights + bias``.

    Consecutive labels ``a`` and ``b`` add ``transitions[a, b]`` to the sequence score.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's probability of label 1, with sequences delimited by ``offsets``."""
        emissions = features @ self.weights + self.bias
        forward, backward = _forward_backward(emissions, self.transitions, offsets)
        return _sigmoid(forward + backward - emissions)


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized log-likelihood of ``labels``.

    Uses resilient propagation (Rprop): each parameter's step size grows while its gradient keeps
    the same sign. Empty input gives a model where all label sequences are equally likely.
    """
    if not len(labels):
        return LinearChainCRF(np.zeros(features.shape[1]), 0.0, np.zeros((2, 2)))
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    scaled = np.column_stack(
        [(features - mean) / std, np.ones(len(labels), features.dtype)]
    )
    params = np.zeros(4 + scaled.shape[1])
    steps = np.full(len(params), 0.01)
    prev_sign = np.zeros(len(params))
    for _ in range(_TRAINING_STEPS):
        grad_sign = np.sign(
            gradient(params, scaled, labels, offsets) - l2_penalty * params
        )
        agreement = grad_sign * prev_sign
        steps = np.minimum(
            steps * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 0.5
        )
        prev_sign = np.where(agreement < 0, 0, grad_sign)
        params += steps * prev_sign
    weights = params[4:-1] / std
    return LinearChainCRF(
        weights, float(params[-1] - mean @ weights), params[:4].reshape(2, 2)
    )


def gradient(
    params: np.ndarray, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gradient for the four transition scores, then the weights."""
    transitions = params[:4].reshape(2, 2)
    emissions = features @ params[4:].astype(features.dtype)
    forward, backward = _forward_backward(emissions, transitions, offsets)
    residuals = labels - _sigmoid(forward + backward - emissions)

    pair_ends = np.delete(np.arange(len(labels) + 1), offsets)
    alpha = forward[pair_ends - 1]
    beta = backward[pair_ends]
    pair_scores = (
        np.stack([np.zeros(len(pair_ends)), beta, alpha, alpha + beta])
        + params[:4, None]
    )
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
    expected = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
    observed = np.bincount(2 * labels[pair_ends - 1] + labels[pair_ends], minlength=4)
    return np.concatenate(
        [observed - expected, residuals.astype(features.dtype) @ features]
    )


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's forward and backward log-odds, both including its own emission score."""
    lengths = np.diff(offsets)
    return (
        _pass_messages(emissions, transitions, offsets[:-1], lengths, 1),
        _pass_messages(emissions, transitions.T, offsets[1:] - 1, lengths, -1),
    )


def _pass_messages(
    emissions: np.ndarray,
    transitions: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Run message passing over all sequences at once, starting at ``positions``."""
    log_odds = emissions.astype(np.float64)
    (t00, t01), (t10, t11) = transitions
    for depth in range(1, lengths.max(initial=0)):
        positions = positions[lengths > depth]
        lengths = lengths[lengths > depth]
        previous = log_odds[positions]
        positions = positions + step
        log_odds[positions] += np.logaddexp(t01, previous + t11) - np.logaddexp(
            t00, previous + t10
        )
    return log_odds


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
