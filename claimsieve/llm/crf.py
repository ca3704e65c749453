"""Linear-chain conditional random field (CRF) with batched training and decoding.

Each token's features are a column of indices into a shared weight matrix. Sequences use the ragged
layout described in `arrays`. Each timestep is vectorized across all sequences, so the number of
Python loop iterations is bounded by the longest sequence.
"""

from typing import NamedTuple

import numpy as np

from claimsieve.llm.arrays import lengths_to_bounds, ranges

EPOCHS = 6
LEARNING_RATE = 0.4
WEIGHT_PENALTY = 0.05

_MINIBATCH_SIZE = 512


class ChainCrf(NamedTuple):
    """CRF parameters: `weights[feature, label]` and `transitions[label, next_label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute the emission score for each token and label."""
        scores = self.weights.take(features[0], axis=0)
        for indices in features[1:]:
            scores += self.weights.take(indices, axis=0)
        return scores

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Predict each token's label by Viterbi decoding of its sequence."""
        order, steps = _order_by_timestep(bounds)
        best_scores = np.ascontiguousarray(
            self.emissions(features).take(order, axis=0).T
        )
        transitions = self.transitions[:, :, None]
        for prev, curr in steps:
            best_scores[:, curr] += (best_scores[:, None, prev] + transitions).max(
                axis=0
            )
        # The argmax is correct for each sequence's last token; backtracking fills in the rest.
        path = best_scores.argmax(axis=0)
        for prev, curr in reversed(steps):
            path[prev] = (
                best_scores[:, prev] + self.transitions[:, path[curr]]
            ).argmax(axis=0)
        labels = np.empty_like(path)
        labels[order] = path
        return labels

    def gradient(
        self, features: np.ndarray, labels: np.ndarray, bounds: np.ndarray
    ) -> "ChainCrf":
        """Compute the log-likelihood gradient (observed - expected counts) by forward-backward."""
        order, steps = _order_by_timestep(bounds)
        features, labels = features[:, order], labels[order]
        scores = self.emissions(features)
        exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = _normalize_rows(exp_emissions)
        backward = np.ones_like(exp_emissions)
        for prev, curr in steps:
            forward[curr] = _normalize_rows(
                forward[prev] @ exp_transitions * exp_emissions[curr]
            )
        transition_grad = np.zeros_like(exp_transitions)
        for prev, curr in reversed(steps):
            weighted_backward = exp_emissions[curr] * backward[curr]
            backward_message = weighted_backward @ exp_transitions.T
            normalizers = (forward[prev] * backward_message).sum(axis=1, keepdims=True)
            transition_grad -= (
                (forward[prev] / normalizers).T @ weighted_backward * exp_transitions
            )
            np.add.at(transition_grad, (labels[prev], labels[curr]), 1)
            backward[prev] = _normalize_rows(backward_message)
        residuals = -_normalize_rows(forward * backward)
        residuals[np.arange(len(labels)), labels] += 1
        weight_grads = [
            np.bincount(
                features.ravel(), np.tile(residual, len(features)), len(self.weights)
            )
            for residual in residuals.T
        ]
        return ChainCrf(np.stack(weight_grads, axis=1), transition_grad)


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    bounds: np.ndarray,
    feature_count: int,
    label_count: int,
) -> ChainCrf:
    """Fit a CRF by maximizing the L2-regularized log-likelihood with AdaGrad, deterministically."""
    shapes = (feature_count, label_count), (label_count, label_count)
    crf = ChainCrf(*map(np.zeros, shapes))
    squared_grad_sums = ChainCrf(*map(np.ones, shapes))
    lengths = np.diff(bounds)
    rng = np.random.default_rng(0)
    num_batches = max(len(lengths) // _MINIBATCH_SIZE, min(len(lengths), 16), 1)
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(lengths)), num_batches):
            token_indices = ranges(bounds[batch], lengths[batch])
            gradient = crf.gradient(
                features[:, token_indices],
                labels[token_indices],
                lengths_to_bounds(lengths[batch]),
            )
            for param, grad, squared_grad_sum in zip(crf, gradient, squared_grad_sums):
                grad = grad - WEIGHT_PENALTY / num_batches * param
                squared_grad_sum += grad**2
                param += LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
    return ChainCrf(*(param.astype(np.float32) for param in crf))


def _order_by_timestep(
    bounds: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return token indices in time-major order, with the longest sequence first in each timestep.

    Also returns a (previous, current) pair of slices into that order for every timestep after
    the first.
    """
    lengths = np.diff(bounds)
    starts = bounds[np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    order = starts[ranges(0, batch_sizes)] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    step_bounds = lengths_to_bounds(batch_sizes).tolist()
    adjacent_bounds = zip(step_bounds, step_bounds[1:], step_bounds[2:])
    return order, [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in adjacent_bounds
    ]


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
