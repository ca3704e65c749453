"""NumPy implementation of a hashed maximum-entropy model with a class-factored softmax.

Each token is predicted by two small softmaxes: one over classes, then one over the slots in its
class. For each softmax, every context feature is hashed to a row with one weight per output, and
these rows are added to the unigram logits. With zero weights, this reduces to the unigram model.

Token IDs are assigned by descending frequency. The most frequent tokens get dedicated slots, less
frequent ones share slots, and the last ID represents all rare tokens, which share the last slot.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from claimsieve.llm.arrays import mix64, ranges

# The lags of the context tokens in each feature: bigram, trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_TOKENS_PER_BATCH = 4096
_STEP_SIZE = 0.6
_DAMPING = 6.0


@dataclass
class MaxentModel:
    """A maximum-entropy language model with as many classes as slots per class.

    `slots` maps token IDs to slots, `priors` holds unigram probabilities indexed by (class, slot),
    and `weights` is indexed by (hashed feature, output).
    """

    slots: np.ndarray
    priors: np.ndarray
    weights: np.ndarray

    @classmethod
    def unigram(cls, counts: np.ndarray, classes: int, hash_bits: int) -> "MaxentModel":
        """Create an untrained model from smoothed token counts."""
        num_dedicated = classes**2 // 2
        token_ids = np.arange(len(counts))
        slots = np.where(
            token_ids < num_dedicated,
            token_ids,
            num_dedicated + token_ids % (classes**2 - num_dedicated - 1),
        )
        slots[-1] = classes**2 - 1
        priors = np.bincount(slots, counts / counts.sum()).reshape(classes, classes)
        weights = np.zeros((2 * len(FEATURES) << hash_bits, classes), np.float32)
        return cls(slots.astype(np.int32), np.maximum(priors, 1e-30), weights)

    def log_gains(self, token_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return log10(model probability / unigram probability) for each token."""
        gains = -np.log10(self.priors.ravel())[self.slots[token_ids]]
        for batch, _, odds, targets in self._choices(token_ids, bounds):
            gains[batch] += np.log10(
                odds[np.arange(len(odds)), targets] / np.einsum("ij->i", odds)
            )
        return gains

    def tally(
        self,
        token_ids: np.ndarray,
        bounds: np.ndarray,
        seeds: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Add each weight's observed and expected counts to `counts` in place.

        Their difference is the log-likelihood gradient. One sample from each softmax gives an
        unbiased estimate of the expectation and touches one weight per feature instead of a row.
        Sampling is seeded per text, so retried tasks produce the same counts.
        """
        lengths = np.diff(bounds)
        rng_state = np.repeat(mix64(seeds), lengths) + ranges(0, lengths).astype(
            np.uint64
        )
        flat_counts = counts.reshape(-1)
        one = counts.dtype.type(1)
        for batch, rows, odds, targets in self._choices(token_ids, bounds):
            rng_state[batch] = mix64(rng_state[batch])
            cum_odds = np.ascontiguousarray(odds.T)
            for i in range(1, len(cum_odds)):
                cum_odds[i] += cum_odds[i - 1]
            thresholds = (
                (rng_state[batch] >> 40).astype(np.float32) / (1 << 24) * cum_odds[-1]
            )
            samples = (cum_odds[:-1] <= thresholds).sum(axis=0, dtype=np.int16)
            row_offsets = 2 * len(cum_odds) * rows
            np.add.at(flat_counts, (row_offsets + 2 * targets).ravel(), one)
            np.add.at(flat_counts, (row_offsets + 2 * samples + 1).ravel(), one)

    def step(self, counts: np.ndarray, curvature: np.ndarray) -> None:
        """Update the weights from the gradient in `counts` and accumulate `curvature` in place.

        Dividing by the accumulated curvature makes this a damped diagonal Newton step: rare
        features get small updates, and no update exceeds twice the step size.
        """
        observed, expected = counts.T.reshape(2, *self.weights.shape).astype(np.float32)
        curvature += (observed + expected) / 2
        self.weights += _STEP_SIZE * (observed - expected) / (curvature + _DAMPING)

    def _choices(self, token_ids: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        """Yield the class prediction and then the slot prediction for each batch of tokens.

        Each tuple holds the batch slice, the weight row indices by (feature, token), the
        unnormalized probabilities by (token, output), and each token's target output.
        """
        classes = len(self.priors)
        table_rows = len(self.weights) // (2 * len(FEATURES))
        positions = ranges(0, np.diff(bounds))
        # Reserve ID 0 for padding before the start of a text.
        shifted_ids = token_ids.astype(np.uint32) + 1
        history = {
            lag: np.where(positions < lag, 0, np.roll(shifted_ids, lag))
            for lag in set().union(*FEATURES)
        }
        class_logits = np.log(self.priors.sum(axis=1), dtype=np.float32)
        slot_logits = np.log(self.priors, dtype=np.float32) - class_logits[:, None]
        table_offsets = table_rows * np.arange(2 * len(FEATURES)).reshape(2, -1, 1)
        shift = 33 - table_rows.bit_length()
        for start in range(0, len(token_ids), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            class_ids, slot_ids = np.divmod(self.slots[token_ids[batch]], classes)
            hashes = np.zeros((len(FEATURES), len(class_ids)), np.uint32)
            for feature_hashes, lags in zip(hashes, FEATURES):
                for lag in lags:
                    feature_hashes[:] = _extend_hashes(
                        feature_hashes, history[lag][batch]
                    )
            rows = table_offsets[0] + (hashes >> shift)
            yield batch, rows, self._odds(rows, class_logits), class_ids
            rows = table_offsets[1] + (
                _extend_hashes(hashes, class_ids.astype(np.uint32)) >> shift
            )
            yield batch, rows, self._odds(
                rows, slot_logits.take(class_ids, axis=0)
            ), slot_ids

    def _odds(self, rows: np.ndarray, unigram_logits: np.ndarray) -> np.ndarray:
        logits = self.weights.take(rows[0], axis=0)
        logits += unigram_logits
        for feature_rows in rows[1:]:
            logits += self.weights.take(feature_rows, axis=0)
        return np.exp(logits, out=logits)


def _extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> 15)) + values + 1) * np.uint32(0x9E3779B1)
