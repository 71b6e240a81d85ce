"""Vectorized logistic context mixing (Mahoney, 2005).

An event is a byte and its `ORDER` preceding bytes, packed into one integer. The byte is predicted
one bit at a time. For each context length from 0 to `ORDER`, a predictor counts the zeros and ones
that followed that context and bit prefix in the training data. An n-gram is an event truncated to
one of these context lengths and tagged with that length in the high bits.
"""

import numpy as np

from reelfold.llm.arrays import lengths_to_offsets

ORDER = 5
# Per context length: the mask that truncates an event to its n-gram, and the length tag to add.
NGRAM_MASKS_AND_TAGS = [
    ((0x100 << 8 * length) - 1, length << 8 * (ORDER + 1))
    for length in range(ORDER + 1)
]

_NUM_PREDICTORS = ORDER + 1
_PSEUDO_COUNT = np.float32(0.2)
_CONFIDENCE_LEVELS = 8
_NUM_GATES = 2 * _CONFIDENCE_LEVELS * _CONFIDENCE_LEVELS
_MAX_LOGIT = 12
_NUM_KNOTS = 2 * _MAX_LOGIT + 2
_NUM_WEIGHTS = _NUM_PREDICTORS * _NUM_GATES
_MIXER_RATE, _REFINER_RATE = 0.05, 0.02
_BIT_POSITIONS = np.arange(7, -1, -1)[:, None]


def split_bits(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each bit and its prefix (with a leading sentinel 1), most significant bits first."""
    with_sentinel = events & 0xFF | 0x100
    return (with_sentinel >> _BIT_POSITIONS & 1).ravel(), (
        with_sentinel >> _BIT_POSITIONS + 1
    ).ravel()


class NgramCounts:
    """Next-byte counts for a set of contexts. Any other context is treated as unseen."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        order = np.argsort(ngrams)
        self.grams = ngrams[order]
        self.sums = lengths_to_offsets(counts[order])

    def of_bits(self, events: np.ndarray) -> np.ndarray:
        """Return each predictor's exact `(zeros, ones)` counts per bit, in `split_bits` order.

        Bytes that share a bit prefix form a contiguous range, with one half per next-bit value.
        """
        ngrams = np.stack([events & mask | tag for mask, tag in NGRAM_MASKS_AND_TAGS])
        distinct, inverse = np.unique(ngrams, return_inverse=True)
        counts = np.empty((8, len(distinct), 2), np.int64)
        low = self._below(distinct & ~0xFF)
        high = self._below((distinct | 0xFF) + 1)
        for i, shift in enumerate(_BIT_POSITIONS.ravel()):
            middle = self._below((distinct >> shift | 1) << shift)
            counts[i, :, 0], counts[i, :, 1] = middle - low, high - middle
            is_one = distinct >> shift & 1
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        event_counts = counts.take(inverse.reshape(ngrams.shape), axis=1)
        return event_counts.swapaxes(0, 1).reshape(_NUM_PREDICTORS, -1, 2)

    def _below(self, ngrams: np.ndarray) -> np.ndarray:
        return self.sums[np.searchsorted(self.grams, ngrams)]


def initial_parameters() -> np.ndarray:
    """Return uniform mixer weights followed by an identity refinement map."""
    parameters = np.zeros(_NUM_WEIGHTS + 256 * _NUM_KNOTS, np.float32)
    parameters[:_NUM_WEIGHTS] = 1 / _NUM_PREDICTORS
    return parameters


class BitPrediction:
    """The log-odds that each bit is 1, computed from each predictor's `(zeros, ones)` counts.

    A gate selects each predictor's weight based on its observation count, whether it has seen only
    one outcome, and the observation count of the next longer context. An adaptive map then refines
    the weighted sum with a piecewise-linear correction selected by the bit prefix.
    """

    def __init__(
        self, counts: np.ndarray, prefixes: np.ndarray, parameters: np.ndarray
    ):
        zeros = counts[..., 0].astype(np.float32)
        ones = counts[..., 1].astype(np.float32)
        self.inputs = np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT))
        confidence = np.minimum(
            np.ceil(np.log(zeros + ones + 1)), _CONFIDENCE_LEVELS - 1
        ).astype(np.int16)
        self.gates = (
            2 * confidence + (np.minimum(zeros, ones) == 0)
        ) * _CONFIDENCE_LEVELS
        self.gates[:-1] += confidence[1:]
        self.gates += _NUM_GATES * np.arange(_NUM_PREDICTORS, dtype=np.int16)[:, None]
        weighted_sum = (parameters.take(self.gates) * self.inputs).sum(axis=0)
        self.mixed = np.clip(weighted_sum, -_MAX_LOGIT, _MAX_LOGIT)

        self.beyond, knot = np.modf(self.mixed + _MAX_LOGIT)
        self.knots = _NUM_WEIGHTS + prefixes * _NUM_KNOTS + knot.astype(np.int64)
        low = parameters.take(self.knots)
        high = parameters.take(self.knots + 1)
        self.refined = self.mixed + low + (high - low) * self.beyond

    def cost(self, bits: np.ndarray) -> np.ndarray:
        """Return the code length of each bit, in bits."""
        return np.log1p(np.exp(np.where(bits, -self.refined, self.refined))) / np.log(2)

    def gradient(self, bits: np.ndarray, sample_weights: np.ndarray) -> np.ndarray:
        """Return the log-loss gradient per parameter. Each stage is trained on its own error."""
        num_parameters = _NUM_WEIGHTS + 256 * _NUM_KNOTS
        mixer_error = sample_weights * (1 / (1 + np.exp(-self.mixed)) - bits)
        refiner_error = sample_weights * (1 / (1 + np.exp(-self.refined)) - bits)
        return (
            np.bincount(
                self.gates.ravel(), (self.inputs * mixer_error).ravel(), num_parameters
            )
            + np.bincount(self.knots, refiner_error * (1 - self.beyond), num_parameters)
            + np.bincount(self.knots + 1, refiner_error * self.beyond, num_parameters)
        )


def train_online(
    events: np.ndarray,
    sample_weights: np.ndarray,
    ngram_counts: NgramCounts,
    batch_size: int = 256,
) -> np.ndarray:
    """Fit the parameters in one mini-batch pass over a stream of events.

    `ngram_counts` already includes these events, so leave-one-out counts are used; otherwise the
    longest context would appear to be always right. Step sizes follow AdaGrad (Duchi et al., 2011).
    """
    parameters = initial_parameters()
    learning_rates = np.where(
        np.arange(len(parameters)) < _NUM_WEIGHTS, _MIXER_RATE, _REFINER_RATE
    )
    squared_grad_sum = np.ones(len(parameters))
    for start in range(0, len(events), batch_size):
        batch = slice(start, start + batch_size)
        bits, prefixes = split_bits(events[batch])
        counts = ngram_counts.of_bits(events[batch]) - np.eye(2, dtype=np.int64)[bits]
        grad = BitPrediction(counts, prefixes, parameters).gradient(
            bits, np.tile(sample_weights[batch], 8)
        )
        squared_grad_sum += grad**2
        parameters -= learning_rates * grad / np.sqrt(squared_grad_sum)
    return parameters


def event_code_lengths(
    events: np.ndarray, ngram_counts: NgramCounts, parameters: np.ndarray
) -> np.ndarray:
    """Return the code length of each event's byte, in bits."""
    code_lengths = np.empty(len(events))
    for start in range(0, len(events), 1024):
        bits, prefixes = split_bits(events[start : start + 1024])
        counts = ngram_counts.of_bits(events[start : start + 1024])
        bit_costs = BitPrediction(counts, prefixes, parameters).cost(bits)
        code_lengths[start : start + 1024] = bit_costs.reshape(8, -1).sum(axis=0)
    return code_lengths
