"""Variational LDA inference on document batches with feature indices (`columns`) and `counts`.

Model and term weight matrices have shape (features, topics). Following the usual LDA notation,
`gamma` holds a document's variational Dirichlet parameters (its unnormalized topic mixture), and
`start` is the initial value of `gamma`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# A document has converged once the mean absolute change in gamma is at most this value.
TOLERANCE = 1e-3
# Approximate number of terms per inference block, chosen so that a block fits in the CPU cache.
BLOCK_TERMS = 1 << 14

_DIGAMMA_SERIES = (
    3617 / 8160,
    -1 / 12,
    691 / 32760,
    -1 / 132,
    1 / 240,
    -1 / 252,
    1 / 120,
    -1 / 12,
)


def term_weights(model: np.ndarray) -> np.ndarray:
    """Return exp(E[log beta]), the geometric mean of each feature's probability in each topic."""
    return np.ascontiguousarray(_exp_digamma(model) / _exp_digamma(model.sum(axis=0)))


def infer_topic_mixtures(
    documents: pa.RecordBatch, weights: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Infer each document's topic mixture, which sums to 1, or is all zeros if it has no terms."""
    mixtures = np.zeros((len(documents), len(start)))
    for rows, feature_ids, counts in _iter_padded_blocks(documents):
        gamma = _iterate_until_converged(weights[feature_ids], counts, start)
        mixtures[rows] = gamma / gamma.sum(axis=1, keepdims=True)
    return mixtures


def add_expected_counts(
    sums: np.ndarray,
    documents: pa.RecordBatch,
    sample_counts: np.ndarray,
    weights: np.ndarray,
    start: np.ndarray,
) -> None:
    """Add each document's expected term counts per topic to `sums`, weighted by `sample_counts`."""
    num_topics = len(start)
    for rows, feature_ids, counts in _iter_padded_blocks(documents):
        block_weights = weights[feature_ids]
        topic_weights = _exp_digamma(
            _iterate_until_converged(block_weights, counts, start)
        )
        block_weights *= (
            _count_ratios(block_weights, counts, topic_weights)
            * sample_counts[rows, None]
        )[:, :, None]
        block_weights *= topic_weights[:, None, :]
        flat_indices = feature_ids[:, :, None] * num_topics + np.arange(num_topics)
        np.add.at(sums.reshape(-1), flat_indices.ravel(), block_weights.ravel())


def _iter_padded_blocks(
    documents: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, feature ids and zero-padded counts for blocks of similar-length documents."""
    lengths = documents["columns"].value_lengths().to_numpy()
    offsets = lengths.cumsum() - lengths
    feature_ids = documents["columns"].flatten().to_numpy().astype(np.int64)
    counts = documents["counts"].flatten().to_numpy()
    pending_rows = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(pending_rows):
        positions = np.arange(lengths[pending_rows[0]])
        rows, pending_rows = np.split(
            pending_rows, [max(1, BLOCK_TERMS // len(positions))]
        )
        valid_mask = positions < lengths[rows, None]
        flat_indices = offsets[rows, None] + positions * valid_mask
        yield rows, feature_ids[flat_indices], counts[flat_indices] * valid_mask


def _iterate_until_converged(
    weights: np.ndarray, counts: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Update each document's gamma until it converges, independently of the rest of the block."""
    num_topics = len(start)
    rows = np.arange(len(counts))
    gamma = np.tile(start, (len(rows), 1))
    final_gamma, active = np.empty_like(gamma), np.ones(len(rows), bool)
    while len(rows):
        prev_gamma = gamma
        topic_weights = _exp_digamma(gamma)
        gamma = (_count_ratios(weights, counts, topic_weights)[:, None, :] @ weights)[
            :, 0
        ]
        gamma *= topic_weights
        gamma += 1 / num_topics
        converged = active & ~(
            np.abs(gamma - prev_gamma).sum(axis=1) > TOLERANCE * num_topics
        )
        if converged.any():
            final_gamma[rows[converged]] = gamma[converged]
            active &= ~converged
            # Dropping converged documents copies the block, so wait until enough have converged.
            if np.count_nonzero(active) < 0.75 * len(rows):
                block = (rows, weights, counts, gamma, active)
                rows, weights, counts, gamma, active = [
                    array[active] for array in block
                ]
    return final_gamma


def _count_ratios(
    weights: np.ndarray, counts: np.ndarray, topic_weights: np.ndarray
) -> np.ndarray:
    """Divide each term's count by its unnormalized likelihood under the document's topic weights."""
    return counts / ((weights @ topic_weights[:, :, None])[:, :, 0] + 1e-100)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) for x > 0.

    Evaluates digamma as the asymptotic series at x + 6, minus 1/x + ... + 1/(x + 5).
    """
    shifted = x + 6
    inverse = 1 / shifted
    inverse_squared = inverse * inverse
    exponent = inverse * -0.5
    series = inverse_squared * _DIGAMMA_SERIES[0]
    for coefficient in _DIGAMMA_SERIES[1:]:
        series += coefficient
        series *= inverse_squared
    exponent += series
    # Combine the six fractions over a common denominator so only one division is needed.
    product = x * (x + 5)
    exponent -= (
        (2 * x + 5)
        * ((3 * product + 20) * product + 24)
        / (product * (product + 4) * (product + 6))
    )
    return shifted * np.exp(exponent)
