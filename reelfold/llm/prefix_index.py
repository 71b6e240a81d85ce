"""Adaptive prefix filtering, and the inverted index a task uses to find a block's similar pairs."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from reelfold.llm.arrays import flatten_lists, lengths_to_offsets, concat_ranges


def ceil_fraction(counts: np.ndarray, fraction: Fraction) -> np.ndarray:
    """Return `ceil(counts * fraction)` using exact integer arithmetic."""
    return -(-counts * fraction.numerator // fraction.denominator)


def choose_prefixes(
    doc_freqs: np.ndarray, offsets: np.ndarray, min_overlap: np.ndarray, max_level: int
) -> dict[str, np.ndarray]:
    """Return each set's lowest-cost `level`, its `prefix` length and its `candidates` at level 1.

    `doc_freqs` is the document frequency of each shared shingle. A prefix's cost is the number of
    postings scanned plus verification: at most one in `level` postings yields a candidate, and
    verifying each candidate costs the length of the set.
    """
    num_shared = np.diff(offsets)[:, None]
    levels = np.arange(1, max_level + 1)
    prefix_lengths = np.clip(num_shared - min_overlap[:, None] + levels, 0, num_shared)
    cumulative_postings = lengths_to_offsets(doc_freqs - 1).astype(float)
    scan_costs = (
        cumulative_postings[offsets[:-1, None] + prefix_lengths]
        - cumulative_postings[offsets[:-1, None]]
    )
    costs = np.where(
        levels <= min_overlap[:, None],
        scan_costs + scan_costs / levels * num_shared,
        np.inf,
    )
    best_idx = costs.argmin(axis=1)
    return {
        "prefix": prefix_lengths[np.arange(len(best_idx)), best_idx],
        "level": levels[best_idx],
        "candidates": scan_costs[:, 0],
    }


class PrefixIndex:
    """Inverted index over the prefixes of the first `num_indexed` rows, which any row may probe.

    `sets` has each set's `size`, its shared `shingles` (rarest first), `prefix` and `level`.
    """

    def __init__(self, sets: pa.Table, num_indexed: int, threshold: Fraction):
        values, self.offsets = flatten_lists(sets["shingles"])
        vocabulary, self.codes = np.unique(values, return_inverse=True)
        self.size, self.prefix, self.level = (
            sets[name].to_numpy() for name in ("size", "prefix", "level")
        )
        self.shared = np.diff(self.offsets)
        self.suffix = self.shared - self.prefix
        self.overlap_share = threshold / (1 + threshold)

        index_codes = self.codes[
            concat_ranges(self.offsets[:num_indexed], self.prefix[:num_indexed])
        ]
        posting_rows = np.repeat(np.arange(num_indexed), self.prefix[:num_indexed])
        self.postings = posting_rows[np.argsort(index_codes)]
        self.list_sizes = np.bincount(index_codes, minlength=len(vocabulary))
        self.list_starts = lengths_to_offsets(self.list_sizes)
        self.is_held = np.zeros(len(vocabulary), bool)

    def candidates(self, probe: int) -> np.ndarray:
        """Return the indexed rows whose prefixes sufficiently overlap the prefix of row `probe`."""
        probe_prefix = self._shingles(probe)[: self.prefix[probe]]
        match_counts = np.bincount(
            self.postings[
                concat_ranges(
                    self.list_starts[probe_prefix], self.list_sizes[probe_prefix]
                )
            ]
        )
        rows = np.flatnonzero(match_counts)
        # Any overlap not found in both prefixes must lie within just one of the two suffixes.
        min_matches = np.maximum(
            np.minimum(self.level[probe], self.level[rows]),
            self._needed(probe, rows)
            - np.maximum(self.suffix[probe], self.suffix[rows]),
        )
        return rows[match_counts[rows] >= min_matches]

    def linked(self, probe: int, rows: np.ndarray) -> np.ndarray:
        """Return the `rows` whose full sets meet the similarity threshold with row `probe`."""
        probe_shingles = self._shingles(probe)
        lengths = self.shared[rows]
        self.is_held[probe_shingles] = True
        cumulative_hits = lengths_to_offsets(
            self.is_held[self.codes[concat_ranges(self.offsets[rows], lengths)]]
        )
        self.is_held[probe_shingles] = False
        return rows[
            np.diff(cumulative_hits[lengths_to_offsets(lengths)])
            >= self._needed(probe, rows)
        ]

    def _shingles(self, row: int) -> np.ndarray:
        return self.codes[self.offsets[row] : self.offsets[row + 1]]

    def _needed(self, probe: int, rows: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that each of `rows` needs to match `probe`."""
        return ceil_fraction(self.size[probe] + self.size[rows], self.overlap_share)
