"""MinHash signatures and Bayesian pruning of candidate pairs.

Two texts agree in each MinHash value with a probability equal to their Jaccard similarity.
Signatures are compared in blocks. After each block, the cumulative agreement count gives a
posterior for the similarity, and pairs that are very unlikely to reach the threshold are pruned
(Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).
"""

from __future__ import annotations

import itertools
import math

import numpy as np

SIGNATURE_LENGTH = 128
VALUES_PER_STEP = 32
# Values are truncated to 16 bits. Collisions can add false positives but never prune a pair.
SIGNATURE_DTYPE = np.dtype("<u2")


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to each value."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


_MULTIPLIERS = (
    _splitmix64_finalise(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(
        np.uint32
    )
    | 1
)


def shingle_start_offsets(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return shingle start offsets in concatenated texts. Each text needs at least ``width`` words."""
    counts = lengths - width + 1
    return np.arange(counts.sum()) + np.repeat(
        np.arange(len(lengths)) * (width - 1), counts
    )


def compute_signatures(
    word_hashes: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Compute MinHash signatures from word hashes, returning one row per text."""
    starts = shingle_start_offsets(lengths, width)
    word_hashes = word_hashes.view(np.uint64)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        shingles = _splitmix64_finalise(shingles + word_hashes[starts + offset])
    shingles, counts = shingles.astype(np.uint32), lengths - width + 1
    text_offsets = np.cumsum(counts) - counts
    min_hashes = [
        np.minimum.reduceat(shingles * factor, text_offsets) for factor in _MULTIPLIERS
    ]
    return np.stack(min_hashes, axis=1).astype(SIGNATURE_DTYPE)


def posterior_tail_probability(
    threshold: float, agreements: int, n_compared: int
) -> float:
    """Return the posterior probability that similarity is at least ``threshold`` (uniform prior).

    This is the tail of a beta distribution, which is a binomial sum for integer parameters.
    """
    n = n_compared + 1
    terms = range(agreements + 1)
    return sum(
        math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k) for k in terms
    )


def min_agreements_per_step(threshold: float, tolerance: float) -> list[int]:
    """Return the minimum cumulative agreements a pair needs at each step to avoid being pruned."""

    def min_agreements(n_compared: int) -> int:
        probabilities = (
            posterior_tail_probability(threshold, k, n_compared)
            for k in range(n_compared)
        )
        passing_counts = (
            k for k, probability in enumerate(probabilities) if probability >= tolerance
        )
        return next(passing_counts, n_compared)

    return [
        min_agreements(n)
        for n in range(VALUES_PER_STEP, SIGNATURE_LENGTH + 1, VALUES_PER_STEP)
    ]


def filter_candidates(
    signatures: np.ndarray, query: int, candidates: np.ndarray, needed: list[int]
) -> np.ndarray:
    """Return the row indices in ``candidates`` that pass every pruning step against row ``query``."""
    agreements = np.zeros(len(candidates), np.int64)
    for start, minimum in zip(itertools.count(0, VALUES_PER_STEP), needed):
        if not len(candidates):
            break
        block = signatures[:, start : start + VALUES_PER_STEP]
        agreements += np.count_nonzero(block[candidates] == block[query], axis=1)
        candidates = candidates[agreements >= minimum]
        agreements = agreements[agreements >= minimum]
    return candidates
