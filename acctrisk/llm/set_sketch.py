"""SetSketch (Ertl, VLDB 2021): a MinHash whose minima are quantized to powers of a base and stored in one byte each.

Sketches merge by element-wise maximum. The probability that two sets collide in a register is at least their Jaccard
similarity, and the registers are independent, so they can be banded for locality-sensitive hashing (LSH).
"""

import numpy as np

from acctrisk.llm.arrays import GOLDEN_GAMMA, splitmix64

NUM_REGISTERS = 252

# With this base and rate, a one-byte register covers cardinalities from 1 to 100 million.
_BASE, _RATE = 1.12, 20.0
_MISS_PROBABILITY = 1e-5
# Five standard deviations, expressed as a log-likelihood difference.
_LOG_LIKELIHOOD_MARGIN = 12.5


def sketch(set_idx: np.ndarray, hashes: np.ndarray, n_sets: int) -> np.ndarray:
    """Compute one row of registers per set, given each element's set index and 64-bit hash.

    Each element seeds an ascending sequence of exponentially spaced points, each assigned to a random register.
    Sampling stops once the points exceed all minima of the set, so a large set costs about one point per element.
    """
    minima = np.full((n_sets, NUM_REGISTERS), np.inf)
    last_point, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        # Use the same batch sizes for all sets so that an element's points are always summed identically.
        draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 3, dtype=np.uint64)
        bits = splitmix64(hashes + (draws * GOLDEN_GAMMA)[:, None])
        points = last_point - np.cumsum(
            np.log(((bits >> 24).view(np.int64) + 0.5) / 2**40), axis=0
        )
        register = (bits & (2**24 - 1)).view(np.int64) * NUM_REGISTERS >> 24
        np.minimum.at(
            minima.ravel(), (set_idx * NUM_REGISTERS + register).ravel(), points.ravel()
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_idx])
        set_idx = set_idx[active]
        hashes = hashes[active]
        last_point = points[-1][active]
        n_drawn = n_drawn + len(draws)
    levels = np.floor(1 - np.log(minima / (_RATE * NUM_REGISTERS)) / np.log(_BASE))
    return np.clip(levels, 0, 255).astype(np.uint8)


def band_width(similarity: float) -> int:
    """Return the widest LSH band, in registers, with a false-negative rate of at most 1e-5 at ``similarity``."""
    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (
            r
            for r in widths
            if (1 - similarity**r) ** (NUM_REGISTERS // r) <= _MISS_PROBABILITY
        ),
        default=1,
    )


def log_likelihoods(
    left: np.ndarray, right: np.ndarray, size_fraction: np.ndarray, jaccard: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood of each candidate similarity in ``jaccard`` for each pair of sketches.

    ``size_fraction`` is the left set's size divided by the sum of both sizes. The joint estimator uses the counts of
    higher, lower and equal registers, which is more informative than counting equal registers alone.
    """
    n_higher, n_lower = (
        np.count_nonzero(mask, axis=1)[:, None] for mask in (left > right, left < right)
    )
    u = size_fraction[:, None]
    v = 1 - size_fraction[:, None]

    def prob_higher(exclusive_fraction: np.ndarray) -> np.ndarray:
        return -np.log1p(
            -np.maximum(exclusive_fraction, 1e-12) * (_BASE - 1) / _BASE
        ) / np.log(_BASE)

    p_gt = prob_higher(u - v * jaccard)
    p_lt = prob_higher(v - u * jaccard)
    return (
        n_higher * np.log(p_gt)
        + n_lower * np.log(p_lt)
        + (NUM_REGISTERS - n_higher - n_lower) * np.log1p(-p_gt - p_lt)
    )


def may_meet_threshold(
    left: np.ndarray, right: np.ndarray, size_fraction: np.ndarray, similarity: float
) -> np.ndarray:
    """Return a mask that is False for pairs where a lower similarity is far more likely than ``similarity``."""
    candidates = similarity * np.array([1, 0.95, 0.9, 0.85, 0.8, 0.7, 0.5, 0.2])
    likelihoods = log_likelihoods(left, right, size_fraction, candidates)
    return likelihoods.max(axis=1) - likelihoods[:, 0] <= _LOG_LIKELIHOOD_MARGIN
