"""SetSketch: a mergeable, locality-sensitive summary of a set.

Each element generates one exponentially distributed value per register. A register stores the
minimum, quantized on a negative log scale. The sketch of a union is therefore the register-wise
maximum, and two sets match in a register with probability close to their Jaccard similarity.
See O. Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", PVLDB 14(11), 2021.
"""

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np

# The paper's configuration for two-byte registers.
_BASE = 1.001
_RATE = 20.0
_MAX_REGISTER_VALUE = (1 << 16) - 1

# Sized so that the registers-by-elements matrix fits in the CPU cache.
_ELEMENT_BATCH_SIZE = 512
_LIKELIHOOD_GRID = np.linspace(0, 1, 129)


@dataclass(frozen=True)
class SetSketch:
    """A family of sketches with ``bands * rows`` 16-bit registers.

    Two sets of similarity ``s`` share no band with probability ``(1 - s**rows) ** bands``. With the
    defaults, this false negative rate is 2e-6 at similarity 0.75 and 5e-9 at 0.8.
    """

    bands: int = 48
    rows: int = 5
    seed: int = 0

    @property
    def size(self) -> int:
        """The number of registers."""
        return self.bands * self.rows

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Sketch a set of well-mixed 64-bit hashes. All registers are 0 for the empty set."""
        odd_hashes = (hashes >> 32).astype(np.uint32) | 1
        batches = (
            odd_hashes[i : i + _ELEMENT_BATCH_SIZE]
            for i in range(0, len(odd_hashes), _ELEMENT_BATCH_SIZE)
        )
        return reduce(
            self.merge, map(self._of_few, batches), np.zeros(self.size, "<u2")
        )

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the sketches of two sets into the sketch of their union."""
        return np.maximum(left, right)

    def estimate(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        query_size: int,
        candidate_sizes: np.ndarray,
        reference_similarity: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the query's Jaccard similarity to each candidate from sketches and set sizes.

        Uses the joint likelihood of the counts of greater, less and equal registers. Returns the
        maximum likelihood estimates and their log-likelihood ratios against
        ``reference_similarity``.
        """
        num_greater, num_less = (
            (mask.sum(axis=1, keepdims=True))
            for mask in (query > candidates, query < candidates)
        )
        query_fraction = (query_size / (query_size + candidate_sizes))[:, None]
        max_similarity = (
            np.minimum(query_size, candidate_sizes)
            / np.maximum(query_size, candidate_sizes)
        )[:, None]
        grid = np.column_stack(
            [
                max_similarity * _LIKELIHOOD_GRID,
                np.minimum(reference_similarity, max_similarity),
            ]
        )
        p_greater = _prob_register_greater(query_fraction - (1 - query_fraction) * grid)
        p_less = _prob_register_greater(1 - query_fraction - query_fraction * grid)
        log_likelihood = num_greater * _log(p_greater) + num_less * _log(p_less)
        log_likelihood += (self.size - num_greater - num_less) * _log(
            1 - p_greater - p_less
        )
        return (
            grid[np.arange(len(grid)), log_likelihood.argmax(axis=1)],
            log_likelihood.max(axis=1) - log_likelihood[:, -1],
        )

    @cached_property
    def _factors(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return rng.integers(1 << 32, size=(self.size, 1), dtype=np.uint32) | 1

    def _of_few(self, odd_hashes: np.ndarray) -> np.ndarray:
        # The uniform-to-exponential transform is increasing, so only the minimum needs converting.
        min_uniform = (self._factors * odd_hashes).min(axis=1) / (1 << 32)
        min_exponential = -np.log1p(-min_uniform) / _RATE
        return np.clip(
            1 - np.log(min_exponential) / np.log(_BASE), 0, _MAX_REGISTER_VALUE
        ).astype("<u2")


def _prob_register_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability a set's register is greater, given its exclusive share of the union."""
    return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / np.log(_BASE)


def _log(probabilities: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(probabilities, 1e-12))
