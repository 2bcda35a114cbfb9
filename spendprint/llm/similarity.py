"""Near-duplicate criteria for texts, and clustering of a bounded group of texts within one task."""

from collections.abc import Callable
from dataclasses import dataclass, field
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from spendprint.llm.batches import to_byte_buffer
from spendprint.llm.setsketch import SetSketch
from spendprint.llm.shingles import ShingleSets

# A pair is pruned if its sketch estimate is this many standard deviations below the threshold.
# The false negative rate is 3 in 10 million for pairs exactly at the threshold.
_NUM_STDDEVS = 5.0

# Takes a member index and candidate indices, and returns the candidates linked to that member.
_NeighborFinder = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Similarity:
    """Texts are linked if the Jaccard similarity of their shingles is at least ``threshold``."""

    threshold: float = 0.75
    shingle_words: int = 5
    sketch: SetSketch = field(default_factory=SetSketch)

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle at least one word"
            )

    def likely_roots(self, members: pa.StructArray) -> np.ndarray:
        """Return each member's minimum ``root`` over all links that pass the sketch filter."""
        return _min_component_roots(
            members.field("root").to_numpy(), self._by_sketch(members)
        )

    def confirmed_roots(self, members: pa.StructArray) -> np.ndarray:
        """Like `likely_roots`, but verify each link against the texts' full shingle sets."""
        find_likely_neighbors = self._by_sketch(members)
        shingles = ShingleSets(members.field("text"), self.shingle_words)

        def find_confirmed_neighbors(index: int, candidates: np.ndarray) -> np.ndarray:
            candidates = find_likely_neighbors(index, candidates)
            if not len(candidates):
                return candidates
            overlap = shingles.shared(index, candidates)
            return candidates[
                self._reaches(
                    overlap,
                    shingles.sizes[index] + shingles.sizes[candidates] - overlap,
                )
            ]

        return _min_component_roots(
            members.field("root").to_numpy(), find_confirmed_neighbors
        )

    @cached_property
    def fraction(self) -> Fraction:
        """The threshold as a ratio of integers, so that a pair exactly at it is linked."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return (
            numerator * self.fraction.denominator
            >= denominator * self.fraction.numerator
        )

    def _by_sketch(self, members: pa.StructArray) -> _NeighborFinder:
        sizes = members.field("n_shingles").to_numpy()
        registers = (
            to_byte_buffer(members.field("registers"))[0]
            .view("<u2")
            .reshape(len(sizes), -1)
        )
        # By Hoeffding's bound, register match counts decide clear cases without a likelihood test.
        expected = self.sketch.size * self.threshold
        min_matches = expected - _NUM_STDDEVS * np.sqrt(self.sketch.size) / 2

        def find_likely_neighbors(index: int, candidates: np.ndarray) -> np.ndarray:
            size = sizes[index]
            other_sizes = sizes[candidates]
            candidates = candidates[
                self._reaches(
                    np.minimum(size, other_sizes), np.maximum(size, other_sizes)
                )
            ]
            n_matches = np.count_nonzero(
                registers[candidates] == registers[index], axis=1
            )
            borderline = candidates[(n_matches >= min_matches) & (n_matches < expected)]
            if len(borderline):
                estimates, log_ratios = self.sketch.estimate(
                    registers[index],
                    registers[borderline],
                    size,
                    sizes[borderline],
                    self.threshold,
                )
                is_pruned = (estimates < self.threshold) & (
                    log_ratios > _NUM_STDDEVS**2 / 2
                )
                borderline = borderline[~is_pruned]
            return np.concatenate([candidates[n_matches >= expected], borderline])

        return find_likely_neighbors


def _min_component_roots(
    initial_roots: np.ndarray, find_neighbors: _NeighborFinder
) -> np.ndarray:
    """Return the minimum root in each member's connected component.

    Members that share an initial root are already connected. Each member is compared only with
    unvisited members, so a group of duplicates takes one comparison per member.
    """
    roots = initial_roots.copy()
    unvisited = np.ones(len(initial_roots), bool)
    _, group_ids = np.unique(initial_roots, return_inverse=True)
    visited_groups = np.zeros(len(initial_roots), bool)

    def visit(members: np.ndarray | int, root: int) -> list[int]:
        visited_groups[group_ids[members]] = True
        discovered = np.flatnonzero(unvisited & visited_groups[group_ids])
        unvisited[discovered], roots[discovered] = False, root
        return discovered.tolist()

    for start in np.argsort(initial_roots, kind="stable").tolist():
        stack = visit(start, initial_roots[start]) if unvisited[start] else []
        while stack and unvisited.any():
            neighbors = find_neighbors(stack.pop(), np.flatnonzero(unvisited))
            if len(neighbors):
                stack += visit(neighbors, initial_roots[start])
    return roots
