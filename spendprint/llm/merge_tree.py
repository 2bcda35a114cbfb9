"""Apply BPE merges in rank order using a segment tree over adjacent symbol pairs.

Leaf ``i`` of a word's tree stores the rank of the pair starting at symbol ``i``, with ``i`` packed
into its low bits. Each internal node stores the minimum of its children, so the root identifies the
leftmost pair with the lowest rank. A merge updates three leaves and their ancestors, so a word of
``n`` symbols takes ``O(n log n)`` steps. Merges are vectorized across words with equal tree size.
"""

from collections.abc import Iterable

import numpy as np

from spendprint.llm.batches import lengths_to_offsets, concat_ranges

NO_SYMBOL = (1 << 31) - 1

_NO_RANK = (1 << 31) - 1
_LOW_BITS = 32
_POSITION_MASK = (1 << _LOW_BITS) - 1


class MergeTable:
    """A lookup table of ranked BPE merges, each given as (left id, right id, merged id)."""

    def __init__(self, merges: Iterable[tuple[int, int, int]]) -> None:
        left, right, self._results = np.array(list(merges), np.int64).reshape(-1, 3).T
        pairs = left << _LOW_BITS | right
        ranks = np.argsort(pairs, kind="stable")
        self._pairs = np.append(-1, pairs[ranks])
        self._ranks = np.append(_NO_RANK, ranks)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs within each word until no rule applies. Return the new symbols and offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        # Pad each word with a sentinel on both sides so that every symbol has two neighbours.
        heights = np.ceil(np.log2(lengths + 2)).astype(np.int64)
        for height in np.unique(heights[lengths > 1]).tolist():
            word_idx = np.flatnonzero(heights == height)
            source_idx = concat_ranges(offsets[word_idx], lengths[word_idx])
            padded_idx = concat_ranges(
                (np.arange(len(word_idx)) << height) + 1, lengths[word_idx]
            )
            padded = np.full(len(word_idx) << height, NO_SYMBOL)
            padded[padded_idx] = symbols[source_idx]
            self._merge_in_place(padded, height)
            symbols[source_idx] = padded[padded_idx]
        keep_mask = symbols != NO_SYMBOL
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _merge_in_place(self, symbols: np.ndarray, height: int) -> None:
        positions = np.arange(len(symbols))
        prev_idx, next_idx = positions - 1, positions + 1
        trees = _MinSegmentTrees(
            self._leaves(symbols, np.roll(symbols, -1), positions), height
        )
        active_words = np.arange(len(symbols) >> height)
        while len(
            active_words := active_words[
                trees.roots(active_words) >> _LOW_BITS != _NO_RANK
            ]
        ):
            best_pairs = trees.roots(active_words)
            left_idx = best_pairs & _POSITION_MASK
            right_idx = next_idx[left_idx]
            symbols[left_idx], symbols[right_idx] = (
                self._results[best_pairs >> _LOW_BITS],
                NO_SYMBOL,
            )
            next_idx[left_idx] = next_idx[right_idx]
            prev_idx[next_idx[left_idx]] = left_idx
            changed_idx = np.array([prev_idx[left_idx], left_idx, right_idx])
            leaves = self._leaves(
                symbols[changed_idx], symbols[next_idx[changed_idx]], changed_idx
            )
            for leaf_idx, values in zip(changed_idx, leaves, strict=True):
                trees.update(leaf_idx, values)

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        pairs = left << _LOW_BITS | right
        # If a pair is listed more than once, use the rank of its last occurrence.
        match_idx = self._pairs.searchsorted(pairs, "right") - 1
        ranks = np.where(
            self._pairs[match_idx] == pairs, self._ranks[match_idx], _NO_RANK
        )
        return ranks << _LOW_BITS | positions


class _MinSegmentTrees:
    """Equal-height segment trees, one per row. Node ``k`` has children ``2k`` and ``2k + 1``."""

    def __init__(self, leaves: np.ndarray, height: int) -> None:
        self._height, self._width = height, 1 << height
        nodes = np.empty((len(leaves) >> height, 2 * self._width), np.int64)
        nodes[:, self._width :] = leaves.reshape(-1, self._width)
        for level in reversed(range(height)):
            children = nodes[:, 2 << level : 4 << level]
            nodes[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes = nodes.ravel()
        self._levels = np.arange(height + 1)[:, None]

    def roots(self, tree_idx: np.ndarray) -> np.ndarray:
        """Return the minimum leaf value of each selected tree."""
        return self._nodes[tree_idx * 2 * self._width + 1]

    def update(self, leaf_idx: np.ndarray, values: np.ndarray) -> None:
        """Set leaves by global index, at most one per tree, and recompute their ancestors."""
        tree_offsets = (leaf_idx >> self._height) * 2 * self._width
        paths = tree_offsets + (
            (self._width + (leaf_idx & (self._width - 1))) >> self._levels
        )
        # Each ancestor is the running minimum of the leaf and the siblings on the path to the root.
        leaf_and_siblings = np.concatenate([values[None], self._nodes[paths[:-1] ^ 1]])
        self._nodes[paths] = np.minimum.accumulate(leaf_and_siblings)
