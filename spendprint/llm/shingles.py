"""Word shingles for a batch of texts, as hashes for sketching and exact sets for verification.

Only ASCII letters are lowercased, and words are delimited by ASCII whitespace. A text with fewer
words than the shingle width yields a single padded shingle, and a text with no words yields none.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spendprint.llm.batches import (
    dictionary_encode_words,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
)

_NO_WORD = -1
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def hash_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes for each text."""
    vocabulary, columns, offsets = _encode_shingles(texts, width)
    word_bytes = [*vocabulary.cast(pa.binary()).to_pylist(), b" "]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    hashes = np.zeros(offsets[-1], np.uint64)
    for column in columns:
        hashes += word_hashes.take(column)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return (
        _deduplicate_sorted(hashes[start:end])
        for start, end in pairwise(offsets.tolist())
    )


class ShingleSets:
    """Exact shingle sets for a batch of texts. Shingles are compared by content, not by hash."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        _, columns, offsets = _encode_shingles(texts, width)
        buffers = [None, pa.py_buffer(np.column_stack(columns))]
        shingles = pa.Array.from_buffers(pa.binary(4 * width), offsets[-1], buffers)
        encoded = shingles.dictionary_encode()
        codes = encoded.indices.to_numpy()
        self._sets = [
            _deduplicate_sorted(codes[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        self._marks = np.zeros(len(encoded.dictionary), bool)
        self.sizes = np.array(list(map(len, self._sets)))

    def shared(self, query_index: int, candidate_indices: np.ndarray) -> np.ndarray:
        """Count the shingles the query shares with each candidate. Requires at least one candidate."""
        self._marks[self._sets[query_index]] = True
        is_shared = self._marks[
            np.concatenate([self._sets[i] for i in candidate_indices.tolist()])
        ]
        self._marks[self._sets[query_index]] = False
        return sum_segments(
            is_shared, lengths_to_offsets(self.sizes[candidate_indices])
        )


def _encode_shingles(
    texts: pa.Array, width: int
) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Return the vocabulary, one array of word codes per shingle position, and per-text offsets."""
    vocabulary, codes, offsets = dictionary_encode_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    codes = np.insert(codes, np.repeat(offsets[1:], padding), _NO_WORD)
    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    starts = concat_ranges(
        lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
    )
    return (
        vocabulary,
        [codes[i:].take(starts) for i in range(width)],
        lengths_to_offsets(shingle_counts),
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
