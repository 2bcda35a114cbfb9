"""Surface text statistics that distinguish prose from noise in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendprint.llm.batches import dictionary_encode_words, to_byte_buffer, sum_segments

_BYTE_CLASSES = {
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "pause": b".,;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&|<>\\^~=[]{}",
    "line_feed": b"\n",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_MASK = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ]
)
_MAX_SHORT_WORD_LENGTH = 3
# Only count repeats within this many words; otherwise any long text would look repetitive.
_REPEAT_WINDOW = 100

STATISTICS = (
    "log_words",
    "log_word_length",
    "short_words",
    "repeated_words",
    "repeated_pairs",
    "stutters",
    *(f"{class_name}_bytes" for class_name in _BYTE_CLASSES),
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` over each full text. An empty text gives all zeros.

    Proportions are square-root transformed to stabilize their variance.
    """
    vocabulary, codes, offsets = dictionary_encode_words(texts)
    data, byte_offsets = to_byte_buffer(texts)
    bigrams = codes.astype(np.int64) << 32 | np.roll(codes, 1)
    class_mask = _BYTE_CLASS_MASK.astype(float)

    repeats = np.zeros((len(texts), 3))
    class_counts = np.zeros((len(texts), len(_BYTE_CLASSES)))
    for row in range(len(texts)):
        start, end = offsets[row : row + 2]
        row_codes = codes[start:end]
        repeats[row] = (
            _count_repeats(row_codes),
            _count_repeats(bigrams[start + 1 : end]),
            np.sum(row_codes[1:] == row_codes[:-1]),
        )
        content = data[byte_offsets[row] : byte_offsets[row + 1]]
        class_counts[row] = np.bincount(content, minlength=256) @ class_mask

    word_lengths = pc.utf8_length(vocabulary).to_numpy()[codes]
    word_counts = np.diff(offsets)
    word_divisor, byte_divisor = (
        np.maximum(n, 1) for n in (word_counts, np.diff(byte_offsets))
    )
    return np.column_stack(
        [
            np.log1p(word_counts),
            np.log1p(sum_segments(word_lengths, offsets) / word_divisor),
            np.sqrt(
                sum_segments(word_lengths <= _MAX_SHORT_WORD_LENGTH, offsets)
                / word_divisor
            ),
            np.sqrt(repeats / word_divisor[:, None]),
            np.sqrt(class_counts / byte_divisor[:, None]),
        ]
    )


def _count_repeats(values: np.ndarray) -> int:
    indices = np.argsort(values, kind="stable")
    return np.count_nonzero(
        (np.diff(values[indices]) == 0) & (np.diff(indices) <= _REPEAT_WINDOW)
    )
