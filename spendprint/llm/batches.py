"""Working on Arrow batches inside a task, in bounded memory and without a Python object per row."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spendprint.sources.shipping import ship_library

# Splitting or encoding a text takes about twenty times its size.
SLICE_BYTES = 2 << 20

_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library and, unless the session has its own limit, send texts a slice at a time."""
    ship_library(spark)
    if spark.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, SLICE_BYTES)


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut strings or binaries into runs of about ``size`` bytes. No value is cut."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy()
    run = (np.cumsum(lengths) - lengths) // size
    starts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
    return (slice(*ends) for ends in pairwise([*starts, len(values)]))


def apply_sliced_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    values: Column,
    result_type: str,
) -> Column:
    """A column computed by calling ``function`` on `slices` of a string or binary column."""
    prepare_workers(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (function(batch[part]) for part in iter_slices(batch))
            # Arrow would keep its peak for as long as the worker lives, also while it is idle.
            pa.default_memory_pool().release_unused()

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, result_type)(values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start with its length, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of integers or flags; 0 for an empty run."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of strings or binaries, and the offsets of the values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The runs of an array as one binary value each."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_segments(
    values: pa.Array, offsets: np.ndarray | list[int] | slice
) -> pa.Array:
    """The runs of a binary array, each concatenated into one value."""
    data, value_offsets = to_byte_buffer(values)
    return to_binary_array(data, value_offsets[offsets])


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of token ids as binaries of little-endian unsigned 32-bit integers."""
    return to_binary_array(np.ascontiguousarray(ids, "<u4"), offsets)


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids and offsets that `pack_ids` was given."""
    data, offsets = to_byte_buffer(packed)
    if (offsets % 4).any():
        raise ValueError("packed ids must take four bytes each")
    return data.view("<u4"), offsets // 4


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, each word's place among those, and each text's offset."""
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    offsets = lengths_to_offsets(split.value_lengths().to_numpy())
    # White space at either end of a text leaves an empty string there.
    empty = coded.dictionary.index("").as_py()
    if empty >= 0:
        offsets -= np.searchsorted(np.flatnonzero(codes == empty), offsets)
        codes = codes[codes != empty]
    return coded.dictionary, codes, offsets
