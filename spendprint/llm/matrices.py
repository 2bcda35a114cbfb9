"""Conversions between dense matrices and Arrow columns, and distributed Gram matrix computation."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendprint.sources.shipping import ship_library

_MATRIX_ROW_SCHEMA = "key bigint, place bigint, entries array<double>"
_MAX_BATCH_ROWS = 2_048


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that they stay small even if each row expands to thousands of values."""
    for batch in batches:
        yield from (
            batch[start : start + _MAX_BATCH_ROWS]
            for start in range(0, len(batch), _MAX_BATCH_ROWS)
        )


def compute_gram_matrices(
    df: DataFrame, build_matrices: Callable[[pa.RecordBatch], Mapping[int, np.ndarray]]
) -> dict[int, np.ndarray]:
    """Sum ``X.T @ X`` per key over the matrices ``X`` that ``build_matrices`` returns per batch.

    Each partition aggregates its own batches. The partial sums are then merged row by row on the
    executors, so the driver collects one matrix per key regardless of the partition count.
    """
    ship_library(df.sparkSession)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in split_batches(batches):
            for key, matrix in build_matrices(batch).items():
                sums[key] += matrix.T @ matrix
        for key, total in sums.items():
            columns = [np.full(len(total), key), np.arange(len(total)), as_lists(total)]
            yield pa.record_batch(columns, ["key", "place", "entries"])

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += as_matrix(batch["entries"]).sum(axis=0, keepdims=True)
        yield batch[:1].set_column(2, "entries", as_lists(total))

    partial_sums = df.mapInArrow(compute_partial_sums, _MATRIX_ROW_SCHEMA).groupBy(
        "key", "place"
    )
    rows_by_key = defaultdict(list)
    for key, _, entries in sorted(
        partial_sums.applyInArrow(merge_partial_sums, _MATRIX_ROW_SCHEMA).collect()
    ):
        rows_by_key[key].append(entries)
    return {key: np.array(entries) for key, entries in rows_by_key.items()}
