"""Apply a user-defined function to the sorted rows of each group."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from spendprint.sources.scratch import materialize
from spendprint.sources.shipping import ship_library

Rows = Mapping[str, np.ndarray]
Summary = Mapping[str, object]

_OUTPUT_BATCH_ROWS = 10_000
_RANGE = "_range"


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    function: Callable[[Rows], Summary] | Callable[[Iterator[Rows]], Summary],
    schema: str,
    merge: Callable[[Summary, Summary], Summary] | None = None,
) -> DataFrame:
    """Return one row per group, with its keys and the ``schema`` columns computed by ``function``.

    A group's rows are sorted by ``order`` and passed in chunks of bounded size, each with one NumPy
    array per column; ``pandas.DataFrame(chunk)`` converts one. Rows with a null key are dropped.

    Without ``merge``, the function receives an iterator over all chunks of a group, so a group of
    any size streams through one task. With it, the function receives a single chunk, and
    ``merge(earlier, later)`` combines the summaries of adjacent chunks, so a large group can be
    split across tasks.
    """
    ship_library(df.sparkSession)
    keys = list(keys)
    valid_df = df.dropna(subset=keys)
    result_schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(schema)]
    )
    partial_schema = StructType([*result_schema, StructField(_RANGE, IntegerType())])
    arrow_result_schema = to_arrow_schema(result_schema)
    arrow_partial_schema = to_arrow_schema(partial_schema)

    def summarize_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = (
            {**function(chunks), **key} for key, chunks in _iter_groups(batches, keys)
        )
        return _to_record_batches(summaries, arrow_result_schema)

    def summarize_range_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = _iter_groups(batches, keys)
        summaries = (
            {**reduce(merge, map(function, chunks)), **key} for key, chunks in groups
        )
        return _to_record_batches(
            _mark_boundary_groups(summaries, TaskContext.get().partitionId()),
            arrow_partial_schema,
        )

    def merge_boundary_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (summary for batch in batches for summary in batch.to_pylist())
        groups = groupby(
            summaries, lambda summary: {name: summary[name] for name in keys}
        )
        return _to_record_batches(
            ({**reduce(merge, partials), **key} for key, partials in groups),
            arrow_result_schema,
        )

    partitioned_df = (
        valid_df.repartitionByRange(*keys, *order)
        if merge
        else valid_df.repartition(*keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*keys, *order)
    if not merge:
        return sorted_df.mapInArrow(summarize_groups, result_schema)
    summaries_df = materialize(
        sorted_df.mapInArrow(summarize_range_partition, partial_schema)
    )
    boundary_df = (
        summaries_df.dropna(subset=_RANGE)
        .repartition(*keys)
        .sortWithinPartitions(*keys, _RANGE)
    )
    return (
        summaries_df.where(F.isnull(_RANGE))
        .drop(_RANGE)
        .union(boundary_df.mapInArrow(merge_boundary_groups, result_schema))
    )


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[dict, Iterator[Rows]]]:
    """Iterate over the groups in a sorted partition as ``(key, chunks)`` pairs.

    Converting whole batches and slicing them is much cheaper than `applyInPandas`, which sends
    every group, however small, to Python as a separate stream.
    """
    keyed_chunks = (
        item for batch in batches for item in _split_batch_by_key(batch, keys)
    )
    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(keyed_chunks, itemgetter(0))
    )


def _mark_boundary_groups(
    summaries: Iterator[Summary], partition_id: int
) -> Iterator[Summary]:
    """Tag the first and last groups with the partition ID, as only they can span partitions."""
    for index, (summary, next_summary) in enumerate(pairwise(chain(summaries, [None]))):
        yield {
            **summary,
            _RANGE: partition_id if index == 0 or next_summary is None else None,
        }


def _split_batch_by_key(
    batch: pa.RecordBatch, keys: list[str]
) -> Iterator[tuple[dict, Rows]]:
    columns = {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names
    }
    is_group_start = np.zeros(batch.num_rows, dtype=bool)
    is_group_start[:1] = True
    for name in keys:
        is_group_start[1:] |= columns[name][1:] != columns[name][:-1]
    starts = np.flatnonzero(is_group_start)

    bounds = pairwise([*starts.tolist(), batch.num_rows])
    for key, (start, end) in zip(
        batch.select(keys).take(starts).to_pylist(), bounds, strict=True
    ):
        yield key, {name: values[start:end] for name, values in columns.items()}


def _to_record_batches(
    records: Iterator[Summary], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(records, _OUTPUT_BATCH_ROWS)):
        columns = [
            pa.array(
                [record[field.name] for record in chunk], field.type, from_pandas=True
            )
            for field in schema
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)
