"""Balanced sharding that keeps groups together, using longest-processing-time-first (LPT).

LPT processes groups in descending size order and assigns each to the least loaded shard. A single
task cannot hold every group of a large corpus, so the sorted groups are split into consecutive
chunks (lanes) that are assigned in parallel. The shard loads at the start of a lane depend only on
how many groups of each size precede it, so they are precomputed from a histogram of group sizes,
which has at most sqrt(2 * total size) + 1 rows. The assignment therefore matches a sequential
single-heap run, regardless of the number of lanes.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendprint.operators.joins import shuffle_lookup_join
from spendprint.operators.ordering import with_position
from spendprint.sources.scratch import materialize
from spendprint.sources.shipping import ship_library

_INITIAL_LOADS_SCHEMA = "lane bigint, loads array<bigint>"
_ASSIGNMENT_SCHEMA = "group bigint, members bigint, shard int"


def assign_shards(
    rows: DataFrame,
    shards: int,
    group_key: Column,
    size: Column,
    order: Sequence[str] = ("doc_id",),
    keep: Sequence[Column | str] = ("*",),
    lane_groups: int = 50_000,
) -> DataFrame:
    """Return the ``keep`` columns plus a 0-based ``shard`` and contiguous 0-based ``slot`` in it.

    Rows with the same ``group_key``, including null, get consecutive slots in one shard, sorted by
    ``order``. Duplicate rows each get a slot. A null or negative ``size`` counts as 0. Ties between
    equal-size groups are broken by key hash, so the result is independent of input partitioning.
    Kept columns named ``shard`` or ``slot`` are replaced. All kept columns are shuffled, so omit
    large text columns that are not needed. Empty input produces no rows.
    ``lane_groups`` is the number of groups a task holds at once and does not affect the result.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    # A hash collision only puts the colliding groups in the same shard.
    keyed_rows = materialize(
        rows.select(
            F.xxhash64(group_key, group_key.isNull()).alias("group"),
            F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
            F.struct(*order).alias("order"),
            F.struct(*keep).alias("row"),
        )
    )
    agg_exprs = F.sum("size").alias("size"), F.count("*").alias("members")
    groups = materialize(keyed_rows.groupBy("group").agg(*agg_exprs))
    assignments = materialize(_assign_groups_to_shards(groups, shards, lane_groups))
    assigned_rows = shuffle_lookup_join(
        keyed_rows, assignments.drop("members"), ["group"]
    )
    numbered_rows = with_position(assigned_rows, ["shard", "group", "order"])

    row_counts = dict(assignments.groupBy("shard").agg(F.sum("members")).collect())
    shard_offsets = [
        0,
        *accumulate(row_counts.get(shard, 0) for shard in range(shards - 1)),
    ]
    slot = F.col("position") - F.lit(shard_offsets)[F.col("shard")]
    row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return numbered_rows.select(row.alias("row")).select("row.*")


def assign_to_least_loaded(
    sizes: Iterable[int], loads: list[float], first: int = 0
) -> list[int]:
    """Assign each size in order to the least loaded shard, updating ``loads`` in place.

    Ties are broken by shard index, starting at ``first`` and wrapping around.
    """
    heap = [
        (load, (shard - first) % len(loads), shard) for shard, load in enumerate(loads)
    ]
    heapq.heapify(heap)
    assignments = []
    for size in sizes:
        _, tiebreaker, shard = heap[0]
        loads[shard] += size
        heapq.heapreplace(heap, (loads[shard], tiebreaker, shard))
        assignments.append(shard)
    return assignments


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, lane_groups: int
) -> DataFrame:
    ship_library(groups.sparkSession)

    def compute_initial_loads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        size_counts = (
            (row["size"], row["count"])
            for batch in batches
            for row in batch.to_pylist()
        )
        for lane, loads in enumerate(
            _iter_initial_lane_loads(size_counts, shards, lane_groups)
        ):
            yield pa.record_batch({"lane": [lane], "loads": [loads]})

    def assign_lane(lane: pa.Table, initial_state: pa.Table) -> pa.Table:
        lane = lane.sort_by([("size", "descending"), ("group", "ascending")])
        shard_ids = assign_to_least_loaded(
            lane["size"].to_pylist(), initial_state["loads"][0].as_py()
        )
        return lane.select(["group", "members"]).append_column(
            "shard", pa.array(shard_ids, pa.int32())
        )

    size_histogram = (
        groups.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
    )
    initial_loads = size_histogram.mapInArrow(
        compute_initial_loads, _INITIAL_LOADS_SCHEMA
    ).groupBy("lane")
    ranked = with_position(groups.withColumn("rank", -F.col("size")), ["rank", "group"])
    lanes = ranked.selectExpr(
        "group", "size", "members", f"position DIV {lane_groups} AS lane"
    )
    return (
        lanes.groupBy("lane")
        .cogroup(initial_loads)
        .applyInArrow(assign_lane, _ASSIGNMENT_SCHEMA)
    )


def _iter_initial_lane_loads(
    size_counts: Iterable[tuple[int, int]], shards: int, lane_groups: int
) -> Iterator[list[int]]:
    """Yield each lane's initial shard loads, given (size, count) pairs in descending size order."""
    heap = [(0, shard) for shard in range(shards)]
    remaining_capacity = 0
    for size, count in size_counts:
        while count:
            if not remaining_capacity:
                yield [load for load, _ in sorted(heap, key=lambda entry: entry[1])]
                remaining_capacity = lane_groups
            num_added = min(count, remaining_capacity)
            _add_equal_size_groups(heap, size, num_added)
            count = count - num_added
            remaining_capacity = remaining_capacity - num_added


def _add_equal_size_groups(heap: list[tuple[int, int]], size: int, count: int) -> None:
    """Add ``count`` equal-size groups to a (load, shard) heap in at most one step per shard."""
    if not size:
        return
    if count > len(heap):
        # Water-filling: in units of `size`, the lowest loads all reach a level before any exceeds it.
        prefix_sums = accumulate(sorted(load // size for load, _ in heap))
        level = min(
            (total + count) // num_shards
            for num_shards, total in enumerate(prefix_sums, 1)
        )
        for i, (load, shard) in enumerate(heap):
            num_assigned = max(level - load // size, 0)
            heap[i], count = (load + num_assigned * size, shard), count - num_assigned
        heapq.heapify(heap)
    for _ in range(count):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
