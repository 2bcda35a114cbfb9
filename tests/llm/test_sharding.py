import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendprint.llm.sharding import assign_shards, assign_to_least_loaded
from spendprint.session import create_small_dataframe
from tests.llm.corpora import with_conflicting_columns
from tests.support import rows

SCHEMA = "doc_id bigint, text string, weight bigint"


def shard_table(df, shards, **options):
    return assign_shards(df, shards, F.col("text"), F.col("weight"), **options)


def test_assigns_to_least_loaded_shard_and_breaks_ties_round_robin():
    loads = [0, 0, 0]
    assert assign_to_least_loaded([7, 5, 4, 3, 3, 1], loads) == [0, 1, 2, 2, 1, 0]
    assert loads == [8, 8, 7]
    assert assign_to_least_loaded([1, 1, 1], [0, 0, 0], first=2) == [2, 0, 1]


def test_heavy_group_loads_match_single_heap_assignment(spark):
    sizes = random.Random(1).choices(range(50, 900), k=40)
    expected = [0] * 5
    for size in sorted(sizes, reverse=True):
        expected[expected.index(min(expected))] += size
    df = create_small_dataframe(
        spark, [(n, str(n), size) for n, size in enumerate(sizes)], SCHEMA
    )
    assert [
        load for _, load in rows(shard_table(df, 5).groupBy("shard").sum("weight"))
    ] == expected


def test_lanes_balance_shards_with_skewed_groups(spark, strained):
    rng = random.Random(2)
    input_rows = [(n, str(n), int(rng.lognormvariate(3, 1)) + 1) for n in range(4000)]
    # One hot key holds a third of the rows and fills most of a shard.
    input_rows += [(4000 + n, "copy", 10) for n in range(2000)]
    sharded_df = shard_table(
        create_small_dataframe(strained, input_rows, SCHEMA), 6, lane_groups=500
    )
    sharded_pdf = sharded_df.toArrow().to_pandas()

    assert sorted(sharded_pdf.doc_id) == list(range(6000))
    assert sharded_pdf.groupby("text").shard.nunique().max() == 1
    loads = sharded_pdf.groupby("shard").weight.sum()
    assert len(loads) == 6 and np.ptp(loads) < 0.001 * loads.mean()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )
    assert rows(
        shard_table(
            create_small_dataframe(spark, input_rows[::-1], SCHEMA), 6, lane_groups=500
        )
    ) == rows(sharded_df)


def assert_matches_single_heap_assignment(spark, sizes, shards, lane_groups):
    df = create_small_dataframe(
        spark, [(n, str(n), size) for n, size in enumerate(sizes)], SCHEMA
    )
    df = df.withColumn("hash", F.xxhash64("text", F.isnull("text")))
    sharded_rows = shard_table(df, shards, lane_groups=lane_groups).collect()
    sharded_rows.sort(key=lambda row: (-row.weight, row.hash))
    assert len(sharded_rows) == len(sizes)

    loads, expected_shards = [0] * shards, []
    for row in sharded_rows:
        expected_shards.append(loads.index(min(loads)))
        loads[expected_shards[-1]] += row.weight
    actual_shards = [row.shard for row in sharded_rows]
    assert np.bincount(
        actual_shards, [row.weight for row in sharded_rows]
    ).max() == max(loads)
    assert actual_shards == expected_shards


def test_large_groups_match_single_heap_assignment_with_many_lanes(spark):
    rng = random.Random(3)
    sizes = [20_000 + 1_500 * n for n in range(20)]
    # Each of these groups exceeds the per-shard weight of an average lane.
    sizes += rng.choices(range(1_100, 1_300), k=600)
    sizes += rng.choices(range(1, 10), k=5_000)
    assert_matches_single_heap_assignment(spark, sizes, shards=16, lane_groups=25)


@pytest.mark.parametrize(
    ("shards", "lane_groups"), [(1, 100), (5, 37), (5, 50_000), (40, 7)]
)
def test_equal_size_runs_spanning_lanes_match_single_heap_assignment(
    strained, shards, lane_groups
):
    sizes = [2_500, 900, 333, *random.Random(4).choices([0, 1, 6, 7, 50], k=600)]
    assert_matches_single_heap_assignment(strained, sizes, shards, lane_groups)


def test_edge_case_rows_get_unique_slots_and_oversized_group_is_isolated(spark):
    long_text = "x" * 1_000_000
    input_rows = [
        (1, long_text, 999),
        (2, None, 5),
        (3, None, None),
        (None, "", 5),
        *[(4, "a", -3)] * 2,
    ]
    df = with_conflicting_columns(
        create_small_dataframe(spark, input_rows, SCHEMA), "slot", "order", "lane"
    )
    sharded_df = shard_table(df, 3)
    assert sharded_df.columns == df.columns
    sharded_rows = sharded_df.collect()
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(input_rows)
    shards = {
        text: {row.shard for row in sharded_rows if row.text == text}
        for text in (long_text, None, "")
    }
    assert sorted(shard for shard_ids in shards.values() for shard in shard_ids) == [
        0,
        1,
        2,
    ]


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert shard_table(create_small_dataframe(spark, [], SCHEMA), 4).count() == 0
    with pytest.raises(ValueError, match="at least one shard"):
        shard_table(create_small_dataframe(spark, [], SCHEMA), 0)
