import pytest

from spendprint.operators import skew
from spendprint.operators.joins import (
    join_blocks,
    first_per_key,
    lookup_join,
    require_unique_key,
    union_tables,
)
from spendprint.operators.ordering import top_n_rows, with_position
from spendprint.operators.skew import find_skewed_groups
from spendprint.session import create_small_dataframe
from tests.support import plan, rows


def make_facts_and_dimension(session):
    facts_df = session.range(0, 1200, 1, 12).selectExpr(
        "id", "if(id % 4 > 0, 0, nullif(id, 8)) AS k"
    )
    return facts_df, session.range(600).selectExpr("id AS k", "id + 1 AS found")


@pytest.mark.parametrize(
    ("session", "join"), [("spark", "Broadcast"), ("strained", "_salt")]
)
def test_lookup_join_keeps_each_fact_row_exactly_once(request, session, join):
    joined_df = lookup_join(
        *make_facts_and_dimension(request.getfixturevalue(session)), ["k"]
    )
    assert join in plan(joined_df)
    expected = [
        (n, 1 if n % 4 else n + 1 if n < 600 and n != 8 else None) for n in range(1200)
    ]
    assert rows(joined_df.select("id", "found")) == expected


def test_skewed_key_is_salted_across_partitions(strained):
    facts_df, dimension_df = make_facts_and_dimension(strained)
    assert list(find_skewed_groups(facts_df, ["k"]).values()) == [901]
    joined_df = lookup_join(facts_df, dimension_df, ["k"]).selectExpr(
        "spark_partition_id() AS task", "found"
    )
    assert max(count for _, count in joined_df.groupBy("task").count().collect()) < 700


def test_skewed_keys_beyond_max_listed_are_also_salted(strained, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED", 1)
    facts_df = strained.range(0, 1200, 1, 12).selectExpr(
        "id", "bigint(id % 5 < 2) AS k"
    )
    joined_df = lookup_join(facts_df, make_facts_and_dimension(strained)[1], ["k"])
    joined_rows = joined_df.selectExpr(
        "k", "found", "spark_partition_id() AS task"
    ).collect()
    assert len(joined_rows) == 1200 and all(
        row.found == row.k + 1 for row in joined_rows
    )
    assert all(
        len({row.task for row in joined_rows if row.k == key}) > 1 for key in (0, 1)
    )


def test_first_per_key_keeps_entire_first_row(spark):
    df = create_small_dataframe(
        spark, [("m", 9, 1), ("m", 2, None), ("n", 5, 3)], "k string, n int, x int"
    )
    assert rows(first_per_key(df, ["k"], "n")) == [("m", 2, None), ("n", 5, 3)]


def test_join_blocks_supports_left_and_full_joins(spark):
    base_df = create_small_dataframe(spark, [(1, 10), (2, 20)], "k int, a int")
    block_df = create_small_dataframe(spark, [(2, 7), (3, 8)], "k int, b int")
    assert rows(join_blocks(base_df, [block_df], "k")) == [(1, 10, None), (2, 20, 7)]
    assert rows(join_blocks(base_df, [block_df], "k", "full"))[-1] == (3, None, 8)
    with pytest.raises(ValueError, match="more than one block: b"):
        join_blocks(base_df, [block_df, block_df], "k")


def test_duplicate_key_error_includes_block_name(spark):
    unique_df = spark.range(3)
    require_unique_key({"one": unique_df, "two": unique_df}, "id")
    with pytest.raises(ValueError, match="block two repeats id 0"):
        require_unique_key(
            {"one": unique_df, "two": unique_df.union(spark.range(1))}, "id"
        )


def test_union_tables_matches_columns_by_name(spark):
    dfs = [
        create_small_dataframe(spark, [(1, 2)], "a int, b int"),
        create_small_dataframe(spark, [(3,)], "b int"),
    ]
    assert rows(union_tables(dfs)) == [(1, 2), (None, 3)]


def test_positions_are_contiguous_across_range_partitions(strained):
    df = strained.range(0, 500, 1, 3).selectExpr("id * 37 % 500 AS x", "2 AS weight")
    numbered_df = with_position(df, ["x"])
    assert "SinglePartition" not in plan(numbered_df)
    assert rows(numbered_df.select("x", "position")) == [(n, n) for n in range(500)]
    weighted_df = with_position(df, ["x"], weight="weight")
    assert rows(weighted_df.select("x", "position")) == [(n, 2 * n) for n in range(500)]
    assert rows(with_position(df.filter("x < 0"), ["x"])) == []


def test_each_range_partition_is_numbered_in_a_separate_task(strained):
    numbered_df = with_position(strained.range(0, 400, 1, 3), ["id"])
    assert plan(numbered_df).count("Exchange") == 1
    partitions = [
        partition
        for _, partition in rows(
            numbered_df.selectExpr("position", "spark_partition_id()")
        )
    ]
    assert partitions == sorted(partitions) and set(partitions) == {0, 1, 2, 3}


def test_salts_and_positions_are_deterministic_after_shuffle_output_loss(strained):
    numbered_df = with_position(
        strained.range(0, 600, 1, 3).selectExpr("id AS k"), ["k"]
    )
    joined_df = lookup_join(make_facts_and_dimension(strained)[0], numbered_df, ["k"])
    expected = rows(joined_df)
    spark_env = strained._jvm.org.apache.spark.SparkEnv.get()
    host = spark_env.blockManager().blockManagerId().host()
    spark_env.mapOutputTracker().removeOutputsOnHost(host)
    assert rows(joined_df) == expected


def test_top_n_rows_sorts_nulls_last(spark):
    df = create_small_dataframe(
        spark, [(None, 1), (5, 3), (5, 2), (4, 9)], "x int, n int"
    )
    assert rows(top_n_rows(df, ["x", "n"], 2)) == [(1, 4, 9), (2, 5, 2)]
    assert rows(top_n_rows(df, ["x", "n"], 9))[-1] == (4, None, 1)
