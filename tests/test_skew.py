import pytest
from pyspark.sql import functions as F

from spendprint.operators.skew import Groups, find_skewed_groups, in_key_order
from spendprint.sources.store import Store
from tests.support import plan, rows


def make_skewed_table(spark, num_rows):
    df = spark.range(0, num_rows, 1, 16)
    return df.selectExpr(f"if(id % 3 = 0, -1, id % {num_rows // 10}) AS k", "id")


def test_detects_skewed_group_and_estimates_its_size(spark):
    group_sizes = find_skewed_groups(make_skewed_table(spark, 3_000_000), ["k"])
    assert list(group_sizes.values()) == [pytest.approx(1_000_000, rel=0.15)]


def test_clustering_colocates_small_groups_splits_skewed_groups_and_preserves_rows(
    strained,
):
    df = make_skewed_table(strained, 900)
    clustered_df = Groups(df, ["k"]).clustered()
    assert rows(clustered_df) == rows(df)

    partition_ids_pdf = (
        clustered_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    partitions_per_key = partition_ids_pdf.groupby("k").task.nunique()
    assert partitions_per_key[-1] == 4 and partitions_per_key.drop(-1).max() == 1


def test_clustering_skips_shuffle_for_table_stored_in_key_order(strained, tmp_path):
    df = make_skewed_table(strained, 900)
    store = Store(strained, tmp_path)
    store.write("ordered", in_key_order(df, "k", "id"))
    stored_df = store.read("ordered")
    assert rows(stored_df) == rows(df)
    assert "Exchange" not in plan(Groups(stored_df.where("id > 5"), ["k"]).clustered())
    assert "Exchange" in plan(Groups(stored_df, ["id"]).clustered())
