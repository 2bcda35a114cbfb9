"""Test the query plan properties needed to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from spendprint.features.catalog import BLOCKS
from spendprint.features.store import FeatureStore
from spendprint.operators import aggregate
from spendprint.plans import blocks, card_features, matrix
from spendprint.session import scoped_settings
from spendprint.sources.inputs import Inputs
from spendprint.sources.store import Store
from tests.support import plan, track_rows_read


def block_plan(session, input_dir, name):
    part = next(iter(BLOCKS[name].parts.values()))
    return plan(
        FeatureStore(Inputs(session, input_dir), Store(session)).builder([part])(part)
    )


@pytest.mark.parametrize("name", BLOCKS)
def test_blocks_stay_distributed_and_in_the_jvm(spark, small_dir, name):
    plan_text = block_plan(spark, small_dir, name)
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|InArrow|collect_set", plan_text
    )


@pytest.mark.parametrize(
    "name",
    ["holiday_shares", "category_shares", "hist_trailing_stats", "amount_by_lag"],
)
def test_simple_blocks_shuffle_once_with_filter_pushdown_and_column_pruning(
    spark, small_dir, name
):
    plan_text = block_plan(spark, small_dir, name)
    assert plan_text.count("Exchange") == 1
    assert plan_text.index("Exchange") < plan_text.index("partial_")
    assert re.search(r"PushedFilters: \[[^]]*LessThan\(purchase_amount", plan_text)
    assert "merchant_id" not in plan_text


@pytest.mark.parametrize("name", ["card_profile", "merchant_activity"])
def test_distinct_counts_avoid_expand_operator(spark, small_dir, name):
    assert "Expand" not in block_plan(spark, small_dir, name)


@pytest.mark.parametrize("name", ["card_profile", "trailing_ratios"])
def test_wide_blocks_shuffle_purchases_instead_of_aggregation_buffers(
    spark, small_dir, name
):
    plan_lines = block_plan(spark, small_dir, name).splitlines()
    (partial_index,) = (
        index for index, line in enumerate(plan_lines) if "partial_sum" in line
    )
    assert (
        "Exchange" not in plan_lines[partial_index - 1]
        and "REPARTITION_BY_COL" in plan_lines[partial_index + 1]
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_purchases_are_repartitioned_by_card_before_joining_levels(
    request, small_dir, session
):
    plan_text = block_plan(
        request.getfixturevalue(session), small_dir, "amount_mean_encoding"
    )
    assert plan_text.count("REPARTITION_BY_COL") == 1
    assert (
        plan_text.index("partial_sum")
        < plan_text.index("BroadcastHashJoin")
        < plan_text.index("REPARTITION")
    )


@pytest.mark.parametrize(
    ("job", "most"),
    [
        (matrix.training_matrix, 10),
        (matrix.select_manifest_features, 3),
        (blocks.profile_by_authorization, 3),
        (blocks.card_profile, 3),
        (blocks.merchant_scores, 2),
    ],
    ids=lambda param: getattr(param, "__name__", param),
)
def test_jobs_stay_within_history_scan_limit(spark, small_dir, job, most):
    history_df = Inputs(spark, small_dir).purchases("hist")
    full_scan_counts = {
        history_df.count(),
        history_df.filter("purchase_amount < 6000000").count(),
    }
    with track_rows_read(spark) as read_counts:
        job(spark, small_dir)
    assert 0 < sum(row_count in full_scan_counts for row_count in read_counts) <= most


def test_variance_profile_uses_whole_stage_codegen_with_default_limits(
    spark, small_dir
):
    settings = {"spark.sql.adaptive.enabled": False, "spark.sql.codegen.maxFields": 100}
    with scoped_settings(spark, settings):
        plan_text = plan(card_features.variance_profile(spark, small_dir))
    partial_lines = [line for line in plan_text.splitlines() if "partial_" in line]
    assert partial_lines and all(
        re.search(r"\*\(\d+\) HashAggregate", line) for line in partial_lines
    )


def test_card_merchant_stats_are_aggregated_in_bounded_partitions(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(aggregate, "_MAX_TASK_ROWS", 200)
    pairs_df = card_features.card_merchant_stats(spark, small_dir)
    plan_text = plan(pairs_df)
    assert plan_text.count("Exchange") == 1 and plan_text.index(
        "partial_"
    ) < plan_text.index("Exchange")
    partition_sizes_df = (
        pairs_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(count for _, count in partition_sizes_df.collect()) <= 200
