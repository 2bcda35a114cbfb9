"""Test approximate statistics against exact counts."""

import numpy as np
import pandas as pd
import pytest

from spendprint.operators import sketches
from spendprint.plans import estimates
from tests.support import rows


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(input_dir, name):
    return pd.read_parquet(f"{input_dir}/{name}.parquet")


def history(input_dir):
    return table(input_dir, "hist_transactions").query("purchase_amount < 6e6")


def test_approx_distinct_is_unaffected_by_duplicates_and_partitioning(spark):
    values_df = spark.range(0, 50_000, 1, 1).selectExpr(
        "id AS many", "id % 900 AS some"
    )
    baseline_counts, duplicated_counts = (
        rows(sketches.approx_profile(df).select("column_name", "approx_distinct"))
        for df in (
            values_df,
            values_df.union(values_df).union(values_df).repartition(7),
        )
    )
    assert baseline_counts == duplicated_counts


def test_frequent_values_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 260 = 1 THEN 'out' ELSE string(id) END"
    values_df = spark.range(0, 200_000, 1, 5).selectExpr(f"{value_expr} AS x")
    actual = rows(sketches.frequent_values(values_df, "x", share=0.005, error=0.001))
    assert actual == [("in", 1, pytest.approx(1000, abs=200), 200_000)]
