import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendprint.operators import skew
from spendprint.operators.aggregate import (
    STATISTICS,
    aggregate,
    flag_stats,
    measure_integer_spans,
    with_group_stats,
)
from spendprint.operators.quantiles import group_quantiles
from spendprint.operators.reshape import pivot, unpivot_features
from spendprint.session import create_small_dataframe
from tests.support import assert_same_rows, plan, rows


def skewed_values():
    rng = random.Random(3)
    values = [("busy", rng.choice([None, 2.0, rng.gauss(5, 3)])) for _ in range(400)]
    values += [("copies", 0.1)] * 90 + [("nulls", None)] * 30
    return values + [
        (f"k{size}", rng.random()) for size in range(1, 12) for _ in range(size)
    ]


def test_aggregate_returns_expected_statistics(spark):
    groups = {"spread": [1, 2, 4, 10], "flat": [3, 3, 3], "one": [5], "none": [None]}
    df = create_small_dataframe(
        spark, [(k, x) for k, xs in groups.items() for x in xs], "k string, x int"
    )
    stat_names = [
        "size",
        "nunique",
        "sum",
        "mean",
        "std",
        "skew",
        "kurt",
        "median",
        "iqr",
    ]
    actual = {
        key: values
        for key, *values in aggregate(df, ["k"], {"x": stat_names}).collect()
    }
    assert actual["spread"] == pytest.approx(
        [4, 4, 17, 4.25, 4.031129, 1.469335, 2.030769, 3, 3.75]
    )
    assert actual["flat"] == [3, 1, 9, 3, 0, 0, None, 3, 0]
    assert actual["one"] == [1, 1, 5, 5, None, None, None, 5, 0]
    assert actual["none"] == [1, 0, 0, None, None, None, None, None, None]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_all_statistics_match_pandas(request, session):
    values = skewed_values()
    df = create_small_dataframe(
        request.getfixturevalue(session), values, "k string, x double"
    )
    actual = (
        aggregate(df.repartition(5), ["k"], {"x": STATISTICS}, "p_")
        .toArrow()
        .to_pandas()
    )

    custom_aggs = {
        "kurt": pd.Series.kurt,
        "iqr": lambda x: x.quantile(0.75) - x.quantile(0.25),
    }
    groups = pd.DataFrame(values, columns=["k", "x"]).groupby("k")["x"]
    for name in STATISTICS:
        expected = groups.agg(custom_aggs.get(name, name))[actual["k"]]
        np.testing.assert_allclose(
            actual[f"p_x_{name}"], expected, atol=1e-9, err_msg=name
        )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_multi_column_aggregation_matches_single_column_aggregation(request, session):
    df = create_small_dataframe(
        request.getfixturevalue(session), skewed_values(), "k string, x double"
    )
    wide_df = df.repartition(5).selectExpr(
        "k", "x", "-x AS a", "x * x AS b", "rint(x) AS c"
    )
    all_stats = aggregate(wide_df, ["k"], dict.fromkeys("xabc", STATISTICS)).toArrow()
    for column in "xc":
        column_stats = aggregate(wide_df, ["k"], {column: STATISTICS})
        assert_same_rows(all_stats.select(column_stats.columns), column_stats)


@pytest.mark.parametrize("copies", [1, 30])
def test_distinct_counts_handle_edge_cases_in_small_and_skewed_groups(strained, copies):
    edge_cases = [
        (0.0, "a"),
        (-0.0, "A"),
        (np.nan, ""),
        (-np.nan, "a "),
        (np.inf, None),
        (None, "a"),
    ]
    df = create_small_dataframe(
        strained,
        [(1, *row) for row in edge_cases] * copies,
        "k int, x double, t string",
    )
    assert rows(aggregate(df, ["k"], dict.fromkeys("xt", ["nunique"]))) == [(1, 3, 4)]


def test_bias_option_returns_uncorrected_skewness(spark):
    df = create_small_dataframe(spark, [(1, x) for x in (1, 2, 4, 10)], "k int, x int")
    actual = aggregate(df, ["k"], {"x": ["skew"]}, bias=True).first()
    assert actual.x_skew == pytest.approx(0.8483, abs=1e-4)


def test_quantiles_are_exact_when_skewed_groups_exceed_max_listed(
    strained, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED", 2)
    values = skewed_values()
    groups = skew.Groups(
        create_small_dataframe(strained, values, "k string, x double"), ["k"]
    )
    result_df = group_quantiles(groups, ["x"], [0, 0.3, 1])
    assert "collect_list" not in plan(result_df)
    actual = dict(result_df.collect())
    assert len(actual) == 13
    for key, quantiles in actual.items():
        group_values = [x for k, x in values if k == key and x is not None]
        assert quantiles == pytest.approx(np.quantile(group_values, [0, 0.3, 1]))


def test_aggregate_drops_rows_with_null_keys(spark):
    df = create_small_dataframe(spark, [(1, 1, 5), (1, None, 6)], "a int, b int, x int")
    assert rows(aggregate(df, ["a", "b"], {"x": ["sum"]})) == [(1, 1, 5)]


def test_unknown_statistic_is_rejected(spark):
    with pytest.raises(ValueError, match="mode"):
        aggregate(spark.range(1), ["id"], {"id": ["mode"]})


@pytest.mark.parametrize(("low", "span"), [(-1, 64), (-70, 65), (2**40, 512), (0, 513)])
def test_distinct_counts_at_bitmap_boundaries(spark, low, span):
    df = spark.range(2 * span).select(
        F.lit(1).alias("k"), (F.col("id") % span + low).alias("x")
    )
    result_df = aggregate(df, ["k"], {"x": ["nunique"]})
    assert ("bit_or" in plan(result_df)) == (span <= 512)
    assert result_df.first().x_nunique == span


def test_spans_are_measured_only_for_integer_valued_columns(spark):
    values = [
        (1.0, 1.0, 1.0, "a"),
        (5.0, 1.5, float("inf"), "b"),
        (None, None, None, None),
    ]
    df = create_small_dataframe(
        spark, values, "whole double, part double, endless double, text string"
    )
    assert list(measure_integer_spans(df, df.columns).values()) == [5, None, None, None]


def test_flag_statistics_count_null_as_false(spark):
    df = create_small_dataframe(
        spark, [(1, 5), (1, 0), (1, None), (2, 5)], "k int, x int"
    )
    assert rows(flag_stats(df, ["k"], {"big": F.col("x") > 1})) == [
        (1, 1, pytest.approx(1 / 3), pytest.approx(3**-0.5)),
        (2, 1, 1.0, None),
    ]


def test_group_stats_are_added_to_every_row_without_a_window(strained):
    df = strained.range(0, 300, 1, 5).selectExpr("if(id < 100, 0, id) AS k", "id")
    result_df = with_group_stats(df, ["k"], {"id": ["max"]})
    assert "Window" not in plan(result_df)
    assert rows(result_df.select("id", "id_max")) == [
        (n, max(n, 99)) for n in range(300)
    ]


def test_pivot_leaves_empty_cells_null_and_keeps_every_group(spark):
    df = create_small_dataframe(
        spark, [(1, -1, 2), (1, -1, 4), (2, 7, 1)], "k int, lag int, x int"
    )
    wide_df = pivot(df, ["k"], "lag", "x", ["sum", "count"], [-1, 0])
    assert wide_df.columns == ["k", "sum_x_m1", "sum_x_0", "count_x_m1", "count_x_0"]
    assert plan(wide_df).count("Exchange") == 1
    assert rows(wide_df) == [(1, 6, None, 2, None), (2, None, None, None, None)]


def test_pivot_infers_levels_and_fills_missing_values(spark):
    df = create_small_dataframe(
        spark, [(1, "b", 2), (2, "a", 1)], "k int, kind string, x int"
    )
    assert rows(pivot(df, ["k"], "kind", "x", ["mean"], fill=0)) == [
        (1, 0, 2),
        (2, 1, 0),
    ]


def test_unpivot_keeps_nulls_and_handles_empty_feature_list(spark):
    df = create_small_dataframe(spark, [(1, None, 2)], "k int, a double, b int")
    assert rows(unpivot_features(df, ["k"], ["b", "a"])) == [
        (1, 0, "b", 2.0),
        (1, 1, "a", None),
    ]
    assert rows(unpivot_features(df, ["k"], [])) == []
