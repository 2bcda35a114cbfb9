import pytest
from pyspark.sql.types import DoubleType
from spendprint.operators.columns import add_prefix, remove_prefix, select_features
from spendprint.operators.narrowing import (
    measure_extremes,
    narrow_types,
    narrowest_type,
)
from spendprint.operators.profiling import histogram
from spendprint.session import create_small_dataframe
from tests.support import rows


def test_select_features_by_inclusion_exclusion_substring_or_type(spark):
    df = create_small_dataframe(
        spark, [], "k int, a_sum double, a_max int, b_sum double"
    )

    def get_selected_columns(**filters):
        return select_features(df, ["k"], **filters).columns[1:]

    assert get_selected_columns(include=["b_sum", "a_max", "b_sum"]) == [
        "b_sum",
        "a_max",
    ]
    assert get_selected_columns(exclude=["a_sum"]) == ["a_max", "b_sum"]
    assert get_selected_columns(contains="a_") == ["a_sum", "a_max"]
    assert get_selected_columns(kind=DoubleType) == ["a_sum", "b_sum"]
    with pytest.raises(ValueError, match="A_SUM"):
        get_selected_columns(include=["A_SUM"])


def test_add_and_remove_prefix_skip_key_columns(spark):
    prefixed_df = add_prefix(
        create_small_dataframe(spark, [], "k int, x int"), "new_", ["k"]
    )
    assert prefixed_df.columns == ["k", "new_x"]
    assert remove_prefix(prefixed_df, "new_", ["k"]).columns == ["k", "x"]


@pytest.mark.parametrize(
    ("low", "high", "kind"),
    [
        (0, 126, "tinyint"),
        (0, 127, "smallint"),
        (-128, 0, "smallint"),
        (0, 32767, "int"),
        (0, 2**31 - 1, "bigint"),
        (0.0, 1e30, "float"),
        (0.0, float("inf"), "double"),
    ],
)
def test_narrowest_type_uses_exclusive_bounds(low, high, kind):
    assert narrowest_type(low, high) == kind


def test_doubles_are_downcast_only_when_requested(spark):
    df = create_small_dataframe(
        spark, [(1, None, 0.1)], "n bigint, nothing bigint, x double"
    )
    assert [dtype for _, dtype in narrow_types(df).dtypes] == [
        "tinyint",
        "bigint",
        "double",
    ]
    assert narrow_types(df, measure_extremes(df, doubles=True)).dtypes[2] == (
        "x",
        "float",
    )


def test_histogram_handles_varying_constant_and_all_null_columns(spark):
    values = [(0.0, 3.0, None), (0.4, 3.0, None), (1.0, 3.0, None)]
    df = create_small_dataframe(
        spark, values, "spread double, flat double, empty double"
    )
    assert rows(histogram(df, df.columns, 2)) == [
        ("flat", 0, 3.0, 3.0, 3),
        ("flat", 1, 3.0, 3.0, 0),
        ("spread", 0, 0.0, 0.5, 2),
        ("spread", 1, 0.5, 1.0, 1),
    ]
