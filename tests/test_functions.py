from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spendprint.domain import YES_NO, Scale
from spendprint.functions import amounts, codes, dates, naming, rowwise
from spendprint.session import create_small_dataframe
from tests.tables import stored


def evaluate(spark, dtype, values, expression):
    """Evaluate the expression for each value, cast from string to ``dtype`` as column ``x``."""
    string_rows = [(None if value is None else str(value),) for value in values]
    df = create_small_dataframe(spark, string_rows, "x string").select(
        F.col("x").cast(dtype)
    )
    return [value for (value,) in df.select(expression).collect()]


def test_to_money_round_trips_with_cent_precision(spark):
    expected = [0.01, 19.99, 123456.78]
    assert (
        evaluate(spark, "double", map(stored, expected), amounts.to_money("x"))
        == expected
    )


def test_restore_scale_rounds_half_to_even(spark):
    rounded_col = amounts.restore_scale("x", Scale(1, 0, 2))
    assert evaluate(spark, "double", [0.125, 0.375, 1.005], rounded_col) == [
        0.12,
        0.38,
        1.0,
    ]


def test_amount_ratios_return_null_on_division_by_zero(spark):
    df = create_small_dataframe(
        spark, [(6.0, -1, 0), (6.0, 2, 3)], "x double, installments int, month_diff int"
    )
    ratios = amounts.amount_ratios("x", price_offset=1, month_offset=0)
    assert df.select(*ratios.values()).collect() == [
        (None, 0.0, None),
        (2.0, 18.0, 2.0),
    ]


def test_january_first_can_fall_in_last_iso_week_of_previous_year(spark):
    parts = F.struct(
        *(value.alias(name) for name, value in dates.calendar_parts("x").items())
    )
    (actual,) = evaluate(spark, "timestamp_ntz", ["2017-01-01 23:10:00"], parts)
    assert (actual.year, actual.weekofyear, actual.weekday, actual.weekend) == (
        2017,
        52,
        6,
        1,
    )


def test_month_diff_rounds_negative_ages_down(spark):
    df = create_small_dataframe(
        spark, [(-1, 0), (29, 0), (30, -3)], "age int, month_lag int"
    )
    assert df.select(dates.month_diff(F.col("age"))).collect() == [(-1,), (0,), (-2,)]


def test_pre_holiday_window_ends_at_holiday_start(spark):
    timestamps = [
        "2017-11-24 00:00:00",
        "2017-11-24 00:00:01",
        "2017-12-25",
        "2017-12-25 10:00:00",
    ]
    in_window = evaluate(
        spark, "timestamp_ntz", timestamps, dates.in_run_up("x", date(2017, 12, 25))
    )
    assert in_window == [False, True, True, False]


def test_epoch_seconds_ignore_session_time_zone(strained):
    timestamps = ["1970-01-01 00:00:01.5", "2017-10-15 00:30:00", None]
    seconds = evaluate(strained, "timestamp_ntz", timestamps, dates.epoch_seconds("x"))
    assert seconds == [1.5, 1508027400.0, None]


def test_whole_days_round_down(spark):
    df = spark.sql(
        """SELECT DATE '2017-03-01' AS start, cast(time AS timestamp_ntz) AS finish
           FROM VALUES '2017-02-28 23:59:59', '2017-03-01 23:59:59', '2017-03-02' AS t(time)"""
    )
    days_df = df.select(dates.whole_days_between("start", "finish"))
    assert days_df.collect() == [(-1,), (0,), (1,)]


def test_month_starts_cross_year_boundary():
    months = dates.month_starts(date(2017, 11, 20), date(2018, 1, 5))
    assert months == [date(2017, 11, 1), date(2017, 12, 1), date(2018, 1, 1)]


def test_map_values_requires_exact_match(spark):
    mapped = evaluate(
        spark, "string", ["Y", "N", "y", "N ", None], codes.map_values("x", YES_NO)
    )
    assert mapped == [1, 0, None, None, None]


def test_strict_mapping_reports_unknown_value(spark):
    strict_col = codes.map_values("x", YES_NO, strict=True)
    assert evaluate(spark, "string", ["Y", None], strict_col) == [1, None]
    with pytest.raises(SparkRuntimeException, match="unknown x: Q"):
        evaluate(spark, "string", ["Q"], strict_col)


def test_non_finite_values_become_null(spark):
    values = ["1.5", "Infinity", "-Infinity", "NaN"]
    assert evaluate(spark, "double", values, codes.finite_or_null("x")) == [
        1.5,
        None,
        None,
        None,
    ]


def test_outlier_threshold_is_exclusive(spark):
    assert evaluate(spark, "double", [-30, -30.1, None], codes.outlier_flag("x")) == [
        0,
        1,
        None,
    ]


def test_row_statistics_treat_nulls_as_documented(spark):
    df = create_small_dataframe(
        spark, [(1, 2, 6), (1, None, 3), (None, None, 5)], "a int, b int, c int"
    )
    columns = [*rowwise.row_stats(df.columns).values(), rowwise.null_count(df.columns)]
    assert df.select(*columns).collect() == [
        (9.0, 3.0, 6.0, 1.0, pytest.approx(7**0.5), 0),
        (None, None, 3.0, 1.0, pytest.approx(2**0.5), 1),
        (None, None, 5.0, 5.0, None, 2),
    ]


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash", "é\n", -3, 0.1, date(2017, 1, 1), None]
)
def test_literals_round_trip_through_sql_parser(spark, value):
    assert spark.range(1).select(F.expr(naming.literal(value))).first()[0] == value


def test_format_level_name_sanitizes_values_for_column_names():
    levels = [-3, 2.0, "A", "two words", None]
    assert [naming.format_level_name(level) for level in levels] == [
        "m3",
        "2",
        "a",
        "two_words",
        "null",
    ]
