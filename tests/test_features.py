"""Test features on small sets of purchases against hand-calculated values."""

import math
from datetime import date, datetime, timedelta
from operator import attrgetter

import pytest

from spendprint.features import layouts, merchants, monthly, profiles, trailing
from spendprint.features.cleaning import clean_merchants, clean_purchases
from spendprint.features.shared import group_by_card
from spendprint.plans import blocks, card_features, matrix
from tests.tables import make_dataframe, make_purchase, stored, write_tables

HISTORY_END = datetime(2018, 2, 28, 12)


def history(spark, *purchases):
    return clean_purchases(
        make_dataframe(spark, "hist_transactions", purchases), "hist"
    )


def test_spend_trend_ignores_gaps_between_months(spark):
    spending = [(-9, 0), (-9, 1), (-2, 3), (0, 5)]
    purchases = (
        make_purchase(month_lag=lag, purchase_amount=math.expm1(x))
        for lag, x in spending
    )
    trend = monthly.spend_trend(history(spark, *purchases)).first()
    assert (trend.coef_sum, trend.intercept_sum) == pytest.approx((2, 1))


def test_age_buckets_count_calendar_days(spark):
    timestamps = [
        datetime(2017, 3, 1, 23),
        datetime(2017, 3, 10, 23, 59),
        datetime(2017, 3, 11),
    ]
    purchases_df = history(
        spark, *(make_purchase(purchase_date=ts) for ts in timestamps)
    )
    assert layouts.activity_by_age(purchases_df).first()[1:4] == (2, 1, None)


def test_trailing_window_includes_cutoff_day_and_all_later_days(spark):
    purchases = (
        make_purchase(
            purchase_date=HISTORY_END - timedelta(age_days), purchase_amount=amount
        )
        for age_days, amount in ((-5, 1.0), (30, 2.0), (31, 4.0))
    )
    stats = trailing.hist_trailing_stats(history(spark, *purchases)).first()
    assert (stats.last_30_purchase_amount_sum, stats.last_90_purchase_amount_sum) == (
        3,
        7,
    )


def test_unknown_merchant_is_skipped_or_zero_filled(spark):
    merchant_rows = [{"merchant_id": "M_1", "numerical_1": size} for size in (4.0, 9.0)]
    merchants_df = clean_merchants(make_dataframe(spark, "merchants", merchant_rows))
    purchases_df = history(
        spark, make_purchase(), make_purchase(merchant_id="unlisted")
    )
    visits = merchants.build_merchant_visits(
        group_by_card(purchases_df), merchants_df, [merchants.ATTRIBUTES_SPEC]
    )
    means = [
        merchants.merchant_attributes(visits, zero_fill).first()
        for zero_fill in (False, True)
    ]
    assert [row.numerical_1_mean for row in means] == [4, 2]


def test_purchase_with_sentinel_installments_is_counted_but_has_no_price(spark):
    purchases_df = history(
        spark,
        make_purchase(
            purchase_amount=stored(30),
            installments=2,
            purchase_date=datetime(2018, 2, 1),
        ),
        make_purchase(
            purchase_amount=stored(50), installments=999, purchase_date=HISTORY_END
        ),
    )
    spec = profiles.prune_spec(
        profiles.CARD_PROFILE_SPEC, ["price_mean", "purchase_amount_sum"]
    )
    profile = profiles.card_profile(purchases_df, spec=spec).first()
    assert (profile.price_mean, profile.purchase_amount_sum) == (10, 80)
    assert (profile.purchase_date_average, profile.purchase_date_uptonow) == (13.5, 62)


def test_trailing_ratio_is_zero_for_zero_divisor_and_null_for_missing_operand(spark):
    def make_past_purchase(card, age_days, amount):
        timestamp = HISTORY_END - timedelta(age_days)
        return make_purchase(
            card_id=card,
            purchase_date=timestamp,
            purchase_amount=amount,
            installments=0,
        )

    purchases = [
        make_past_purchase("both", 10, 1.0),
        make_past_purchase("both", 100, 3.0),
    ]
    purchases += [
        make_past_purchase("old", 100, 2.0),
        make_past_purchase("gone", 600, 2.0),
    ]
    result_pdf = (
        trailing.trailing_ratios(history(spark, *purchases)).toArrow().to_pandas()
    )
    ratios = (
        result_pdf.set_index("card_id")
        .filter(like="60by180")
        .rename(columns=lambda x: x[22:])
    )
    actual = ratios[
        ["purchase_amount_sum", "purchase_amount_mean", "installments_mean"]
    ].fillna(-1)
    expected = {"both": [0.25, 0.5, 0], "old": [0, -1, 0], "gone": [0, -1, -1]}
    assert actual.T.to_dict("list") == expected
    assert ratios.purchase_amount_var.isna().all()


@pytest.fixture(scope="module")
def two_periods(tmp_path_factory):
    """Write input tables covering the historical and new periods.

    Card A has purchases in both periods, B only has historical purchases, and C is missing from
    the cards table. Amounts are ``e**log_amount - 1``. Measured in 30-day months, historical
    purchases are two months old and new purchases are zero months old.
    """

    def make_log_purchase(card, log_amount, timestamp, **fields):
        return make_purchase(
            card_id=card,
            purchase_amount=math.expm1(log_amount),
            purchase_date=timestamp,
            **fields
        )

    february = datetime(2018, 2, 10, 12)
    april = datetime(2018, 4, 20)
    return write_tables(
        tmp_path_factory.mktemp("two_periods"),
        cards=[
            {"card_id": card, "first_active_month": date(2018, 2, 1)} for card in "AB"
        ],
        hist_transactions=[
            make_log_purchase("A", 0, february, installments=0),
            make_log_purchase("A", 2, february + timedelta(hours=36), installments=2),
            make_log_purchase("A", 4, february, installments=-1, authorized_flag="N"),
            make_log_purchase("B", 2, february, month_lag=-2),
        ],
        new_transactions=[
            make_log_purchase("A", 3, april, month_lag=2),
            make_log_purchase("C", 0, april, month_lag=1),
        ],
    )


def test_approved_and_declined_purchases_use_same_log_scale(spark, two_periods):
    profile_rows = blocks.profile_by_authorization(spark, two_periods).collect()
    get_metrics = attrgetter("purchase_amount_sum", "price_mean", "purchase_date_diff")
    actual = {(row.card_id, row.approved): get_metrics(row) for row in profile_rows}
    assert actual.keys() == {("A", True), ("A", False), ("B", True)}
    assert actual["A", True] == pytest.approx((2, (0 / 1 + 2 / 3) / 2, 2))
    assert actual["A", False] == pytest.approx((4, None, 0))


def test_variance_profile_skips_zero_installments_and_counts_whole_days(
    spark, two_periods
):
    profile_df = card_features.variance_profile(spark, two_periods)
    card = profile_df.where("card_id = 'A' AND period = 'hist'").first()
    assert (card.purchase_amount_var, card.installments_var) == pytest.approx((4, 2))
    assert (card.price_mean, card.price_var, card.purchase_date_diff) == pytest.approx(
        (1, None, 1)
    )
    assert card.category_2_mean_mean == pytest.approx(2)


def test_variance_matrix_includes_all_cards_with_nulls_for_missing_periods(
    spark, two_periods
):
    a, b, c = sorted(card_features.variance_matrix(spark, two_periods).collect())
    assert (a.card_id_cnt_total, a.card_id_cnt_ratio) == pytest.approx((4, 1 / 3))
    assert (a.purchase_amount_total, a.purchase_amount_ratio) == pytest.approx((9, 0.5))
    assert (a.hist_clv, a.new_clv, a.clv_ratio) == pytest.approx(
        (3 * 6 / 2, 3 / 2, 1 / 6)
    )
    assert (b.listed, b.card_id_cnt_total, c.listed, c.new_first_buy) == (
        True,
        None,
        False,
        None,
    )


def test_lifetime_value_is_null_when_divisor_is_zero(spark, two_periods):
    a, b = sorted(matrix.cross_period_features(spark, two_periods).collect())
    total_spend = sum(
        round(math.expm1(log_amount) / 0.00150265118 + 497.06, 2)
        for log_amount in (0, 2, 4)
    )
    assert (a.hist_first_buy, a.hist_last_buy, a.new_first_buy) == (9, 11, 78)
    assert (a.card_id_cnt_total, a.sum_hist_clv) == pytest.approx(
        (4, 3 * total_spend / 2)
    )
    assert b.hist_first_buy == 9
    assert b.sum_hist_clv is b.sum_clv_ratio is b.card_id_cnt_total is None


def test_merchant_stats_are_weighted_by_purchases_except_distinct_counts(
    spark, tmp_path
):
    def make_merchant(merchant_id, count, sales, purchases, sales_range):
        lag_fields = {"avg_sales_lag3": sales, "avg_purchases_lag3": purchases}
        size_fields = {
            "numerical_1": (count - 5.79639) * 0.009914905,
            "most_recent_sales_range": sales_range,
        }
        return {"merchant_id": merchant_id, **size_fields, **lag_fields}

    input_dir = write_tables(
        tmp_path,
        merchants=[
            make_merchant("M_1", 2, 6.0, 2.0, "A"),
            make_merchant("M_2", 6, 2.0, math.inf, "?"),
        ],
        hist_transactions=[
            make_purchase(merchant_id=merchant_id)
            for merchant_id in ["M_1"] * 3 + ["M_2", "M_9"]
        ],
    )
    scores = blocks.merchant_scores(spark, input_dir).first()
    assert scores[1:5] == pytest.approx((2, 2, 2, 6))
    assert (scores.avg_rate_lag3_sum, scores.avg_rate_lag3_std) == pytest.approx((9, 0))
    activity = blocks.merchant_activity(spark, input_dir).first()
    assert activity[1:11] == pytest.approx((1, 0, 2, 20, 5, 2, 1, 6, 2, 0))
