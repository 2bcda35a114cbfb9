"""Card profiles: recency, frequency and monetary (RFM) features for each card.

The three profiles use the same column names but define them differently:

================  ===========  ==================  ================  ================
Profile           Amount       Sentinels (-1/999)  Price divisor     Ratio divisor
================  ===========  ==================  ================  ================
card              monetary     null                installments + 1  month_diff + 1
by authorization  logarithmic  kept                installments + 1  month_diff
variance          logarithmic  null                installments      month_diff
================  ===========  ==================  ================  ================
"""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendprint.domain import (
    CARD_ID_COL,
    INSTALLMENT_SENTINELS,
    LAST_PURCHASE_DAY,
    SCORING_DAY,
)
from spendprint.features.cleaning import REGION_COL
from spendprint.features.shared import SharedPurchases
from spendprint.functions.amounts import amount_ratios, shifted_log1p, to_money
from spendprint.functions.codes import nullify_sentinels
from spendprint.functions.dates import (
    CALENDAR_SPANS,
    calendar_parts,
    elapsed_days,
    month_diff,
    whole_days_between,
)
from spendprint.operators.aggregate import (
    Spec,
    aggregate,
    output_names,
    table_minimum,
    with_group_stats,
)
from spendprint.operators.encode import with_level_stats
from spendprint.operators.tally import Tally

_DISTRIBUTION_STATS = ("sum", "max", "min", "mean", "std", "skew")
_DISCRETE_STATS = ("nunique", "mean", "min", "max")
_APPROVED_COL = "approved"
_SPANS = {**CALENDAR_SPANS, "category_3": 3}

CARD_PROFILE_SPEC: Spec = {
    "subsector_id": ("nunique",),
    "merchant_id": ("nunique",),
    "merchant_category_id": ("nunique",),
    "year": ("nunique",),
    "month": _DISCRETE_STATS,
    "hour": _DISCRETE_STATS,
    "weekofyear": _DISCRETE_STATS,
    "day": _DISCRETE_STATS,
    "weekday": _DISCRETE_STATS,
    "weekend": ("mean", "sum"),
    "purchase_amount": _DISTRIBUTION_STATS,
    "installments": _DISTRIBUTION_STATS,
    "purchase_date": ("max", "min"),
    "month_lag": ("max", "min", "mean", "std", "skew"),
    "month_diff": ("mean", "std", "skew"),
    "authorized_flag": ("sum", "mean", "std", "skew"),
    "category_1": ("mean",),
    "category_2": ("nunique", "mean", "std"),
    "category_3": ("nunique", "mean", "std"),
    "card_id": ("count",),
    "price": _DISTRIBUTION_STATS,
    "duration": _DISTRIBUTION_STATS,
    "amount_month_ratio": _DISTRIBUTION_STATS,
}

AUTHORIZATION_PROFILE_SPEC: Spec = {
    column: stats
    for column, stats in CARD_PROFILE_SPEC.items()
    if column != "authorized_flag"
}

VARIANCE_SUMMARY_SPEC: Spec = {
    "weekday": ("mean",),
    "weekend": ("mean",),
    "purchase_amount": ("sum", "max", "min", "mean", "var", "skew"),
    "installments": ("max", "mean", "var", "skew"),
    "purchase_date": ("max", "min"),
    "month_lag": ("max", "min", "mean", "var", "skew"),
    "month_diff": ("max", "min", "mean", "var", "skew"),
    "authorized_flag": ("mean",),
    "category_1": ("mean",),
    "category_2": ("nunique",),
    "category_3": ("nunique",),
    "card_id": ("size", "count"),
    "price": ("sum", "mean", "max", "min", "var"),
    "duration": ("mean", "min", "max", "var", "skew"),
    "amount_month_ratio": ("mean", "min", "max", "var", "skew"),
    "category_2_mean": ("mean",),
    "category_3_mean": ("mean",),
}

VARIANCE_PROFILE_SPEC: Spec = {
    "subsector_id": ("nunique",),
    "merchant_id": ("nunique",),
    "merchant_category_id": ("nunique",),
    "month": _DISCRETE_STATS,
    "hour": _DISCRETE_STATS,
    "weekofyear": _DISCRETE_STATS,
    "day": ("nunique", "mean"),
    **VARIANCE_SUMMARY_SPEC,
}

RECENCY_COLS = [
    f"purchase_date_{name}" for name in ("diff", "average", "uptonow", "uptomin")
]


def get_profile_columns(spec: Spec) -> list[str]:
    """Return the feature column names of a profile built from ``spec``."""
    return [*output_names(spec), *RECENCY_COLS]


def prune_spec(spec: Spec, columns: Collection[str]) -> Spec:
    """Prune ``spec`` to the aggregations required for ``columns`` and the recency features."""
    required_cols = {
        *columns,
        "purchase_date_min",
        "purchase_date_max",
        "card_id_count",
    }
    return {
        name: [stat for stat in stats if f"{name}_{stat}" in required_cols]
        for name, stats in spec.items()
    }


def purchase_feature_exprs(
    amount: Column,
    installments: Column,
    as_of: date,
    price_offset: int,
    month_offset: int,
) -> dict[str, Column]:
    """Return per-purchase expressions for amount, installments, calendar fields, age and ratios."""
    age_days = elapsed_days("purchase_date", as_of)
    exprs = {
        "purchase_amount": amount,
        "installments": installments,
        "category_2": F.col(REGION_COL),
        **calendar_parts("purchase_date"),
        "age_days": age_days,
        "month_diff": month_diff(age_days),
    }
    return exprs | amount_ratios(
        "purchase_amount", price_offset, month_offset, exprs.get
    )


def nullify_installment_sentinels(purchases: DataFrame) -> DataFrame:
    """Replace sentinel values in ``installments`` with null."""
    return purchases.withColumn("installments", _valid_installments())


def add_purchase_features(purchases: DataFrame, as_of: date = SCORING_DAY) -> DataFrame:
    """Add the `purchase_feature_exprs` columns that `card_profile` aggregates."""
    return purchases.withColumns(_money_feature_exprs(as_of))


def log_amount(purchases: DataFrame) -> Column:
    """Return log1p of the purchase amount, shifted by the minimum amount in ``purchases``."""
    return shifted_log1p("purchase_amount", table_minimum(purchases, "purchase_amount"))


def with_days_since_first(purchases: DataFrame) -> DataFrame:
    """Add ``days_since_first``: calendar days since the card's earliest purchase."""
    return (
        with_group_stats(purchases, [CARD_ID_COL], {"purchase_date": ["min"]})
        .withColumn(
            "days_since_first", F.datediff("purchase_date", "purchase_date_min")
        )
        .drop("purchase_date_min")
    )


def with_recency(
    profile: DataFrame, as_of: date, whole_days: bool = False
) -> DataFrame:
    """Add the days from first to last purchase, that span per purchase, and the days since each.

    The span is measured in calendar days or, with ``whole_days``, in complete 24-hour periods.
    """
    first_date_col = "purchase_date_min"
    last_date_col = "purchase_date_max"
    span_days = (
        whole_days_between(first_date_col, last_date_col)
        if whole_days
        else F.datediff(last_date_col, first_date_col)
    )
    exprs = (
        span_days,
        span_days / F.col("card_id_count"),
        elapsed_days(last_date_col, as_of),
        elapsed_days(first_date_col, as_of),
    )
    return profile.withColumns(dict(zip(RECENCY_COLS, exprs, strict=True)))


def card_profile(
    purchases: DataFrame, as_of: date = SCORING_DAY, spec: Spec = CARD_PROFILE_SPEC
) -> DataFrame:
    """Aggregate cleaned purchases into the main per-card profile, using monetary amounts."""
    features_df = add_purchase_features(purchases, as_of)
    return with_recency(
        aggregate(features_df, [CARD_ID_COL], spec, spans=_SPANS), as_of
    )


def card_tally(purchases: SharedPurchases, columns: Collection[str]) -> Tally:
    """Define the aggregation required for the given ``columns`` of `card_profile`."""
    return _build_profile_aggregation(
        purchases,
        _money_feature_exprs(SCORING_DAY),
        prune_spec(CARD_PROFILE_SPEC, columns),
    )


def authorization_tally(purchases: SharedPurchases, columns: Collection[str]) -> Tally:
    """Define separate profiles for approved and all other purchases, on a shared log scale."""
    amount = shifted_log1p("purchase_amount", purchases.floor())
    exprs = purchase_feature_exprs(
        amount, F.col("installments"), LAST_PURCHASE_DAY, price_offset=1, month_offset=0
    )
    exprs[_APPROVED_COL] = F.col("authorized_flag").eqNullSafe(1)
    return _build_profile_aggregation(
        purchases,
        exprs,
        prune_spec(AUTHORIZATION_PROFILE_SPEC, columns),
        by=_APPROVED_COL,
    )


def authorization_side(sides: DataFrame, approved: bool) -> DataFrame:
    """Select the approved or unapproved profile from the result of `authorization_tally`."""
    profile = sides.filter(F.col(_APPROVED_COL) == approved).drop(_APPROVED_COL)
    return with_recency(profile, LAST_PURCHASE_DAY)


def build_variance_profile(
    purchases: DataFrame,
    as_of: date = LAST_PURCHASE_DAY,
    spec: Spec = VARIANCE_PROFILE_SPEC,
) -> DataFrame:
    """Build a per-card profile with variances and categories mean-encoded by purchase amount."""
    exprs = purchase_feature_exprs(
        log_amount(purchases),
        _valid_installments(),
        as_of,
        price_offset=0,
        month_offset=0,
    )
    features_df = purchases.withColumns(exprs)
    if cols_to_encode := [
        name for name in ("category_2", "category_3") if f"{name}_mean" in spec
    ]:
        features_df = with_level_stats(
            features_df, cols_to_encode, "purchase_amount", ["mean"]
        )
    return with_recency(
        aggregate(features_df, [CARD_ID_COL], spec, spans=_SPANS),
        as_of,
        whole_days=True,
    )


def _valid_installments() -> Column:
    return nullify_sentinels("installments", INSTALLMENT_SENTINELS)


def _money_feature_exprs(as_of: date) -> dict[str, Column]:
    return purchase_feature_exprs(
        to_money(), _valid_installments(), as_of, price_offset=1, month_offset=1
    )


def _build_profile_aggregation(
    purchases: SharedPurchases,
    exprs: Mapping[str, Column],
    spec: Spec,
    by: str | None = None,
) -> Tally:
    needs_measured_spans = any(
        "nunique" in stats for name, stats in spec.items() if name not in _SPANS
    )
    spans = _SPANS | (purchases.spans() if needs_measured_spans else {})
    return Tally(
        {name: F.col(name) for name in spec} | dict(exprs), spec, spans=spans, by=by
    )
