"""Jobs for per-card features that are not part of the feature store."""

from pyspark.sql import DataFrame, SparkSession

from spendprint.domain import (
    CARD_ID_COL,
    CARD_CATEGORICAL_COLS,
    HIST,
    MERCHANT_ID_COL,
    PERIODS,
    TARGET_COL,
)
from spendprint.features import (
    cards,
    compact,
    cross_period,
    monthly,
    profiles,
    sequences,
)
from spendprint.features.cleaning import clean_purchases
from spendprint.models.pca import with_principal_components
from spendprint.operators.aggregate import Spec, aggregate
from spendprint.operators.columns import add_prefix
from spendprint.operators.joins import union_tables, union_with_source
from spendprint.session import parallel_map
from spendprint.sources.inputs import Inputs

_DISTRIBUTION = ("min", "max", "mean", "median", "std", "var", "skew", "kurt", "iqr")

_CARD_DISTRIBUTIONS: Spec = {
    CARD_ID_COL: ("size",),
    "installments": _DISTRIBUTION,
    "month_lag": _DISTRIBUTION,
    "purchase_amount": _DISTRIBUTION,
}
_CARD_MERCHANT_SPEC: Spec = {
    "installments": ("size", "count", "nunique", "sum", "mean"),
    "purchase_amount": ("sum", "mean", "min", "max", "std"),
    "month_lag": ("nunique", "min", "max"),
    "purchase_date": ("min", "max"),
}


def card_tenure_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute card tenure, its interactions with categorical features, and per-category outlier rates."""
    return cards.build_tenure_features(Inputs(spark, input_dir).read("cards"))


def pca_card_feature(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first principal component of the three categorical features, fitted on labelled cards."""
    cards_df = Inputs(spark, input_dir).read("cards")
    projected = with_principal_components(
        cards_df, CARD_CATEGORICAL_COLS, cards_df.dropna(subset=[TARGET_COL])
    )
    return projected.select(CARD_ID_COL, "pca_feature_0")


def variance_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a card profile per period from log amounts, with variances and category means."""
    by_period = _variance_profiles(
        Inputs(spark, input_dir), profiles.VARIANCE_SUMMARY_SPEC
    )
    return union_with_source(by_period, "period")


def variance_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build cross-period features from log amounts, including IDs missing from the cards table."""
    inputs = Inputs(spark, input_dir)
    by_period = _variance_profiles(inputs, cross_period.VARIANCE_TOTALS_SPEC)
    return cross_period.build_variance_matrix(inputs.read("cards"), by_period)


def compact_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a compact profile per card and segment (period, authorization status or month lag)."""
    inputs = Inputs(spark, input_dir)
    return compact.build_compact_profile(
        {period: inputs.purchases(period) for period in PERIODS}
    )


def combined_repurchase_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise visit counts per merchant for each card and month across both periods."""
    purchases = _load_all_purchases(Inputs(spark, input_dir))
    stats = ["count", "min", "max", "mean", "median", "std", "var", "skew"]
    return monthly.compute_visit_stats(monthly.count_merchant_visits(purchases), stats)


def extended_approval_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the cumulative sum of each card's monthly approval rates across both periods.

    No declines are recorded after the historical period, so each later month adds 1 for every card.
    """
    purchases = _load_all_purchases(Inputs(spark, input_dir))
    rates = monthly.cumulative_approval_rate(
        purchases, assume_approved=monthly.LATER_MONTHS
    )
    return add_prefix(rates, "all_", [CARD_ID_COL])


def card_distribution_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute moments and exact quartiles of each card's raw installments, month lags and amounts."""
    history = Inputs(spark, input_dir).purchases(HIST)
    return aggregate(history, [CARD_ID_COL], _CARD_DISTRIBUTIONS, flat_below=0.0)


def card_merchant_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate historical purchases by card and merchant."""
    history = profiles.nullify_installment_sentinels(
        Inputs(spark, input_dir).purchases(HIST)
    )
    return aggregate(
        history, [CARD_ID_COL, MERCHANT_ID_COL], _CARD_MERCHANT_SPEC, tiny_groups=True
    )


def custom_card_function(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each card's longest decline streak and longest purchase gap with a Python function."""
    history = clean_purchases(Inputs(spark, input_dir).purchases(HIST), HIST)
    return sequences.compute_sequence_features(history)


def _load_all_purchases(inputs: Inputs) -> DataFrame:
    return union_tables(
        clean_purchases(inputs.purchases(period), period) for period in PERIODS
    )


def _variance_profiles(inputs: Inputs, spec: Spec) -> dict[str, DataFrame]:
    def build_period_profile(period: str) -> tuple[str, DataFrame]:
        purchases = clean_purchases(inputs.purchases(period), period)
        return period, profiles.build_variance_profile(purchases, spec=spec)

    return dict(parallel_map(inputs.spark, build_period_profile, PERIODS))
