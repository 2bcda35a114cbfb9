"""Jobs that profile the raw data and check its quality before feature engineering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendprint.domain import (
    CARD_ID_COL,
    CARD_CATEGORICAL_COLS,
    HIST,
    MERCHANT_ID_COL,
    NEW,
    PERIODS,
    ROW_NUMBER_COL,
    TARGET_COL,
)
from spendprint.features.cleaning import filter_and_impute_purchases
from spendprint.features.cross_period import join_profiles
from spendprint.functions.dates import whole_days_between
from spendprint.operators import profiling
from spendprint.operators.aggregate import Spec, aggregate, output_names
from spendprint.operators.joins import union_tables, union_with_source
from spendprint.operators.ordering import top_n_rows
from spendprint.session import create_small_dataframe
from spendprint.sources.inputs import Inputs
from spendprint.sources.schemas import TYPED_TABLES
from spendprint.sources.scratch import materialize

SEGMENT = ("amount_sign", "approved")

_CATEGORY_COLUMNS = (
    "authorized_flag",
    "category_1",
    "category_2",
    "category_3",
    "installments",
    "month_lag",
)
_COMPARED_FEATURES: Spec = {
    CARD_ID_COL: ("count",),
    MERCHANT_ID_COL: ("nunique",),
    "month_lag": ("min",),
    "purchase_date": ("max",),
}


def profile_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the data type, row count, null count and exact distinct count of every raw column."""
    inputs = Inputs(spark, input_dir)
    table_profiles = {
        table: profiling.profile_table(inputs.read(table)) for table in TYPED_TABLES
    }
    return union_with_source(table_profiles, "table_name")


def compare_cardinality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the cardinality of basic features between labelled and unlabelled cards.

    A large difference suggests that the model will encounter values not seen during training.
    """
    inputs = Inputs(spark, input_dir)
    purchases_by_period = {
        period: filter_and_impute_purchases(inputs.purchases(period), period)
        for period in PERIODS
    }
    profiles_by_period = {
        p: aggregate(df, [CARD_ID_COL], _COMPARED_FEATURES)
        for p, df in purchases_by_period.items()
    }
    feature_names = ["first_active_month", *CARD_CATEGORICAL_COLS]
    feature_names += [
        name for p in PERIODS for name in output_names(_COMPARED_FEATURES, f"{p}_")
    ]
    features_df = materialize(
        join_profiles(inputs.read("cards"), profiles_by_period).drop(CARD_ID_COL)
    )
    return profiling.compare_cardinality(features_df, feature_names, TARGET_COL)


def segment_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count purchases and distinct cards by amount sign and approval status."""
    counts_df = (
        get_segmented_purchases(Inputs(spark, input_dir))
        .groupBy(*SEGMENT)
        .agg(
            F.count("*").alias("purchases"),
            F.count_distinct(CARD_ID_COL).alias("card_count"),
        )
    )
    segments = [
        (sign, approved)
        for sign in ("positive", "negative")
        for approved in (True, False)
    ]
    segments_df = create_small_dataframe(
        spark, segments, "amount_sign string, approved boolean"
    )
    return segments_df.join(counts_df, list(SEGMENT), "left").fillna(0)


def early_purchase_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return labelled cards with pre-activation purchases and the global minimum gap per period."""
    gaps_df = materialize(_compute_activation_gaps(Inputs(spark, input_dir)))
    min_gaps = gaps_df.agg(
        *(F.min(f"{p}_days").alias(f"min_{p}_days") for p in PERIODS)
    ).first()
    min_gap_exprs = {
        name: F.lit(days).cast("int") for name, days in min_gaps.asDict().items()
    }
    return gaps_df.filter("hist_days < 0").withColumns(min_gap_exprs)


def activation_gap_histogram(
    spark: SparkSession, input_dir: str, *, bins: int = 50
) -> DataFrame:
    """Bin the days from activation to first purchase for cards with pre-activation purchases."""
    pre_activation_df = _compute_activation_gaps(Inputs(spark, input_dir)).filter(
        "hist_days < 0"
    )
    gaps_df = pre_activation_df.select(
        *(F.col(f"{period}_days").alias(period) for period in PERIODS)
    )
    return profiling.histogram(gaps_df, PERIODS, bins).withColumnsRenamed(
        {"column_name": "period", "row_count": "card_count"}
    )


def count_size_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each column, count the cards whose non-null count differs from their row count."""
    inputs = Inputs(spark, input_dir)
    columns = [CARD_ID_COL, MERCHANT_ID_COL, "category_2", "category_3", "installments"]
    checks = {
        p: profiling.count_size_check(inputs.purchases(p), CARD_ID_COL, columns)
        for p in PERIODS
    }
    return union_with_source(checks, "period").withColumnsRenamed(
        {"groups": "card_count", "differing_groups": "differing_cards"}
    )


def key_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the card and merchant keys shared between tables.

    Also counts the cards with both approved and declined purchases.
    """
    inputs = Inputs(spark, input_dir)
    purchases_by_period = {period: inputs.purchases(period) for period in PERIODS}
    dimension_fact_conditions = ("source = 'list'", "source <> 'list'")

    def compute_overlap(
        table: str, key: str, **comparisons: tuple[str, str]
    ) -> DataFrame:
        combined_df = union_with_source(
            {**purchases_by_period, "list": inputs.read(table).select(key)}, "source"
        )
        return profiling.key_overlap(combined_df, key, comparisons)

    card_overlap_df = compute_overlap(
        "cards",
        CARD_ID_COL,
        approved_declined=("authorized_flag = 'Y'", "authorized_flag = 'N'"),
        hist_new=(f"source = '{HIST}'", f"source = '{NEW}'"),
        cards_purchases=dimension_fact_conditions,
    )
    return card_overlap_df.union(
        compute_overlap(
            "merchants", MERCHANT_ID_COL, merchants_purchases=dimension_fact_conditions
        )
    )


def distinct_category_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return value counts per period for the categorical purchase columns, including nulls."""
    inputs = Inputs(spark, input_dir)
    purchases_df = union_with_source(
        {period: inputs.purchases(period) for period in PERIODS}, "period"
    )
    return profiling.distinct_values(purchases_df, _CATEGORY_COLUMNS, by=["period"])


def earliest_purchases(
    spark: SparkSession, input_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the earliest ``count`` purchases in each period to show when the data starts."""
    inputs = Inputs(spark, input_dir)
    output_cols = (
        ROW_NUMBER_COL,
        CARD_ID_COL,
        MERCHANT_ID_COL,
        "purchase_date",
        "purchase_amount",
    )
    earliest_by_period = {
        period: top_n_rows(
            inputs.purchases(period).select(*output_cols),
            ["purchase_date", ROW_NUMBER_COL],
            count,
        )
        for period in PERIODS
    }
    return union_with_source(earliest_by_period, "period")


def get_segmented_purchases(inputs: Inputs) -> DataFrame:
    """Return valid purchases from both periods with `SEGMENT` columns, excluding zero amounts."""
    purchases_df = union_tables(
        filter_and_impute_purchases(inputs.purchases(period), period)
        for period in PERIODS
    )
    return purchases_df.filter("purchase_amount <> 0").withColumns(
        {
            "amount_sign": F.expr("if(purchase_amount > 0, 'positive', 'negative')"),
            "approved": F.col("authorized_flag") == "Y",
        }
    )


def _compute_activation_gaps(inputs: Inputs) -> DataFrame:
    """Compute the whole days from activation to each period's first purchase, per labelled card."""
    first_purchase_expr = F.min("purchase_date").alias("first_purchase")
    first_purchases = {
        period: inputs.purchases(period).groupBy(CARD_ID_COL).agg(first_purchase_expr)
        for period in PERIODS
    }
    gap_exprs = (
        whole_days_between("first_active_month", f"{period}_first_purchase").alias(
            f"{period}_days"
        )
        for period in PERIODS
    )
    labelled_df = inputs.read("cards").dropna(subset=[TARGET_COL])
    return join_profiles(labelled_df, first_purchases).select(
        CARD_ID_COL, "first_active_month", "hist_first_purchase", *gap_exprs
    )
