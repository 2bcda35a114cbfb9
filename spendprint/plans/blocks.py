"""Jobs that each build one feature block from the raw tables.

Every job overwrites ``blocks/<job name>`` in the output directory and returns the stored block.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendprint.domain import CARD_ID_COL
from spendprint.features.monthly import unpivot_repurchase_stats
from spendprint.features.store import FeatureStore
from spendprint.operators.aggregate import output_names
from spendprint.sources.inputs import Inputs
from spendprint.sources.store import Store

# Profile statistics that are stored as model features but are too detailed for the job output.
_PROFILE_DETAIL = output_names(
    {
        **dict.fromkeys(("month", "hour", "weekofyear", "day", "weekday"), ("mean",)),
        **dict.fromkeys(("category_2", "category_3"), ("mean", "std")),
        **dict.fromkeys(
            ("installments", "month_lag", "month_diff", "authorized_flag"),
            ("std", "skew"),
        ),
        **dict.fromkeys(
            ("price", "duration", "amount_month_ratio"),
            ("sum", "max", "min", "std", "skew"),
        ),
    }
)


def card_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build recency, frequency and monetary (RFM) features per card and period.

    The stored block has 82 features per period. Only the main ones are returned.
    """
    return _build_block(spark, input_dir, output_dir, "card_profile").drop(
        *_PROFILE_DETAIL
    )


def profile_by_authorization(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each card's approved and declined historical transactions using log amounts.

    The stored block has 78 features per outcome. Only the main ones are returned.
    """
    profiles = _build_block(spark, input_dir, output_dir, "profile_by_authorization")
    approved = (F.col("outcome") == "approved").alias("approved")
    return profiles.select(
        CARD_ID_COL,
        approved,
        *profiles.drop(CARD_ID_COL, "outcome", *_PROFILE_DETAIL).columns
    )


def holiday_shares(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the share of each card's purchases in the month before each gift-giving holiday."""
    return _build_block(spark, input_dir, output_dir, "holiday_shares")


def category_shares(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the share of each card's purchases by region and payment type."""
    return _build_block(spark, input_dir, output_dir, "category_shares")


def amount_mean_encoding(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mean-encode each card's merchants and categories by purchase amount."""
    return _build_block(spark, input_dir, output_dir, "amount_mean_encoding")


def installment_exceptions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute how often each card's purchases have a sentinel value as the installment count."""
    return _build_block(spark, input_dir, output_dir, "installment_exceptions")


def frequency_rank_encoding(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each card's merchants, locations and categories by frequency rank."""
    return _build_block(spark, input_dir, output_dir, "frequency_rank_encoding")


def unknown_id_stats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the frequency of unknown city, merchant category and subsector IDs per card."""
    return _build_block(spark, input_dir, output_dir, "unknown_id_stats")


def cumulative_approval_rate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the running sum of monthly approval rates for each card with any approval."""
    return _build_block(spark, input_dir, output_dir, "cumulative_approval_rate")


def repurchase_stats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly statistics on each card's repeat purchases at the same merchant.

    The stored block has one row per card. The result is unpivoted to one row per card and month.
    """
    return unpivot_repurchase_stats(
        _build_block(spark, input_dir, output_dir, "repurchase_stats")
    )


def hist_trailing_stats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate amounts and installments per card over the last 30, 90 and 180 days of history."""
    return _build_block(spark, input_dir, output_dir, "hist_trailing_stats")


def new_trailing_stats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate new-merchant amounts and installments per card over 7-180 day trailing windows."""
    return _build_block(spark, input_dir, output_dir, "new_trailing_stats")


def trailing_ratios(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute ratios of recent to longer-term trailing window statistics per card."""
    return _build_block(spark, input_dir, output_dir, "trailing_ratios")


def amount_by_lag(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot each card's spending by month lag from its reference month."""
    return _build_block(spark, input_dir, output_dir, "amount_by_lag")


def installments_by_lag(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot each card's mean installment count by month lag from its reference month."""
    return _build_block(spark, input_dir, output_dir, "installments_by_lag")


def amount_by_installments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot each card's spending by installment count."""
    return _build_block(spark, input_dir, output_dir, "amount_by_installments")


def activity_by_age(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot each card's purchase count by ten-day interval since its first purchase."""
    return _build_block(spark, input_dir, output_dir, "activity_by_age")


def purchases_by_lag(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot each card's merchant visit count by month lag from its reference month."""
    return _build_block(spark, input_dir, output_dir, "purchases_by_lag")


def spend_trend(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear trend to each card's monthly spending to capture growth or decline."""
    return _build_block(spark, input_dir, output_dir, "spend_trend")


def merchant_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the size, sales rate and activity of the merchants in each card's history."""
    return _build_block(spark, input_dir, output_dir, "merchant_scores")


def merchant_attributes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute sums and means of merchant attributes over each card's purchases, per period."""
    return _build_block(spark, input_dir, output_dir, "merchant_attributes")


def merchant_activity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the diversity and recent activity of the merchants in each card's history."""
    return _build_block(spark, input_dir, output_dir, "merchant_activity")


def _build_block(
    spark: SparkSession, input_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    store = FeatureStore(Inputs(spark, input_dir), Store(spark, output_dir))
    store.rebuild([name])
    return store.load(name)
