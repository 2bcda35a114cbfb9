"""Approximate aggregation jobs that trade bounded error for a single scan without a large shuffle."""

from pyspark.sql import DataFrame, SparkSession

from spendprint.domain import CARD_ID_COL, HIST, MERCHANT_ID_COL
from spendprint.features.cleaning import is_valid_purchase
from spendprint.functions.amounts import to_money
from spendprint.functions.dates import month_start
from spendprint.operators import sketches
from spendprint.operators.joins import union_with_source
from spendprint.plans.quality import SEGMENT, get_segmented_purchases
from spendprint.sources.inputs import Inputs
from spendprint.sources.schemas import FEATURE_TABLES


def approx_table_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the large tables' columns with exact row and null counts and approximate distinct counts."""
    inputs = Inputs(spark, input_dir)
    profiles = {
        table: sketches.approx_profile(inputs.read(table)) for table in FEATURE_TABLES
    }
    return union_with_source(profiles, "table_name")


def approx_card_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the quartiles of each card's historical amounts with a compact quantile sketch."""
    amounts = _load_valid_history(spark, input_dir).withColumn("money", to_money())
    quartiles = sketches.approx_quartiles(amounts, [CARD_ID_COL], "money")
    return quartiles.withColumnRenamed("row_count", "purchases")


def approx_segment_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct card count per purchase segment, by month and overall."""
    purchases = get_segmented_purchases(Inputs(spark, input_dir))
    by_month = purchases.withColumn("month", month_start("purchase_date"))
    return sketches.approx_reach(by_month, SEGMENT, "month", CARD_ID_COL).selectExpr(
        *SEGMENT,
        "coalesce(date_format(month, 'yyyy-MM'), 'all') AS month_label",
        "row_count AS purchases",
        "approx_distinct AS approx_cards",
    )


def approx_frequent_merchants(
    spark: SparkSession, input_dir: str, *, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the merchants that account for at least ``share`` of historical purchases.

    Counts are accurate to within ``error`` times the total number of purchases.
    """
    history = _load_valid_history(spark, input_dir)
    frequent_merchants = sketches.frequent_values(
        history, MERCHANT_ID_COL, share, error
    )
    return frequent_merchants.withColumnsRenamed(
        {"approx_count": "approx_purchases", "total": "total_purchases"}
    )


def _load_valid_history(spark: SparkSession, input_dir: str) -> DataFrame:
    return Inputs(spark, input_dir).purchases(HIST).filter(is_valid_purchase(HIST))
