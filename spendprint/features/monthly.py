"""Month-over-month features of card behaviour.

Purchases are aggregated to one row per card and month before any window function runs, so even a
heavily skewed card has at most one row per month in its window partition.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendprint.domain import (
    CARD_ID_COL,
    HISTORY_END,
    HISTORY_START,
    LAST_PURCHASE_DAY,
    MERCHANT_ID_COL,
)
from spendprint.features.profiles import log_amount
from spendprint.functions.amounts import shifted_log1p
from spendprint.functions.dates import month_start, month_starts
from spendprint.functions.naming import literal
from spendprint.functions.statistics import build_snap_to_zero_sql
from spendprint.operators.aggregate import aggregate
from spendprint.operators.reshape import pivot_wide

MONTH_COL = "month_start"
HISTORY_MONTHS = tuple(month_starts(HISTORY_START, HISTORY_END))
LATER_MONTHS = tuple(month_starts(HISTORY_END, LAST_PURCHASE_DAY)[1:])
REPURCHASE_STATS = ("min", "max", "mean", "std", "count")


def aggregate_monthly_approvals(purchases: DataFrame) -> DataFrame:
    """Compute ``purchases``, ``approved_purchases`` and ``approval_rate`` per card and month.

    The input may be a streaming DataFrame.
    """
    return (
        purchases.groupBy(CARD_ID_COL, month_start("purchase_date").alias(MONTH_COL))
        .agg(
            F.count("*").alias("purchases"),
            F.count_if(F.col("authorized_flag") == 1).alias("approved_purchases"),
        )
        .withColumn("approval_rate", F.col("approved_purchases") / F.col("purchases"))
    )


def with_cumulative_rate(monthly_approvals: DataFrame) -> DataFrame:
    """Add each card's running sum of approval rates to the `aggregate_monthly_approvals` output."""
    cumulative_window = Window.partitionBy(CARD_ID_COL).orderBy(MONTH_COL)
    return monthly_approvals.withColumn(
        "cumulative_rate", F.sum("approval_rate").over(cumulative_window)
    )


def cumulative_approval_rate(
    purchases: DataFrame,
    months: Sequence[date] = HISTORY_MONTHS,
    assume_approved: Sequence[date] = (),
) -> DataFrame:
    """Compute the running sum of monthly approval rates for each card with an approved purchase.

    Columns are named ``{month}_{year}_rate``, and a month without purchases adds 0. Months in
    ``assume_approved`` follow the others and add 1 each, as for a period that records no declines.
    """

    def build_cumulative_sum_sql(month: date) -> str:
        range_predicate = (
            f"{MONTH_COL} BETWEEN {literal(months[0])} AND {literal(month)}"
        )
        return f"sum(if({range_predicate}, approval_rate, 0D))"

    sum_exprs = {month: build_cumulative_sum_sql(month) for month in months}
    for offset, month in enumerate(assume_approved, start=1):
        sum_exprs[month] = f"{build_cumulative_sum_sql(months[-1])} + {offset}"
    agg_exprs = [
        f"{expr} AS `{_format_month(month)}_rate`" for month, expr in sum_exprs.items()
    ]
    agg_exprs.append("sum(approved_purchases) AS _approved")
    return (
        pivot_wide(aggregate_monthly_approvals(purchases), CARD_ID_COL, agg_exprs)
        .filter("_approved > 0")
        .drop("_approved")
    )


def count_merchant_visits(purchases: DataFrame) -> DataFrame:
    """Count purchases per card, merchant and calendar month as ``cnt``. Supports streaming."""
    grouped = purchases.groupBy(
        CARD_ID_COL, MERCHANT_ID_COL, month_start("purchase_date").alias(MONTH_COL)
    )
    return grouped.agg(F.count("*").alias("cnt"))


def compute_visit_stats(
    visits: DataFrame, stats: Sequence[str] = REPURCHASE_STATS
) -> DataFrame:
    """Aggregate the `count_merchant_visits` output per card and month, filling nulls with 0."""
    return aggregate(visits, [CARD_ID_COL, MONTH_COL], {"cnt": stats}).fillna(0)


def repurchase_stats(
    purchases: DataFrame, months: Sequence[date] = HISTORY_MONTHS
) -> DataFrame:
    """Pivot the `compute_visit_stats` output to one row per card.

    Columns are named ``cnt_{statistic}_{month}_{year}`` and are 0 for months without purchases.
    """
    agg_exprs = [
        f"max(if({MONTH_COL} = {literal(month)}, cnt_{stat}, 0)) AS cnt_{stat}_{_format_month(month)}"
        for stat in REPURCHASE_STATS
        for month in months
    ]
    return pivot_wide(
        compute_visit_stats(count_merchant_visits(purchases)), CARD_ID_COL, agg_exprs
    )


def unpivot_repurchase_stats(
    wide_df: DataFrame, months: Sequence[date] = HISTORY_MONTHS
) -> DataFrame:
    """Unpivot the `repurchase_stats` output to one row per card and month, for readability."""

    def build_month_struct_sql(month: date) -> str:
        stat_fields = (
            f"cnt_{stat}_{_format_month(month)} AS cnt_{stat}"
            for stat in REPURCHASE_STATS
        )
        date_fields = f"{month.year} AS purchase_year, {month.month} AS purchase_month"
        return f"struct({date_fields}, {', '.join(stat_fields)})"

    return wide_df.selectExpr(
        CARD_ID_COL, f"inline(array({', '.join(map(build_month_struct_sql, months))}))"
    )


def spend_trend(purchases: DataFrame, floor: float | None = None) -> DataFrame:
    """Compute the least-squares slope and intercept of each card's monthly sums of log amounts.

    A card's active months are indexed consecutively from 0, and a single active month gives nulls.
    Amounts are shifted by ``floor`` (default: the minimum amount) before the log transform.
    """
    amount = (
        log_amount(purchases)
        if floor is None
        else shifted_log1p("purchase_amount", floor)
    )
    return (
        purchases.groupBy(CARD_ID_COL, "month_lag")
        .agg(F.sum(amount).alias("spent"))
        .withColumn(
            "step",
            F.row_number().over(Window.partitionBy(CARD_ID_COL).orderBy("month_lag"))
            - 1,
        )
        .groupBy(CARD_ID_COL)
        .agg(
            F.expr(build_snap_to_zero_sql("regr_slope(spent, step)")).alias("coef_sum"),
            F.expr(build_snap_to_zero_sql("regr_intercept(spent, step)")).alias(
                "intercept_sum"
            ),
        )
    )


def _format_month(month: date) -> str:
    return f"{month.month}_{month.year}"
