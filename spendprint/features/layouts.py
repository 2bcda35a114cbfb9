"""Per-card purchase features pivoted by month lag, installment count and card age."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendprint.domain import (
    CARD_ID_COL,
    HISTORY_END,
    HISTORY_START,
    INSTALLMENT_COUNTS,
    MERCHANT_ID_COL,
)
from spendprint.functions.amounts import to_money
from spendprint.functions.naming import format_level_name
from spendprint.operators.reshape import pivot, pivot_cells
from spendprint.operators.tally import Tally

AGE_BUCKETS = range(0, (HISTORY_END - HISTORY_START).days + 1, 10)


def amount_by_lag(lags: Iterable[int]) -> Tally:
    """Sum purchase amounts per month lag; null for lags with no purchases."""
    return _build_lag_aggregation(to_money(), "sum", "purchase_amount", lags)


def installments_by_lag(lags: Iterable[int]) -> Tally:
    """Average installment counts per month lag, including sentinels; 0 if no purchases."""
    return _build_lag_aggregation(
        F.col("installments"), "mean", "installments", lags, fill=0
    )


def purchases_by_lag(lags: Iterable[int]) -> Tally:
    """Count purchases with a non-null merchant id per month lag; null if there are none."""
    return _build_lag_aggregation(
        F.when(F.isnotnull(MERCHANT_ID_COL), True), "count", MERCHANT_ID_COL, lags
    )


def amount_by_installments(
    stats: Sequence[str], counts: Sequence[int] = INSTALLMENT_COUNTS
) -> Tally:
    """Aggregate purchase amounts per installment count; null for counts with no purchases."""
    format_name = "{}_purchase_amount_inst_{}".format
    pivot_exprs = pivot_cells("{installments}", "{money}", stats, counts, format_name)
    return Tally(
        {"installments": F.col("installments"), "money": to_money()},
        formulas=dict(pivot_exprs),
    )


def cards_with_any_cell(layout: DataFrame) -> DataFrame:
    """Drop cards whose pivoted columns are all null."""
    return layout.dropna("all", subset=layout.drop(CARD_ID_COL).columns)


def activity_by_age(purchases: DataFrame, buckets: range = AGE_BUCKETS) -> DataFrame:
    """Count purchases per bucket of days since the card's first purchase; null if none."""
    # Pre-aggregate by day so each window partition has at most one row per day, even with skew.
    daily_counts = purchases.groupBy(
        CARD_ID_COL, F.col("purchase_date").cast("date").alias("day")
    ).count()
    age = F.datediff("day", F.min("day").over(Window.partitionBy(CARD_ID_COL)))
    bucketed_df = daily_counts.withColumn(
        "bucket", F.floor(age / buckets.step) * buckets.step
    )
    return pivot(
        bucketed_df.groupBy(CARD_ID_COL, "bucket").agg(F.sum("count").alias("count")),
        [CARD_ID_COL],
        "bucket",
        "count",
        ["sum"],
        buckets,
        name=lambda _, bucket: f"agg_flag_{bucket}",
    )


def _build_lag_aggregation(
    value: Column,
    stat: str,
    base_name: str,
    lags: Iterable[int],
    fill: float | None = None,
) -> Tally:
    def format_name(_: str, lag: object) -> str:
        return f"{stat}_{base_name}_{format_level_name(lag)}"

    pivot_exprs = pivot_cells("{lag}", "{value}", [stat], lags, format_name, fill)
    return Tally(
        {"lag": F.col("month_lag"), "value": value}, formulas=dict(pivot_exprs)
    )
