"""Trailing-window statistics and ratios between short and long windows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.domain import CARD_ID_COL, HISTORY_END, INSTALLMENT_COUNTS
from spendprint.functions.dates import elapsed_days
from spendprint.functions.statistics import ZERO_TOLERANCE, build_snap_to_zero_sql
from spendprint.operators.aggregate import Spec, aggregate, output_names

HIST_WINDOWS = (30, 90, 180)
HIST_SPEC: Spec = {
    "installments": ("max", "mean", "var", "skew"),
    "purchase_amount": ("sum", "max", "min", "mean", "var", "skew"),
}

NEW_WINDOWS = (7, 30, 90, 180)
NEW_SPEC: Spec = {"installments": ("mean",), "purchase_amount": ("sum", "mean")}

RATIO_WINDOWS = ((60, 180), (60, 360), (180, 540), (360, 540))
RATIO_SPEC: Spec = {
    "installments": ("mean", "var", "skew", "kurt", "iqr"),
    "purchase_amount": ("sum", "max", "mean", "var", "skew", "kurt", "iqr"),
}


def compute_trailing_stats(
    purchases: DataFrame,
    windows: Sequence[int],
    spec: Spec,
    as_of: date = HISTORY_END,
    *,
    flat_below: float = ZERO_TOLERANCE,
    bias: bool = False,
) -> DataFrame:
    """Compute ``last_{days}_{column}_{statistic}`` per card over purchases at most ``days`` old.

    Purchases after ``as_of`` fall in every window, and those without a valid installment count are
    excluded. All windows are aggregated in a single pass by masking older purchases with nulls.
    """
    has_valid_installments = F.col("installments").between(
        INSTALLMENT_COUNTS[0], INSTALLMENT_COUNTS[-1]
    )
    with_age_df = purchases.filter(has_valid_installments).withColumn(
        "_age", elapsed_days("purchase_date", as_of)
    )
    windowed_df = with_age_df.selectExpr(
        CARD_ID_COL,
        *(
            f"if(_age <= {n}, {name}, NULL) AS last_{n}_{name}"
            for n in windows
            for name in spec
        ),
    )
    windowed_spec = {
        f"last_{n}_{name}": stats for n in windows for name, stats in spec.items()
    }
    return aggregate(
        windowed_df, [CARD_ID_COL], windowed_spec, flat_below=flat_below, bias=bias
    )


def hist_trailing_stats(purchases: DataFrame) -> DataFrame:
    """Compute trailing statistics for historical purchases, filling undefined values with 0."""
    return compute_trailing_stats(purchases, HIST_WINDOWS, HIST_SPEC).fillna(0)


def new_trailing_stats(purchases: DataFrame) -> DataFrame:
    """Compute trailing statistics for new-merchant purchases."""
    return compute_trailing_stats(purchases, NEW_WINDOWS, NEW_SPEC)


def trailing_ratios(
    purchases: DataFrame,
    pairs: Sequence[tuple[int, int]] = RATIO_WINDOWS,
    spec: Spec = RATIO_SPEC,
    as_of: date = HISTORY_END,
    bias: bool = False,
) -> DataFrame:
    """Compute each statistic's short-window to long-window ratio, or 0 if the denominator is 0."""

    def build_ratio_sql(short: int, long: int, name: str) -> str:
        numerator = f"last_{short}_{name}"
        denominator = f"last_{long}_{name}"
        return f"if({denominator} = 0, 0D, {numerator} / {denominator}) AS last_{short}by{long}_fraction_{name}"

    windows = sorted({days for pair in pairs for days in pair})
    stats_df = compute_trailing_stats(
        purchases, windows, spec, as_of, flat_below=0.0, bias=bias
    )
    snapped_df = stats_df.selectExpr(
        CARD_ID_COL,
        *(f"{build_snap_to_zero_sql(name)} AS {name}" for name in stats_df.columns[1:]),
    )
    return snapped_df.selectExpr(
        CARD_ID_COL,
        *(
            build_ratio_sql(short, long, name)
            for short, long in pairs
            for name in output_names(spec)
        ),
    )
