"""A compact card profile for a quick baseline model, built directly from raw purchases.

Each card's purchases are aggregated by segment: each full period, approved and declined historical
purchases, and each month lag.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendprint.domain import (
    CARD_ID_COL,
    HIST,
    MONTH_LAGS,
    MERCHANT_ID_COL,
    NEW,
    YES_NO,
)
from spendprint.features.shares import INSTALLMENT_FLAGS, UNKNOWN_ID_FLAGS
from spendprint.functions.amounts import to_money
from spendprint.functions.codes import map_values
from spendprint.functions.dates import CALENDAR_SPANS, calendar_parts
from spendprint.functions.naming import format_level_name
from spendprint.operators.aggregate import (
    Spec,
    aggregate,
    measure_integer_spans,
    output_names,
)
from spendprint.operators.joins import union_tables
from spendprint.operators.reshape import pivot_wide

# This profile treats missing values as a separate category instead of imputing the mode.
_DEFAULTS = {MERCHANT_ID_COL: "ONLINE", "category_2": 0.0}
_PAYMENT_TYPE_MAPPING = {"A": 3, "B": 2, "C": 1}
_MISSING_PAYMENT_TYPE = 0

_ID_COLS = (
    "city_id",
    "merchant_category_id",
    "merchant_id",
    "state_id",
    "subsector_id",
)
_FLAGS = {"installments_999": INSTALLMENT_FLAGS["installments_999"], **UNKNOWN_ID_FLAGS}

_BASE_SPEC: Spec = {
    "money": ("sum",),
    "purchase_date": ("max", "min"),
    **{name: ("nunique",) for name in _ID_COLS},
}
_FULL_SPEC: Spec = {
    **_BASE_SPEC,
    "year": ("nunique",),
    **{name: ("nunique", "mean") for name in ("month", "weekofyear", "day", "hour")},
    **{
        name: ("sum", "mean")
        for name in (
            "weekend",
            "category_1",
            "category_2",
            "category_3",
            "installments_999",
        )
    },
    "month_lag": ("max", "min", "sum", "mean", "std"),
}
_PERIOD_SPECS: Mapping[str, Spec] = {
    HIST: {
        **_FULL_SPEC,
        **{name: ("sum", "mean") for name in ("authorized_flag", *UNKNOWN_ID_FLAGS)},
    },
    NEW: _FULL_SPEC,
}

SEGMENT_COLUMNS = {
    **{period: output_names(spec) for period, spec in _PERIOD_SPECS.items()},
    "y_hist": output_names(_BASE_SPEC),
    "n_hist": output_names(_BASE_SPEC),
    **{
        f"{period}_lag_{format_level_name(lag)}": ["money_sum", "lag_count"]
        for period, lags in MONTH_LAGS.items()
        for lag in lags
    },
}


def build_compact_profile(raw_by_period: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate per card and non-empty ``segment``; columns not in its `SEGMENT_COLUMNS` are null."""
    segments = []
    for period, spec in _PERIOD_SPECS.items():
        purchases = _prepare_purchases(raw_by_period[period])
        spans = {
            **CALENDAR_SPANS,
            **measure_integer_spans(purchases, [*_ID_COLS, "year"]),
        }
        period_df = purchases.withColumn("segment", F.lit(period))
        segments.append(
            aggregate(period_df, [CARD_ID_COL, "segment"], spec, spans=spans)
        )
        segments.append(_aggregate_by_lag(purchases, period))
        if period == HIST:
            segments.append(_aggregate_by_authorization(purchases, spans))
    return union_tables(segments)


def pivot_segments(profile: DataFrame) -> DataFrame:
    """Pivot `build_compact_profile` output to ``{segment}_{column}``; missing segments are null."""
    pivot_exprs = [
        f"max(if(segment = '{segment}', {column}, NULL)) AS {segment}_{column}"
        for segment, columns in SEGMENT_COLUMNS.items()
        for column in columns
    ]
    return pivot_wide(profile, CARD_ID_COL, pivot_exprs)


def _prepare_purchases(raw_df: DataFrame) -> DataFrame:
    payment_type = F.when(F.isnull("category_3"), _MISSING_PAYMENT_TYPE).otherwise(
        map_values("category_3", _PAYMENT_TYPE_MAPPING)
    )
    return raw_df.fillna(_DEFAULTS).withColumns(
        {
            "money": to_money(),
            "authorized_flag": map_values("authorized_flag", YES_NO),
            "category_1": map_values("category_1", YES_NO),
            "category_2": F.col("category_2").try_cast("bigint"),
            "category_3": payment_type,
            **calendar_parts("purchase_date"),
            **{name: F.expr(f"int({condition})") for name, condition in _FLAGS.items()},
        }
    )


def _aggregate_by_lag(purchases: DataFrame, period: str) -> DataFrame:
    lags = MONTH_LAGS[period]
    return (
        purchases.filter(F.col("month_lag").between(lags[0], lags[-1]))
        .groupBy(CARD_ID_COL, "month_lag")
        .agg(F.sum("money").alias("money_sum"), F.count("*").alias("lag_count"))
        .withColumn(
            "segment",
            F.expr(f"'{period}_lag_' || replace(string(month_lag), '-', 'm')"),
        )
        .drop("month_lag")
    )


def _aggregate_by_authorization(
    purchases: DataFrame, spans: Mapping[str, int | None]
) -> DataFrame:
    segment = F.expr(
        "CASE authorized_flag WHEN 1 THEN 'y_hist' WHEN 0 THEN 'n_hist' END"
    )
    segments_df = aggregate(
        purchases.withColumn("segment", segment),
        [CARD_ID_COL, "segment"],
        _BASE_SPEC,
        spans=spans,
    )
    # Keep the declined segment only for cards that also have approved purchases.
    has_approved = F.bool_or(F.col("segment") == "y_hist").over(
        Window.partitionBy(CARD_ID_COL)
    )
    return (
        segments_df.withColumn("_approved", has_approved)
        .filter("_approved")
        .drop("_approved")
    )
