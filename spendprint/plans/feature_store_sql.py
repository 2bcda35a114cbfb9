"""DuckDB SQL that reproduces the results of the feature store jobs."""

from spendprint.plans.blocks_sql import CARD_PROFILE
from spendprint.plans.common_sql import HISTORY, PURCHASES, narrowing_report_sql

_BY_PERIOD = ("(period, card_id)", "true")
_BY_CARD = ("card_id", "true")
_HIST = ("card_id", "period = 'hist'")
_VALID_INSTALLMENTS = "installments BETWEEN 0 AND 12"

# Each block's grain (row key) and the filter on its source purchases.
_BLOCK_ROWS = {
    "card_profile": _BY_PERIOD,
    "profile_by_authorization": ("(card_id, authorized_flag = 'Y')", "period = 'hist'"),
    "holiday_shares": _BY_PERIOD,
    "category_shares": _BY_PERIOD,
    "amount_mean_encoding": _BY_PERIOD,
    "installment_exceptions": _BY_PERIOD,
    "frequency_rank_encoding": _BY_PERIOD,
    "unknown_id_stats": _BY_PERIOD,
    "cumulative_approval_rate": (
        "card_id",
        "period = 'hist' AND authorized_flag = 'Y'",
    ),
    "repurchase_stats": _HIST,
    "hist_trailing_stats": ("card_id", f"period = 'hist' AND {_VALID_INSTALLMENTS}"),
    "new_trailing_stats": ("card_id", f"period = 'new' AND {_VALID_INSTALLMENTS}"),
    "trailing_ratios": ("card_id", f"period = 'hist' AND {_VALID_INSTALLMENTS}"),
    "amount_by_lag": _BY_CARD,
    "installments_by_lag": _BY_CARD,
    "amount_by_installments": ("card_id", _VALID_INSTALLMENTS),
    "activity_by_age": _HIST,
    "purchases_by_lag": _BY_CARD,
    "spend_trend": _BY_PERIOD,
    "merchant_scores": _HIST,
    "merchant_attributes": _BY_PERIOD,
    "merchant_activity": _HIST,
}

BLOCK_SIZES = f"WITH purchases AS MATERIALIZED {PURCHASES} " + " UNION ALL ".join(
    f"""SELECT '{block}' AS block, count(DISTINCT {row_key}) AS row_count,
               count(DISTINCT card_id) AS card_count
        FROM purchases WHERE {condition}"""
    for block, (row_key, condition) in _BLOCK_ROWS.items()
)

REBUILT_BLOCK_SIZES = f"WITH purchases AS MATERIALIZED {PURCHASES} " + " UNION ALL ".join(
    f"""SELECT '{block}' AS block, '{period}' AS period, true AS rebuilt,
               count(DISTINCT card_id) AS card_count
        FROM purchases p WHERE p.period = '{period}' """
    for block in ("card_profile", "amount_mean_encoding")
    for period in ("hist", "new")
)

_PROFILE_INTEGERS = [
    *(
        f"{date_part}_{stat}"
        for date_part in ("month", "hour", "weekofyear", "day", "weekday")
        for stat in ("nunique", "min", "max")
    ),
    *"""
    subsector_id_nunique merchant_id_nunique merchant_category_id_nunique year_nunique weekend_sum
    installments_sum installments_max installments_min month_lag_max month_lag_min
    authorized_flag_sum category_2_nunique category_3_nunique card_id_count
    purchase_date_diff purchase_date_uptonow purchase_date_uptomin
    """.split(),
]

NARROWED_PROFILE_TYPES = (
    f"WITH profile AS MATERIALIZED ({CARD_PROFILE}) "
    + " UNION ALL ".join(
        narrowing_report_sql(
            f"profile p WHERE p.period = '{p}'", f"'{p}' AS period", _PROFILE_INTEGERS
        )
        for p in ("hist", "new")
    )
)

RUNNING_PROFILE = f"""
    SELECT card_id, count(*) AS purchases,
           count(*) FILTER (authorized_flag = 'Y') AS approved_purchases,
           sum(money) AS money_sum, avg(money) AS money_mean, stddev_samp(money) AS money_std,
           min(money) AS money_min, max(money) AS money_max,
           min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase,
           count(DISTINCT merchant_id) AS merchant_count,
           CASE WHEN last_purchase < '2018-02-01' THEN 'kept'
                WHEN first_purchase >= '2018-02-01' THEN 'inserted'
                ELSE 'updated' END AS change
    FROM {HISTORY}
    GROUP BY card_id
"""
