"""DuckDB SQL for per-card features that are not part of the feature store."""

from spendprint.plans.common_sql import (
    ACTIVATION_GAPS,
    CALENDAR,
    HISTORY,
    PURCHASES,
    RAW_PURCHASES,
    map_codes_sql,
    format_each,
    group_by_sql,
    profile_values_sql,
    recency_sql,
)

_CODES = (1, 2, 3)
_OUTLIER_RATE = (
    "avg((target < -30)::INT) OVER (PARTITION BY feature_{0}) AS feature_{0}_rate"
)

CARD_TENURE_FEATURES = f"""
    SELECT * EXCLUDE (rates),
           rates[1] + rates[2] + rates[3] AS feature_sum, feature_sum / 3 AS feature_mean,
           list_max(rates) AS feature_max, list_min(rates) AS feature_min,
           list_aggregate(rates, 'stddev_samp') AS feature_var
    FROM (
        SELECT *, [feature_1_rate, feature_2_rate, feature_3_rate] AS rates
        FROM (
            SELECT card_id, quarter(first_active_month)::INT AS quarter,
                   (DATE '2018-04-30' - first_active_month)::INT AS elapsed_time,
                   {format_each("elapsed_time::BIGINT * feature_{0} AS days_feature{0}", _CODES)},
                   {format_each("feature_{0} / nullif(elapsed_time, 0) AS days_feature{0}_ratio", _CODES)},
                   {format_each(_OUTLIER_RATE, _CODES)}
            FROM cards))
"""

# Repeatedly squaring the trace-normalised covariance matrix converges to the outer product of
# the first principal axis with itself.
FIRST_PRINCIPAL_COMPONENT = """
    WITH RECURSIVE labelled AS (
        SELECT feature_1 AS x, feature_2 AS y, feature_3 AS z FROM cards WHERE target IS NOT NULL),
    powers(step, xx, yy, zz, xy, xz, yz) AS (
        SELECT 0, var_pop(x), var_pop(y), var_pop(z),
               covar_pop(x, y), covar_pop(x, z), covar_pop(y, z)
        FROM labelled HAVING count(*) > 1
        UNION ALL
        SELECT step + 1,
               (xx * xx + xy * xy + xz * xz) / scale, (xy * xy + yy * yy + yz * yz) / scale,
               (xz * xz + yz * yz + zz * zz) / scale, (xx * xy + xy * yy + xz * yz) / scale,
               (xx * xz + xy * yz + xz * zz) / scale, (xy * xz + yy * yz + yz * zz) / scale
        FROM (SELECT *, pow(xx + yy + zz, 2) AS scale FROM powers) WHERE step < 40),
    axis AS (
        SELECT CASE greatest(xx, yy, zz) WHEN xx THEN [xx, xy, xz] WHEN yy THEN [xy, yy, yz]
                    ELSE [xz, yz, zz] END AS v
        FROM powers WHERE step = 40)
    SELECT card_id,
           (  (feature_1 - (SELECT avg(x) FROM labelled)) * (SELECT v[1] FROM axis)
            + (feature_2 - (SELECT avg(y) FROM labelled)) * (SELECT v[2] FROM axis)
            + (feature_3 - (SELECT avg(z) FROM labelled)) * (SELECT v[3] FROM axis)
           ) / (SELECT sqrt(list_dot_product(v, v)) FROM axis) AS pca_feature_0
    FROM cards
"""

_CATEGORY_MEAN = """
    CASE WHEN category_{0} IS NOT NULL
         THEN avg(purchase_amount) OVER (PARTITION BY period, category_{0}) END AS category_{0}_mean
"""
_VARIANCE_STATISTICS = group_by_sql(
    f"""(
        SELECT *, {format_each(_CATEGORY_MEAN, (2, 3))}
        FROM {profile_values_sql("log_amount", "2018-04-30", "installments", "month_diff")}
    )""",
    "period, card_id",
    weekday="mean",
    weekend="mean",
    purchase_amount="sum max min mean var skew",
    installments="max mean var skew",
    purchase_date="max min",
    month_lag="max min mean var skew",
    month_diff="max min mean var skew",
    authorized_flag="mean",
    category_1="mean",
    category_2="nunique",
    category_3="nunique",
    card_id="size count",
    price="sum mean max min var",
    duration="mean min max var skew",
    amount_month_ratio="mean min max var skew",
    category_2_mean="mean",
    category_3_mean="mean",
)

VARIANCE_PROFILE = f"""
    SELECT *, {recency_sql("2018-04-30", "floor(epoch(purchase_date_max - purchase_date_min) / 86400)")}
    FROM {_VARIANCE_STATISTICS}
"""

_CROSS_PERIOD_SUM = "h.{0} + n.{0} AS {0}"
VARIANCE_MATRIX = f"""
    WITH profile AS MATERIALIZED (
        SELECT *, card_id_count * purchase_amount_sum / nullif(month_diff_mean, 0) AS clv
        FROM ({VARIANCE_PROFILE}))
    SELECT ids.card_id, cards.card_id IS NOT NULL AS listed, target, {ACTIVATION_GAPS},
           h.card_id_count + n.card_id_count AS card_id_cnt_total,
           n.card_id_count / h.card_id_count AS card_id_cnt_ratio,
           h.purchase_amount_sum + n.purchase_amount_sum AS purchase_amount_total,
           {format_each(_CROSS_PERIOD_SUM, ("purchase_amount_mean", "purchase_amount_max", "purchase_amount_min"))},
           n.purchase_amount_sum / nullif(h.purchase_amount_sum, 0) AS purchase_amount_ratio,
           h.month_diff_mean + n.month_diff_mean AS month_diff_mean,
           n.month_diff_mean / nullif(h.month_diff_mean, 0) AS month_diff_ratio,
           {format_each(_CROSS_PERIOD_SUM, ("month_lag_mean", "category_1_mean", "installments_mean"))},
           (h.purchase_amount_mean + n.purchase_amount_mean)
               / nullif(h.installments_mean + n.installments_mean, 0) AS price_mean,
           {format_each(_CROSS_PERIOD_SUM, ("duration_mean", "duration_min", "duration_max"))},
           {format_each(_CROSS_PERIOD_SUM, (f"amount_month_ratio_{stat}" for stat in ("mean", "min", "max")))},
           h.clv AS hist_clv, n.clv AS new_clv, n.clv / nullif(h.clv, 0) AS clv_ratio
    FROM (SELECT card_id FROM cards UNION SELECT card_id FROM profile) ids
    LEFT JOIN cards ON cards.card_id = ids.card_id
    LEFT JOIN profile h ON h.card_id = ids.card_id AND h.period = 'hist'
    LEFT JOIN profile n ON n.card_id = ids.card_id AND n.period = 'new'
"""

_UNKNOWN_ID_PREFIXES = ("city", "merchant_category", "subsector")
_ID_COLUMNS = (
    "city_id",
    "merchant_category_id",
    "merchant_id",
    "state_id",
    "subsector_id",
)
_SUM_COLUMNS = ("weekend", "category_1", "category_2", "category_3", "installments_999")
_BASE_SPEC = {
    "money": "sum",
    "purchase_date": "max min",
    **dict.fromkeys(_ID_COLUMNS, "nunique"),
}
_NEW_SPEC = {
    **_BASE_SPEC,
    "year": "nunique",
    **dict.fromkeys(("month", "weekofyear", "day", "hour"), "nunique mean"),
    **dict.fromkeys(_SUM_COLUMNS, "intsum mean"),
    "month_lag": "max min intsum mean std",
}
_HIST_SPEC = {
    **_NEW_SPEC,
    "authorized_flag": "intsum mean",
    **{f"{name}_minus_one": "intsum mean" for name in _UNKNOWN_ID_PREFIXES},
}
_EVER_APPROVED = (
    "card_id IN (SELECT card_id FROM v WHERE period = 'hist' AND authorized_flag = 1)"
)
_SEGMENTS = [
    ("period", "period = 'hist'", _HIST_SPEC),
    ("period", "period = 'new'", _NEW_SPEC),
    ("'y_hist'", "period = 'hist' AND authorized_flag = 1", _BASE_SPEC),
    (
        "'n_hist'",
        f"period = 'hist' AND authorized_flag = 0 AND {_EVER_APPROVED}",
        _BASE_SPEC,
    ),
    (
        "period || '_lag_' || if(month_lag < 0, 'm', '') || abs(month_lag)",
        "if(period = 'hist', month_lag BETWEEN -13 AND 0, month_lag IN (1, 2))",
        {"money": "sum", "lag": "count"},
    ),
]

COMPACT_PROFILE = f"""
    WITH v AS MATERIALIZED (
        SELECT * REPLACE (
                   coalesce(merchant_id, 'ONLINE') AS merchant_id,
                   coalesce(trunc(category_2), 0)::BIGINT AS category_2,
                   if(category_3 IS NULL, 0, {map_codes_sql("category_3", A=3, B=2, C=1)}) AS category_3,
                   {map_codes_sql("category_1", Y=1, N=0)} AS category_1,
                   {map_codes_sql("authorized_flag", Y=1, N=0)} AS authorized_flag),
               round_even((purchase_amount / 0.00150265118e0 + 497.06e0) * 100, 0) / 100 AS money,
               (installments = 999)::INT AS installments_999, month_lag AS lag,
               {format_each("({0}_id = -1)::INT AS {0}_minus_one", _UNKNOWN_ID_PREFIXES)},
               {CALENDAR}
        FROM {RAW_PURCHASES})
""" + " UNION ALL BY NAME ".join(
    group_by_sql(
        f"(SELECT *, {expr} AS segment FROM v WHERE {condition})",
        "card_id, segment",
        **spec,
    )
    for expr, condition, spec in _SEGMENTS
)

_VISITS = f"""(
    SELECT card_id, month_start, merchant_id, count(*) AS cnt FROM {PURCHASES} GROUP BY ALL
)"""
COMBINED_REPURCHASE_STATS = rf"""
    SELECT card_id, month_start, coalesce(COLUMNS('cnt_.*'), 0) AS "\0"
    FROM {group_by_sql(_VISITS, "card_id, month_start", cnt="count min max mean median std var skew")}
"""

_DISTRIBUTION = "min max mean median std var skew kurt iqr"
CARD_DISTRIBUTION_STATS = "SELECT * FROM " + group_by_sql(
    "hist_transactions",
    "card_id",
    flat="min({x}) = max({x})",
    card_id="size",
    installments=_DISTRIBUTION,
    month_lag=_DISTRIBUTION,
    purchase_amount=_DISTRIBUTION,
)

CARD_MERCHANT_STATS = "SELECT * FROM " + group_by_sql(
    """(
        SELECT * REPLACE (nullif(nullif(installments, -1), 999) AS installments)
        FROM hist_transactions WHERE merchant_id IS NOT NULL
    )""",
    "card_id, merchant_id",
    installments="size count nunique intsum mean",
    purchase_amount="sum mean min max std",
    month_lag="nunique min max",
    purchase_date="min max",
)

PURCHASE_RHYTHM = f"""
    WITH ordered AS (
        SELECT card_id, authorized_flag = 'N' AS declined,
               count(*) FILTER (authorized_flag <> 'N') OVER by_time AS stretch,
               epoch_us(purchase_date) - lag(epoch_us(purchase_date)) OVER by_time AS gap
        FROM {HISTORY}
        WINDOW by_time AS (PARTITION BY card_id ORDER BY purchase_date, row_no))
    SELECT card_id, sum(n)::BIGINT AS purchases, max(declines) AS longest_decline_run,
           max(gap) // 1000000 AS longest_gap_seconds
    FROM (
        SELECT card_id, count(*) AS n, count(*) FILTER (declined) AS declines, max(gap) AS gap
        FROM ordered GROUP BY card_id, stretch)
    GROUP BY card_id
"""

_MONTHS = [(2017 + index // 12, index % 12 + 1) for index in range(16)]
_CUMULATIVE_RATE = """
    sum(if(month_start BETWEEN '2017-01-01' AND make_date({0[0]}, {0[1]}, 1), rate, 0))
        AS all_{0[1]}_{0[0]}_rate
"""
EXTENDED_APPROVAL_RATE = f"""
    WITH observed AS (
        SELECT card_id, month_start, avg((authorized_flag = 'Y')::INT) AS rate
        FROM {PURCHASES} GROUP BY ALL),
    approved AS (SELECT DISTINCT card_id FROM observed WHERE rate > 0),
    rates AS (
        SELECT * FROM observed SEMI JOIN approved USING (card_id) WHERE month_start < '2018-03-01'
        UNION ALL
        SELECT card_id, unnest([DATE '2018-03-01', DATE '2018-04-01']), 1 FROM approved)
    SELECT card_id, {format_each(_CUMULATIVE_RATE, _MONTHS)} FROM rates GROUP BY card_id
"""
