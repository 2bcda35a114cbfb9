"""DuckDB SQL equivalents of the data quality jobs."""

from spendprint.plans.common_sql import PURCHASES, RAW_PURCHASES, group_by_sql
from spendprint.sources.schemas import TABLES, TYPED_TABLES

_PERIODS = ("hist", "new")

TABLE_PROFILES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name,
               '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
               count(*) - count({field.name}) AS null_count,
               count(DISTINCT {field.name}) AS distinct_count
        FROM {table}""" for table in TYPED_TABLES for field in TABLES[table]
)

_BASIC_AGGREGATES = group_by_sql(
    PURCHASES,
    "period, card_id",
    card_id="count",
    merchant_id="nunique",
    month_lag="min",
    purchase_date="max",
)
_FEATURES = [
    *("first_active_month", "feature_1", "feature_2", "feature_3"),
    *(
        f"{period}.{name}"
        for period in _PERIODS
        for name in (
            "card_id_count",
            "merchant_id_nunique",
            "month_lag_min",
            "purchase_date_max",
        )
    ),
]

FEATURE_CARDINALITIES = f"WITH basics AS MATERIALIZED {_BASIC_AGGREGATES} " + " UNION ALL ".join(
    f"""SELECT '{feature.replace(".", "_")}' AS feature,
               count(DISTINCT {feature}) FILTER (target IS NOT NULL) AS labelled_distinct,
               count(DISTINCT {feature}) FILTER (target IS NULL) AS unlabelled_distinct
        FROM cards
        LEFT JOIN basics AS hist ON hist.card_id = cards.card_id AND hist.period = 'hist'
        LEFT JOIN basics AS new ON new.card_id = cards.card_id AND new.period = 'new'"""
    for feature in _FEATURES
)

SEGMENT_REACH = f"WITH p AS MATERIALIZED {PURCHASES} " + " UNION ALL ".join(
    f"""SELECT '{sign}' AS amount_sign, {approved} AS approved, count(*) AS purchases,
               count(DISTINCT card_id) AS card_count
        FROM p WHERE purchase_amount {operator} 0 AND (authorized_flag = 'Y') = {approved}"""
    for sign, operator in (("positive", ">"), ("negative", "<"))
    for approved in ("true", "false")
)

_GAPS = """(
    SELECT card_id, first_active_month, hist_first_purchase,
           (hist_first_purchase::DATE - first_active_month)::INT AS hist_days,
           (new_first_purchase::DATE - first_active_month)::INT AS new_days
    FROM cards
    LEFT JOIN (
        SELECT card_id, min(purchase_date) AS hist_first_purchase FROM hist_transactions GROUP BY 1
    ) USING (card_id)
    LEFT JOIN (
        SELECT card_id, min(purchase_date) AS new_first_purchase FROM new_transactions GROUP BY 1
    ) USING (card_id)
    WHERE target IS NOT NULL
)"""

EARLY_BUYERS = f"""
    SELECT *, min(hist_days) OVER () AS min_hist_days, min(new_days) OVER () AS min_new_days
    FROM {_GAPS}
    QUALIFY hist_days < 0
"""

ACTIVATION_GAP_HISTOGRAM = f"""
    WITH gaps AS (
        SELECT period, gap::BIGINT AS gap
        FROM (SELECT hist_days AS hist, new_days AS new FROM {_GAPS} WHERE hist_days < 0)
        UNPIVOT (gap FOR period IN (hist, new))),
    bins AS (
        SELECT *, unnest(range(50))::INT AS bin
        FROM (SELECT period, min(gap) AS lo, max(gap) AS hi FROM gaps GROUP BY period))
    SELECT bins.period, bin, lo + bin * (hi - lo) / 50 AS bin_from,
           lo + (bin + 1) * (hi - lo) / 50 AS bin_to, count(gap) AS card_count
    FROM bins LEFT JOIN gaps
        ON gaps.period = bins.period AND bin = least(50 * (gap - lo) // greatest(hi - lo, 1), 49)
    GROUP BY ALL
"""

NULLS_PER_CARD = " UNION ALL ".join(
    f"""SELECT '{period}' AS period, '{name}' AS column_name, count(DISTINCT card_id) AS card_count,
               count(DISTINCT card_id) FILTER ({name} IS NULL) AS differing_cards,
               count(*) - count({name}) AS missing_values
        FROM {period}_transactions"""
    for period in _PERIODS
    for name in ("card_id", "merchant_id", "category_2", "category_3", "installments")
)

KEY_OVERLAPS = f"WITH p AS MATERIALIZED {RAW_PURCHASES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS comparison, count(l.{key}) AS left_keys, count(r.{key}) AS right_keys,
               count(*) FILTER (l.{key} = r.{key}) AS shared_keys
        FROM (SELECT DISTINCT {key} FROM {left}) l
        FULL JOIN (SELECT DISTINCT {key} FROM {right}) r ON l.{key} = r.{key}"""
    for name, key, left, right in (
        (
            "approved_declined",
            "card_id",
            "p WHERE authorized_flag = 'Y'",
            "p WHERE authorized_flag = 'N'",
        ),
        ("hist_new", "card_id", "hist_transactions", "new_transactions"),
        ("cards_purchases", "card_id", "cards", "p"),
        ("merchants_purchases", "merchant_id", "merchants", "p"),
    )
)

CATEGORY_VALUES = " UNION ALL ".join(
    f"""SELECT period, '{name}' AS column_name, {name} IS NULL AS is_null,
               coalesce({name}::VARCHAR, '') AS value_text, count(*) AS row_count
        FROM {RAW_PURCHASES} GROUP BY period, {name}"""
    for name in "authorized_flag category_1 category_2 category_3 installments month_lag".split()
)

EARLIEST_PURCHASES = f"""
    SELECT period,
           (row_number() OVER (PARTITION BY period ORDER BY purchase_date, row_no))::INT AS place,
           row_no, card_id, merchant_id, purchase_date, purchase_amount
    FROM {RAW_PURCHASES}
    QUALIFY place <= 5
"""
