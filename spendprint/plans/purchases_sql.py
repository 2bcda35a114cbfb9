"""DuckDB SQL equivalents of the purchase-level jobs."""

from spendprint.plans.common_sql import HISTORY, MONEY_VALUES, PURCHASES, format_each
from spendprint.plans.preparation_sql import DEDUPLICATED_MERCHANTS

PURCHASE_FEATURES = f"""
    SELECT row_no, card_id, money, log_amount, installments,
           year, quarter, month, day, hour, weekofyear, weekday, weekend,
           (DATE '2018-05-01' - purchase_date::DATE)::INT AS age_days,
           month_diff, price, duration, amount_month_ratio,
           (max(age_days) OVER (PARTITION BY card_id) - age_days)::INT AS days_since_first
    FROM {MONEY_VALUES}
    WHERE period = 'hist'
"""

_DETAIL = "coalesce(m.{0}, CASE period WHEN 'new' THEN 0 END)"
_NAMED_DETAIL = _DETAIL + " AS {0}"

ENRICHED_PURCHASES = f"""
    SELECT period, p.row_no, card_id, merchant_id, m.row_no AS merchant_row_no,
           {format_each(_NAMED_DETAIL, ("numerical_1", "avg_sales_lag3", "avg_purchases_lag3"))},
           {_NAMED_DETAIL.format("active_months_lag12")},
           {_DETAIL.format("category_1")} AS merchant_category_1,
           {format_each(_NAMED_DETAIL, ("category_4", "most_recent_sales_range"))}
    FROM {PURCHASES} p LEFT JOIN {DEDUPLICATED_MERCHANTS} m USING (merchant_id)
"""

ONE_HOT_PURCHASES = f"""
    SELECT row_no, card_id,
           {format_each("coalesce(category_2 = {0}, false)::INT AS category_2_{0}", range(1, 6))},
           (category_2 IS NULL)::INT AS category_2_null,
           {format_each("coalesce(category_3 = upper('{0}'), false)::INT AS category_3_{0}", "abc")},
           (category_3 IS NULL)::INT AS category_3_null,
           (authorized_flag = 'Y')::INT AS authorized_flag_y,
           (category_1 = 'Y')::INT AS category_1_y
    FROM hist_transactions
"""

LABEL_ENCODED_PURCHASES = """
    SELECT row_no, card_id,
           dense_rank() OVER (ORDER BY authorized_flag) - 1 AS authorized_flag_code,
           dense_rank() OVER (ORDER BY category_1) - 1 AS category_1_code,
           dense_rank() OVER (ORDER BY coalesce(category_3, 'D')) - 1 AS category_3_code,
           dense_rank() OVER (ORDER BY coalesce(merchant_id, 'M_0')) - 1 AS merchant_id_code
    FROM hist_transactions
"""

_GROUP_STATS = [
    f"{stat}(log_amount) OVER (PARTITION BY {column}) AS {column}_{stat}"
    for column in ("category_2", "category_3", "merchant_id")
    for stat in ("mean", "min", "max", "sum")
]
PURCHASES_WITH_GROUP_STATS = f"""
    SELECT row_no, card_id, log_amount, {", ".join(_GROUP_STATS)} FROM {HISTORY}
"""

_FIELDS = """
    authorized_flag city_id category_1 category_3 merchant_category_id month_lag category_2
    state_id subsector_id
""".split()


def _sparse_rows_sql(*numeric_cols: str) -> str:
    categorical_cols = [name for name in _FIELDS if name not in numeric_cols]
    offset = len(numeric_cols)
    prefix_exprs = [
        "label",
        *(f"'{index}:{index}:' || {name}" for index, name in enumerate(numeric_cols)),
    ]
    return f"""
        WITH counted AS (
            SELECT * REPLACE (nullif(nullif(installments, -1), 999) AS installments)
            FROM {HISTORY}),
        items AS (
            SELECT row_no, trunc(log_amount)::INT AS label,
                   concat_ws(' ', {", ".join(prefix_exprs)}) AS line_start,
                   unnest(range({len(categorical_cols)})) + {offset} AS field,
                   unnest([{format_each("{0}::VARCHAR", categorical_cols)}]) AS level
            FROM counted),
        seen AS (SELECT *, min(row_no) OVER (PARTITION BY field, level) AS first_row FROM items),
        numbered AS (
            SELECT *, dense_rank() OVER (ORDER BY first_row, field) + {offset} AS code FROM seen)
        SELECT row_no, label,
               line_start || ' ' || string_agg(field || ':' || code || ':1', ' ' ORDER BY field)
                   AS sparse_line
        FROM numbered
        GROUP BY row_no, label, line_start
    """


SPARSE_ROWS = _sparse_rows_sql()
SPARSE_ROWS_WITH_NUMBERS = _sparse_rows_sql("installments", "month_lag")
