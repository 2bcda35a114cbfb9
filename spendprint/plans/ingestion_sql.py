"""DuckDB SQL equivalents of the ingestion jobs."""

from spendprint.plans.common_sql import narrowing_report_sql

_INTEGER = "-?[0-9]{1,9}"
_DECIMAL = _INTEGER + r"(\.[0-9]+)?"
_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_PURCHASE_LINE = (
    f"[YN],[^,]+,{_INTEGER},[YN],{_INTEGER},[ABC]?,{_INTEGER},[^,]*,{_INTEGER},"
    f"{_DECIMAL},{_TIME},({_DECIMAL})?,{_INTEGER},{_INTEGER}"
)

_LINES = r"""(
    SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') AS line,
           string_split(line, ',') AS f
    FROM (SELECT DISTINCT * FROM {})
)"""

CHECKED_PURCHASE_LINES = f"""(
    SELECT *,
           line = '' OR starts_with(line, 'authorized_flag,') AS skipped,
           regexp_full_match(line, '{_PURCHASE_LINE}')
               AND coalesce(year(try_cast(f[11] AS TIMESTAMP)) > 0, false) AS accepted
    FROM {_LINES.format("transaction_lines")}
)"""

VALID_PURCHASE_LINES = f"""
    WITH valid AS MATERIALIZED (SELECT * FROM {CHECKED_PURCHASE_LINES} WHERE accepted)
    SELECT file_name, line_no, f[1] AS authorized_flag, f[2] AS card_id, f[3]::BIGINT AS city_id,
           f[4] AS category_1, f[5]::INT AS installments, nullif(f[6], '') AS category_3,
           f[7]::BIGINT AS merchant_category_id, nullif(f[8], '') AS merchant_id,
           f[9]::INT AS month_lag, f[10]::DOUBLE AS purchase_amount,
           f[11]::TIMESTAMP AS purchase_date, nullif(f[12], '')::DOUBLE AS category_2,
           f[13]::BIGINT AS state_id, f[14]::BIGINT AS subsector_id
    FROM valid
"""

VALID_CARD_LINES = rf"""
    WITH lines AS {_LINES.format("card_lines")},
    named AS (
        SELECT l.file_name, l.line_no,
               l.f[list_position(h.f, 'card_id')] AS id,
               l.f[list_position(h.f, 'first_active_month')] AS activated,
               l.f[list_position(h.f, 'feature_1')] AS f1,
               l.f[list_position(h.f, 'feature_2')] AS f2,
               l.f[list_position(h.f, 'feature_3')] AS f3,
               coalesce(l.f[list_position(h.f, 'target')], '') AS score
        FROM lines l JOIN lines h ON h.file_name = l.file_name AND h.line_no = 1
        WHERE l.line <> '' AND l.line <> h.line AND len(l.f) = len(h.f)),
    valid AS MATERIALIZED (
        SELECT * FROM named
        WHERE id <> ''
          AND regexp_full_match(f1 || ',' || f2 || ',' || f3 || ',', '([0-9]{{1,9}},){{3}}')
          AND regexp_full_match(activated, '([0-9]{{4}}-(0[1-9]|1[0-2]))?')
          AND NOT starts_with(activated, '0000')
          AND regexp_full_match(score, '(-?[0-9]+(\.[0-9]+)?)?'))
    SELECT file_name, line_no, id AS card_id,
           (nullif(activated, '') || '-01')::DATE AS first_active_month,
           f1::INT AS feature_1, f2::INT AS feature_2, f3::INT AS feature_3,
           nullif(score, '')::DOUBLE AS target, score <> '' AS labelled
    FROM valid
"""

RELOADED_PURCHASES = """
    SELECT row_no, card_id, merchant_id, category_2, category_3, purchase_amount, purchase_date
    FROM hist_transactions
"""

_PURCHASE_INTEGERS = """
    row_no city_id installments merchant_category_id month_lag state_id subsector_id
"""
_INTEGER_COLUMNS = {
    "cards": "feature_1 feature_2 feature_3",
    "hist_transactions": _PURCHASE_INTEGERS,
    "new_transactions": _PURCHASE_INTEGERS,
    "merchants": """
        row_no merchant_group_id merchant_category_id subsector_id active_months_lag3
        active_months_lag6 active_months_lag12 city_id state_id category_2
    """,
}

NARROWED_INPUT_TYPES = " UNION ALL ".join(
    narrowing_report_sql(table, f"'{table}' AS table_name", columns.split())
    for table, columns in _INTEGER_COLUMNS.items()
)
