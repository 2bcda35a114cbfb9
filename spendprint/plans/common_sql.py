"""SQL fragments shared by the DuckDB queries that reproduce the jobs' results."""

from collections.abc import Iterable

RAW_PURCHASES = """(
    SELECT 'hist' AS period, * FROM hist_transactions
    UNION ALL SELECT 'new', * FROM new_transactions
)"""

PURCHASES = f"""(
    SELECT * REPLACE (
               coalesce(merchant_id, 'M_0') AS merchant_id,
               coalesce(category_2, 1) AS category_2,
               coalesce(category_3, 'A') AS category_3),
           round_even((purchase_amount / 0.00150265118e0 + 497.06e0) * 100, 0) / 100 AS money,
           ln(1 + (purchase_amount - min(purchase_amount) OVER (PARTITION BY period)))
               AS log_amount,
           date_trunc('month', purchase_date)::DATE AS month_start
    FROM {RAW_PURCHASES}
    WHERE period = 'new' OR purchase_amount < 6000000
)"""

HISTORY = f"(SELECT * FROM {PURCHASES} WHERE period = 'hist')"

CALENDAR = """
    year(purchase_date)::INT AS year, quarter(purchase_date)::INT AS quarter,
    month(purchase_date)::INT AS month, day(purchase_date)::INT AS day,
    hour(purchase_date)::INT AS hour, week(purchase_date)::INT AS weekofyear,
    (isodow(purchase_date) - 1)::INT AS weekday, (isodow(purchase_date) > 5)::INT AS weekend
"""

_STATISTICS = {
    "size": "count(*)",
    "count": "count({x})",
    "nunique": "count(DISTINCT {x})",
    "sum": "coalesce(fsum({x}), 0)",
    "intsum": "coalesce(sum({x}), 0)::BIGINT",
    "min": "min({x})",
    "max": "max({x})",
    "mean": "avg({x})",
    "std": "stddev_samp({x})",
    "var": "var_samp({x})",
    "median": "quantile_cont({x}::DOUBLE, 0.5)",
    "iqr": "quantile_cont({x}::DOUBLE, 0.75) - quantile_cont({x}::DOUBLE, 0.25)",
    "skew": """CASE WHEN count({x}) < 3 THEN NULL WHEN {flat} THEN 0
               WHEN abs(skewness({x}_z)) < 1e-9 THEN 0 ELSE skewness({x}_z) END""",
    "kurt": """CASE WHEN count({x}) < 4 THEN NULL WHEN {flat} THEN 0
               WHEN abs(kurtosis({x}_z)) < 1e-9 THEN 0 ELSE kurtosis({x}_z) END""",
}


def format_each(template: str, values: Iterable[object]) -> str:
    """Format the template with each value and join the results with commas."""
    return ", ".join(template.format(value) for value in values)


def map_codes_sql(column: str, **mapping: int) -> str:
    """Build a CASE expression that maps labels to integer codes and unmapped values to null."""
    cases = " ".join(f"WHEN '{label}' THEN {code}" for label, code in mapping.items())
    return f"CASE {column} {cases} END"


def group_by_sql(
    source: str, keys: str, flat: str = "stddev_samp({x}) < 1e-9", **spec: str
) -> str:
    """Build a subquery with ``{column}_{statistic}`` for each column's space-separated statistics.

    ``intsum`` is the integer variant of ``sum``. DuckDB computes skewness and kurtosis from power
    sums, so their inputs are standardised for numerical stability.
    """
    agg_exprs, input_exprs = [], ["*"]
    for column, stats in spec.items():
        for stat in stats.split():
            expr = _STATISTICS[stat].format(x=column, flat=flat.format(x=column))
            agg_exprs.append(f"{expr} AS {column}_{stat.removeprefix('int')}")
        if "skew" in stats:
            stddev = f"nullif(stddev_pop({column}) OVER g, 0)"
            input_exprs.append(
                f"({column} - avg({column}) OVER g) / {stddev} AS {column}_z"
            )
    return f"""(
        SELECT {keys}, {", ".join(agg_exprs)}
        FROM (SELECT {", ".join(input_exprs)} FROM {source} WINDOW g AS (PARTITION BY {keys}))
        GROUP BY {keys}
    )"""


def profile_values_sql(
    amount: str,
    as_of: str,
    price_divisor: str,
    month_divisor: str,
    sentinels: bool = False,
) -> str:
    """Build a subquery of both periods' purchases with the derived columns a profile aggregates."""
    installments = (
        "installments" if sentinels else "nullif(nullif(installments, -1), 999)"
    )
    return f"""(
        SELECT *,
               (floor((DATE '{as_of}' - purchase_date::DATE) / 30) + month_lag)::INT AS month_diff,
               purchase_amount / nullif({price_divisor}, 0) AS price,
               purchase_amount * month_diff AS duration,
               purchase_amount / nullif({month_divisor}, 0) AS amount_month_ratio,
               {CALENDAR}
        FROM (
            SELECT * REPLACE (
                       {amount} AS purchase_amount,
                       {installments} AS installments,
                       {map_codes_sql("authorized_flag", Y=1, N=0)} AS authorized_flag,
                       {map_codes_sql("category_1", Y=1, N=0)} AS category_1,
                       {map_codes_sql("category_3", A=0, B=1, C=2)} AS category_3),
                   authorized_flag = 'Y' AS approved
            FROM {PURCHASES})
    )"""


def recency_sql(
    as_of: str, span_days: str = "purchase_date_max::DATE - purchase_date_min::DATE"
) -> str:
    """Return the SELECT expressions for a profile's four recency columns."""
    return f"""
        ({span_days})::INT AS purchase_date_diff,
        purchase_date_diff / card_id_count AS purchase_date_average,
        (DATE '{as_of}' - purchase_date_max::DATE)::INT AS purchase_date_uptonow,
        (DATE '{as_of}' - purchase_date_min::DATE)::INT AS purchase_date_uptomin
    """


def narrowing_report_sql(source: str, label: str, columns: Iterable[str]) -> str:
    """Build a query with one row per integer column: its min, max and narrowest safe type."""
    return " UNION ALL ".join(f"""
        SELECT {label}, '{column}' AS column_name,
               min({column})::BIGINT AS min_value, max({column})::BIGINT AS max_value,
               CASE WHEN min_value IS NULL THEN replace(lower(typeof(min({column}))), 'integer', 'int')
                    WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
                    WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
                    WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
                    ELSE 'bigint' END AS stored_type,
               count(*) AS row_count
        FROM {source}""" for column in columns)


MONEY_VALUES = profile_values_sql(
    "money", "2018-05-01", "installments + 1e0", "month_diff + 1"
)

ACTIVATION_GAPS = """
    (h.purchase_date_min::DATE - first_active_month)::INT AS hist_first_buy,
    (h.purchase_date_max::DATE - first_active_month)::INT AS hist_last_buy,
    (n.purchase_date_min::DATE - first_active_month)::INT AS new_first_buy,
    (n.purchase_date_max::DATE - first_active_month)::INT AS new_last_buy
"""
