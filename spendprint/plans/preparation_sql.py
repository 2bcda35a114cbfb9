"""DuckDB SQL equivalents of the cleaning jobs."""

from spendprint.plans.common_sql import PURCHASES, map_codes_sql, format_each

_OUTLIER_STATS = """
    avg(outliers) OVER (PARTITION BY feature_{0}) AS feature_{0}_outliers_mean,
    coalesce(sum(outliers) OVER (PARTITION BY feature_{0}), 0)::BIGINT AS feature_{0}_outliers_sum
"""

PREPARED_CARDS = f"""
    SELECT *, {format_each(_OUTLIER_STATS, (1, 2, 3))}
    FROM (
        SELECT *, (target < -30)::INT AS outliers,
               (DATE '2018-05-01' - first_active_month)::INT AS elapsed_time
        FROM cards)
"""

CLEAN_PURCHASES = f"""
    SELECT * EXCLUDE (money, log_amount, month_start) REPLACE (
               {map_codes_sql("authorized_flag", Y=1, N=0)} AS authorized_flag,
               {map_codes_sql("category_1", Y=1, N=0)} AS category_1,
               {map_codes_sql("category_3", A=0, B=1, C=2)} AS category_3,
               trunc(category_2)::INT AS category_2)
    FROM {PURCHASES}
"""

_MERCHANT_DOUBLES = [
    "numerical_1",
    "numerical_2",
    *(
        f"avg_{metric}_lag{months}"
        for metric in ("sales", "purchases")
        for months in (3, 6, 12)
    ),
]
_GRADE = (
    map_codes_sql("most_recent_{0}_range", A=5, B=4, C=3, D=2, E=1)
    + " AS most_recent_{0}_range"
)

CLEAN_MERCHANTS = f"""
    SELECT * REPLACE (
               {map_codes_sql("category_1", Y=1, N=0)} AS category_1,
               {map_codes_sql("category_4", Y=1, N=0)} AS category_4,
               {format_each(_GRADE, ("sales", "purchases"))},
               {format_each("CASE WHEN isfinite({0}) THEN {0} END AS {0}", _MERCHANT_DOUBLES)})
    FROM merchants
"""

DEDUPLICATED_MERCHANTS = f"""(
    SELECT * FROM ({CLEAN_MERCHANTS})
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY row_no) = 1
)"""
