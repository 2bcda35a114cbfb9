"""The feature blocks in DuckDB SQL."""

from spendprint.plans.common_sql import (
    HISTORY,
    MONEY_VALUES,
    PURCHASES,
    format_each,
    group_by_sql,
    profile_values_sql,
    recency_sql,
)
from spendprint.plans.preparation_sql import DEDUPLICATED_MERCHANTS

_CALENDAR = ("month", "hour", "weekofyear", "day", "weekday")
_RATIOS = ("price", "duration", "amount_month_ratio")
_DISTRIBUTION_STATS = "sum max min mean std skew"

_PROFILE = {
    **dict.fromkeys(
        ("subsector_id", "merchant_id", "merchant_category_id", "year"), "nunique"
    ),
    **dict.fromkeys(_CALENDAR, "nunique mean min max"),
    "weekend": "mean intsum",
    "purchase_amount": _DISTRIBUTION_STATS,
    "installments": "intsum max min mean std skew",
    "purchase_date": "max min",
    "month_lag": "max min mean std skew",
    "month_diff": "mean std skew",
    "authorized_flag": "intsum mean std skew",
    "category_1": "mean",
    "category_2": "nunique mean std",
    "category_3": "nunique mean std",
    "card_id": "count",
    **dict.fromkeys(_RATIOS, _DISTRIBUTION_STATS),
}
_STORED_ONLY = f"""
    {format_each("{0}_mean", _CALENDAR)},
    {format_each("{0}_mean, {0}_std", ("category_2", "category_3"))},
    {format_each("{0}_std, {0}_skew", ("installments", "month_lag", "month_diff"))},
    {format_each("{0}_sum, {0}_max, {0}_min, {0}_std, {0}_skew", _RATIOS)}
"""

STORED_CARD_PROFILE = f"""
    SELECT *, {recency_sql("2018-05-01")} FROM {group_by_sql(MONEY_VALUES, "period, card_id", **_PROFILE)}
"""
CARD_PROFILE = f"""
    SELECT * EXCLUDE ({_STORED_ONLY}, authorized_flag_std, authorized_flag_skew)
    FROM ({STORED_CARD_PROFILE})
"""

_LOG_VALUES = profile_values_sql(
    "log_amount", "2018-04-30", "installments + 1e0", "month_diff", sentinels=True
)
_LOG_HISTORY = f"(SELECT * FROM {_LOG_VALUES} WHERE period = 'hist')"
STORED_PROFILE_BY_AUTHORIZATION = f"""
    SELECT *, {recency_sql("2018-04-30")}
    FROM {group_by_sql(_LOG_HISTORY, "card_id, approved", **{**_PROFILE, "authorized_flag": ""})}
"""
PROFILE_BY_AUTHORIZATION = f"""
    SELECT * EXCLUDE ({_STORED_ONLY}) FROM ({STORED_PROFILE_BY_AUTHORIZATION})
"""

_PRE_HOLIDAY_SHARE = "avg((floor(epoch(TIMESTAMP '2017-{}' - purchase_date) / 86400) BETWEEN 0 AND 30)::INT)"
HOLIDAY_SHARES = f"""
    SELECT period, card_id,
           CASE period WHEN 'hist' THEN {_PRE_HOLIDAY_SHARE.format("06-04")} END AS mothers_day_2017_mean,
           CASE period WHEN 'hist' THEN {_PRE_HOLIDAY_SHARE.format("06-12")} END AS valentine_day_2017_mean,
           {_PRE_HOLIDAY_SHARE.format("08-13")} AS fathers_day_2017_mean,
           {_PRE_HOLIDAY_SHARE.format("10-12")} AS children_day_2017_mean,
           {_PRE_HOLIDAY_SHARE.format("11-24")} AS black_friday_2017_mean,
           {_PRE_HOLIDAY_SHARE.format("12-25")} AS christmas_day_2017_mean
    FROM {PURCHASES}
    GROUP BY period, card_id
"""


def _summary_stats_sql(exprs: dict[str, str], stats: str) -> str:
    columns = ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())
    source = f"(SELECT period, card_id, {columns} FROM {_PURCHASES_WITH_COUNTS})"
    return f"SELECT * FROM {group_by_sql(source, 'period, card_id', **dict.fromkeys(exprs, stats))}"


def _flag_stats_sql(**conditions: str) -> str:
    flags = {name: f"({condition})::INT" for name, condition in conditions.items()}
    return _summary_stats_sql(flags, "intsum mean std")


_RANK_ENCODED_COLUMNS = (
    "city_id",
    "merchant_category_id",
    "merchant_id",
    "state_id",
    "subsector_id",
)
_MEAN_ENCODED_COLUMNS = (
    "category_2",
    "category_3",
    "subsector_id",
    "merchant_id",
    "merchant_category_id",
)
_PURCHASES_WITH_COUNTS = f"""(
    SELECT *, {format_each("count(*) OVER (PARTITION BY period, {0}) AS {0}_rows", _RANK_ENCODED_COLUMNS)}
    FROM {PURCHASES}
)"""
_AVERAGE_RANK = """
    (dense_rank() OVER (PARTITION BY period ORDER BY {0}_rows DESC, {0})
     + dense_rank() OVER (PARTITION BY period ORDER BY {0}_rows DESC, {0} DESC)) / 2
"""

CATEGORY_SHARES = _flag_stats_sql(
    **{f"category_2_{region}": f"category_2 = {region}" for region in range(1, 6)},
    **{
        f"category_3_{code}": f"category_3 = '{letter}'"
        for code, letter in enumerate("ABC")
    },
)
INSTALLMENT_EXCEPTIONS = _flag_stats_sql(
    installments_m1="installments = -1",
    installments_999="installments = 999",
    installments_exception="installments = -1 OR installments = 999",
)
UNKNOWN_ID_STATS = _flag_stats_sql(
    city_minus_one="city_id = -1",
    merchant_category_minus_one="merchant_category_id = -1",
    subsector_minus_one="subsector_id = -1",
)
AMOUNT_MEAN_ENCODING = _summary_stats_sql(
    {
        f"{name}_mean": f"avg(money) OVER (PARTITION BY period, {name})"
        for name in _MEAN_ENCODED_COLUMNS
    },
    "sum mean std",
)
FREQUENCY_RANK_ENCODING = _summary_stats_sql(
    {f"{name}_count": _AVERAGE_RANK.format(name) for name in _RANK_ENCODED_COLUMNS},
    "sum mean std",
)

_MONTHS = [(2017 + index // 12, index % 12 + 1) for index in range(14)]
_CUMULATIVE_RATE = """
    sum(if(month_start BETWEEN '2017-01-01' AND make_date({0[0]}, {0[1]}, 1), rate, 0))
        AS hist_{0[1]}_{0[0]}_rate
"""
CUMULATIVE_APPROVAL_RATE = f"""
    SELECT card_id, {format_each(_CUMULATIVE_RATE, _MONTHS)}
    FROM (
        SELECT card_id, month_start, avg((authorized_flag = 'Y')::INT) AS rate
        FROM {HISTORY} GROUP BY ALL)
    GROUP BY card_id
    HAVING max(rate) > 0
"""

REPURCHASE_STATS = f"""
    WITH visits AS (
        SELECT card_id, month_start, merchant_id, count(*) AS cnt FROM {HISTORY} GROUP BY ALL),
    months AS (
        SELECT card_id, (DATE '2017-01-01' + to_months(unnest(range(14))::INT))::DATE AS month_start
        FROM (SELECT DISTINCT card_id FROM visits))
    SELECT card_id, year(month_start)::INT AS purchase_year,
           month(month_start)::INT AS purchase_month,
           coalesce(min(cnt), 0) AS cnt_min, coalesce(max(cnt), 0) AS cnt_max,
           coalesce(avg(cnt), 0) AS cnt_mean, coalesce(stddev_samp(cnt), 0) AS cnt_std,
           count(cnt) AS cnt_count
    FROM months LEFT JOIN visits USING (card_id, month_start)
    GROUP BY card_id, month_start
"""


def _trailing_stats_sql(
    period: str, windows: tuple[int, ...], spec: dict[str, str], **options: str
) -> str:
    columns = {
        f"{period}_last_{days}_{name}": (
            f"CASE WHEN age <= {days} THEN {name} END",
            stats,
        )
        for days in windows
        for name, stats in spec.items()
    }
    source = f"""(
        SELECT card_id, DATE '2018-02-28' - purchase_date::DATE AS age,
               {", ".join(f"{expr} AS {name}" for name, (expr, _) in columns.items())}
        FROM {PURCHASES}
        WHERE period = '{period}' AND installments BETWEEN 0 AND 12
    )"""
    agg_spec = {name: stats for name, (_, stats) in columns.items()}
    return group_by_sql(source, "card_id", **options, **agg_spec)


_HIST_TRAILING = {
    "installments": "max mean var skew",
    "purchase_amount": "sum max min mean var skew",
}
HIST_TRAILING_STATS = rf"""
    SELECT card_id, coalesce(COLUMNS('hist_last_.*'), 0) AS "\0"
    FROM {_trailing_stats_sql("hist", (30, 90, 180), _HIST_TRAILING)}
"""

_NEW_TRAILING = {"installments": "mean", "purchase_amount": "sum mean"}
NEW_TRAILING_STATS = (
    f"SELECT * FROM {_trailing_stats_sql('new', (7, 30, 90, 180), _NEW_TRAILING)}"
)

_TRAILING_RATIO_SPEC = {
    "installments": "mean var skew kurt iqr",
    "purchase_amount": "sum max mean var skew kurt iqr",
}
_SAFE_RATIO = (
    "CASE WHEN abs({1}) < 1e-9 THEN 0 ELSE if(abs({0}) < 1e-9, 0, {0}) / {1} END"
)
_TRAILING_RATIO_EXPRS = [
    _SAFE_RATIO.format(
        f"hist_last_{short}_{name}_{stat}", f"hist_last_{long}_{name}_{stat}"
    )
    + f" AS last_{short}by{long}_fraction_{name}_{stat}"
    for short, long in ((60, 180), (60, 360), (180, 540), (360, 540))
    for name, stats in _TRAILING_RATIO_SPEC.items()
    for stat in stats.split()
]
TRAILING_RATIOS = f"""
    SELECT card_id, {", ".join(_TRAILING_RATIO_EXPRS)}
    FROM {_trailing_stats_sql("hist", (60, 180, 360, 540), _TRAILING_RATIO_SPEC, flat="min({x}) = max({x})")}
"""


def _pivot_by_lag_sql(name: str, agg_template: str) -> str:
    agg_exprs = [
        agg_template.format(period=f"period = '{period}'", lag=f"month_lag = {lag}")
        + f" AS {period}_{name}_{str(lag).replace('-', 'm')}"
        for period, lags in (("hist", range(-13, 1)), ("new", (1, 2)))
        for lag in lags
    ]
    return f"SELECT card_id, {', '.join(agg_exprs)} FROM {PURCHASES} GROUP BY card_id"


AMOUNT_BY_LAG = _pivot_by_lag_sql(
    "sum_purchase_amount", "sum(money) FILTER ({period} AND {lag})"
)
PURCHASES_BY_LAG = _pivot_by_lag_sql(
    "count_merchant_id", "nullif(count(*) FILTER ({period} AND {lag}), 0)"
)
INSTALLMENTS_BY_LAG = _pivot_by_lag_sql(
    "mean_installments",
    "if(bool_or({period}), coalesce(avg(installments) FILTER ({period} AND {lag}), 0), NULL)",
)

_BY_INSTALLMENTS = [
    f"""{stat}(money) FILTER (period = '{period}' AND installments = {count})
            AS {period}_{stat}_purchase_amount_inst_{count}"""
    for period, stat in (
        ("hist", "sum"),
        ("new", "min"),
        ("new", "max"),
        ("new", "mean"),
    )
    for count in range(13)
]
AMOUNT_BY_INSTALLMENTS = f"""
    SELECT card_id, {", ".join(_BY_INSTALLMENTS)}
    FROM {PURCHASES} WHERE installments BETWEEN 0 AND 12 GROUP BY card_id
"""

_AGE_BUCKET = (
    "nullif(count(*) FILTER (age BETWEEN {0} AND {0} + 9), 0) AS hist_agg_flag_{0}"
)
ACTIVITY_BY_AGE = f"""
    SELECT card_id, {format_each(_AGE_BUCKET, range(0, 421, 10))}
    FROM (
        SELECT card_id,
               purchase_date::DATE - min(purchase_date::DATE) OVER (PARTITION BY card_id) AS age
        FROM {HISTORY})
    GROUP BY card_id
"""

SPEND_TREND = f"""
    SELECT period, card_id,
           CASE WHEN count(*) = 1 THEN NULL WHEN abs(regr_slope(y, x)) < 1e-9 THEN 0
                ELSE regr_slope(y, x) END AS coef_sum,
           CASE WHEN count(*) = 1 THEN NULL WHEN abs(regr_intercept(y, x)) < 1e-9 THEN 0
                ELSE regr_intercept(y, x) END AS intercept_sum
    FROM (
        SELECT period, card_id, sum(log_amount) AS y,
               row_number() OVER (PARTITION BY period, card_id ORDER BY month_lag) - 1 AS x
        FROM {PURCHASES} GROUP BY period, card_id, month_lag)
    GROUP BY period, card_id
"""


def _merchant_stats_sql(
    purchases: str, keys: str, columns: dict[str, tuple[str, str]]
) -> str:
    source = f"""(
        SELECT {keys}, {", ".join(f"{expr} AS {name}" for name, (expr, _) in columns.items())}
        FROM {purchases} p LEFT JOIN {DEDUPLICATED_MERCHANTS} m USING (merchant_id)
    )"""
    agg_spec = {name: stats for name, (_, stats) in columns.items()}
    return f"SELECT * FROM {group_by_sql(source, keys, **agg_spec)}"


_UNSCALED_NUMERICAL = "round_even(numerical_{0} / 0.009914905e0 + 5.79639e0, 0)"
_SALES_PER_PURCHASE = "avg_sales_lag{0} / nullif(avg_purchases_lag{0} + 1e-9, 0)"
MERCHANT_SCORES = _merchant_stats_sql(
    HISTORY,
    "card_id",
    {
        **{
            f"numerical_{n}": (_UNSCALED_NUMERICAL.format(n), "nunique std min max")
            for n in (1, 2)
        },
        **{
            f"avg_rate_lag{n}": (_SALES_PER_PURCHASE.format(n), "sum std")
            for n in (3, 6, 12)
        },
        **{
            f"active_months_lag{n}": (f"active_months_lag{n}", "intsum std")
            for n in (3, 6, 12)
        },
    },
)

_ZERO_IF_NEW = "if(period = 'new', coalesce(m.{0}, 0), m.{0})"
MERCHANT_ATTRIBUTES = _merchant_stats_sql(
    PURCHASES,
    "period, card_id",
    {
        "numerical_1": (_ZERO_IF_NEW.format("numerical_1"), "sum mean"),
        "numerical_2": (_ZERO_IF_NEW.format("numerical_2"), "sum mean"),
        "category_1": (_ZERO_IF_NEW.format("category_1"), "intsum mean"),
        "category_4": (_ZERO_IF_NEW.format("category_4"), "intsum mean"),
    },
)

_TOTALS = {"avg_sales": "sum", "avg_purchases": "sum", "active_months": "intsum"}
_ACTIVITY = {
    "most_recent_sales_range": "nunique",
    "most_recent_purchases_range": "nunique",
    **{
        f"{measure}_lag{months}": f"nunique {sum_stat} mean std"
        for months in (3, 6, 12)
        for measure, sum_stat in _TOTALS.items()
    },
}
MERCHANT_ACTIVITY = _merchant_stats_sql(
    HISTORY,
    "card_id",
    {f"merchants_{name}": (name, stats) for name, stats in _ACTIVITY.items()},
)
