"""DuckDB SQL equivalents of the training matrix and the jobs that read it."""

from spendprint.plans import blocks_sql
from spendprint.plans.card_features_sql import FIRST_PRINCIPAL_COMPONENT
from spendprint.plans.common_sql import ACTIVATION_GAPS, format_each
from spendprint.plans.preparation_sql import PREPARED_CARDS

_CROSS_PERIOD_SUM = (
    "h.purchase_amount_{0} + n.purchase_amount_{0} AS purchase_amount_{0}"
)

CROSS_PERIOD_FEATURES = f"""
    WITH profile AS MATERIALIZED (
        SELECT *, card_id_count * purchase_amount_sum / nullif(month_diff_mean, 0) AS clv
        FROM ({blocks_sql.CARD_PROFILE}))
    SELECT cards.card_id, {ACTIVATION_GAPS},
           {format_each("epoch(h.purchase_date_{0}) AS hist_purchase_date_{0}", ("min", "max"))},
           {format_each("epoch(n.purchase_date_{0}) AS new_purchase_date_{0}", ("min", "max"))},
           h.card_id_count + n.card_id_count AS card_id_cnt_total,
           h.purchase_amount_sum + n.purchase_amount_sum AS purchase_amount_total,
           {format_each(_CROSS_PERIOD_SUM, ("mean", "max", "min"))},
           h.clv AS sum_hist_clv, n.clv AS sum_new_clv, n.clv / nullif(h.clv, 0) AS sum_clv_ratio
    FROM cards
    LEFT JOIN profile h ON h.card_id = cards.card_id AND h.period = 'hist'
    LEFT JOIN profile n ON n.card_id = cards.card_id AND n.period = 'new'
"""

_REPLACE_WITH_EPOCH_SECONDS = f"REPLACE ({format_each('epoch(purchase_date_{0}) AS purchase_date_{0}', ('min', 'max'))})"
_TIMESTAMP_COLUMNS = format_each(
    "{0}_purchase_date_min, {0}_purchase_date_max", ("hist", "new")
)
_PER_PERIOD = (
    f"SELECT * {_REPLACE_WITH_EPOCH_SECONDS} FROM ({blocks_sql.STORED_CARD_PROFILE})",
    blocks_sql.HOLIDAY_SHARES,
    blocks_sql.CATEGORY_SHARES,
    blocks_sql.AMOUNT_MEAN_ENCODING,
    blocks_sql.INSTALLMENT_EXCEPTIONS,
    blocks_sql.FREQUENCY_RANK_ENCODING,
    blocks_sql.UNKNOWN_ID_STATS,
)
_HIST_ONLY = (
    blocks_sql.AMOUNT_BY_LAG,
    blocks_sql.AMOUNT_BY_INSTALLMENTS,
    blocks_sql.ACTIVITY_BY_AGE,
)

# (feature prefix, query) pairs. Each query returns card_id and feature columns.
_SOURCES = [
    (
        "",
        f"SELECT * EXCLUDE (first_active_month, target, outliers) FROM ({PREPARED_CARDS})",
    ),
    ("", blocks_sql.MERCHANT_SCORES),
    ("", FIRST_PRINCIPAL_COMPONENT),
    ("", f"SELECT * EXCLUDE ({_TIMESTAMP_COLUMNS}) FROM ({CROSS_PERIOD_FEATURES})"),
    *(
        (
            f"{period}_",
            f"SELECT * EXCLUDE (period) FROM ({block}) WHERE period = '{period}'",
        )
        for block in _PER_PERIOD
        for period in ("hist", "new")
    ),
    *(
        (
            prefix,
            f"""SELECT * EXCLUDE (approved) {_REPLACE_WITH_EPOCH_SECONDS}
                FROM ({blocks_sql.STORED_PROFILE_BY_AUTHORIZATION}) WHERE {condition}""",
        )
        for prefix, condition in (
            ("y_hist_auth_", "approved"),
            ("n_hist_auth_", "NOT approved"),
        )
    ),
    *(
        ("", f"SELECT card_id, COLUMNS('^hist_') FROM ({block})")
        for block in _HIST_ONLY
    ),
]

_CELLS = " UNION ALL ".join(f"""
    SELECT card_id, '{prefix}' || name AS feature_name, feature_value
    FROM (
        SELECT card_id, COLUMNS(* EXCLUDE (card_id))::DOUBLE
        FROM (SELECT * FROM (SELECT card_id FROM cards) LEFT JOIN ({source}) USING (card_id))
    ) UNPIVOT INCLUDE NULLS (feature_value FOR name IN (COLUMNS(* EXCLUDE (card_id))))
    """ for prefix, source in _SOURCES)

TRAINING_MATRIX = f"""
    WITH cells AS MATERIALIZED (
        SELECT * FROM ({_CELLS})
        WHERE feature_name NOT IN ('new_mothers_day_2017_mean', 'new_valentine_day_2017_mean'))
    SELECT card_id, first_active_month, target, (target < -30)::INT AS outliers,
           feature_name, feature_value
    FROM cards JOIN (
        SELECT * FROM cells
        UNION ALL
        SELECT card_id, 'nans', count(*) - count(feature_value) FROM cells GROUP BY card_id
    ) USING (card_id)
"""

MANIFEST_FEATURES = f"""
    WITH matrix AS ({TRAINING_MATRIX}),
    listed AS (
        SELECT feature_name, min(line_no) AS line_no
        FROM feature_manifests WHERE manifest = 'main' GROUP BY feature_name)
    SELECT card_id, target IS NOT NULL AS labelled,
           (row_number() OVER (PARTITION BY card_id ORDER BY line_no) - 1)::INT AS slot,
           feature_name, feature_value
    FROM matrix JOIN listed USING (feature_name)
"""

DUPLICATE_FEATURES = f"""
    WITH contents AS (
        SELECT feature_name, count(feature_value) = count(*) AS strict,
               list(round(feature_value, 6) + 0 ORDER BY card_id) AS content
        FROM ({TRAINING_MATRIX}) WHERE target IS NULL GROUP BY feature_name)
    SELECT feature_name AS column_name, min(feature_name) OVER (PARTITION BY content) AS same_as,
           strict
    FROM contents
    QUALIFY column_name <> same_as
"""
