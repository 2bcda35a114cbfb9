"""DuckDB SQL equivalents of the validation jobs that use hash-based folds."""

from spendprint.plans.common_sql import format_each

_FOLDED_CTE = """
    folded AS MATERIALIZED (
        SELECT *, (target < -30)::INT AS outliers,
               CASE WHEN target IS NOT NULL
                    THEN (1 + ('0x' || md5('6:' || card_id)[:8])::BIGINT % 5)::INT END AS fold
        FROM cards)
"""
_OUT_OF_FOLD_TEMPLATE = (
    "FROM folded o WHERE o.feature_{0} = c.feature_{0} AND o.fold IS DISTINCT FROM {1}"
)
_BASELINE = f"(SELECT coalesce(avg(o.target), 0) {_OUT_OF_FOLD_TEMPLATE})"
_OUT_OF_FOLD_CLAUSE = _OUT_OF_FOLD_TEMPLATE.format("{0}", "c.fold")

_ENCODINGS = f"""
    (SELECT avg(o.outliers) {_OUT_OF_FOLD_CLAUSE}) AS feature_{{0}}_outliers_mean,
    (SELECT coalesce(sum(o.outliers), 0)::BIGINT {_OUT_OF_FOLD_CLAUSE}) AS feature_{{0}}_outliers_sum
"""
OUT_OF_FOLD_OUTLIER_ENCODING = f"""
    WITH {_FOLDED_CTE} SELECT card_id, fold, {format_each(_ENCODINGS, (1, 2, 3))} FROM folded c
"""

BASELINE_FOLD_SCORES = f"""
    WITH {_FOLDED_CTE},
    errors AS (
        SELECT fold, {_BASELINE.format(1, "c.fold")} - target AS miss
        FROM folded c WHERE fold IS NOT NULL)
    SELECT *, avg(rmse) OVER () AS rmse_mean, stddev_pop(rmse) OVER () AS rmse_std,
           max(rmse) OVER () AS rmse_max, min(rmse) OVER () AS rmse_min
    FROM (
        SELECT fold, count(*) AS card_count, sqrt(avg(miss * miss)) AS rmse
        FROM errors GROUP BY fold)
"""

_FOLD_PREDICTION_SUM = " + ".join(_BASELINE.format(1, fold) for fold in range(1, 6))
FILLED_TEMPLATE = f"""
    WITH {_FOLDED_CTE}
    SELECT card_id, predicted.target
    FROM prediction_template
    LEFT JOIN (SELECT card_id, ({_FOLD_PREDICTION_SUM}) / 5 AS target FROM folded c WHERE fold IS NULL)
        AS predicted USING (card_id)
"""

STACKED_PREDICTIONS = f"WITH {_FOLDED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{run}' AS run_name, card_id, if(fold IS NULL, 'test', 'oof') AS kind, fold,
               {_BASELINE.format(feature_number, "c.fold")} AS prediction
        FROM folded c"""
    for run, feature_number in (("a", 3), ("b", 2))
)
