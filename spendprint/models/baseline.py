"""Baseline model that predicts the mean target of the cards in the same category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendprint.domain import CARD_ID_COL, FOLD_COL, TARGET_COL
from spendprint.models.scoring import PREDICTION, combine_folds
from spendprint.operators.encode import with_label_totals


def level_mean_predictions(
    cards: DataFrame, column: str, n_folds: int, refit: bool = False
) -> DataFrame:
    """Return cross-validated predictions for cards that have a ``fold`` column.

    Each fold's model predicts the out-of-fold mean target for the card's level of ``column``, or
    0 for an unseen level. Unlabelled cards get the mean of the fold models or, with ``refit``, the
    prediction of a single model fitted on all folds.
    """

    def out_of_fold_mean(fold: int) -> Column:
        total, count = (
            F.col(f"{column}_{suffix}")[fold] for suffix in ("sums", "counts")
        )
        return F.coalesce(F.try_divide(total, count), F.lit(0.0))

    prediction = combine_folds(F.array(*map(out_of_fold_mean, range(1, n_folds + 1))))
    if refit:
        prediction = F.when(F.isnull(FOLD_COL), out_of_fold_mean(0)).otherwise(
            prediction
        )
    totals = with_label_totals(cards, [column], TARGET_COL, n_folds)
    return totals.select(
        CARD_ID_COL, TARGET_COL, FOLD_COL, prediction.alias(PREDICTION)
    )
