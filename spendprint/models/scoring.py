"""Combine per-fold predictions into one prediction per card and evaluate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendprint.domain import FOLD_COL, TARGET_COL

PREDICTION = "prediction"


def combine_folds(fold_predictions: Column) -> Column:
    """Reduce an array with one prediction per fold model to a single prediction.

    Rows assigned to a fold get their out-of-fold prediction; all other rows get the mean.
    """
    mean = F.aggregate(fold_predictions, F.lit(0.0), lambda acc, x: acc + x) / F.size(
        fold_predictions
    )
    return F.when(F.isnull(FOLD_COL), mean).otherwise(
        F.element_at(fold_predictions, F.col(FOLD_COL))
    )


def fold_scores(predictions_df: DataFrame, label: str = TARGET_COL) -> DataFrame:
    """Return ``card_count`` and ``rmse`` per fold, plus RMSE mean, std, max and min across folds.

    Folds are weighted equally, and std is the population standard deviation.
    """
    error = F.col(PREDICTION) - F.col(label)
    per_fold_df = (
        predictions_df.filter(F.isnotnull(FOLD_COL))
        .groupBy(FOLD_COL)
        .agg(
            F.count("*").alias("card_count"), F.sqrt(F.avg(error * error)).alias("rmse")
        )
    )
    summary_stats = {"mean": F.avg, "std": F.stddev_pop, "max": F.max, "min": F.min}
    summary_df = per_fold_df.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("folds"),
        *(
            function("rmse").alias(f"rmse_{name}")
            for name, function in summary_stats.items()
        ),
    )
    return summary_df.select(
        F.inline("folds"), *(f"rmse_{name}" for name in summary_stats)
    )
