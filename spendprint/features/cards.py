"""Features derived from the cards table alone."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.domain import (
    CARD_ID_COL,
    CARD_CATEGORICAL_COLS,
    LAST_PURCHASE_DAY,
    SCORING_DAY,
)
from spendprint.functions.codes import outlier_flag
from spendprint.functions.dates import elapsed_days
from spendprint.functions.rowwise import row_stats
from spendprint.operators.encode import label_totals, target_encode

OUTLIER_ENCODINGS = [
    f"{column}_outliers_{stat}"
    for column in CARD_CATEGORICAL_COLS
    for stat in ("mean", "sum")
]


def add_age_and_outlier_flag(cards: DataFrame, as_of: date = SCORING_DAY) -> DataFrame:
    """Add the ``outliers`` flag and ``elapsed_time``, the card's age in days."""
    return cards.withColumns(
        {
            "outliers": outlier_flag(),
            "elapsed_time": elapsed_days("first_active_month", as_of),
        }
    )


def outlier_totals(cards: DataFrame) -> DataFrame:
    """Count labelled cards and outliers for each level of each categorical card column."""
    return label_totals(
        add_age_and_outlier_flag(cards), CARD_CATEGORICAL_COLS, "outliers"
    )


def prepare_cards(
    cards: DataFrame, as_of: date = SCORING_DAY, totals: DataFrame | None = None
) -> DataFrame:
    """Apply `add_age_and_outlier_flag` and target-encode categories by outlier rate and count.

    The encodings are computed from ``cards`` unless precomputed `outlier_totals` are given.
    """
    return target_encode(
        add_age_and_outlier_flag(cards, as_of),
        CARD_CATEGORICAL_COLS,
        "outliers",
        totals=totals,
    )


def build_tenure_features(
    cards: DataFrame, as_of: date = LAST_PURCHASE_DAY
) -> DataFrame:
    """Compute card age, its products and ratios with category codes, and category outlier rates."""
    age = F.col("elapsed_time").cast("bigint")
    interaction_cols = {
        f"days_{column.replace('_', '')}": F.col(column)
        for column in CARD_CATEGORICAL_COLS
    }
    rate_cols = {
        f"{column}_rate": f"{column}_outliers_mean" for column in CARD_CATEGORICAL_COLS
    }
    rate_stats = row_stats(list(rate_cols.values()))
    return prepare_cards(cards, as_of).select(
        CARD_ID_COL,
        F.quarter("first_active_month").alias("quarter"),
        "elapsed_time",
        *((age * column).alias(name) for name, column in interaction_cols.items()),
        *(
            F.try_divide(column, age).alias(f"{name}_ratio")
            for name, column in interaction_cols.items()
        ),
        *(F.col(encoding).alias(name) for name, encoding in rate_cols.items()),
        *(
            rate_stats[stat].alias(f"feature_{stat}")
            for stat in ("sum", "mean", "max", "min")
        ),
        # This is the standard deviation; the name is kept for compatibility with existing manifests.
        rate_stats["std"].alias("feature_var"),
    )
