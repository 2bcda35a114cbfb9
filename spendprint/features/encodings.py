"""Mean and frequency-rank encodings of categorical purchase columns, aggregated per card."""

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import functions as F

from spendprint.features.cleaning import PAYMENT_TYPE_COL, REGION_COL
from spendprint.features.shared import SharedPurchases
from spendprint.operators.aggregate import SUM_MEAN_STD
from spendprint.operators.tally import Tally

# Maps each encoded column name to its (categorical column, per-level statistic) pair.
EncodingSpec = Mapping[str, tuple[str, str]]

# Mean purchase amount per category level, across all cards.
MEAN_ENCODING_SPEC: EncodingSpec = {
    "category_2_mean": (REGION_COL, "mean"),
    "category_3_mean": (PAYMENT_TYPE_COL, "mean"),
    **{
        f"{x}_mean": (x, "mean")
        for x in ("subsector_id", "merchant_id", "merchant_category_id")
    },
}
# Frequency rank of each category level.
RANK_ENCODING_SPEC: EncodingSpec = {
    f"{column}_count": (column, "rank")
    for column in (
        "city_id",
        "merchant_category_id",
        "merchant_id",
        "state_id",
        "subsector_id",
    )
}


def level_tally(
    encoded: EncodingSpec, _: SharedPurchases, columns: Collection[str]
) -> Tally:
    """Build the per-card aggregation of encoded purchase values for the requested ``columns``."""
    exprs = {
        name: F.col(f"{column}_{stat}") for name, (column, stat) in encoded.items()
    }
    agg = Tally(exprs, dict.fromkeys(encoded, SUM_MEAN_STD)).only(columns)
    used_encodings = [name for name, stats in agg.spec.items() if stats]
    return replace(
        agg,
        values={x: exprs[x] for x in used_encodings},
        needs=[encoded[x][0] for x in used_encodings],
    )
