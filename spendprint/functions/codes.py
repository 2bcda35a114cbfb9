"""Column expressions for categorical codes, sentinel values and labels."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendprint.domain import OUTLIER_THRESHOLD, TARGET_COL


def map_values(column: str, mapping: Mapping[str, int], strict: bool = False) -> Column:
    """Map strings to integers by exact match. Unmapped ones become null, or raise if ``strict``."""
    value = F.col(column)
    cases = [F.when(value == category, code) for category, code in mapping.items()]
    if strict:
        error_message = F.concat(F.lit(f"unknown {column}: "), value)
        cases.append(F.when(value.isNotNull(), F.raise_error(error_message)))
    return F.coalesce(*cases)


def nullify_sentinels(column: str, sentinels: Collection[int]) -> Column:
    """Replace missing-value sentinels with null."""
    return F.when(~F.col(column).isin(*sentinels), F.col(column))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(column) < float("inf"), F.col(column))


def indicator(column: str, level: object) -> Column:
    """Return 1 where the column equals ``level`` and 0 otherwise. ``level`` may be ``None``."""
    return F.col(column).eqNullSafe(level).cast("int")


def outlier_flag(
    label_col: str = TARGET_COL, threshold: float = OUTLIER_THRESHOLD
) -> Column:
    """Return 1 for labels below the threshold, 0 for other labels and null for missing labels."""
    return (F.col(label_col) < threshold).cast("int")


def raw_target(label_col: str = TARGET_COL) -> Column:
    """Convert the log2 loyalty score back to the raw loyalty ratio."""
    return F.pow(F.lit(2.0), F.col(label_col))
