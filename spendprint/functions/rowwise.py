"""Row-wise statistics across columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendprint.functions.naming import quoted


def double_array(columns: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles, preserving nulls."""
    elements_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    return F.expr(f"array({elements_sql})").cast("array<double>")


def null_count(columns: Sequence[str]) -> Column:
    """Count the null values across the columns in each row."""
    null_checks_sql = ", ".join(f"{quoted(name)} IS NULL" for name in columns)
    return F.expr(f"size(array_remove(array({null_checks_sql}), false))")


def row_stats(columns: Sequence[str]) -> dict[str, Column]:
    """Compute the row-wise ``sum``, ``mean``, ``max``, ``min`` and sample ``std``.

    The sum and mean are null if any column is null; the other statistics ignore nulls.
    """
    values = double_array(columns)
    non_null = F.array_compact(values)
    mean = F.try_divide(_array_sum(non_null), F.size(non_null))
    sum_of_squares = _array_sum(F.transform(non_null, lambda x: F.pow(x - mean, 2)))
    return {
        "sum": _array_sum(values),
        "mean": _array_sum(values) / len(columns),
        "max": F.array_max(values),
        "min": F.array_min(values),
        "std": F.when(
            F.size(non_null) > 1, F.sqrt(sum_of_squares / (F.size(non_null) - 1))
        ),
    }


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
