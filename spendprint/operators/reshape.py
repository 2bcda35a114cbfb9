"""Pivot and unpivot operators."""

from collections.abc import Callable, Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.functions.naming import format_level_name, literal, quoted
from spendprint.functions.rowwise import double_array
from spendprint.functions.statistics import build_statistic_sql

# Override these aggregates so that empty pivot cells are null rather than 0.
_CELL_AGGREGATES = {"sum": "sum({})", "count": "nullif(count({}), 0)"}


def discover_levels(df: DataFrame, column: str, max_levels: int = 10_000) -> list:
    """Return the sorted distinct non-null values of a pivot column.

    Raises ``ValueError`` above ``max_levels`` values, to guard against pivoting on an ID column.
    """
    rows = df.select(column).dropna().distinct().take(max_levels + 1)
    if len(rows) > max_levels:
        raise ValueError(
            f"{column} has over {max_levels} values, too many to become columns"
        )
    return sorted(level for (level,) in rows)


def pivot(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    stats: Sequence[str],
    levels: Iterable | None = None,
    *,
    name: Callable[[str, object], str] | None = None,
    fill: float | None = None,
) -> DataFrame:
    """Pivot to one row per group, with a column per ``value_col`` statistic and ``pivot_col`` level.

    Columns are named by ``name(statistic, level)``, by default ``{statistic}_{value_col}_{level}``.
    Empty cells and undefined statistics are set to ``fill``. Groups with no rows at the requested
    levels are still included. Passing ``levels`` fixes the schema and saves a scan.

    Conditional aggregation needs one shuffle, whereas `GroupedData.pivot` needs two.
    """
    levels = discover_levels(df, pivot_col) if levels is None else levels
    name = name or (
        lambda stat, level: f"{stat}_{value_col}_{format_level_name(level)}"
    )
    agg_exprs = pivot_cells(
        quoted(pivot_col), quoted(value_col), stats, levels, name, fill
    )
    return df.groupBy(*keys).agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs)
    )


def pivot_cells(
    pivot_expr: str,
    value_expr: str,
    stats: Sequence[str],
    levels: Iterable,
    name: Callable[[str, object], str],
    fill: float | None = None,
) -> list[tuple[str, str]]:
    """Build the name and SQL aggregate of each `pivot` column from two SQL expressions."""
    if "size" in stats:
        raise ValueError("a pivot counts values; use count in place of size")

    def cell_sql(stat: str, level: object) -> str:
        masked = f"if({pivot_expr} <=> {literal(level)}, {value_expr}, NULL)"
        result = (
            _CELL_AGGREGATES[stat].format(masked)
            if stat in _CELL_AGGREGATES
            else build_statistic_sql(stat, masked)
        )
        return result if fill is None else f"coalesce({result}, {literal(fill)})"

    return [
        (name(*stat_level), cell_sql(*stat_level))
        for stat_level in product(stats, levels)
    ]


def pivot_wide(df: DataFrame, key: str, agg_exprs: Iterable[str]) -> DataFrame:
    """Pivot a few rows per key, such as one per month, into one wide row using SQL ``agg_exprs``.

    Repartitions first, since map-side aggregation would widen each shuffled row to hold every
    output column.
    """
    return df.repartition(key).groupBy(key).agg(*map(F.expr, agg_exprs))


def repeat_rows(df: DataFrame, count_col: str, chunk_size: int = 10_000) -> DataFrame:
    """Repeat each row by its positive ``count_col`` value, in chunks to limit array size."""
    chunks = df.withColumn(
        "_left", F.explode(F.sequence(F.col(count_col), F.lit(1), F.lit(-chunk_size)))
    )
    copies = F.array_repeat(F.lit(0), F.least("_left", F.lit(chunk_size)).cast("int"))
    return chunks.withColumn("_copy", F.explode(copies)).drop("_left", "_copy")


def unpivot_features(
    df: DataFrame, ids: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot features to long format with ``slot``, ``feature_name`` and ``feature_value``.

    Exploding a single array scales to hundreds of features, whereas `DataFrame.unpivot` would
    generate a projection for each.
    """
    names = F.expr(f"array({', '.join(map(literal, features))})").cast("array<string>")
    long_df = df.select(
        *ids, F.posexplode(double_array(features)).alias("slot", "feature_value")
    )
    return long_df.select(
        *ids, "slot", names[F.col("slot")].alias("feature_name"), "feature_value"
    )
