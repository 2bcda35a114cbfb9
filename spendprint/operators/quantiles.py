"""Exact quantiles per group, for groups of any size.

Groups within the session's row limit are sorted in memory. Skewed groups are reduced to value
counts, which are ranked across multiple tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.functions.naming import quoted
from spendprint.functions.rowwise import double_array
from spendprint.operators.joins import lookup_join
from spendprint.operators.ordering import with_position
from spendprint.operators.skew import Groups
from spendprint.sources.scratch import materialize


def group_quantiles(
    groups: Groups, columns: Sequence[str], probs: Sequence[float]
) -> DataFrame:
    """Compute an array of linearly interpolated quantiles at ``probs`` per group and column.

    Null values are ignored, and keys must not be null. Groups with only nulls may be omitted.
    """
    return groups.by_size(
        gathered=lambda df: _quantiles_by_sorting(df, groups.keys, columns, probs),
        distributed=lambda df: _quantiles_by_ranking(df, groups.keys, columns, probs),
    )


def _quantiles_by_sorting(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], probs: Sequence[float]
) -> DataFrame:
    def quantile_sql(sorted_array: str, prob: float) -> str:
        rank = _quantile_rank_sql(prob, f"size({sorted_array})")
        lower, upper = (
            f"get({sorted_array}, int({func}({rank})))" for func in ("floor", "ceil")
        )
        return _interpolate_sql(lower, upper, rank)

    sorted_arrays = df.groupBy(*keys).agg(
        *(
            F.expr(f"sort_array(collect_list(double({x}))) AS {x}")
            for x in map(quoted, columns)
        )
    )
    return sorted_arrays.selectExpr(
        *map(quoted, keys),
        *(
            f"array({', '.join(quantile_sql(name, prob) for prob in probs)}) AS {name}"
            for name in map(quoted, columns)
        ),
    )


def _quantiles_by_ranking(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], probs: Sequence[float]
) -> DataFrame:
    series_keys = [*keys, "_column"]
    value_counts = (
        df.select(*keys, F.posexplode(double_array(columns)).alias("_column", "_value"))
        .filter("_value IS NOT NULL")
        .groupBy(*series_keys, "_value")
        .agg(F.count("*").alias("_copies"))
    )
    ranked = with_position(
        value_counts, [*series_keys, "_value"], "_position", weight="_copies"
    )
    series_ranges = ranked.groupBy(*series_keys).agg(
        F.min("_position").alias("_start"), F.sum("_copies").alias("_size")
    )

    def quantile_sql(prob: float) -> str:
        rank = _quantile_rank_sql(prob, "_size")
        lower, upper = (
            f"max(if(_position - _start <= {func}({rank}), _value, NULL))"
            for func in ("floor", "ceil")
        )
        return _interpolate_sql(lower, upper, rank)

    series_quantiles = (
        lookup_join(ranked, materialize(series_ranges), series_keys)
        .groupBy(*series_keys, "_size")
        .agg(
            F.expr(f"array({', '.join(map(quantile_sql, probs))})").alias("_quantiles")
        )
    )
    return series_quantiles.groupBy(*keys).agg(
        *(
            F.expr(f"max(if(_column = {index}, _quantiles, NULL))").alias(name)
            for index, name in enumerate(columns)
        )
    )


def _quantile_rank_sql(prob: float, size: str) -> str:
    return f"({float(prob)!r}D * ({size} - 1))"


def _interpolate_sql(lower: str, upper: str, rank: str) -> str:
    return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"
