"""Grouped statistics from a ``{column: [statistic, ...]}`` specification."""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType

from spendprint.functions.naming import quoted
from spendprint.functions.statistics import (
    MERGEABLE_STATS,
    ZERO_TOLERANCE,
    build_bitmask_distinct_count_sql,
    build_flag_statistic_sql,
    build_statistic_sql,
)
from spendprint.operators.joins import lookup_join
from spendprint.operators.quantiles import group_quantiles
from spendprint.operators.reshape import repeat_rows
from spendprint.operators.skew import Groups
from spendprint.session import tasks_for_passes
from spendprint.sources.scratch import materialize

Spec = Mapping[str, Sequence[str]]

SUM_MEAN_STD = ("sum", "mean", "std")

_QUARTILES = (0.25, 0.5, 0.75)
_FROM_QUARTILES = {"median": "{0}[1]", "iqr": "{0}[2] - {0}[0]"}
STATISTICS = (*MERGEABLE_STATS, "nunique", *_FROM_QUARTILES)

_MAX_BITMAP_SPAN = 512
# In a large table a task sees most groups only once, so partial aggregation would shuffle a full
# aggregation buffer for nearly every row. With this many statistics or more, raw rows are cheaper.
_MANY_STATISTICS = 32
# Row count bounds for tasks that hold an aggregation buffer for nearly every row.
_MIN_TASK_ROWS = 20_000
_MAX_TASK_ROWS = 500_000


def output_names(spec: Spec, prefix: str = "") -> list[str]:
    """Return the column names that `aggregate` produces for a specification, in order."""
    return [
        f"{prefix}{column}_{stat}" for column, stats in spec.items() for stat in stats
    ]


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    spec: Spec,
    prefix: str = "",
    *,
    spans: Mapping[str, int | None] | None = None,
    like: Groups | None = None,
    formulas: Mapping[str, str] | None = None,
    weight: str | None = None,
    flat_below: float = ZERO_TOLERANCE,
    bias: bool = False,
    tiny_groups: bool = False,
) -> DataFrame:
    """Return one row per group, with ``{prefix}{column}_{statistic}`` for each requested statistic.

    Supports the statistics of `build_statistic_sql` plus ``nunique``, ``median`` and ``iqr``. All
    are exact and ignore nulls, and none collects a large group in one task. Rows with a null key
    are dropped.

    Distinct integers in a narrow range are counted with a bitmap to avoid a shuffle. Pass known
    `measure_integer_spans` results as ``spans`` to skip measuring those columns. Similarly, pass
    `Groups` over the same rows as ``like`` to reuse its detected skewed groups.

    ``formulas`` maps extra output columns to SQL aggregates. ``weight`` names a frequency weight
    column: each row counts that many times but is shuffled only once.

    Set ``tiny_groups`` when most groups have only one or two rows. The input is then repartitioned
    into tasks of bounded size, so that none holds a buffer for nearly every row of a large file.
    """
    unknown_stats = {stat for stats in spec.values() for stat in stats} - set(
        STATISTICS
    )
    if unknown_stats:
        raise ValueError(
            f"unknown statistics {sorted(unknown_stats)}; choose from {STATISTICS}"
        )

    valid_df = df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    nunique_cols = _columns_with_stats(spec, ["nunique"])
    spans = dict(spans or {})
    spans.update(
        measure_integer_spans(
            valid_df, [column for column in nunique_cols if column not in spans]
        )
    )
    bitmap_cols = [
        column
        for column in nunique_cols
        if 0 < (spans[column] or 0) <= _MAX_BITMAP_SPAN
    ]

    agg_exprs = []
    distinct_cols = {}
    select_exprs = []
    for column, stats in spec.items():
        value = quoted(column)
        for name in stats:
            output_col = quoted(f"{prefix}{column}_{name}")
            if name in _FROM_QUARTILES:
                select_exprs.append(
                    f"{_FROM_QUARTILES[name].format(value)} AS {output_col}"
                )
                continue
            select_exprs.append(output_col)
            if name != "nunique":
                agg_exprs.append(
                    f"{build_statistic_sql(name, value, flat_below, bias)} AS {output_col}"
                )
            elif column in bitmap_cols:
                agg_exprs.append(
                    f"{build_bitmask_distinct_count_sql(value, spans[column])} AS {output_col}"
                )
            else:
                distinct_cols[output_col] = column

    for name, formula in (formulas or {}).items():
        agg_exprs.append(f"{formula} AS {quoted(name)}")
        select_exprs.append(quoted(name))

    def apply_weight(input_df: DataFrame) -> DataFrame:
        return repeat_rows(input_df, weight) if weight else input_df

    def aggregate_groups(input_df: DataFrame) -> DataFrame:
        return (
            apply_weight(input_df)
            .groupBy(*keys)
            .agg(F.count("*").alias("_rows"), *map(F.expr, agg_exprs))
        )

    groups = Groups(valid_df, keys, like or Groups(apply_weight(valid_df), keys))
    if tiny_groups:
        num_tasks = tasks_for_passes(
            df.sparkSession, valid_df.count(), _MIN_TASK_ROWS, _MAX_TASK_ROWS
        )
        result_df = groups.by_size(aggregate_groups, aggregate_groups, num_tasks)
    else:
        result_df = aggregate_groups(
            groups.clustered() if len(agg_exprs) >= _MANY_STATISTICS else valid_df
        )
    if distinct_cols:
        result_df = result_df.join(
            _distinct_counts(groups, distinct_cols), list(keys), "left"
        )
    if quantile_cols := _columns_with_stats(spec, _FROM_QUARTILES):
        quartiles_df = group_quantiles(
            Groups(apply_weight(valid_df), keys, groups), quantile_cols, _QUARTILES
        )
        result_df = result_df.join(quartiles_df, list(keys), "left")
    return result_df.selectExpr(*map(quoted, keys), *select_exprs)


def measure_integer_spans(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, int | None]:
    """Return each column's span (max - min + 1), or ``None`` if it has non-integer values."""
    spans = dict.fromkeys(columns)
    numeric_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    if numeric_cols:
        extents = df.selectExpr(
            *(extent(quoted(name)) for name in numeric_cols)
        ).first()
        spans.update(zip(numeric_cols, map(span_of, extents), strict=True))
    return spans


def extent(value: str) -> str:
    """Build the SQL aggregate for `span_of`: min, max and whether all values are integers."""
    return f"struct(min({value}), max({value}), every({value} <=> try_cast({value} AS bigint)))"


def span_of(measured: Row) -> int | None:
    """Convert an `extent` result to a span, as defined by `measure_integer_spans`."""
    min_value, max_value, all_integers = measured
    if min_value is None:
        return 1
    return int(max_value) - int(min_value) + 1 if all_integers else None


def flag_stats(
    df: DataFrame,
    keys: Sequence[str],
    flags: Mapping[str, Column],
    stats: Sequence[str] = SUM_MEAN_STD,
) -> DataFrame:
    """Compute per-group ``sum``, ``mean`` and sample ``std`` of conditions (1 if true, else 0)."""
    formulas = {
        f"{x}_{stat}": build_flag_statistic_sql(stat, quoted(x))
        for x in flags
        for stat in stats
    }
    return aggregate(df.withColumns(dict(flags)), keys, {}, formulas=formulas)


def with_group_stats(
    df: DataFrame, keys: Sequence[str], spec: Spec, prefix: str = ""
) -> DataFrame:
    """Join each group's statistics back onto its rows.

    A window function would give the same result, but would sort each group in a single task.
    """
    return lookup_join(df, materialize(aggregate(df, keys, spec, prefix)), keys)


def table_minimum(df: DataFrame, column: str) -> float | None:
    """Return the minimum of a column, or ``None`` if it has no non-null values."""
    return df.agg(F.min(column)).first()[0]


def _distinct_counts(groups: Groups, columns: Mapping[str, str]) -> DataFrame:
    """Count distinct values per group. ``columns`` maps output names to input columns."""

    def build_value_sql(column: str) -> str:
        # Adding zero normalizes -0.0 to 0.0; array_distinct would otherwise count both.
        has_signed_zero = isinstance(
            groups.rows.schema[column].dataType, FractionalType
        )
        return f"{quoted(column)} + 0" if has_signed_zero else quoted(column)

    def count_distinct(df: DataFrame, formula: str = "count(DISTINCT {})") -> DataFrame:
        count_exprs = (
            f"{formula.format(build_value_sql(name))} AS {alias}"
            for alias, name in columns.items()
        )
        return df.groupBy(*groups.keys).agg(*map(F.expr, count_exprs))

    if len(columns) == 1:
        return count_distinct(groups.rows)
    # Spark shuffles a copy of every row per DISTINCT column; small groups can avoid that cost.
    in_memory_sql = "bigint(size(array_distinct(collect_list({}))))"
    return groups.by_size(
        gathered=partial(count_distinct, formula=in_memory_sql),
        distributed=count_distinct,
    )


def _columns_with_stats(spec: Spec, target_stats: Collection[str]) -> list[str]:
    return [
        column
        for column, stats in spec.items()
        if any(stat in target_stats for stat in stats)
    ]
