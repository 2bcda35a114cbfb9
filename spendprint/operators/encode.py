"""Encoders that convert categorical columns to numeric features."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendprint.domain import FOLD_COL
from spendprint.functions.codes import indicator
from spendprint.functions.naming import format_level_name, quoted
from spendprint.functions.statistics import build_statistic_sql
from spendprint.operators.joins import lookup_join
from spendprint.operators.levels import (
    FIELD,
    attach_levels,
    attach_stored_levels,
    level_table,
)
from spendprint.operators.ordering import with_position
from spendprint.operators.reshape import discover_levels
from spendprint.sources.scratch import materialize

_TOTALS = ("sums", "counts")


def one_hot(
    df: DataFrame,
    levels: Mapping[str, Iterable | None],
    drop_first_binary: bool = False,
    null_level: bool = False,
) -> DataFrame:
    """Add a 0/1 column ``{column}_{level}`` per level. Unlisted values are encoded as all zeros.

    Levels given as ``None`` are inferred from the data. ``drop_first_binary`` drops the redundant
    first level of two-level columns. Null is a level if listed, or always with ``null_level``.
    """
    indicators = {}
    for column, column_levels in levels.items():
        values = (
            discover_levels(df, column)
            if column_levels is None
            else list(column_levels)
        )
        if drop_first_binary and len(values) == 2:
            values = values[1:]
        if null_level and None not in values:
            values.append(None)
        for value in values:
            name = f"{column}_{format_level_name(value)}"
            if name in indicators or name in df.columns:
                raise ValueError(
                    f"level {value!r} of {column} would repeat the column name {name}"
                )
            indicators[name] = indicator(column, value)
    return df.withColumns(indicators)


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``{column}_code``: the value's zero-based index in the column's sorted distinct values.

    The mapping stays distributed, so columns may have any cardinality. Nulls remain null.
    """
    indexed_df = with_position(level_table(df, columns), [FIELD, *columns], "_position")
    offsets = dict(indexed_df.groupBy(FIELD).agg(F.min("_position")).collect())
    offset = F.array(*(F.lit(offsets.get(index, 0)) for index in range(len(columns))))[
        F.col(FIELD)
    ]
    codes_df = indexed_df.withColumn("code", F.col("_position") - offset)
    return attach_levels(df, codes_df, columns, ["code"])


def frequency_rank(
    df: DataFrame, columns: Sequence[str], name: str = "rank"
) -> DataFrame:
    """Add ``{column}_{name}``: the rank of the row's value by descending frequency.

    Ties share their average rank, so counts of 5, 3, 3 and 1 rank 1, 2.5, 2.5 and 4.
    """
    return attach_levels(df, ranked_levels(df, columns, name), columns, [name])


def ranked_levels(
    df: DataFrame, columns: Sequence[str], name: str, *others: Column
) -> DataFrame:
    """Build a level table with each level's `frequency_rank` as ``name``, plus other aggregates."""
    counts_df = materialize(
        level_table(df, columns, F.count("*").alias("_rows"), *others)
    )
    # A rank depends only on the count, and n rows have fewer than sqrt(2n) distinct counts.
    ties_df = counts_df.groupBy(FIELD, "_rows").agg(F.count("*").alias("_ties"))
    max_rank = F.sum("_ties").over(Window.partitionBy(FIELD).orderBy(F.desc("_rows")))
    ranks_df = ties_df.select(
        FIELD, "_rows", (max_rank - (F.col("_ties") - 1) / 2).alias(name)
    )
    return lookup_join(counts_df, ranks_df, [FIELD, "_rows"])


def with_level_stats(
    df: DataFrame, columns: Sequence[str], value_col: str, stats: Sequence[str]
) -> DataFrame:
    """Add ``{column}_{statistic}``: that statistic of ``value_col`` over rows of the same level."""
    aggregates = [
        F.expr(build_statistic_sql(stat, quoted(value_col))).alias(stat)
        for stat in stats
    ]
    return attach_levels(df, level_table(df, columns, *aggregates), columns, stats)


def label_totals(
    df: DataFrame, columns: Sequence[str], label: str, folds: int = 0
) -> DataFrame:
    """Build a level table with arrays of the label ``sums`` and ``counts`` for each level.

    Element 0 covers all labelled rows, and element ``f`` covers those outside fold ``f``.
    """
    label_sql = quoted(label)
    label_exprs = [
        label_sql,
        *(
            f"if({FOLD_COL} <=> {fold}, NULL, {label_sql})"
            for fold in range(1, folds + 1)
        ),
    ]
    totals = [
        F.expr(
            f"array({', '.join(build_statistic_sql(stat, expr) for expr in label_exprs)}) AS {stat}s"
        )
        for stat in ("sum", "count")
    ]
    return level_table(df, columns, *totals)


def with_label_totals(
    df: DataFrame, columns: Sequence[str], label: str, folds: int
) -> DataFrame:
    """Add the `label_totals` for each row's levels as ``{column}_sums`` and ``{column}_counts``."""
    return attach_levels(df, label_totals(df, columns, label, folds), columns, _TOTALS)


def target_encode(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    folds: int = 0,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Add ``{column}_{label}_mean`` and ``_sum`` over the labelled rows of the same level.

    By default a row's own label is included. Pass the number of ``folds`` in the ``fold`` column
    for out-of-fold encoding; rows without a fold use all folds. Pass ``totals`` to encode with the
    materialized `label_totals` of another dataset instead.
    """
    if totals is None:
        totals = materialize(label_totals(df, columns, label, folds))
    fold_index = F.coalesce(FOLD_COL, F.lit(0)) if folds else F.lit(0)
    encoded_cols = []
    for column in columns:
        total, count = (F.col(f"{column}_{suffix}")[fold_index] for suffix in _TOTALS)
        encoded_cols.append(F.try_divide(total, count).alias(f"{column}_{label}_mean"))
        encoded_cols.append(total.alias(f"{column}_{label}_sum"))
    return attach_stored_levels(df, totals, columns, _TOTALS).select(
        *df.columns, *encoded_cols
    )


def cooccurrence_grid(
    df: DataFrame, columns: Sequence[str], count: str = "rows"
) -> DataFrame:
    """Count rows per combination of levels and add ``num``, the ``log1p`` of the count.

    Every observed combination of the leading columns is crossed with all levels of the last column
    and missing counts are zero-filled, so that a model also learns which levels never co-occur.
    """
    *leading_cols, last_col = columns
    counts_df = materialize(
        df.dropna(subset=list(columns)).groupBy(*columns).agg(F.count("*").alias(count))
    )
    levels_df = with_position(
        counts_df.select(last_col).distinct(), [last_col], "_slot"
    )
    level_indexes = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.lit(levels_df.count() - 1))
    )
    prefixes_df = counts_df.select(*leading_cols).distinct()
    grid_df = lookup_join(
        prefixes_df.withColumn("_slot", level_indexes), levels_df, ["_slot"]
    )
    return (
        counts_df.unionByName(grid_df.select(*columns, F.lit(0).alias(count)))
        .groupBy(*columns)
        .agg(F.sum(count).alias(count))
        .withColumn("num", F.log1p(count))
    )
