"""Per-level statistics for multiple categorical columns, computed in one scan and joined back.

A level table has one row per distinct value of each column. ``_field`` is the column's index in the
list, that column holds the value in its original type, and the other categorical columns are null.
"""

from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendprint.operators.joins import lookup_join, estimate_row_bytes
from spendprint.session import BROADCAST_BYTES, limit
from spendprint.sources.scratch import materialize

FIELD = "_field"


def level_table(
    df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` for every non-null level of every column."""
    field_index = F.coalesce(
        *(F.when(F.grouping(name) == 0, i) for i, name in enumerate(columns))
    )
    grouped = df.groupingSets([[name] for name in columns], *columns)
    return grouped.agg(field_index.alias(FIELD), *aggregates).dropna(
        "all", subset=list(columns)
    )


def attach_levels(
    df: DataFrame,
    levels_df: DataFrame,
    columns: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Materialize a level table and join it onto ``df`` using `attach_stored_levels`."""
    materialized_df = materialize(levels_df.select(FIELD, *columns, *value_cols))
    return attach_stored_levels(df, materialized_df, columns, value_cols)


def attach_stored_levels(
    df: DataFrame,
    levels_df: DataFrame,
    columns: Sequence[str],
    value_cols: Sequence[str],
    subset: Collection[str] | None = None,
    repartition_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add ``{column}_{value}`` by joining on each column's level; null for unknown levels.

    Each column's lookup is sized separately, so a low-cardinality column such as region is
    broadcast even if another, such as merchant, is too large. ``subset`` limits the columns joined.
    ``repartition_fn`` runs after the last shuffle join, before the broadcast joins widen the rows.
    """
    row_bytes = F.array(
        *(
            estimate_row_bytes(levels_df.select(column, *value_cols))
            for column in columns
        )
    )
    lookup_bytes = dict(
        levels_df.groupBy(FIELD).agg(F.sum(row_bytes[F.col(FIELD)])).collect()
    )

    def join_levels(fact_df: DataFrame, index: int) -> DataFrame:
        column = columns[index]
        dim_df = levels_df.filter(F.col(FIELD) == index).select(
            column, *(F.col(value).alias(f"{column}_{value}") for value in value_cols)
        )
        return lookup_join(fact_df, dim_df, [column], lookup_bytes.get(index, 0))

    join_order = [
        index
        for index, column in enumerate(columns)
        if subset is None or column in subset
    ]
    # Join the largest lookup first, so that any shuffle happens while the rows are still narrow.
    join_order.sort(key=lambda index: -lookup_bytes.get(index, 0))
    broadcast_threshold = limit(df.sparkSession, BROADCAST_BYTES)
    num_shuffles = sum(
        lookup_bytes.get(index, 0) > broadcast_threshold for index in join_order
    )
    return reduce(
        join_levels,
        join_order[num_shuffles:],
        repartition_fn(reduce(join_levels, join_order[:num_shuffles], df)),
    )
