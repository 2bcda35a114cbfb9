"""Exact table profiling for data quality checks."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spendprint.functions.naming import literal
from spendprint.operators.joins import union_tables
from spendprint.session import create_small_dataframe
from spendprint.sources.scratch import materialize


def distinct_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each categorical column's distinct values as ``value_text``, with their ``row_count``.

    Nulls are included and flagged with ``is_null``. Rows are pre-aggregated by value combination,
    so only the few distinct combinations are cast to string and unpivoted.
    """
    combinations = df.groupBy(*by, *columns).agg(F.count("*").alias("_rows"))
    string_df = combinations.withColumns(
        {name: F.col(name).cast("string") for name in columns}
    )
    return (
        string_df.unpivot([*by, "_rows"], list(columns), "column_name", "value")
        .groupBy(
            *by,
            "column_name",
            F.isnull("value").alias("is_null"),
            F.coalesce("value", F.lit("")).alias("value_text"),
        )
        .agg(F.sum("_rows").alias("row_count"))
    )


def column_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and ``distinct_count`` per column and non-empty group.

    Columns of the same type share a scan. This keeps shuffled rows narrow, whereas multiple
    ``count_distinct`` calls in one aggregation would give each row a field for every column.
    """
    dtypes = dict(df.dtypes)
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[dtypes[name]].append(name)
    value_counts = union_tables(
        df.unpivot(list(by), names, "column_name", "value")
        .groupBy(*by, "column_name", "value")
        .agg(F.count("*").alias("row_count"), F.isnull("value").alias("is_null"))
        .drop("value")
        for names in columns_by_type.values()
    )
    return value_counts.groupBy(*by, "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.expr("sum(if(is_null, row_count, 0))").alias("null_count"),
        F.count_if(~F.col("is_null")).alias("distinct_count"),
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's type and row, null and distinct counts, even for an empty table."""
    schema_df = create_small_dataframe(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    return schema_df.join(column_counts(df, df.columns), "column_name", "left").fillna(
        0
    )


def compare_cardinality(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Count each column's distinct values separately for labelled and unlabelled rows."""
    counts = column_counts(
        df.withColumn("_labelled", F.isnotnull(label)), columns, ["_labelled"]
    )
    cardinalities = counts.groupBy(F.col("column_name").alias("feature")).agg(
        F.expr("sum(if(_labelled, distinct_count, 0)) AS labelled_distinct"),
        F.expr("sum(if(_labelled, 0, distinct_count)) AS unlabelled_distinct"),
    )
    features_df = create_small_dataframe(
        df.sparkSession, zip(columns), "feature string"
    )
    return features_df.join(cardinalities, "feature", "left").fillna(0)


def count_size_check(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Count ``groups``, groups with nulls (``differing_groups``) and total nulls per column."""
    null_counts = df.groupBy(F.col(key).alias("_key")).agg(
        *(F.count_if(F.isnull(name)).alias(name) for name in columns)
    )
    reports = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("groups"),
            F.count_if(F.col(name) > 0).alias("differing_groups"),
            F.coalesce(F.sum(name), F.lit(0)).alias("missing_values"),
        )
        for name in columns
    ]
    return null_counts.agg(F.array(*reports).alias("reports")).select(
        F.inline("reports")
    )


def key_overlap(
    df: DataFrame, key: str, comparisons: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Compute the sizes of pairs of key sets and their intersections in a single shuffle.

    Each comparison is a pair of SQL conditions. A key belongs to a set if any of its rows matches
    the condition. Null keys are excluded.
    """
    conditions = dict.fromkeys(
        condition for pair in comparisons.values() for condition in pair
    )
    flags = {condition: f"_set{index}" for index, condition in enumerate(conditions)}
    membership = (
        df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(
            *(
                F.expr(f"bool_or({condition}) AS {name}")
                for condition, name in flags.items()
            )
        )
    )
    reports = [
        F.struct(
            F.lit(name).alias("comparison"),
            F.count_if(flags[left]).alias("left_keys"),
            F.count_if(flags[right]).alias("right_keys"),
            F.count_if(F.col(flags[left]) & F.col(flags[right])).alias("shared_keys"),
        )
        for name, (left, right) in comparisons.items()
    ]
    return membership.agg(F.array(*reports).alias("reports")).select(
        F.inline("reports")
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Compute ``row_count`` per equal-width bin between each column's min and max.

    Empty bins are included. The maximum falls in the last bin, unless the column is constant, in
    which case all values fall in the first. All-null columns produce no rows. Integers are binned
    without rounding error.
    """
    values = materialize(df.unpivot([], list(columns), "column_name", "value").dropna())
    bounds = values.groupBy("column_name").agg(F.min("value"), F.max("value")).collect()
    is_integral = isinstance(values.schema["value"].dataType, IntegralType)

    bin_rows, cases = [], ["WHEN false THEN 0"]
    for name, low, high in bounds:
        edges = [low + index * (high - low) / bins for index in range(bins + 1)]
        bin_rows += [
            (name, index, edges[index], edges[index + 1]) for index in range(bins)
        ]
        if high > low:
            min_sql = literal(low)
            range_sql = literal(high - low)
            index = (
                f"(bigint(value) - {min_sql}) * {bins} DIV {range_sql}"
                if is_integral
                else f"floor((value - {min_sql}) * {bins} / {range_sql})"
            )
            cases.append(
                f"WHEN column_name = {literal(name)} THEN least({index}, {bins - 1})"
            )

    counts = values.groupBy(
        "column_name", F.expr(f"int(CASE {' '.join(cases)} ELSE 0 END)").alias("bin")
    ).agg(F.count("*").alias("row_count"))
    bins_df = create_small_dataframe(
        df.sparkSession,
        bin_rows,
        "column_name string, bin int, bin_from double, bin_to double",
    )
    return bins_df.join(counts, ["column_name", "bin"], "left").fillna(0, "row_count")
