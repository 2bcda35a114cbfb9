"""Approximate statistics from mergeable sketches, in one scan and without shuffling input rows.

Sketches are merged in two stages so that no task receives one from every input partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendprint.functions.naming import literal, quoted

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_MERGE_TASKS = 64


def approx_profile(df: DataFrame) -> DataFrame:
    """Compute exact ``row_count`` and ``null_count``, plus ``approx_distinct``, for each column."""
    columns = {name: quoted(name) for name in df.columns}
    sketches = [
        f"struct(count({x}) AS n, {_hll_sketch_sql(x)} AS sketch) AS {x}"
        for x in columns.values()
    ]
    reports = [
        f"""struct({literal(name)} AS column_name, sum(_rows) AS row_count,
                   sum(_rows - {x}.n) AS null_count,
                   {_hll_estimate_sql(f"{x}.sketch")} AS approx_distinct)"""
        for name, x in columns.items()
    ]
    return (
        df.selectExpr(*(f"{_hash_sql(x)} AS {x}" for x in columns.values()))
        .groupBy(_merge_bucket())
        .agg(F.count("*").alias("_rows"), *map(F.expr, sketches))
        .agg(F.expr(f"array({', '.join(reports)}) AS reports"))
        .select(F.inline("reports"))
        .fillna(0)
    )


def approx_reach(
    df: DataFrame, segments: Sequence[str], dimension: str, key: str
) -> DataFrame:
    """Compute ``row_count`` and ``approx_distinct`` keys per segment and ``dimension`` value.

    Each segment also gets a subtotal row, in which ``dimension`` is null.
    """
    partial = (
        df.withColumn("_hash", F.expr(_hash_sql(quoted(key))))
        .groupBy(*segments, dimension, _merge_bucket())
        .agg(
            F.count("*").alias("_rows"),
            F.expr(_hll_sketch_sql("_hash")).alias("_sketch"),
        )
    )
    return partial.groupingSets(
        [[*segments, dimension], segments], *segments, dimension
    ).agg(
        F.sum("_rows").alias("row_count"),
        F.expr(_hll_estimate_sql("_sketch")).alias("approx_distinct"),
    )


def approx_quartiles(
    df: DataFrame, keys: Sequence[str], column: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute ``row_count`` and the column's ``_q1``, ``_median``, ``_q3`` and ``_iqr`` per group.

    Each quartile is a value from the group, with a relative rank error of at most ``rank_error``.
    """
    summary = df.groupBy(*keys).agg(
        F.count(column).alias("row_count"),
        F.percentile_approx(column, [0.25, 0.5, 0.75], math.ceil(1 / rank_error)).alias(
            "_q"
        ),
    )
    q1, median, q3 = (F.col("_q")[index] for index in range(3))
    stats = {"q1": q1, "median": median, "q3": q3, "iqr": q3 - q1}
    return summary.select(
        *keys,
        "row_count",
        *(value.alias(f"{column}_{name}") for name, value in stats.items()),
    )


def frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Find heavy hitters: values that occur in at least ``share`` of the ``total`` non-null rows.

    There are no false negatives, and no value with a frequency below ``share - error`` is returned.
    ``approx_count`` is within ``error * total`` of the true count, and ``place`` ranks values by it.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    # A frequent-items sketch tracking k items has a count error below 3.5 / k of the rows. Split
    # the error budget evenly between the sketch and the threshold.
    max_tracked = math.ceil(3.5 / (error / 2))
    max_candidates = math.ceil(1 / (share - error))
    partial = (
        df.filter(F.isnotnull(column))
        .groupBy(_merge_bucket())
        .agg(
            F.count("*").alias("_rows"),
            F.expr(f"approx_top_k_accumulate({quoted(column)}, {max_tracked})").alias(
                "_sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an empty sketch.
    merged = partial.groupBy(F.lit(True)).agg(
        F.sum("_rows").alias("total"),
        F.expr(f"approx_top_k_combine(_sketch, {max_tracked})").alias("_sketch"),
    )
    frequent_items = F.filter(
        F.expr(f"approx_top_k_estimate(_sketch, {max_candidates})"),
        lambda item: item["count"] >= (share - error / 2) * F.col("total"),
    )
    ranked = F.sort_array(
        F.transform(
            frequent_items, lambda item: F.struct(-item["count"], item.alias("entry"))
        )
    )
    return merged.select("total", F.posexplode(ranked)).select(
        F.col("col.entry.item").alias(column),
        (F.col("pos") + 1).alias("place"),
        F.col("col.entry.count").alias("approx_count"),
        "total",
    )


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % _MERGE_TASKS).alias("_task")


def _hash_sql(value: str) -> str:
    # Hash the input because HLL sketches support few types and ignore empty strings.
    return f"if({value} IS NULL, NULL, xxhash64({value}))"


def _hll_sketch_sql(hashes: str) -> str:
    return f"hll_sketch_agg({hashes}, {_HLL_LG_CONFIG_K})"


def _hll_estimate_sql(sketches: str) -> str:
    merged = f"hll_union_agg({sketches})"
    # An unmerged sketch's estimate depends on insertion order. Union it with itself so that the
    # estimate depends only on the set of values.
    return f"hll_sketch_estimate(hll_union({merged}, {merged}))"
