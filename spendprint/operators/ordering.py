"""Global row numbering and top-N selection without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendprint.sources.scratch import materialize


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str = "position",
    weight: str | None = None,
) -> DataFrame:
    """Add a zero-based global row number or, with ``weight``, the total weight of preceding rows.

    ``order_by`` must uniquely identify each row. Rows are range-partitioned and numbered within
    each partition, so only one total per partition is collected to the driver.
    """
    # Range boundaries are sampled, so materialize the result to keep them the same for both reads.
    ranged = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    row_weight = (F.col(weight) if weight else F.lit(1)).cast("bigint")

    totals = dict(ranged.groupBy("_range").agg(F.sum(row_weight)).collect())
    max_partition_id = max(totals, default=0)
    offsets = accumulate((totals.get(i, 0) for i in range(max_partition_id)), initial=0)
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )

    window = Window.partitionBy("_range").orderBy(*order_by)
    cumsum = F.sum(row_weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Hash partitioning on the range ID would give some tasks several ranges and leave a third idle.
    repartitioned = ranged.repartitionById(max_partition_id + 1, "_range")
    return repartitioned.withColumn(
        output_col, partition_offset + cumsum - row_weight
    ).drop("_range")


def top_n_rows(
    df: DataFrame, order_by: Sequence[str], n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows in ascending order, nulls last, ranked from 1.

    Each task keeps only its local top N, which avoids a global sort.
    """
    sort_key = F.struct(
        *(part for name in order_by for part in (F.isnull(name), F.col(name)))
    )
    top_rows = df.orderBy(*map(F.asc_nulls_last, order_by)).limit(n)
    ranked = top_rows.agg(
        F.sort_array(
            F.collect_list(F.struct(sort_key, F.struct("*").alias("row")))
        ).alias("rows")
    )
    return ranked.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).alias(rank_col), "col.row.*"
    )
