"""Joins and unions for many-to-one lookups and for combining keyed tables."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, DataType, StringType

from spendprint.functions.naming import quoted
from spendprint.operators.skew import (
    find_skewed_groups,
    group_hash,
    clear_key_order,
    max_unlisted_group_size,
)
from spendprint.session import (
    BROADCAST_BYTES,
    GROUP_ROWS,
    limit,
    get_shuffle_partitions,
    create_small_dataframe,
)

_ROW_OVERHEAD_BYTES = 16
_MAX_CHAINED_JOIN_TABLES = 3
# A Bloom filter with this many words has a false positive rate of about 2% at three million keys.
_FILTER_WORDS = 1 << 19


def lookup_join(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str], size: int | None = None
) -> DataFrame:
    """Left-join a dimension with one row per key onto a fact table whose keys may be skewed.

    The dimension is broadcast only if its estimated size is within the broadcast threshold; pass
    ``size`` in bytes if already known. Otherwise both sides are shuffled, and each skewed key is
    salted in proportion to its row count.
    """
    size = estimate_table_bytes(dim_df) if size is None else size
    if size <= limit(fact_df.sparkSession, BROADCAST_BYTES):
        return fact_df.join(F.broadcast(dim_df), list(keys), "left")
    return shuffle_lookup_join(fact_df, dim_df, keys)


def shuffle_lookup_join(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a `lookup_join` without broadcasting, for a dimension about as large as the facts."""
    spark = fact_df.sparkSession
    fact_df = clear_key_order(fact_df)
    skewed_groups = find_skewed_groups(fact_df, keys)
    if not skewed_groups:
        return fact_df.join(dim_df, list(keys), "left")
    if fact_df.select(*keys).dtypes != dim_df.select(*keys).dtypes:
        raise TypeError(
            f"{', '.join(keys)} must have the same types on both sides of a lookup"
        )

    rows_per_task = limit(spark, GROUP_ROWS)
    max_salts = 4 * get_shuffle_partitions(spark)

    def get_salt_count(row_count: int) -> int:
        return min(max(-(-row_count // rows_per_task), 1), max_salts)

    salt_counts = (
        (group, get_salt_count(row_count)) for group, row_count in skewed_groups.items()
    )
    salt_counts_df = create_small_dataframe(
        spark, salt_counts, "_group bigint, _pieces int"
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            F.broadcast(salt_counts_df), group_hash(keys) == F.col("_group"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_group", "_pieces")

    salt_count = F.coalesce(
        "_pieces", F.lit(get_salt_count(max_unlisted_group_size(skewed_groups)))
    )
    # Unlike a random salt, the partition ID stays the same when a failed task is retried.
    salted_fact_df = add_salt(fact_df, F.pmod(F.spark_partition_id(), salt_count))
    replicated_dim_df = add_salt(
        dim_df, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_fact_df.join(replicated_dim_df, [*keys, "_salt"], "left").drop(
        "_salt"
    )


def inner_lookup_join(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a `lookup_join`, keeping only the fact rows whose key is in the dimension."""
    joined_df = lookup_join(fact_df, dim_df.withColumn("_found", F.lit(True)), keys)
    return joined_df.filter("_found").drop("_found")


def bloom_prefilter(fact_df: DataFrame, dim_df: DataFrame, key: str) -> DataFrame:
    """Keep the fact rows whose key may be in the dimension, without shuffling them.

    Matching rows are never dropped. Only a fixed-size Bloom filter is broadcast, so more keys just
    raise the false positive rate.
    """
    if fact_df.select(key).dtypes != dim_df.select(key).dtypes:
        raise TypeError(f"{key} must have the same type on both sides")
    hash_sql = f"xxhash64({quoted(key)})"
    word_index = F.expr(f"pmod({hash_sql}, {_FILTER_WORDS})")
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    bitmask = F.expr(" | ".join(bit_exprs))
    bloom_df = dim_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return fact_df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a table's estimated size is within the session's broadcast threshold."""
    return estimate_table_bytes(df) <= limit(df.sparkSession, BROADCAST_BYTES)


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate a table's in-memory size in bytes by scanning its rows."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def estimate_row_bytes(df: DataFrame) -> Column:
    """Build an expression that estimates each row's in-memory size in bytes."""
    size_exprs = [
        _value_bytes_sql(quoted(field.name), field.dataType) for field in df.schema
    ]
    return F.expr(" + ".join([f"{_ROW_OVERHEAD_BYTES}L", *size_exprs]))


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by key, keeping the whole row with the lowest ``order``; reduces map-side."""
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), order).alias("_first")
    )
    return deduplicated_df.select(*keys, "_first.*")


def join_blocks(
    base_df: DataFrame,
    blocks: Iterable[DataFrame],
    key: str,
    how: str = "left",
    buckets: int | None = None,
) -> DataFrame:
    """Join tables that each have one row per key. ``how="full"`` keeps the keys from all tables.

    Duplicate column names raise an error. If the blocks are bucketed by the key, pass their number
    of ``buckets`` so that only the base table is shuffled.
    """
    tables = [base_df, *blocks]
    name_counts = Counter(
        name.lower() for table in tables for name in table.columns if name != key
    )
    duplicate_cols = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicate_cols:
        raise ValueError(
            f"columns occur in more than one block: {', '.join(duplicate_cols)}"
        )
    if len(tables) <= _MAX_CHAINED_JOIN_TABLES:
        return reduce(lambda left, right: left.join(right, key, how), tables)

    # Each join copies all accumulated columns. A block packed into a struct takes only one copy.
    packed_dfs = [
        _pack_as_struct(table, key, f"_{index}") for index, table in enumerate(tables)
    ]
    # The base table is narrow, so its files would yield too few partitions for the wide result.
    packed_dfs[0] = packed_dfs[0].repartition(
        buckets or get_shuffle_partitions(base_df.sparkSession), key
    )
    joined_df = reduce(lambda left, right: left.join(right, key, how), packed_dfs)
    return joined_df.select(key, *(f"_{index}.*" for index in range(len(tables))))


def require_unique_key(tables: Mapping[str, DataFrame], key: str) -> None:
    """Raise if any of the named tables has duplicate keys. All are checked in a single job."""
    keys_df = union_with_source(
        {name: table.select(key) for name, table in tables.items()}, "_table"
    )
    duplicates_df = keys_df.groupBy("_table", key).count().filter("count > 1")
    example = duplicates_df.agg(F.min(F.struct("_table", key))).first()[0]
    if example:
        raise ValueError(f"block {example[0]} repeats {key} {example[1]!r}")


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_source(tables: Mapping[object, DataFrame], source_col: str) -> DataFrame:
    """Apply `union_tables`, adding a leading column that identifies each row's source table."""
    return union_tables(
        table.select(F.lit(source).alias(source_col), "*")
        for source, table in tables.items()
    )


def _pack_as_struct(df: DataFrame, key: str, name: str) -> DataFrame:
    fields_sql = ", ".join(quoted(column) for column in df.columns if column != key)
    return df.selectExpr(quoted(key), f"struct({fields_sql}) AS {name}")


def _value_bytes_sql(value: str, kind: DataType) -> str:
    if isinstance(kind, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, AtomicType):
        return "8"
    if isinstance(kind, ArrayType) and _value_bytes_sql(value, kind.elementType) == "8":
        return f"16 + 8 * coalesce(array_size({value}), 0)"
    return f"8 + 8 * coalesce(octet_length(to_json({value})), 0)"
