"""Detect skewed groups that are too large for one task and process them with a separate plan."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spendprint.functions.naming import quoted
from spendprint.session import GROUP_ROWS, limit, run_once
from spendprint.sources.buckets import BucketSpec
from spendprint.sources.scratch import materialize

MAX_LISTED = 20_000

# Expected number of sampled rows for a group at the row limit. A group twice that size is then
# missed with a probability below 1e-14.
_SAMPLES_AT_LIMIT = 100
_KEY_ORDER_FLAG = "in_key_order"

Plan = Callable[[DataFrame], DataFrame]


def group_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the keys. It only routes rows, so collisions cannot affect results."""
    return F.expr(_group_hash_sql(keys))


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return estimated sizes, keyed by group hash, of groups above the session's row limit.

    The estimate only selects a group's plan; both plans process every row. An exact count would
    shuffle all keys, whereas sampling shuffles one in a thousand by default. Only the `MAX_LISTED`
    largest groups are returned, so a result of that size may be truncated.
    """
    return Groups(df, keys).crowded


def in_key_order(
    df: DataFrame, key: str, unique_col: str, like: "Groups | None" = None
) -> DataFrame:
    """Repartition and sort by key before writing, so that each key's rows are co-located on read.

    Skewed keys are salted with ``unique_col`` to spread them across files. The ordering is flagged
    in the key column's metadata, which is persisted with the schema.
    """
    salt = Groups(df, [key], like).salt(F.col(unique_col))
    sorted_df = df.repartition(key, salt).sortWithinPartitions(key)
    return _mark_key_order(sorted_df, key)


def by_key(df: DataFrame, key: str, like: "Groups | None" = None) -> DataFrame:
    """Apply `Groups.clustered` and set the `in_key_order` flag to avoid another shuffle."""
    groups = Groups(df, [key], like)
    return _mark_key_order(groups.clustered(), key)


def clear_key_order(df: DataFrame) -> DataFrame:
    """Clear the `in_key_order` flag on a DataFrame that is about to be shuffled."""
    for column in df.schema:
        if column.metadata.get(_KEY_ORDER_FLAG):
            df = df.withMetadata(
                column.name, {**column.metadata, _KEY_ORDER_FLAG: False}
            )
    return df


class Groups:
    """A DataFrame grouped by key, with lazy, cached skew detection.

    ``like`` reuses the skew detection of another grouping of the same rows by the same keys or a
    subset of them. ``totals`` are global SQL aggregates to compute in the same scan. ``buckets``
    declares that the rows come from that bucket layout and have no skewed groups.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        like: "Groups | None" = None,
        totals: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> None:
        self.rows = rows
        self.keys = list(keys)
        self.buckets = buckets or (like.buckets if like else None)
        self._probed_keys = like._probed_keys if like else self.keys
        self._probed = (
            like._probed
            if like
            else run_once(lambda: _sample_group_sizes(rows, keys, totals))
        )

    @property
    def crowded(self) -> dict[int, int]:
        """Estimated sizes of the skewed groups by group hash. See `find_skewed_groups`."""
        return {} if self.buckets else self._probed()[0]

    @property
    def totals(self) -> Row | None:
        """The global aggregate values, or ``None`` if the input is empty."""
        return self._probed()[1]

    def salt(self, spread: Column | None = None) -> Column:
        """Return a salt column that splits skewed groups and is null for small groups."""
        # Unlike a random salt, the partition ID is stable across task retries.
        spread = F.spark_partition_id() if spread is None else spread
        if len(self.crowded) == MAX_LISTED:
            return spread
        return F.when(self._is_crowded() if self.crowded else F.lit(False), spread)

    def clustered(self) -> DataFrame:
        """Co-locate each small group in one partition and spread skewed groups across several.

        Rows written with `in_key_order` are not shuffled again.
        """
        if self.buckets:
            return self.buckets.deal(self.rows)
        if any(
            self.rows.schema[key].metadata.get(_KEY_ORDER_FLAG) for key in self.keys
        ):
            return self.rows
        if not self.crowded:
            return self.rows.repartition(*self.keys)
        if len(self.crowded) == MAX_LISTED:
            return self.rows
        return self.rows.repartition(*self.keys, self.salt())

    def by_size(
        self, gathered: Plan, distributed: Plan, num_partitions: int | None = None
    ) -> DataFrame:
        """Route each group to one of two equivalent plans by size and union the results.

        ``gathered`` receives the small groups, already partitioned by key, and may hold a whole
        group in memory. ``distributed`` receives the rest and must handle groups of any size.
        ``num_partitions`` optionally sets the partition count for the small groups.
        """
        if self.buckets:
            return gathered(self.clustered())
        partition_args = [num_partitions, *self.keys] if num_partitions else self.keys
        if not self.crowded:
            return gathered(self.rows.repartition(*partition_args))
        if len(self.crowded) == MAX_LISTED:
            return distributed(self.rows)
        small_df, skewed_df = self.apart()
        return gathered(small_df.repartition(*partition_args)).unionByName(
            distributed(skewed_df)
        )

    def apart(self) -> tuple[DataFrame, DataFrame]:
        """Split the rows into groups known to be small and potentially skewed groups."""
        if 0 < len(self.crowded) < MAX_LISTED:
            is_skewed = self._is_crowded()
        else:
            is_skewed = F.lit(bool(self.crowded))
        return self.rows.filter(~is_skewed), self.rows.filter(is_skewed)

    def materialize(self, derived_df: DataFrame) -> DataFrame:
        """Materialize a DataFrame derived from these rows, using their bucket layout if any."""
        return (
            self.buckets.materialize(derived_df)
            if self.buckets
            else materialize(derived_df)
        )

    def _is_crowded(self) -> Column:
        # A SQL string takes a single JVM call, whereas `Column.isin` makes one per value.
        skewed_hashes = ", ".join(f"{key_hash}L" for key_hash in self.crowded)
        return F.expr(f"{_group_hash_sql(self._probed_keys)} IN ({skewed_hashes})")


def max_unlisted_group_size(crowded: dict[int, int]) -> int:
    """Return the size bound for groups omitted from a truncated skew list, or 0 if not truncated."""
    return min(crowded.values()) if len(crowded) == MAX_LISTED else 0


def _mark_key_order(df: DataFrame, key: str) -> DataFrame:
    return df.withMetadata(key, {**df.schema[key].metadata, _KEY_ORDER_FLAG: True})


def _sample_group_sizes(
    df: DataFrame, keys: Sequence[str], totals: Sequence[str]
) -> tuple[dict[int, int], Row | None]:
    max_rows = limit(df.sparkSession, GROUP_ROWS)
    fraction = min(1.0, _SAMPLES_AT_LIMIT / max_rows)
    # To compute the totals, also assign every row to a global group with a null hash.
    global_group = [F.lit(None)] if totals else []
    sampled_groups = F.when(
        F.rand(0) < fraction, F.array(group_hash(keys), *global_group)
    )
    tagged_df = df.withColumn(
        "_groups", sampled_groups.otherwise(F.array(*global_group))
    )
    sizes = (
        tagged_df.withColumn("_group", F.explode("_groups"))
        .groupBy("_group")
        .agg(
            F.ceil(F.count("*") / fraction).alias("size"),
            F.struct(*map(F.expr, totals)),
        )
    )
    candidates = sizes.filter(F.isnull("_group") | (F.col("size") > max_rows))
    top_groups = candidates.orderBy(F.desc("size"), "_group").take(
        MAX_LISTED + len(global_group)
    )
    skewed = {
        key_hash: size for key_hash, size, _ in top_groups if key_hash is not None
    }
    return skewed, next(
        (values for key_hash, _, values in top_groups if key_hash is None), None
    )


def _group_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"
