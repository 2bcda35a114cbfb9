"""Mix sources by target weight into shards that are each a random sample of the whole mix.

1. Each source's documents are shuffled with a seed and split into blocks of equal word count. Its
   target determines an exact block quota: a number of full passes followed by a partial pass.
2. A binary tree over the shards splits the quotas. Each node samples its left child's block counts
   from a multivariate hypergeometric distribution and assigns the remainder to its right child.
   This is equivalent to a global shuffle of all blocks, and the counts sum exactly to the quotas.
   Each node is seeded by its position, so a shard can compute its counts independently by
   traversing from the root.
3. A shard's counts select a range of each source's permuted blocks, disjoint from every other
   shard's.
4. Within a shard, documents are shuffled by a seeded key.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendprint.llm.columns import document_id, sanitized_text, split_words
from spendprint.operators.joins import (
    lookup_join,
    inner_lookup_join,
    shuffle_lookup_join,
)
from spendprint.operators.ordering import with_position
from spendprint.session import create_small_dataframe
from spendprint.sources.scratch import materialize
from spendprint.sources.shipping import ship_library

Source = str | None

# NumPy's hypergeometric sampler requires a population smaller than this.
_MAX_BLOCKS = 10**9
_FEISTEL_ROUNDS = 4


def allocate_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_passes: float,
) -> dict[Source, float]:
    """Allocate ``total`` words by weight, capping each source at ``max_passes`` times its size.

    Any excess is redistributed among the remaining sources. A source without a weight gets 0.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_words = Fraction(total)
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        target = min(
            remaining_words * active_weights[source] / remaining_weight,
            Fraction(max_passes) * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def compute_shard_quota(
    quotas: np.ndarray, shards: int, shard_id: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts of all preceding shards combined and of this shard."""
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, shards
    while high - low > 1:
        mid = (low + high) // 2
        left_capacity = total_blocks * mid // shards - total_blocks * low // shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard_id < mid:
            high, quotas = mid, left_quotas
        else:
            low = mid
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
    return offsets, quotas


def permute_indices(indices: np.ndarray, size: int, seed: list[int]) -> np.ndarray:
    """Evaluate a seeded permutation of ``range(size)`` at ``indices`` without materializing it."""
    half_bits = (size.bit_length() + 1) // 2
    round_keys = np.random.default_rng(seed).integers(
        1 << 64, size=(_FEISTEL_ROUNDS, 2), dtype=np.uint64
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    # The Feistel network permutes all `2 * half_bits`-bit values, so cycle-walk any out of range.
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & ((1 << half_bits) - 1)
        for multiplier, increment in round_keys:
            left, right = right, left ^ (right * multiplier + increment) >> (
                64 - half_bits
            )
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


@dataclass(frozen=True)
class CorpusMixer:
    """Samples mixes from documents with ``doc_id``, ``source`` and ``text``. Sizes are in words.

    Null is treated as a regular source. Within a source, rows with the same id, or with a null id
    and the same text, are sampled as one unit. Null and empty texts have size 0 and are sampled by
    their position in the shuffled order. Other columns do not affect sampling, and empty input
    yields an empty mix. The result depends on the seed and the rows, not on row order or
    partitioning. The block size is ``block_words`` words, increased as needed to keep a mix below
    half a billion full blocks.
    """

    docs: DataFrame
    seed: int = 0
    block_words: int = 1 << 15

    @cached_property
    def sizes(self) -> dict[Source, int]:
        """Word count per source, sorted by source name in code point order with null last."""
        sizes = self._rows.groupBy("source").agg(F.sum("size")).collect()
        return dict(sorted(sizes, key=lambda row: (row.source is None, row.source)))

    def plan(self, targets: Mapping[Source, float], shards: int) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``size`` and the ``shards`` of its copies.

        Also includes the ``source_size`` and ``target`` of the row's source.
        A document is sampled in every pass in which its midpoint offset is below the source's
        target. A source therefore deviates from its target by at most half a document, and its
        documents' copy counts differ by at most one.
        """
        planned = shuffle_lookup_join(
            self._rows, self._draws(targets, shards), ["unit"]
        )
        planned = lookup_join(planned, self._sources(targets)[0], ["source_key"])
        shard_ids = F.coalesce("shards", F.array().cast("array<int>")).alias("shards")
        return planned.select(
            "doc_id", "source", "size", shard_ids, "source_size", "target"
        )

    def mix(self, targets: Mapping[Source, float], shards: int) -> DataFrame:
        """Return the sampled documents unchanged, with one row per copy in the `plan`.

        Each partition is one shard, shuffled and ready to be written as one file.
        """
        keyed_docs = self.docs.select(
            self._unit().alias("unit"), F.struct("*").alias("row")
        )
        sampled = inner_lookup_join(keyed_docs, self._draws(targets, shards), ["unit"])
        copies = sampled.select(
            "row", "unit", F.posexplode("shards").alias("copy", "shard")
        )
        sharded = copies.repartitionById(shards, "shard")
        return sharded.sortWithinPartitions(F.xxhash64("unit", "copy")).select("row.*")

    def tally(self, targets: Mapping[Source, float], shards: int) -> DataFrame:
        """Return the `plan` columns and sampled word count ``taken``, measured on `mix` output."""
        join_keys = ["unit", "size"]
        shard_id = F.spark_partition_id().alias("shard")
        mixed = self.mix(targets, shards).select(
            self._unit().alias("unit"), _size(), shard_id
        )
        # Duplicate rows are indistinguishable in the mix, so divide their copies evenly among them.
        input_counts = self._rows.groupBy(*join_keys).agg(F.count("*").alias("repeats"))
        shard_counts = (
            mixed.groupBy(*join_keys, "shard").count().join(input_counts, join_keys)
        )
        copies = F.array_repeat("shard", F.expr("int(count DIV repeats)"))
        shard_ids = F.sort_array(F.flatten(F.collect_list(copies))).alias("shards")

        stats = shuffle_lookup_join(
            self._rows,
            materialize(shard_counts.groupBy(*join_keys).agg(shard_ids)),
            join_keys,
        )
        stats = lookup_join(stats, self._sources(targets)[0], ["source_key"])
        stats = stats.withColumn(
            "shards", F.coalesce("shards", F.array().cast("array<int>"))
        )
        sampled_words = (F.col("size") * F.size("shards")).alias("taken")
        return stats.select(
            "doc_id", "source", "size", "shards", "source_size", "target", sampled_words
        )

    def _unit(self) -> Column:
        """Return a seeded hash used as both a document's join key and its random sort key."""
        doc_key = F.coalesce(
            F.col("doc_id").cast("bigint"), F.xxhash64(sanitized_text())
        )
        return F.xxhash64(F.lit(self.seed), doc_key, _source_join_key())

    @cached_property
    def _rows(self) -> DataFrame:
        source_cols = F.col("source").cast("string"), _source_join_key().alias(
            "source_key"
        )
        columns = document_id(), *source_cols, _size(), self._unit().alias("unit")
        return materialize(self.docs.select(*columns))

    def _draws(self, targets: Mapping[Source, float], shards: int) -> DataFrame:
        """Return each sampled ``unit`` and the ``shards`` its copies are assigned to."""
        if shards < 1:
            raise ValueError("there must be at least one shard")
        sources, quotas = self._sources(targets)
        units = self._rows.groupBy("source_key", "unit").agg(
            F.sum("size").alias("size")
        )
        units = (
            lookup_join(units, sources, ["source_key"])
            .filter("source_size > 0")
            .drop("source_key")
        )
        unit_offsets = with_position(units, ["number", "unit"], "start", "size")

        midpoint = F.col("start") - F.col("source_start") + F.col("size") / 2
        unit_offsets = unit_offsets.withColumn(
            "middle", F.least(midpoint, F.col("source_size") - 0.5)
        )
        n_passes = F.ceil((F.col("target") - F.col("middle")) / F.col("source_size"))
        copies = unit_offsets.filter("middle < target").select(
            "*", F.explode(F.sequence(F.lit(0), n_passes - 1)).alias("pass")
        )
        block_in_pass = F.floor(F.col("middle") / self._block_size(targets))
        block_id = F.col("pass") * F.col("pass_blocks") + block_in_pass
        blocks = copies.select("unit", "number", block_id.alias("block"))
        assignments = lookup_join(
            blocks, self._block_shards(quotas, shards), ["number", "block"]
        )
        shard_ids = F.sort_array(F.collect_list("shard")).alias("shards")
        return materialize(assignments.groupBy("unit").agg(shard_ids))

    def _block_size(self, targets: Mapping[Source, float]) -> int:
        # Reserve half of the population limit for the partial block at the end of each pass.
        return max(self.block_words, ceil(2 * sum(targets.values()) / _MAX_BLOCKS))

    def _sources(self, targets: Mapping[Source, float]) -> tuple[DataFrame, np.ndarray]:
        """Build the source lookup table and the per-source block quotas."""
        offsets = accumulate(self.sizes.values(), initial=0)
        rows = []
        quotas = []
        block_size = self._block_size(targets)
        for source_idx, (source, size) in enumerate(self.sizes.items()):
            target = float(targets.get(source, 0))
            blocks_per_pass = ceil(size / block_size)
            full_passes, remainder = divmod(target, size) if size else (0, 0)
            quotas.append(
                int(full_passes) * blocks_per_pass + ceil(remainder / block_size)
            )
            rows.append(
                (source, source_idx, next(offsets), size, blocks_per_pass, target)
            )
        schema = (
            "source string, number int, source_start bigint, source_size bigint, "
            "pass_blocks bigint, target double"
        )
        sources = create_small_dataframe(self.docs.sparkSession, rows, schema)
        return sources.withColumn("source_key", _source_join_key()).drop(
            "source"
        ), np.array(quotas, int)

    def _block_shards(self, quotas: np.ndarray, shards: int) -> DataFrame:
        """Assign a ``shard`` to each block, keyed by source ``number`` and ``block``."""
        spark, seed = self.docs.sparkSession, self.seed
        ship_library(spark)

        def assign_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id in (
                shard_id for batch in batches for shard_id in batch["id"].to_pylist()
            ):
                offsets, counts = compute_shard_quota(quotas, shards, shard_id, seed)
                for source_idx in np.flatnonzero(counts).tolist():
                    indices = offsets[source_idx] + np.arange(counts[source_idx])
                    blocks = permute_indices(
                        indices, int(quotas[source_idx]), [seed, source_idx]
                    )
                    constant_cols = (
                        np.full(len(blocks), value, np.int32)
                        for value in (source_idx, shard_id)
                    )
                    yield pa.record_batch(
                        [blocks, *constant_cols], ["block", "number", "shard"]
                    )

        shard_ids = spark.range(shards if quotas.any() else 0)
        return materialize(
            shard_ids.mapInArrow(assign_blocks, "block bigint, number int, shard int")
        )


def _size() -> Column:
    return F.size(split_words(sanitized_text())).cast("bigint").alias("size")


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key so that rows with a null source also match."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
