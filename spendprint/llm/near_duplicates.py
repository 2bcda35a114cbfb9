"""Near-duplicate detection using SetSketch LSH, with exact verification on full shingle sets.

1. Sketch each text without a shuffle, and deduplicate texts with identical shingle sets.
2. Bucket sketches that match on a band of registers. Within each bucket, a likelihood estimate
   connects members that may meet the threshold. Buckets too large for one task are not truncated:
   they fall back to prefix filtering on the rarest shingles, which also preserves every true edge.
3. These candidate edges form clusters that contain every true edge. Fetch only the texts in those
   clusters, and verify the edges within each cluster against the full sets.

No step enumerates pairs. Each task receives a bounded number of members and returns one root each.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendprint.llm.batches import apply_sliced_udf
from spendprint.llm.columns import document_id, sanitized_text
from spendprint.llm.components import connected_components, with_component
from spendprint.llm.shingles import hash_shingles
from spendprint.llm.similarity import Similarity
from spendprint.operators.joins import lookup_join, inner_lookup_join
from spendprint.sources.scratch import materialize, materialized

_SKETCH_SCHEMA = "struct<digest: binary, n_shingles: bigint, registers: binary>"
_MEMBER_COLS = ("doc_id", "root", "n_shingles", "registers")
# Each text uses one unit of a task's capacity, plus one more per this many bytes.
_PLACE_BYTES = 2_048


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity | None = None, task_members: int = 2_048
) -> DataFrame:
    """Group documents into connected components by whole-text similarity.

    Returns one row per ``doc_id``: ``n_shingles`` is its shingle set size, ``component_id`` is the
    minimum id in its component, ``kept`` is whether the two ids match, and ``n_rows`` counts input
    rows with that id. Rows sharing an id are treated as one document, which can match on any of
    their texts and reports the largest set size. The threshold is inclusive. Null, empty and blank
    texts never match, rows with a null id are dropped, and other columns are ignored.
    ``task_members`` bounds per-task memory.
    """
    texts = docs.select(document_id(), sanitized_text().alias("text")).dropna(
        subset="doc_id"
    )
    with ExitStack() as stack:
        search = _NearDuplicateSearch(
            texts, similarity or Similarity(), task_members, stack
        )
        sketches = search.hold(search.with_sketches(texts).drop("text"))
        non_empty = sketches.filter("n_shingles > 0")
        sketch_aggs = (
            F.first(name).alias(name) for name in ("n_shingles", "registers")
        )
        dedup_aggs = F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        unique_sketches = search.hold(
            non_empty.groupBy("digest").agg(*dedup_aggs, *sketch_aggs)
        )

        clusters = connected_components(search.likely_links(unique_sketches))
        canonical_ids = unique_sketches.filter("copies > 1").select(
            "digest", F.col("doc_id").alias("root")
        )
        duplicate_edges = inner_lookup_join(
            non_empty.select("doc_id", "digest"), canonical_ids, ["digest"]
        ).drop("digest")
        components = connected_components(
            search.confirmed_links(clusters).unionByName(duplicate_edges)
        )

        count_aggs = F.max("n_shingles").alias("n_shingles"), F.count("*").alias(
            "n_rows"
        )
        doc_components = with_component(
            sketches.groupBy("doc_id").agg(*count_aggs), components, "doc_id", "root"
        )
        output_cols = (
            "n_shingles",
            "root AS component_id",
            "root = doc_id AS kept",
            "n_rows",
        )
        return materialize(doc_components.selectExpr("doc_id", *output_cols))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each `find_near_duplicates` group, unchanged.

    Ties on ``doc_id`` are broken by the smallest text. Rows with a null id are dropped.
    """
    doc_components = find_near_duplicates(docs, similarity)
    keyed_docs = docs.select(
        document_id(), sanitized_text().alias("text"), F.struct("*").alias("row")
    )
    # Most documents are kept as is, so join against the smaller set of ids needing deduplication.
    duplicate_ids = doc_components.filter("NOT kept OR n_rows > 1").select(
        "doc_id", "kept"
    )
    deduped = lookup_join(keyed_docs, duplicate_ids, ["doc_id"]).filter(
        "doc_id IS NOT NULL AND kept IS NULL"
    )
    deduped = deduped.select("row")
    tied_ids = duplicate_ids.filter("kept")
    if not tied_ids.isEmpty():
        rows_by_id = inner_lookup_join(keyed_docs, tied_ids, ["doc_id"]).groupBy(
            "doc_id"
        )
        deduped = deduped.union(rows_by_id.agg(F.min_by("row", "text")).drop("doc_id"))
    return deduped.select("row.*")


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """The stages of a near-duplicate search. A link is an edge from a ``doc_id`` to a ``root``."""

    texts: DataFrame
    similarity: Similarity
    task_members: int
    tables: ExitStack

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame for the duration of the search."""
        return self.tables.enter_context(materialized(df))

    def with_sketches(self, df: DataFrame) -> DataFrame:
        """Add the ``digest``, ``n_shingles`` and ``registers`` of each text's shingle set."""
        shingle_words = self.similarity.shingle_words
        sketcher = self.similarity.sketch

        def compute_sketches(texts: pa.Array) -> pa.Array:
            shingle_sets = list(hash_shingles(texts, shingle_words))
            fields = {
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "registers": [
                    sketcher.of(shingles).tobytes() for shingles in shingle_sets
                ],
            }
            return pa.record_batch(fields).to_struct_array()

        sketch = apply_sliced_udf(
            df.sparkSession, compute_sketches, F.col("text"), _SKETCH_SCHEMA
        )
        return df.withColumn("sketch", sketch).select(*df.columns, "sketch.*")

    def likely_links(self, sketches: DataFrame) -> DataFrame:
        """Return edges connecting all similar sets that share a band, plus any false positives."""
        sketcher = self.similarity.sketch
        band_bytes = 2 * sketcher.rows
        band_hashes = F.transform(
            F.sequence(F.lit(0), F.lit(sketcher.bands - 1)),
            lambda band: F.xxhash64(
                band, F.substring("registers", band * band_bytes + 1, band_bytes)
            ),
        )
        sketches = sketches.withColumns(
            {"mark": F.xxhash64("digest"), "root": F.col("doc_id")}
        )
        bucket_entries = sketches.select(
            "doc_id", "mark", F.explode(band_hashes).alias("bucket")
        )

        # Near duplicates share most of their buckets, so deduplicate buckets with the same members.
        bucket_aggs = F.count("*").alias("size"), F.bit_xor("mark").alias("marks")
        shared_buckets = (
            bucket_entries.groupBy("bucket").agg(*bucket_aggs).filter("size > 1")
        )
        unique_buckets = shared_buckets.groupBy("size", "marks").agg(
            F.min("bucket").alias("bucket")
        )
        members = self.hold(
            inner_lookup_join(
                bucket_entries, self.hold(unique_buckets.drop("marks")), ["bucket"]
            )
        )

        fits_in_task = F.col("size") <= self.task_members
        small_bucket_docs = members.filter(fits_in_task).join(
            sketches, ["doc_id", "mark"]
        )
        edges = _find_roots_per_group(
            small_bucket_docs, ["bucket"], _MEMBER_COLS, self.similarity.likely_roots
        )
        large_bucket_docs = members.filter(~fits_in_task).select("doc_id")
        if large_bucket_docs.isEmpty():
            return edges
        return edges.unionByName(
            self._rare_shingle_links(self.hold(large_bucket_docs.distinct()))
        )

    def confirmed_links(self, clusters: DataFrame) -> DataFrame:
        """Return verified edges that connect exactly the similar sets within each cluster.

        A cluster too large for one task is split into chunks, with its root replicated to each.
        This resolves a large group of near duplicates in linear time. Only members still
        disconnected from the root are then compared against every chunk.
        """
        endpoints = F.explode(F.array("node", "root")).alias("doc_id")
        doc_clusters = self.hold(
            clusters.select(endpoints, F.col("root").alias("cluster")).distinct()
        )
        # Recomputing sketches for these few texts is cheaper than shuffling the texts for a join.
        members = self.with_sketches(
            inner_lookup_join(self.texts, doc_clusters, ["doc_id"]).distinct()
        )
        members = self.hold(members.withColumn("places", _places()))
        chunk_counts = self.hold(self._piece_counts(members, "pieces"))
        members = lookup_join(members, chunk_counts, ["cluster"])

        member_cols = (*_MEMBER_COLS, "text")
        find_roots = self.similarity.confirmed_roots
        is_root = F.col("doc_id") == F.col("cluster")
        chunk_ids = F.when(is_root, _all_bucket_ids("pieces")).otherwise(
            F.array(_hash_bucket_id("pieces"))
        )
        chunked = members.select(
            "*", F.col("doc_id").alias("root"), F.explode(chunk_ids).alias("piece")
        )
        edges = self.hold(
            _find_roots_per_group(
                chunked, ["cluster", "piece"], member_cols, find_roots
            )
        )
        if chunk_counts.filter("pieces > 1").isEmpty():
            return edges

        known_roots = edges.groupBy("doc_id").agg(F.min("root"))
        large_clusters = with_component(
            members.filter("pieces > 1"), known_roots, "doc_id", "root"
        )
        is_disconnected = F.col("root") != F.col("cluster")
        batch_counts = self.hold(
            self._piece_counts(large_clusters.filter(is_disconnected), "batches")
        )
        if batch_counts.isEmpty():
            return edges
        large_clusters = inner_lookup_join(large_clusters, batch_counts, ["cluster"])
        replicated = large_clusters.withColumns(
            {
                "piece": _hash_bucket_id("pieces"),
                "batch": F.explode(_all_bucket_ids("batches")),
            }
        )
        probe_keys = {
            "piece": F.explode(_all_bucket_ids("pieces")),
            "batch": _hash_bucket_id("batches"),
        }
        candidates = replicated.unionByName(
            large_clusters.filter(is_disconnected).withColumns(probe_keys)
        )
        cross_chunk_edges = _find_roots_per_group(
            candidates, ["cluster", "piece", "batch"], member_cols, find_roots
        )
        return edges.unionByName(cross_chunk_edges)

    def _rare_shingle_links(self, doc_ids: DataFrame) -> DataFrame:
        """Return edges connecting all similar texts in ``doc_ids``, plus any false positives.

        Uses prefix filtering. The threshold limits how many of a text's shingles, ``k``, can be
        missing from a similar text. With shingles sorted rarest first, two similar texts must
        therefore share one within their first ``k + 1``. Boilerplate common to many texts sorts
        last, so it only connects texts that contain little else.
        """
        shingle_words = self.similarity.shingle_words
        threshold = self.similarity.fraction

        def compute_shingle_sets(texts: pa.Array) -> pa.Array:
            shingle_sets = [
                shingles.view(np.int64)
                for shingles in hash_shingles(texts, shingle_words)
            ]
            return pa.array(shingle_sets, pa.list_(pa.int64()))

        shingle_hashes = apply_sliced_udf(
            doc_ids.sparkSession, compute_shingle_sets, F.col("text"), "array<bigint>"
        )
        shingle_sets = inner_lookup_join(self.texts, doc_ids, ["doc_id"]).select(
            "doc_id", shingle_hashes.alias("all")
        )
        postings = self.hold(shingle_sets.distinct()).selectExpr(
            "doc_id", "xxhash64(all) AS mark", "size(all) AS size", "all"
        )
        postings = postings.withColumn("shingle", F.explode("all")).drop("all")
        shared_shingles = self.hold(
            postings.groupBy("shingle").count().filter("count > 1")
        )
        # Shingles unique to one text cannot match and are dropped, so rank the rest from the end.
        frequency_window = Window.partitionBy("doc_id", "mark").orderBy(
            F.desc("count"), "shingle"
        )
        shared_postings = inner_lookup_join(postings, shared_shingles, ["shingle"])
        ranked = shared_postings.withColumn(
            "rank", F.row_number().over(frequency_window)
        )
        in_prefix = f"rank * {threshold.denominator}L >= size * {threshold.numerator}L"
        prefix_postings = self.hold(
            ranked.filter(in_prefix).select("doc_id", "shingle")
        )
        shingle_roots = self.hold(
            prefix_postings.groupBy("shingle").agg(F.min("doc_id").alias("root"))
        )
        return lookup_join(prefix_postings, shingle_roots, ["shingle"]).drop("shingle")

    def _piece_counts(self, members: DataFrame, output_col: str) -> DataFrame:
        n_chunks = F.ceil(F.sum("places") / self.task_members)
        return members.groupBy("cluster").agg(n_chunks.alias(output_col))


def _places() -> Column:
    return 1 + F.floor(F.octet_length("text") / _PLACE_BYTES)


def _hash_bucket_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(count_col))


def _all_bucket_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _find_roots_per_group(
    members: DataFrame,
    group_keys: Sequence[str],
    member_cols: Sequence[str],
    find_roots: Callable[[pa.StructArray], np.ndarray],
) -> DataFrame:
    """Apply ``find_roots`` to each group and return the edges. Each group must fit in one task."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["members"].flatten().field("doc_id").to_numpy()
            roots = np.concatenate(
                [find_roots(group.values) for group in batch["members"]]
            )
            yield pa.record_batch([doc_ids, roots], ["doc_id", "root"]).filter(
                doc_ids != roots
            )

    # Most groups have two or three members and transfer to Python much faster as rows of one batch.
    member_list = F.collect_list(F.struct(*member_cols)).alias("members")
    groups = members.repartition(*group_keys).groupBy(*group_keys).agg(member_list)
    return groups.select("members").mapInArrow(emit_edges, "doc_id bigint, root bigint")
