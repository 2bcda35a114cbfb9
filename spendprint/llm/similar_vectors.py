"""Exact cosine near-duplicate detection for embeddings, using tiled comparison on principal axes.

After rotation onto their principal axes, unit vectors have most of their norm in the leading
dimensions. The remaining dimensions contribute at most the product of the two residual norms to
the cosine similarity, so most pairs are pruned after a few dimensions. Whole tiles are pruned too:
vectors are sorted along the first axis, and tiles that are too far apart on it are never compared.

Every link is found without materializing the pairs: a task returns only each vector's link count
and a spanning forest. If vectors are distributed uniformly in all directions, no tile pair can be
pruned and the cost is quadratic in the number of distinct vectors.
"""

import math
from collections.abc import Iterator, Mapping
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.llm.components import connected_components, merge_roots, with_component
from spendprint.llm.matrices import as_matrix, compute_gram_matrices
from spendprint.operators.joins import lookup_join
from spendprint.operators.ordering import with_position
from spendprint.session import get_shuffle_partitions
from spendprint.sources.scratch import materialize

# Bounds are computed in single precision. Pairs this close to the threshold are tested exactly.
_TOLERANCE = 1e-3
# Shape of the similarity matrix block that a task computes at a time.
_BLOCK_ROWS = 128
_BLOCK_COLUMNS = 4_096
_MIN_TILE_ROWS = 1_024
# Cumulative fractions of the vectors' squared norm at which the upper bound is checked.
_PRUNING_FRACTIONS = (0.35, 0.7)


def link_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    key: str = "vec_id",
    column: str = "embedding",
    tile_values: int = 1 << 23,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least the threshold.

    Returns one row per ``key``: ``n_links`` counts the other vectors directly linked to it,
    ``component_id`` is the minimum key in its connected component, and ``kept`` is true for the row
    with that key. Exact duplicates are compared only once but all are counted. Vectors that are
    null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors of
    different dimensions. Rows with a null key are dropped, and duplicate keys resolve to the
    minimum valid vector. Other columns are ignored.

    A task holds two tiles of at most ``tile_values`` values each.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    cleaned = materialize(_nullify_invalid_vectors(embeddings, key, column))
    dedup_aggs = F.min("id").alias("first"), F.count("*").alias("copies")
    vectors = materialize(cleaned.dropna().groupBy("vector").agg(*dedup_aggs))

    moments = compute_gram_matrices(
        vectors.select("vector"), _normalize_rows_by_dimension
    )
    axes = {dim: PrincipalAxes(matrix) for dim, matrix in moments.items()}

    def compare_pair(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair, axes[len(tile_pair["vector"][0])], threshold)

    tiled = _assign_tiles(vectors, axes, tile_values)
    candidates = tiled.join(_find_candidate_tile_pairs(tiled, threshold), "tile").drop(
        "tile"
    )
    schema = "first bigint, links bigint, root bigint"
    matches = materialize(
        candidates.groupBy("left", "right").applyInArrow(compare_pair, schema)
    )

    links = matches.groupBy("first").agg(F.sum("links").alias("links"))
    roots = connected_components(matches.select("first", "root"))
    linked = (
        vectors.join(links, "first", "left")
        .fillna({"links": 0})
        .filter("copies + links > 1")
    )
    components = with_component(linked, roots, "first", "root").selectExpr(
        "vector", "copies - 1 + links AS links", "root"
    )
    component_id = F.coalesce("root", "id")
    return lookup_join(cleaned, materialize(components), ["vector"]).select(
        F.col("id").alias(key),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


class PrincipalAxes:
    """A rotation that orders dimensions by their contribution to unit vectors' squared norm."""

    def __init__(self, second_moments: np.ndarray) -> None:
        eigenvalues, eigenvectors = np.linalg.eigh(second_moments)
        self.rotation = np.ascontiguousarray(eigenvectors[:, ::-1])
        fractions = np.cumsum(eigenvalues[::-1]) / eigenvalues.sum()
        self.stops = sorted(
            {0, *(fractions.searchsorted(_PRUNING_FRACTIONS) + 1).tolist()}
        )

    def stages(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return each pruning stage's rotated dimensions, followed by the residual norm."""
        spans = list(pairwise(self.stops))
        stages = [
            np.empty((len(vectors), stop - start + 1), np.float32)
            for start, stop in spans
        ]
        for rows in _make_block_slices(0, len(vectors), _BLOCK_COLUMNS):
            rotated = _normalize_rows(vectors[rows]) @ self.rotation
            for stage, (start, stop) in zip(stages, spans, strict=True):
                stage[rows, :-1] = rotated[:, start:stop]
                stage[rows, -1] = np.linalg.norm(rotated[:, stop:], axis=1)
        return stages


def find_similar_pairs(
    vectors: np.ndarray, split: int | None, axes: PrincipalAxes, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield linked row index pairs per block: across ``split``, or among all rows if it is None."""
    stages = axes.stages(vectors)
    projection = stages[0][:, 0].copy()
    indices = np.arange(len(vectors))
    left_blocks = _make_block_slices(0, split or len(vectors), _BLOCK_ROWS)
    for left, right in product(
        left_blocks, _make_block_slices(split or 0, len(vectors), _BLOCK_COLUMNS)
    ):
        if left.start >= right.stop or projection[right].min() - projection[
            left
        ].max() > _max_link_distance(threshold):
            continue
        rows, columns = indices[left], indices[right]
        # With the residual norm as the last dimension, one matrix product gives the upper bound.
        bounds = stages[0][left] @ stages[0][right].T
        if left.stop > right.start:
            bounds[rows[:, None] >= columns] = -np.inf
        for stage, next_stage in pairwise([*stages, None]):
            is_candidate = bounds >= threshold - _TOLERANCE
            active = np.ix_(is_candidate.any(axis=1), is_candidate.any(axis=0))
            rows = rows[active[0].ravel()]
            columns = columns[active[1].ravel()]
            bounds = bounds[active]
            if next_stage is not None:
                bounds -= np.outer(stage[rows, -1], stage[columns, -1])
                bounds += next_stage[rows] @ next_stage[columns].T
        is_linked = (
            _cosine_similarities(vectors[rows], vectors[columns]) >= threshold
        ) & np.isfinite(bounds)
        yield rows[is_linked.nonzero()[0]], columns[is_linked.nonzero()[1]]


def _nullify_invalid_vectors(embeddings: DataFrame, key: str, column: str) -> DataFrame:
    """Return one ``vector`` per ``id``, or null if the id has no finite, non-zero vector."""
    vector = F.col(column)
    if embeddings.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_vector = F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)
    cleaned = embeddings.select(
        F.col(key).cast("bigint").alias("id"), valid_vector.alias("vector")
    )
    return (
        cleaned.dropna(subset="id").groupBy("id").agg(F.min("vector").alias("vector"))
    )


def _assign_tiles(
    vectors: DataFrame, axes: Mapping[int, PrincipalAxes], values: int
) -> DataFrame:
    """Add ``lead``, the projection onto the first axis, and assign a ``tile`` in that order."""

    def add_projection(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, group in (
            item for batch in batches for item in _group_by_dimension(batch)
        ):
            projection = (
                _normalize_rows(as_matrix(group["vector"])) @ axes[dim].rotation[:, 0]
            )
            yield group.append_column("lead", pa.array(projection))

    projected = vectors.mapInArrow(
        add_projection, vectors.withColumn("lead", F.lit(0.0)).schema
    )
    ordered = with_position(
        projected.withColumn("length", F.size("vector")), ["length", "lead", "first"]
    )
    # Each vector is shuffled once per tile, so use just enough tiles to give each task two pairs.
    n_tiles = math.isqrt(4 * get_shuffle_partitions(vectors.sparkSession))
    target_rows = max(vectors.count() // n_tiles + 1, _MIN_TILE_ROWS)
    rows_per_tile = f"greatest(least({target_rows}, {values} div length), 1)"
    tile = F.struct("length", F.expr(f"position div {rows_per_tile}").alias("number"))
    return materialize(
        ordered.select("first", "copies", "vector", "lead", tile.alias("tile"))
    )


def _find_candidate_tile_pairs(tiled: DataFrame, threshold: float) -> DataFrame:
    """Return the (``left``, ``right``) pairs that may contain a link, once per member ``tile``."""
    radius = _max_link_distance(threshold)
    ranges = tiled.groupBy("tile").agg(
        F.min("lead").alias("low"), F.max("lead").alias("high")
    )
    cells = F.sequence(
        F.floor(F.col("low") / radius), F.floor(F.col("high") / radius) + 1
    )
    left_tiles = ranges.select(
        F.col("tile").alias("left"), "high", F.explode(cells).alias("cell")
    )
    right_tiles = ranges.select(
        F.col("tile").alias("right"), "low", cells[0].alias("cell")
    )
    pairs = left_tiles.join(right_tiles, "cell").filter(
        (F.col("left.length") == F.col("right.length"))
        & (F.col("left.number") <= F.col("right.number"))
        & (F.col("low") - F.col("high") <= radius)
    )
    sides = pairs.select(
        "left", "right", F.posexplode(F.array_distinct(F.array("left", "right")))
    )
    return materialize(sides.toDF("left", "right", "side", "tile"))


def _compare_tiles(
    tile_pair: pa.Table, axes: PrincipalAxes, threshold: float
) -> pa.Table:
    """Return each linked vector's local link count and component root within a tile or pair."""
    tile_pair = tile_pair.sort_by([("side", "ascending"), ("lead", "ascending")])
    ids = tile_pair["first"].to_numpy()
    copy_counts = tile_pair["copies"].to_numpy()
    n_right = np.count_nonzero(tile_pair["side"].to_numpy())
    split = len(ids) - n_right if n_right else None
    links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left, right in find_similar_pairs(
        as_matrix(tile_pair["vector"]), split, axes, threshold
    ):
        np.add.at(links, left, copy_counts[right])
        np.add.at(links, right, copy_counts[left])
        merge_roots(roots, left, right)
    return pa.table({"first": ids, "links": links, "root": ids[roots]}).filter(
        links > 0
    )


def _max_link_distance(threshold: float) -> float:
    """Return the maximum distance between linked unit vectors along any axis."""
    return math.sqrt(2 - 2 * threshold) + _TOLERANCE


def _make_block_slices(start: int, stop: int, size: int) -> list[slice]:
    return [
        slice(offset, min(offset + size, stop)) for offset in range(start, stop, size)
    ]


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _group_by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    dims = batch["vector"].value_lengths().to_numpy()
    return ((dim, batch.filter(dims == dim)) for dim in np.unique(dims).tolist())


def _normalize_rows_by_dimension(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
    return {
        dim: _normalize_rows(as_matrix(group["vector"]))
        for dim, group in _group_by_dimension(batch)
    }


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast rows to float64 and scale by powers of two so squaring doesn't overflow or underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)
