import numpy as np
import pytest

from spendprint.llm import similar_vectors
from spendprint.llm.similar_vectors import (
    PrincipalAxes,
    link_similar_vectors,
    find_similar_pairs,
)
from spendprint.session import create_small_dataframe
from tests.llm.corpora import reference_connected_components, with_conflicting_columns
from tests.support import rows


def clustered(count, dimensions, decay):
    """Generate clustered vectors with varying norms and many pairs near the similarity threshold."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(count // 12, dimensions))
    vectors = centroids[rng.integers(len(centroids), size=count)]
    vectors += 0.23 * rng.normal(size=vectors.shape)
    return vectors * decay ** np.arange(dimensions) * rng.lognormal(size=(count, 1))


def brute_force_adjacency(vectors, threshold=0.95):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


@pytest.mark.parametrize("split", [None, 170])
@pytest.mark.parametrize(("dimensions", "decay"), [(1, 1), (3, 1), (64, 1), (64, 0.9)])
def test_early_termination_finds_all_similar_pairs(
    dimensions, decay, split, monkeypatch
):
    monkeypatch.setattr(similar_vectors, "_BLOCK_COLUMNS", 90)
    vectors = clustered(400, dimensions, decay)
    axes = PrincipalAxes(vectors.T @ vectors)
    actual = [
        pair
        for batch in find_similar_pairs(vectors, split, axes, 0.95)
        for pair in zip(*batch)
    ]
    reference_pairs = zip(*np.nonzero(np.triu(brute_force_adjacency(vectors))))
    assert sorted(actual) == [
        (a, b) for a, b in reference_pairs if split is None or a < split <= b
    ]
    assert actual


@pytest.mark.parametrize(
    ("session", "values"), [("spark", 1 << 23), ("strained", 40 * 16)]
)
def test_link_counts_and_components_match_brute_force(request, session, values):
    vectors = clustered(400, 16, 0.8).astype(np.float32)
    # About a third of the rows are duplicates of one vector.
    vectors = np.vstack([vectors, np.tile(vectors[17], (200, 1)), vectors[:30]])
    schema = "vec_id bigint, embedding array<float>"
    df = create_small_dataframe(
        request.getfixturevalue(session), enumerate(vectors.tolist()), schema
    )

    adjacency = brute_force_adjacency(vectors.astype(np.float64))
    roots = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    expected = [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(len(vectors))
    ]
    assert (
        rows(
            link_similar_vectors(
                with_conflicting_columns(df, "kept"), tile_values=values
            )
        )
        == expected
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    input_rows = [
        *enumerate(invalid_vectors),
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e200, 4e200]),
        (22, [3e-200, 4e-200]),
        (23, [3.0, 4.0, 0.0]),
        (24, [0.0, -1.0]),
        (25, [-0.0, -1.0]),
        (None, [3.0, 4.0]),
    ]
    df = create_small_dataframe(
        spark, input_rows, "vec_id bigint, embedding array<double>"
    )
    assert rows(link_similar_vectors(df)) == [
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        *((n, 2, 20, n == 20) for n in (20, 21, 22)),
        (23, 0, 23, True),
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]
    assert link_similar_vectors(df.limit(0)).count() == 0


def test_similarity_threshold_is_exact_and_inclusive():
    vectors = np.array([[5.0, 0.0], [4.0, 3.0]])
    axes = PrincipalAxes(vectors.T @ vectors)
    for threshold, expected_count in ((0.8, 1), (np.nextafter(0.8, 1), 0)):
        assert (
            len(next(find_similar_pairs(vectors, None, axes, threshold))[0])
            == expected_count
        )
