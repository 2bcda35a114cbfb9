import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spendprint.llm.components import connected_components, merge_roots
from spendprint.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from spendprint.llm.setsketch import SetSketch
from spendprint.llm.shingles import ShingleSets, hash_shingles
from spendprint.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    reference_connected_components,
    prose,
    with_conflicting_columns,
)
from tests.support import rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(texts):
    shingle_sets = list(map(shingles, texts))
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    )
    roots = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (n, len(shingle_set), roots[n], roots[n] == n, 1)
        for n, shingle_set in enumerate(shingle_sets)
    ]


def hard_corpus():
    chain_words = prose(1, 500).split()
    shared_passage = prose(2, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É b",
        "é b",
        *map(prose, range(10, 30)),
    ]
    # A chain of sliding windows in which only adjacent texts are near-duplicates.
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)]
    # Pairs at the Jaccard similarity threshold and just below it.
    for seed, num_words in ((3, 79), (4, 78)):
        texts += [prose(seed, 104), " ".join(prose(seed, 104).split()[:num_words])]
    # Texts with a shared passage: some are near-duplicates, but most have too much unique content.
    texts += [f"{shared_passage} {prose(100 + n, 4 + n)}" for n in range(70)]
    texts += [replace_words(texts[-n], 20, 50) for n in range(1, 9)]
    # Many exact duplicates, many near-duplicates, and a very long text with its near-duplicate.
    texts += [prose(5)] * 60 + [
        replace_words(prose(6), n, 7 * n % 120) for n in range(60)
    ]
    texts += [prose(7, 30_000), replace_words(prose(7, 30_000), *range(0, 30_000, 100))]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("session", "task_members"), [("spark", 2048), ("strained", 12)]
)
def test_near_duplicate_groups_match_brute_force(request, session, task_members):
    texts = hard_corpus()
    docs = with_conflicting_columns(
        make_documents(request.getfixturevalue(session), enumerate(texts)), "kept"
    )
    assert rows(
        find_near_duplicates(docs, task_members=task_members)
    ) == brute_force_near_duplicates(texts)


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text_a, text_b, text_c = map(prose, range(3))
    input_rows = [
        (4, text_a),
        (2, replace_words(text_a, 9)),
        (5, None),
        (6, ""),
        (None, prose(9)),
    ]
    # Add a duplicate row, and an ID with two texts, the second of which matches another document.
    input_rows += [
        (7, text_b),
        (7, text_b),
        (8, "Another text"),
        (8, text_c),
        (9, text_c.upper().lower()),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, input_rows), "kept", "n_rows", "digest"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df.select("doc_id", "text", "kept")) == [
        (*row, "extra")
        for row in (
            input_rows[1],
            (5, None),
            (6, ""),
            (7, text_b),
            min(input_rows[7:9]),
        )
    ]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_shingle_sets_and_hashes_match_python_sets():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += ["a b c d e " * 4, "A B C D E", "a b c d", " a b c d"]
    expected = list(map(shingles, texts))
    shingle_sets = ShingleSets(pa.array(texts), 5)
    assert list(map(len, hash_shingles(pa.array(texts), 5))) == list(map(len, expected))
    for i, a in enumerate(expected):
        assert shingle_sets.shared(i, np.arange(len(texts))).tolist() == [
            len(a & b) for b in expected
        ]


def test_merged_sketches_equal_sketch_of_union():
    sketcher = SetSketch()
    hashes = np.random.default_rng(0).integers(1 << 64, size=1500, dtype="u8")
    merged = sketcher.merge(sketcher.of(hashes[:900]), sketcher.of(hashes[700:]))
    np.testing.assert_array_equal(merged, sketcher.of(hashes[::-1]))
    np.testing.assert_array_equal(
        sketcher.merge(merged, sketcher.of(hashes[:0])), merged
    )


@pytest.mark.parametrize(
    ("only_first", "shared"), [(50, 300), (0, 300), (200, 100), (150, 0)]
)
def test_jaccard_estimate_is_at_least_as_accurate_as_minhash(only_first, shared):
    sketcher = SetSketch()
    rng = np.random.default_rng(1)
    true_jaccard = shared / 400
    estimates, band_match_rates = [], []
    for _ in range(300):
        union = rng.integers(1 << 64, size=400, dtype="u8")
        hashes_a = union[: only_first + shared]
        hashes_b = union[only_first:]
        sketch_a = sketcher.of(hashes_a)
        sketch_b = sketcher.of(hashes_b)
        result = sketcher.estimate(
            sketch_a,
            sketch_b[None],
            len(hashes_a),
            np.array([len(hashes_b)]),
            true_jaccard,
        )
        estimates.append(result[0].item())
        band_match_rates.append(
            (sketch_a == sketch_b).reshape(sketcher.bands, -1).all(axis=1).mean()
        )
        assert result[1].item() < 12.5
    rmse = np.sqrt(np.mean((np.array(estimates) - true_jaccard) ** 2))
    assert (
        rmse <= 1.1 * np.sqrt(true_jaccard * (1 - true_jaccard) / sketcher.size) + 0.002
    )
    assert np.mean(band_match_rates) == pytest.approx(
        true_jaccard**sketcher.rows, abs=0.012
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(-100, 100), 200)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(500, 600)), (7000, 7000)]
    edges += [
        (rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(170)
    ] * 2
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )

    roots = np.arange(7101)
    for edge_batch in np.array_split(np.array(edges) + 100, 3):
        merge_roots(roots, *edge_batch.T)
    assert {node: roots[node + 100] - 100 for node in expected} == expected
