import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendprint.llm import mixing
from spendprint.llm.mixing import (
    CorpusMixer,
    allocate_capped_targets,
    permute_indices,
    compute_shard_quota,
)
from spendprint.session import create_small_dataframe
from tests.llm.corpora import with_conflicting_columns
from tests.support import rows

SCHEMA = "doc_id bigint, source string, text string"
EPOCHS_BY_SOURCE = {"hot": 0.4, "b": 1.0, "": 1.7, None: 2.0, "é": 0.0, "wordless": 2.0}


def corpus():
    rng = random.Random(1)
    sources = ["hot", "hot", "b", "", None, "é"]
    random_rows = [
        (n, rng.choice(sources), "w\n" * rng.choice([0, 3, 3, 10, 40]))
        for n in range(600)
    ]
    return [
        *random_rows,
        (600, "wordless", None),
        (601, "b", None),
        (602, "b", "long " * 20_000),
    ]


def get_source_targets(mixer):
    return {
        source: EPOCHS_BY_SOURCE[source] * size for source, size in mixer.sizes.items()
    }


def test_excess_from_capped_sources_is_redistributed():
    sizes = {"a": 10, "b": 40, "c": 500, "d": 500, "empty": 0, "unweighted": 9}
    weights = {"a": 3, "b": 2, "c": 1, "d": 3, "empty": 2}
    assert list(allocate_capped_targets(sizes, weights, 300, 2).values()) == [
        20,
        80,
        50,
        150,
        0,
        0,
    ]
    assert allocate_capped_targets({"a": 10}, {"a": 1}, 99, 2) == {"a": 20}


@pytest.mark.parametrize("shards", [1, 2, 7, 16, 500])
def test_shard_quotas_are_exact_and_balanced(shards):
    quotas = np.array([200, 0, 1, 57, 3])
    allocations = [
        compute_shard_quota(quotas, shards, shard, seed=5) for shard in range(shards)
    ]
    offsets, counts = map(np.array, zip(*allocations))
    np.testing.assert_array_equal(counts.sum(axis=0), quotas)
    np.testing.assert_array_equal(offsets, counts.cumsum(axis=0) - counts)
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_quota_has_hypergeometric_mean_and_variance():
    counts = [
        compute_shard_quota(np.array([30, 70]), 5, 3, seed)[1][0]
        for seed in range(3000)
    ]
    assert np.mean(counts) == pytest.approx(20 * 0.3, abs=0.1)
    assert np.var(counts) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.08)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_indices_is_bijective_and_consistent_across_slices(size):
    permutation = permute_indices(np.arange(size), size, [1, 2])
    assert sorted(permutation) == list(range(size))
    assert permute_indices(np.arange(size // 2, size), size, [1, 2]).tolist() == list(
        permutation[size // 2 :]
    )
    assert size < 1000 or abs(np.corrcoef(permutation, np.arange(size))[0, 1]) < 0.15


def test_each_source_is_within_half_a_document_of_target(spark, strained):
    mixer = CorpusMixer(
        create_small_dataframe(spark, corpus(), SCHEMA), seed=3, block_words=50
    )
    assert list(mixer.sizes) == ["", "b", "hot", "wordless", "é", None]
    targets = get_source_targets(mixer)

    def collect_plan(corpus_mixer):
        return rows(corpus_mixer.plan(targets, shards=6).drop("source_size", "target"))

    plan_rows = collect_plan(mixer)
    assert [row[2] for row in plan_rows] == [
        len((text or "").split()) for *_, text in corpus()
    ]
    for source, target in targets.items():
        source_docs = [
            (size, len(shards))
            for _, doc_source, size, shards in plan_rows
            if doc_source == source
        ]
        assert abs(sum(size * copies for size, copies in source_docs) - target) <= 20
        assert all(
            abs(copies - EPOCHS_BY_SOURCE[source]) < 1
            for size, copies in source_docs
            if size
        )
    assert {shard for *_, shards in plan_rows for shard in shards} == set(range(6))

    reversed_mixer = CorpusMixer(
        create_small_dataframe(strained, corpus()[::-1], SCHEMA), seed=3, block_words=50
    )
    assert collect_plan(reversed_mixer) == plan_rows
    assert collect_plan(CorpusMixer(mixer.docs, seed=4, block_words=50)) != plan_rows


def test_mix_emits_planned_rows_unchanged_and_shuffled(spark):
    # Include a duplicate row and rows with null IDs.
    input_rows = [
        *corpus(),
        corpus()[7],
        (None, None, "one"),
        (None, None, "and another"),
    ]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, input_rows, SCHEMA),
        "shards",
        "copy",
        "name",
        "target",
    )
    mixer = CorpusMixer(docs, block_words=50)
    mixed_df = mixer.mix(get_source_targets(mixer), shards=3)
    assert mixed_df.columns == docs.columns

    mixed_rows = mixed_df.select(
        "doc_id", "source", "text", F.spark_partition_id()
    ).collect()
    plan_rows = (
        mixer.plan(get_source_targets(mixer), 3)
        .select("doc_id", F.explode("shards"))
        .collect()
    )
    assert Counter((row[0], row[3]) for row in mixed_rows) == Counter(
        map(tuple, plan_rows)
    )
    assert {row[:3] for row in mixed_rows} <= set(input_rows)
    assert len({row.source for row in mixed_rows[:30]}) > 2


def test_tally_matches_plan_with_duplicate_and_null_ids(strained):
    duplicate_id_rows = [
        (700, None, "one"),
        (700, None, "two"),
        (700, None, "one and two"),
    ]
    input_rows = [
        *corpus(),
        *corpus()[:40],
        *duplicate_id_rows,
        *[(None, None, "no id")] * 3,
    ]
    docs = with_conflicting_columns(
        create_small_dataframe(strained, input_rows, SCHEMA),
        "size",
        "shard",
        "count",
        "unit",
    )
    mixer = CorpusMixer(docs, block_words=50)
    tally_df = mixer.tally(get_source_targets(mixer), shards=3)
    assert rows(tally_df.drop("taken")) == rows(
        mixer.plan(get_source_targets(mixer), shards=3)
    )
    assert rows(tally_df.filter("doc_id = 700").select("taken")) == [(2,), (2,), (6,)]
    assert CorpusMixer(docs.limit(0)).tally({}, shards=3).count() == 0


def test_block_size_grows_to_respect_max_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_MAX_BLOCKS", 20)
    mixer = CorpusMixer(
        create_small_dataframe(spark, [(n, "a", "w w") for n in range(100)], SCHEMA),
        block_words=1,
    )
    plan_df = mixer.plan({"a": 200}, shards=50).select(F.explode("shards"))
    assert list(Counter(rows(plan_df)).values()) == [10] * 10


def test_empty_input_produces_empty_mix(spark):
    mixer = CorpusMixer(create_small_dataframe(spark, [], SCHEMA))
    assert (
        mixer.sizes == {} and mixer.plan({}, 4).count() == mixer.mix({}, 4).count() == 0
    )
