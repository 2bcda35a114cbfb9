"""Tests for computing only what a saved model needs: its encoding levels and unlabelled cards."""

import pytest

from spendprint.features import matrix
from spendprint.features.store import FeatureStore
from spendprint.operators import joins
from spendprint.plans import training
from spendprint.sources.inputs import Inputs
from spendprint.sources.store import Store
from tests.support import assert_same_rows, rows, track_rows_shuffled

FEATURES = [
    "hist_city_id_count_mean",
    "hist_purchase_amount_std",
    "n_hist_auth_price_mean",
]


@pytest.mark.parametrize(("words", "most"), [(1 << 19, 510), (16, 3000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    facts_df = spark.range(5000).selectExpr("concat('C_', id) AS card_id", "id")
    keys_df = facts_df.filter("id % 10 = 0")
    filtered_rows = rows(
        joins.bloom_prefilter(facts_df, keys_df.union(keys_df), "card_id")
    )
    assert (
        set(rows(keys_df)) <= set(filtered_rows)
        and len(set(filtered_rows)) == len(filtered_rows) < most
    )


def test_fitting_only_required_levels_produces_same_features(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    minimal_store = FeatureStore(inputs, Store(spark))
    full_store = FeatureStore(inputs, Store(spark))
    full_store.build(["frequency_rank_encoding"])
    expected_df = matrix.build_training_matrix(full_store, FEATURES)
    assert_same_rows(matrix.build_training_matrix(minimal_store, FEATURES), expected_df)
    assert sorted(minimal_store.scales("hist_transactions").store.names()) == [
        "floor",
        "levels_of_city_id",
    ]

    for training_store in (minimal_store, full_store):
        training_store.save_scales(scales := Store(spark))
        scoring_store = FeatureStore(
            inputs, Store(spark), frozen=scales, unlabelled=True
        )
        actual_df = matrix.build_training_matrix(scoring_store, FEATURES)
        assert_same_rows(
            actual_df.filter("target IS NULL"), expected_df.filter("target IS NULL")
        )


def test_unlabelled_feature_store_requires_frozen_scales(spark, small_dir):
    with pytest.raises(ValueError, match="frozen scales"):
        FeatureStore(Inputs(spark, small_dir), Store(spark), unlabelled=True)


def test_rescoring_does_not_shuffle_purchases_of_labelled_cards(
    spark, small_dir, tmp_path
):
    params = {"max_trees": 1, "folds": 2, "depth": 2, "min_leaf_rows": 5}
    expected_df = training.boosted_cv(spark, small_dir, str(tmp_path), **params).filter(
        "fold IS NULL"
    )
    with track_rows_shuffled(spark) as shuffle_row_counts:
        rescored_df = training.predict_with_saved_models(
            spark, small_dir, str(tmp_path)
        )
    assert_same_rows(rescored_df, expected_df.select("card_id", "prediction"))
    unlabelled_purchases_df = (
        Inputs(spark, small_dir)
        .purchases("hist")
        .join(expected_df, "card_id", "left_semi")
    )
    assert 0 < max(shuffle_row_counts) <= unlabelled_purchases_df.count()
