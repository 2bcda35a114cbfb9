"""Test that feature blocks are built and joined using the bucketing of the cleaned purchases."""

from datetime import datetime, timedelta

import pytest

from spendprint.domain import CARD_ID_COL, CARD_CATEGORICAL_COLS
from spendprint.features import matrix, store
from spendprint.plans import matrix as jobs
from spendprint.session import GROUP_ROWS, tune_for_wide_aggregates
from spendprint.sources.inputs import Inputs
from spendprint.sources.store import Store
from tests.support import assert_same_rows, plan, track_rows_shuffled
from tests.tables import make_purchase, write_tables

CARDS, CROWDED_PURCHASES = 600, 400
FEATURES = {
    "card_profile": "hist_merchant_id_nunique",
    "profile_by_authorization": "n_hist_auth_merchant_id_nunique",
    "frequency_rank_encoding": "hist_city_id_count_mean",
    "unknown_id_stats": "hist_city_minus_one_sum",
    "activity_by_age": "hist_agg_flag_0",
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Create inputs with many regular cards and one skewed card, with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS, 100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    card_indices = [*range(CARDS)] * 3 + [0] * CROWDED_PURCHASES
    history = [
        make_purchase(
            card_id=f"C_{card}",
            merchant_id=f"M_{n % 7}",
            city_id=n % 11 - 1 if card else 3,
            authorized_flag="Y" if n % 13 < 7 else "N",
            purchase_date=datetime(2017, 5, 1) + timedelta(n % 7 * 4),
        )
        for n, card in enumerate(card_indices)
    ]
    cards = [
        {CARD_ID_COL: f"C_{n}", **dict.fromkeys(CARD_CATEGORICAL_COLS, 1)}
        for n in range(CARDS + 1)
    ]
    input_dir = tmp_path_factory.mktemp("crowded")
    return Inputs(
        session, write_tables(input_dir, cards=cards, hist_transactions=history)
    )


@pytest.fixture(scope="module")
def built(inputs, tmp_path_factory):
    """Return a three-bucket feature store and the number of rows shuffled to build it."""
    output = Store(inputs.spark, tmp_path_factory.mktemp("built") / "a card's blocks")
    feature_store = store.FeatureStore(inputs, output)
    with pytest.MonkeyPatch.context() as patch, track_rows_shuffled(
        inputs.spark
    ) as shuffle_counts:
        patch.setattr(store, "tasks_for_passes", lambda *_: 3, raising=False)
        feature_store.build(FEATURES)
    return feature_store, sum(shuffle_counts)


def test_build_shuffles_each_purchase_once_and_no_per_card_rows(built):
    feature_store, shuffled_rows = built
    purchase_count = 3 * CARDS + CROWDED_PURCHASES
    # With such a low group size limit, skew detection counts every card.
    skew_detection_rows = CARDS
    assert (
        purchase_count <= shuffled_rows - skew_detection_rows < purchase_count + CARDS
    )
    cleaned_df = feature_store.section("cleaned", "hist_transactions").read(
        "hist_transactions"
    )
    assert cleaned_df.count() == purchase_count and "crowded" not in cleaned_df.columns
    assert feature_store.spark.sql("SHOW TABLES LIKE 'spendprint*'").isEmpty()


def test_training_matrix_shuffles_and_sorts_cards_but_not_blocks(built):
    feature_store, _ = built
    with tune_for_wide_aggregates(feature_store.spark):
        plan_text = plan(matrix.build_training_matrix(feature_store, FEATURES.values()))
    assert plan_text.count("Exchange") == plan_text.count("Sort [") == 1


def test_stored_blocks_match_blocks_computed_from_purchases(inputs, built):
    stores = built[0], store.FeatureStore(inputs, Store(inputs.spark))
    assert_same_rows(
        *(
            matrix.build_training_matrix(feature_store, FEATURES.values())
            for feature_store in stores
        )
    )


def test_duplicate_detection_avoids_sorting_blocks_regardless_of_session_config(
    built, monkeypatch
):
    feature_store, plans = built[0], []
    session = feature_store.spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.legacy.bucketedTableScan.outputOrdering", False)
    job_dirs = feature_store.inputs.folder, feature_store.blocks.root.rpartition("/")[0]

    def build_matrix_subset(inputs, output):
        return matrix.build_training_matrix(
            store.FeatureStore(inputs, output), FEATURES.values()
        )

    monkeypatch.setattr(jobs, "_whole_matrix", build_matrix_subset)
    monkeypatch.setattr(jobs, "materialize", lambda df: plans.append(plan(df)))
    monkeypatch.setattr(jobs, "duplicate_columns", lambda *_: None)
    jobs.duplicate_feature_columns(session, *job_dirs)
    assert [
        (plan_text.count("Exchange"), plan_text.count("Sort [")) for plan_text in plans
    ] == [(1, 1)]
