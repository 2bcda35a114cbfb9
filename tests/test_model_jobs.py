"""Test the model jobs end to end, checking held-out accuracy and written output."""

from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from spendprint.plans import factorization, training
from spendprint.sources.store import Store

# A few trees at a high learning rate are enough to exercise a job end to end.
FAST_SETTINGS = {"max_trees": 10, "rate": 0.05}


class JobResult(NamedTuple):
    result: pd.DataFrame
    output: Store

    def csv(self, run, name):
        csv_dir = Path(self.output.section("runs").section(run).current(name).path())
        return pd.concat(
            map(pd.read_csv, sorted(csv_dir.glob("*.csv"))), ignore_index=True
        )

    def files(self, section):
        return set(Path(self.output.root, section).rglob("*"))


def of(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def cards(medium_dir):
    return pd.read_parquet(f"{medium_dir}/cards.parquet").set_index("card_id")


def rmse(predicted, actual):
    return np.sqrt(np.mean((predicted - actual) ** 2))


def assert_cross_validated(result, cards, num_folds):
    predictions = result.set_index("card_id", verify_integrity=True)
    pd.testing.assert_series_equal(predictions.target[cards.index], cards.target)
    assert np.isfinite(predictions.prediction).all()
    assert (predictions.fold.isna() == predictions.target.isna()).all()
    fold_sizes = predictions.fold.value_counts()
    assert (
        sorted(fold_sizes.index) == list(range(1, num_folds + 1))
        and fold_sizes.max() - fold_sizes.min() <= 1
    )
    assert rmse(predictions.prediction, predictions.target) < cards.target.std(ddof=0)


RUNS = {
    training.boosted_cv: ("boosted", 5),
    training.deep_boosted_cv: ("deep_boosted", 11),
    training.variance_model_cv: ("variance", 11),
    training.compact_model_cv: ("compact", 11),
}


def test_prediction_requires_saved_models(spark, small_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="models"):
        training.predict_with_saved_models(spark, small_dir, str(tmp_path))


@pytest.mark.parametrize(("max_passes", "converged"), [(3, False), (1000, True)])
def test_embedding_job_reports_convergence(
    spark, small_dir, tmp_path, max_passes, converged
):
    settings = {
        "factors": 2,
        "penalty": 0.01,
        "max_passes": max_passes,
        "tolerance": 0.2,
    }
    embeddings_df = factorization.fm_card_embeddings(
        spark, small_dir, str(tmp_path), **settings
    )
    assert "feature_3_fm_factor_1" in embeddings_df.columns
    report = pd.concat(map(pd.read_csv, tmp_path.glob("fits/**/*.csv"))).iloc[0]
    assert report.converged == converged == (report.passes < max_passes)
