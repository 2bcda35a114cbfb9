"""Cross-validation jobs: fold assignment, out-of-fold encoding, and baseline scores and outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendprint.domain import CARD_ID_COL, CARD_CATEGORICAL_COLS, FOLD_COL
from spendprint.features.cards import OUTLIER_ENCODINGS
from spendprint.functions.codes import outlier_flag
from spendprint.models.baseline import level_mean_predictions
from spendprint.models.folds import assign_card_folds, hashed_fold
from spendprint.models.runs import ModelRun, StackingStore
from spendprint.models.scoring import fold_scores
from spendprint.operators.aggregate import with_group_stats
from spendprint.operators.encode import target_encode
from spendprint.sources.inputs import Inputs
from spendprint.sources.store import Store

_FOLDS = 5
_SEED = 6


def assign_folds(
    spark: SparkSession, input_dir: str, *, folds: int = _FOLDS, seed: int = _SEED
) -> DataFrame:
    """Randomly assign the labelled cards to folds of equal size."""
    folds_df = assign_card_folds(Inputs(spark, input_dir).read("cards"), folds, seed)
    return with_group_stats(folds_df, [FOLD_COL], {FOLD_COL: ["size"]}).select(
        CARD_ID_COL, FOLD_COL, "fold_size"
    )


def stratified_folds(
    spark: SparkSession, input_dir: str, *, folds: int = 11, seed: int = 326
) -> DataFrame:
    """Randomly assign the labelled cards to folds, stratified by the outlier flag."""
    return assign_card_folds(
        Inputs(spark, input_dir).read("cards"), folds, seed, stratified=True
    )


def out_of_fold_outlier_encoding(spark: SparkSession, input_dir: str) -> DataFrame:
    """Target-encode the categorical card columns by their out-of-fold outlier rate."""
    cards_df = _read_cards_with_hashed_folds(spark, input_dir).withColumn(
        "outliers", outlier_flag()
    )
    encoded_df = target_encode(cards_df, CARD_CATEGORICAL_COLS, "outliers", _FOLDS)
    return encoded_df.select(CARD_ID_COL, FOLD_COL, *OUTLIER_ENCODINGS)


def cv_score_report(
    spark: SparkSession, input_dir: str, *, code: str = "feature_1"
) -> DataFrame:
    """Report per-fold RMSE and its spread for a baseline predicting the mean target by ``code``."""
    cards_df = _read_cards_with_hashed_folds(spark, input_dir)
    return fold_scores(level_mean_predictions(cards_df, code, _FOLDS))


def fold_average_predictions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    code: str = "feature_1",
) -> DataFrame:
    """Fill the prediction template with the average of the baseline's fold models.

    Writes ``submission`` and ``unpredicted`` under ``runs/baseline``, and returns the former.
    """
    predictions_df = level_mean_predictions(
        _read_cards_with_hashed_folds(spark, input_dir), code, _FOLDS
    )
    template_df = Inputs(spark, input_dir).read("prediction_template")
    return ModelRun(Store(spark, output_dir), "baseline").fill_template(
        template_df, predictions_df
    )


def stacking_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    runs: Sequence[str] = ("a:feature_1", "b:feature_2", "a:feature_3"),
) -> DataFrame:
    """Save baseline ``runs``, each given as ``name:code``, and return the whole stacking store.

    Saving a run overwrites any earlier run of the same name and leaves the others unchanged.
    """
    cards_df = _read_cards_with_hashed_folds(spark, input_dir)
    store = StackingStore(Store(spark, output_dir))
    for name, code in (run.split(":") for run in runs):
        store.save(name, level_mean_predictions(cards_df, code, _FOLDS, refit=True))
    return store.read()


def _read_cards_with_hashed_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    return (
        Inputs(spark, input_dir)
        .read("cards")
        .withColumn(FOLD_COL, hashed_fold(_FOLDS, _SEED))
    )
