"""Jobs that predict each card's loyalty score with cross-validated boosted trees.

Labelled cards get out-of-fold predictions; unlabelled cards get the mean of all fold models. Each
job saves its predictions to the stacking store, and its models, fold scores and prediction file
under ``runs/<run name>``.

Every job accepts the fields of `Choices` and `Boosting` as settings. By default, each fold stops
early after 200 trees without improvement, and is capped at 20,000 trees.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendprint.domain import CARD_ID_COL, CARD_CATEGORICAL_COLS, FOLD_COL, TARGET_COL
from spendprint.features import matrix
from spendprint.features.catalog import TRAINING_BLOCKS
from spendprint.features.store import FeatureStore
from spendprint.functions.codes import raw_target
from spendprint.functions.rowwise import null_count
from spendprint.models.boosting import DEEP, STANDARD, Boosting, cross_validate
from spendprint.models.runs import ModelRun
from spendprint.models.scoring import PREDICTION
from spendprint.plans.workbench import ModelSetting, Workbench
from spendprint.session import parallel_map, tune_for_wide_aggregates
from spendprint.sources.inputs import Inputs
from spendprint.sources.schemas import TYPED_TABLES
from spendprint.sources.scratch import create_temporary_folder
from spendprint.sources.store import Store

# Blocks describing card behaviour over time, which the training matrix excludes.
_BEHAVIOUR_BLOCKS = (
    "card_profile",
    "hist_trailing_stats",
    "cumulative_approval_rate",
    "repurchase_stats",
    "spend_trend",
    "merchant_attributes",
    "merchant_activity",
    "fm_card_embeddings",
)


def boosted_cv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    manifest: str = "main",
    **settings: ModelSetting,
) -> DataFrame:
    """Train the standard five-fold model on a manifest's features, as the ``boosted`` run."""
    workbench = Workbench(spark, input_dir, output_dir, **settings)
    return workbench.train(
        "boosted", manifest, workbench.settings(STANDARD)
    ).predictions()


def deep_boosted_cv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    manifest: str = "main",
    **settings: ModelSetting,
) -> DataFrame:
    """Train deeper trees at a lower learning rate on eleven folds, as the ``deep_boosted`` run."""
    workbench = Workbench(spark, input_dir, output_dir, **settings)
    return workbench.train(
        "deep_boosted", manifest, workbench.settings(DEEP)
    ).predictions()


def train_on_selected_blocks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run: str = "chosen_blocks",
    **settings: ModelSetting,
) -> DataFrame:
    """Train on all columns of the given feature ``blocks``, building any missing from the store.

    Defaults to the profile, trend, merchant and card embedding blocks, with the card codes as
    categorical features. Returns each card's prediction, its null feature count, and the number of
    trees in its fold's model.
    """
    workbench = Workbench(
        spark, input_dir, output_dir, **{"blocks": _BEHAVIOUR_BLOCKS, **settings}
    )
    params = workbench.settings(
        STANDARD.changed(min_gain=9.82, categories=CARD_CATEGORICAL_COLS)
    )
    features = workbench.available()
    (df,) = workbench.tables(features, params)
    cv_model = cross_validate(df, features, params)
    predictions_df = workbench.record(
        ModelRun(workbench.results(params), run), cv_model, df
    )

    count_cols = F.lit(len(features)).alias("feature_count"), null_count(
        features
    ).alias("nans")
    tree_count = F.element_at(
        F.lit([model.tree_count for model in cv_model.models]), F.col(FOLD_COL)
    )
    results_df = predictions_df.select(
        CARD_ID_COL, FOLD_COL, tree_count.alias("tree_count"), PREDICTION
    )
    return df.select(CARD_ID_COL, TARGET_COL, *count_cols).join(results_df, CARD_ID_COL)


def variance_model_cv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    stratified: bool = False,
    **settings: ModelSetting,
) -> DataFrame:
    """Build the variance features from the raw tables and train on them, as the ``variance`` run.

    ``stratified`` distributes outliers evenly across folds. Any ``blocks`` are joined as extra
    features. Reports feature importance by gain and returns the predictions.
    """
    workbench = Workbench(spark, input_dir, output_dir, **settings)
    params = workbench.settings(STANDARD.changed(folds=11, seed=326))
    build = partial(matrix.variance_model_matrix, workbench.inputs)
    df = _build_training_table(workbench, build, params, stratified)
    run = ModelRun(workbench.output, "variance")
    predictions_df = run.record(
        cross_validate(df, matrix.get_numeric_features(df), params), df
    )
    run.report_importance("gain", divisor=1, top=40)
    return predictions_df


def compact_model_cv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    **settings: ModelSetting,
) -> DataFrame:
    """Build the compact features from the raw tables and predict both the score and its raw ratio.

    The runs are ``compact`` and ``compact_raw``. Any ``blocks`` are joined as extra features.
    """
    workbench = Workbench(spark, input_dir, output_dir, **settings)
    params = workbench.settings(STANDARD.changed(folds=11))
    df = _build_training_table(
        workbench, partial(matrix.compact_model_matrix, workbench.store), params
    )
    features = matrix.get_numeric_features(df)
    df = df.withColumn("target_raw", raw_target())
    run_names = {TARGET_COL: "compact", "target_raw": "compact_raw"}

    def train(label_col: str) -> DataFrame:
        cv_model = cross_validate(df, features, params, label_col)
        return ModelRun(workbench.output, run_names[label_col]).record(cv_model, df)

    scores_df, ratios_df = parallel_map(spark, train, run_names)
    return scores_df.join(
        ratios_df.drop(FOLD_COL).withColumnRenamed(PREDICTION, "prediction_raw"),
        CARD_ID_COL,
    )


def feature_importance_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    manifest: str = "main",
    measure: str = "splits",
    top: int = 100,
    threshold: float | None = None,
    **settings: ModelSetting,
) -> DataFrame:
    """Rank a manifest's features by importance (``splits`` or ``gain``) across the fold models.

    Writes ``importance`` and ``top_features`` under ``runs/importance``. The latter contains the
    ``top`` features, excluding any whose mean importance is at or below ``threshold``.
    """
    workbench = Workbench(spark, input_dir, output_dir, **settings)
    params = workbench.settings(STANDARD)
    features = workbench.features(manifest)
    run = ModelRun(workbench.output, "importance")
    run.save_models(
        cross_validate(*workbench.tables(features, params), features, params)
    )
    return run.report_importance(measure, params.folds, top, threshold)


def learning_curves(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    manifest: str = "main",
    **settings: ModelSetting,
) -> DataFrame:
    """Report each fold's validation error by tree count, to tune the learning rate and patience.

    ``chosen`` marks the tree count selected by early stopping. If that is the last iteration, more
    trees are likely to help. The table is also written to ``runs/learning/learning_curves``.
    """
    workbench = Workbench(spark, input_dir, output_dir, **settings)
    params = workbench.settings(STANDARD)
    features = workbench.features(manifest)
    cv_model = cross_validate(*workbench.tables(features, params), features, params)
    return ModelRun(workbench.output, "learning").report_learning(cv_model)


def predict_with_saved_models(
    spark: SparkSession, input_dir: str, output_dir: str, *, run: str = "boosted"
) -> DataFrame:
    """Score the unlabelled cards with the saved models of an earlier ``run``, without retraining.

    The run must have been trained on the training matrix or on selected blocks. Features are
    recomputed from the current input using the scales saved with the run, so newer purchases are
    included and a card's prediction does not depend on which other cards are present. Writes and
    returns ``runs/<run>/rescored``.
    """
    saved_run = ModelRun(Store(spark, output_dir), run)
    cv_model = saved_run.load_models()
    blocks = saved_run.summary.get("blocks")
    scales_store = Store(spark, saved_run.results.current("scales").path())
    temp_store = Store(spark, create_temporary_folder(spark).path)
    feature_store = FeatureStore(
        Inputs(spark, input_dir), temp_store, frozen=scales_store, unlabelled=True
    )
    if blocks:
        df = matrix.build_block_matrix(feature_store, blocks)
    else:
        df = matrix.build_training_matrix(feature_store, cv_model.features)
    unlabelled_df = df.filter(F.isnull(TARGET_COL)).withColumn(
        FOLD_COL, F.lit(None).cast("int")
    )
    with tune_for_wide_aggregates(spark):
        return saved_run.results.write(
            "rescored", cv_model.predict(unlabelled_df).select(CARD_ID_COL, PREDICTION)
        )


def run_end_to_end_pipeline(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    manifest: str = "main",
    **settings: ModelSetting,
) -> DataFrame:
    """Run every stage from the raw tables to the filled prediction template, as the ``final`` run.

    The pipeline runs in two passes. The first stops once the feature blocks are stored. The second
    restarts from the beginning, as it would after a failure, and skips stages already completed for
    the same inputs and settings. Returns the filled template with the cross-validated RMSE.
    """
    create_workbench = partial(
        Workbench, spark, input_dir, Store(spark, output_dir).root, **settings
    )
    _run_stages(create_workbench(), manifest, stop_after_blocks=True)
    run = _run_stages(create_workbench(), manifest)
    cv_rmse = F.lit(run.summary["rmse"]).alias("cv_rmse")
    return run.submission().select(
        CARD_ID_COL, F.isnotnull(TARGET_COL).alias("known"), TARGET_COL, cv_rmse
    )


def _build_training_table(
    workbench: Workbench,
    build: Callable[[], DataFrame],
    params: Boosting,
    stratified: bool = False,
) -> DataFrame:
    def build_with_blocks() -> DataFrame:
        return matrix.join_feature_blocks(build(), workbench.store, workbench.blocks)

    return workbench.with_folds(
        build_with_blocks if workbench.blocks else build, [params], stratified
    )[0]


def _run_stages(
    workbench: Workbench, manifest: str, stop_after_blocks: bool = False
) -> ModelRun | None:
    workbench.inputs.check(*TYPED_TABLES, "feature_manifests")
    workbench.store.build(TRAINING_BLOCKS)
    if stop_after_blocks:
        return None
    params = workbench.settings(STANDARD)
    run = workbench.train("final", manifest, params, again=False)
    if not run.results.has("top_features"):
        run.report_importance("splits", params.folds, top=100)
    if not run.is_submitted:
        run.fill_template(
            workbench.inputs.read("prediction_template"), run.predictions()
        )
    return run
