"""Jobs that build the training matrix, select features and detect duplicate columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendprint.domain import CARD_ID_COL, PERIODS, TARGET_COL
from spendprint.features import cross_period, matrix, profiles
from spendprint.features.catalog import TRAINING_BLOCKS
from spendprint.features.cleaning import clean_purchases
from spendprint.features.store import FeatureStore
from spendprint.functions.dates import epoch_seconds
from spendprint.operators.columns import label_split_conditions
from spendprint.operators.duplicates import duplicate_columns
from spendprint.operators.joins import union_tables
from spendprint.operators.reshape import unpivot_features
from spendprint.session import (
    clean_up_shuffle_files,
    run_in_parallel,
    tune_for_wide_aggregates,
)
from spendprint.sources.csv_files import publish_csv
from spendprint.sources.inputs import Inputs
from spendprint.sources.manifests import (
    load_manifest,
    save_manifest,
    get_invalid_lines,
    get_valid_names,
)
from spendprint.sources.schemas import FEATURE_TABLES
from spendprint.sources.scratch import materialize
from spendprint.sources.store import Store


def cross_period_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each card's activation gaps, totals and customer lifetime value across periods."""
    inputs = Inputs(spark, input_dir)
    profiles_by_period = {
        period: profiles.card_profile(
            clean_purchases(inputs.purchases(period), period),
            spec=cross_period.TOTALS_SPEC,
        )
        for period in PERIODS
    }
    timestamp_cols = [
        f"{period}_purchase_date_{stat}"
        for period in PERIODS
        for stat in ("min", "max")
    ]
    feature_exprs = {
        **cross_period.activation_gaps(),
        **{name: epoch_seconds(name) for name in timestamp_cols},
        **cross_period.period_total_exprs(),
    }
    joined_df = cross_period.join_profiles(inputs.read("cards"), profiles_by_period)
    return joined_df.select(
        CARD_ID_COL, *(expr.alias(name) for name, expr in feature_exprs.items())
    )


def training_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble all 588 features per card from the feature store, building any missing blocks.

    Writes the wide ``matrix`` as a ``labelled`` and an ``unlabelled`` table, and returns it in long
    format, with one row per card and feature.
    """
    wide_df = stored_matrix(Inputs(spark, input_dir), Store(spark, output_dir))
    return unpivot_features(
        wide_df, matrix.NON_FEATURE_COLS, matrix.get_feature_names()
    ).drop("slot")


def select_manifest_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    manifest: str = "main",
) -> DataFrame:
    """Select the matrix features listed in a manifest, in manifest order.

    Writes the wide table ``selected/<manifest>`` and the outputs of `manifest_features`. Returns
    one row per card and feature, where ``slot`` is the feature's index in the model input.
    """
    inputs = Inputs(spark, input_dir)
    output_store = Store(spark, output_dir)
    feature_names = manifest_features(inputs, output_store, manifest)
    selected_df = matrix.build_training_matrix(
        FeatureStore(inputs, output_store), feature_names
    )
    with tune_for_wide_aggregates(spark):
        stored_df = output_store.section("selected").write(manifest, selected_df)
    flagged_df = stored_df.withColumn("labelled", F.isnotnull(TARGET_COL))
    return unpivot_features(flagged_df, [CARD_ID_COL, "labelled"], feature_names)


def duplicate_feature_columns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find feature columns that duplicate another feature on the unlabelled cards."""
    wide_df = _whole_matrix(Inputs(spark, input_dir), Store(spark, output_dir))
    with tune_for_wide_aggregates(spark):
        unlabelled_df = materialize(wide_df.filter(F.isnull(TARGET_COL)))
    return duplicate_columns(unlabelled_df, CARD_ID_COL, matrix.get_feature_names())


def manifest_features(inputs: Inputs, output_store: Store, manifest: str) -> list[str]:
    """Return the valid feature names in a manually maintained manifest.

    Saves the names to ``manifests/<manifest>``. Lines that do not match a known feature are skipped
    and reported in ``manifests/<manifest>_unusable``.
    """
    lines_df = inputs.read("feature_manifests")
    known_features = matrix.get_feature_names()
    manifest_store = output_store.section("manifests")
    run_in_parallel(
        inputs.spark,
        lambda: publish_csv(
            manifest_store,
            f"{manifest}_unusable",
            get_invalid_lines(lines_df, manifest, known_features),
        ),
        lambda: save_manifest(
            manifest_store,
            manifest,
            get_valid_names(lines_df, manifest, known_features),
        ),
    )
    return load_manifest(manifest_store, manifest)


def stored_matrix(inputs: Inputs, output_store: Store) -> DataFrame:
    """Return the stored ``matrix``, rebuilding it if it is missing or the inputs have changed."""
    matrix_store = output_store.made_from(inputs.signature(*FEATURE_TABLES))
    split_conditions = label_split_conditions(TARGET_COL)
    if not matrix_store.has("matrix"):
        wide_df = _whole_matrix(inputs, output_store)
        with matrix_store.replacing("matrix") as version, tune_for_wide_aggregates(
            inputs.spark
        ):
            version.write_split(wide_df, split_conditions)
        # Prevent shuffle files from accumulating on the executors across refreshes.
        clean_up_shuffle_files(inputs.spark)
    return union_tables(map(matrix_store.current("matrix").read, split_conditions))


def _whole_matrix(inputs: Inputs, output_store: Store) -> DataFrame:
    feature_store = FeatureStore(inputs, output_store)
    feature_store.build(TRAINING_BLOCKS)
    return matrix.build_training_matrix(feature_store)
