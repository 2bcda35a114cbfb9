"""Jobs that fit factorization machines on co-occurring categorical values.

The embedding jobs take the fields of `Factorization` as settings. Each saves its model under
``models``, and writes the number of passes, RMSE and convergence status under ``fits``.
"""

from dataclasses import replace
from typing import Annotated

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendprint.domain import CARD_ID_COL, CARD_CATEGORICAL_COLS, HIST
from spendprint.features import learned
from spendprint.features.store import FeatureStore
from spendprint.functions.codes import outlier_flag
from spendprint.models import factorization
from spendprint.models.folds import with_folds
from spendprint.operators import encode
from spendprint.operators.joins import lookup_join
from spendprint.session import create_small_dataframe
from spendprint.sources.csv_files import publish_csv
from spendprint.sources.inputs import Inputs
from spendprint.sources.store import Store

EmbeddingSetting = Annotated[object, factorization.Factorization]

_AUC_FOLDS = 5
_AUC_SEED = 18


def cooccurrence_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count purchases by location and category, zero-filling missing subsectors."""
    history = Inputs(spark, input_dir).purchases(HIST)
    return encode.cooccurrence_grid(
        history, learned.PURCHASE_CATEGORICAL_COLS, count="purchases"
    )


def fm_card_embeddings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    **settings: EmbeddingSetting,
) -> DataFrame:
    """Encode each card's categorical features as factors and biases learned from co-occurrence counts.

    Writes the model and the feature block, both named ``fm_card_embeddings``.
    """
    store = FeatureStore(Inputs(spark, input_dir), Store(spark, output_dir))
    _fit_and_report(learned.CARD_EMBEDDINGS, store, settings)
    return learned.CARD_EMBEDDINGS.write(store)


def fm_purchase_embeddings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    **settings: EmbeddingSetting,
) -> DataFrame:
    """Learn factors and biases for cities, merchant categories, states and subsectors.

    Writes the model ``fm_purchase_embeddings`` and returns the `cooccurrence_grid` with fitted values.
    """
    store = FeatureStore(Inputs(spark, input_dir), Store(spark, output_dir))
    standalone_block = replace(
        learned.PURCHASE_EMBEDDINGS, name="fm_purchase_embeddings"
    )
    return _fit_and_report(standalone_block, store, settings)


def purchase_embedding_block(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    **settings: EmbeddingSetting,
) -> DataFrame:
    """Average the location and category embeddings of each card's purchases.

    Writes the model and the feature block, both named ``purchase_embedding_block``. The result also
    includes each card's number of ``purchases`` and the model's RMSE on the full grid as ``grid_rmse``.
    """
    store = FeatureStore(Inputs(spark, input_dir), Store(spark, output_dir))
    _fit_and_report(learned.PURCHASE_EMBEDDINGS, store, settings)
    counts = (
        store.inputs.purchases(HIST)
        .groupBy(CARD_ID_COL)
        .agg(F.count("*").alias("purchases"))
    )
    rmse = F.lit(learned.PURCHASE_EMBEDDINGS.fit_notes(store)["rmse"])
    embeddings = learned.PURCHASE_EMBEDDINGS.write(store)
    return counts.join(embeddings, CARD_ID_COL).withColumn("grid_rmse", rmse)


def fm_outlier_score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cross_validate: bool = False,
) -> DataFrame:
    """Score each card's outlier risk from its three categorical columns, for use as a feature.

    Writes the model and the feature block, both named ``fm_outlier_score``. The result includes the
    ``auc`` on labelled cards and, with ``cross_validate``, the five-fold cross-validated ``cv_auc``.
    """
    store = FeatureStore(Inputs(spark, input_dir), Store(spark, output_dir))
    scores = learned.OUTLIER_SCORE.fit(store).toDF(
        *CARD_CATEGORICAL_COLS, factorization.SCORE
    )
    learned.OUTLIER_SCORE.write(store)
    cards = store.inputs.read("cards").withColumn("outliers", outlier_flag())
    scored = lookup_join(cards, scores, CARD_CATEGORICAL_COLS).select(
        CARD_ID_COL, "outliers", factorization.SCORE
    )

    metrics = {"auc": factorization.area_under_roc(scored, "outliers")}
    if cross_validate:
        labelled = cards.dropna(subset=["outliers"])
        cards_with_folds = with_folds(
            labelled, _AUC_FOLDS, _AUC_SEED, strata=["outliers"]
        )
        metrics["cv_auc"] = factorization.cross_validated_auc(
            cards_with_folds, CARD_CATEGORICAL_COLS, "outliers", _AUC_FOLDS
        )
    return scored.withColumns(
        {name: F.lit(auc).cast("double") for name, auc in metrics.items()}
    )


def _fit_and_report(
    block: learned.LearnedBlock, store: FeatureStore, settings: dict[str, object]
) -> DataFrame:
    fitted_grid = block.fit(store, **settings)
    metrics = map(block.fit_notes(store).get, ("passes", "converged", "rmse"))
    report = create_small_dataframe(
        store.spark, [list(metrics)], "passes int, converged boolean, rmse double"
    )
    publish_csv(store.section("fits", block.table), block.name, report)
    return fitted_grid
