"""Factorization machines on categorical columns, for level embeddings and risk scoring."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import FMClassifier
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import FMRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.domain import FOLD_COL
from spendprint.operators.joins import lookup_join
from spendprint.operators.ordering import with_position
from spendprint.session import parallel_map, create_small_dataframe, tasks_for_passes

SCORE = "score"

_MIN_ROWS_PER_TASK = 20_000
_INITIAL_ITERATIONS = 32


@dataclass(frozen=True)
class Factorization:
    """Hyperparameters for fitting embeddings.

    ``penalty`` is the L2 penalty on factors and biases. A fit has converged once doubling the
    iterations changes the RMSE by at most ``tolerance`` times the label's standard deviation.
    """

    factors: int = 1
    penalty: float = 0.0002
    max_passes: int = 1000
    tolerance: float = 0.01
    rate: float = 0.1
    seed: int = 18


class Embeddings(NamedTuple):
    """A factorization machine fitted to ``num`` minus its ``mean``, with training metrics."""

    model: PipelineModel
    mean: float
    rmse: float
    passes: int
    converged: bool


def fit_embeddings(
    grid_df: DataFrame, columns: Sequence[str], settings: Factorization
) -> Embeddings:
    """Fit ``num`` of a `cooccurrence_grid` with a bias and latent factors for each level."""
    # Log counts grow with the dataset size. Without centring, the factors absorb that offset and
    # then need hundreds of iterations to converge.
    mean, stddev, cell_count = grid_df.agg(
        F.avg("num"), F.stddev_pop("num"), F.count("*")
    ).first()
    if not cell_count:
        raise ValueError("there are no cells to learn from")
    centred_df = _repartition_for_training(grid_df, cell_count).withColumn(
        "label", F.col("num") - mean
    )
    encoder = Pipeline(stages=_build_encoding_stages(columns, unseen="error")).fit(
        centred_df
    )
    encoded_df = encoder.transform(centred_df)
    regressor = FMRegressor(
        factorSize=settings.factors,
        regParam=settings.penalty,
        stepSize=settings.rate,
        seed=settings.seed,
        tol=0.0,
    )

    # Spark has no warm start and does not report convergence, so refit with more iterations.
    iterations = min(_INITIAL_ITERATIONS, settings.max_passes)
    previous_rmse = math.inf
    while True:
        fm_model = regressor.setMaxIter(iterations).fit(encoded_df)
        rmse = RegressionEvaluator().evaluate(fm_model.transform(encoded_df))
        converged = abs(previous_rmse - rmse) <= settings.tolerance * stddev
        if converged or iterations == settings.max_passes:
            model = PipelineModel([*encoder.stages, fm_model])
            return Embeddings(model, mean, rmse, iterations, converged)
        iterations = min(2 * iterations, settings.max_passes)
        previous_rmse = rmse


def with_embeddings(df: DataFrame, embeddings: Embeddings) -> DataFrame:
    """Add each level's ``{column}_fm_factor_{i}`` and ``{column}_fm_bias``, and ``fitted``.

    ``fitted`` is the sum of an intercept, the biases and the factors' pairwise dot products.
    """
    indexer, *_, fm_model = embeddings.model.stages
    columns = indexer.getInputCols()
    factor_size = fm_model.getFactorSize()
    weights = iter(
        zip(fm_model.linear.toArray(), fm_model.factors.toArray(), strict=True)
    )
    factor_cols = {
        name: [f"{name}_fm_factor_{i}" for i in range(factor_size)] for name in columns
    }
    bias_cols = [f"{name}_fm_bias" for name in columns]

    embedded_df = df
    for name, bias_col, levels in zip(
        columns, bias_cols, indexer.labelsArray, strict=True
    ):
        rows = [(level, b, *f) for level, (b, f) in zip(levels, weights, strict=False)]
        weights_ddl = ", ".join(
            f"{column} double" for column in (bias_col, *factor_cols[name])
        )
        weights_df = create_small_dataframe(
            df.sparkSession, rows, f"{name} string, {weights_ddl}"
        )
        lookup_df = weights_df.withColumn(
            name, F.col(name).cast(df.schema[name].dataType)
        )
        embedded_df = lookup_join(embedded_df, lookup_df, [name])

    interactions = [
        f"{a} * {b}"
        for left, right in combinations(factor_cols.values(), 2)
        for a, b in zip(left, right, strict=True)
    ]
    fitted = F.lit(embeddings.mean + fm_model.intercept) + F.expr(
        " + ".join([*bias_cols, *interactions])
    )
    all_factor_cols = [column for names in factor_cols.values() for column in names]
    return embedded_df.select(
        *df.columns, *all_factor_cols, *bias_cols, fitted.alias("fitted")
    )


def fit_classifier(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    factor_size: int = 4,
    max_iter: int = 40,
    step_size: float = 0.2,
    reg_param: float = 0.002,
    seed: int = 18,
) -> PipelineModel:
    """Fit a binary classifier on the labelled rows. The model can also score unseen levels."""
    classifier = FMClassifier(
        labelCol=label,
        factorSize=factor_size,
        maxIter=max_iter,
        stepSize=step_size,
        regParam=reg_param,
        seed=seed,
    )
    labelled_df = df.select(*columns, label).dropna(subset=[label])
    row_count = labelled_df.count()
    if not row_count:
        raise ValueError(f"no row has a value for {label}")
    pipeline = Pipeline(
        stages=[*_build_encoding_stages(columns, unseen="keep"), classifier]
    )
    return pipeline.fit(_repartition_for_training(labelled_df, row_count))


def with_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the classifier's probability that the label is 1."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(SCORE)
    )


def area_under_roc(scored_df: DataFrame, label: str) -> float | None:
    """Compute the exact ROC AUC, counting tied positive-negative pairs as half.

    Return ``None`` if either class is missing.
    """
    counts_df = scored_df.groupBy(SCORE).agg(
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    )
    ranked_df = with_position(counts_df, [SCORE], "below", weight="negatives")
    u_statistic_sql = "sum(positives * (below + negatives / 2))"
    pair_count_sql = "double(sum(positives)) * sum(negatives)"
    return ranked_df.selectExpr(
        f"try_divide({u_statistic_sql}, {pair_count_sql})"
    ).first()[0]


def cross_validated_auc(
    df: DataFrame, columns: Sequence[str], label: str, num_folds: int
) -> float | None:
    """Return the mean `area_under_roc` over the held-out folds that contain both classes."""

    def evaluate_fold(fold: int) -> float | None:
        model = fit_classifier(df.filter(F.col(FOLD_COL) != fold), columns, label)
        return area_under_roc(
            with_score(df.filter(F.col(FOLD_COL) == fold), model), label
        )

    fold_aucs = parallel_map(df.sparkSession, evaluate_fold, range(1, num_folds + 1))
    valid_aucs = [auc for auc in fold_aucs if auc is not None]
    return fmean(valid_aucs) if valid_aucs else None


def _repartition_for_training(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition by row count, as highly compressed codes yield too few partitions to train on."""
    return df.repartition(
        tasks_for_passes(df.sparkSession, row_count, _MIN_ROWS_PER_TASK)
    )


def _build_encoding_stages(
    columns: Sequence[str], unseen: str
) -> list[Estimator | Transformer]:
    index_cols, vector_cols = (
        [f"_{name}_{suffix}" for name in columns] for suffix in ("index", "vector")
    )
    indexer = StringIndexer(
        inputCols=list(columns),
        outputCols=index_cols,
        stringOrderType="alphabetAsc",
        handleInvalid=unseen,
    )
    encoder = OneHotEncoder(
        inputCols=index_cols, outputCols=vector_cols, dropLast=False
    )
    assembler = VectorAssembler(inputCols=vector_cols, outputCol="features")
    return [indexer, encoder, assembler]
