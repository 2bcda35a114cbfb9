"""Quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features approximate a Gaussian kernel, reducing the fit to a linear problem whose
normal equations are accumulated per partition. Isotonic regression then maps ridge scores to the
fraction of good documents. It is fitted on leave-one-out scores, which have a closed form for ridge
regression, so both steps use every label while the calibration remains out of sample. All labelled
rows are used, and the amount of data collected from executors does not grow with the row count.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendprint.llm.batches import apply_sliced_udf
from spendprint.llm.columns import document_id, sanitized_text
from spendprint.llm.matrices import (
    as_lists,
    as_matrix,
    split_batches,
    compute_gram_matrices,
)
from spendprint.llm.text_statistics import STATISTICS, text_statistics
from spendprint.operators.joins import fits_broadcast, inner_lookup_join
from spendprint.sources.scratch import materialized

# Calibration bin width and score range. Ridge scores can overshoot their targets of 0 and 1.
_BIN_WIDTH = 1 / 512
_SCORE_RANGE = (-0.5, 1.5)
# Prevents a near-constant statistic from turning a small change, like a rare digit, into an outlier.
_MIN_STDDEV = 0.03


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, plus an intercept term.

    Kernels extrapolate poorly, so each statistic is first clipped to its ``limits``. For example, a
    text longer than any training example is treated as having the maximum training length.
    """

    frequencies: np.ndarray
    phases: np.ndarray
    limits: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, limits: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample random features for the kernel ``exp(-|(x - y) / bandwidths|**2 / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), num_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, num_features), limits)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = np.clip(statistics, *self.limits) @ self.frequencies + self.phases
        cosines = np.cos(angles) * np.sqrt(2 / len(self.phases))
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """A feature map, ridge weights, and a monotonic curve from ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the full text would be labelled good.

        The score depends only on the text. Null text is treated as empty, with all statistics 0.
        Rows are scored without a shuffle, and duplicate rows are preserved.
        """
        return docs.withColumn("score", self._probability(docs))

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows whose `score` is at least ``threshold``, with columns unchanged."""
        return docs.filter(self._probability(docs) >= threshold)

    def to_json(self) -> str:
        """Serialize the model to JSON so it can score other corpora without refitting."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "QualityModel":
        """Deserialize a model written by `to_json`."""
        params = json.loads(text)
        features = {
            name: np.array(values) for name, values in params.pop("features").items()
        }
        return cls(
            FourierFeatures(**features),
            **{name: np.array(params[name]) for name in params}
        )

    def _probability(self, docs: DataFrame) -> Column:
        def quality_score(texts: pa.Array) -> pa.Array:
            ridge_scores = self.features(text_statistics(texts)) @ self.weights
            return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))

        return apply_sliced_udf(
            docs.sparkSession, quality_score, sanitized_text(), "double"
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    features: int = 512,
    kernel_width: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to the 0/1 ``label_col`` column of ``labels``, joined to ``docs`` on ``doc_id``.

    ``kernel_width`` is in standard deviations of each statistic. Null ids and labels that are null
    or outside [0, 1] are dropped, multiple labels per id are averaged, and each duplicate document
    counts as a separate example. Other columns are ignored. With no labelled documents there is no
    evidence for rejecting a text, so every text scores 1.
    """
    with materialized(_build_training_examples(docs, labels, label_col)) as examples:
        stat_cols = (F.col("statistics")[i] for i in range(len(STATISTICS)))
        summary_exprs = (
            F.array(F.stddev_pop(col), F.min(col), F.max(col)) for col in stat_cols
        )
        num_examples, *summaries = examples.agg(F.count("*"), *summary_exprs).first()
        stddevs, *limits = np.nan_to_num(np.array(summaries, float)).T
        bandwidths = kernel_width * np.maximum(stddevs, _MIN_STDDEV)
        feature_map = FourierFeatures.draw(bandwidths, np.array(limits), features, seed)
        if not num_examples:
            return QualityModel(
                feature_map, np.zeros(features + 1), np.zeros(1), np.ones(1)
            )

        def build_augmented_matrix(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
            return {
                0: np.column_stack(
                    [feature_map(as_matrix(batch["statistics"])), batch["label"]]
                )
            }

        gram = compute_gram_matrices(examples, build_augmented_matrix)[0]
        # Barely regularize the intercept, so out-of-distribution texts get the baseline label.
        penalties = np.append(np.full(features, penalty), 1e-6 * penalty)
        gram_inverse = np.linalg.inv(gram[:-1, :-1] + np.diag(penalties))
        weights = gram_inverse @ gram[:-1, -1]
        bins = _bin_leave_one_out_scores(examples, feature_map, weights, gram_inverse)
    return QualityModel(feature_map, weights, *fit_isotonic_curve(bins))


def fit_isotonic_curve(
    bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression to (score, label sum, row count) bins; return knots and values."""
    bins, pools = sorted(bins), []
    for _, label_sum, row_count in bins:
        pool = np.array([label_sum, row_count, 1.0])
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    label_sums, row_count, lengths = np.array(pools).T
    return np.array([score for score, _, _ in bins]), np.repeat(
        label_sums / row_count, lengths.astype(int)
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return ``statistics`` and ``label`` for each labelled document without shuffling text."""

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return as_lists(text_statistics(texts))

    doc_labels = labels.select(
        document_id(), F.col(label_col).cast("double").alias("label")
    )
    doc_labels = doc_labels.filter("doc_id IS NOT NULL AND label BETWEEN 0 AND 1")
    doc_labels = doc_labels.groupBy("doc_id").agg(F.expr("avg(label) AS label"))
    texts = docs.select(document_id(), "text")
    stats_col = apply_sliced_udf(
        docs.sparkSession, compute_statistics, sanitized_text(), "array<double>"
    )
    if fits_broadcast(doc_labels):
        labelled = texts.join(F.broadcast(doc_labels), "doc_id")
        return labelled.select(stats_col.alias("statistics"), "label")
    return inner_lookup_join(
        texts.select("doc_id", stats_col.alias("statistics")), doc_labels, ["doc_id"]
    )


def _bin_leave_one_out_scores(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Aggregate leave-one-out ridge scores into (score, label sum, row count) bins."""

    def compute_loo_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            inputs = feature_map(as_matrix(batch["statistics"]))
            labels = batch["label"].to_numpy()
            leverage = np.einsum("ij,ij->i", inputs @ gram_inverse, inputs)
            scores = labels - (labels - inputs @ weights) / np.maximum(
                1 - leverage, 1e-9
            )
            binned = np.rint(np.clip(scores, *_SCORE_RANGE) / _BIN_WIDTH) * _BIN_WIDTH
            yield pa.record_batch([binned, labels], ["score", "label"])

    scores = examples.mapInArrow(compute_loo_scores, "score double, label double")
    return list(
        map(tuple, scores.groupBy("score").agg(F.sum("label"), F.count("*")).collect())
    )
