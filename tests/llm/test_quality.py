"""Tests for the quality rule cascade and the quality classifier."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendprint.llm import quality_rules
from spendprint.llm.quality_classifier import (
    FourierFeatures,
    QualityModel,
    fit_quality_model,
    fit_isotonic_curve,
)
from spendprint.llm.quality_rules import (
    TEXT_METRICS,
    PROSE_RULES,
    QualityRule,
    apply_cascade,
    order_rules,
)
from spendprint.llm.text_statistics import STATISTICS, text_statistics
from spendprint.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import plan, rows

LABELS = "doc_id bigint, quality int"


def reference_quality_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_capitals": sum(map(str.isupper, text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(6)
    random_texts = (
        "".join(rng.choices("abB#  \n\r", k=rng.randrange(80))) for _ in range(300)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        prose(1, 50_000),
        "again " * 50_000,
    ]
    result_df = apply_cascade(
        make_documents(spark, enumerate(texts)), PROSE_RULES, list(TEXT_METRICS)
    )
    actual = [row.asDict() for row in result_df.select(*TEXT_METRICS).collect()]
    assert actual == [reference_quality_metrics(text or "") for text in texts]


def test_cascade_reports_failed_rule_and_accepts_boundary_values(spark):
    expected_failures = {
        None: "too_short",
        prose(1, 49): "too_short",
        prose(1, 50): None,
        "x " * 50 + prose(2, 50): None,
        "x " * 51 + prose(2, 50): "repetitive",
        junk(2): "symbol_heavy",
        junk(1): "shouting",
        "menu\n" * 30 + prose(3).replace("\n", " "): "repeated_lines",
        " ".join(word * 9 for word in prose(4).split()): "odd_word_length",
    }
    docs = with_conflicting_columns(
        make_documents(spark, enumerate(expected_failures)), "failed_rule", "n_words"
    )
    for report_metrics in ([], ["n_words"]):
        result_df = apply_cascade(docs, PROSE_RULES, report_metrics)
        assert (
            dict(result_df.select("text", "failed_rule").collect()) == expected_failures
        )


def test_cascade_short_circuits_after_first_failure(spark, monkeypatch):
    monkeypatch.setitem(TEXT_METRICS, "fatal", lambda text: F.raise_error(text))
    rules = [
        QualityRule("too_short", "n_words", least=5),
        QualityRule("unreached", "fatal", most=1),
    ]
    docs = spark.range(3).select(F.col("id").cast("string").alias("text"))
    assert (
        rows(apply_cascade(docs, rules).select("failed_rule")) == [("too_short",)] * 3
    )


def test_rules_are_ranked_by_marginal_rejections_per_cost():
    # The third rule rejects many rows, but the cheaper second rule already rejects all of them.
    outcomes = {
        (False, True, True): 50,
        (True, False, False): 10,
        (False, False, False): 40,
    }
    assert quality_rules.rank_by_rejections_per_cost(outcomes, [5.0, 1.0, 2.0]) == [
        1,
        0,
        2,
    ]
    assert quality_rules.rank_by_rejections_per_cost({}, [2.0, 1.0, 1.0]) == [1, 2, 0]


def test_order_rules_puts_most_selective_rule_first(spark):
    docs = make_documents(
        spark, ((n, junk(3 * n + 2) if n % 2 else prose(n)) for n in range(200))
    )
    ordered_rules = order_rules(docs, sample_rows=50)
    assert ordered_rules[0].name == "symbol_heavy" and set(ordered_rules) == set(
        PROSE_RULES
    )


def test_filter_preserves_valid_rows_without_udf_or_shuffle(spark, tmp_path):
    valid_rows = [(1, prose(1)), (1, prose(1)), (None, prose(2))]
    input_df = with_conflicting_columns(
        make_documents(spark, [*valid_rows, (2, junk(0)), (3, None)]), "failed_rule"
    )
    input_df.write.parquet(str(tmp_path / "docs"))
    valid_df = quality_rules.filter_by_rules(spark.read.parquet(str(tmp_path / "docs")))
    assert (
        not re.search("Python|Arrow|Exchange", plan(valid_df))
        and valid_df.columns == input_df.columns
    )
    assert rows(valid_df.select("doc_id", "text", "failed_rule")) == [
        (*row, "extra") for row in valid_rows
    ]
    assert quality_rules.filter_by_rules(input_df.limit(0)).count() == 0


def test_text_statistics_match_hand_computed_values():
    empty_stats, actual = text_statistics(pa.array(["", " Go Go Go\nnowhere! "]))
    assert not empty_stats.any()
    ratios = {"short_words": 3 / 4, "repeated_words": 2 / 4, "repeated_pairs": 1 / 4}
    ratios |= {"stutters": 2 / 4, "capital_bytes": 3 / 19}
    ratios |= {"exclamation_bytes": 1 / 19, "line_feed_bytes": 1 / 19}
    expected = [
        np.log(5),
        np.log(4.5),
        *(np.sqrt(ratios.get(name, 0)) for name in STATISTICS[2:]),
    ]
    np.testing.assert_allclose(actual, expected)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(2).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, np.array([-9, 9]), 20_000, seed=0)(
        points
    )[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_isotonic_curve_pools_adjacent_violators():
    bins = [(0.9, 4, 4), (0.1, 0, 2), (0.3, 1, 2), (0.4, 2, 2), (0.6, 0, 4)]
    knots, values = fit_isotonic_curve(bins)
    assert knots.tolist() == [0.1, 0.3, 0.4, 0.6, 0.9]
    assert values.tolist() == [0, 3 / 8, 3 / 8, 3 / 8, 1]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_model_solves_ridge_equations_and_is_calibrated_on_holdout(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(8)
    texts = [(prose if n % 4 else junk)(n, rng.randint(20, 200)) for n in range(1600)]
    # Flip about 10% of the labels and leave the last 400 texts unlabelled.
    labels = [int((n % 4 > 0) != (rng.random() < 0.1)) for n in range(1200)]
    docs = with_conflicting_columns(
        make_documents(spark, enumerate(texts)), "score", "statistics"
    ).repartition(5)
    label_rows = [
        *enumerate(labels),
        (0, labels[0]),
        (1300, None),
        (None, 1),
        (9999, 0),
    ]
    model = fit_quality_model(
        docs, create_small_dataframe(spark, label_rows, LABELS), features=64
    )

    features = model.features(text_statistics(pa.array(texts[:1200])))
    gradient = features.T @ (features @ model.weights - labels) + 0.1 * np.append(
        model.weights[:-1], 0
    )
    np.testing.assert_allclose(gradient, 0, atol=1e-5)

    reloaded = QualityModel.from_json(model.to_json())
    holdout = reloaded.score(docs).where("doc_id >= 1200").toArrow().to_pandas()
    is_good = holdout.doc_id % 4 > 0
    assert ((holdout.score >= 0.7) == is_good).mean() > 0.97
    assert holdout.score.groupby(is_good).mean().tolist() == pytest.approx(
        [0.1, 0.9], abs=0.06
    )
    assert (
        reloaded.score(make_documents(spark, [(0, prose(0, 50_000))])).first().score
        >= 0.7
    )


@pytest.mark.parametrize(
    ("marks", "score"), [([], 1), ([(3, 0)], 0), ([(3, 1), (4, 1)], 1)]
)
def test_scores_edge_case_rows_with_empty_or_single_class_labels(spark, marks, score):
    input_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, prose(1, 100_000))]
    docs = make_documents(spark, input_rows)
    model = fit_quality_model(
        docs, create_small_dataframe(spark, marks, LABELS), features=16
    )
    assert [row.score for row in model.score(docs).collect()] == [score] * len(
        input_rows
    )
    assert model.keep_good(docs, 0.7).count() == score * len(input_rows)
    assert model.score(docs.limit(0)).count() == 0
