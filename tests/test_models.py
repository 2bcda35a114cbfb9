import math
import random
import threading
import time
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendprint.models import factorization
from spendprint.models.pca import with_principal_components
from spendprint.plans import validation
from spendprint.session import create_small_dataframe
from spendprint.sources.inputs import Inputs
from tests.support import rows

FEATURES = ["noise", "signal", "empty"]


def test_folds_are_balanced_shuffled_and_deterministic_per_seed(
    spark, strained, medium_dir
):
    assignments = rows(validation.assign_folds(spark, medium_dir))
    fold_sizes = Counter(fold for _, fold, _ in assignments)
    assert (
        sorted(fold_sizes) == [1, 2, 3, 4, 5]
        and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    )
    assert all(size == fold_sizes[fold] for _, fold, size in assignments)
    assert (
        len(assignments)
        == Inputs(spark, medium_dir).read("cards").filter("target IS NOT NULL").count()
    )
    assert len({fold for _, fold, _ in assignments[:50]}) == 5
    assert rows(validation.assign_folds(strained, medium_dir)) == assignments
    assert rows(validation.assign_folds(spark, medium_dir, seed=7)) != assignments


def test_principal_components_match_numpy(spark):
    points = np.random.default_rng(1).normal(size=(50, 3)) @ [
        [3, 1, 0],
        [0, -2, 1],
        [0, 0, 0.5],
    ]
    df = create_small_dataframe(spark, points.tolist(), "a double, b double, c double")
    result_df = with_principal_components(df, df.columns, df.filter("a > 0"), count=2)

    train_points = points[points[:, 0] > 0]
    axes = np.linalg.svd(train_points - train_points.mean(axis=0))[2][:2]
    axes = np.array([axis * np.sign(max(axis, key=abs)) for axis in axes])
    np.testing.assert_allclose(
        np.array(result_df.collect())[:, 3:],
        (points - train_points.mean(axis=0)) @ axes.T,
    )
    assert with_principal_components(df, df.columns, df.limit(1)).first()[3] is None


def make_random_cards(spark, count, target_expr):
    """Create cards in three folds with a ``code`` (0-5), four uniform features and a SQL target."""
    feature_exprs = (
        f"pmod(xxhash64({n}, id), 10007) / 10007 AS x{n}" for n in range(4)
    )
    key_exprs = (
        "concat('C_', id) AS card_id",
        "int(id % 3 + 1) AS fold",
        "id DIV 3 % 6 AS code",
    )
    return (
        spark.range(count)
        .selectExpr(*key_exprs, *feature_exprs)
        .withColumn("target", F.expr(target_expr))
    )


def test_area_under_roc_counts_ties_as_half(strained):
    rng = random.Random(2)
    scored_rows = [
        (rng.randint(0, 30) / 30, rng.choice([0, 0, 1, None])) for _ in range(200)
    ]
    pair_scores = [
        (p > n) + (p == n) / 2
        for p, a in scored_rows
        if a == 1
        for n, b in scored_rows
        if b == 0
    ]
    df = create_small_dataframe(strained, scored_rows, "score double, y int")
    assert factorization.area_under_roc(df, "y") == pytest.approx(np.mean(pair_scores))
    assert factorization.area_under_roc(df.filter("y = 0"), "y") is None
