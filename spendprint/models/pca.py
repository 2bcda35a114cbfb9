"""Principal component analysis (PCA) for a small number of numeric columns."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendprint.functions.naming import quoted

# Loadings that are equal to this many decimal places are treated as tied.
_TIE_DECIMALS = 12

# One (mean, loading) pair per column.
Axis = Sequence[tuple[float, float]]


def with_principal_components(
    df: DataFrame, columns: Sequence[str], train_df: DataFrame, count: int = 1
) -> DataFrame:
    """Fit `principal_axes` on ``train_df`` and apply them to ``df`` using `with_projections`."""
    return with_projections(df, columns, principal_axes(train_df, columns, count))


def principal_axes(
    df: DataFrame, columns: Sequence[str], count: int = 1
) -> list[Axis | None]:
    """Compute the top axes of the centred, unscaled columns from one covariance aggregation.

    Each axis is signed so that its largest loading is positive. With fewer than two complete rows,
    every axis is ``None``.
    """
    quoted_cols = [quoted(name) for name in columns]
    row_count, means, covariances = (
        df.dropna(subset=list(columns))
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'avg({x})' for x in quoted_cols)})",
            f"array({', '.join(f'covar_pop({x}, {y})' for x in quoted_cols for y in quoted_cols)})",
        )
        .first()
    )
    if row_count < 2:
        return [None] * count

    _, eigenvectors = np.linalg.eigh(np.reshape(covariances, (len(columns), -1)))
    components = (
        x * np.sign(x[np.abs(x).round(_TIE_DECIMALS).argmax()])
        for x in eigenvectors.T[::-1]
    )
    return [
        list(zip(means, loadings.tolist(), strict=True)) for loadings in components
    ][:count]


def with_projections(
    df: DataFrame, columns: Sequence[str], axes: Sequence[Axis | None]
) -> DataFrame:
    """Add ``pca_feature_{i}``, the columns' projection onto each axis; null for a missing axis."""

    def project(axis: Axis | None) -> Column:
        if axis is None:
            return F.lit(None).cast("double")
        return sum(
            (F.col(x) - mean) * loading
            for x, (mean, loading) in zip(columns, axis, strict=True)
        )

    return df.withColumns(
        {f"pca_feature_{i}": project(axis) for i, axis in enumerate(axes)}
    )
