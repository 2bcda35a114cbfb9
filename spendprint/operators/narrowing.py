"""Downcast numeric columns to the smallest types that fit their values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegralType

from spendprint.functions.naming import quoted
from spendprint.operators.columns import column_names

Extremes = Mapping[str, tuple[float | None, float | None]]

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
_FLOAT_MAX = 3.4028234663852886e38


def measure_extremes(df: DataFrame, doubles: bool = False) -> Extremes:
    """Return the min and max of each integer column and, optionally, each double column."""
    names = column_names(df, kind=IntegralType)
    if doubles:
        names += column_names(df, kind=DoubleType)
    if not names:
        return {}
    row = df.selectExpr(
        *(f"array(min({x}), max({x}))" for x in map(quoted, names))
    ).first()
    return {name: tuple(pair) for name, pair in zip(names, row, strict=True)}


def narrowest_type(low: float, high: float) -> str:
    """Return the smallest type whose range strictly contains ``low`` and ``high``."""
    if isinstance(low, float):
        return "float" if -_FLOAT_MAX < low and high < _FLOAT_MAX else "double"
    for dtype, bits in _INTEGER_BITS.items():
        if -(2 ** (bits - 1)) < low and high < 2 ** (bits - 1) - 1:
            return dtype
    return "bigint"


def widen_integers(df: DataFrame) -> DataFrame:
    """Cast all integer columns to bigint to prevent arithmetic overflow on a downcast table."""
    to_cast = {name for name, dtype in df.dtypes if dtype in _INTEGER_BITS}
    cols = {name: quoted(name) for name in df.columns}
    return df.selectExpr(
        *(f"bigint({x}) AS {x}" if n in to_cast else x for n, x in cols.items())
    )


def narrow_types(df: DataFrame, bounds: Extremes | None = None) -> DataFrame:
    """Downcast each column to the smallest type that fits its min and max.

    All-null columns keep their type. By default only integers are downcast. Casting doubles to
    floats loses precision, so they are downcast only if included in ``bounds``.
    """
    bounds = measure_extremes(df) if bounds is None else bounds
    new_types = {
        name: narrowest_type(*pair) for name, pair in bounds.items() if None not in pair
    }
    return df.selectExpr(
        *(
            f"cast({quoted(name)} AS {new_types.get(name, dtype)}) AS {quoted(name)}"
            for name, dtype in df.dtypes
        )
    )
