"""Select, rename and cast the columns of a feature table."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from spendprint.functions.dates import epoch_seconds
from spendprint.functions.naming import quoted


def column_names(
    df: DataFrame,
    include: Sequence[str] | None = None,
    exclude: Collection[str] = (),
    contains: str = "",
    kind: type[DataType] = DataType,
) -> list[str]:
    """Return the columns matching all filters, in ``include`` order if given, else schema order."""
    dtypes = {field.name: field.dataType for field in df.schema}
    missing_cols = [name for name in include or () if name not in dtypes]
    if missing_cols:
        raise ValueError(f"no such columns: {', '.join(missing_cols)}")
    return [
        name
        for name in (dtypes if include is None else dict.fromkeys(include))
        if name not in exclude and contains in name and isinstance(dtypes[name], kind)
    ]


def select_features(
    df: DataFrame,
    keys: Sequence[str],
    include: Sequence[str] | None = None,
    exclude: Collection[str] = (),
    contains: str = "",
    kind: type[DataType] = DataType,
) -> DataFrame:
    """Select the keys, then the columns that pass the name, substring and data type filters."""
    feature_cols = column_names(df, include, {*keys, *exclude}, contains, kind)
    return df.selectExpr(*map(quoted, [*keys, *feature_cols]))


def add_prefix(df: DataFrame, prefix: str, keys: Collection[str]) -> DataFrame:
    """Add a prefix to every non-key column name."""
    return df.toDF(*(name if name in keys else prefix + name for name in df.columns))


def remove_prefix(df: DataFrame, prefix: str, keys: Collection[str]) -> DataFrame:
    """Remove a prefix from every non-key column name, reversing `add_prefix`."""
    return df.toDF(
        *(name if name in keys else name.removeprefix(prefix) for name in df.columns)
    )


def timestamps_to_seconds(df: DataFrame) -> DataFrame:
    """Convert timestamp columns to epoch seconds so that a model can split on them."""
    timestamp_cols = column_names(df, kind=TimestampNTZType)
    return df.withColumns({name: epoch_seconds(name) for name in timestamp_cols})


def label_split_conditions(label: str) -> dict[str, Column]:
    """Return the filters for ``labelled`` (training) and ``unlabelled`` (prediction) rows."""
    return {"labelled": F.isnotnull(label), "unlabelled": F.isnull(label)}
