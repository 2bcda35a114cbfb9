"""Encode rows in the sparse text format used by field-aware factorization machines (FFM)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.operators.levels import FIELD, attach_levels, level_table
from spendprint.operators.ordering import with_position


def sparse_rows(
    df: DataFrame,
    label: str,
    categorical: Sequence[str],
    order_by: str,
    numeric: Sequence[str] = (),
) -> DataFrame:
    """Return ``order_by``, ``label`` truncated to an integer, and ``sparse_line`` for each row.

    Each line is the label followed by ``field:field:value`` per numeric feature and
    ``field:code:1`` per categorical feature. Fields are indexed from 0, numeric features first.
    Each (field, value) pair gets one code, assigned from ``len(numeric) + 1`` in order of first
    appearance: by ``order_by``, which must be unique, then by field. Null features are omitted.
    """
    first_seen = level_table(df, categorical, F.min(order_by).alias("_first"))
    indexed = with_position(first_seen, ["_first", FIELD])
    offset = len(numeric)
    vocabulary = indexed.withColumn(
        "item",
        F.format_string(
            "%d:%d:1", F.col(FIELD) + offset, F.col("position") + offset + 1
        ),
    )
    items = [
        F.concat(F.lit(f"{field}:{field}:"), name) for field, name in enumerate(numeric)
    ]
    items += [F.col(f"{name}_item") for name in categorical]
    int_label = F.col(label).cast("int")
    return attach_levels(df, vocabulary, categorical, ["item"]).select(
        order_by,
        int_label.alias("label"),
        F.concat_ws(" ", int_label, *items).alias("sparse_line"),
    )


def write_sparse_rows(df: DataFrame, order_by: str, path: str) -> None:
    """Write the lines as text files, globally sorted by ``order_by`` when read in filename order."""
    df.orderBy(order_by).select("sparse_line").write.text(path)
