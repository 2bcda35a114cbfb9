"""Feature manifests: ordered lists of a model's input columns."""

import csv
import io
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.functions.naming import literal
from spendprint.sources.store import Store

_FILE = "columns.csv"
_HEADER = "columns"


def get_valid_names(
    manifests_df: DataFrame, manifest: str, known_cols: Collection[str]
) -> list[str]:
    """Return a manifest's known column names, deduplicated and in order of first appearance."""
    first_occurrences = (
        _get_manifest_lines(manifests_df, manifest, known_cols)
        .filter("known")
        .groupBy("feature_name")
        .agg(F.min("line_no"))
        .collect()
    )
    return [name for name, _ in sorted(first_occurrences, key=lambda row: row[::-1])]


def get_invalid_lines(
    manifests_df: DataFrame, manifest: str, known_cols: Collection[str]
) -> DataFrame:
    """Return the manifest lines that reference an unknown column."""
    return (
        _get_manifest_lines(manifests_df, manifest, known_cols)
        .filter("NOT known")
        .drop("known")
    )


def save_manifest(store: Store, name: str, columns: Sequence[str]) -> None:
    """Save a list of column names as a single-column CSV file."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [value] for value in (_HEADER, *columns)
    )
    with store.replacing(name) as version:
        store.files.write_text(f"{version.folder}/{_FILE}", buffer.getvalue())


def load_manifest(store: Store, name: str) -> list[str]:
    """Load a saved list of column names, preserving their order."""
    text = store.files.read_text(f"{store.current(name).folder}/{_FILE}")
    return [row[_HEADER] for row in csv.DictReader(io.StringIO(text))]


def _get_manifest_lines(
    manifests_df: DataFrame, manifest: str, known_cols: Collection[str]
) -> DataFrame:
    is_known = F.expr(
        f"array_contains(array({', '.join(map(literal, known_cols))}), feature_name)"
    )
    return manifests_df.filter(F.col("manifest") == manifest).withColumn(
        "known", is_known
    )
