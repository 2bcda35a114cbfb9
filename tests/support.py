"""Test helpers for comparing tables and inspecting query plans and Spark metrics."""

import contextlib
import io
import uuid
from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendprint.sources.schemas import TABLES


def run_sql(statement: str, input_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in ``input_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(input_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    left, right = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(left) == _column_types(right), set(_column_types(left)) ^ set(
        _column_types(right)
    )
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows, expected {right.num_rows}"

    exact_columns = [
        field.name for field in left.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in dict.fromkeys([*exact_columns, *left.column_names])
    ]
    left, right = left.sort_by(sort_keys), right.sort_by(sort_keys)
    for name in left.column_names:
        if name in exact_columns:
            actual_values, expected_values = (
                np.array(table[name].to_pylist(), object) for table in (left, right)
            )
            matches = actual_values == expected_values
        else:
            actual_values, expected_values = (
                table[name].fill_null(0).to_numpy() for table in (left, right)
            )
            matches = np.isclose(actual_values, expected_values, rtol=1e-8, atol=1e-9)
            matches &= (
                left[name].is_null().to_numpy() == right[name].is_null().to_numpy()
            )
        for row_index in np.flatnonzero(~matches)[:1]:
            row_key = left.select(exact_columns[:3]).slice(row_index, 1).to_pylist()
            raise AssertionError(
                f"{name} differs in {np.sum(~matches)} rows: "
                f"{left[name][row_index]} instead of {right[name][row_index]} at {row_key}"
            )


def rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def track_rows_read(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[list[int]]:
    """Track rows read from files per stage. The list is populated when the ``with`` block exits."""
    return _track_stage_metric(spark, "inputRecords")


def track_rows_shuffled(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[list[int]]:
    """Track shuffle rows written per stage. See `track_rows_read` for usage."""
    return _track_stage_metric(spark, "shuffleWriteRecords")


@contextlib.contextmanager
def _track_stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metric_values = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metric_values
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    metric_values.extend(
        getattr(status_store.lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    )


def get_shuffle_bytes_written(spark: SparkSession) -> int:
    """Return the total shuffle bytes written so far by a local session."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def list_shuffle_files(spark: SparkSession) -> set[str]:
    """Return the names of a local session's shuffle files on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    listings = (
        names for local_dir in local_dirs for _, _, names in Path(local_dir).walk()
    )
    return {name for names in listings for name in names if name.startswith("shuffle_")}


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]
