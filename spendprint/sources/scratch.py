"""Intermediate tables persisted to the cluster's shared storage, so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from spendprint.sources.filesystem import FileSystem, TemporaryFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MAX_DICTIONARY_COLUMNS = 24
_checkpoint_dir_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which Spark ML then checkpoints to as well.

    Only a session on a single machine may go without one, and gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="spendprint-")
            )
        return configured_dir or sc.getCheckpointDir()


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, for use as a default output location."""
    return f"{get_shared_folder(spark).rstrip('/')}/output-{uuid.uuid4().hex}"


def create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    parent = get_shared_folder(spark)
    return FileSystem(spark, parent).make_temporary(parent)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses Zstandard compression.

    Dictionary encoding is disabled for wide tables, where it doubles the write time.
    """
    writer = df.write.option("compression", "zstd")
    return writer.option(
        "parquet.enable.dictionary", len(df.columns) <= _MAX_DICTIONARY_COLUMNS
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage.

    Unlike a checkpoint, the Parquet copy supports column pruning and predicate pushdown.
    It is deleted when the application exits.
    """
    return _materialize_to_parquet(df, create_temporary_folder(df.sparkSession))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the copy when the ``with`` block exits. Useful in loops."""
    folder = create_temporary_folder(df.sparkSession)
    try:
        yield _materialize_to_parquet(df, folder)
    finally:
        folder.discard()


def _materialize_to_parquet(df: DataFrame, folder: TemporaryFolder) -> DataFrame:
    parquet_writer(df).parquet(f"{folder.path}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder.path}/rows")
