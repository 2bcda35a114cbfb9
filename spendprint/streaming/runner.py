"""Read file streams and write their micro-batches to stored tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from spendprint.session import scoped_settings
from spendprint.sources.filesystem import FileSystem
from spendprint.sources.inputs import Inputs
from spendprint.sources.schemas import TABLES
from spendprint.sources.store import Store

# Takes a batch label and DataFrame. Returns False if that label has already been processed.
Sink = Callable[[str, DataFrame], bool]

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(inputs: Inputs, table: str, files_per_batch: int) -> DataFrame:
    """Read an input table as a Parquet file stream, using its declared schema."""
    reader = inputs.spark.readStream.schema(TABLES[table])
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if FileSystem(inputs.spark, inputs.folder).is_folder(inputs.path(table)):
        return reader.parquet(inputs.path(table))
    # The file source requires a folder, so read a single-file table by filtering its parent.
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(inputs.folder)


def process_available_batches(
    stream: DataFrame, store: Store, name: str, sink: Sink
) -> None:
    """Send all data that has arrived since the last call to ``sink`` in micro-batches, then stop.

    After a failure, Spark replays the unfinished batch with the same ID, which lets the sink skip
    batches it has already committed. Without the checkpoint, batch IDs would restart and refer to
    different rows, so an existing table with no checkpoint raises FileNotFoundError.
    """
    checkpoint_dir = f"{store.root}/{name}/progress"
    if store.has(name) and not store.files.exists(checkpoint_dir):
        raise FileNotFoundError(
            f"{checkpoint_dir} is missing; restore it or use a new output folder"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not sink(f"batch-{batch_id}", batch_df):
            # A skipped batch must still be evaluated so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()

    with scoped_settings(stream.sparkSession, _STATE_SETTINGS):
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
