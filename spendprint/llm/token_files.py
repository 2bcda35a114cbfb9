"""Read and write a corpus's token ids as one range-coded stream, in ascending ``doc_id`` order.

The stream is split into blocks of whole documents, each compressed and checksummed independently
by `range_coder`. Blocks are stored in Parquet, one per row, so that Spark's commit protocol handles
executor loss on any file system. An index records each block's start offset in the stream.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.llm.batches import (
    lengths_to_offsets,
    pack_ids,
    prepare_workers,
    unpack_ids,
)
from spendprint.llm.columns import document_id, sanitized_text
from spendprint.llm.range_coder import decode_block, encode_block
from spendprint.llm.tokenizer_files import TokenizerFile, library_encoder
from spendprint.operators.joins import lookup_join
from spendprint.operators.ordering import with_position
from spendprint.sources.store import Store

_BLOCK_SCHEMA = "block bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, data binary"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, ids binary"

# Each distinct word is looked up once per text batch of this size.
_TEXT_BATCH_BYTES = 8 << 20

# Each row holds megabytes of compressed data, so the writer must check page size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.column.statistics.enabled#data": "false",
}


def write_tokens(
    docs: DataFrame,
    store: Store,
    name: str,
    tokenizer: TokenizerFile,
    end_id: int,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids to the store as ``name``.

    A block ends with the document that brings it to ``block_tokens``, so a very long text produces
    an oversized block. A null or empty text is stored as just the end id. Every row is a document:
    null ids sort first, and rows with the same id are ordered by text hash. Other columns are
    ignored, and empty input produces an empty stream.
    """
    prepare_workers(docs.sparkSession)
    end_bytes = end_id.to_bytes(4, "little")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(tokenizer)
        encoded = (
            batch.set_column(
                1,
                "ids",
                pc.binary_join_element_wise(encode(batch["text"]), end_bytes, b""),
            )
            for batch in _rebatch_by_bytes(batches, "text", _TEXT_BATCH_BYTES)
        )
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            _rebatch_by_bytes(encoded, "ids", 4 * block_tokens), first_block_id
        ):
            ids, offsets = unpack_ids(block["ids"])
            list_columns = [
                _wrap_as_list_array(block["doc_id"]),
                _wrap_as_list_array(pa.array(np.diff(offsets))),
            ]
            yield pa.record_batch(
                [[block_id], [len(ids)], *list_columns, [encode_block(ids)]],
                ["block", "n_tokens", "doc_ids", "lengths", "data"],
            )

    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(document_id(), sanitized_text().alias("text"))
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with store.replacing(name) as version:
        path = version.path("blocks")
        ordered.mapInArrow(encode_partition, _BLOCK_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(path)
        sizes = (
            store.spark.read.schema(_BLOCK_SCHEMA)
            .parquet(path)
            .select("block", "n_tokens")
        )
        version.write(with_position(sizes, ["block"], "start", "n_tokens"), "index")
        version.notes.update(tokenizer=tokenizer.digest, end_id=end_id)


def read_tokens(store: Store, name: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` offset in the stream and packed ``ids``.

    A checksum mismatch in any block fails the job.
    """
    prepare_workers(store.spark)
    version = store.current(name)
    blocks = store.spark.read.schema(_BLOCK_SCHEMA).parquet(version.path("blocks"))
    indexed_blocks = lookup_join(
        blocks, version.read("index").select("block", "start"), ["block"]
    )
    return indexed_blocks.mapInArrow(_decode_documents, _DOCUMENT_SCHEMA)


def _rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch with the row that brings ``column`` to ``target_bytes``."""
    buffer, remaining = [], target_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
            )
            n_rows = min(int(cumulative_bytes.searchsorted(remaining)) + 1, len(batch))
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining = remaining - cumulative_bytes[n_rows - 1]
            if remaining <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def _wrap_as_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in batch.to_struct_array()):
        ids = decode_block(block["data"].as_py())
        offsets = lengths_to_offsets(block["lengths"].values.to_numpy())
        if offsets[-1] != len(ids):
            raise ValueError(
                f"the document lengths of block {block['block']} do not add up"
            )
        starts = block["start"].as_py() + offsets[:-1]
        columns = [block["doc_ids"].values, starts, pack_ids(ids, offsets)]
        yield pa.record_batch(columns, ["doc_id", "start", "ids"])
