"""Streaming ingestion and validation of purchase files."""

from functools import partial

from pyspark.sql import DataFrame

from spendprint.sources.arrivals import append_lines
from spendprint.sources.changelog import ChangeLog
from spendprint.sources.store import Store
from spendprint.streaming.runner import process_available_batches


def ingest_lines(lines: DataFrame, store: Store, name: str) -> ChangeLog:
    """Apply `append_lines` to each available micro-batch and return the change log."""
    changelog = ChangeLog(store, name, keys={})
    process_available_batches(lines, store, name, partial(append_lines, changelog))
    return changelog
