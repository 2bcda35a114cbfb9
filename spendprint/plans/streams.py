"""Streaming jobs that incrementally process files added to the input tables.

Each run processes the files that arrived since the last run with the same output directory, in
micro-batches of ``files_per_batch``, and returns a snapshot of the result table. Checkpoints and
tables are stored under ``streams/<name>``.
"""

from pyspark.sql import DataFrame, SparkSession

from spendprint.domain import HIST, NEW, PERIODS
from spendprint.features.cleaning import clean_merchants, clean_purchases
from spendprint.operators.joins import union_tables
from spendprint.sources.arrivals import file_report
from spendprint.sources.inputs import Inputs
from spendprint.sources.store import Store
from spendprint.streaming import features, ingestion
from spendprint.streaming.runner import read_stream

_FILES_PER_BATCH = 1000


def stream_ingest_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Load or quarantine each raw purchase line exactly once, and return a per-file report."""
    lines_df = read_stream(
        Inputs(spark, input_dir), "transaction_lines", files_per_batch
    )
    log_df = ingestion.ingest_lines(
        lines_df, _get_streams_store(spark, output_dir), "landed_purchases"
    )
    return file_report(log_df)


def stream_card_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each card's counts, amount statistics, dates and distinct merchants."""
    hist_df = _purchases(spark, input_dir, HIST, files_per_batch)
    return features.track_card_profile(
        hist_df, _get_streams_store(spark, output_dir), "card_profile"
    )


def stream_monthly_approval(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Track each card's monthly approval rate over both periods. Late rows update past months."""
    purchases_df = union_tables(
        _purchases(spark, input_dir, period, files_per_batch) for period in PERIODS
    )
    return features.track_monthly_approval(
        purchases_df, _get_streams_store(spark, output_dir), "monthly_approval"
    )


def stream_merchant_attributes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = _FILES_PER_BATCH,
    merchants_dir: str | None = None,
) -> DataFrame:
    """Join new purchases to merchants and maintain per-card totals of the merchant attributes.

    The merchant table is static and is read from ``merchants_dir``, defaulting to ``input_dir``.
    """
    return features.track_merchant_attributes(
        _purchases(spark, input_dir, NEW, files_per_batch),
        clean_merchants(Inputs(spark, merchants_dir or input_dir).read("merchants")),
        _get_streams_store(spark, output_dir),
        "merchant_attributes",
    )


def stream_repurchase_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Track each card's repeat purchases at the same merchant within a month."""
    hist_df = _purchases(spark, input_dir, HIST, files_per_batch)
    return features.track_repurchases(
        hist_df, _get_streams_store(spark, output_dir), "merchant_visits"
    )


def _purchases(
    spark: SparkSession, input_dir: str, period: str, files_per_batch: int
) -> DataFrame:
    raw_df = read_stream(
        Inputs(spark, input_dir), f"{period}_transactions", files_per_batch
    )
    return clean_purchases(raw_df, period)


def _get_streams_store(spark: SparkSession, output_dir: str | None) -> Store:
    return Store(spark, output_dir).section("streams")
