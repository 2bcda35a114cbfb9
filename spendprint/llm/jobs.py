"""Corpus jobs: each applies one operator, with production settings, to a directory of tables.

The directory contains ``documents.parquet`` (doc_id, text, source), and for the jobs that need them
``labels.parquet`` (doc_id, quality) and ``embeddings.parquet`` (vec_id, embedding). A job returns
one row per document or vector, with digests in place of large outputs so that runs can be compared.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendprint.llm import bpe
from spendprint.llm.columns import document_id, count_token_ids
from spendprint.llm.mixing import CorpusMixer, Source, allocate_capped_targets
from spendprint.llm.near_duplicates import find_near_duplicates
from spendprint.llm.quality_classifier import QualityModel, fit_quality_model
from spendprint.llm.quality_rules import BASE_RULES, apply_cascade, order_rules
from spendprint.llm.sharding import assign_shards
from spendprint.llm.similar_vectors import link_similar_vectors
from spendprint.llm.similarity import Similarity
from spendprint.llm.token_counts import count_tokens
from spendprint.llm.token_files import read_tokens, write_tokens
from spendprint.llm.tokenizer_files import TokenizerFile
from spendprint.llm.url_lists import match_url_rules
from spendprint.sources.store import Store

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
QUALITY_SCORE_THRESHOLD = 0.7

# Standard mix: the weights are assigned round-robin to sources sorted by name. The total target is
# the corpus size times the size factor, with each source capped at two passes.
_MIX_WEIGHTS = (3, 1, 2)
_MIX_SIZE_FACTOR = 1.5
_MIX_MAX_PASSES = 2
_MIX_SHARD_WORDS = 1 << 22
_MIX_MIN_SHARDS = 8


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def token_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer: str = WORD_TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to range-coded token files, then read back and summarize each one."""
    store = Store(spark, output_dir)
    docs = read_table(spark, input_dir, "documents")
    write_tokens(docs, store, "tokens", TokenizerFile.read(tokenizer), end_id)
    return read_tokens(store, "tokens").select(
        "doc_id",
        "start",
        count_token_ids(F.col("ids")).alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def source_mix(spark: SparkSession, input_dir: str, *, seed: int = 0) -> DataFrame:
    """Sample the standard mix and return each document's sampled word count and shards."""
    mixer = CorpusMixer(read_table(spark, input_dir, "documents"), seed)
    mix_stats = mixer.tally(*plan_standard_mix(mixer))
    return mix_stats.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: str, *, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    docs = read_table(spark, input_dir, "documents")
    return bpe.round_trip(docs, TokenizerFile.read(tokenizer)).select(
        "doc_id",
        count_token_ids(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(
    spark: SparkSession,
    input_dir: str,
    *,
    threshold: float = 0.75,
    shingle_words: int = 5,
) -> DataFrame:
    """Label each document with the minimum id in its near-duplicate group."""
    docs = read_table(spark, input_dir, "documents")
    return find_near_duplicates(docs, Similarity(threshold, shingle_words)).drop(
        "n_rows"
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match ``captures`` (page_id, url, fetched_at) against the dated rules in ``url_list``."""
    tables = (read_table(spark, input_dir, table) for table in ("captures", "url_list"))
    return match_url_rules(*tables)


def rule_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's metrics and flags for failing a base rule and passing all rules."""
    docs = read_table(spark, input_dir, "documents")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = F.array_contains(
        F.array(*(rule.is_broken(F.col) for rule in BASE_RULES)), True
    )
    return apply_cascade(docs, order_rules(docs), metric_cols).select(
        "doc_id",
        *metric_cols,
        base_failed.alias("base_failed"),
        F.isnull("failed_rule").alias("kept"),
    )


def token_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer: str = PIECE_TOKENIZER,
    limit: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document, reusing and extending the output directory's cache."""
    cache_dir = Store(spark, output_dir).section("token_counts").root
    docs = read_table(spark, input_dir, "documents")
    counts = count_tokens(docs, TokenizerFile.read(tokenizer), cache_dir)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def quality_scores(
    spark: SparkSession, input_dir: str, *, threshold: float = QUALITY_SCORE_THRESHOLD
) -> DataFrame:
    """Train a quality model on three quarters of the labels and score all documents."""
    docs = read_table(spark, input_dir, "documents")
    scored = fit_standard_quality_model(
        docs, read_table(spark, input_dir, "labels")
    ).score(docs)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def embedding_groups(
    spark: SparkSession, input_dir: str, *, threshold: float = 0.95
) -> DataFrame:
    """Return each embedding's near-duplicate count and the minimum id in its group."""
    return link_similar_vectors(read_table(spark, input_dir, "embeddings"), threshold)


def balanced_shards(
    spark: SparkSession, input_dir: str, *, shards: int = 16
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    size = (F.octet_length(text_bytes).cast("bigint") + 1).alias("size")
    output_cols = [
        document_id(),
        size,
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    ]
    docs = read_table(spark, input_dir, "documents")
    assignments = assign_shards(docs, shards, text_bytes, size, keep=output_cols)
    # Size-based balancing makes no guarantee about a row's assignment after a shard is added.
    return assignments.withColumn("grown_shard", F.lit(None).cast("int"))


def plan_standard_mix(mixer: CorpusMixer) -> tuple[dict[Source, float], int]:
    """Return the standard mix's per-source targets and a shard count based on its size."""
    weights = dict(zip(mixer.sizes, cycle(_MIX_WEIGHTS)))
    total_words = _MIX_SIZE_FACTOR * sum(mixer.sizes.values())
    n_shards = max(_MIX_MIN_SHARDS, int(total_words // _MIX_SHARD_WORDS) + 1)
    return (
        allocate_capped_targets(mixer.sizes, weights, total_words, _MIX_MAX_PASSES),
        n_shards,
    )


def fit_standard_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model, holding out a fixed quarter of the labels for evaluation."""
    return fit_quality_model(docs, labels.filter(~_is_holdout()))


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
