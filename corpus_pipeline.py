"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents into a training corpus.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve the input columns. `run` checkpoints each stage to Parquet and
reads it back for the next, so losing an executor recomputes at most part of one stage.

The quality rules drop null and empty texts. Deduplication drops rows with a null id as well as
duplicate rows. A null source is treated as a separate source. Texts are never truncated, extra
columns are passed through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendprint.llm import bpe, jobs
from spendprint.llm.columns import count_token_ids
from spendprint.llm.mixing import CorpusMixer
from spendprint.llm.near_duplicates import drop_near_duplicates
from spendprint.llm.quality_rules import filter_by_rules
from spendprint.llm.tokenizer_files import TokenizerFile
from spendprint.sources.inputs import Inputs
from spendprint.sources.store import Store


def keep_likely_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on ``docs`` and the labels table, and drop low-scoring documents."""
    model = jobs.fit_standard_quality_model(
        docs, jobs.read_table(spark, sf_dir, "labels")
    )
    return model.keep_good(docs, jobs.QUALITY_SCORE_THRESHOLD)


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return filter_by_rules(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard source mix, with one row per document draw, shuffled per shard."""
    mixer = CorpusMixer(docs)
    return mixer.mix(*jobs.plan_standard_mix(mixer))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its packed token ``ids``, token count and decoded-text hash."""
    decoded = bpe.round_trip(docs, TokenizerFile.read(jobs.WORD_TOKENIZER))
    summary_exprs = {
        "n_tokens": count_token_ids(F.col("ids")),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return decoded.withColumns(summary_exprs).drop("text", "decoded")


STAGES = [
    ("quality_classifier", keep_likely_good),
    ("quality_rules", keep_prose),
    ("near_dedup", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table, skipping any already completed for the same input."""
    tokenizer = TokenizerFile.read(jobs.WORD_TOKENIZER)
    input_signature = Inputs(spark, sf_dir).signature("documents", "labels")
    store = (
        Store(spark, output_dir)
        .section("corpus")
        .made_from(input_signature, tokenizer.digest)
    )
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not store.has(name):
            store.write(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs
