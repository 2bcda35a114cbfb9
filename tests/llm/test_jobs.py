"""Tests for the corpus jobs and pipeline on sample data, plus pipeline edge cases."""

import hashlib
import zlib
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from spendprint import cli
from spendprint.llm import jobs, jobs_sql
from spendprint.llm.mixing import CorpusMixer
from spendprint.llm.tokenizer_files import TokenizerFile
from spendprint.session import create_small_dataframe
from spendprint.sources.store import Store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_words,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def docs(medium_dir):
    return (
        pd.read_parquet(f"{medium_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def labels(medium_dir):
    return pd.read_parquet(f"{medium_dir}/labels.parquet").set_index("doc_id").quality


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_buffer(TokenizerFile.read(jobs.WORD_TOKENIZER).content)


@pytest.fixture(scope="module")
def ids(docs, tokenizer):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            list(docs.text), add_special_tokens=False
        )
    ]


@pytest.fixture
def result_of(spark, medium_dir, docs):
    def run_job(job):
        result = (
            job(spark, medium_dir)
            .toArrow()
            .to_pandas()
            .set_index("doc_id")
            .sort_index()
        )
        assert list(result.index) == list(docs.index)
        return result

    return run_job


def run_duckdb_query(statement, **tables):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    ("job", "statement", "table"),
    [
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL, "documents"),
        (jobs.rule_verdicts, jobs_sql.RULE_VERDICTS_SQL, "documents"),
        (jobs.embedding_groups, jobs_sql.EMBEDDING_GROUPS_SQL, "embeddings"),
    ],
    ids=["near_duplicates", "rules", "embeddings"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, statement, table):
    input_tables = {table: jobs.read_table(spark, medium_dir, table).toArrow()}
    assert_same_rows(
        job(spark, medium_dir), run_duckdb_query(statement, **input_tables)
    )


def test_token_stream_matches_reference_tokenizer(result_of, ids):
    result = result_of(jobs.token_stream)
    ids_with_eos = [np.array([*token_ids, 2], "<u4") for token_ids in ids]
    assert list(result.n_tokens) == list(map(len, ids_with_eos))
    assert list(result.start) == list(accumulate(result.n_tokens[:-1], initial=0))
    assert list(result.ids_crc32) == list(map(zlib.crc32, ids_with_eos))


def test_bpe_round_trip_digests_match_reference_tokenizer(result_of, ids, tokenizer):
    result = result_of(jobs.bpe_round_trip)
    decoded = tokenizer.decode_batch(ids, skip_special_tokens=False)
    assert list(result.n_tokens) == list(map(len, ids))
    assert list(result.ids_sha256) == [
        sha256(np.array(token_ids, "<u4")) for token_ids in ids
    ]
    assert list(result.decoded_sha256) == [sha256(text.encode()) for text in decoded]


def test_token_counts_flag_documents_over_limit(result_of, docs):
    result = result_of(jobs.token_counts)
    tokenizer_file = TokenizerFile.read(jobs.PIECE_TOKENIZER)
    pieces = sentencepiece.SentencePieceProcessor(
        model_proto=tokenizer_file.content
    ).encode(list(docs.text))
    assert list(result.n_tokens) == list(map(len, pieces))
    assert (
        result.over_limit == (result.n_tokens > 4096)
    ).all() and result.over_limit.any()


def test_source_mix_upsamples_to_150_percent_by_weight(result_of):
    result = result_of(jobs.source_mix)
    sources = result.groupby("source").agg(
        size=("size", "sum"),
        longest=("size", "max"),
        taken=("taken", "sum"),
        aim=("target", "max"),
    )
    assert (result.source_size == result.source.map(sources["size"])).all()
    assert sources.aim.sum() == pytest.approx(1.5 * result["size"].sum())
    assert ((sources.taken - sources.aim).abs() <= sources.longest / 2).all()
    assert (result.taken <= 2 * result["size"]).all()
    weights = np.resize([3, 1, 2], len(sources))
    scale = (sources.aim / weights).max()
    np.testing.assert_allclose(
        sources.aim, np.minimum(scale * weights, 2 * sources["size"])
    )


def test_source_mix_counts_only_emitted_rows(result_of, monkeypatch):
    original_mix = CorpusMixer.mix
    monkeypatch.setattr(
        CorpusMixer, "mix", lambda *args: original_mix(*args).where("doc_id % 2 = 0")
    )
    result = result_of(jobs.source_mix)
    even_total, odd_total = result.taken.groupby(result.index % 2).sum()
    assert even_total > 0 and odd_total == 0


def test_quality_scores_are_accurate_on_holdout_set(result_of, labels):
    result = result_of(jobs.quality_scores)
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.index
    ]
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.7)).all()
    )
    holdout = result[result.held_out].join(labels, how="inner")
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() > 0.9


def test_shards_are_balanced_and_colocate_identical_texts(result_of, docs):
    result = result_of(jobs.balanced_shards)
    contents = [text.encode() for text in docs.text]
    assert list(result["size"]) == [len(content) + 1 for content in contents]
    assert list(result.text_crc32) == list(map(zlib.crc32, contents))
    assert result.shard.groupby(docs.text).nunique().max() == 1
    shard_sizes = result.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(16))
        and np.ptp(shard_sizes) < 0.002 * shard_sizes.mean()
    )


def test_cli_discovers_jobs_and_stores_result(spark, small_dir, tmp_path):
    assert len(cli.discover_jobs([jobs])) == 10
    cli.main(["balanced_shards", small_dir, str(tmp_path), "--shards", "3"], [jobs])
    result = Store(spark, tmp_path / "results").read("balanced_shards")
    assert rows(result.select("shard").distinct()) == [(0,), (1,), (2,)]


def test_pipeline_chains_stages_and_is_idempotent(
    spark, medium_dir, labels, ids, tmp_path
):
    result = corpus_pipeline.run(spark, medium_dir, str(tmp_path)).collect()
    store = Store(spark, tmp_path / "corpus")
    stages = [store.read(name).toArrow() for name, _ in corpus_pipeline.STAGES[:-1]]
    columns = jobs.read_table(spark, medium_dir, "documents").columns
    assert all(stage.column_names == columns for stage in stages)
    scored_ids, filtered_ids, deduped_ids, mixed_ids = (
        sorted(stage["doc_id"].to_pylist()) for stage in stages
    )

    def query_retained_ids(statement, stage):
        query = f"SELECT doc_id FROM ({statement}) WHERE kept ORDER BY doc_id"
        return run_duckdb_query(query, documents=stage)["doc_id"].to_pylist()

    assert (labels.index.isin(scored_ids) == labels).mean() > 0.98
    assert (
        filtered_ids
        == query_retained_ids(jobs_sql.RULE_VERDICTS_SQL, stages[0])
        != scored_ids
    )
    assert (
        deduped_ids
        == query_retained_ids(jobs_sql.NEAR_DUPLICATE_GROUPS_SQL, stages[1])
        != filtered_ids
    )
    assert set(mixed_ids) < set(deduped_ids) and np.bincount(mixed_ids).max() == 2
    assert sorted(row.doc_id for row in result) == mixed_ids
    assert all(
        np.frombuffer(row.ids, "<u4").tolist() == ids[row.doc_id] for row in result
    )

    files_before_rerun = set(Path(tmp_path).rglob("*"))
    assert corpus_pipeline.run(spark, medium_dir, str(tmp_path)).count() == len(result)
    assert set(Path(tmp_path).rglob("*")) == files_before_rerun


@pytest.mark.parametrize("filled", [True, False])
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, filled):
    clean_rows = [(n, prose(n, 60 + n), [None, "", "a"][n % 3]) for n in range(60)]
    clean_rows.append((60, prose(60, 40_000), "a"))
    junk_rows = [(100 + n, junk(n), "a") for n in range(30)]
    edge_case_rows = [(200 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    edge_case_rows += [
        clean_rows[0],
        (300, replace_words(clean_rows[59][1], 5), "a"),
        (None, prose(61), "a"),
    ]
    label_rows = (
        [(row[0], 1) for row in clean_rows]
        + [(row[0], 0) for row in junk_rows]
        + [(None, 1), (200, None)]
    )
    schema = "doc_id bigint, text string, source string"
    input_df = with_conflicting_columns(
        create_small_dataframe(
            spark, (clean_rows + junk_rows + edge_case_rows) * filled, schema
        ),
        "score",
        "kept",
    )
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = create_small_dataframe(
        spark, label_rows * filled, "doc_id bigint, quality int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    assert (
        rows(result.select("score", "kept", "row").distinct())
        == [("extra",) * 3] * filled
    )
    deduped_df = Store(spark, tmp_path / "corpus").read("near_dedup")
    assert rows(deduped_df.select("doc_id", "text", "source")) == clean_rows * filled
