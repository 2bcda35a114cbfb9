"""Test token encoding, storage and counting against the tokenizer libraries run on full texts."""

import json
import random
from dataclasses import replace
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendprint.llm import bpe
from spendprint.llm.batches import lengths_to_offsets, pack_ids
from spendprint.llm.columns import to_token_id_array
from spendprint.llm.merge_tree import MergeTable
from spendprint.llm.token_counts import count_tokens, unix_line_ends, version_digest
from spendprint.llm.token_files import read_tokens, write_tokens
from spendprint.llm.tokenizer_files import (
    TokenizerFile,
    CachedWordEncoder,
    library_encoder,
)
from spendprint.sources.store import Store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import plan, rows

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
TEXTS = [*EDGE_CASE_TEXTS, prose(0, 30_000), *map(prose, range(1, 30))]
# In addition to the edge-case texts, cover a duplicate row, a duplicate text and a null id.
ROWS = [*enumerate(TEXTS), (5, TEXTS[5]), (99, TEXTS[20]), (None, "no id")]


def load_reference_tokenizer(name):
    return Tokenizer.from_buffer(TokenizerFile.read(name).content)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpacked(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_merge_tree_selects_leftmost_lowest_rank_pair():
    rng = random.Random(3)
    # Merged tokens are inputs to both higher- and lower-rank merges, and some pairs are duplicated.
    merges = [tuple(rng.randrange(6) for _ in range(3)) for _ in range(20)]
    ranks = {
        (left, right): (rank, merged_id)
        for rank, (left, right, merged_id) in enumerate(merges)
    }

    def apply_reference_merges(word):
        while candidates := [
            (ranks[p], i) for i, p in enumerate(pairwise(word)) if p in ranks
        ]:
            (_, merged_id), i = min(candidates)
            word = [*word[:i], merged_id, *word[i + 2 :]]
        return word

    words = [
        rng.choices(range(6), k=length)
        for length in [*range(70), 300]
        for _ in range(4)
    ]
    flat_symbols = np.array(list(chain(*words)))
    symbols, offsets = MergeTable(merges).apply(
        flat_symbols, lengths_to_offsets(list(map(len, words)))
    )
    assert [symbols[a:b].tolist() for a, b in pairwise(offsets)] == list(
        map(apply_reference_merges, words)
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_random_unicode_encoding_matches_reference(name):
    rng = random.Random(4)
    file = TokenizerFile.read(name)
    tokenizer = load_reference_tokenizer(name)
    parts = [*"".join(EDGE_CASE_TEXTS[2:-1]), "<|endoftext|>", "'s", "'ll", *"  .,!?"]
    parts += map(chr, rng.sample(range(0xD800), 60))
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)]
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    for encode in (bpe.Vocabulary(file).encode, library_encoder(file)):
        assert list(map(unpacked, encode(pa.array(texts)).to_pylist())) == expected


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_document_encoding_and_decoding_match_reference(spark, name):
    file = TokenizerFile.read(name)
    tokenizer = load_reference_tokenizer(name)
    docs = with_conflicting_columns(make_documents(spark, ROWS), "ids", "decoded")
    result_df = bpe.decode(bpe.encode(docs, file), file)
    assert "Exchange" not in plan(result_df) and result_df.columns == docs.columns

    actual = result_df.withColumn("listed", to_token_id_array(F.col("ids"))).collect()
    assert [(row.doc_id, row.text) for row in actual] == ROWS
    for row in actual:
        assert (
            unpacked(row.ids) == row.listed == reference_token_ids(tokenizer, row.text)
        )
        assert row.decoded == tokenizer.decode(row.listed, skip_special_tokens=False)
        assert name == WORDS or row.decoded == (row.text or "")
    assert bpe.round_trip(docs, file).collect() == result_df.collect()
    assert bpe.decode(bpe.encode(docs.limit(0), file), file).count() == 0


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_decoding_skips_unknown_ids_and_handles_truncated_utf8(name):
    ids = [500, 9_999_999, 162, 700]
    packed = pa.concat_arrays(
        [pack_ids(np.array(ids), np.array([0, 4])), pa.nulls(1, pa.binary())]
    )
    decoded = bpe.Vocabulary(TokenizerFile.read(name)).decode(packed).to_pylist()
    assert decoded == [
        load_reference_tokenizer(name).decode(ids, skip_special_tokens=False),
        "",
    ]


def test_rejects_tokenizer_with_unsupported_options(spark):
    file = TokenizerFile.read(WORDS)
    config = json.loads(file.content)
    config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode(
            make_documents(spark, []),
            replace(file, content=json.dumps(config).encode()),
        )


def test_word_cache_reuses_encodings_and_respects_capacity():
    cache_misses = []

    def fake_encode(words):
        cache_misses.extend(words.to_pylist())
        return words.cast(pa.binary())

    encoder = CachedWordEncoder(fake_encode, capacity=10)
    assert encoder(pa.array(["a b a", "b"])).to_pylist() == [b"aba", b"b"]
    for _ in range(2):
        assert encoder(pa.array(["c b c a"])).to_pylist() == [b"cbca"]
    assert list(filter(None, cache_misses)) == ["a", "b", "c", "c"]


def test_token_files_store_all_rows_in_doc_id_order(strained, tmp_path):
    store = Store(strained, tmp_path)
    tokenizer = load_reference_tokenizer(WORDS)
    docs = with_conflicting_columns(
        make_documents(strained, ROWS[::-1]), "ids", "start", "block"
    )
    write_tokens(
        docs, store, "tokens", TokenizerFile.read(WORDS), end_id=2, block_tokens=900
    )
    assert store.read("tokens", "index").count() > 8

    sorted_rows = sorted(ROWS, key=lambda row: -1 if row[0] is None else row[0])
    expected_ids = [
        [*reference_token_ids(tokenizer, text), 2] for _, text in sorted_rows
    ]
    actual = read_tokens(store, "tokens").toArrow().sort_by("start").to_pydict()
    assert actual["doc_id"] == [doc_id for doc_id, _ in sorted_rows]
    assert list(map(unpacked, actual["ids"])) == expected_ids
    assert actual["start"] == list(accumulate(map(len, expected_ids[:-1]), initial=0))


def test_empty_corpus_produces_empty_token_stream(spark, tmp_path):
    store = Store(spark, tmp_path)
    write_tokens(
        make_documents(spark, []), store, "tokens", TokenizerFile.read(WORDS), end_id=2
    )
    assert read_tokens(store, "tokens").count() == 0


def test_reading_corrupt_token_file_raises_checksum_error(spark, tmp_path):
    store = Store(spark, tmp_path)
    write_tokens(
        make_documents(spark, [(1, prose(1))]),
        store,
        "tokens",
        TokenizerFile.read(WORDS),
        2,
    )
    (file,) = Path(store.current("tokens").path("blocks")).glob("*.parquet")
    # Write a second, deliberately corrupted copy of the block.
    (block,) = pq.ParquetFile(file).read().to_pylist()
    block["data"] = block["data"][:-9] + bytes(5) + block["data"][-4:]
    pq.write_table(pa.Table.from_pylist([block]), file.with_name("copy.parquet"))
    with pytest.raises(PythonException, match="checksum"):
        read_tokens(store, "tokens").collect()


@pytest.mark.parametrize(("session", "name"), [("spark", PIECES), ("strained", BYTES)])
def test_token_counts_match_reference_and_cache_is_deduplicated(
    request, session, name, tmp_path
):
    spark = request.getfixturevalue(session)
    file = TokenizerFile.read(name)
    texts = [text or "" for _, text in ROWS]
    if name == PIECES:
        encoded = sentencepiece.SentencePieceProcessor(model_proto=file.content).encode(
            texts
        )
    else:
        encoded = load_reference_tokenizer(name).encode_batch(
            texts, add_special_tokens=False
        )
    expected = [
        (row[0], len(t.encode()), len(e)) for row, t, e in zip(ROWS, texts, encoded)
    ]

    for num_rows in (0, 15, len(ROWS), len(ROWS)):
        docs = with_conflicting_columns(
            make_documents(spark, ROWS[:num_rows]), "n_tokens", "content_digest"
        )
        actual = count_tokens(docs, file, str(tmp_path)).collect()
        assert sorted(map(tuple, actual), key=str) == sorted(
            expected[:num_rows], key=str
        )
        num_cached = sum(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
        )
        assert num_cached == len(set(texts[:num_rows]))


def test_cached_counts_are_reused_only_for_same_tokenizer(spark, tmp_path):
    piece_file = TokenizerFile.read(PIECES)
    word_file = TokenizerFile.read(WORDS)
    seed_df = spark.sql(
        r"SELECT unhex(sha2('a\nb', 256)) AS content_digest, 777L AS n_tokens"
    )
    seed_df.union(seed_df).write.parquet(
        f"{tmp_path}/tokenizer_digest={version_digest(piece_file)}"
    )

    docs = make_documents(spark, [(1, "a\nb"), (2, "a\r\nb")])
    cache_hit_df, cache_miss_df = (
        count_tokens(docs, f, str(tmp_path), unix_line_ends)
        for f in (piece_file, word_file)
    )
    assert rows(cache_hit_df) == [(1, 3, 777), (2, 3, 777)]
    assert rows(cache_miss_df) == [(1, 3, 2), (2, 3, 2)]
