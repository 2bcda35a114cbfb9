"""Byte-pair encoding and decoding with the vocabulary and merges of a tokenizers JSON file.

This module implements merging, special token handling and decoding. Normalization and
pre-tokenization are delegated to the tokenizer's own pipeline, so both use the Unicode tables it
was trained with.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.llm.batches import (
    apply_sliced_udf,
    concat_segments,
    lengths_to_offsets,
    pack_ids,
    unpack_ids,
)
from spendprint.llm.columns import sanitized_text, with_struct_fields
from spendprint.llm.merge_tree import NO_SYMBOL, MergeTable
from spendprint.llm.tokenizer_files import (
    Encoder,
    TokenizerFile,
    make_batched_encoder,
    supports_per_word_encoding,
)

_CACHE_BYTES = 16 << 20

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")

# Byte-level vocabularies map these bytes to the code points of the same value. The remaining
# bytes are mapped, in ascending order, to code points starting at 256.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode(docs_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add or replace ``ids`` with each document's token ids, packed as little-endian uint32.

    The ids match the tokenizers library's output without added special tokens, truncation or
    padding. Null or empty text produces no ids. Each row is encoded independently, regardless of
    its other columns, so duplicate rows are preserved. Does not trigger a shuffle.
    """
    ids = apply_sliced_udf(
        docs_df.sparkSession, Vocabulary(tokenizer).encode, sanitized_text(), "binary"
    )
    return docs_df.withColumn("ids", ids)


def decode(encoded_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add or replace ``decoded`` with the text of the packed ``ids``, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces, as in the tokenizers library.
    Null or empty ids decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    text = apply_sliced_udf(
        encoded_df.sparkSession, Vocabulary(tokenizer).decode, F.col("ids"), "string"
    )
    return encoded_df.withColumn("decoded", text)


def round_trip(docs_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Run `encode` and `decode` as a single UDF, using one Python worker per task instead of two."""
    vocabulary = Vocabulary(tokenizer)
    field_names = ["ids", "decoded"]

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays([ids, vocabulary.decode(ids)], field_names)

    schema = "struct<ids: binary, decoded: string>"
    return with_struct_fields(
        docs_df,
        apply_sliced_udf(
            docs_df.sparkSession, encode_and_decode, sanitized_text(), schema
        ),
        field_names,
    )


class Vocabulary:
    """BPE tokens and merges, stored as compact arrays so workers need not parse the tokenizer file."""

    def __init__(self, tokenizer_file: TokenizerFile) -> None:
        definition = json.loads(tokenizer_file.content)
        _validate_tokenizer_definition(definition)
        self._digest = tokenizer_file.digest
        self._by_word = supports_per_word_encoding(definition)
        model = definition["model"]
        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        )
        self._inner = _build_char_id_lookup(vocab, "")
        self._final = _build_char_id_lookup(
            vocab, model.get("end_of_word_suffix") or ""
        )

        special_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._special_places = {
            content: index for index, content in enumerate(special_tokens)
        }
        self._special_ids = pack_ids(
            np.array([*special_tokens.values()]), np.arange(len(special_tokens) + 1)
        )
        longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_file.content)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

        self._byte_level = definition["decoder"] is not None
        to_bytes = _token_to_bytes if self._byte_level else str.encode
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (vocab | special_tokens).items()
        }
        self._tokens = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Vocabulary) and self._digest == other._digest

    def __hash__(self) -> int:
        return hash(self._digest)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as packed token ids."""
        return _get_encoder(self)(texts)

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode packed token ids to texts."""
        ids, offsets = unpack_ids(packed.fill_null(b""))
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens)
        if not self._byte_level:
            return pc.binary_join(token_lists, b" ").view(pa.string())
        texts = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode(self, texts: pa.Array) -> pa.Array:
        word_to_index: dict[str, int] = {}
        piece_indices, offsets = [], [0]
        for text in texts.to_pylist():
            piece_indices.extend(self._pieces(text, word_to_index))
            offsets.append(len(piece_indices))
        encoded = pa.concat_arrays(
            [self._special_ids, self._merged(list(word_to_index))]
        )
        return concat_segments(encoded.take(np.array(piece_indices, np.int64)), offsets)

    def _pieces(self, text: str, word_to_index: dict[str, int]) -> Iterator[int]:
        """Yield the index of each special token and word, adding new words to ``word_to_index``."""
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                yield self._special_places[part]
                continue
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            for word, _ in self._splitter.pre_tokenize_str(normalized):
                yield len(self._special_places) + word_to_index.setdefault(
                    word, len(word_to_index)
                )

    def _merged(self, words: list[str]) -> pa.Array:
        offsets = lengths_to_offsets(list(map(len, words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner.take(code_points, mode="clip")
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final.take(code_points[last_indices], mode="clip")
        in_vocab = symbols != NO_SYMBOL
        return pack_ids(
            *self._merges.apply(
                symbols[in_vocab], lengths_to_offsets(in_vocab)[offsets]
            )
        )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return a per-worker encoder, so its cache is reused across the worker's tasks."""
    return make_batched_encoder(vocabulary._encode, vocabulary._by_word, _CACHE_BYTES)


def _build_char_id_lookup(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Map code points to the id of the character plus ``suffix``. The last entry is `NO_SYMBOL`."""
    char_ids = {
        ord(token[0]): token_id
        for token, token_id in vocab.items()
        if token[1:] == suffix
    }
    lookup = np.full(max(char_ids, default=0) + 2, NO_SYMBOL)
    lookup[list(char_ids)] = list(char_ids.values())
    return lookup


@lru_cache(maxsize=1)
def _build_char_to_byte_map() -> dict[str, int]:
    non_printable = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    remapped = {chr(256 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in _VISIBLE_BYTES} | remapped


def _token_to_bytes(token: str) -> bytes:
    byte_values = list(map(_build_char_to_byte_map().get, token))
    return token.encode() if None in byte_values else bytes(byte_values)


def _validate_tokenizer_definition(definition: dict) -> None:
    model = definition["model"]
    decoder = definition["decoder"]
    added_tokens = definition["added_tokens"]
    unsupported = [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
    unsupported += [
        flag
        for flag in _UNSUPPORTED_TOKEN_FLAGS
        if any(token[flag] for token in added_tokens)
    ]
    if "merges" not in model:
        unsupported.append("a model without merges")
    if definition["pre_tokenizer"] is None:
        unsupported.append("no pre-tokenizer")
    if decoder is not None and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if unsupported:
        raise ValueError(
            f"tokenizer files with {', '.join(unsupported)} are not supported"
        )
