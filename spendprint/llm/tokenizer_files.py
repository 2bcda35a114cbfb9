"""Tokenizer files: getting one to the executors, and encoding each distinct word only once."""

import hashlib
import json
import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from spendprint.llm.batches import (
    to_binary_array,
    dictionary_encode_words,
    concat_segments,
    lengths_to_offsets,
    pack_ids,
    to_byte_buffer,
    iter_slices,
)

# From strings to their packed token ids.
Encoder = Callable[[pa.Array], pa.Array]

_LIBRARY_CACHE_BYTES = 64 << 20
_CACHE_CHUNK_WORDS = 1 << 16
# An encoder holds some hundred bytes per byte of text.
_LIBRARY_SLICE_BYTES = 32 << 10
# Punctuation, without the apostrophe of contractions and the marks that special tokens are made of.
_TRAILING_PUNCTUATION = "".join(
    mark for mark in string.punctuation if mark not in "'_<|/>[]"
)
_LETTERS = list(string.ascii_letters.encode())
_BRACKETED = re.compile(r"[<\[][\w|/]+[>\]]")

# Steps of a tokenizer file that treat the text on either side of white space on its own, and
# likewise a word and the punctuation after it.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WHITESPACE_DROPPING_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's definition. It travels with a job, so executors need not have the file."""

    suffix: str
    digest: str
    content: bytes = field(compare=False, repr=False)

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        """Load a file. A relative path starts at the folder in ``TOKENIZER_DIR``, if set."""
        path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        content = path.read_bytes()
        return cls(path.suffix, hashlib.sha256(content).hexdigest(), content)


@lru_cache(maxsize=1)
def library_encoder(file: TokenizerFile) -> Encoder:
    """Encode with the tokenizers library, without added special tokens, truncation or padding."""
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    definition = json.loads(file.content)
    model = tokenizer.model
    by_word = supports_per_word_encoding(definition)
    lowers = {"type": "Lowercase"} in _steps(definition, "normalizer")

    def ids_of(text: str) -> list[int]:
        # The steps before the model take most of the time, and at most lower-case such a word.
        if by_word and text.isascii() and text.isalpha():
            return [
                token.id for token in model.tokenize(text.lower() if lowers else text)
            ]
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode(texts: pa.Array) -> pa.Array:
        ids = list(map(ids_of, texts.to_pylist()))
        return pack_ids(
            np.fromiter(chain(*ids), np.uint32), lengths_to_offsets(list(map(len, ids)))
        )

    return make_batched_encoder(encode, by_word, _LIBRARY_CACHE_BYTES)


def make_batched_encoder(encode: Encoder, by_word: bool, memo_bytes: int) -> Encoder:
    """The same encoder, called on little text at a time and, if ``by_word``, once per word."""

    def in_slices(texts: pa.Array) -> pa.Array:
        parts = [
            encode(texts[part]) for part in iter_slices(texts, _LIBRARY_SLICE_BYTES)
        ]
        return pa.chunked_array(parts, pa.binary()).combine_chunks()

    return CachedWordEncoder(in_slices, memo_bytes) if by_word else in_slices


class CachedWordEncoder:
    """Encodes texts word by word, and remembers words until they take ``capacity`` bytes.

    Frequent words turn up early, so a full memo still answers for most of any text.
    """

    def __init__(self, encode: Encoder, capacity: int) -> None:
        self._encode, self._capacity = encode, capacity
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        distinct, codes, offsets = dictionary_encode_words(texts.cast(pa.string()))
        halves = _split_trailing_punctuation(distinct).dictionary_encode()
        word_ids = concat_segments(
            self._ids_of(halves.dictionary).take(halves.indices), np.s_[::2]
        )
        return concat_segments(word_ids.take(codes), offsets)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Hashing the few words asked for is cheaper than hashing the memo.
        found = pc.index_in(self._words, value_set=words)
        known = found.drop_null().to_numpy()
        unknown = np.delete(np.arange(len(words)), known)
        new_words = words.take(unknown)
        new_ids = self._encode(new_words)
        ids = pa.concat_arrays([*self._ids.filter(found.is_valid()).chunks, new_ids])
        if self._words.nbytes + self._ids.nbytes < self._capacity:
            self._words = _append_chunked(self._words, new_words)
            self._ids = _append_chunked(self._ids, new_ids)
        places = np.empty(len(words), np.int64)
        places[np.concatenate([known, unknown])] = np.arange(len(words))
        return ids.take(places)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Each word as two strings, the second being the punctuation after its last letter, or empty.

    A word then needs no entry of its own for each mark that it is seen with.
    """
    data, offsets = to_byte_buffer(words)
    stems = pc.binary_length(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)).to_numpy()
    cut = np.flatnonzero(stems)
    cut = cut[np.isin(data[offsets[cut] + stems[cut] - 1], _LETTERS)]
    cuts = np.repeat(offsets, 2)[1:]
    cuts[2 * cut + 1] = offsets[cut] + stems[cut]
    return to_binary_array(data, cuts).view(pa.string())


def _append_chunked(values: pa.ChunkedArray, more: pa.Array) -> pa.ChunkedArray:
    """Extend an array without copying more than its last chunk, which would fragment the heap."""
    *chunks, last = values.chunks or [more[:0]]
    tail = (
        [pa.concat_arrays([last, more])]
        if len(last) < _CACHE_CHUNK_WORDS
        else [last, more]
    )
    return pa.chunked_array([*chunks, *tail])


def supports_per_word_encoding(definition: dict) -> bool:
    """Whether a text's ids are known to be those of its words, one after the other."""
    first, *others = _steps(definition, "pre_tokenizer") or [None]
    return (
        first in _WHITESPACE_DROPPING_PRE_TOKENIZERS
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in others
        )
        and all(step in _LOCAL_NORMALIZERS for step in _steps(definition, "normalizer"))
        and all(
            _BRACKETED.fullmatch(token["content"])
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )


def _steps(definition: dict, part: str) -> list[dict]:
    step = definition.get(part) or {}
    return step.get("normalizers") or step.get("pretokenizers") or [step] * bool(step)
