"""Token counts, computed once per content and tokenizer and cached across runs.

The cache is a directory with one subdirectory per tokenizer version, holding Parquet files of
``(content_digest, n_tokens)``. It is append-only and partial appends are valid, so interrupted or
concurrent runs at worst write duplicate entries.
"""

import hashlib
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendprint.llm.batches import apply_sliced_udf
from spendprint.llm.columns import document_id, sanitized_text
from spendprint.llm.tokenizer_files import TokenizerFile, library_encoder
from spendprint.operators.joins import fits_broadcast, shuffle_lookup_join
from spendprint.sources.filesystem import FileSystem
from spendprint.sources.scratch import materialize, materialized

_LIBRARIES = {".json": tokenizers, ".model": sentencepiece}
_DIGEST = "content_digest"


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, without adding special tokens.

    Only distinct contents missing from the cache are encoded, and their counts are appended to it.
    Both counts refer to the content: the text with null replaced by an empty string, malformed
    UTF-8 repaired, and the optional ``normalise`` function (e.g. `unix_line_ends`) applied.

    Every row is counted, including duplicates and rows without an id, and texts are not truncated.
    An empty text has no tokens, other columns are ignored, and empty input adds no cache entries.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir.rstrip('/')}/tokenizer_digest={version_digest(tokenizer)}"
    FileSystem(spark, cache_path).make_folder(cache_path)

    def read_cache() -> DataFrame:
        return spark.read.schema(f"{_DIGEST} binary, n_tokens bigint").parquet(
            cache_path
        )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return _load_token_counter(tokenizer)(texts)

    content = normalise(sanitized_text()) if normalise else sanitized_text()
    texts = docs.select(document_id(), content.alias("content"))
    texts = texts.withColumn(_DIGEST, F.unhex(F.sha2("content", 256)))
    n_bytes = F.octet_length("content").cast("bigint").alias("n_bytes")
    doc_metadata = materialize(texts.select("doc_id", n_bytes, _DIGEST))

    digests = doc_metadata.select(_DIGEST).distinct()
    with materialized(digests.join(read_cache(), _DIGEST, "left_anti")) as misses:
        if n_misses := misses.count():
            use_broadcast = 2 * n_misses < doc_metadata.count() and fits_broadcast(
                misses
            )
            n_tokens = apply_sliced_udf(
                spark, count_batch_tokens, F.col("content"), "bigint"
            ).alias("n_tokens")
            new_counts = _deduplicate_texts(texts, misses, use_broadcast).select(
                _DIGEST, n_tokens
            )
            new_counts.write.parquet(cache_path, "append")

    cache_entries = read_cache().join(digests, _DIGEST, "left_semi")
    counts = materialize(
        cache_entries.groupBy(_DIGEST).agg(F.max("n_tokens").alias("n_tokens"))
    )
    return shuffle_lookup_join(doc_metadata, counts, [_DIGEST]).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def unix_line_ends(text: Column) -> Column:
    """Convert CR and CRLF line endings to LF."""
    return F.regexp_replace(text, r"\r\n?", "\n")


def version_digest(tokenizer: TokenizerFile) -> str:
    """Hash everything a count depends on besides content: the file and its library version."""
    if tokenizer.suffix not in _LIBRARIES:
        raise ValueError(f"a tokenizer file must end in {' or '.join(_LIBRARIES)}")
    library = _LIBRARIES[tokenizer.suffix]
    version = f"{library.__name__} {library.__version__} {tokenizer.digest}"
    return hashlib.sha256(version.encode()).hexdigest()


def _deduplicate_texts(
    texts: DataFrame, digests: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Return one text row per digest in ``digests``.

    Before any text is shuffled, each task drops its local duplicates and, if ``use_broadcast`` is
    set, the rows whose digest is not listed.
    """
    if use_broadcast:
        return texts.join(F.broadcast(digests), _DIGEST, "left_semi").dropDuplicates(
            [_DIGEST]
        )
    return texts.dropDuplicates([_DIGEST]).join(digests, _DIGEST, "left_semi")


@lru_cache(maxsize=1)
def _load_token_counter(file: TokenizerFile) -> Callable[[pa.Array], pa.Array]:
    if _LIBRARIES[file.suffix] is tokenizers:
        encode = library_encoder(file)
        return lambda texts: pc.divide(
            pc.binary_length(encode(texts)).cast(pa.int64()), 4
        )
    processor = sentencepiece.SentencePieceProcessor(model_proto=file.content)
    return lambda texts: pa.array(
        [len(processor.encode(text.as_py())) for text in texts], pa.int64()
    )
