"""Column expressions shared by the corpus operators."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def document_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def normalize_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space."""
    return F.regexp_replace(text, r"[\x09-\x0D]", " ")


def split_words(text: Column) -> Column:
    """Split text into `WORD_PATTERN` matches. A single-character split is faster than the regex."""
    return F.array_remove(F.split(normalize_whitespace(text), " "), "")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Spark would otherwise re-evaluate it for every element in a higher-order array function.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def make_temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing any columns with the same names."""
    temp_col = make_temp_column_name()
    fields = {name: F.col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def count_token_ids(ids: Column) -> Column:
    """Count the token ids in a binary column of packed little-endian uint32 values."""
    return F.shiftright(F.octet_length(ids), 2).cast("bigint")


def to_token_id_array(ids: Column) -> Column:
    """Unpack token ids into an array for inspection."""

    def parse_token_id(hex_digits: Column) -> Column:
        big_endian = F.concat(
            *(F.substring(hex_digits, start, 2) for start in (7, 5, 3, 1))
        )
        return F.conv(big_endian, 16, 10).cast("bigint")

    return F.transform(
        F.regexp_extract_all(F.hex(ids), F.lit(".{8}"), 0), parse_token_id
    )
