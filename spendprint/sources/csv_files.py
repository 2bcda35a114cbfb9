"""Lossless CSV I/O: nulls are written as empty fields, and empty strings as ``""``."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from spendprint.domain import ROW_NUMBER_COL, TARGET_COL
from spendprint.operators.joins import lookup_join, union_tables
from spendprint.operators.ordering import with_position
from spendprint.sources.schemas import SchemaError
from spendprint.sources.scratch import materialize
from spendprint.sources.store import Store

_DIALECT = {"header": True, "escape": '"'}
_LINE_END = "\n"
# Compressed and multiline files are not splittable, so each is read by a single task.
_ROWS_PER_FILE = 500_000
_FIELD = '(?:(?:"[^"]*+")++|[^",]*+)'
_COMPLETE_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write CSV files with headers to a new directory, capping the number of rows per file."""
    df.write.options(
        **_DIALECT,
        lineSep=_LINE_END,
        compression=compression,
        maxRecordsPerFile=_ROWS_PER_FILE,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path)


def publish_csv(
    store: Store, name: str, df: DataFrame, compression: str = "none"
) -> str:
    """Replace a result in the store with CSV files and return their directory."""
    with store.replacing(name) as version:
        write_csv(df, version.path(), compression)
    return version.path()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str] | None = None,
    limit: int | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read plain or gzip CSV files whose headers match ``schema``, failing on malformed values.

    Only the selected ``columns`` are parsed. Disable ``multiline`` if no value contains a line
    break, so that Spark can split large uncompressed files across tasks.
    """
    df = _reader(spark, multiline).schema(schema).csv(path, lineSep=_LINE_END)
    if columns is not None:
        df = df.select(*columns)
    return df if limit is None else df.limit(limit)


def read_exports(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    multiline: bool = False,
) -> DataFrame:
    """Read and union CSV exports of one table, resolving each export's columns by its own header.

    Only ``target`` may be missing. ``row_no``, if in the schema, is each row's position across the
    files. NaN becomes null, and a value that cannot be cast raises an error. With ``multiline``,
    quoted values may contain line breaks; only exports that actually have them are read in
    non-splittable multiline mode.
    """
    fields = [field for field in schema if field.name != ROW_NUMBER_COL]
    position_cols = {
        "_file": F.col("_metadata.file_path"),
        "_split": F.col("_metadata.file_block_start"),
        "_line": F.monotonically_increasing_id(),
    }

    def read_and_cast(path: str) -> DataFrame:
        raw_df = _reader(
            spark, multiline and not _has_one_record_per_line(spark, path)
        ).csv(path)
        if missing_cols := {field.name for field in fields} - {
            *raw_df.columns,
            TARGET_COL,
        }:
            raise SchemaError(f"{path} lacks {', '.join(sorted(missing_cols))}")
        exprs = dict(position_cols)
        for field in fields:
            raw_col = (
                raw_df[field.name] if field.name in raw_df.columns else F.lit(None)
            )
            exprs[field.name] = raw_col.cast(field.dataType)
            if field.dataType == DoubleType():
                exprs[field.name] = F.nanvl(exprs[field.name], F.lit(None))
        return raw_df.select(*(expr.alias(name) for name, expr in exprs.items()))

    df = union_tables(map(read_and_cast, paths))
    return (_add_row_numbers(df) if ROW_NUMBER_COL in schema.names else df).select(
        *schema.names
    )


def _reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(
        **_DIALECT,
        multiLine=multiline,
        enforceSchema=False,
        mode="FAILFAST",
        # By default Spark also reads quoted empty strings as null. With a sentinel that appears in
        # no file, only unquoted empty fields are null.
        nullValue=uuid.uuid4().hex,
    )


def _has_one_record_per_line(spark: SparkSession, path: str) -> bool:
    """Return True if no line is blank or has an unclosed quote. The scan itself is splittable."""
    line = F.col("value")
    is_incomplete = (line.contains('"') & ~line.rlike(_COMPLETE_RECORD)) | (
        F.trim(line) == ""
    )
    return not spark.read.text(path).filter(is_incomplete).count()


def _add_row_numbers(rows: DataFrame) -> DataFrame:
    """Add ``row_no``. Rows in a file split are already ordered, so only counts are shuffled."""
    split_keys = ["_file", "_split"]
    counts_df = rows.groupBy(*split_keys).agg(
        F.count("*").alias("_lines"), F.min("_line").alias("_first")
    )
    offsets_df = materialize(
        with_position(materialize(counts_df), split_keys, "_start", weight="_lines")
    )
    return lookup_join(rows, offsets_df, split_keys).withColumn(
        ROW_NUMBER_COL, F.expr("_start + (_line - _first)")
    )
