"""Jobs that ingest, export and downcast the input tables."""

from collections.abc import Mapping
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendprint.domain import HIST, ROW_NUMBER_COL, TARGET_COL
from spendprint.operators.narrowing import measure_extremes, narrow_types
from spendprint.session import parallel_map, create_small_dataframe
from spendprint.sources import landing
from spendprint.sources.csv_files import publish_csv, read_csv, read_exports
from spendprint.sources.filesystem import FileSystem
from spendprint.sources.inputs import Inputs
from spendprint.sources.schemas import PURCHASES, TABLES, TYPED_TABLES
from spendprint.sources.store import ROWS, Store, Version

NARROWING_REPORT_SCHEMA = "column_name string, min_value bigint, max_value bigint, stored_type string, row_count bigint"

_RELOADED_COLUMNS = (
    "row_no",
    "card_id",
    "merchant_id",
    "category_2",
    "category_3",
    "purchase_amount",
    "purchase_date",
)


def import_csv_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Convert well-formed CSV exports to the Parquet input tables that the other jobs read.

    Each table is loaded from the files and directories matching ``<table>*.csv*``, such as
    ``cards_labelled.csv`` and ``cards_unlabelled.csv.gz``. Columns are matched by header, and
    ``row_no`` follows file order, then line order. Existing tables are never overwritten.
    Returns the row count of each table.
    """
    output_store = Store(spark, output_dir)
    imported = Inputs(spark, output_store.root)
    file_names = FileSystem(spark, input_dir).names(input_dir)
    paths_by_table = {
        table: [
            f"{input_dir}/{name}"
            for name in file_names
            if fnmatchcase(name, f"{table}*.csv*")
        ]
        for table in TYPED_TABLES
    }

    def import_table(table: str) -> tuple[str, int]:
        df = read_exports(spark, paths_by_table[table], TABLES[table], multiline)
        df.write.parquet(imported.path(table))
        return table, imported.read(table).count()

    row_counts = parallel_map(
        spark, import_table, filter(paths_by_table.get, paths_by_table)
    )
    return create_small_dataframe(
        spark, row_counts, "table_name string, row_count bigint"
    )


def ingest_transaction_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load landed purchase CSV files into a typed table and quarantine invalid lines.

    Overwrites ``landed_purchases`` and returns the valid rows.
    """
    parsed_df = landing.parse_purchase_lines(
        Inputs(spark, input_dir).read("transaction_lines")
    )
    return _write_landing_table(parsed_df, Store(spark, output_dir), "landed_purchases")


def ingest_card_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union labelled and unlabelled card CSV files by column name and quarantine invalid lines.

    Overwrites ``landed_cards`` and returns the valid rows.
    """
    parsed_df = landing.parse_card_lines(Inputs(spark, input_dir).read("card_lines"))
    flagged_df = parsed_df.withColumn("labelled", F.isnotnull(TARGET_COL))
    return _write_landing_table(flagged_df, Store(spark, output_dir), "landed_cards")


def csv_export_reload(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the purchase history as gzip CSV files and read back its main columns.

    Writes ``hist_transactions_csv``. A rerun overwrites the export if the history has changed and
    reuses it otherwise.
    """
    inputs = Inputs(spark, input_dir)
    name = "hist_transactions_csv"
    export_store = Store(spark, output_dir).made_from(
        inputs.signature("hist_transactions")
    )
    if not export_store.has(name):
        history_df = inputs.purchases(HIST)
        # Gzip compression is slow and not splittable, so write at least one file per core.
        parallelism = spark.sparkContext.defaultParallelism
        if history_df.rdd.getNumPartitions() < parallelism:
            history_df = history_df.repartition(parallelism, ROW_NUMBER_COL)
        publish_csv(export_store, name, history_df, "gzip")
    return read_csv(
        spark, export_store.current(name).path(), PURCHASES, _RELOADED_COLUMNS
    )


def compact_input_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the input tables with the narrowest safe integer types, and report those types.

    Writes each table under ``compact`` and leaves the inputs unchanged.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir).section("compact")

    def downcast_table(table: str) -> list[tuple]:
        with store.replacing(table) as version:
            report = write_narrowed(version, {ROWS: inputs.read(table)})
        return [(table, *row) for _, row in report]

    rows = [
        row
        for report in parallel_map(spark, downcast_table, TYPED_TABLES)
        for row in report
    ]
    return create_small_dataframe(
        spark, rows, f"table_name string, {NARROWING_REPORT_SCHEMA}"
    )


def write_narrowed(
    version: Version, parts: Mapping[str, DataFrame]
) -> list[tuple[str, tuple]]:
    """Write each part with narrowed integer types.

    Returns ``(part, row)`` pairs, where each row matches `NARROWING_REPORT_SCHEMA`.
    """

    def write_part(part: str) -> list[tuple[str, tuple]]:
        column_bounds = measure_extremes(parts[part])
        version.write(narrow_types(parts[part], column_bounds), part)
        written_df = version.spark.read.parquet(version.path(part))
        dtypes = dict(written_df.dtypes)
        row_count = written_df.count()
        return [
            (part, (column, *bounds, dtypes[column], row_count))
            for column, bounds in column_bounds.items()
        ]

    return [
        row
        for report in parallel_map(version.spark, write_part, parts)
        for row in report
    ]


def _write_landing_table(parsed_df: DataFrame, store: Store, name: str) -> DataFrame:
    with store.replacing(name) as version:
        return landing.write_parsed(parsed_df, version)[ROWS]
