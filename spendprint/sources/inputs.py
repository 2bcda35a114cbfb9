"""Access to the directory of raw input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendprint.session import parallel_map
from spendprint.sources.filesystem import FileSystem
from spendprint.sources.schemas import TABLES, validate_schema


@dataclass(frozen=True)
class Inputs:
    """An input directory with one Parquet file or directory, ``<table>.parquet``, per table."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def present(self) -> list[str]:
        """List the tables that exist in the directory. A job requires only those it reads."""
        fs = FileSystem(self.spark, self.folder)
        return [table for table in TABLES if fs.exists(self.path(table))]

    def signature(self, *tables: str) -> str:
        """Return a fingerprint that changes when the tables are moved, appended to or replaced.

        Only file metadata is read.
        """
        fs = FileSystem(self.spark, self.folder)
        return repr(
            {self.path(table): fs.signature(self.path(table)) for table in tables}
        )

    def size(self, *tables: str) -> int:
        """Return the total on-disk size of the tables in bytes, ignoring missing ones."""
        fs = FileSystem(self.spark, self.folder)
        paths = filter(fs.exists, map(self.path, tables))
        return sum(file.size for path in paths for file in fs.files(path))

    def read(self, table: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(TABLES[table]).parquet(self.path(table))

    def purchases(self, period: str) -> DataFrame:
        """Read the raw purchases for a period."""
        return self.read(f"{period}_transactions")

    def check(self, *tables: str) -> None:
        """Validate the stored tables against their declared schemas, raising on a mismatch."""

        def validate_table(table: str) -> None:
            validate_schema(
                table, self.spark.read.parquet(self.path(table)).schema, TABLES[table]
            )

        parallel_map(self.spark, validate_table, tables)
