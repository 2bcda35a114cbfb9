"""Bucketed Parquet tables, which Spark can group and join on the bucket key without a shuffle.

Spark supports bucketing only through its catalog, so the directory is temporarily registered as an
external table. Dropping the table leaves the files in place, and any Parquet reader can open them.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendprint.functions.naming import literal, quoted
from spendprint.sources.filesystem import FileSystem
from spendprint.sources.scratch import parquet_writer, create_temporary_folder


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` sorted bucket files, hash-partitioned by ``key``."""

    key: str
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if it is redundant."""
        return df.repartition(self.count, self.key)

    def write(self, df: DataFrame, path: str) -> None:
        """Write a bucketed table to a new directory. Assumes the key is not skewed."""
        spark = df.sparkSession
        writer = (
            parquet_writer(self.deal(df))
            .bucketBy(self.count, self.key)
            .sortBy(self.key)
        )
        with _temporary_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=FileSystem(spark, path).qualified(path)
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the output of `write` as a bucketed, sorted table."""
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        key = quoted(self.key)
        location = literal(FileSystem(spark, path).qualified(path))
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet CLUSTERED BY ({key}) "
                f"SORTED BY ({key}) INTO {self.count} BUCKETS LOCATION {location}"
            )
            return spark.table(table_name).withMetadata(
                self.key, schema[self.key].metadata
            )

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a bucketed table that lasts until the application exits."""
        path = f"{create_temporary_folder(df.sparkSession).path}/rows"
        self.write(df, path)
        return self.read(df.sparkSession, path, df.schema)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.spendprint_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
