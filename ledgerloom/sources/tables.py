"""Scans of the source tables.

A source location is a folder holding one Parquet dataset per table,
``<location>/<table>.parquet``.  Scans are lazy: filters and column
selections written later reach the Parquet reader through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.sources.schemas import SOURCE_SCHEMAS, source_schema


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def scan(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one source table with its declared schema."""
    if table not in SOURCE_SCHEMAS:
        raise KeyError(f"unknown source table: {table}")
    return spark.read.schema(source_schema(table)).parquet(table_path(location, table))


def read_stream(spark: SparkSession, location: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one source table as a stream of the files landing in it.

    A table stored as a folder streams its files; a table stored as a single
    file streams from its parent folder, filtered to that file name.
    """
    path = table_path(location, table)
    reader = spark.readStream.schema(source_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(location)
    return reader.parquet(path)


class Sources:
    """Lazy access to every source table of one location: ``src.payments``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in SOURCE_SCHEMAS:
            raise AttributeError(table)
        return scan(self.spark, self.location, table)

    def code_table(self, name: str, columns: str) -> DataFrame:
        """A code table that not every bank keeps, as ``columns`` (DDL); empty if it is missing."""
        schema = StructType.fromDDL(columns)
        path = table_path(self.location, name)
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        if not hadoop_path.getFileSystem(conf).exists(hadoop_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path).select(
            *(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema))

    def table(self, name: str) -> DataFrame:
        return scan(self.spark, self.location, name)
