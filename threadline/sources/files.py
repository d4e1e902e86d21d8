"""CSV, Parquet and catalog readers and writers."""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from threadline.session import clustered, path_exists

# CSV dialect: header line, '"' quotes, quotes inside a field doubled, white space kept,
# nothing between two commas for NULL and "" for an empty string.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# What the reader puts in place of a missing field; any text but the empty one would do.
_MISSING = "\0"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             line_breaks: bool = True) -> DataFrame:
    """Read a headered CSV; without a schema, types are inferred and whole
    numbers widened to BIGINT. Missing fields are NULL and 'NaN' is NaN.

    Without ``line_breaks`` inside fields, a large file is split over many tasks.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=line_breaks, nullValue=_MISSING)
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", "true").csv(path)
    return df.select(*[
        (df[f.name].cast("long") if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
         else df[f.name]).alias(f.name) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write headered CSV that reads back to the same rows: fields holding
    commas, quotes or line breaks are quoted, NULL is an empty field. A row of one
    NULL column is an empty line, which readers skip."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def parquet_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write unpartitioned Parquet to a new path (raise if it exists, leaving
    it untouched) and read it back with the table's schema."""
    if path_exists(spark, path):
        raise FileExistsError(f"path already exists: {path}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: Iterable[str]) -> None:
    """Overwrite ``path`` with ``df`` partitioned by ``partition_by``; rows are
    clustered by the partition columns so each task writes few files."""
    cols = list(partition_by)
    clustered(df, cols).write.mode("overwrite").partitionBy(*cols).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table back with a declared schema, so partition
    values such as '0012' or '1e5' stay strings."""
    return spark.read.schema(schema).parquet(path)


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet",
                    options: Mapping[str, str] | None = None) -> None:
    """Replace catalog table ``name`` with ``df`` (never appends)."""
    df.write.format(fmt).options(**(options or {})).mode("overwrite").saveAsTable(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows of a catalog table or view."""
    return spark.table(name)


def inline_table(spark: SparkSession, rows: list, schema: T.StructType | str | None = None) -> DataFrame:
    """A small table from literal rows, with a declared or inferred schema."""
    return spark.createDataFrame(rows, schema)
