"""Readers for the exported and stored tables, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadline import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_post_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Exported post records (one row per post per listing fetch)."""
    return read_parquet(spark, table_path(root, "post_dumps"), schemas.RAW_POSTS)


def read_comment_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Exported comment records (one row per comment per fetch)."""
    return read_parquet(spark, table_path(root, "comment_dumps"), schemas.RAW_COMMENTS)


def read_extract_state(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "extract_state"), schemas.RUN_STATE)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The consolidated history table."""
    return read_parquet(spark, table_path(root, "thread_history"), schemas.HISTORY)


def read_staged(spark: SparkSession, root: str) -> DataFrame:
    """Staged daily batches (history columns plus run_date)."""
    return read_parquet(spark, table_path(root, "staging_rows"), schemas.STAGED)


def read_lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "sentiment_lexicon"), schemas.LEXICON)


def read_passengers(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "passengers"), schemas.PASSENGERS)


def read_exports(spark: SparkSession, path: str, kind: str, fmt: str = "parquet") -> DataFrame:
    """Exported post or comment records in any file format Spark reads
    (``parquet``, ``json`` for JSON Lines, ``orc``...), always with the
    declared raw schema, so ids such as '0012' or '1e5' stay strings and an
    empty export keeps its column types."""
    schema = {"post": schemas.RAW_POSTS, "comment": schemas.RAW_COMMENTS}[kind]
    return spark.read.schema(schema).format(fmt).load(path)


THREAD_RECORD_COMMENT_FIELDS = [f for f in schemas.RAW_COMMENTS.fields
                                if f.name not in ("post_id", "community", "fetched_at")]


def thread_record_schema() -> "T.StructType":
    """A post record that carries its whole thread in a ``comments`` array."""
    from pyspark.sql import types as T
    comment = T.StructType(THREAD_RECORD_COMMENT_FIELDS)
    return T.StructType(schemas.RAW_POSTS.fields + [T.StructField("comments", T.ArrayType(comment), True)])


def read_thread_records(spark: SparkSession, path: str, fmt: str = "json") -> tuple[DataFrame, DataFrame]:
    """Split exports whose records hold a post with its comments into a post
    table and a flat comment table; each comment gets its post's id,
    community and fetch time. Flattening is a per-row generator (``inline``),
    so a thread is never gathered in one place."""
    from pyspark.sql import functions as F
    records = spark.read.schema(thread_record_schema()).format(fmt).load(path)
    posts = records.drop("comments")
    comments = records.select(F.col("id").alias("__post_id"), "community", "fetched_at",
                              F.inline_outer("comments"))
    comments = comments.where(F.col("id").isNotNull()).select(
        *[F.col(f.name) if f.name != "post_id" else F.col("__post_id").alias("post_id")
          for f in schemas.RAW_COMMENTS.fields])
    return posts, comments
