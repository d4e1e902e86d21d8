"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadline.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back, so that a lost executor costs no recomputation."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
