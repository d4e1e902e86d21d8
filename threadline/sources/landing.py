"""The landing zone: posts and comments stored by community and run date.

Each kind (``post`` or ``comment``) is a table with a folder for each community and
run date. A run replaces its own folders; every other date stays as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadline import schemas
from threadline.sources.folders import FolderTable

PARTITION_COLUMNS = ["community", "run_date"]
KIND_SCHEMAS = {"post": schemas.LANDED_POSTS, "comment": schemas.LANDED_COMMENTS}


def with_partitions(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("community", T.StringType(), True),
                                         T.StructField("run_date", T.DateType(), True)])


def kind_path(root: str, kind: str) -> str:
    return f"{root.rstrip('/')}/{kind}"


def landing_table(spark: SparkSession, root: str, kind: str) -> FolderTable:
    """The stored posts or comments, with all their versions."""
    return FolderTable(spark, kind_path(root, kind), PARTITION_COLUMNS)


def write_landing(df: DataFrame, root: str, kind: str, run_dates: Sequence = (), runs: Sequence = (), grouped: bool = False) -> None:
    """Land rows (data columns plus community and run_date), replacing the
    (community, run_date) partitions present in ``df``.

    Everything landed before for ``run_dates``, and for the (community, run_date) pairs
    in ``runs``, goes as well, so a community that keeps nothing in a rerun leaves no
    old rows. ``grouped`` is as for FolderTable.write. Write errors raise and leave the landing as it was.
    """
    replaced = [{"run_date": d} for d in run_dates] + [{"community": c, "run_date": d} for c, d in runs]
    landing_table(df.sparkSession, root, kind).write(df, replaced, grouped=grouped)


def read_landing(spark: SparkSession, root: str, kind: str, schema: T.StructType | None = None,
                 partitions: Iterable[Mapping[str, object]] | None = None) -> DataFrame:
    """All landed rows of a kind with their partition columns (empty if none).

    ``schema`` gives the data columns (default: the kind's landed fields),
    ``partitions`` the communities or run dates whose folders are read.
    """
    return landing_table(spark, root, kind).read(with_partitions(schema or KIND_SCHEMAS[kind]), partitions)


def scan_daily(spark: SparkSession, root: str, kind: str, run_date, community: str | None = None,
               schema: T.StructType | None = None) -> DataFrame:
    """The landed rows of one run date (and community, if given), with their partition
    columns. Only the folders of that date and community are listed and read."""
    run_date = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    wanted = {"run_date": run_date} | ({"community": community} if community is not None else {})
    return read_landing(spark, root, kind, schema, [wanted]).where(reduce(and_, [F.col(c) == F.lit(v) for c, v in wanted.items()]))


def partition_path(root: str, community: Column, run_date: Column, kind: str) -> Column:
    """``root/<community>/<kind>/<year>/<month>/<day>/<kind>.parquet`` with
    month and day unpadded (2024/3/5), one location per community and day."""
    return F.concat_ws("/", F.lit(root.rstrip("/")), community, F.lit(kind),
                       F.year(run_date).cast("string"), F.month(run_date).cast("string"),
                       F.dayofmonth(run_date).cast("string"), F.lit(f"{kind}.parquet"))
