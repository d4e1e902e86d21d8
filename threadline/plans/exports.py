"""Landing of JSON Lines exports that may contain damaged lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadline import schemas
from threadline.plans.ingest import normalized_exports
from threadline.sources import landing
from threadline.sources.folders import FolderTable

RAW = {"post": schemas.RAW_POSTS, "comment": schemas.RAW_COMMENTS}
QUARANTINE = "community string, file string, line string, reason string, kind string, run_date date"
_DAMAGED = "__damaged"


def read_lines(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The lines of ``root/<kind>/community=.../run_date=.../`` with their ``file`` and, if damaged, a ``reason``.

    ``record`` holds the fields of a line. The reasons are ``malformed`` (no JSON),
    ``wrong_type`` (a value does not fit its field) and ``no_id``. A null value is no
    damage, nor is a missing field other than the id. Blank lines are skipped.
    """
    lines = spark.read.schema("value string, community string, run_date date").text(f"{root.rstrip('/')}/{kind}")
    fields = T.StructType([*RAW[kind].fields, T.StructField(_DAMAGED, T.StringType())])
    parsed = lines.where(F.trim("value") != "").select(
        F.from_json("value", fields, {"columnNameOfCorruptRecord": _DAMAGED}).alias("record"),
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"), "community", "run_date")
    return parsed.withColumn("reason", _reason(F.col("record"), F.col("line")))


def _reason(record: Column, line: Column) -> Column:
    damaged = record.isNull() | record[_DAMAGED].isNotNull()
    return (F.when(damaged & F.try_parse_json(line).isNull(), "malformed")
            .when(damaged, "wrong_type").when(record["id"].isNull(), "no_id"))


def land_lines(spark: SparkSession, root: str, landing_root: str, quarantine_root: str) -> DataFrame:
    """Land the whole lines of all exports under ``root`` and set the damaged ones aside.

    A damaged line never stops the job, and no part of it is landed. The quarantine
    keeps it unchanged with its file and reason. Both tables replace what they had for
    the run dates of the exports, so landing them again changes nothing. Returns the
    number of lines by kind, community, run date and outcome, with the sum of the
    landed scores.
    """
    lines = {kind: read_lines(spark, root, kind) for kind in RAW}
    dates = {kind: [r[0] for r in rows.select("run_date").distinct().collect()] for kind, rows in lines.items()}
    whole = [rows.where("reason is null").select(*[F.col(f"record.{c}") for c in RAW[kind].names]) for kind, rows in lines.items()]
    for kind, rows in zip(RAW, normalized_exports(*whole)):
        landing.write_landing(rows, landing_root, kind, run_dates=dates[kind], grouped=kind == "comment")

    aside = FolderTable(spark, quarantine_root, ["kind", "run_date"])
    damaged = [rows.where("reason is not null").select("community", "file", "line", "reason", F.lit(kind).alias("kind"), "run_date") for kind, rows in lines.items()]
    # the lines of a file have one run date, so they are written where they are read
    aside.write(damaged[0].union(damaged[1]), [{"kind": k, "run_date": d} for k in RAW for d in dates[k]], grouped=True)

    key = ["kind", "community", "run_date", "outcome"]
    found = (aside.read(T.StructType.fromDDL(QUARANTINE)).withColumnRenamed("reason", "outcome").groupBy(*key)
             .agg(F.count("*").alias("records"), F.lit(None).cast("long").alias("score")))
    for kind in RAW:
        landed = landing.read_landing(spark, landing_root, kind).select(F.lit(kind).alias("kind"), "community", "run_date", F.lit("landed").alias("outcome"), "score")
        found = found.union(landed.groupBy(*key).agg(F.count("*"), F.coalesce(F.sum("score"), F.lit(0))))
    return found
