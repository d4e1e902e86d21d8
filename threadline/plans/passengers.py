"""The imputation side job over the passenger manifest, and its file sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadline import schemas
from threadline.operators import impute
from threadline.session import work_path
from threadline.sources import files, tables

NUMERIC = schemas.PASSENGER_NUMERIC


def select_numeric(spark: SparkSession, root: str) -> DataFrame:
    return impute.select_numeric(tables.read_passengers(spark, root), NUMERIC)


def upper_median(spark: SparkSession, root: str) -> DataFrame:
    """The upper median of each of the six numeric columns."""
    medians = impute.upper_medians(tables.read_passengers(spark, root), NUMERIC)
    return spark.createDataFrame([(c, None if medians[c] is None else float(medians[c])) for c in NUMERIC],
                                 "column string, median double")


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """All passenger columns with the six numeric ones' gaps filled."""
    return impute.impute_median(tables.read_passengers(spark, root), NUMERIC)


def impute_csv(spark: SparkSession, source: str, target: str, columns=NUMERIC) -> DataFrame:
    """Read a headered CSV, keep ``columns``, fill their gaps with upper
    medians, write headered CSV to ``target`` and return what was written."""
    df = impute.select_numeric(files.read_csv(spark, source), columns)
    filled = impute.impute_median(df, columns)
    files.write_csv(filled, target)
    return files.read_csv(spark, target, filled.schema)


def write_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the passengers as CSV to a new path and read it back typed."""
    target = work_path(spark, "csv")
    df = tables.read_passengers(spark, root)
    files.write_csv(df, target)
    return files.read_csv(spark, target, df.schema)


def parquet_round_trip(spark: SparkSession, root: str) -> DataFrame:
    return files.parquet_round_trip(spark, tables.read_passengers(spark, root), work_path(spark, "parquet"))


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered passenger CSV with inferred types."""
    return files.read_csv(spark, path)


# DuckDB statements of what the passenger jobs return, over views named
# after the tables; tests compare the Spark jobs with them.
SELECT_NUMERIC_SQL = "SELECT Age, Fare, Parch, Pclass, SibSp, Survived FROM passengers"


def _median_sql(col: str) -> str:
    return (f"SELECT '{col}' AS \"column\", CAST(quantile_disc({col}, 0.5 ORDER BY {col} DESC) AS DOUBLE)"
            f" AS median FROM passengers WHERE {col} IS NOT NULL AND NOT isnan({col})")


UPPER_MEDIAN_SQL = "\nUNION ALL\n".join(
    _median_sql(c) for c in ["Age", "Fare", "Parch", "Pclass", "SibSp", "Survived"])

_FILL = {c: f"(SELECT median FROM ({_median_sql(c)}))" for c in
         ["Age", "Fare", "Parch", "Pclass", "SibSp", "Survived"]}

IMPUTE_MEDIAN_SQL = f"""
SELECT PassengerId,
  CASE WHEN Survived IS NULL THEN CAST({_FILL['Survived']} AS BIGINT) ELSE Survived END AS Survived,
  CASE WHEN Pclass IS NULL THEN CAST({_FILL['Pclass']} AS BIGINT) ELSE Pclass END AS Pclass,
  Name, Sex,
  CASE WHEN Age IS NULL OR isnan(Age) THEN coalesce({_FILL['Age']}, Age) ELSE Age END AS Age,
  CASE WHEN SibSp IS NULL THEN CAST({_FILL['SibSp']} AS BIGINT) ELSE SibSp END AS SibSp,
  CASE WHEN Parch IS NULL THEN CAST({_FILL['Parch']} AS BIGINT) ELSE Parch END AS Parch,
  Ticket,
  CASE WHEN Fare IS NULL OR isnan(Fare) THEN coalesce({_FILL['Fare']}, Fare) ELSE Fare END AS Fare,
  Cabin, Embarked
FROM passengers
"""
WRITE_CSV_SQL = "SELECT * FROM passengers"
PARQUET_ROUND_TRIP_SQL = "SELECT * FROM passengers"
