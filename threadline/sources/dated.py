"""Archives with one post and one comment file for each community and date.

``partition_path`` in ``landing`` defines the paths. The files hold the landed
fields; community and date come from the path alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.session import has_match
from threadline.sources import landing


def read_dated(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Every record of a kind with its community and run date (empty if there is no file)."""
    pattern = f"{root.rstrip('/')}/*/{kind}/*/*/*/{kind}.parquet"
    schema = landing.KIND_SCHEMAS[kind]
    if not has_match(spark, pattern):
        return spark.createDataFrame([], landing.with_partitions(schema))
    # File paths come URL-encoded, in which a plus sign stands for itself.
    path = F.split(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")), "/")
    year, month, day = (F.element_at(path, i).cast("int") for i in (-4, -3, -2))
    return spark.read.schema(schema).parquet(pattern).select(
        *schema.names, F.url_decode(F.element_at(path, -6)).alias("community"),
        F.make_date(year, month, day).alias("run_date"))


def import_dated(spark: SparkSession, archive_root: str, landing_root: str) -> None:
    """Land a whole archive; importing again replaces, and the archive stays as it is."""
    for kind in landing.KIND_SCHEMAS:
        landing.write_landing(read_dated(spark, archive_root, kind), landing_root, kind, grouped=True)
