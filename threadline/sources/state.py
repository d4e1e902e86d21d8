"""The run-state store: one row per community describing its last run.

Stored as a versioned table, so replacing rows is atomic: a failed write
leaves the previous state in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline import schemas
from threadline.sources.versioned import VersionedTable


class RunStateStore:
    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, {"data": schemas.RUN_STATE})
        self.spark = spark

    def exists(self) -> bool:
        return self.table.current() is not None

    def read(self) -> DataFrame:
        """The stored state, or a typed empty table when none exists yet.

        Only a missing state counts as a first run; any read error raises.
        """
        return self.table.read_or_empty("data")

    def replace(self, rows: DataFrame) -> int:
        """Replace the rows of the communities in ``rows``; others stay."""
        cols = [f.name for f in schemas.RUN_STATE.fields]
        new = rows.select(*cols)
        old = self.read().join(new.select("community"), "community", "left_anti")
        return self.table.publish({"data": old.unionByName(new).repartition(1)})

    def initialise(self, rows: DataFrame) -> int:
        """Store ``rows`` as the whole state (for example an imported table)."""
        return self.table.publish({"data": rows.select(*[f.name for f in schemas.RUN_STATE.fields])
                                   .repartition(1)})


def state_row_for(community: str, run_ts, start, end, total_posts: int,
                  total_comments: int, spark: SparkSession) -> DataFrame:
    """A one-row state table built from values."""
    return spark.createDataFrame(
        [(community, run_ts, start, end, int(total_posts), int(total_comments))],
        schemas.RUN_STATE).select(*[F.col(f.name) for f in schemas.RUN_STATE.fields])
