"""Tables that are replaced atomically by publishing numbered versions.

Plain Parquet has no transactions, and overwriting a path that the same job
reads deletes the input before the job has read it. A versioned table writes
every new state to a fresh folder ``v00000001``, ``v00000002``, ... and marks
it committed with a ``_COMMITTED`` file only after every part was written.
Readers take the newest committed version, so a failed or interrupted write
leaves the previous state in force, and a job may read the current version
while it writes the next. One writer at a time is assumed. Old versions stay
in place for the owner to expire.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from threadline.session import list_children, path_exists, write_text

MARKER = "_COMMITTED"
_VERSION = re.compile(r"^v(\d{8})$")


class VersionedTable:
    """A table at ``root`` whose state is a set of named Parquet parts."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas)

    def _version_path(self, v: int) -> str:
        return f"{self.root}/v{v:08d}"

    def versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            m = _VERSION.match(name)
            if m and path_exists(self.spark, f"{self.root}/{name}/{MARKER}"):
                out.append(int(m.group(1)))
        return sorted(out)

    def current(self) -> int | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def read(self, part: str = "data", version: int | None = None) -> DataFrame | None:
        """The part of the given (default: newest committed) version, or None."""
        v = self.current() if version is None else version
        if v is None:
            return None
        path = f"{self._version_path(v)}/{part}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], self.schemas[part])
        return self.spark.read.schema(self.schemas[part]).parquet(path)

    def read_or_empty(self, part: str = "data") -> DataFrame:
        df = self.read(part)
        return df if df is not None else self.spark.createDataFrame([], self.schemas[part])

    def publish(self, parts: dict[str, DataFrame], partition_by: dict[str, list] | None = None) -> int:
        """Write ``parts`` as the next version and commit it; returns its number.

        Every part is written in full before the marker is created, so
        readers never see a half-written version.
        """
        existing = [int(m.group(1)) for m in map(_VERSION.match, list_children(self.spark, self.root)) if m]
        v = (max(existing) if existing else 0) + 1
        base = self._version_path(v)
        for name, df in parts.items():
            writer = df.write.mode("errorifexists")
            cols = (partition_by or {}).get(name)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(f"{base}/{name}")
        write_text(self.spark, f"{base}/{MARKER}", str(v))
        return v
