"""Session helpers: the shared work folder and Hadoop file-system access.

Jobs that must cut lineage or stage intermediate tables write them under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared by
all executors, so a lost executor never takes staged data with it.
"""

from __future__ import annotations

import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The configured checkpoint folder, or the one the caller already set."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    root = root or context.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/threadline-work/{name}-{uuid.uuid4().hex}"


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back.

    This cuts lineage like a checkpoint, but takes a fraction of its space, and Spark
    knows the size: it sends a small table to all tasks instead of shuffling the other side.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clustered(df: DataFrame, columns) -> DataFrame:
    """``df`` prepared for a write partitioned by ``columns``.

    The rebalance hint clusters rows by the partition columns, so a small
    output folder is written whole by one task, while adaptive execution sizes
    the tasks and splits a folder that holds a large share of the rows (one
    busy community-day) across several tasks instead of leaving it to one.
    """
    return df.hint("rebalance", *list(columns))


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def has_match(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches a glob pattern."""
    fs, hpath = _jvm_path(spark, pattern)
    return bool(fs.globStatus(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, hpath = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Write a small text file (a commit marker or pointer) through Hadoop."""
    fs, hpath = _jvm_path(spark, path)
    out = fs.create(hpath, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


_renames = threading.Lock()


def rename_new(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file or folder unless ``target`` exists; whether it was renamed.

    Of several writers with one target exactly one succeeds, wherever the file system
    renames atomically. A local disk only excludes writers of the same driver.
    """
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    _, old = _jvm_path(spark, source)
    fs, new = _jvm_path(spark, target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    with _renames:
        try:
            context.rename(fs.makeQualified(old), fs.makeQualified(new), options)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" in str(error.java_exception.getClass()):
                return False
            raise
    return True


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller made in this run."""
    fs, hpath = _jvm_path(spark, path)
    fs.delete(hpath, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
