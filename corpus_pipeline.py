"""From raw documents to sharded training data.

Each stage takes the documents that the one before kept, and writes its own as
Parquet in the shared folder. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from threadline.llm.storage import stored

SHARDS = 24


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language, toxic ones, and empty ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model, insults = toxicity.quality_models(docs, labels)
    return docs.where((model.perplexity(F.col("text")) <= model.limit(F.col("lang"))) & ~insults.toxic(F.col("text")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more.

    Rows are told apart by id and text, so this also works where ids are missing or repeated.
    """
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    found = decontamination.find_passages(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key="__row")
    taken = found.where(decontamination.contaminated(F.col("n_hit"), F.col("n_words"))).select("__row")
    return rows.join(taken, "__row", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take sources by weight; a document that is read twice comes twice.

    The rows are sorted by their position in training, and written files keep that order.
    """
    return mixing.training_order(mixing.mix_sources(docs), docs.columns)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard and slot. Slots keep the order in which files hold the documents."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:  # not read from files, so there is no order to keep
        return sharding.assign_shards(docs, SHARDS)
    file = F.coalesce(F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("int"), F.lit(-1))
    return sharding.assign_shards(docs, SHARDS, order=(file, F.col("_metadata.row_index")))


STAGES = [
    ("quality classifier", keep_fluent),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing sources to target weights", mix_by_source),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
