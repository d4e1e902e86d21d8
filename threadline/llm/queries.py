"""Corpus jobs over the tables ``documents``, ``benchmark`` and ``labels`` in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.llm import (decontamination, divergence, fill_middle, language, mixing, near_duplicates, nearest,
                            quality_rules, repeats, secrets, sharding, toxicity)
from threadline.session import work_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's perplexity under a model of trusted text, its language's limit, the evidence for a toxic passage, and whether it passes."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model, insults = toxicity.quality_models(docs, labels)
    return (docs.select("doc_id", "lang", model.perplexity(F.col("text")).alias("perplexity"), model.limit(F.col("lang")).alias("limit"),
                        insults.evidence(F.col("text")).alias("toxicity"))
            .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(False)) & (F.col("toxicity") < toxicity.LIMIT)))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    found = decontamination.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "spans")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a training run takes of each document so that sources meet their target weights."""
    return (mixing.mix_sources(_table(spark, root, "documents"))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "positions")
            .orderBy(F.try_element_at("positions", F.lit(1)), "doc_id"))


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Each document's training shard, its slot there, and its shard after adding one more."""
    docs = _table(spark, root, "documents").select(
        "doc_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return sharding.assign_shards(docs, shards).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shingle_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by at least three quarters, and each document's links."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), count_links=True)


def quality_votes(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document, and whether rules weighted by their accuracy keep it."""
    rows = quality_rules.judged(_table(spark, root, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & (F.col("good") >= 0.5)).alias("kept"), "good")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document: counts by kind, a digest of the basic findings, and all spans."""
    found = secrets.Ledger(spark, work_path(spark, "secret-ledger")).findings(_table(spark, root, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = [r.kind for r in secrets.BASE_RULES]
    return found.select("doc_id", *map(count, base), F.sha2(joined(F.filter("spans", lambda s: s.kind.isin(base))).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = _table(spark, root, "documents").withColumn("held_out", _held_out(4))
    model = language.LanguageModel(docs.where("not held_out"))
    return (docs.select("doc_id", "held_out", model.predict(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def _held_out(parts: int):
    """Whether a document is kept from training: a fixed one of ``parts`` classes of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2, F.lit(False))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without passages that occur earlier in the corpus."""
    left = repeats.without_repeats(_table(spark, root, "documents"))
    lengths = F.transform("removed", lambda r: r.end - r.start)
    return left.select("doc_id", "n_bytes", F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Each document's training form with its middle moved to the end, and the text rebuilt from it."""
    made = fill_middle.fill_in_middle(_table(spark, root, "documents").select("doc_id", "text"))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                       digest(fill_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the words of each source differ from other sources and from its language."""
    return divergence.source_divergence(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    rows = _table(spark, root, "embeddings")
    return nearest.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"))
