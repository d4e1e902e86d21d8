"""Quality by perplexity under a character model of trusted text.

The model is an interpolated modified Kneser-Ney model of four characters. Its
alphabet has ``SYMBOLS`` classes: the most frequent bytes of the trusted text and
one class for all others. Counts are summed by Spark over all trusted texts; the
alphabet bounds them at SYMBOLS**4, so the finished model is one table that tasks
look characters up in, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.session import settled

SYMBOLS = 48
ORDER = 4
_START = b"\n" * (ORDER - 1)


def gram_codes(text: str, classes: np.ndarray) -> np.ndarray:
    """Each byte of a text with the three before it, as one number below SYMBOLS**4."""
    symbols = classes[np.frombuffer(_START + text.encode(), np.uint8)]
    codes = symbols[: len(symbols) - ORDER + 1]
    for i in range(1, ORDER):
        codes = codes * np.int32(SYMBOLS) + symbols[i : len(symbols) - ORDER + 1 + i]
    return codes


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Smoothed probabilities of the last symbol from a dense table of counts.

    Lower orders count the distinct symbols seen before a sequence. Each order has
    three discounts, for counts of one, two, and more, from its counts of counts.
    """
    tables = [counts]
    while tables[-1].ndim > 1:
        tables.append((tables[-1] > 0).sum(axis=0).astype(np.float32))
    result = np.float32(1 / SYMBOLS)
    for table in reversed(tables):
        n = [max(1, int((table == i).sum())) for i in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        cuts = [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i - 0.05) for i in (1, 2, 3)]
        cut = np.where(table == 0, 0, np.where(table == 1, cuts[0], np.where(table == 2, cuts[1], cuts[2]))).astype(np.float32)
        total = table.sum(axis=-1, keepdims=True)
        left = np.where(total > 0, cut.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1)
        result = (table - cut) / np.maximum(total, 1) + left * result
    return result


class PerplexityModel:
    """Trained on trusted texts; scores texts and knows each language's limit."""

    def __init__(self, trusted: DataFrame, quantile: float = 0.999, slack: float = 1.1, text: str = "text", lang: str = "lang"):
        """``trusted`` has the columns ``text`` and ``lang``.

        A text is kept if its perplexity is at most ``slack`` times the ``quantile``
        of its language's trusted texts; languages without trusted texts, and null,
        use all trusted texts. Without any trusted text nothing is rejected but null and
        empty texts.
        """
        texts = trusted.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(F.length("text") > 0)
        spark = trusted.sparkSession
        byte_counts = _summed(texts, lambda t: np.frombuffer(t.encode(), np.uint8), 256)
        classes = np.zeros(256, np.int32)
        common = [b for b in np.argsort(-byte_counts, kind="stable")[: SYMBOLS - 1] if byte_counts[b]]
        classes[common] = np.arange(1, len(common) + 1)
        counts = _summed(texts, lambda t: gram_codes(t, classes), SYMBOLS**ORDER).astype(np.float32)
        bits = -np.log2(kneser_ney(counts.reshape((SYMBOLS,) * ORDER))).ravel().astype(np.float32)
        self._shared = spark.sparkContext.broadcast((classes, bits))
        limits = (texts.withColumn("p", self.perplexity(F.col("text"))).cube("lang")
                  .agg(F.percentile_approx("p", quantile, 10000).alias("p"), F.grouping("lang").alias("overall")).collect())
        self.overall = next((r.p for r in limits if r.overall), float("inf")) * slack
        self.limits = {r.lang: r.p * slack for r in limits if not r.overall and r.lang is not None}

    def perplexity(self, text: Column) -> Column:
        """Perplexity per byte of a whole text; null for null and empty texts."""
        shared = self._shared

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            classes, bits = shared.value
            return pa.array([2.0 ** float(bits[gram_codes(t, classes)].mean(dtype=np.float64)) if t else None for t in texts.to_pylist()], pa.float64())

        return score(text)

    def limit(self, lang: Column) -> Column:
        """The largest perplexity that is kept in a language."""
        if not self.limits:
            return F.lit(self.overall)
        known = F.create_map(*[F.lit(x) for pair in self.limits.items() for x in pair])
        return F.coalesce(known[F.coalesce(lang, F.lit(""))], F.lit(self.overall))


def _summed(texts: DataFrame, code, size: int) -> np.ndarray:
    """How often each code below ``size`` occurs in all texts, summed in each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            codes = [code(t) for t in batch.column(0).to_pylist()]
            if codes:
                total += np.bincount(np.concatenate(codes), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found], pa.int64())], ["code", "n"])

    sums = texts.select("text").mapInArrow(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    result = np.zeros(size, np.int64)
    result[sums["code"].to_numpy()] = sums["n"].to_numpy()
    return result


def labelled_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """All documents that labels call trusted (good and not toxic) or toxic (but not bad text), stored once.

    The columns ``__trusted`` and ``__toxic`` tell which.
    """
    any_of = lambda condition, name: F.coalesce(F.bool_or(F.expr(condition)), F.lit(False)).alias(name)
    known = labels.groupBy(key).agg(any_of("quality = 1 and coalesce(toxic, 0) = 0", "__trusted"),
                                    any_of("toxic = 1 and coalesce(quality, 1) = 1", "__toxic"))
    # labels grow with the documents, so their keys are not sent to every task
    return settled(docs.join(known.where("__trusted or __toxic").hint("merge"), key), "labelled-documents")


def trusted_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """All documents labelled as good and not toxic."""
    return labelled_documents(docs, labels, key).where("__trusted").select(docs.columns)
