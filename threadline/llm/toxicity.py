"""Toxic passages, found by words that toxic texts use more than trusted ones.

A word counts as the longest of its beginnings that several toxic words share, so
inflected and compounded insults are known by what they have in common. How much
likelier a beginning is in toxic text is smoothed towards the next shorter one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.llm.decontamination import plain_words
from threadline.llm.perplexity import PerplexityModel, labelled_documents

#: Bytes of a word's longest beginning; a shorter word has a space at its end.
LONGEST = 16
#: Words that the next shorter beginning counts for.
PRIOR = 4
#: Share of insults in a toxic passage, and bits that each word takes off, so that ordinary words end a passage.
SHARE, COST = 0.03, 0.05
#: Bits of evidence from which a passage is toxic.
LIMIT = 3.0
#: Distinct words that a task holds at once.
HELD = 200_000


def beginnings(word: bytes) -> list[bytes]:
    """A word's beginnings from the empty one to the longest."""
    word += b" "
    return [word[:n] for n in range(min(len(word), LONGEST) + 1)]


def weights(counts: dict[bytes, tuple[int, int]]) -> dict[bytes, float]:
    """Bits by which each beginning speaks for a toxic passage, from its words in toxic and trusted texts.

    A beginning with the counts of the next shorter one says nothing new and is left out.
    """
    toxic, trusted = counts.get(b"", (0, 0))
    if not trusted:
        return {b"": 0.0}
    chance, result = {b"": toxic / (toxic + trusted)}, {b"": 0.0}
    for word in sorted(counts, key=len)[1:]:
        shorter = word[:-1]
        if counts[word] == counts[shorter]:
            chance[word] = chance[shorter]
            continue
        n, others = counts[word]
        chance[word] = p = (n + PRIOR * chance[shorter]) / (n + others + PRIOR)
        odds = p / max(1 - p, 1e-6) * trusted / toxic
        result[word] = float(np.log2(1 - SHARE + SHARE * odds))
    return result


class _Known(dict):
    """Weights of whole words, looked up once each."""

    def __init__(self, table: dict[bytes, float]):
        self.table = table

    def __missing__(self, word: bytes) -> float:
        if len(self) >= HELD:
            self.clear()
        self[word] = found = next(self.table[x] for x in reversed(beginnings(word)) if x in self.table)
        return found


class ToxicityModel:
    """Trained on trusted and on toxic texts; finds a text's most toxic passage."""

    def __init__(self, trusted: DataFrame, toxic: DataFrame, text: str = "text"):
        """Without any toxic or any trusted text, no passage counts as toxic."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: tuple[Counter, Counter] = (Counter(), Counter())
            for batch in batches:
                for bad, t in zip(*(c.to_pylist() for c in batch.columns)):
                    found[not bad].update(plain_words(t))
                    if sum(map(len, found)) >= HELD:
                        yield _counted(found)
                        found = (Counter(), Counter())
            yield _counted(found)

        texts = toxic.select(F.lit(True), F.col(text)).union(trusted.select(F.lit(False), F.col(text)))
        sums = [F.sum(c).alias(c) for c in ("toxic", "trusted")]
        words = texts.mapInArrow(count, "word binary, toxic long, trusted long").groupBy("word").agg(*sums)
        starts = F.expr(f"transform(sequence(0, least(length(word) + 1, {LONGEST})), n -> substring(word || X'20', 1, n))")
        rows = words.select(F.explode(starts).alias("start"), "toxic", "trusted").groupBy("start").agg(*sums).where("toxic > 1")
        table = weights({bytes(r.start): (r.toxic, r.trusted) for r in rows.toLocalIterator()})
        self._shared = trusted.sparkSession.sparkContext.broadcast(table)

    def evidence(self, text: Column) -> Column:
        """Bits by which the most toxic passage of a whole text speaks for toxic text; 0 for null."""
        shared = self._shared

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            known = _Known(shared.value)
            return pa.array([_highest(known, plain_words(t)) for t in texts.to_pylist()], pa.float64())

        return score(text)

    def toxic(self, text: Column) -> Column:
        """Whether a text has a toxic passage."""
        return self.evidence(text) >= LIMIT


def _counted(found: tuple[Counter, Counter]) -> pa.RecordBatch:
    words = list(found[0] | found[1])
    return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), *(pa.array([c[w] for w in words], pa.int64()) for c in found)],
                                      ["word", "toxic", "trusted"])


def _highest(known: _Known, words: list[bytes]) -> float:
    """The largest sum of successive words' weights."""
    total = np.zeros(len(words) + 1)
    np.cumsum(np.fromiter(map(known.__getitem__, words), np.float64, len(words)) - COST, out=total[1:])
    return float((total - np.minimum.accumulate(total)).max())


def toxic_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """All documents labelled as toxic but not as bad text."""
    return labelled_documents(docs, labels, key).where("__toxic").select(docs.columns)


def quality_models(docs: DataFrame, labels: DataFrame) -> tuple[PerplexityModel, ToxicityModel]:
    """Both models, trained on all labelled documents, which are read from ``docs`` once."""
    known = labelled_documents(docs, labels)
    trusted = known.where("__trusted")
    return PerplexityModel(trusted), ToxicityModel(trusted, known.where("__toxic"))
