"""Quality of texts from rules that vote or abstain.

How far each rule can be trusted is learned from the votes alone: expectation
maximisation finds how often each rule votes which way on good and on bad texts.
The resulting probability that a text is good replaces a demand that it pass
every rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from threadline.llm.storage import stored
from threadline.llm.text import sequence_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
#: Frequent short words of English, German, French and Spanish.
COMMON_WORDS = frozenset(b"a and das de del den der die en el est et for in is la las le les los mit of que the to und y".split())
#: Rules: a measure, and the bounds up to which it speaks for and from which it speaks against a text.
RULES = {
    "symbols": ("n_symbols / word_chars", 0.01, 0.05),
    "capitals": ("n_capitals / word_chars", 0.1, 0.3),
    "exclamations": ("n_exclamations / n_words", 0.05, 0.2),
    "repeated lines": ("n_dup_lines / n_lines", 0.05, 0.3),
    "repeated words": ("n_repeat_words / n_words", 0.1, 0.4),
    "rare words": ("1 - n_common / n_words", 0.97, 0.995),
    "brevity": ("50 / n_words", 0.7, 1.0),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations", "n_lines", "n_common")


def measure(text: str | None) -> tuple[int, ...]:
    """The counts in MEASURES, in their order."""
    text = text or ""
    data = text.encode()
    found = data.split()
    lines = [line for line in text.split("\n") if line.strip("\t\v\f\r ")]
    triples = sequence_hashes(word_hashes(text, lower=False), 3) if len(found) >= 3 else np.empty(0, np.uint64)
    _, which, counts = np.unique(triples, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    inside = np.zeros(len(found), bool)
    for i in range(3):
        inside[starts + i] = True
    return (len(found), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            int(inside.sum()), len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")), text.count("!"), len(lines),
            sum(map(COMMON_WORDS.__contains__, data.lower().split())))


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The counts in MEASURES for each document."""
    kind = to_arrow_type(docs.schema[key].dataType)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array([measure(t) for t in batch.column(1).to_pylist()], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(kind), *map(pa.array, table.T.copy())], ["doc", *MEASURES])

    return docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).mapInArrow(
        count, f"doc {docs.schema[key].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in MEASURES)).withColumnRenamed("doc", key)


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of being good for each pattern of votes (0 against, 1 for, 2 abstains).

    The first guess halves the odds twice for each vote against a text, since most
    rules speak against few texts. Each round then estimates every rule's votes on
    good and bad texts, and the patterns' probabilities.
    """
    good = 0.95 * 0.25 ** (votes == 0).sum(1)
    onehot = np.eye(3)[votes]
    for _ in range(rounds):
        prior, chances = [], []
        for weight in (good * counts, (1 - good) * counts):
            table = np.einsum("p,prv->rv", weight, onehot) + 0.5
            prior.append(np.log(weight.sum() + 1))
            chances.append(np.einsum("prv,rv->p", onehot, np.log(table / table.sum(1, keepdims=True))))
        before, good = good, 1 / (1 + np.exp(np.clip(prior[1] + chances[1] - prior[0] - chances[0], -500, 500)))
        if np.abs(good - before).max() < 1e-6:
            break
    return good


def judged(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's counts, its ``votes`` and the probability ``good``.

    Null and empty texts have only the vote against short texts. An empty table
    stays empty.
    """
    vote = lambda rule: (lambda m: F.when(m >= rule[2], 0).when(m <= rule[1], 1).otherwise(2))(F.expr(_safe(rule[0])))
    rows = stored(measured(docs, key, text).withColumn("votes", F.array(*map(vote, RULES.values()))), "measures")
    patterns = rows.groupBy("votes").count().collect()  # at most 3 ** len(RULES)
    if not patterns:
        return rows.withColumn("good", F.lit(None).cast("double"))
    good = estimate(np.array([p.votes for p in patterns]), np.array([p["count"] for p in patterns], float))
    table = docs.sparkSession.createDataFrame([(p.votes, float(g)) for p, g in zip(patterns, good)], "votes array<int>, good double")
    return rows.join(F.broadcast(table), "votes")


def _safe(ratio: str) -> str:
    """A ratio that is null, so that its rule abstains, where its denominator is 0; short texts count as having a word."""
    above, below = ratio.rsplit(" / ", 1)
    if above == "50":
        return f"50 / greatest({below}, 1)"
    head, _, above = above.rpartition("- ")
    return f"{head}{'- ' if head else ''}try_divide({above}, {below})"
