"""Recognise languages by cross-parsing.

A text is cut into the longest phrases that occur in a sample of a language; the
language that needs the fewest phrases, for its sample's size, wins. A suffix
automaton of each sample tells whether a phrase goes on.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYMBOLS = 64
#: Texts are parsed side by side in stretches of this length; a phrase ends with its stretch.
STRETCH = 2048


def suffix_automaton(symbols: list[int]) -> np.ndarray:
    """Transitions between states as offsets of their rows; 0 means that no phrase goes on, row 1 is the start."""
    following, link, length = [{}, {}], [0, 0], [0, 0]
    last = 1
    for symbol in symbols:
        new, at = len(following), last
        following.append({}), link.append(1), length.append(length[last] + 1)
        while at and symbol not in following[at]:
            following[at][symbol] = new
            at = link[at]
        if at:
            target = following[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(following)
                following.append(dict(following[target])), link.append(link[target]), length.append(length[at] + 1)
                link[target] = copy
                while at and following[at].get(symbol) == target:
                    following[at][symbol] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    table = np.zeros((len(following), SYMBOLS), np.int32)
    for state, edges in enumerate(following):
        for symbol, target in edges.items():
            table[state, symbol] = target * SYMBOLS
    return table.ravel()


class LanguageModel:
    """Learns from texts with a language; predicts the language of others."""

    def __init__(self, labelled: DataFrame, documents: int = 50, characters: int = 40_000, text: str = "text", lang: str = "lang"):
        """Learn from at most ``documents`` texts, or ``characters``, of each language.

        The texts are chosen by a hash, and one gives no more than a twentieth of the
        characters. Null texts and languages are left out.
        """
        order = Window.partitionBy("lang").orderBy(F.xxhash64("text"))
        rows = (labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
                .withColumn("text", F.substring("text", 1, characters // 20)).withColumn("n", F.row_number().over(order)).where(F.col("n") <= documents)
                .orderBy("lang", "n").collect())
        self.languages = sorted({r.lang for r in rows})
        samples = {x: "\n".join(r.text.lower() for r in rows if r.lang == x)[:characters] for x in self.languages}
        common = [c for c, _ in Counter("".join(samples.values())).most_common() if c.isalpha() and ord(c) < 65536][: SYMBOLS - 1]
        symbols = np.zeros(65536, np.uint8)
        symbols[[ord(c) for c in common]] = np.arange(1, len(common) + 1)
        tables = [suffix_automaton(_symbols(s, symbols).tolist()) for s in samples.values()]
        self._shared = labelled.sparkSession.sparkContext.broadcast((symbols, tables, [np.log2(len(s) + 1) for s in samples.values()]))

    def predict(self, text: Column) -> Column:
        """A struct of ``lang`` and ``score``.

        The score is the runner-up's share of the phrases that it and the winner
        need: 0.5 for a tie, towards 1 for a clear case. Texts without letters, and
        null, are ``und`` with score 0.
        """
        shared, languages = self._shared, self.languages

        @F.arrow_udf("lang string, score double")
        def parse(texts: pa.Array) -> pa.Array:
            symbols, tables, weights = shared.value
            texts = [t if t and any(map(str.isalpha, t)) else "" for t in texts.to_pylist()]
            counts = phrase_counts([_symbols(t.lower(), symbols) for t in texts], tables) * np.array(weights).reshape(-1, 1)
            if not languages:
                return pa.array([{"lang": "und", "score": 0.0}] * len(texts), _RESULT)
            best = counts.argmin(axis=0)
            ranked = np.sort(np.vstack([counts, np.full((1, len(texts)), np.inf)]), axis=0)
            with np.errstate(invalid="ignore"):
                score = np.where(np.isinf(ranked[1]), 1.0, ranked[1] / (ranked[0] + ranked[1]))
            return pa.array([{"lang": languages[b], "score": float(s)} if t else {"lang": "und", "score": 0.0} for t, b, s in zip(texts, best, score)], _RESULT)

        return parse(text)


_RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64())])


def _symbols(text: str, symbols: np.ndarray) -> np.ndarray:
    """The letters of a text as numbers, with one 0 for whatever stands between them."""
    found = symbols[np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 65535)]
    return found[(found > 0) | np.append(True, found[:-1] > 0)[: len(found)]]


def phrase_counts(texts: list[np.ndarray], tables: list[np.ndarray]) -> np.ndarray:
    """Phrases that each text needs with each table: a row for each table."""
    pieces = [(i, t[a : a + STRETCH]) for i, t in enumerate(texts) for a in range(0, len(t), STRETCH)]
    pieces.sort(key=lambda p: -len(p[1]))
    owner, lengths = np.array([i for i, _ in pieces], np.int64), np.array([len(p) for _, p in pieces], np.int64)
    grid = np.zeros((len(pieces), int(lengths.max(initial=0))), np.uint8)
    for row, (_, piece) in enumerate(pieces):
        grid[row, : len(piece)] = piece
    grid = np.ascontiguousarray(grid.T)
    active = len(pieces) - np.searchsorted(lengths[::-1], np.arange(len(grid)), side="right")
    result = np.zeros((len(tables), len(texts)))
    for which, table in enumerate(tables):
        state, phrases = np.full(len(pieces), SYMBOLS, np.int32), np.ones(len(pieces), np.int32)
        for symbols, n in zip(grid, active):
            after = table[state[:n] + symbols[:n]]
            ended = np.flatnonzero(after == 0)
            phrases[ended] += 1
            again = table[SYMBOLS + symbols[ended].astype(np.int32)]
            after[ended] = np.where(again == 0, SYMBOLS, again)
            state[:n] = after
        result[which] = np.bincount(owner, phrases, len(texts))
    return result
