"""Find passages of a benchmark in training text with one FM-index per shard of it.

A shard is the text of successive documents in one task. Only stretches in which
every word occurs in the benchmark can hold a passage, so only those are indexed;
all other words end a stretch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: The benchmark goes to every executor; a larger one must be searched in portions.
MAX_BENCHMARK_BYTES = 128 << 20
SHARD_WORDS = 1 << 20
SAMPLE_EVERY = 8

_LETTERS = bytes(c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return text.encode().translate(_LETTERS).split() if text else []


class FMIndex:
    """Backward search over a sequence of numbers; 0 ends a stretch and matches nothing.

    The last-column permutation is held in a wavelet matrix: one level for each
    bit, each with the running count of zero bits. Text positions are kept for
    every ``SAMPLE_EVERY``-th place and for each start of a stretch.
    """

    def __init__(self, sequence: np.ndarray):
        n = len(sequence)
        order = self._suffixes(sequence)
        last = sequence[order - 1]
        self.first = np.searchsorted(sequence[order], np.arange(sequence.max() + 2))
        self.levels = []
        for bit in reversed(range(int(sequence.max()).bit_length())):
            ones = (last >> bit & 1).astype(bool)
            zeros = np.zeros(n + 1, np.int32)
            np.cumsum(~ones, out=zeros[1:])
            self.levels.append((bit, zeros))
            last = np.concatenate([last[~ones], last[ones]])
        sampled = (order % SAMPLE_EVERY == 0) | (sequence[order - 1] == 0)
        self.sampled = sampled
        self.rank = np.cumsum(sampled) - 1
        self.places = order[sampled]

    @staticmethod
    def _suffixes(sequence: np.ndarray) -> np.ndarray:
        """Suffix array by prefix doubling; each 0 counts as a symbol of its own."""
        n, ends = len(sequence), sequence == 0
        rank = np.where(ends, np.cumsum(ends) - 1, sequence.astype(np.int64) + ends.sum())
        width = 1
        while True:
            after = np.zeros(n, np.int64)
            after[: max(n - width, 0)] = rank[width:] + 1
            pair = rank * (rank.max() + 2) + after
            order = np.argsort(pair, kind="stable")
            steps = np.diff(pair[order]) > 0
            rank = np.empty(n, np.int64)
            rank[order] = np.r_[0, np.cumsum(steps)]
            if steps.all():
                return order
            width *= 2

    def count_before(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the last column above each row."""
        start, end = np.zeros_like(rows), rows
        for bit, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            end = np.where(one, zeros[-1] + end - zeros[end], zeros[end])
        return end - start

    def symbol_at(self, rows: np.ndarray) -> np.ndarray:
        symbols = np.zeros_like(rows)
        for bit, zeros in self.levels:
            one = zeros[rows + 1] == zeros[rows]
            symbols |= one.astype(rows.dtype) << bit
            rows = np.where(one, zeros[-1] + rows - zeros[rows], zeros[rows])
        return symbols

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase numbers and text positions of all occurrences; one phrase a row, all of one length."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.sampled))
        for column in phrases.T[::-1]:
            symbols = column[which]
            known = symbols < len(self.first) - 1
            which, symbols, low, high = which[known], symbols[known], low[known], high[known]
            base = self.first[symbols]
            low, high = base + self.count_before(symbols, low), base + self.count_before(symbols, high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        counts = high - low
        rows = np.repeat(low - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
        return np.repeat(which, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Step back through the text until a row's position is known."""
        places, steps, open_ = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            known = self.sampled[rows]
            places[open_[known]] = self.places[self.rank[rows[known]]] + steps
            open_, rows, steps = open_[~known], rows[~known], steps + 1
            symbols = self.symbol_at(rows)
            rows = self.first[symbols] + self.count_before(symbols, rows)
        return places


class Phrases:
    """The windows of a benchmark's items as numbers of its words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            codes = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_words(text)]
            length = min(window, len(codes))
            for i in range(len(codes) - length + 1 if length else 0):
                owners[length][tuple(codes[i : i + length])].add(item)
        self.by_length = {n: (np.array(list(found), np.int64), [sorted(x for x in v if x is not None) for v in found.values()]) for n, found in owners.items()}
        self.shortest = min(self.by_length, default=0)

    def stretches(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and places of the words in stretches that can hold a window, each followed by a 0."""
        codes = np.zeros(len(words) + 2, np.int64)
        codes[1:-1] = np.fromiter(map(self.numbers.get, words, (0,) * len(words)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(codes > 0))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.shortest
        keep = np.zeros(len(codes) + 1, np.int8)
        keep[starts[long] + 1] += 1
        keep[ends[long] + 2] -= 1
        places = np.flatnonzero(np.cumsum(keep))
        return codes[places], places - 1


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Passages of benchmark items in each document.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window. Returns for each row of ``docs`` its key, ``n_words``, ``n_hit`` (words
    inside any occurrence of a window), ``spans`` (start and end of the merged
    runs of such words) and ``items`` (sorted ids of items with occurring windows;
    items without an id mark words but are not listed). Null and empty texts have
    no words. Raises ValueError if the benchmark exceeds MAX_BENCHMARK_BYTES.
    """
    size = benchmark.agg(F.sum(F.octet_length(F.col(item_text)))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; search it in portions of {MAX_BENCHMARK_BYTES}")
    items = [tuple(r) for r in benchmark.select(F.col(item).cast("string"), F.col(item_text)).distinct().collect()]
    phrases = Phrases(items, window)
    kind = to_arrow_type(docs.schema[key].dataType)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sizes, codes, places, total = [], [], [], [], 0
        for batch in batches:
            for k, t in zip(*(c.to_pylist() for c in batch.columns)):
                found = plain_words(t)
                c, p = phrases.stretches(found) if len(found) >= phrases.shortest > 0 else (np.empty(0, np.int64),) * 2
                keys.append(k), sizes.append(len(found)), codes.append(c), places.append(p)
                total += len(c)
            if total >= SHARD_WORDS or len(keys) >= SHARD_WORDS:
                yield _marked(phrases, keys, sizes, codes, places, kind)
                keys, sizes, codes, places, total = [], [], [], [], 0
        if keys:
            yield _marked(phrases, keys, sizes, codes, places, kind)

    return docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).mapInArrow(
        search, f"doc {docs.schema[key].dataType.simpleString()}, n_words long, n_hit long, "
                f"spans array<struct<start:int,end:int>>, items array<string>").withColumnRenamed("doc", key)


def _marked(phrases: Phrases, keys: list, sizes: list[int], codes: list, places: list, kind: pa.DataType) -> pa.RecordBatch:
    """The results of one shard's documents."""
    owner = np.repeat(np.arange(len(keys)), [len(c) for c in codes])
    sequence, place = np.concatenate(codes), np.concatenate(places)
    depth = np.zeros(len(sequence) + 1, np.int64)
    items: list[set] = [set() for _ in keys]
    if len(sequence):
        index = FMIndex(sequence)
        for length, (windows, owners) in phrases.by_length.items():
            which, at = index.search(windows)
            np.add.at(depth, at, 1)
            np.add.at(depth, at + length, -1)
            for doc, phrase in np.unique(np.stack([owner[at], which], 1), axis=0):
                items[doc].update(owners[phrase])
    hit = np.cumsum(depth[:-1]) > 0
    spans: list[list] = [[] for _ in keys]
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    for start, end in zip(edges[::2], edges[1::2]):
        spans[owner[start]].append({"start": int(place[start]), "end": int(place[end - 1]) + 1})
    return pa.RecordBatch.from_arrays([
        pa.array(keys, kind), pa.array(sizes, pa.int64()),
        pa.array(np.bincount(owner[hit], minlength=len(keys)), pa.int64()),
        pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        pa.array([sorted(x) for x in items], pa.list_(pa.string()))], ["doc", "n_words", "n_hit", "spans", "items"])


def contaminated(n_hit, n_words, percent: int = 5):
    """Whether benchmark passages make up at least ``percent`` of a document's words."""
    return (n_hit > 0) & (n_hit * 100 >= n_words * percent)
