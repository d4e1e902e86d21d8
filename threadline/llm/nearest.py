"""Nearest neighbours by a forest of hash prefixes.

Each tree gives a vector a string of hash symbols, and keeps the strings sorted.
Vectors close to each other share long prefixes in some trees. A search goes down
each tree to the longest prefix that it shares with a query, then up in all trees
at once until enough different vectors are found; these are compared exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 80
#: Symbols in a string; each fills one byte of a 64-bit number.
DEPTH = 4
#: Directions among which a symbol names the one nearest to a vector.
DIRECTIONS = 64
#: A search goes up until it has this share of the vectors, and this many.
SHARE, LEAST = 0.25, 500
#: Vectors in one forest, and queries that one task puts to it.
FOREST_ROWS, QUERY_ROWS = 65536, 65536
#: Small tables are still divided into so many forests.
FORESTS = 8


@lru_cache(maxsize=4)
def _directions(size: int, trees: int, depth: int) -> np.ndarray:
    """Orthogonal directions for each symbol of each tree."""
    rng = np.random.default_rng(11)
    return np.stack([np.linalg.qr(rng.standard_normal((size, size)))[0][:, :DIRECTIONS] for _ in range(trees * depth)]).astype(np.float32)


def _strings(vectors: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """The hash string of each vector in each tree, one row for each tree."""
    found = np.zeros((trees, len(vectors)), np.uint64)
    for i, directions in enumerate(_directions(vectors.shape[1], trees, depth)):
        along = vectors @ directions
        nearest = np.abs(along).argmax(axis=1)
        ahead = along[np.arange(len(vectors)), nearest] > 0
        found[i // depth] = found[i // depth] << np.uint64(8) | (2 * nearest + ahead).astype(np.uint64)
    return found


class Forest:
    """Sorted hash strings of vectors, for searches by largest inner product.

    Every vector gets one more component that makes all equally long, so the largest
    inner product becomes the smallest angle.
    """

    def __init__(self, vectors: np.ndarray, trees: int = TREES, depth: int = DEPTH):
        self.vectors, self.trees, self.depth = vectors, trees, depth
        self.small = vectors.astype(np.float32)
        lengths = np.sqrt((vectors**2).sum(axis=1))
        self.longest = lengths.max(initial=np.finfo(float).tiny)
        rest = np.sqrt(np.maximum(1 - (lengths / self.longest) ** 2, 0))
        strings = _strings(np.column_stack([vectors / self.longest, rest]).astype(np.float32), trees, depth)
        self.order = strings.argsort(axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def _ranges(self, queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Where each tree shares a query's prefix, for ever shorter prefixes."""
        lengths = np.sqrt((queries**2).sum(axis=1, keepdims=True))
        strings = _strings(np.column_stack([queries / lengths, np.zeros(len(queries))]).astype(np.float32), self.trees, self.depth)
        levels = []
        for rest in range(self.depth):
            free = np.uint64((1 << 8 * rest) - 1)
            low = np.stack([np.searchsorted(t, s & ~free) for t, s in zip(self.strings, strings)], axis=1)
            high = np.stack([np.searchsorted(t, s | free, "right") for t, s in zip(self.strings, strings)], axis=1)
            levels.append((low, high))
        return levels

    def search(self, queries: np.ndarray, count: int, share: float = SHARE, least: int = LEAST):
        """For each query the places of its ``count`` best vectors found, or more if they nearly tie, and their exact products."""
        enough = max(count, least, share * len(self.vectors))
        levels = self._ranges(queries) if len(self.vectors) > enough else []
        trees = np.arange(self.trees) * len(self.vectors)
        for i, query in enumerate(queries):
            near = np.arange(len(self.vectors))
            for low, high in levels:
                sizes = high[i] - low[i]
                if sizes.sum() < enough:
                    continue
                ends = sizes.cumsum()
                entries = np.repeat(trees + low[i] - ends + sizes, sizes) + np.arange(ends[-1])
                found = np.zeros(len(near), bool)
                found[self.order.ravel()[entries]] = True
                if np.count_nonzero(found) >= enough:
                    near = np.flatnonzero(found)
                    break
            rough = self.small[near] @ query.astype(np.float32)
            if len(near) > count:
                # single precision is off by no more than this
                slack = 2.0**-22 * (len(query) + 4) * np.sqrt((query**2).sum()) * self.longest
                near = near[rough >= np.partition(rough, -count)[-count] - slack]
            yield near, (self.vectors[near] * query).sum(axis=1)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one other than zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unique(keys: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys in ascending order with a vector each; the lowest one of a repeated key."""
    order = np.lexsort([*vectors.T[::-1], keys]) if len(np.unique(keys)) < len(keys) else keys.argsort(kind="stable")
    keys, vectors = keys[order], vectors[order]
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    return keys[first], vectors[first]


def nearest_neighbours(rows: DataFrame, queries: DataFrame, count: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` rows with the largest inner product found for each query.

    Both tables have a whole-number key and a vector. Returns ``query_id``, ``rank``
    from 1, the row's key and ``score``, the exact product in double precision; ties
    go to the smaller key. A row is never its own neighbour. Vectors that are null,
    zero or not finite, and null keys, take no part; vectors of different lengths are
    not compared. A key that comes repeatedly counts once, with its lowest vector.

    Rows are divided into forests of limited size and queries into blocks; one task
    puts one block to one forest. Every row is indexed, and equal or similar vectors
    are spread over all forests.
    """
    chosen = [t.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(F.col("id").isNotNull() & usable(F.col("vector")))
              for t in (rows, queries)]
    sizes = [t.select("id").count() for t in chosen]
    forests, blocks = max(FORESTS, -(-sizes[0] // FOREST_ROWS)), max(1, -(-sizes[1] // QUERY_ROWS))
    part = lambda n, name: F.pmod(F.xxhash64("id", F.lit(name)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    placed = (chosen[0].select("id", "vector", F.lit(False).alias("asks"), part(forests, "forest").alias("forest"), every(blocks).alias("block"))
              .union(chosen[1].select("id", "vector", F.lit(True), every(forests), part(blocks, "block")))
              .withColumn("length", F.size("vector")).repartition(2 * forests * blocks, "forest", "block", "length"))

    def search(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        keys, vectors = group["id"].to_numpy(), group["vector"].combine_chunks()
        vectors = vectors.flatten().to_numpy().reshape(len(keys), -1)
        own, points = _unique(keys[~asks], vectors[~asks])
        found = []
        if len(own) and asks.any():
            asked, questions = _unique(keys[asks], vectors[asks])
            for query, (near, scores) in zip(asked, Forest(points).search(questions, count + 1)):
                scores, near = scores[own[near] != query], near[own[near] != query]
                best = np.lexsort([near, -scores])[:count]
                found.append((np.full(len(best), query), own[near[best]], scores[best]))
        columns = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return pa.table(dict(zip(("query_id", key, "score"), columns)))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (placed.groupBy("forest", "block", "length").applyInArrow(search, f"query_id long, {key} long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", key, "score"))
