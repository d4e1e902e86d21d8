"""Link documents whose sets of word shingles are similar.

Each set is described by the smallest hash in each part of the feature domain. A
signature is one choice of parts out of a group of parts; two sets of similar size
that agree in enough parts of any group share a signature. Documents that share a
signature are compared exactly.

Sets fall into bands by size. A small set is first enlarged by several hashes of
each feature, as many as its band says, so that no part is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from threadline.llm.components import component_roots
from threadline.llm.storage import stored
from threadline.llm.text import mix, shingle_set

#: Groups of parts, parts in a group. All parts but one of a group make a signature.
#: Sets with a similarity of 0.75 agree in 4 of 5 parts of a group with probability
#: 0.63, so they miss each other in all 16 groups once in ten million pairs.
GROUPS, PARTS = 16, 5
#: Sizes from which the bands start.
BANDS = (1, 4, 16, 64, 256, 1024)
#: Members of a leader that one task compares in a row.
BLOCK = 2000
#: Distinct sets, and shingles in them, of a part of a component that is compared with another part in one task.
PART_SETS, PART_SHINGLES = 2000, 2_000_000
#: Documents that are paired directly if they share a signature.
FEW = 16

_rng = np.random.default_rng(20240102)
_COPIES = _rng.integers(0, 2**63, BANDS[-1], dtype=np.uint64)
_PLACES = _rng.integers(0, 2**63, (GROUPS, PARTS), dtype=np.uint64)
_STARTS = np.array([(i << 64) // (GROUPS * PARTS) for i in range(GROUPS * PARTS)], np.uint64)


def signatures(features: np.ndarray, similarity: float) -> np.ndarray:
    """Signatures of a sorted set, for its size band and for the next if a similar set may lie there."""
    size, found = len(features), []
    for band, start in enumerate(BANDS):
        end = BANDS[band + 1] if band + 1 < len(BANDS) else np.inf
        if size and start * similarity <= size < end:
            hashes = np.sort(mix(features ^ _COPIES[: BANDS[-1] // start, None]), axis=None)
            first = np.searchsorted(hashes, _STARTS)
            lowest = np.append(hashes, np.uint64(0))[first].reshape(GROUPS, PARTS)
            each = mix(lowest + _PLACES)
            found.append(mix(each.sum(axis=1, keepdims=True, dtype=np.uint64) - each + mix(_PLACES + np.uint64(band))).ravel())
    return np.concatenate(found) if found else features


def _name(features: np.ndarray) -> np.ndarray:
    """Two hashes that identify a set."""
    return np.array([features.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(features))], np.uint64).view(np.int64)


def _sketches(docs: DataFrame, key: str, text: str, width: int, similarity: float) -> DataFrame:
    """Each document's set size, two hashes that identify the set, and its signatures."""
    kind = to_arrow_type(docs.schema[key].dataType)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, marks = [], [], []
            for t in batch.column(1).to_pylist():
                s = shingle_set(t, width)
                sizes.append(len(s))
                names.append(_name(s))
                marks.append(signatures(s, similarity).view(np.int64))
            ends = np.cumsum([0, *map(len, marks)])
            names = np.array(names, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).cast(kind), pa.array(sizes, pa.int64()), pa.array(names[:, 0]), pa.array(names[:, 1]),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *marks])))],
                ["doc", "n_shingles", "sum", "xor", "marks"])

    return docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).mapInArrow(
        sketch, f"doc {docs.schema[key].dataType.simpleString()}, n_shingles long, sum long, xor long, marks array<long>")


def similar_pairs(docs: DataFrame, pairs: DataFrame, width: int, percent: int, key: str, text: str) -> DataFrame:
    """Those of ``pairs`` (``leader``, ``member``) whose sets are similar enough.

    Texts travel to their leader's task; the members of a leader are spread over
    as many blocks as they fill, each with the leader's text in front.
    """
    kind = to_arrow_type(docs.schema[key].dataType)
    blocks = pairs.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = pairs.join(blocks, "leader").select("leader", F.col("member").alias("doc"), F.pmod(F.xxhash64("member"), "blocks").cast("int").alias("block"))
    leaders = blocks.select("leader", F.col("leader").alias("doc"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    rows = (members.union(leaders).join(texts, "doc").repartition("leader", "block")
            .sortWithinPartitions("leader", "block", F.col("doc") != F.col("leader")).select("leader", "doc", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None
        for batch in batches:
            found = []
            for leader, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                features = shingle_set(text, width)
                if leader == doc:
                    first = features
                else:
                    shared = len(first) + len(features) - len(np.unique(np.concatenate([first, features])))
                    if shared and 100 * shared >= percent * (len(first) + len(features) - shared):
                        found.append((leader, doc))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], kind) for i in (0, 1)], ["leader", "member"])

    name = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(compare, f"leader {name}, member {name}")


def _rare_pairs(docs: DataFrame, chosen: DataFrame, width: int, percent: int, key: str, text: str) -> DataFrame:
    """Pairs of the chosen documents (``doc``, ``root``) that may be similar, from different components.

    Features are ordered from the rarest to the most common one. If the first
    feature that two sets share is the p-th of n in the larger set and the q-th of m
    in the smaller one, they share at most n - p + 1 and m - q + 1 features. So the
    larger set looks only for partners of the sizes that its own rare features leave
    possible, and a common passage or many edited copies of one text bring no pairs.
    """
    name = docs.schema[key].dataType.simpleString()
    kind = to_arrow_type(docs.schema[key].dataType)
    need = percent / (100 + percent)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, root, text in zip(*(c.to_pylist() for c in batch.columns)):
                features = shingle_set(text, width).view(np.int64)
                n = len(features)
                yield pa.RecordBatch.from_arrays([pa.array([doc] * n, kind), pa.array([root] * n, kind), pa.array(features), pa.array([n] * n, pa.int64())],
                                                 ["doc", "root", "feature", "size"])

    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    rows = stored(chosen.join(texts, "doc").select("doc", "root", "text")
                  .mapInArrow(explode, f"doc {name}, root {name}, feature long, size long"), "features")
    counts = rows.groupBy("feature").agg(F.count("*").alias("n"))
    order = Window.partitionBy("doc").orderBy("n", "feature")
    most = F.col("size") - F.col("place") + 1
    rare = (rows.join(counts, "feature").withColumn("place", F.row_number().over(order)).where((F.col("n") > 1) & (most >= need * 2 * F.col("size") * percent / 100))
            .select("feature", "doc", "root", "size", most.alias("most")))
    # the largest component of each feature: its documents are not paired with each other
    main = (rare.groupBy("feature", "root").agg(F.count("*").alias("n")).groupBy("feature")
            .agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("roots")).where("roots > 1").drop("roots"))
    rare = stored(rare.join(main, "feature"), "rare-features")
    step = lambda size: F.floor(F.log(size) / F.log(F.lit(1.03)))
    least, largest = F.col("size") * percent / 100, F.least("size", F.col("most") / need - F.col("size"))
    seek = (rare.where(largest >= least).withColumn("step", F.explode(F.sequence(step(least), step(largest)))).alias("x"))
    offer = rare.withColumn("step", step(F.col("size"))).alias("y")
    fits = ((F.col("x.root") != F.col("y.root")) & (F.least("x.most", "y.most") >= need * (F.col("x.size") + F.col("y.size")) - 1e-6)
            & ((F.col("y.size") < F.col("x.size")) | (F.col("y.size") == F.col("x.size")) & (F.col("y.doc") < F.col("x.doc"))))
    pairs = [one.join(two, ["feature", "step"]).where(fits).select(F.col("x.doc").alias("leader"), F.col("y.doc").alias("member"))
             for one, two in ((seek, offer.where("root != main")), (seek.where("root != main"), offer.where("root = main")))]
    return pairs[0].union(pairs[1]).distinct()


def _matches(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of the ``left`` numbers are similar enough to which other sets of the ``right`` ones."""
    sizes = np.array([len(s) for s in sets])
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(len(sets)), sizes), n[column] > 1
    column, owner = (np.cumsum(n > 1) - 1)[column[common]], owner[common]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int((n > 1).sum()), 2048):
        a, b = np.searchsorted(column, (start, start + 2048))
        has = np.zeros((len(sets), min(2048, int(column[b - 1]) - start + 1)), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        shared += has[left] @ has[right].T
    both = shared.astype(np.int64)
    return (both > 0) & (100 * both >= percent * (sizes[left][:, None] + sizes[right] - both))


def _links(docs: DataFrame, sets: DataFrame, width: int, percent: int, key: str, text: str) -> DataFrame:
    """Links of each distinct set (``sum``, ``xor``) to documents with other sets.

    Linked sets share a component. A component is cut into parts, and each pair of
    parts is compared in one task, which returns numbers of links and no pairs.
    """
    parts = (sets.groupBy("component_id").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size")).where("n > 1")
             .select("component_id", F.ceil(F.greatest(F.col("n") / PART_SETS, F.col("size") / PART_SHINGLES)).cast("int").alias("parts")))
    rows = (sets.join(parts, "component_id").withColumn("part", F.pmod(F.xxhash64("sum", "xor"), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("component_id", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "part", "sum", "xor", "copies", F.col("node").alias("doc")))
    place = ["component_id", "one", "two"]
    rows = (rows.join(docs.select(F.col(key).alias("doc"), F.col(text).alias("text")), "doc").repartition(*place).sortWithinPartitions(*place)
            .select(*place, "part", "sum", "xor", "copies", "text"))

    def counted(group: tuple, members: dict) -> pa.RecordBatch:
        part, copies = (np.array([m[i] for m in members.values()], np.int64) for i in (0, 1))
        left, right = np.flatnonzero(part == group[1]), np.flatnonzero(part == group[2])
        n = np.zeros(len(part), np.int64)
        if len(left) and len(right):
            match = _matches([m[2] for m in members.values()], left, right, percent)
            if group[1] == group[2]:
                np.fill_diagonal(match, False)
            else:
                n[right] = copies[left] @ match
            n[left] = match @ copies[right]
        names = np.array(list(members), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(names[:, 0]), pa.array(names[:, 1]), pa.array(n)], ["sum", "xor", "links"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, members = None, {}
        for batch in batches:
            for *group, part, one, two, copies, text in zip(*(c.to_pylist() for c in batch.columns)):
                if group != current:
                    if members:
                        yield counted(current, members)
                    current, members = group, {}
                features = shingle_set(text, width)
                # a repeated key may bring another text
                if _name(features).tolist() == [one, two]:
                    members[one, two] = part, copies, features
        if members:
            yield counted(current, members)

    return rows.mapInArrow(compare, "sum long, xor long, links long").groupBy("sum", "xor").agg(F.sum("links").alias("links"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75, key: str = "doc_id", text: str = "text", count_links: bool = False) -> DataFrame:
    """Each document's set size ``n_shingles`` and component (``component_id``).

    Two documents link when the intersection of their sets of ``width``-word
    shingles has at least ``percent`` hundredths of the union's size. The component
    id is the smallest key that can be reached by links, the document's own
    included. A text with fewer words is one shingle; null and empty texts link
    with nothing. Rows with equal keys count as one document when links are
    followed. Equal sets are represented by the smallest key among them.

    Links are found in two passes. The first compares each document with the one
    that leads most of its signatures, which joins groups of copies. The second
    compares only documents that share a signature but no component yet. Where
    many components share one, as documents with a common long passage do, their
    rarest shingles pick the pairs to compare.

    With ``count_links``, ``n_links`` is the number of other documents that each one
    links with, from an exact comparison of all distinct sets in a component.
    """
    sketches = stored(_sketches(docs, key, text, width, percent / 100), "sketches")
    filled = sketches.where("n_shingles > 0 and doc is not null")
    sets = filled.groupBy("sum", "xor").agg(F.min("doc").alias("doc"), F.first("marks").alias("marks"))
    marks = stored(sets.select("doc", F.explode("marks").alias("mark")), "signatures")
    groups = marks.groupBy("mark").agg(F.min("doc").alias("leader"), F.max("doc").alias("last")).where("leader != last")
    shared = stored(marks.join(groups.select("mark", "leader"), "mark"), "shared-signatures")
    nearest = (shared.where("doc != leader").groupBy("doc", "leader").count().groupBy("doc")
               .agg(F.max_by("leader", F.struct("count", "leader")).alias("leader")).select("leader", F.col("doc").alias("member")))
    close = stored(similar_pairs(docs, nearest, width, percent, key, text), "close-pairs")
    roots = component_roots(close)

    labelled = shared.join(roots, F.col("doc") == F.col("node"), "left").select("mark", "doc", F.coalesce("root", "doc").alias("root"))
    groups = stored(labelled.groupBy("mark").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
                    .where("low != high").select("mark", "n"), "open-signatures")
    small = labelled.join(groups.where(f"n <= {FEW}"), "mark")
    few = (small.alias("x").join(small.alias("y"), "mark").where("x.root < y.root")
           .select(F.col("x.doc").alias("leader"), F.col("y.doc").alias("member")))
    crowded = labelled.join(groups.where(f"n > {FEW}"), "mark").select("doc", "root").distinct()
    many = _rare_pairs(docs, crowded, width, percent, key, text)
    tried = few.union(many).distinct().join(nearest, ["leader", "member"], "left_anti")
    more = similar_pairs(docs, stored(tried, "open-pairs"), width, percent, key, text)
    roots = component_roots(close.union(more))
    named = (filled.groupBy("sum", "xor").agg(F.min("doc").alias("node"), F.first("n_shingles").alias("n_shingles")).join(roots, "node", "left")
             .select("sum", "xor", "node", "n_shingles", F.coalesce("root", "node").alias("component_id")))
    found = ["component_id"]
    if count_links:
        copies = filled.select("sum", "xor", "doc").distinct().groupBy("sum", "xor").agg(F.count("*").alias("copies"))
        named = stored(named.join(copies, ["sum", "xor"]), "distinct-sets")
        named = (named.join(_links(docs, named, width, percent, key, text), ["sum", "xor"], "left")
                 .withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0))))
        found.append("n_links")
    result = sketches.join(named.select("sum", "xor", *found), ["sum", "xor"], "left")
    links = [F.when((F.col("n_shingles") > 0) & F.col("doc").isNotNull(), F.col("n_links")).otherwise(0).alias("n_links")] if count_links else []
    return result.select(F.col("doc").alias(key), "n_shingles",
                         F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id"), *links)
