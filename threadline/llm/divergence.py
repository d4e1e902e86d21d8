"""How far the words of a source depart from those of its language.

Only terms in several documents of a language count. They are found by prefix:
short prefixes first, then longer ones of those that enough documents share, until
whole terms remain. A rare term is dropped with its first rare prefix, so the many
terms of a corpus that occur once are never gathered in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.llm.storage import stored

TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Bytes of the shortest prefix; each next one is twice as long.
FIRST_WIDTH = 4
#: Terms of whole documents that a task reads at once, and that it holds before it adds them up.
READ_TERMS, HELD_TERMS = 300_000, 2_000_000
#: Terms whose shares are compared in one group.
BLOCK_TERMS = 4096
SCALE = 1_000_000_000
#: Occurrences whose product with SCALE is a long.
MOST_COUNTED = 9_000_000_000


def _terms(docs: DataFrame) -> DataFrame:
    """Terms by ``lang`` and ``source`` with ``docs`` and ``n`` (occurrences), counted within tasks.

    ``width`` is the length of the shortest counted prefix that no smaller term of the
    same document has. Documents with a prefix are therefore the ``docs`` of its terms
    with no greater width, however many of its terms a document has. The two shortest
    widths share a row, since most terms have the one in some documents and the other
    in others; ``first`` counts the documents with the shortest.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held, terms, times, docs = {}, [], [], [], []
        for batch in batches:
            for *name, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                found = Counter(TERM.findall(text.lower()))
                ordered = sorted(found)
                terms += ordered
                times += map(found.__getitem__, ordered)
                docs.append((names.setdefault(tuple(name), len(names)), len(ordered)))
                if len(terms) > READ_TERMS:
                    held.append(_with_widths(terms, times, docs))
                    terms, times, docs = [], [], []
                    if sum(t.num_rows for t in held) > HELD_TERMS:
                        yield from _added_up(held, names)
                        held = []
        if docs:
            yield from _added_up([*held, _with_widths(terms, times, docs)], names)

    return docs.mapInArrow(count, "lang string, source string, term binary, width int, docs long, first long, n long")


def _with_widths(terms: list[bytes], times: list[int], docs: list[tuple[int, int]]) -> pa.Table:
    """The sorted terms of each document with their source's number and their width."""
    names, sizes = np.array(docs, np.int32).T
    owner = np.repeat(np.arange(len(sizes)), sizes)
    column, width, step = pa.array(terms, pa.binary()), np.full(len(terms), FIRST_WIDTH, np.int32), FIRST_WIDTH
    same = np.append(False, owner[1:] == owner[:-1])[: len(terms)]
    while same.any():
        start = pc.binary_slice(column, 0, step)
        same[1:] &= pc.equal(start[1:], start[:-1]).to_numpy(zero_copy_only=False)
        step *= 2
        width[same] = step
    return pa.table({"name": names[owner], "term": column, "width": np.maximum(width, 2 * FIRST_WIDTH), "first": width == FIRST_WIDTH,
                     "n": pa.array(times, pa.int64())})


def _added_up(tables: list[pa.Table], names: dict[tuple[str, str], int]) -> list[pa.RecordBatch]:
    """One row for each source, term and width."""
    added = pa.concat_tables(tables).group_by(["name", "term", "width"]).aggregate([("n", "count"), ("first", "sum"), ("n", "sum")])
    langs, sources = (pa.array(c, pa.string()).take(added["name"]) for c in zip(*names))
    columns = [langs, sources, *added.columns[1:4], added["first_sum"].cast(pa.int64()), added["n_sum"]]
    return pa.table(columns, names=["lang", "source", "term", "width", "docs", "first", "n"]).to_batches()


def frequent_terms(terms: DataFrame, least: int) -> DataFrame:
    """The ``lang`` and ``term`` of terms in at least ``least`` documents of a language."""
    width, found, left = FIRST_WIDTH, [], terms.where("first > 0").withColumn("docs", F.col("first"))
    while True:
        counted = (left.groupBy("lang", F.substring("term", 1, width).alias("prefix"))
                   .agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least))
        kept = stored(counted.select("lang", "prefix"), "prefixes")
        # a shorter prefix is a whole term
        found.append(kept.where(F.octet_length("prefix") < width))
        open_ = kept.where(F.octet_length("prefix") == width)
        if open_.isEmpty():
            return reduce(DataFrame.union, found).withColumnRenamed("prefix", "term")
        left = (terms.where((F.octet_length("term") >= width) & (F.col("width") <= 2 * width)).withColumn("prefix", F.substring("term", 1, width))
                .join(open_.hint("shuffle_hash"), ["lang", "prefix"], "left_semi"))
        width *= 2


def _share(count, total, terms):
    """A term's share in parts of SCALE, with one occurrence added for each term, rounded down, plus 1.

    Decimals are slow, so they only serve counts whose product with SCALE exceeds a long.
    """
    share = lambda kind: F.call_function("div", (count + 1).cast(kind) * F.lit(SCALE).cast(kind), total.cast(kind) + terms.cast(kind))
    return F.lit(1) + F.when(count < MOST_COUNTED, share("long")).otherwise(share("decimal(19,0)"))


def _departure(p, q):
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, least: int = 3, top: int = 200, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Compare the words of each source with those of other sources and of its language.

    Terms are runs of letters A-Z, lower-cased, and characters beyond ASCII; those in
    at least ``least`` documents (rows) of a language are kept. Each gets a share p of a
    source's kept words, and q in what it is compared with; its value is (p-q)^2/q,
    rounded down. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    for two parts: ``pair`` has every other source of the language with the sum over
    all kept terms; ``term`` has the ``top`` terms that the source uses more than its
    language does. Null texts and names count as empty strings; a source without terms
    still has its pairs.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    terms = stored(_terms(rows), "terms")
    kept = frequent_terms(terms, least)
    everywhere = Window.partitionBy("lang", "term")
    counts = (terms.join(kept.hint("shuffle_hash"), ["lang", "term"], "left_semi").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
              .withColumn("lang_n", F.sum("n").over(everywhere)))
    counts = stored(counts, "term-counts")

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
              .join(totals.groupBy("lang").agg(F.sum("total").alias("lang_total")), "lang", "left")
              .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "lang_total")]))
    groups = stored(groups, "sources")
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))

    telling = (shares.withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")))
               .where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), _departure(F.col("p"), F.col("q")).alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    telling = telling.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return telling.union(_pairs(shares, groups).withColumn("rank", F.row_number().over(order)))


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed departures between all sources of each language, from blocks of terms."""
    columns = ["lang", "source", "part", "item", "value"]

    def compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources["source"].to_pylist()
        place = {name: i for i, name in enumerate(names)}
        codes, row = np.unique(terms["term"].combine_chunks().dictionary_encode().indices.to_numpy(), return_inverse=True)
        p = np.tile(sources["absent"].to_numpy(), (len(codes), 1))
        p[row, np.fromiter(map(place.__getitem__, terms["source"].to_pylist()), np.int64, len(terms))] = terms["p"].to_numpy()
        found = []
        for i, name in enumerate(names):
            value = ((p[:, [i]] - p) ** 2 // p).sum(axis=0)
            found += [(sources["lang"][0].as_py(), name, "pair", other, int(v)) for other, v in zip(names, value) if other != name]
        return pa.table([pa.array([r[i] for r in found], t) for i, t in enumerate([pa.string()] * 4 + [pa.int64()])], names=columns)

    blocks = F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1))
    terms = shares.select("lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "source", "term", "p")
    sources = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "source",
                            F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1).alias("absent"))
    return (terms.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block"))
            .applyInArrow(compare, "lang string, source string, part string, item string, value long")
            .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
