"""Remove byte passages that occur earlier in the corpus.

Every passage of ``LENGTH`` bytes is filed under one of its short grams, the one with
the smallest hash. Equal passages choose the same gram, so a sorted index of these
grams with what surrounds them brings all copies together, at one entry for about 35
bytes of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from threadline.llm.storage import stored
from threadline.llm.text import mix, window_hashes

LENGTH = 100
GRAM = 32
#: Texts are indexed in pieces of this many bytes, so that a place fits beside a hash.
PIECE = 1 << 22
#: Passages around a gram with more entries than this are compared one by one.
CROWD = 1000


def anchors(data: bytes) -> tuple[np.ndarray, ...]:
    """Index entries of a text: gram, surroundings, first passage, number of passages.

    An entry stands for the successive passages that share their smallest gram. Its
    surroundings are a hash of all bytes that these passages cover.
    """
    found = []
    for piece in range(0, max(len(data) - LENGTH + 1, 0), PIECE):
        part = data[piece : piece + PIECE + LENGTH - 1]
        grams = window_hashes(part, GRAM)
        span = LENGTH - GRAM + 1
        # the place in the low bits breaks ties and survives the search for the minimum
        ranked = (mix(grams) & ~np.uint64(PIECE * 2 - 1)) | np.arange(len(grams), dtype=np.uint64)
        padded = np.append(ranked, np.full(-len(ranked) % span, np.uint64(2**64 - 1))).reshape(-1, span)
        ahead = np.minimum.accumulate(padded, axis=1).ravel()
        behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(grams) - span + 1
        place = (np.minimum(behind[:count], ahead[span - 1 : span - 1 + count]) & np.uint64(PIECE * 2 - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        passages = np.diff(first, append=count)
        # one hash of the covered bytes from the first and last passages and their distances to the gram
        whole = window_hashes(part, LENGTH)
        around = mix(mix(whole[first]) + mix(whole[first + passages - 1] + np.uint64(1)) * np.uint64(3)
                     + (place[first] - first).astype(np.uint64) * np.uint64(1 << 20) + passages.astype(np.uint64))
        found.append((grams[place[first]].view(np.int64), around.view(np.int64), first + piece, passages))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 4


def _entries(texts: DataFrame) -> DataFrame:
    """Index entries of all texts (``doc``, ``text``).

    Entries that repeat an earlier one of the same batch are marked ``known`` and get
    a key of their own, so that a passage in very many texts does not burden one task.
    """
    name, kind = texts.schema["doc"].dataType.simpleString(), to_arrow_type(texts.schema["doc"].dataType)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc").to_pylist()
            rank = {d: i for i, d in enumerate(sorted(set(docs)))}
            parts = [anchors((t or "").encode()) for t in batch.column("text").to_pylist()]
            owner = np.repeat(np.arange(len(docs)), [len(p[0]) for p in parts])
            gram, around, at, passages = map(np.concatenate, zip(*parts)) if parts else (np.empty(0, np.int64),) * 4
            ranks = np.array([rank[d] for d in docs], np.int64)[owner]
            order = np.lexsort((at, ranks, around, gram))
            same = lambda x: x[order][1:] == x[order][:-1]
            known = np.zeros(len(order), bool)
            known[order[1:]] = same(gram) & same(around) & ~(same(ranks) & same(at))
            gram = np.where(known, mix((ranks * 2**24 + at).view(np.uint64)).view(np.int64), gram)
            yield pa.RecordBatch.from_arrays([batch.column("doc").cast(kind).take(pa.array(owner)), pa.array(gram), pa.array(around), pa.array(at),
                                              pa.array(passages.astype(np.int32)), pa.array(known)], ["doc", "gram", "around", "at", "passages", "known"])

    return texts.mapInArrow(index, f"doc {name}, gram long, around long, at long, passages int, known boolean")


def _partly_repeated(texts: DataFrame, open_: DataFrame) -> DataFrame:
    """Repeated passages among entries with equal grams in different surroundings.

    The covered bytes travel to the gram's task and are read in the order of the
    corpus, so a passage that was seen before starts earlier. A gram in very many
    surroundings would fill that task: its passages travel on their own, by their
    hashes, and those that a batch of texts repeats are settled before the shuffle.
    """
    name, kind = texts.schema["doc"].dataType.simpleString(), to_arrow_type(texts.schema["doc"].dataType)
    types = {"doc": kind, "gram": pa.int64(), "at": pa.int64(), "end": pa.int64(), "data": pa.binary()}

    def single(docs: list, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        """A row for each passage that is new to the batch, and for each run of known ones, with its end."""
        rank = {d: i for i, d in enumerate(sorted(set(docs)))}
        owner, at, hashes = map(np.concatenate, zip(*found))
        ranks = np.array([rank[d] for d in docs], np.int64)[owner]
        order = np.lexsort((at, ranks, hashes))
        known = np.zeros(len(order), bool)
        known[order[1:]] = hashes[order][1:] == hashes[order][:-1]
        new, old = np.flatnonzero(~known), np.flatnonzero(known)
        opens = np.ones(len(old), bool)
        opens[1:] = (np.diff(old) != 1) | (np.diff(at[old]) != 1) | (np.diff(owner[old]) != 0)
        first, last = old[opens], old[np.append(opens[1:], True)[: len(old)]]
        rows = np.concatenate([new, first])
        ends = pa.array(np.concatenate([np.zeros(len(new), np.int64), at[last] + LENGTH]), mask=np.arange(len(rows)) < len(new))
        keys = np.concatenate([hashes[new], mix((ranks[first] * 2**24 + at[first]).view(np.uint64))]).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(docs, kind).take(pa.array(owner[rows])), pa.array(keys), pa.array(at[rows]), ends,
                                           pa.nulls(len(rows), pa.binary())], list(types))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, whole, found = batch.column("doc").to_pylist(), [], []
            for i, (text, entries) in enumerate(zip(batch.column("text").to_pylist(), batch.column("entries").to_pylist())):
                data = text.encode()
                for e in entries:
                    part = data[e["at"] : e["at"] + e["passages"] + LENGTH - 1]
                    if e["crowded"]:
                        hashes = window_hashes(part, LENGTH)
                        found.append((np.full(len(hashes), i), np.arange(len(hashes)) + e["at"], hashes))
                    else:
                        whole.append((docs[i], e["gram"], e["at"], None, part))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in whole], t) for i, t in enumerate(types.values())], list(types))
            if found:
                yield single(docs, found)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, set()
        for batch in batches:
            found = []
            for doc, gram, at, end, data in zip(*(c.to_pylist() for c in batch.columns)):
                if end is not None:
                    found.append((doc, at, end))
                    continue
                if gram != current:
                    current, seen = gram, set()
                hashes = [gram] if data is None else window_hashes(data, LENGTH).tolist()
                old = [i for i, h in enumerate(hashes) if h in seen]
                seen.update(hashes)
                if old:
                    breaks = [i for i in range(1, len(old)) if old[i] != old[i - 1] + 1]
                    found += [(doc, at + old[a], at + old[b - 1] + LENGTH) for a, b in zip([0, *breaks], [*breaks, len(old)])]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], t) for i, t in enumerate((kind, pa.int64(), pa.int64()))], ["doc", "start", "end"])

    entries = open_.groupBy("doc").agg(F.collect_list(F.struct("gram", "at", "passages", "crowded")).alias("entries"))
    pieces = texts.join(entries, "doc").select("doc", "text", "entries").mapInArrow(cut, f"doc {name}, gram long, at long, end long, data binary")
    return (pieces.repartition("gram").sortWithinPartitions("gram", "doc", "at").select("doc", "gram", "at", "end", "data")
            .mapInArrow(compare, f"doc {name}, start long, end long"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's bytes that no earlier passage of LENGTH bytes covers.

    Returns the key, ``n_bytes``, the removed runs (``removed``, start and end) and
    ``kept`` (binary). A passage is earlier if it starts in a document with a smaller
    key, or before in the same one; passages may overlap. Null counts as empty.
    Documents with a null key are kept whole; rows with one key count as one document.
    """
    texts = docs.select(F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    inside = Window.partitionBy("gram")
    before = inside.orderBy("around", "doc", "at")
    lag = lambda c: F.lag(c).over(before)
    entries = (_entries(texts.where("doc is not null"))
               .withColumns({"again": F.col("known") | F.coalesce((lag("around") == F.col("around")) & ~((lag("doc") == F.col("doc")) & (lag("at") == F.col("at"))), F.lit(False)),
                             "mixed": F.min("around").over(inside) != F.max("around").over(inside),
                             "crowded": F.count("*").over(inside) > CROWD})
               .where("again or mixed").select("doc", "gram", "at", "passages", "again", "crowded"))
    entries = stored(entries, "repeats")
    spans = (entries.where("again").select("doc", F.col("at").alias("start"), (F.col("at") + F.col("passages") + LENGTH - 1).alias("end"))
             .union(_partly_repeated(texts, entries.where("not again"))))
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    name, kind = texts.schema["doc"].dataType.simpleString(), to_arrow_type(texts.schema["doc"].dataType)
    runs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, gone, rest, end = text.encode(), [], [], 0
                for span in sorted((s["start"], s["end"]) for s in spans or ()):
                    if gone and span[0] <= gone[-1]["end"]:
                        gone[-1]["end"] = max(gone[-1]["end"], span[1])
                    else:
                        gone.append({"start": span[0], "end": span[1]})
                for span in gone:
                    rest.append(data[end : span["start"]])
                    end = span["end"]
                sizes.append(len(data)), removed.append(gone), kept.append(b"".join([*rest, data[end:]]))
            yield pa.RecordBatch.from_arrays([batch.column("doc").cast(kind), pa.array(sizes, pa.int64()), pa.array(removed, runs), pa.array(kept, pa.binary())],
                                             ["doc", "n_bytes", "removed", "kept"])

    return (texts.join(spans, "doc", "left").select("doc", "text", "spans")
            .mapInArrow(remove, f"doc {name}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary").withColumnRenamed("doc", key))
