"""Fill-in-middle forms against a plain statement of their rule."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from threadline.llm import fill_middle

TEXTS = [None, "", "\n", "no line end", "a\nb\nc", "ä\n\n\nß€😀\nend\n", "has <S> inside\nx", "ends in <\nP>\nS>\n<", "<M", "\r\n\x00\n",
         "long\n" * 5000, "x" * 10_000 + "\n" + "é" * 10_000 + "\n" + "y", *[f"{'line ' * i}\nß{i}\n" * i for i in range(1, 40)]]


def _expected(key, text, percent, suffix_first):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent,suffix_first", [(100, 50), (40, 0)])
def test_forms(spark, percent, suffix_first):
    rows = [(i * 37 if i != 5 else None, t, "other", 1) for i, t in enumerate(TEXTS)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n_units int").repartition(3)
    made = fill_middle.fill_in_middle(docs, percent=percent, suffix_first_percent=suffix_first)
    assert made.columns == ["doc_id", "text", *fill_middle.FIELDS]
    made = made.withColumn("again", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    expected = [(k, t, *_expected(k, t, percent, suffix_first)) for k, t, *_ in rows]
    order = lambda r: (r[0] is None, r[0])
    assert sorted((tuple(r)[:-1] for r in made), key=order) == sorted(expected, key=order)
    assert all(r.again == (r.text or "") for r in made)
    assert {r.form for r in made} == ({"plain", "spm", "psm"} if suffix_first else {"plain", "psm"})


def test_cuts_at_every_line():
    text = "".join(f"{'é' * (i % 7)}\n" * (i % 3) + "tail" * i for i in range(60)).encode()
    units = re.findall(rb"[^\n]*\n|[^\n]+", text)
    for block in (1, 3, 64, 10**6):
        index = fill_middle.LineIndex(text, block)
        ends = [(len(t), len(t.decode())) for t in (b"".join(units[:k]) for k in range(len(units) + 1))]
        assert [index.end_of(k) for k in range(len(units) + 1)] == ends


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_middle.fill_in_middle(docs).collect() == []
