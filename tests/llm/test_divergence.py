"""Source divergence against a plain statement of its rule, on small invented texts."""

import random
import re
from collections import Counter

import pytest

from threadline.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, value string, rank string, part string"


def _expected(rows, least, top):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    texts = [(lang or "", source or "", Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))) for text, lang, source in rows]
    found = []
    for lang in {r[0] for r in texts}:
        docs, counts = Counter(), {}
        for l, source, terms in texts:
            if l == lang:
                docs.update(terms.keys())
                counts.setdefault(source, Counter()).update(terms)
        kept = [t for t, n in docs.items() if n >= least]
        def share(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}
        shares, overall = {s: share(c) for s, c in counts.items()}, share(sum(counts.values(), Counter()))
        departure = lambda p, q: (p - q) ** 2 // q
        for source, p in shares.items():
            parts = {"pair": [(o, sum(departure(p[t], q[t]) for t in kept)) for o, q in shares.items() if o != source],
                     "term": [(t, departure(p[t], overall[t])) for t in kept if counts[source][t] and p[t] > overall[t]]}
            for part, items in parts.items():
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                found += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(items, 1) if part == "pair" or rank <= top]
    return sorted(found)


def _rows():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcéßя", k=rng.choice([1, 2, 3, 4, 5, 9, 20]))) for _ in range(120)]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 60))).upper() if i % 3 else "-".join(rng.choices(words, k=30)),
             rng.choice(["en", "de", None, ""]), rng.choice(["web", "web", "web", "b", "c", None])) for i in range(160)]
    long_word = "ab" * 50_000
    rows += [(long_word, "en", "web")] * 3 + [(long_word + "c", "en", "b"), (None, "en", "silent"), ("12 34", "xx", "p"), ("", "xx", "q"), (None, None, None)]
    return rows


@pytest.mark.parametrize("least,top", [(3, 200), (1, 5)])
def test_divergence(spark, monkeypatch, least, top):
    monkeypatch.setattr(divergence, "READ_TERMS", 200)
    monkeypatch.setattr(divergence, "HELD_TERMS", 500)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 16)
    rows = _rows()
    docs = spark.createDataFrame([(i % 40, *r, "x", "y", "z") for i, r in enumerate(rows)], SCHEMA).repartition(5)
    got = divergence.source_divergence(docs, least, top)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == _expected(rows, least, top)


def test_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_term_comes_once_for_each_source(spark):
    """Made-up texts in which a word comes alone, after one with the same beginning, and after one with a longer common beginning."""
    docs = spark.createDataFrame([("en", "web", t) for t in ["basement", "baseball basement", "basement", "basements"]], "lang string, source string, text string").coalesce(1)
    rows = {bytes(r.term): (r.width, r.docs, r.first, r.n) for r in divergence._terms(docs).collect()}
    assert rows == {b"basement": (8, 3, 2, 3), b"baseball": (8, 1, 1, 1), b"basements": (8, 1, 1, 1)}
    assert divergence._terms(docs).count() == len(rows)


def test_shares_are_exact_for_any_count(spark):
    counts = [(n, 10**15 + 7, 12345) for n in (0, 1, 8_999_999_999, 9_000_000_000, 10**15)]
    rows = spark.createDataFrame(counts, "n long, total long, terms long")
    got = [r[0] for r in rows.select(divergence._share(*map(rows.__getitem__, rows.columns))).collect()]
    assert got == [1 + 10**9 * (n + 1) // (total + terms) for n, total, terms in counts]
