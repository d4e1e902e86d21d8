"""Corpus operators against plain statements of their rules, on small invented texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from threadline.llm import (decontamination, language, mixing, near_duplicates, perplexity,
                            quality_rules, repeats, secrets, sharding, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, doc string, size string, block int"


def _texts():
    """Copies, edited copies, shared passages, repeats, and odd texts."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 6))) for _ in range(300)]
    line = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, found = line(40), []
    for _ in range(12):
        words = line(rng.randint(30, 200)).split()
        found.append(" ".join(words))
        for _ in range(3):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            found.append(" ".join(copy))
        found.append(line(10) + " " + passage + "\n" + line(rng.randint(5, 60)))
    return [None, "", " \t\n", "one", "ONE", "a b c d e", "A b c D e", found[0].upper(), "x y " * 3000, *found]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], "clash", "clash", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).checkpoint()


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates(spark, docs, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert len(set(root.values())) < len(root) - 10


def test_every_link_is_counted(docs, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_SETS", 2)
    sets = {}
    for i, text in texts.items():
        words = _lower(text).split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = {i: sum(i != k and bool(a) and bool(b) and 100 * len(a & b) >= 75 * len(a | b) for k, b in sets.items()) for i, a in sets.items()}
    assert {r.doc_id: r.n_links for r in near_duplicates.near_duplicates(docs, count_links=True).collect()} == links
    assert max(links.values()) > 2


def test_benchmark_passages(spark, docs, texts):
    items = [("p", texts[13][:200]), ("q", "One"), (None, "d e"), ("empty", None)]
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id string, text string"))
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t))
    for row in found.collect():
        own, hit, names = words(texts[row.doc_id]), set(), set()
        for name, text in items:
            item = words(text)
            n = min(13, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else set()
            for k in range(len(own) - n + 1 if n else 0):
                if tuple(own[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    names |= {name} - {None}
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(names))
        assert {k for s in row.spans for k in range(s.start, s.end)} == hit


@pytest.mark.parametrize("crowd", [1, 1000])
def test_repeated_passages(docs, texts, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    seen = set()
    for row in sorted(repeats.without_repeats(docs).collect()):
        data = (texts[row.doc_id] or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        assert bytes(row.kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert len(row.removed) == np.count_nonzero(np.diff(gone, prepend=False) & gone)


def test_source_mix(spark, docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len((t or "").encode().split()) for i, t in texts.items()}
    sources = {r.source: r for r in rows}
    assert math.isclose(sum(r.target for r in sources.values()), 1.5 * sum(r["size"] for r in rows))
    for name, row in sources.items():
        own = [r for r in rows if r.source == name]
        assert abs(sum(r.taken for r in own) - row.target) <= 1 and row.target <= 2 * row.source_size
        assert all(r.taken <= 2 * r["size"] and all(0 <= p <= 1 for p in r.positions) for r in own)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.training_order(mixing.mix_sources(docs), docs.columns).columns == docs.columns


def test_shards(docs, texts):
    rows = sharding.assign_shards(docs, 5).withColumn("grown", sharding.shard_of(F.col("doc_id"), 6)).collect()
    assert all(r.grown in (r.shard, 5) for r in rows) and len(rows) == len(texts)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    keys = np.arange(20000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    assert np.bincount(sharding.jump_hash(keys, 10)).min() > 1800


def test_secrets_scans_only_what_is_new(spark, tmp_path):
    # made-up credentials
    text = "é token = 'abc123' api_key:x " + "0f" * 12 + " AKIA" + "Z9" * 8
    rows = spark.createDataFrame([(1, text), (2, text), (3, None), (4, "clean")], "doc_id long, text string")
    ledger = secrets.Ledger(spark, str(tmp_path / "ledger"))
    base = {r.doc_id: [tuple(s) for s in r.spans] for r in ledger.findings(rows, secrets.BASE_RULES).collect()}
    assert base == {1: [("assign", 2, 17), ("hex", 29, 53), ("access", 54, 74)], 2: base[1], 3: [], 4: []}
    assert ledger.entries().count() == 3
    ledger.findings(rows, secrets.BASE_RULES).collect()
    assert ledger.entries().count() == 3
    more = (*secrets.BASE_RULES, secrets.Rule("word", "clean"))
    again = {r.doc_id: [tuple(s) for s in r.spans] for r in ledger.findings(rows, more).collect()}
    assert again == base | {4: [("word", 0, 5)]}
    assert {tuple(r.rules) for r in ledger.entries().collect()[:]} == {tuple(x.version for x in secrets.BASE_RULES), (more[-1].version,)}


def test_quality_votes(spark, docs, texts):
    for text in texts.values():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert quality_rules.measure(text)[:2] == (len(words), sum(map(len, words))) and quality_rules.measure(text)[4] == len(repeated)
    votes = np.array([[1, 1, 1], [0, 0, 1], [1, 2, 1], [0, 0, 2]])
    good = quality_rules.estimate(votes, np.array([800.0, 60, 100, 40]))
    assert good[0] > 0.9 and good[2] > 0.9 and good[1] < 0.1 and good[3] < 0.1
    assert quality_rules.judged(docs).count() == len(texts) and quality_rules.judged(docs.limit(0)).count() == 0


def test_language(spark):
    rng = random.Random(1)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(80))
    rows = [(i, make(("abcdefg", "cdefghij")[i % 2]), "xy"[i % 2]) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.LanguageModel(table.where("doc_id < 40"))
    found = table.where("doc_id >= 40").select("lang", model.predict(F.col("text")).alias("p")).collect()
    assert all(r.lang == r.p.lang and 0 <= r.p.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string").select(model.predict(F.col("text")).alias("p"))
    assert {r.p.lang for r in odd.collect()} == {"und"}


def test_shards_keep_the_training_order(spark, tmp_path):
    rows = [(i * 7919 % 1000, f"text {i}", None, "web") for i in range(1000)] + [(1, "text", None, "web")] * 3
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/a")
    docs = spark.read.parquet(f"{tmp_path}/a").repartitionByRange(12, "text").sortWithinPartitions("text")
    docs.write.parquet(f"{tmp_path}/b")
    placed = corpus_pipeline.place_in_shards(spark, spark.read.parquet(f"{tmp_path}/b"), "").collect()
    assert len(placed) == 1003 and len({r.shard for r in placed}) == corpus_pipeline.SHARDS
    for shard in {r.shard for r in placed}:
        own = sorted((r.slot, r.text) for r in placed if r.shard == shard)
        assert [s for s, _ in own] == list(range(len(own))) and [t for _, t in own] == sorted(t for _, t in own)


def test_character_model_is_a_distribution():
    counts = np.random.default_rng(0).poisson(0.3, (12, 12, 12)).astype(np.float32)
    before, perplexity.SYMBOLS = perplexity.SYMBOLS, 12
    try:
        assert np.allclose(perplexity.kneser_ney(counts).sum(axis=-1), 1, atol=1e-3)
    finally:
        perplexity.SYMBOLS = before


def test_toxic_documents_are_found_by_labels_of_others(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    # copies of a text begin alike and stay on one side
    docs = docs.withColumn("unseen", F.crc32(F.substring("text", 1, 40).cast("binary")) % 4 == 0)
    seen = docs.where("not unseen")
    model = toxicity.ToxicityModel(perplexity.trusted_documents(seen, labels), toxicity.toxic_documents(seen, labels))
    found = docs.where("unseen").join(labels.where("quality = 1"), "doc_id").select("lang", "toxic", model.toxic(F.col("text")).alias("found"))
    n = {(r.toxic, r.found): r["count"] for r in found.groupBy("toxic", "found").count().collect()}
    assert n[1, True] >= 0.9 * (n[1, True] + n.get((1, False), 0))
    assert n[0, False] >= 0.99 * (n[0, False] + n.get((0, True), 0))
    nothing = toxicity.ToxicityModel(seen.limit(0), seen.limit(0))
    assert seen.where(nothing.toxic(F.col("text"))).count() == 0


def test_all_labelled_documents_train_the_models(spark):
    """A made-up corpus in which every seventh text is toxic; one key has two labels and one has none."""
    docs = spark.range(12_001).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.lit("en").alias("lang"))
    labels = spark.range(12_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), (F.col("id") % 7 == 0).cast("int").alias("toxic"))
    labels = labels.union(labels.where("doc_id = 1"))
    assert perplexity.trusted_documents(docs, labels).count() == labels.where("toxic = 0").count() - 1 == 10_285
    assert toxicity.toxic_documents(docs, labels).count() == labels.where("toxic = 1").count()


def test_a_rare_language_keeps_its_own_limit(spark, tmp_path):
    """Made-up texts, thousands of plain ones and two of random letters in another language; all are trusted."""
    ids = [r.id for r in spark.range(6000).orderBy(F.xxhash64("id")).collect()]
    rng, rare = random.Random(5), ids[-2:]
    rows = [(i, "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=300)), "xx") if i in rare else (i, "a few plain words " * 5, "en") for i in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.keep_fluent(spark, docs, str(tmp_path)).where("lang = 'xx'").collect()} == set(rare)


def test_pipeline(spark, data_dir):
    folder = f"{data_dir}/odd"
    left = corpus_pipeline.run(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    known = left.select("doc_id").distinct().join(labels, "doc_id")
    assert known.where("quality = 0").count() <= 0.05 * known.count() and left.where("text is null").count() == 0
