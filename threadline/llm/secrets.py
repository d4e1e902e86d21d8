"""Find credentials in texts, scanning each distinct text once for each rule.

A ledger records which rules have seen which content, by the SHA-256 of the text,
and what they found. A later scan reads only content and rules that are new, and
reports findings for every document that carries the content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.session import path_exists


class Rule(NamedTuple):
    """A pattern; matches whose group is shorter than ``least`` are dropped after matching."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0

    @property
    def version(self) -> str:
        """Changes with anything that changes the findings."""
        return f"{self.kind}:{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("maps_key", r"AIza[A-Za-z0-9_-]{35}"),
)
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def find(rule: Rule, text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping matches, as code point positions."""
    pattern = rule.pattern
    if rule.kind == "hex":
        pattern = r"[0-9a-f]{24,}"  # the same runs, without stopping at each short one
    return [m.span() for m in re.finditer(pattern, text, re.ASCII) if len(m[rule.group]) >= rule.least]


def scan(contents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Findings for rows (``blob``, ``text``, ``seen``), leaving out rule versions in ``seen``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ran, found = [], []
            for text, seen in zip(batch.column("text").to_pylist(), batch.column("seen").to_pylist()):
                due = [r for r in rules if r.version not in (seen or ())]
                ran.append([r.version for r in due])
                found.append([{"kind": r.kind, "start": a, "end": b} for r in due for a, b in find(r, text)])
            yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(ran, pa.list_(pa.string())), pa.array(
                found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))], ["blob", "rules", "spans"])

    return contents.select("blob", "text", "seen").mapInArrow(search, f"blob string, rules array<string>, spans {_SPANS}")


class Ledger:
    """Scans by content and rule version, kept as Parquet in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def entries(self) -> DataFrame:
        schema = f"blob string, rules array<string>, spans {_SPANS}"
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.folder)

    def findings(self, docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Scan what is new and return ``spans`` for each row of ``docs``.

        Spans are sorted by start, then by the order of ``rules``. Null texts count
        as empty. Findings of rules that are not in ``rules`` stay in the ledger but
        are not returned.
        """
        named = docs.select(F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        named = named.withColumn("blob", F.sha2(F.col("text").cast("binary"), 256))
        versions = F.array(*[F.lit(r.version) for r in rules])
        known = self.entries().groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
        due = (named.select("blob", "text").dropDuplicates(["blob"]).join(known, "blob", "left")
               .where(F.size(F.array_except(versions, F.coalesce("seen", F.array().cast("array<string>")))) > 0))
        scan(due, rules).write.mode("append").parquet(self.folder)
        rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
        current = F.create_map(*[x for r in rules for x in (F.lit(r.kind), F.lit(r.version))])
        found = (self.entries().where(F.size("spans") > 0)
                 .select("blob", F.filter("spans", lambda s: F.array_contains("rules", current[s.kind])).alias("spans"))
                 .groupBy("blob").agg(F.flatten(F.collect_list("spans")).alias("spans")))
        found = found.withColumn("spans", F.transform(F.array_sort(F.transform(
            "spans", lambda s: F.struct(s.start.alias("start"), rank[s.kind].alias("rank"), s.end.alias("end"), s.kind.alias("kind")))),
            lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))))
        return (named.select("doc", "blob").join(found, "blob", "left")
                .select(F.col("doc").alias(key), "blob", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans")))
