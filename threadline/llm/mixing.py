"""Mix sources to target weights along a training curriculum.

Each source gets a target number of words and a weight that changes during
training. The integral of that weight is the source's cumulative demand;
inverting it at a document's place in its source gives the document's position
in training. Everything is a DataFrame expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.llm.text import WORD

WEIGHTS = (5.0, 2.0, 1.0)
#: Relative change of each weight from the middle of training to its end:
#: heavy sources come more often late, light ones early.
DRIFTS = (0.5, 0.0, -0.5)
#: Parts into which a source is cut for the running totals.
PARTS = 1024


def count_words(text: Column) -> Column:
    """Words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights=WEIGHTS, drifts=DRIFTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words per source from rows (``__source``, ``source_size``).

    Sources in name order take the weights in turn and share ``share`` times all
    words. A source stops at ``most`` times its size and the excess goes to the
    others by weight. With sources ordered by how early they fill up, one is full
    exactly if filling it and all before it at the same level fits the budget.
    """
    if not 0 <= share <= most:
        raise ValueError("share must lie between 0 and most")
    everything = Window.partitionBy()
    earlier = Window.orderBy("__fills", "__source").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("__fills", "__source").rowsBetween(0, Window.unboundedFollowing)
    turn = (F.row_number().over(Window.orderBy("__source")) - 1) % len(weights) + 1
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), turn.cast("int"))
    level = F.try_divide(F.col("__budget") - F.sum(F.when(F.col("__full"), F.col("__cap")).otherwise(0.0)).over(everything),
                         F.sum(F.when(F.col("__full"), 0.0).otherwise(F.col("__weight"))).over(everything))
    return (totals.withColumns({"__weight": pick(weights), "__drift": pick(drifts), "__cap": F.col("source_size") * float(most),
                                "__budget": F.sum("source_size").over(everything) * float(share)})
            .withColumn("__fills", F.col("__cap") / F.col("__weight"))
            .withColumn("__full", F.coalesce(F.sum("__cap").over(earlier), F.lit(0.0))
                        + F.col("__fills") * F.sum("__weight").over(onward) <= F.col("__budget"))
            .withColumn("target", F.when(F.col("__full"), F.col("__cap")).otherwise(F.least("__cap", level * F.col("__weight"))))
            .select("__source", "source_size", "target", "__drift"))


def mix_sources(docs: DataFrame, weights=WEIGHTS, drifts=DRIFTS, share: float = 1.5, most: float = 2.0,
                text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """Add what the mix takes of each document and when.

    New columns (replacing any of the same name): ``size`` in words,
    ``source_size``, ``target`` (its source's), ``taken`` (words taken, repeats
    counted) and ``positions``, the places in training from 0 to 1 at which the
    document is read. A source is read in a fixed pseudo-random order until its
    target is reached, again from the start if the target exceeds its size.
    Documents without words are never read; null is a source of its own.
    """
    # 't' sorts after every 's...': null comes last
    name = F.coalesce(F.concat(F.lit("s"), F.col(source)), F.lit("t"))
    added = ("size", "source_size", "target", "taken", "positions")
    rows = docs.withColumns({"size": count_words(F.col(text)), "__source": name,
                             "__order": F.xxhash64(F.col(key), F.col(text))})
    rows = rows.withColumn("__part", F.pmod("__order", F.lit(PARTS)))
    parts = rows.groupBy("__source", "__part").agg(F.sum("size").alias("__words"))
    before = Window.partitionBy("__source").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("__source", "__part", F.coalesce(F.sum("__words").over(before), F.lit(0)).alias("__start"))
    targets = source_targets(parts.groupBy("__source").agg(F.sum("__words").alias("source_size")), weights, drifts, share, most)
    plan = starts.join(targets, "__source")
    within = Window.partitionBy("__source", "__part").orderBy("__order", key).rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.drop(*[c for c in ("source_size", "target") if c in docs.columns])
              .join(plan, ["__source", "__part"])
              .withColumn("__at", F.col("__start") + F.sum("size").over(within) - F.col("size")))
    goal = F.floor("target")
    at = [F.col("__at") + F.col("source_size") * n for n in range(math.ceil(most))]
    words = [F.greatest(F.lit(0), F.least("size", goal - a)) for a in at]
    places = F.array(*[F.when(w > 0, _position(F.try_divide(a, goal), F.col("__drift"))) for a, w in zip(at, words)])
    return (placed.withColumns({"taken": sum(words[1:], words[0]).cast("long"), "positions": F.array_compact(places)})
            .select(*[c for c in docs.columns if c not in added], *added))


def _position(demand: Column, drift: Column) -> Column:
    """Time at which a source whose weight runs as 1 + drift * (2t - 1) has met a share of its demand."""
    slope = 1 - drift
    return F.when(drift == 0, demand).otherwise((F.sqrt(slope * slope + 4 * drift * demand) - slope) / (2 * drift))


def training_order(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each reading of a document, range-sorted by position.

    A document of which the mix takes only a part is read whole; there is at most
    one such document in each source.
    """
    return (mixed.withColumn("__position", F.explode("positions")).orderBy("__position").select(*columns))
