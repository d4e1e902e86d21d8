"""Words that a community suddenly uses more."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trending_words(items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each community and week whose use grew most over the week before.

    ``items`` has ``community``, ``week`` (its first day) and ``text``. Words are runs of
    letters in lower case, and an item counts once for each word in it. ``growth`` is
    the number of items divided by one more than that of the week before; words that
    did not gain items are left out, and equal growth goes by code point. A week
    without any item in the week before has nothing to compare with, and is left out.
    """
    found = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(r"(\p{L}+)")), F.lower))
    counts = (items.select("community", "week", F.explode(found).alias("word"))
              .groupBy("community", "week", "word").agg(F.count("*").alias("items")))
    by_week = Window.partitionBy("community", "word").orderBy("week")
    before = F.when(F.lag("week").over(by_week) == F.date_sub("week", 7), F.lag("items").over(by_week))
    comparable = items.select("community", F.date_add("week", 7).alias("week")).distinct()
    grown = (counts.withColumn("previous_items", F.coalesce(before, F.lit(0).cast("long"))).where("items > previous_items")
             .join(comparable, ["community", "week"], "left_semi")
             .withColumn("growth", F.col("items") / (F.col("previous_items") + 1)))
    best = Window.partitionBy("community", "week").orderBy(F.desc("growth"), "word")
    return (grown.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("community", "week", F.col("rank").cast("long").alias("rank"), "word", "items", "previous_items", "growth"))
