"""Rank authors by who answers them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.session import checkpoint_root

#: The share of attention that follows replies; the rest goes to all authors alike.
FOLLOWED = 0.85


def author_attention(pairs: DataFrame, tolerance: float = 2e-5) -> DataFrame:
    """The attention that each author draws, within a relative ``tolerance``.

    ``pairs`` counts the ``replies`` of each ``author`` to each ``answered_author``;
    answers to oneself are ignored. Authors pass their attention on to those they
    answer, in proportion to their replies, and those who answer nobody pass theirs to
    all. Attention sums to 1.

    The solution is a sum of terms, each made from the one before by one join along the
    replies. If every author's next term is between ``low`` and ``high`` times the last
    one, so are all later ones, which bounds what is still missing. The join is repeated
    until these bounds meet, or until all that is missing is too little to matter.
    The bounds are taken from two successive terms together (``both``), since single ones
    swing where two groups only answer each other.
    """
    checkpoint_root(pairs.sparkSession)
    pairs = pairs.where("author <> answered_author")
    given = pairs.groupBy("author").agg(F.sum("replies").alias("given"))
    links = pairs.join(given, "author").select("author", F.col("answered_author").alias("to"), (F.col("replies") / F.col("given")).alias("share")).checkpoint()
    drawn = pairs.groupBy(F.col("answered_author").alias("author")).agg(
        F.count("*").alias("answered_by"), F.sum("replies").alias("replies_received"))
    authors = given.join(drawn, "author", "full_outer").select(
        "author", F.col("given").isNull().alias("silent"), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("answered_by", "replies_received")]).checkpoint()

    count = authors.count()
    if not count:
        return authors.select("author", F.lit(0.0).alias("attention"), "answered_by", "replies_received")
    start = (1 - FOLLOWED) / count
    state = authors.select("author", "silent", F.lit(start).alias("term"), F.lit(None).cast("double").alias("both"), F.lit(start).alias("total"))
    kept = authors.where("silent").count() * start  # the last term of all who answer nobody
    missing, rest = FOLLOWED, None
    while rest is None:
        received = (links.join(state.select("author", "term"), "author").groupBy(F.col("to").alias("author"))
                    .agg(F.sum(F.col("term") * F.col("share")).alias("received")))
        term = FOLLOWED * (F.coalesce("received", F.lit(0.0)) + F.lit(kept / count))
        state = (state.join(received, "author", "left")
                 .select("author", "silent", F.col("both").alias("before"), (FOLLOWED * F.col("term") + term).alias("both"),
                         term.alias("term"), (F.col("total") + term).alias("total")).checkpoint())
        ratio = F.when(F.col("before") > 0, F.col("both") / F.col("before"))
        low, high, weight, kept = state.agg(F.min(ratio), F.max(ratio), F.max(F.col("both") / F.col("total")),
                                            F.coalesce(F.sum(F.when(F.col("silent"), F.col("term"))), F.lit(0.0))).first()
        missing *= FOLLOWED
        if missing <= tolerance * start:
            rest = F.lit(0.0)
        elif high is not None and high < 1:
            least, most = low / (1 - low), high / (1 - high)
            if (most - least) / 2 * weight / (1 + FOLLOWED) <= tolerance:
                rest = ((least + most) / 2 * F.col("both") - FOLLOWED * F.col("term")) / (1 + FOLLOWED)
    return (authors.join(state.select("author", (F.col("total") + rest).alias("attention")), "author")
            .select("author", "attention", "answered_by", "replies_received"))
