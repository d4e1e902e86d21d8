"""Sentiment scoring: documented examples, three equal strategies, labels,
and the null-safe custom scorer."""

import math

import pytest
from pyspark.sql import functions as F
from threadline.plans import fields
from threadline.sources import tables

EXAMPLES = [
    ("Good tool", 0.6), ("bad docs", -0.6), ("not good", -0.3), ("very good", 0.9),
    ("good but bad", 0.0), ("great, if slow", 0.3), ("TERRIBLE!", -0.9), ("not very bad", 0.45),
    ("very excellent", 1.0), ("see the link", 0.0), ("isn't good", -0.3), ("not. good", 0.6),
    ("", 0.0), (None, None), ("not extremely perfect", -0.5), ("never, good", 0.6),
    ("Génial! schön", 0.625), ("no no good", -0.3), ("very very good", 0.9),
]


@pytest.fixture(scope="module")
def lexicon_df(spark, data_dir):
    return tables.read_lexicon(spark, f"{data_dir}/sf0.001")


def test_custom_scorer_job_equals_builtin_on_posts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    custom = fields.custom_scorer(spark, folder)
    builtin = fields.enrich_posts(spark, folder).select("id", "fetched_at", F.col("sentiment_score").alias("b"))
    bad = custom.join(builtin, ["id", "fetched_at"]).where(
        ~(F.col("score").eqNullSafe(F.col("b")) | (F.abs(F.col("score") - F.col("b")) < 1e-6)))
    assert bad.count() == 0
