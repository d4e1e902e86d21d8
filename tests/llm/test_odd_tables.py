"""Every corpus operator and pipeline stage on empty tables, missing keys and repeated rows."""

import pytest

import corpus_pipeline
from threadline.llm import (decontamination, near_duplicates, perplexity,
                            )

SCHEMA = "doc_id long, text string, lang string, source string, doc string, size string, shard string"
TEXT = "some words that come again in a text of nine or more words " * 3


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up documents: repeated rows, a missing key, and rows without any value."""
    row = (1, TEXT, "en", "web", "x", "y", "z")
    return spark.createDataFrame([row, row, (2, TEXT + "end", "en", None, None, None, None), (None, TEXT, None, None, "", "", ""),
                                  (None,) * 7, (3, "", "", "", "", "", "")], SCHEMA)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([("a", TEXT), (None, None), ("b", "")], "item_id string, text string")


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_on_odd_tables(spark, rows, benchmark, tmp_path, name, stage):
    labels = spark.createDataFrame([(1, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int")
    for folder, cut in (("odd", lambda df: df), ("none", lambda df: df.limit(0))):
        benchmark.transform(cut).write.parquet(f"{tmp_path}/{folder}/benchmark.parquet")
        labels.transform(cut).write.parquet(f"{tmp_path}/{folder}/labels.parquet")
        left = stage(spark, rows.transform(cut), f"{tmp_path}/{folder}")
        assert set(rows.columns) <= set(left.columns)
        assert left.isEmpty() == (folder == "none")
        if name == "benchmark decontamination":
            assert left.where("length(text) > 0").isEmpty()
