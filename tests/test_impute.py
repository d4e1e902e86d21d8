"""Upper medians are exact, including when the search narrows in rounds."""

import random

import pytest

from threadline.operators import impute


def _upper(values):
    vals = sorted(v for v in values if v is not None and v == v)
    return vals[len(vals) // 2] if vals else None


def test_small_examples(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 2), (3.0, 3), (4.0, None)], "a double, b bigint")
    assert impute.upper_medians(df, ["a", "b"]) == {"a": 3.0, "b": 2}


def test_nan_and_null_are_missing_and_types_stay(spark):
    df = spark.createDataFrame([(1.0, 1, None), (2.0, None, None), (None, 2, None), (float("nan"), 3, None)],
                               "a double, b bigint, c double")
    out = impute.impute_median(df, ["a", "b", "c"])
    assert out.dtypes == [("a", "double"), ("b", "bigint"), ("c", "double")]
    assert [tuple(r) for r in out.collect()] == [(1.0, 1, None), (2.0, 2, None), (2.0, 2, None), (2.0, 3, None)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_narrowing_rounds_are_exact(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(3000):
        rows.append((rng.choice([None, float("nan"), rng.gauss(0, 1), float(rng.randint(0, 5))]),
                     rng.choice([None, 7, rng.randint(-3, 3)]),
                     rng.choice([1e300, -1e300, rng.random()])))
    df = spark.createDataFrame(rows, "x double, y bigint, z double")
    got = impute.upper_medians(df, ["x", "y", "z"], max_candidates=20, buckets=8)
    for i, c in enumerate(["x", "y", "z"]):
        assert got[c] == _upper([r[i] for r in rows])


def test_heavy_duplicates_terminate(spark):
    df = spark.createDataFrame([(5.0,)] * 500 + [(1.0,)], "x double")
    assert impute.upper_medians(df, ["x"], max_candidates=3, buckets=4) == {"x": 5.0}
