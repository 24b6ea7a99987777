"""Approximate summaries checked against exact answers on skewed, made-up tokens."""

import numpy as np
from pyspark.sql import functions as F

from lodestar.operators.sketches import heavy_hitters


def test_heavy_hitters_guarantee(spark):
    rng = np.random.default_rng(1)
    words = [f"w{int(z)}" for z in rng.zipf(1.3, size=60000) if z < 10**6] + ["hot"] * 20000
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    got = {r.word: r.n_est for r in heavy_hitters(df, 0.001, 0.00025).collect()}
    exact = {}
    for w in words:
        exact[w] = exact.get(w, 0) + 1
    t = len(words)
    for w, n in exact.items():
        if n > 0.001 * t:
            assert w in got
        if n < 0.0005 * t:
            assert w not in got
    for w, n in got.items():
        assert 0 <= exact[w] - n <= 0.0005 * t


def test_approx_quantile_is_a_member(spark):
    vals = [float(x) for x in range(1, 102)] + [5.0] * 50
    df = spark.createDataFrame([(1, v) for v in vals], "g int, v double")
    med = df.groupBy("g").agg(F.percentile_approx("v", 0.5, 10000).alias("m")).first().m
    below = sum(v < med for v in vals) / len(vals)
    at_or_below = sum(v <= med for v in vals) / len(vals)
    assert med in vals and below <= 0.51 and at_or_below >= 0.49
