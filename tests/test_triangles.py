"""Triangle counts against brute force, on a graph with a hub."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from lodestar.operators.triangles import triangle_counts


def made_edges(n=300, seed=2):
    """Invented edges: vertex 0 is a neighbour of all, some edges repeat, are reversed or loop."""
    rng = random.Random(seed)
    pairs = [(0, i) for i in range(1, n)] + [(rng.randrange(n), min(n - 1, int(rng.expovariate(0.05)))) for _ in range(3 * n)]
    return pairs + [(b, a) for a, b in pairs[:50]] + [(7, 7), (-4, -4), (None, 3)]


def test_matches_brute_force(spark):
    pairs = made_edges()
    near = {}
    for a, b in pairs:
        if a is not None:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    near = {v: s - {v} for v, s in near.items()}
    for partitions in (None, 3):
        got = triangle_counts(spark.createDataFrame(pairs, "src long, dst long"), partitions=partitions).collect()
        assert len(got) == len(near)
        for r in got:
            n = sum(b in near[a] for a, b in combinations(near[r.vertex], 2))
            size = len(near[r.vertex])
            assert (r.n_neighbours, r.n_triangles) == (size, n)
            assert r.clustering == (n / (size * (size - 1) / 2) if size >= 2 else None)


def test_a_hub_makes_no_pairs_of_its_neighbours(spark):
    """A star of 3,000 rays would have 4.5 million pairs; directed edges leave none to look at."""
    star = spark.range(1, 3001).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    assert triangle_counts(star).agg(F.sum("n_triangles"), F.max("n_neighbours")).first()[:] == (0, 3000)
