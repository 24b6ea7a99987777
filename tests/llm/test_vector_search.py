import math
import random

import numpy as np

from pyspark.sql import functions as F

from lodestar.llm import vector_search
from lodestar.llm.vector_search import quantise, search_block, top_inner_products

SCHEMA = "vec_id long, embedding array<float>"


def test_matches_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [float(rng.choice([-1, -0.5, 0, 0.25, 1.3])) for _ in range(6)]) for i in range(500)]
    rows += [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [math.nan] * 6), (903, [math.inf] * 6), (920, [1.0, 2.0]), (7, rows[7][1])]
    vectors = quantise(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, 5).collect()
    sound = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i < 900]
    want = []
    for q, v in sound:
        if q % 20 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in sound if i != q)[:5]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_repeated_query_id_hides_no_neighbours():
    """The query's id stands on the ten best rows of the block."""
    ids = np.array([0] * 10 + list(range(1, 401)))
    rows = np.array([500] * 10 + list(range(1, 401))).reshape(-1, 1)
    [(_, found, scores)] = search_block(ids, rows, np.array([0]), np.array([[2]]), 3)
    assert found.tolist() == [400, 399, 398] and scores.tolist() == [800, 798, 796]


def test_few_or_no_candidates(spark):
    two = quantise(spark.createDataFrame([(0, [1.0]), (1, [2.0])], SCHEMA))
    assert [tuple(r) for r in top_inner_products(two.where("vec_id = 0"), two).collect()] == [(0, 1, 1, 64 * 128)]
    assert top_inner_products(two.limit(0), two).collect() == []


def test_vectors_of_one_length_are_searched_by_several_tasks(spark, monkeypatch):
    """With and without broadcasting: a large query set cannot be broadcast."""
    rows = quantise(spark.createDataFrame([(i, [float(i), 1.0]) for i in range(2000)], SCHEMA).coalesce(1))
    tasks, pair_up = [], vector_search.meeting_blocks

    def counted(candidates, queries):
        met = pair_up(candidates, queries)
        tasks.append(met.select(F.spark_partition_id()).distinct().count())
        return met

    monkeypatch.setattr(vector_search, "meeting_blocks", counted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for threshold in (limit, "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            best = top_inner_products(rows.where("vec_id % 500 = 20"), rows, 1).collect()
            assert {(r.query_id, r.vec_id) for r in best} == {(q, 1999) for q in (20, 520, 1020, 1520)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert min(tasks) >= spark.sparkContext.defaultParallelism
