import random

from pyspark.sql import functions as F

from lodestar.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string"


def targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Hands out the words by weight again and again until no source is over its limit."""
    left, open_, out = share * sum(sizes), list(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        level = left / sum(weights[i % 3] for i in open_)
        full = [i for i in open_ if level * weights[i % 3] > most * sizes[i]]
        for i in full or open_:
            out[i] = most * sizes[i] if full else level * weights[i % 3]
        left -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return out


def test_targets_are_met(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", "É", "z", None, ""])) for i in range(3000)] + [(-1, None, "b"), (5000, "one", "tiny")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"size": F.lit(1), "gap": F.lit(2)})
    mixed = mix_sources(docs)
    got = mixed.groupBy("source").agg(F.sum("size").alias("n"), F.first("source_size").alias("s"), F.first("target").alias("t"),
                                      F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    got.sort(key=lambda r: (r["source"] is None, r["source"]))
    for r, want in zip(got, targets([r["n"] for r in got])):
        assert r["n"] == r["s"] and abs(r["t"] - want) < 1e-6 and r["most"] <= 2 and abs(r["taken"] - r["t"]) <= max(3, 0.01 * r["t"])
    again = mix_sources(docs.repartition(5))
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed.collect()))


def test_no_rows_and_no_words(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mix_sources(spark.createDataFrame([(1, None, "a")], SCHEMA)).first()["size"] == 0


def test_mix_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", -5, "r"), (2, "d e", None, -6, "s")], "doc_id long, text string, source string, _size int, _rank string")
    got = {r["doc_id"]: (r["size"], r["_size"], r["_rank"]) for r in mix_sources(docs).collect()}
    assert got == {1: (3, -5, "r"), 2: (2, -6, "s")}
