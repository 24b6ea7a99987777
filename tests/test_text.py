"""Grep, sort, tokenize and word count on small rows, and their text sinks."""

import os

import pytest
from pyspark.sql import functions as F

from lodestar.operators.text import grep, grep_any, number_sorted, sort_lines, sorted_with_positions, word_count
from lodestar.plans.corpus import run_grep, run_sort, run_word_count
from lodestar.sources.text_io import read_lines


def lines(spark, xs):
    return spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "line_id bigint, line string")


def test_grep_is_literal(spark):
    df = lines(spark, ["abc", "a.c", "A.C", "xa.cx", "a.c", None, ""])
    assert sorted(r.line for r in grep(df, "a.c").collect()) == ["a.c", "a.c", "xa.cx"]
    assert len(grep(df, "").collect()) == 6


def test_grep_any_counts_each_keyword_once(spark):
    df = lines(spark, ["zu zu", "ish Home", "none", None])
    got = sorted((r.keyword, r.line_id) for r in grep_any(df, ["zu", "Home", "zu", "ish"]).collect())
    assert got == [("Home", 1), ("ish", 1), ("zu", 0)]


def test_sort_order_and_positions(spark):
    xs = ["b", "a", "B", "", "10", "9", "a", "é", None]
    got = sorted_with_positions(lines(spark, xs).repartition(3)).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 10))
    assert [r.line for r in got] == [None, "", "10", "9", "B", "a", "a", "b", "é"]


def test_utf16_order(spark):
    xs = ["～", "\U0001F600"]
    assert [r.line for r in sorted_with_positions(lines(spark, xs)).orderBy("pos").collect()] == xs
    assert [r.line for r in sorted_with_positions(lines(spark, xs), utf16=True).orderBy("pos").collect()] == xs[::-1]


def test_sort_spreads_a_hot_line(spark):
    xs = ["same"] * 3000 + [str(i) for i in range(1000)]
    sorted_df = sort_lines(lines(spark, xs), partitions=8)
    sizes = [r[1] for r in sorted_df.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 3000
    got = number_sorted(sorted_df).orderBy("pos").collect()
    assert [r.line for r in got] == sorted(xs)


def test_word_count(spark):
    df = lines(spark, ["a A a,", "a", " ", "", "x  y "])
    got = {r.word: r.n for r in word_count(df).collect()}
    assert got == {"a": 2, "A": 1, "a,": 1, "": 2, "x": 1, "y": 1}


def test_word_count_independent_of_partitioning(spark):
    xs = [f"w{i % 7} w{i % 3}  x " for i in range(500)]
    one = sorted(word_count(lines(spark, xs).coalesce(1)).collect())
    many = sorted(word_count(lines(spark, xs).repartition(7)).collect())
    assert one == many


def test_text_jobs_round_trip(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in.txt")
    with open(src, "w", encoding="utf-8", newline="") as f:
        f.write("a\r\nb\rc\n\ne a")
    assert [r.line for r in read_lines(spark, src).collect()] == ["a", "b", "c", "", "e a"]
    out = os.path.join(tmp_dir, "sorted")
    run_sort(spark, src, out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = "".join(open(os.path.join(out, p), encoding="utf-8").read() for p in parts)
    assert text.split("\n")[:-1] == ["", "a", "b", "c", "e a"]
    with pytest.raises(Exception):
        run_sort(spark, src, out)
    wc = os.path.join(tmp_dir, "wc")
    run_word_count(spark, src, wc)
    pairs = sorted(r.value for r in spark.read.text(wc).collect())
    assert pairs == ["(,1)", "(a,2)", "(b,1)", "(c,1)", "(e,1)"]
    g = os.path.join(tmp_dir, "grep")
    run_grep(spark, src, "a", g)
    assert sorted(r.value for r in spark.read.text(g).collect()) == ["a", "e a"]
