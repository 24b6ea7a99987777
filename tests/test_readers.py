"""The tokenizer and the landing-table readers on small hand-made rows, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodestar.functions.text import host_of, line_tokens
from lodestar.sources.landing import (check_edge_lines, check_labeled_lines, check_link_lines,
                                      check_rating_lines, check_vector_lines)

TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def frame(spark, lines, ts_col):
    return spark.createDataFrame([(i, TS, x) for i, x in enumerate(lines)],
                                 f"line_id bigint, {ts_col} timestamp, line string")


@pytest.mark.parametrize("line,tokens", [
    ("a  b ", ["a", "", "b"]), (" a", ["", "a"]), ("", [""]), (" ", []), ("   ", []),
    ("a\tb", ["a\tb"]), ("x\u00a0y z", ["x\u00a0y", "z"]), (None, None)])
def test_tokenizer(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "line string").select(line_tokens("line").alias("t")).first()["t"]
    assert got == tokens


def test_edge_reader(spark):
    lines = ["# note", "", None, "1 x", "1 2", "3\t4 0.5", " 5 6", "7  8 ", "9", "99999999999999999999 1", "+3 -4"]
    c = check_edge_lines(frame(spark, lines, "exported_at")).orderBy("line_id").collect()
    status = [r["status"] for r in c]
    assert status == ["skipped", "skipped", "skipped", "rejected", "accepted", "accepted", "rejected",
                      "accepted", "rejected", "rejected", "accepted"]
    assert [(r["src"], r["dst"]) for r in c if r["status"] == "accepted"] == [(1, 2), (3, 4), (7, 8), (3, -4)]


def test_link_reader(spark):
    lines = ["a b c", "# note", " a b", "a", "a ", "", None, "a\t\tb"]
    c = check_link_lines(frame(spark, lines, "crawled_at")).orderBy("line_id").collect()
    assert [(r["status"], r["src"], r["dst"]) for r in c] == [
        ("accepted", "a", "b"), ("accepted", "#", "note"), ("accepted", "", "a"), ("rejected", None, None),
        ("rejected", None, None), ("rejected", None, None), ("rejected", None, None), ("accepted", "a", "b")]


def test_rating_reader(spark):
    lines = ["1,2,3,99", "1,2", "1.5,2,3", "u12,17,3", "userId,itemId,rating,timestamp", "", None,
             "7,8, 4.5", "7,8,2,1700000000,web", "1,2,3,,", "3000000000,1,1"]
    c = check_rating_lines(frame(spark, lines, "received_at")).orderBy("line_id").collect()
    ok = [(r["user_id"], r["item_id"], r["rating"], r["rated_at"]) for r in c if r["status"] == "accepted"]
    assert ok == [(1, 2, 3.0, dt.datetime(1970, 1, 1, 0, 1, 39)), (7, 8, 4.5, None),
                  (7, 8, 2.0, dt.datetime(2023, 11, 14, 22, 13, 20)), (1, 2, 3.0, None)]
    assert sum(r["status"] == "rejected" for r in c) == 7


def test_vector_reader(spark):
    lines = ["1 2 3 4 5 6 7 8 9 10", "1.0 2.0 3 4 5 6 7 8 9 10 ", "1  2 3 4 5 6 7 8 9 10", " 1 2 3 4 5 6 7 8 9 10",
             "1 2 3 4 5 6 7 8 9", "1 2 3 4 5 6 7 8 9 NaN", "1e3 -2.5E-1 +3 .5 5. 6 7 8 9 1e999", "", None,
             "1e3 -2.5E-1 +3 .5 5. 6 7 8 9 10"]
    c = check_vector_lines(frame(spark, lines, "measured_at")).orderBy("line_id").collect()
    assert [r["status"] for r in c] == ["accepted", "accepted"] + ["rejected"] * 7 + ["accepted"]
    assert c[-1]["features"] == [1000.0, -0.25, 3.0, 0.5, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0]


def test_labeled_reader(spark):
    lines = ["sports a b a", " x", "Sports", "news ", "", " ", None, "news  x\ty"]
    c = check_labeled_lines(frame(spark, lines, "submitted_at")).orderBy("line_id").collect()
    assert [(r["status"], r["label"], r["words"]) for r in c] == [
        ("accepted", "sports", ["a", "b", "a"]), ("accepted", "", ["x"]), ("accepted", "Sports", []),
        ("accepted", "news", []), ("accepted", "", []), ("rejected", None, None), ("rejected", None, None),
        ("accepted", "news", ["", "x\ty"])]


def test_host_of(spark):
    pages = ["http://WWW.Example.com/a?b", "https://h.example#frag", "noscheme/x", "ftp://Ü.example/", "a://"]
    got = [r[0] for r in spark.createDataFrame([(p,) for p in pages], "p string").select(host_of("p")).collect()]
    assert got == ["www.example.com", "h.example", "noscheme/x", "Ü.example", ""]


def test_file_readers(spark, tmp_dir):
    from lodestar.sources.readers import read_edges, read_labeled_text, read_links, read_ratings, read_vectors
    files = {"e.txt": "1 2\n2 3\n4 5\n5 6", "l.txt": "a b\na c\nb d", "r.txt": "1,1,5\n1,3,4\n1,5,1\n2,1,4\n2,5,5",
             "v.txt": "1.0 1.1\n2.1 2.4\n", "t.txt": "dog I love my dog\ncat Cats"}
    for name, text in files.items():
        with open(f"{tmp_dir}/{name}", "w") as f:
            f.write(text)
    assert sorted(tuple(r) for r in read_edges(spark, f"{tmp_dir}/e.txt").collect()) == [(1, 2), (2, 3), (4, 5), (5, 6)]
    assert read_links(spark, f"{tmp_dir}/l.txt").count() == 3
    assert read_ratings(spark, f"{tmp_dir}/r.txt").count() == 5
    assert [r.features for r in read_vectors(spark, f"{tmp_dir}/v.txt", dimensions=2).collect()] == [[1.0, 1.1], [2.1, 2.4]]
    assert sorted(r.label for r in read_labeled_text(spark, f"{tmp_dir}/t.txt").collect()) == ["cat", "dog"]
