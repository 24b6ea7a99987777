"""The stored word index: lookups, phrases and how much of it they read."""

import random

import pytest

from lodestar.operators.word_index import find_phrase, find_word, read_word_index, write_word_index

# lines made up for the test
LINES = [(1, "a b a  c"), (2, "b a"), (3, ""), (4, "   "), (5, None), (6, "a b a b a"), (7, "Ünï a\tb 😀  ")]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "words")
    rng = random.Random(1)
    common = [(100 + i, " ".join(["the"] + [f"w{rng.randrange(400)}" for _ in range(20)])) for i in range(500)]
    write_word_index(spark.createDataFrame(LINES + common, "line_id long, line string"), path, folders=8, partitions=12)
    return path


def positions(df):
    return {r.line_id: r.positions for r in df.collect()}


def test_words_and_phrases(spark, index):
    assert positions(find_word(spark, index, "a")) == {1: [1, 3], 2: [2], 6: [1, 3, 5]}
    assert positions(find_word(spark, index, "")) == {1: [4], 3: [1]}
    assert positions(find_phrase(spark, index, "a b a")) == {1: [1], 6: [1, 3]}
    assert positions(find_phrase(spark, index, "a  c ")) == {1: [3]}
    assert positions(find_phrase(spark, index, "   ")) == positions(find_phrase(spark, index, "b c")) == {}


def test_lines_can_be_put_together_again(spark, index):
    lines = {}
    for r in read_word_index(spark, index).where("line_id < 100").collect():
        lines.setdefault(r.line_id, {}).update(dict.fromkeys(r.positions, r.word))
    assert {i: " ".join(words[p] for p in sorted(words)) for i, words in lines.items()} == {
        i: line.rstrip(" ") for i, line in LINES if line is not None and i != 4}


def test_a_lookup_reads_one_folder_and_a_common_word_fills_several_files(spark, index):
    every = set(read_word_index(spark, index).inputFiles())
    found = find_word(spark, index, "the")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(folder" in plan and "EqualTo(word,the)" in plan
    folder = next(f.split("folder=")[1].split("/")[0] for f in every
                  if spark.read.parquet(f).where("word = 'the'").count())
    of_word = [f for f in every if f"folder={folder}/" in f]
    assert len(of_word) < len(every) / 2
    assert sum(spark.read.parquet(f).where("word = 'the'").count() > 0 for f in of_word) > 1


def test_an_existing_folder_is_left_alone(spark, index):
    with pytest.raises(Exception, match="(?i)exist"):
        write_word_index(spark.createDataFrame(LINES, "line_id long, line string"), index)
