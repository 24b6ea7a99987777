import random
from collections import defaultdict

import pytest

from lodestar.llm import shingle_join
from lodestar.llm.shingle_join import near_duplicates

SCHEMA = "doc_id long, text string"


def brute_force(rows, words=5, percent=80):
    """Shingle count and smallest reachable doc_id of each row, comparing every pair of texts."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text in rows:
        w = [x for x in (text or "").translate(lower).replace("\n", " ").replace("\t", " ").split(" ") if x]
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                group[root(i)] = root(j)
    members = defaultdict(list)
    for i, (doc, _) in enumerate(rows):
        members[root(i)].append(doc)
    return [(doc, len(s), min(members[root(i)])) for i, ((doc, _), s) in enumerate(zip(rows, sets))]


def made_rows(seed, families, copies, sizes):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 6)))
    passage = [word() for _ in range(55)]
    rows = []
    for _ in range(families):
        base = [word() for _ in range(rng.choice(sizes))]
        for _ in range(rng.choice(copies)):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4, len(base) // 40])):
                text[rng.randrange(len(text))] = word()
            if rng.random() < 0.3:
                text = passage + text
            rows.append(" ".join(w.upper() if rng.random() < 0.1 else w for w in text))
    rng.shuffle(rows)
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


def test_matches_brute_force(spark):
    rows = made_rows(1, 60, [1, 2, 5, 9], [1, 3, 4, 5, 6, 8, 12, 30, 80, 300, 900])
    rows += [(9000, None), (9001, ""), (9002, " \n\t"), (9003, "One two"), (9004, "one  TWO\n"), (9005, "É one"), (9006, "é one")]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(rows))


@pytest.mark.parametrize("tile", [1024, 9])
def test_large_group_of_edited_copies(spark, monkeypatch, tile):
    """With few sets allowed on a key, most keys are common; with small tiles, clusters are compared block by block."""
    monkeypatch.setattr(shingle_join, "COMMON", 4)
    monkeypatch.setattr(shingle_join, "TILE_SETS", tile)
    rows = made_rows(2, 4, [40], [60, 150])
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(rows))


def test_repeated_ids_other_columns_and_no_rows(spark):
    rows = [(1, "a b c d e f", "x", 0), (1, "u v w x y z", "y", 0), (2, "u v w x y z", "z", 1), (None, "a b c d e f", "n", 1), (None, "alone", "n", 1)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, key string, up int")).collect()
    assert sorted(map(str, map(tuple, got))) == ["(1, 2, 1)", "(1, 2, 1)", "(2, 2, 1)", "(None, 1, None)", "(None, 2, 1)"]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_filter_keeps_every_wanted_row(spark, monkeypatch):
    """However few bits the filter has, it only lets more rows pass."""
    rows = spark.range(2000).selectExpr("if(id = 7, null, id) as id", "id as row")
    wanted = rows.where("row % 10 = 7").select("id")
    for bits, most in ((1 << 25, 210), (64, 2000)):
        monkeypatch.setattr(shingle_join, "FILTER_BITS", bits)
        kept = shingle_join._likely_among(rows.select("id"), wanted, "id").collect()
        assert {r["id"] for r in wanted.collect()} <= {r["id"] for r in kept}
        assert 200 <= len(kept) <= most
