import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lodestar.llm.line_dedup import _stream_repeats, drop_repeated_lines

SCHEMA = "doc_id long, text string"


def brute_force(rows, min_chars=20, min_documents=3):
    """The kept text of every row, by looking at all lines of all rows."""
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    held = defaultdict(set)
    low = -(2**63)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(low if doc is None else doc)
    drop = lambda doc, line: len(key(line)) >= min_chars and len(held[key(line)]) >= min_documents and max(held[key(line)]) != (low if doc is None else doc)
    return [None if t is None else "\n".join(x for x in t.split("\n") if not drop(d, x)) for d, t in rows]


def made_rows(n, seed):
    rng = random.Random(seed)
    shared = [f"Shared line number {i} of the licence text" for i in range(12)] + ["ÉTÉ " * 5, "short", "", "  ", "x" * 19, "y" * 20]
    rows = []
    for i in range(n):
        lines = [rng.choice(shared) if rng.random() < 0.7 else f"own line {i} {rng.random()}" for _ in range(rng.randint(0, 6))]
        lines = [("\t" + x.upper() + "  ") if rng.random() < 0.2 and x.isascii() else x for x in lines]
        rows.append((rng.choice([i, i, i, i // 2, None]) if rng.random() < 0.2 else i, "\n".join(lines)))
    return rows + [(n, None), (n + 1, ""), (0, rows[0][1])]


@pytest.mark.parametrize("partitions", [1, 7])
def test_matches_brute_force(spark, partitions):
    rows = made_rows(300, 5)
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(partitions)).collect()
    want = sorted(zip((str(r[0]) for r in rows), map(str, brute_force(rows))))
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in got) == want


def test_keeps_other_columns_and_empty_tables(spark):
    line = "a line that three documents repeat"
    rows = [(i, line, "kept", i) for i in range(3)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, keep string, pos int"))
    assert sorted(map(tuple, got.collect())) == [(0, "", "kept", 0, 1), (1, "", "kept", 1, 1), (2, line, "kept", 2, 0)]
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_keys_may_span_batches_and_partitions():
    """However sorted rows are cut, drops and what the heads settle agree with the whole."""
    rng = random.Random(3)
    rows = sorted({(h, 0, d, 0, p) for h in range(12) for d in rng.sample(range(40), rng.choice([1, 2, 3, 4, 30])) for p in range(rng.randint(1, 3))},
                  key=lambda r: (r[0], -r[2], r[4]))
    docs = defaultdict(set)
    for r in rows:
        docs[r[0]].add(r[2])
    want = {(r[0], r[2], r[4]) for r in rows if len(docs[r[0]]) >= 3 and r[2] != max(docs[r[0]])}
    for trial in range(200):
        cuts = sorted(rng.sample(range(1, len(rows)), rng.randint(0, 8)))
        found = []
        for lo, hi in zip([0, *cuts], [*cuts, len(rows)]):
            size = rng.choice([1, 2, 5, 1000])
            batches = [pa.RecordBatch.from_arrays([pa.array(np.array(c, np.int64)) if i < 4 else pa.array(c, pa.int32()) for i, c in enumerate(zip(*rows[a:min(hi, a + size)]))],
                                                  names=["h1", "h2", "doc_id", "text_hash", "pos"]) for a in range(lo, hi, size)]
            found += [r for b in _stream_repeats(iter(batches), 3) for r in b.to_pylist()]
        heads = defaultdict(set)
        for r in found:
            if r["kind"] == "head":
                heads[r["h1"]].add(r["doc_id"])
        got = [(r["h1"], r["doc_id"], r["pos"]) for r in found
               if r["kind"] == "drop" or r["kind"] == "open" and len(heads[r["h1"]]) >= 3 and r["doc_id"] != max(heads[r["h1"]])]
        assert len(got) == len(set(got)) and set(got) == want


def test_digest_of_kept_text(spark):
    from pyspark.sql import functions as F
    kept = drop_repeated_lines(spark.createDataFrame([(1, "é\n")], SCHEMA)).select(F.sha2("text", 256)).first()[0]
    assert kept == hashlib.sha256("é\n".encode()).hexdigest()


def test_columns_of_any_name_stay(spark):
    line = "a line that three documents share"
    rows = [(i, line, i, "h", "k", "c") for i in (1, 2, 3)]
    docs = spark.createDataFrame(rows, SCHEMA + ", _doc long, _hash string, _keep string, _cut string")
    got = drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_dropped"]
    assert sorted(map(tuple, got.collect())) == [(i, line if i == 3 else "", i, "h", "k", "c", int(i < 3)) for i in (1, 2, 3)]
