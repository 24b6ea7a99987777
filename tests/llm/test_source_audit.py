import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lodestar.llm import common, source_audit
from lodestar.llm.source_audit import SharedTrees, compare_sources

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def brute_force(rows, min_documents=10):
    """All differences from plain counts and whole-number arithmetic."""
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t)
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
        groups[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [w for w, n in docs[lang].items() if n >= min_documents]
        of = {s: c for (l, s), c in groups.items() if l == lang}
        whole = sum(of.values(), Counter())
        share = {}
        for name, counts in [*of.items(), (None, whole)]:
            total = sum(counts[w] for w in kept)
            share[name] = {w: 1 + 10**9 * (counts[w] + 2) // (total + 2 * len(kept)) for w in kept}
        price = lambda p, q: (p - q) ** 2 // (p + q)
        for s in of:
            pairs = [(-sum(price(share[s][w], share[o][w]) for w in kept), o) for o in of if o != s]
            terms = [(-price(share[s][w], share[None][w]), w) for w in kept if of[s][w] and share[s][w] > share[None][w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, s, part, item, -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(out)


def made_rows(n, seed, sources=7):
    rng = random.Random(seed)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)] + ["Été", "ÉTÉ", "東京", "Don't", "a1b", "😀x"]
    rows = []
    for i in range(n):
        source = rng.choice([None, ""] + [f"s{k}" for k in range(sources)])
        shift = hash_of(source) % 50
        text = " ".join(words[min(int(rng.expovariate(0.02)) + shift, len(words) - 1)] for _ in range(rng.randint(0, 60)))
        rows.append((i, rng.choice([text, text.upper(), None]) if i % 9 == 0 else text, rng.choice(["en", "en", "fr", None]), source, "x", 1))
    return rows + [(n, None, "xx", "lonely", None, None), (n + 1, "too rare", "xx", "other", None, None), (n + 2, "", "yy", None, None, None)]


def hash_of(source):
    return sum(map(ord, source or ""))


@pytest.mark.parametrize("terms,sources", [(4096, 64), (16, 3)])
def test_matches_brute_force(spark, monkeypatch, terms, sources):
    monkeypatch.setattr(source_audit, "SLICE_TERMS", terms)
    monkeypatch.setattr(source_audit, "BLOCK_SOURCES", sources)
    rows = made_rows(600, 3)
    got = compare_sources(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted((r.lang, r.source, r.part, r.item, r.value, r["rank"]) for r in got.collect()) == brute_force(rows)


def test_an_empty_table_has_no_differences(spark):
    assert compare_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_are_cut_between_terms(monkeypatch):
    text = "One two-three été x".encode()
    monkeypatch.setattr(common, "PORTION", 2)
    assert [t for terms in common.runs(text, source_audit.TERM_BYTES) for t in terms] == [b"one", b"two", b"three", "été".encode(), b"x"]


def test_equal_subtrees_are_one_node():
    counts = np.array([[0, 1, 0, 1, 0, 0, 0, 0], [0, 1, 0, 1, 5, 0, 0, 1]])
    trees = SharedTrees(counts)
    assert len(trees.children[0][0]) == 3  # (0, 1), (0, 0) and (5, 0)
    x, y, times = trees.leaf_pairs(0, 1)
    got = {(int(trees.leaves[a]), int(trees.leaves[b])): int(n) for a, b, n in zip(x, y, times)}
    assert got == Counter(zip(counts[0].tolist(), counts[1].tolist()))
