import random
import re
from collections import Counter

import pytest

from lodestar.llm import spelling
from lodestar.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, word string, n long"


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts):
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t)
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    found = {}
    for w, n in words.items():
        others = sorted((-words[o], o) for o in words if near(w, o))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        found[w] = form, n, len(others), words[form] if form else None

    def root(w):
        return root(found[w][0]) if found[w][0] else w
    return sorted((w, form or "", root(w), *rest[:2], rest[2] or 0) for w, (form, *rest) in found.items())


def made_texts(seed, n=400):
    """Words made up for the test, many of them misspelt."""
    rng = random.Random(seed)
    base = ["".join(rng.choice("abcé") for _ in range(rng.randint(5, 9))) for _ in range(60)] + ["a" * 40, "aaaaa", "aaaaaa", "ABBEY", "ÉTUDES"]

    def slip(w):
        i, kind = rng.randrange(len(w)), rng.random()
        return w[:i] + w[i + 1:] if kind < 0.3 else w[:i] + rng.choice("abÿ") + w[i + (kind < 0.6):]
    words = [w for w in base for _ in range(rng.randint(1, 60))]
    words += [x for w in rng.choices(base, k=200) for x in [slip(w)] * rng.randint(1, 8)]
    words += [x for w in rng.choices(base, k=80) for x in [slip(slip(w))] * 3]
    rng.shuffle(words)
    return [rng.choice([" ", "-", "\n", " 東 "]).join(words[i::n]) for i in range(n)] + [None, "", "12 ..."]


@pytest.mark.parametrize("tile", [2048, 8])
def test_matches_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    texts = made_texts(4)
    got = spelling_variants(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3))
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in got.collect()) == brute_force(texts)


def test_an_empty_table_has_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
