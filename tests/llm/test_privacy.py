import random
import re

from lodestar.llm.privacy import KINDS, find_disclosures, sanitise

SCHEMA = "doc_id long, text string"


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def expected(text):
    """Personal data by the plain patterns, sorted by start and kind."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), kind, m.end(), m[0]) for kind, (p, ok) in enumerate(rules) for m in re.finditer(p, text or "") if ok(m[0]))


def test_patterns_match_plain_search(spark):
    """Random strings over the characters that matter, and values made up for the test."""
    rng = random.Random(4)
    parts = ["a@b.c", "é", "😀", "1.2.3.4", "256.1.1.1", "0255.00.1.9", ".", "-", "_", "+", " ", "@", "4539 1488 0343 6467", "79927398713", "+1 (555) 010-9999",
             "x.y%z@host-1.example.org", "\n", "7", "00", "(", ")"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))) for i in range(1500)]
    rows += [(-1, None), (-2, ""), (-3, "7" * 50_000), (-4, "a." * 2_000 + "@"), (-5, "a@b.c " * 3000), (0, rows[0][1])]
    got = find_disclosures(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        assert [tuple(s) for s in r["spans"] if s["kind"] < 4] == expected(texts[r["doc_id"]]), r["doc_id"]


def test_terms_that_reveal_an_entity(spark):
    """Invented names: one stands only near an address and goes, one nearly so and is generalised; common words stay."""
    rows = [(i, f"{w} asks Zorblat Quuxley at zed@host.example about {w} rain") for i, w in enumerate("abcdefghijkl")]
    rows += [(20 + i, "she asks at noon about the rain") for i in range(40)] + [(99, "ZORBLAT, but not Zorblatt")]
    out = {r["doc_id"]: r for r in sanitise(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as _t", "1 as term")).collect()}
    assert out[0]["text"] == "a asks [GENERALISED]  at [EMAIL] about a rain"
    assert out[99]["text"] == "[GENERALISED], but not Zorblatt"
    assert [KINDS[s["kind"]] for s in out[0]["spans"]] == ["generalised", "removed", "email"]
    assert out[20]["text"] == rows[12][1] and out[20]["_t"] == "x"


def test_entity_mentioned_once(spark):
    """An invented name that stands only beside an address given once goes; words used elsewhere stay."""
    rows = [(0, "she asks Quuxley at zed@host.example about the rain")] + [(i, "she asks at noon about the rain") for i in range(1, 40)]
    out = {r["doc_id"]: r["text"] for r in sanitise(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out[0] == "she asks  at [EMAIL] about the rain"
    assert out[1] == rows[1][1]


def test_no_rows(spark):
    assert find_disclosures(spark.createDataFrame([], SCHEMA)).collect() == []


def test_disclosures_keep_columns_of_any_name(spark):
    """The address is made up for the test."""
    rows = [(1, "write to ann@example.org", 5, "h", "t", "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _doc long, _hash string, _terms string, _personal string")
    got = find_disclosures(docs)
    assert got.columns == [*docs.columns, "spans"]
    row = got.first()
    assert tuple(row)[:6] == rows[0] and "ann@example.org" in [s["match"] for s in row["spans"]]
