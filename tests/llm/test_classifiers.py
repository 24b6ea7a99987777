"""Language, quality and rules: held-out accuracy on the given documents, counts against a plain version, odd rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lodestar.llm.language import count_phrases, document_languages, fit_phrases, identify_languages, sample_languages
from lodestar.llm.quality import document_quality, score_quality, train_subwords
from lodestar.llm.quality_rules import apply_rules, document_rules, train_rules
from lodestar.sources.tables import read_table

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "123 !"), (5, "the cat and the dog"), (5, "the cat and the dog")]


def test_languages(spark, data_root):
    found = document_languages(spark, f"{data_root}/sf0.1").join(read_table(spark, f"{data_root}/sf0.1", "documents").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    model = fit_phrases({"de": ["der Hund und die Katze"], "en": ["the dog and the cat"]})
    got = identify_languages(spark.createDataFrame(ODD, "score long, text string"), model).collect()
    assert [r["lang_pred"] for r in got] == ["und"] * 4 + ["en"] * 2 and all(0 <= r["score"] <= 1 for r in got)


def test_phrases_match_a_plain_parse():
    rng = random.Random(6)
    samples = {lang: ["".join(rng.choices(letters, k=400)), "Ä b, c!"] for lang, letters in (("x", "aab c"), ("y", "abccd "))}
    texts = ["", "q", "aqqa", "A B\n\nc ä"] + ["".join(rng.choices("aabcd q", k=rng.randrange(1, 300))) for _ in range(40)]
    model = fit_phrases(samples)

    def plain(text, sample):
        phrases, phrase = 1, ""
        for c in re.sub(r"[\W\d_]+", " ", text.lower()):
            if phrase + c in sample:
                phrase += c
            else:
                phrases, phrase = phrases + 1, c if c in sample else ""
        return phrases if text else 0

    known = [re.sub(r"[\W\d_]+", " ", "\n".join(samples[lang]).lower()) for lang in model.languages]
    assert count_phrases(texts, model).tolist() == [[plain(t, k) for k in known] for t in texts]


def test_language_samples_hold_whole_texts(spark):
    rows = [(i, f"{i} " * 50, "en") for i in range(40)] + [(99, "long " * 1000, "en"), (100, "nur lang " * 1000, "de"), (101, None, "de"), (102, "x", None)]
    texts = {t for _, t, _ in rows}
    got = sample_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), chars=1000)
    assert set(got) == {"de", "en"} and got["de"] == ["nur lang " * 1000]
    assert all(t in texts for t in got["en"]) and 1000 <= sum(map(len, got["en"])) < 2000


def test_languages_of_a_very_long_text_and_clashing_columns(spark):
    model = fit_phrases({"de": ["der Hund und die Katze"], "en": ["the dog and the cat"]})
    rows = [("the cat and the dog " * 50_000, 1, 2, 3)]
    got = identify_languages(spark.createDataFrame(rows, "text string, row long, found long, score long"), model).first()
    assert (got["row"], got["found"], got["lang_pred"]) == (1, 2, "en") and 0 < got["score"] <= 1


@pytest.mark.parametrize("job, good", [(document_quality, "score >= 0.5"), (document_rules, "quality >= 0.5")])
def test_quality_follows_the_labels(spark, data_root, job, good):
    """The classifier on rows held out from it; the rules, which learn from a sample of all labels, on every row."""
    tables = f"{data_root}/sf0.1"
    labels = read_table(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    found = job(spark, tables).join(labels, "doc_id")
    found = found.where("held_out") if "held_out" in found.columns else found
    assert found.agg(F.avg(F.expr(f"int(({good}) = (label = 1))"))).first()[0] > 0.98


def test_counts_match_a_plain_version(spark):
    rows = ODD + [(9, "a b c d e f a b c d e g\nx # |\nx # |\n\n\n é ü"), (10, "ab " * 9000)]
    model = train_rules([(b"good text here", 1), (b"bad ### text", 0)] * 8)
    for r in apply_rules(spark.createDataFrame(rows, "doc_id long, text string"), model).collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows[:60]) if windows.count(w) > 1 for k in range(5)} if len(words) < 100 else set(range(len(words)))
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r["kept"] and r["base_failed"])


def test_quality_of_odd_rows(spark):
    model = train_subwords([(b"good text here", 1), (b"bad ### text", 0)] * 4)
    got = score_quality(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert [r["score"] for r in got][:3] == [0.0] * 3 and got[4]["score"] == got[5]["score"]
    assert score_quality(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []


def test_rules_keep_columns_of_any_name(spark):
    model = train_rules([(b"good text here", 1), (b"bad ### text", 0)] * 8)
    got = apply_rules(spark.createDataFrame([("a b", 1, 2, 3, 4)], "text string, row long, found long, _found long, n_words long"), model).first()
    assert (got["row"], got["found"], got["_found"], got["n_words"]) == (1, 2, 3, 2)
