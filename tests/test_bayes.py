"""The word-presence classifier on the documented pet sentences and edge cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lodestar.functions.text import line_tokens
from lodestar.operators.bayes import classify_lines, classify_units, model_rows, score_units, train
from lodestar.plans.textmodel import retrain_gate
from lodestar.sources.landing import parse_labeled_lines
from lodestar.sources.model_store import load_model, save_model, update_model

# The classifier's documented example: four labelled pet sentences, then the same sentences unlabelled.
TEST = ["Dogs are awesome, cats too. I love my dog",
        "Cats are more preferred by software developers. I never could stand cats. I have a dog",
        "My dog's name is Willy. He likes to play with my wife's cat all day long. I love dogs",
        "Cats are difficult animals, unlike dogs, really annoying, I hate them all"]
TRAIN = [f"{c} {t}" for c, t in zip(["dog", "cat", "dog", "cat"], TEST)]
# Log scores of each sentence under (cat, dog), to 6 decimals.
EXPECTED_SCORES = [(-55.955189, -4.158883), (-8.317766, -111.910379), (-157.268934, -11.090355),
                   (-6.238325, -84.279358)]


def docs(spark, xs, parts=1):
    raw = spark.createDataFrame([(i, None, x) for i, x in enumerate(xs)], "line_id bigint, submitted_at timestamp, line string")
    return parse_labeled_lines(raw.repartition(parts))


def predict(spark, model, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "line_id bigint, line string")
    return [r.prediction for r in classify_lines(df, model, "line", "line_id").orderBy("line_id").collect()]


def brute_scores(train_lines, line):
    classes = {}
    for t in train_lines:
        toks = t.rstrip(" ").split(" ")
        classes.setdefault(toks[0], []).append(set(toks[1:]))
    words = set(line.rstrip(" ").split(" ")) if line.strip(" ") else set()
    out = {}
    for c, ds in classes.items():
        out[c] = sum(math.log(sum(w in d for d in ds) / len(ds)) if any(w in d for d in ds) else math.log(1e-4)
                     for w in words)
    return out


def test_pet_sentences(spark):
    model = train(docs(spark, TRAIN))
    assert predict(spark, model, TEST) == ["dog", "cat", "dog", "cat"]
    units = spark.createDataFrame([(i, x) for i, x in enumerate(TEST)], "unit bigint, line string") \
        .select("unit", line_tokens("line").alias("tokens"))
    got = {(r.unit, r.label): r.log_score for r in score_units(units, model).collect()}
    for i, x in enumerate(TEST):
        for c, v in brute_scores(TRAIN, x).items():
            assert got[(i, c)] == pytest.approx(v, abs=1e-9)
    for i, (cat, dog) in enumerate(EXPECTED_SCORES):
        assert (round(got[(i, "cat")], 6), round(got[(i, "dog")], 6)) == (cat, dog)
    terms = model.terms.groupBy("label").count().collect()
    assert sorted((r.label, r["count"]) for r in terms) == [("cat", 24), ("dog", 25)]


def test_counts_merge_across_partitions(spark):
    model = train(docs(spark, ["x w"] * 4, parts=2))
    assert [r.p for r in model.terms.collect()] == [1.0]


def test_presence_not_frequency(spark):
    model = train(docs(spark, ["x w w w", "x v"]))
    assert {r.word: r.p for r in model.terms.collect()} == {"w": 0.5, "v": 0.5}


def test_no_prior_and_tie_break(spark):
    model = train(docs(spark, ["a w"] + ["b w"] * 9))
    assert predict(spark, model, ["w"]) == ["a"]


def test_underflow_is_avoided(spark):
    model = train(docs(spark, ["a u", "b v"]))
    line = "v " + " ".join(f"z{i}" for i in range(100))
    assert predict(spark, model, [line]) == ["b"]


def test_class_without_words(spark):
    model = train(docs(spark, ["a", "b v"]))
    assert predict(spark, model, ["z", "v", None, "   "]) == ["a", "b", None, "a"]
    rows = sorted((r.label, r.word, r.n_docs, r.p) for r in model_rows(model).collect())
    assert rows == [("a", None, 1, None), ("b", "v", 1, 1.0)]


def test_empty_model(spark):
    model = train(docs(spark, []))
    assert predict(spark, model, ["anything"]) == ["default"]


def test_gap_class_is_found(spark):
    # Made-up classes where the smallest unmatched class sits between matched ones.
    model = train(docs(spark, ["a x", "b y", "c x", "d q", "e x"]))
    units = spark.createDataFrame([(0, "x q")], "unit bigint, line string").select("unit", line_tokens("line").alias("tokens"))
    scores = {r.label: round(r.log_score, 6) for r in score_units(units, model).collect()}
    top = max(scores.values())
    expected = min(c for c, v in scores.items() if v == top)
    assert predict(spark, model, ["x q"]) == [expected]


def test_model_store_and_update(spark, tmp_dir):
    path = f"{tmp_dir}/model"
    first, later = TRAIN[:2], TRAIN[2:] + ["bird tweet"]
    save_model(spark, train(docs(spark, first)), path)
    with pytest.raises(FileExistsError):
        save_model(spark, train(docs(spark, first)), path)
    update_model(spark, path, docs(spark, later), "later")
    updated = update_model(spark, path, docs(spark, later), "later")
    full = train(docs(spark, TRAIN + ["bird tweet"]))

    def key(m):
        return sorted((r.label, r.word, r.doc_freq, r.p) for r in m.terms.collect())

    assert key(updated) == key(full)
    assert key(load_model(spark, path)) == key(full)


@pytest.mark.parametrize("newer,switched", [(["dog woof"] * 4, True), (["cat woof"] * 3 + ["dog bark"], False)])
def test_retrained_model_is_served_only_if_no_worse(spark, tmp_dir, newer, switched):
    """The test lines say that dogs woof; one of the two newer training sets says that cats do."""
    january, may, june = dt.datetime(2026, 1, 1), dt.datetime(2026, 5, 1), dt.datetime(2026, 6, 10)
    rows = [(1, january, "cat miaow"), (2, january, "dog woof")] + [(3 + n, may, line) for n, line in enumerate(newer)]
    rows += [(10 + n, june, "dog woof") for n in range(2)] + [(20, june, "DOG woof"), (21, june, None)]
    path, served = f"{tmp_dir}/labeled.parquet", f"{tmp_dir}/served"
    df = spark.createDataFrame(rows, "line_id long, submitted_at timestamp, line string")
    df.write.parquet(path)
    save_model(spark, train(parse_labeled_lines(df.filter("line_id < 3"))), served)
    reader = load_model(spark, served)
    before = reader.terms.collect()
    got = retrain_gate(spark, path, served, f"{tmp_dir}/candidate", dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)).collect()
    assert [tuple(r) for r in got] == [("served", 2, 3, 2, not switched), ("candidate", 6, 3, 2 if switched else 0, switched)]
    assert reader.terms.collect() == before  # a model in use is not touched by the switch
    now = load_model(spark, served)
    kept = load_model(spark, f"{tmp_dir}/candidate") if switched else reader
    assert sorted(map(tuple, now.terms.collect())) == sorted(map(tuple, kept.terms.collect()))
    assert sorted(map(tuple, now.classes.collect())) == sorted(map(tuple, kept.classes.collect()))


def test_model_is_read_from_one_version(spark, tmp_dir, monkeypatch):
    """A version committed while a model is being loaded does not mix with the one before it."""
    from lodestar.sources import model_store, versioned
    old, new = (train(parse_labeled_lines(spark.createDataFrame([(1, t)], "line_id long, line string"))) for t in ("a x", "b y"))
    save_model(spark, old, f"{tmp_dir}/served")
    save_model(spark, new, f"{tmp_dir}/candidate")
    find = versioned.latest_version

    def find_then_switch(session, path):
        version = find(session, path)
        monkeypatch.setattr(versioned, "latest_version", find)
        model_store.put_into_service(session, f"{tmp_dir}/candidate", path)
        return version

    monkeypatch.setattr(versioned, "latest_version", find_then_switch)
    during, after = load_model(spark, f"{tmp_dir}/served"), load_model(spark, f"{tmp_dir}/served")
    assert [(m.classes.first().label, m.terms.first().label) for m in (during, after)] == [("a", "a"), ("b", "b")]


def shuffled_rows(plan):
    """Rows written to shuffles by a plan that has run."""
    name = plan.nodeName()
    inner = plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan() if name.endswith("QueryStage") else None
    if inner is not None:
        return shuffled_rows(inner)
    own = plan.metrics().get("shuffleRecordsWritten")
    below = plan.children()
    return (own.get().value() if own.isDefined() else 0) + sum(shuffled_rows(below.apply(i)) for i in range(below.size()))


def test_words_that_all_classes_know_are_not_shuffled_for_every_text(spark):
    words = [f"w{i:02}" for i in range(20)]
    model = train(spark.createDataFrame([(f"class{c:02}", words + [f"only{c:02}"]) for c in range(20)], "label string, words array<string>"))
    texts = [(n, [words[(n + i) % 20] for i in range(10)] + [f"only{n % 20:02}"]) for n in range(2000)]
    found = classify_units(spark.createDataFrame(texts, "unit long, tokens array<string>"), model)
    assert {r.unit: r.prediction for r in found.collect()} == {n: f"class{n % 20:02}" for n in range(2000)}
    assert shuffled_rows(found._jdf.queryExecution().executedPlan()) < 5 * len(texts)
