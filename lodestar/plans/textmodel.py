"""Jobs of the word-presence text classifier: parse, train, save, classify and evaluate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.text import line_tokens
from lodestar.operators.bayes import (TextModel, class_term_counts, classify_lines, classify_units,
                                      model_rows, score_units, train)
from lodestar.operators.topk import top_k_per_group
from lodestar.plans.corpus import distinct_lines
from lodestar.plans.sql import duck_tokens
from lodestar.session import cut_lineage, new_work_dir
from lodestar.sources.landing import check_labeled_lines, parse_labeled_lines, quarantine
from lodestar.sources.model_store import applied_batches, load_model, put_into_service, save_model, update_model
from lodestar.sources.tables import read_table, table_path
from lodestar.sources.text_io import read_lines, write_lines

TOP_TERMS = 20
UPDATE_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
#: Labelled lines from here on test a retrained model.
GATE_CUTOFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
# Natural-log score below which exp() of it is 0.0 in double precision (log of the smallest subnormal).
UNDERFLOW_LOG = -744.440072


def labeled_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_labeled_lines(read_table(spark, tables_dir, "labeled_lines"))


def parse_labeled_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, label, words) for every readable labelled line; rejects go to quarantine."""
    checked = check_labeled_lines(read_table(spark, tables_dir, "labeled_lines"))
    quarantine(checked, new_work_dir(spark, "labeled-rejects"))
    return checked.filter(F.col("status") == "accepted").select("line_id", "label", "words")


PARSED_DOCS_SQL = (f"SELECT line_id, t[1] AS label, t[2:] AS words FROM (SELECT line_id, {duck_tokens()} AS t "
                   "FROM labeled_lines WHERE line IS NOT NULL) WHERE len(t) > 0")
PARSE_LABELED_LINES_SQL = PARSED_DOCS_SQL


def class_term_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: document count and, per word, the documents containing it."""
    classes, terms = class_term_counts(labeled_docs(spark, tables_dir))
    return (classes.join(terms, "label", "left")
            .select("label", "word", F.coalesce("doc_freq", F.lit(0)).cast("bigint").alias("doc_freq"), "n_docs"))


_MODEL_CTES = (f"docs AS ({PARSED_DOCS_SQL}), classes AS (SELECT label, count(*)::BIGINT AS n_docs FROM docs "
               "GROUP BY label), terms AS (SELECT label, word, count(*)::BIGINT AS doc_freq FROM (SELECT DISTINCT "
               "line_id, label, unnest(words) AS word FROM docs) GROUP BY label, word), model AS (SELECT t.label, "
               "t.word, t.doc_freq, c.n_docs, t.doc_freq / c.n_docs AS p FROM terms t JOIN classes c USING (label))")
CLASS_TERM_COUNTS_SQL = (f"WITH {_MODEL_CTES} SELECT c.label, t.word, coalesce(t.doc_freq, 0)::BIGINT AS doc_freq, "
                         "c.n_docs FROM classes c LEFT JOIN terms t USING (label)")


def run_train(spark: SparkSession, input_path: str, model_path: str, partitions: int | None = None) -> TextModel:
    """Train from labelled lines at ``input_path`` and save the model; rejects go beside it."""
    checked = check_labeled_lines(read_lines(spark, input_path, partitions))
    quarantine(checked, model_path.rstrip("/") + ".rejects")
    model = train(checked.filter(F.col("status") == "accepted"))
    save_model(spark, model, model_path)
    return load_model(spark, model_path)


def nb_train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trained model's (label, word, p) rows, after saving it."""
    model = run_train(spark, table_path(tables_dir, "labeled_lines"), new_work_dir(spark, "nb-model"))
    return model.terms.select("label", "word", "p")


NB_TRAIN_SQL = f"WITH {_MODEL_CTES} SELECT label, word, p FROM model"


def run_classify(spark: SparkSession, input_path: str, model_path: str, output_path: str,
                 partitions: int | None = None) -> DataFrame:
    """Classify every line at ``input_path`` and write ``prediction line`` text lines.

    The classified rows are materialised once, so the text output and the
    returned rows come from one classification instead of two.
    """
    lines = read_lines(spark, input_path, partitions)
    id_col = "line_id" if "line_id" in lines.columns else None
    out = cut_lineage(classify_lines(lines, load_model(spark, model_path), "line", id_col))
    write_lines(out, output_path, "prediction", "line")
    return out


def train_and_save(spark: SparkSession, tables_dir: str) -> str:
    """Train on all labelled lines and save the model in a new folder; returns its path."""
    path = new_work_dir(spark, "nb-model")
    run_train(spark, table_path(tables_dir, "labeled_lines"), path)
    return path


def nb_classify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus row with the class the saved model predicts for its line."""
    model_path = train_and_save(spark, tables_dir)
    out = run_classify(spark, table_path(tables_dir, "corpus_lines"), model_path, new_work_dir(spark, "classified"))
    return out.select("line_id", "line", "prediction")


def corpus_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scoring unit per corpus line id with a non-null line."""
    lines = distinct_lines(read_table(spark, tables_dir, "corpus_lines")).filter(F.col("line").isNotNull())
    return lines.select(F.col("line_id").alias("unit"), line_tokens("line").alias("tokens"))


def nb_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, label, log_score) for every corpus line under every class of the model."""
    model = train(labeled_docs(spark, tables_dir))
    return score_units(corpus_units(spark, tables_dir), model).withColumnRenamed("unit", "line_id")


_SCORES_CTES = (f"{_MODEL_CTES}, lines AS (SELECT DISTINCT line_id, line FROM corpus_lines WHERE line IS NOT NULL), "
                f"toks AS (SELECT DISTINCT line_id, unnest({duck_tokens()}) AS word FROM lines), "
                "scores AS (SELECT l.line_id, c.label, coalesce(sum(CASE WHEN t.line_id IS NULL THEN 0 ELSE "
                "ln(coalesce(m.p, 0.0001)) END), 0) AS log_score FROM lines l CROSS JOIN classes c LEFT JOIN toks t "
                "ON t.line_id = l.line_id LEFT JOIN model m ON m.label = c.label AND m.word = t.word "
                "GROUP BY l.line_id, c.label)")
NB_SCORES_SQL = f"WITH {_SCORES_CTES} SELECT line_id, label, log_score FROM scores"


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, label, prediction) for the held-out fifth (line_id % 5 = 0), trained on the rest."""
    docs = labeled_docs(spark, tables_dir)
    test = docs.filter(F.pmod("line_id", F.lit(5)) == 0)
    model = train(docs.filter(F.pmod("line_id", F.lit(5)) != 0))
    preds = classify_units(test.select(F.col("line_id").alias("unit"), F.col("words").alias("tokens")), model)
    return test.join(preds.withColumnRenamed("unit", "line_id"), "line_id").select("line_id", "label", "prediction")


def nb_holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per true class of the held-out lines: test count, correct predictions and accuracy."""
    p = holdout_predictions(spark, tables_dir)
    return (p.groupBy("label").agg(F.count(F.lit(1)).alias("n_test"),
                                   F.count(F.when(F.col("label") == F.col("prediction"), 1)).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n_test")))


def nb_holdout_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, prediction, n) over the held-out lines."""
    return holdout_predictions(spark, tables_dir).groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


_HOLDOUT_CTES = (
    f"docs AS ({PARSED_DOCS_SQL}), train AS (SELECT * FROM docs WHERE line_id % 5 <> 0), "
    "test AS (SELECT * FROM docs WHERE line_id % 5 = 0), "
    "classes AS (SELECT label, count(*) AS n_docs FROM train GROUP BY label), "
    "terms AS (SELECT label, word, count(*) AS doc_freq FROM (SELECT DISTINCT line_id, label, unnest(words) AS word "
    "FROM train) GROUP BY label, word), model AS (SELECT t.label, t.word, t.doc_freq / c.n_docs AS p FROM terms t "
    "JOIN classes c USING (label)), toks AS (SELECT DISTINCT line_id, unnest(words) AS word FROM test), "
    "scores AS (SELECT d.line_id, c.label, coalesce(sum(CASE WHEN t.line_id IS NULL THEN 0 ELSE "
    "ln(coalesce(m.p, 0.0001)) END), 0) AS score FROM test d CROSS JOIN classes c LEFT JOIN toks t "
    "ON t.line_id = d.line_id LEFT JOIN model m ON m.label = c.label AND m.word = t.word GROUP BY d.line_id, c.label), "
    "best AS (SELECT line_id, label AS prediction FROM scores QUALIFY row_number() OVER (PARTITION BY line_id "
    "ORDER BY round(score, 6) DESC, label) = 1), "
    "preds AS (SELECT d.line_id, d.label, coalesce(b.prediction, 'default') AS prediction FROM test d "
    "LEFT JOIN best b USING (line_id))")
NB_HOLDOUT_ACCURACY_SQL = (f"WITH {_HOLDOUT_CTES} SELECT label, count(*)::BIGINT AS n_test, "
                           "(count(*) FILTER (WHERE label = prediction))::BIGINT AS n_correct, "
                           "(count(*) FILTER (WHERE label = prediction)) / count(*) AS accuracy FROM preds GROUP BY label")
NB_HOLDOUT_CONFUSION_SQL = (f"WITH {_HOLDOUT_CTES} SELECT label, prediction, count(*)::BIGINT AS n FROM preds "
                            "GROUP BY label, prediction")


def nb_top_terms(spark: SparkSession, tables_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """Per class, its ``k`` words of highest ``p`` (ties by word)."""
    model = train(labeled_docs(spark, tables_dir))
    top = top_k_per_group(model.terms, ["label"], [F.col("p").desc(), F.col("word").asc()], k, pos_col="rank",
                          split_by=F.col("word"))
    return top.select("label", F.col("rank").cast("int").alias("rank"), "word", "p")


NB_TOP_TERMS_SQL = (f"WITH {_MODEL_CTES} SELECT label, row_number() OVER (PARTITION BY label ORDER BY p DESC, word)"
                    f"::INT AS rank, word, p FROM model QUALIFY rank <= {TOP_TERMS}")


def classified_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = train(labeled_docs(spark, tables_dir))
    return classify_lines(read_table(spark, tables_dir, "corpus_lines"), model, "line", "line_id")


def nb_predicted_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, prediction, n_lines): how predicted classes spread over the corpus files."""
    return classified_corpus(spark, tables_dir).groupBy("path", "prediction").agg(F.count(F.lit(1)).alias("n_lines"))


def nb_underflow_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose plain probability product would underflow to 0 for every / some class."""
    scores = nb_scores(spark, tables_dir)
    per_line = scores.groupBy("line_id").agg(F.max("log_score").alias("hi"), F.min("log_score").alias("lo"))
    return per_line.agg(F.count(F.lit(1)).alias("n_lines"),
                        F.count(F.when(F.col("hi") < UNDERFLOW_LOG, 1)).alias("n_all_underflow"),
                        F.count(F.when(F.col("lo") < UNDERFLOW_LOG, 1)).alias("n_some_underflow"))


NB_UNDERFLOW_AUDIT_SQL = (f"WITH {_SCORES_CTES}, per AS (SELECT line_id, max(log_score) AS hi, min(log_score) AS lo "
                          "FROM scores GROUP BY line_id) SELECT count(*)::BIGINT AS n_lines, "
                          f"(count(*) FILTER (WHERE hi < {UNDERFLOW_LOG}))::BIGINT AS n_all_underflow, "
                          f"(count(*) FILTER (WHERE lo < {UNDERFLOW_LOG}))::BIGINT AS n_some_underflow FROM per")


def class_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, word, n): word occurrences per class, repeats within a line included."""
    docs = labeled_docs(spark, tables_dir)
    return (docs.select("label", F.explode("words").alias("word"))
            .groupBy("label", "word").agg(F.count(F.lit(1)).alias("n")))


CLASS_WORD_COUNT_SQL = (f"WITH docs AS ({PARSED_DOCS_SQL}) SELECT label, word, count(*)::BIGINT AS n FROM "
                        "(SELECT label, unnest(words) AS word FROM docs) GROUP BY label, word")


def nb_model_update(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = UPDATE_CUTOFF) -> DataFrame:
    """Train on lines before ``cutoff``, save, then fold in the later lines (twice, to show it is idempotent)."""
    raw = read_table(spark, tables_dir, "labeled_lines")
    ts = F.lit(cutoff)
    path = new_work_dir(spark, "nb-model-update")
    save_model(spark, train(parse_labeled_lines(raw.filter(F.col("submitted_at") < ts))), path,
               batch_id=f"submitted_at<{cutoff.isoformat()}")
    later = parse_labeled_lines(raw.filter(F.col("submitted_at") >= ts))
    batch = f"submitted_at>={cutoff.isoformat()}"
    update_model(spark, path, later, batch)
    model = update_model(spark, path, later, batch)
    return model.terms.select("label", "word", "p")


def nb_model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model after saving it to a new folder and loading it back."""
    path = new_work_dir(spark, "nb-model-roundtrip")
    save_model(spark, train(labeled_docs(spark, tables_dir)), path)
    return model_rows(load_model(spark, path))


NB_MODEL_ROUNDTRIP_SQL = (f"WITH {_MODEL_CTES} SELECT c.label, t.word, c.n_docs, t.doc_freq / c.n_docs AS p "
                          "FROM classes c LEFT JOIN terms t USING (label)")


_CLASSIFIED_CTES = (f"{_SCORES_CTES}, best AS (SELECT line_id, label AS prediction FROM scores QUALIFY row_number() "
                    "OVER (PARTITION BY line_id ORDER BY round(log_score, 6) DESC, label) = 1), classified AS ("
                    "SELECT c.line_id, c.path, c.line, CASE WHEN c.line IS NULL THEN NULL ELSE coalesce(b.prediction, "
                    "'default') END AS prediction FROM corpus_lines c LEFT JOIN best b ON b.line_id = c.line_id)")
NB_CLASSIFY_SQL = f"WITH {_CLASSIFIED_CTES} SELECT line_id, line, prediction FROM classified"
NB_PREDICTED_MIX_SQL = (f"WITH {_CLASSIFIED_CTES} SELECT path, prediction, count(*)::BIGINT AS n_lines FROM classified "
                        "GROUP BY path, prediction")
NB_MODEL_UPDATE_SQL = NB_TRAIN_SQL


# ---- comparing two saved models --------------------------------------------------------

def compare_models(spark: SparkSession, before_path: str, after_path: str) -> DataFrame:
    """Two saved models side by side: (label, word, docs_before, docs_after, p_before, p_after).

    One row per class and word that either model has; values of a model that lacks the class or the
    word are null.  A class without words in both gives one row with a null word.
    """
    before, after = load_model(spark, before_path), load_model(spark, after_path)
    classes = (before.classes.select("label", F.col("n_docs").alias("docs_before"))
               .join(after.classes.select("label", F.col("n_docs").alias("docs_after")), "label", "full_outer"))
    terms = (before.terms.select("label", "word", F.col("p").alias("p_before"))
             .join(after.terms.select("label", "word", F.col("p").alias("p_after")), ["label", "word"], "full_outer"))
    return classes.join(terms, "label", "left").select("label", "word", "docs_before", "docs_after", "p_before", "p_after")


def nb_model_compare(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = UPDATE_CUTOFF) -> DataFrame:
    """Compares the model of the lines submitted before ``cutoff`` with that of all lines."""
    docs = labeled_docs(spark, tables_dir)
    paths = new_work_dir(spark, "nb-before"), new_work_dir(spark, "nb-after")
    for path, some in zip(paths, (docs.filter(F.col("submitted_at") < F.lit(cutoff)), docs)):
        save_model(spark, train(some), path)
    return compare_models(spark, *paths)


def _saved_model_sql(name: str, condition: str) -> str:
    docs = PARSED_DOCS_SQL.replace("WHERE line IS NOT NULL", f"WHERE line IS NOT NULL AND {condition}")
    return (f"{name}_docs AS ({docs}), {name}_classes AS (SELECT label, count(*)::BIGINT AS n FROM {name}_docs GROUP BY label), "
            f"{name} AS (SELECT label, word, count(*) / any_value(n) AS p FROM (SELECT DISTINCT line_id, label, unnest(words) AS word "
            f"FROM {name}_docs) JOIN {name}_classes USING (label) GROUP BY label, word)")


_BEFORE = "submitted_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'"
NB_MODEL_COMPARE_SQL = (
    f"WITH {_saved_model_sql('older', _BEFORE)}, "
    f"{_saved_model_sql('newer', 'true')}, terms AS (SELECT label, word, older.p AS p_before, newer.p AS p_after "
    "FROM older FULL JOIN newer USING (label, word)) "
    "SELECT label, word, o.n AS docs_before, w.n AS docs_after, p_before, p_after "
    "FROM older_classes o FULL JOIN newer_classes w USING (label) LEFT JOIN terms USING (label)")


# ---- retraining behind a gate ----------------------------------------------------------

def count_correct(docs: DataFrame, model: TextModel) -> int:
    """How many of ``docs`` (label, words) get exactly their own label from their words.  Each distinct text is classified once."""
    text = F.struct(F.xxhash64("words"), F.xxhash64(F.lit("#"), "words"), F.size("words"))
    keyed = docs.select(text.alias("unit"), "label", "words")
    units = keyed.groupBy("unit").agg(F.first("words").alias("tokens"))
    own = keyed.groupBy("unit", "label").agg(F.count(F.lit(1)).alias("n"))
    right = own.join(classify_units(units, model), "unit").filter(F.col("label") == F.col("prediction"))
    return right.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def retrain_gate(spark: SparkSession, input_path: str, served_path: str, candidate_path: str, test_from: dt.datetime,
                 partitions: int | None = None) -> DataFrame:
    """Train a candidate on the labelled lines before ``test_from`` and serve it if it does no worse on the later ones.

    The served model is loaded from ``served_path``; the candidate is saved at ``candidate_path`` and, if at
    least as many test lines are right with it, takes the served model's place as a whole.  Returns one row
    for each of the two: model, n_train, n_test, n_correct, in_service.
    """
    checked = check_labeled_lines(read_lines(spark, input_path, partitions))
    quarantine(checked, candidate_path.rstrip("/") + ".rejects")
    docs = cut_lineage(checked.filter(F.col("status") == "accepted").select("submitted_at", "label", "words"))
    test = docs.filter(F.col("submitted_at") >= F.lit(test_from))
    name = f"candidate {candidate_path}"
    save_model(spark, train(docs.filter(F.col("submitted_at") < F.lit(test_from))), candidate_path, batch_id=name)
    n_test, found = test.count(), []
    for path in (served_path, candidate_path):
        model = load_model(spark, path)
        n_train = model.classes.agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
        found.append((n_train, n_test, count_correct(test, model)))
    if found[1][2] >= found[0][2]:
        put_into_service(spark, candidate_path, served_path)
    switched = name in applied_batches(spark, served_path)  # what the folder of the served model now says
    return spark.createDataFrame([("served", *found[0], not switched), ("candidate", *found[1], switched)],
                                 "model string, n_train bigint, n_test bigint, n_correct bigint, in_service boolean")


def nb_retrain_gate_job(spark: SparkSession, tables_dir: str, served_until: dt.datetime = UPDATE_CUTOFF,
                        test_from: dt.datetime = GATE_CUTOFF) -> DataFrame:
    """Serves the model of the lines before ``served_until``, then offers it one trained on all lines before ``test_from``."""
    served = new_work_dir(spark, "nb-served")
    save_model(spark, train(labeled_docs(spark, tables_dir).filter(F.col("submitted_at") < F.lit(served_until))), served)
    return retrain_gate(spark, table_path(tables_dir, "labeled_lines"), served, new_work_dir(spark, "nb-candidate"), test_from)


def _gate_sql(name: str, until: str) -> str:
    """Training lines and right predictions of the model of the lines submitted before ``until``."""
    return (f"{name}_docs AS (SELECT * FROM docs WHERE submitted_at < TIMESTAMPTZ '{until} 00:00:00+00'), "
            f"{name}_classes AS (SELECT label, count(*) AS n FROM {name}_docs GROUP BY label), "
            f"{name}_terms AS (SELECT label, word, count(*) / any_value(n) AS p FROM (SELECT DISTINCT id, label, unnest(words) "
            f"AS word FROM {name}_docs) JOIN {name}_classes USING (label) GROUP BY label, word), "
            f"{name}_best AS (SELECT d.id, d.label, c.label AS prediction FROM test d CROSS JOIN {name}_classes c LEFT JOIN "
            f"test_words w ON w.id = d.id LEFT JOIN {name}_terms m ON m.label = c.label AND m.word = w.word GROUP BY d.id, d.label, c.label "
            "QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY round(coalesce(sum(CASE WHEN w.id IS NOT NULL THEN "
            "ln(coalesce(m.p, 0.0001)) END), 0), 6) DESC, c.label) = 1), "
            f"{name} AS (SELECT (SELECT count(*) FROM {name}_docs)::BIGINT AS n_train, (SELECT count(*) FROM test)::BIGINT AS n_test, "
            f"(SELECT count(*) FROM {name}_best WHERE label = prediction)::BIGINT AS n_correct)")


NB_RETRAIN_GATE_SQL = (
    "WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS id, submitted_at, t[1] AS label, t[2:] AS words FROM "
    f"(SELECT submitted_at, {duck_tokens()} AS t FROM labeled_lines WHERE line IS NOT NULL) WHERE len(t) > 0), "
    "test AS (SELECT * FROM docs WHERE submitted_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'), "
    "test_words AS (SELECT DISTINCT id, unnest(words) AS word FROM test), "
    f"{_gate_sql('served', '2026-04-01')}, {_gate_sql('candidate', '2026-06-01')} "
    "SELECT 'served' AS model, s.*, s.n_correct > c.n_correct AS in_service FROM served s, candidate c "
    "UNION ALL SELECT 'candidate', c.*, c.n_correct >= s.n_correct FROM served s, candidate c")
