"""The word-presence text classifier: training statistics, scores and predictions.

The model is two tables: ``classes(label, n_docs)`` and
``terms(label, word, doc_freq, p)`` where ``p = doc_freq / n_docs`` is the share
of the class's documents that contain the word at least once (no smoothing).
A document's score for a class is the sum, over its *distinct* words, of
``ln p`` - or ``ln 1e-4`` when the class has never seen the word.  There is no
class prior.  Scores are compared rounded to 6 decimals and ties go to the
smallest label, so the result does not depend on partitioning.

Everything is a join or an aggregation keyed by word, class or part of the documents: the
vocabulary is never collected, and a document is never paired with every
class unless the caller asks for all scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from lodestar.functions.text import line_tokens
from lodestar.session import count_at_most

# Probability a class gives to a word it has never seen, and its logarithm.
UNSEEN_P = 1e-4
LN_UNSEEN = math.log(UNSEEN_P)
# Prediction when the model has no classes at all.
DEFAULT_LABEL = "default"
# Class labels are broadcast to every task; a model with more classes is refused.
MAX_CLASSES = 100_000
# Texts, and pairs of a text and a class, that a task scores at a time.
TEXTS_AT_ONCE, SCORES_AT_ONCE = 4096, 1 << 22


@dataclass
class TextModel:
    classes: DataFrame  # label, n_docs
    terms: DataFrame    # label, word, doc_freq, p


def class_term_counts(docs: DataFrame, label: str = "label", words: str = "words") -> tuple[DataFrame, DataFrame]:
    """``classes(label, n_docs)`` and ``terms(label, word, doc_freq)``.

    A word counts once per document however often it occurs.  A document with
    only a label still counts towards its class.
    """
    classes = docs.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n_docs"))
    terms = (docs.select(F.col(label).alias("label"), F.explode(F.array_distinct(words)).alias("word"))
             .groupBy("label", "word").agg(F.count(F.lit(1)).alias("doc_freq")))
    return classes, terms


def model_from_counts(classes: DataFrame, terms: DataFrame) -> TextModel:
    """Attach ``p = doc_freq / n_docs`` to the term counts."""
    n = count_at_most(classes, MAX_CLASSES)
    if n > MAX_CLASSES:
        raise ValueError(f"the model has more than {MAX_CLASSES} classes")
    with_p = (terms.join(F.broadcast(classes), "label")
              .select("label", "word", "doc_freq", (F.col("doc_freq") / F.col("n_docs")).alias("p")))
    return TextModel(classes, with_p)


def train(docs: DataFrame, label: str = "label", words: str = "words") -> TextModel:
    return model_from_counts(*class_term_counts(docs, label, words))


def merge_models(old: TextModel, classes_new: DataFrame, terms_new: DataFrame) -> TextModel:
    """Add new documents' counts to a model's counts and recompute ``p``."""
    classes = (old.classes.select("label", "n_docs").unionByName(classes_new.select("label", "n_docs"))
               .groupBy("label").agg(F.sum("n_docs").alias("n_docs")))
    terms = (old.terms.select("label", "word", "doc_freq").unionByName(terms_new.select("label", "word", "doc_freq"))
             .groupBy("label", "word").agg(F.sum("doc_freq").alias("doc_freq")))
    return model_from_counts(classes, terms)


def model_rows(model: TextModel) -> DataFrame:
    """(label, word, n_docs, p): one row per class and word; a class without words gives one row of nulls."""
    return (model.classes.join(model.terms.select("label", "word", "p"), "label", "left")
            .select("label", "word", "n_docs", "p"))


def _unseen_sum(n):
    """Score of ``n`` words a class has not seen (0.0, not -0.0, for none)."""
    return F.when(n == 0, F.lit(0.0)).otherwise(n * F.lit(LN_UNSEEN))


def _class_ranks(model: TextModel) -> tuple[DataFrame, int]:
    n = count_at_most(model.classes, MAX_CLASSES)
    if n > MAX_CLASSES:
        raise ValueError(f"the model has more than {MAX_CLASSES} classes")
    ranks = model.classes.select("label", F.row_number().over(Window.orderBy("label")).alias("rank"))
    return ranks, n


def _scores_of_part(texts: pa.Table, terms: pa.Table, n_classes: int, best_only: bool) -> pa.Table:
    """(unit, nw, ranks, scores) of the texts of one part (unit, w), given the classes of the words in it (word, ranks, lnps).

    Listed are the classes that have seen one of the text's words or, with ``best_only``, those among them and the first
    other class whose score is next to the highest; the caller rounds the scores and decides.
    """
    words, class_lists = texts["w"].combine_chunks(), terms["ranks"].combine_chunks()
    n_words = pc.list_value_length(words).to_numpy(zero_copy_only=False)
    known = pc.fill_null(pc.index_in(words.flatten(), value_set=terms["word"].combine_chunks()), -1).to_numpy(zero_copy_only=False)
    ranks, lnps = class_lists.flatten().to_numpy(), terms["lnps"].combine_chunks().flatten().to_numpy()
    n_ranks = pc.list_value_length(class_lists).to_numpy(zero_copy_only=False).astype(np.int64)
    first_rank, first_word = np.cumsum(n_ranks) - n_ranks, np.concatenate([[0], np.cumsum(n_words, dtype=np.int64)])
    found = []
    step = max(1, min(TEXTS_AT_ONCE, SCORES_AT_ONCE // n_classes))
    for start in range(0, len(words), step):
        nw = n_words[start:start + step]
        word, text = known[first_word[start]:first_word[start + len(nw)]], np.repeat(np.arange(len(nw)), nw)
        word, text = word[word >= 0], text[word >= 0]
        n = n_ranks[word]
        entry = np.repeat(first_rank[word] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        cell = np.repeat(text, n) * n_classes + ranks[entry] - 1
        shape = len(nw), n_classes
        seen = np.bincount(cell, minlength=len(nw) * n_classes).reshape(shape)
        score = np.bincount(cell, lnps[entry], minlength=len(nw) * n_classes).reshape(shape) + (nw[:, None] - seen) * LN_UNSEEN
        listed = seen > 0
        if best_only:
            listed[np.arange(len(nw)), np.argmin(listed, axis=1)] = True
            listed &= score >= score.max(axis=1, keepdims=True) - 2e-6
        found.append((listed.sum(axis=1), np.nonzero(listed)[1] + 1, score[listed]))
    sizes, ranks, scores = (np.concatenate(x) for x in zip(*found))
    ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    return pa.table({"unit": texts["unit"], "nw": n_words.astype(np.int32), "ranks": pa.ListArray.from_arrays(ends, ranks.astype(np.int32)),
                     "scores": pa.ListArray.from_arrays(ends, scores)})


def _word_scores(units: DataFrame, model: TextModel, ranks: DataFrame, n_classes: int, best_only: bool = False) -> DataFrame:
    """(unit, nw, ranks, scores): each unit's number of distinct words and its score for the classes that matter.

    Texts are dealt into as many parts as a shuffle has partitions.  A part gets the model's rows for the words that
    occur in it, each once, and is scored in one task.  So neither a word's every occurrence nor its classes
    for each of them are shuffled, and no task needs the whole vocabulary.
    """
    parts = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = (units.select(F.pmod(F.xxhash64("unit"), F.lit(parts)).alias("part"), "unit", F.array_distinct("tokens").alias("w"))
             .repartition(parts, "part"))
    terms = (model.terms.join(F.broadcast(ranks), "label").groupBy("word")
             .agg(F.collect_list(F.struct("rank", F.log("p").alias("lnp"))).alias("c")).select("word", F.col("c.rank").alias("ranks"), F.col("c.lnp").alias("lnps")))
    needed = texts.select(F.col("part").alias("for_part"), F.explode("w").alias("word")).distinct().join(terms, "word")
    schema = (StructType([texts.schema["unit"]]).add("nw", "integer").add("ranks", ArrayType(IntegerType()))
              .add("scores", ArrayType(DoubleType())))
    return (texts.groupBy("part").cogroup(needed.groupBy("for_part"))
            .applyInArrow(lambda t, m: _scores_of_part(t, m, n_classes, best_only), schema))


def score_units(units: DataFrame, model: TextModel) -> DataFrame:
    """(unit, label, log_score) for every unit and every class of the model.

    ``units`` has ``unit`` and ``tokens``.  The output is units x classes by
    definition; classes come from the (size-checked) class list.  Each unit's
    seen-class scores come as a map of at most one entry per class
    and are expanded over the class list, with no join back to the units.
    """
    ranks, n = _class_ranks(model)
    if n == 0:
        return units.select("unit", F.lit(None).cast("string").alias("label"),
                            F.lit(None).cast("double").alias("log_score")).limit(0)
    labels = [r["label"] for r in ranks.orderBy("rank").collect()]
    per_unit = _word_scores(units, model, ranks, n).select("unit", "nw", F.map_from_arrays("ranks", "scores").alias("scores"))
    every = per_unit.select("unit", "nw", "scores", F.posexplode(F.array(*[F.lit(x) for x in labels])).alias("at", "label"))
    return every.select("unit", "label",
                        F.coalesce(F.col("scores")[F.col("at") + 1], _unseen_sum(F.col("nw")))
                        .alias("log_score"))


def classify_units(units: DataFrame, model: TextModel) -> DataFrame:
    """(unit, prediction) for every unit (``unit``, ``tokens``) - without pairing units with all classes.

    The best class is either the best one that has seen some of the unit's words
    or, scoring ``nw * ln 1e-4``, the smallest class that has seen none of them.
    """
    ranks, n_classes = _class_ranks(model)
    if n_classes == 0:
        return units.select("unit", F.lit(DEFAULT_LABEL).alias("prediction"))
    near_best = F.zip_with("ranks", "scores", lambda r, s: F.struct((-F.round(s, 6)).alias("neg"), r.alias("rank")))
    return (_word_scores(units, model, ranks, n_classes, best_only=True)
            .select("unit", F.array_min(near_best)["rank"].alias("rank"))
            .join(F.broadcast(ranks.withColumnRenamed("label", "prediction")), "rank").select("unit", "prediction"))


def text_units(df: DataFrame, text_col: str = "line", id_col: str | None = None) -> tuple[DataFrame, Column]:
    """Distinct texts to score, keyed by ``id_col`` (rows sharing an id carry the same text) or,
    without one, by a 128-bit hash of the text.  A hash aggregate, partial before the shuffle,
    so a text repeated by a third of the rows costs one row per task."""
    text = F.col(text_col)
    if id_col:
        key = F.col(id_col)
    else:
        key = F.struct(F.xxhash64(text), F.xxhash64(F.lit("#"), text), F.length(text))
    units = df.filter(text.isNotNull()).select(key.alias("unit"), text.alias("_text")).distinct()
    return units, key


def classify_lines(df: DataFrame, model: TextModel, text_col: str = "line", id_col: str | None = None,
                   tokens=None) -> DataFrame:
    """``df`` plus ``prediction`` for its text column; null text gives a null prediction.

    Each distinct text (or id) is scored once and joined back, so repeated lines
    cost one classification.
    """
    units, key = text_units(df, text_col, id_col)
    tok = tokens if tokens is not None else line_tokens
    preds = classify_units(units.select("unit", tok(F.col("_text")).alias("tokens")), model)
    keyed = df.withColumn("unit", F.when(F.col(text_col).isNotNull(), key))
    return keyed.join(preds, "unit", "left").drop("unit")
