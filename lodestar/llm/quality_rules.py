"""Quality rules: counts with fixed limits, then a calibrated classifier for what passes them.

The classifier is a logistic regression over hashed features - words, their character n-grams and
pairs of neighbouring words - learnt from labelled rows.  Platt scaling on rows that the weights
have not seen turns its output into a probability, so that one fixed threshold holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.ngrams import WordScores, in_portions, labelled_sample, text_features
from lodestar.llm.quality import text_words
from lodestar.sources.tables import read_table

BUCKETS = 1 << 18
SHORTEST, LONGEST = 3, 4
#: Labelled rows of each class that the model learns from, at most; every fourth only calibrates.
SAMPLE_PER_CLASS = 1500
PASSES, RATE = 8, 8.0
#: A text stays if the chance that it is good is at least this.
KEEP_FROM = 0.5
MIN_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"
ASCII_SPACE = " \t\n\x0b\x0c\r"
RULES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, quality double"


class RuleModel(NamedTuple):
    """Weights by bucket of word features and of word pairs; ``slope`` and ``shift`` calibrate their sum."""
    words: np.ndarray
    pairs: np.ndarray
    slope: float
    shift: float


def _pairs(words: list[bytes]) -> np.ndarray:
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    return ((codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]) % np.uint64((1 << 61) - 1) % np.uint64(BUCKETS)).astype(np.int64)


def train_rules(rows: list[tuple[bytes, int]], seed: int = 1) -> RuleModel:
    """Fits the weights to three quarters of the texts (labels 0 and 1) and the calibration to the rest."""
    texts = [(text_words(text), label) for text, label in rows]
    texts = [(words, label) for words, label in texts if words]
    made = []
    for (words, label), (buckets, share) in zip(texts, text_features([words for words, _ in texts], BUCKETS, SHORTEST, LONGEST)):
        pairs, times = np.unique(_pairs(words) + BUCKETS, return_counts=True)
        made.append((np.r_[buckets, pairs].astype(np.int32), np.r_[share, times / max(1, len(words) - 1)].astype(np.float32), label))
    learn = [x for i, x in enumerate(made) if i % 4] or made
    check = made[::4]
    weights, bias, random = np.zeros(2 * BUCKETS), 0.0, np.random.default_rng(seed)
    for done in range(PASSES):
        for i in random.permutation(len(learn)):
            buckets, share, label = learn[i]
            error = 1 / (1 + np.exp(-np.clip(weights[buckets] @ share + bias, -30, 30))) - label
            # scaled by the features' own length, so that long and short texts learn alike
            weights[buckets] -= RATE * (1 - done / PASSES) * error * share / np.sqrt(share @ share)
            bias -= 0.05 * error
    slope, shift = _calibrate(np.array([weights[b] @ s + bias for b, s, _ in check]), np.array([y for *_, y in check]))
    return RuleModel(weights[:BUCKETS].astype(np.float32), weights[BUCKETS:].astype(np.float32), slope, shift + slope * bias)


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Platt's slope and shift by Newton steps, with his smoothed targets, which keep them finite."""
    good = labels.sum()
    if not 0 < good < len(labels):
        return 1.0, 0.0
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    x, at = np.stack([logits, np.ones(len(logits))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2), x.T @ (p - target))
        at -= step / max(1.0, np.abs(step).max())
    return float(at[0]), float(at[1])


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that the text holds twice or more, the first included."""
    if len(words) <= window:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    mixed = np.zeros(len(words) - window + 1, np.uint64)
    for i in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(mixed)]
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    twice = np.r_[same, False] | np.r_[False, same]
    if not twice.any():
        return 0
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, order[twice], 1)
    np.add.at(covered, order[twice] + window, -1)
    return int((np.cumsum(covered) > 0).sum())


def repeated_line_count(text: bytes) -> int:
    """Lines with a word in them that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def apply_rules(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Adds the counts, ``quality``, ``base_failed`` and ``kept`` to every row of ``docs`` by its whole ``text``.

    Words are runs of anything but ASCII white space: ``n_words``, their code points ``word_chars``,
    ``n_symbols`` of ``#*$%&|<>``, ``n_dup_lines`` and ``n_repeat_words``.  ``base_failed``: fewer than
    ten words, or over a fifth of them in repeated five-word windows.  ``kept``: not failed and of a
    ``quality`` of at least :data:`KEEP_FROM`.

    Null and empty texts have counts of 0 and fail.  Existing columns of these names are replaced, all
    others kept; repeated rows are judged alike; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf(RULES)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = RuleModel(*shared.value)
        scores = WordScores(own.words, SHORTEST, LONGEST)
        for texts in batches:
            rows, logits = [], []
            for portion in in_portions(texts):
                split = [text.split() for text in portion]
                marked = list(map(text_words, portion))
                pairs = [own.pairs[_pairs(words)].mean() if len(words) > 1 else 0.0 for words in marked]
                logits.append(scores.means(marked) + pairs)
                rows += [(len(words), repeated_line_count(text), repeated_words(words)) for text, words in zip(portion, split)]
            full = [t or "" for t in texts]
            n_words, dup_lines, repeats = zip(*rows) if rows else ((), (), ())
            logit = np.concatenate(logits) if logits else np.empty(0)
            yield pd.DataFrame({
                "n_words": n_words, "word_chars": [len(t) - sum(map(t.count, ASCII_SPACE)) for t in full],
                "n_symbols": [sum(map(t.count, SYMBOLS)) for t in full], "n_dup_lines": dup_lines, "n_repeat_words": repeats,
                "quality": 1 / (1 + np.exp(-np.clip(own.slope * logit + own.shift, -500, 500)))})

    names = [column.split()[0] for column in RULES.split(", ")]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    # the given columns travel as one, so that their names cannot clash with those made here
    return (docs.select(F.struct(*docs.drop(*names, "base_failed", "kept")).alias("row"), judge("text").alias("found")).select("row.*", "found.*")
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM)))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_rules(labelled_sample(docs, read_table(spark, tables_dir, "labels"), F.lit(True), SAMPLE_PER_CLASS))
    return apply_rules(docs.select("doc_id", "text"), model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
