"""Language identification by cross-parsing.

A suffix automaton of each language's sample text knows every substring of it.  A document is
parsed into the fewest phrases that all occur in a sample, longest match first; the language
whose sample needs the fewest phrases - weighted by what it costs to point into that sample -
wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.sources.tables import read_table

#: Documents of each language that a model learns from, at most, and the characters after which no more are taken.
SAMPLE_DOCUMENTS = 200
SAMPLE_CHARS = 60_000
#: Letters parsed in one go; a phrase ends where a segment ends.
SEGMENT = 1024
#: Texts are parsed together up to so many characters, which bounds a task's memory.
PARSED_CHARS = 4_000_000
UNKNOWN = "und"


class PhraseModel(NamedTuple):
    """``letters`` maps code points to symbols.  ``steps[state + symbol]`` is the next state, or the
    complement of the state that a new phrase starts in if the current one cannot go on."""
    languages: list[str]
    letters: np.ndarray
    steps: np.ndarray
    roots: np.ndarray
    phrase_cost: np.ndarray


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions (state x symbol, -1 if none) of the smallest automaton that reads every substring from state 0."""
    following = np.full((2 * len(symbols) + 2, width), -1, np.int32)
    link, length, size, last = [-1], [0], 1, 0
    edges: list[dict[int, int]] = [{}]
    for c in symbols:
        new = size
        size += 1
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in edges[p]:
            edges[p][c] = new
            p = link[p]
        if p >= 0:
            q = edges[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = size
                size += 1
                edges.append(dict(edges[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and edges[p].get(c) == q:
                    edges[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    for state, out in enumerate(edges):
        for c, to in out.items():
            following[state, c] = to
    return following[:size]


def _symbols(text: str, letters: np.ndarray) -> np.ndarray:
    """The text as symbols: 0 for each run of anything but letters, letters in lower case."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    symbols = letters[np.minimum(codes, len(letters) - 1)]
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    return symbols[keep]


def fit_phrases(samples: dict[str, list[str]]) -> PhraseModel:
    """Builds the automata of all languages over their whole texts."""
    texts = {lang: "\n".join(texts).lower() for lang, texts in sorted(samples.items())}
    known = sorted({c for t in texts.values() for c in t if c.isalpha() and ord(c) < 0x10000})
    other = len(known) + 1  # a letter that no sample has
    letters = np.zeros(0x10001, np.int32)
    letters[[i for i in range(0x10000) if chr(i).isalpha()]] = other
    letters[0x10000] = other
    letters[[ord(c) for c in known]] = np.arange(1, len(known) + 1)
    width, at, steps, roots, cost = other + 1, 0, [], [], []
    for text in texts.values():
        sample = _symbols(text, letters)
        table = suffix_automaton(sample.tolist(), width)
        start = np.where(table[0] >= 0, table[0], 0)
        filled = np.where(table >= 0, at + table * width, ~(at + start * width)).astype(np.int32)
        steps.append(filled.ravel())
        roots.append(at)
        cost.append(math.log2(len(sample) + 2))
        at += filled.size
    return PhraseModel(list(texts), letters, np.concatenate(steps) if steps else np.empty(0, np.int32),
                       np.asarray(roots, np.int32), np.asarray(cost))


def count_phrases(texts: list[str], model: PhraseModel) -> np.ndarray:
    """Phrases that each text needs under each language (texts x languages)."""
    parsed = [_symbols(t, model.letters) for t in texts]
    counts = np.zeros((len(texts), len(model.languages)), np.int64)
    segments = [-(-len(p) // SEGMENT) for p in parsed]
    owner = np.repeat(np.arange(len(texts)), segments)
    if not len(owner):
        return counts
    grid = np.zeros((len(owner), SEGMENT), np.int32)
    lengths = np.full(len(owner), SEGMENT)
    at = 0
    for p, n in zip(parsed, segments):
        grid[at:at + n].reshape(-1)[:len(p)] = p
        at += n
        if n:
            lengths[at - 1] = len(p) - (n - 1) * SEGMENT
    order = np.argsort(-lengths, kind="stable")
    lengths, owner, columns = lengths[order], owner[order], np.ascontiguousarray(grid[order].T)
    alive = np.searchsorted(-lengths, -np.arange(SEGMENT), side="left")  # segments longer than each position
    for lang, root in enumerate(model.roots):
        state = np.full(len(owner), root, np.int32)
        phrases = np.ones(len(owner), np.int64)
        for i in range(SEGMENT):
            n = alive[i]
            if not n:
                break
            step = model.steps[state[:n] + columns[i, :n]]
            ended = step >> 31  # -1 where a phrase ended
            phrases[:n] -= ended
            state[:n] = step ^ ended
        np.add.at(counts[:, lang], owner, phrases)
    return counts


def predict(texts: list[str | None], model: PhraseModel) -> tuple[list[str], np.ndarray]:
    """The language of each text and how clearly it won: 1 - its cost over the runner-up's, or 1 with one language."""
    languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    at = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
    if not at or not model.languages:
        return languages, scores
    cost = count_phrases([texts[i] for i in at], model) * model.phrase_cost
    best = cost.argmin(axis=1)
    for i, b in zip(at, best):
        languages[i] = model.languages[b]
    if len(model.languages) == 1:
        scores[at] = 1.0
    else:
        two = np.partition(cost, 1, axis=1)[:, :2]
        scores[at] = 1 - two[:, 0] / two[:, 1]
    return languages, scores


def sample_languages(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS) -> dict[str, list[str]]:
    """Whole texts of up to ``documents`` rows (doc_id, text, lang) per language, drawn by a hash of doc_id.

    A language gets no further text once it has ``chars`` characters.  Texts longer than that are drawn
    last, so that a sample only exceeds twice that size if its language has hardly any shorter text.
    """
    drawn = Window.partitionBy("lang").orderBy(F.length("text") > chars, F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
    before = Window.partitionBy("lang").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    rows = (labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
            .withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= documents)
            .withColumn("taken", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0))).where(F.col("taken") < chars)
            .orderBy("lang", "place").select("lang", "text"))
    samples: dict[str, list[str]] = {}
    for row in rows.toLocalIterator():
        samples.setdefault(row["lang"], []).append(row["text"])
    return samples


def identify_languages(docs: DataFrame, model: PhraseModel) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs`` by its whole ``text``.

    ``und`` with score 0 where the text is null or has no letter; ties go to the first language by
    name.  Existing columns of these names are replaced, all others kept; an empty table stays empty.
    Texts of any length are read to their end.  A phrase ends every :data:`SEGMENT` letters, under all languages alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = PhraseModel(*shared.value)
        for texts in batches:
            languages, scores, held, chars = [], [], [], 0
            for text in [*texts, ...]:
                if text is not ...:
                    held.append(text)
                    chars += len(text or "")
                if held and (text is ... or chars >= PARSED_CHARS):
                    found = predict(held, own)
                    languages += found[0]
                    scores += found[1].tolist()
                    held, chars = [], 0
            yield pd.DataFrame({"lang_pred": languages, "score": np.asarray(scores, float)})

    # the given columns travel as one, so that their names cannot clash with those made here
    return (docs.select(F.struct(*docs.drop("lang_pred", "score")).alias("row"), identify("text").alias("found"))
            .select("row.*", "found.*"))


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """True for the rows whose checksum puts them in ``fold``; false for null ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the three quarters of labelled rows not held out."""
    docs = read_table(spark, tables_dir, "documents")
    out = held_out("doc_id", 4, 2)
    learn = docs.where(~out & F.col("doc_id").isNotNull())
    model = fit_phrases(sample_languages(learn))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", out.alias("held_out"), "lang_pred", "score"))
