"""Quality classifier with learned subword embeddings.

Words and their character n-grams share a hashed table of vectors.  A word is the mean of its
vectors and a document the mean of its words; a softmax over the classes sits on top.  Both are
trained by stochastic gradient descent in NumPy on a bounded sample.  For scoring, the table is
multiplied by the output layer once, so a document costs one number per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.language import held_out
from lodestar.llm.ngrams import WordScores, in_portions, labelled_sample, text_features
from lodestar.sources.tables import read_table

BUCKETS = 1 << 18
DIMENSIONS = 8
SHORTEST, LONGEST = 3, 4
#: Labelled rows of each class that a model learns from, at most, and passes over them.
SAMPLE_PER_CLASS = 1500
PASSES = 5
RATE = 0.5
#: Stands for a word that repeats the one before it; no text can hold it as a word.
REPEATED = b"= ="
#: Score of a text without words.
EMPTY_SCORE = 0.0


def text_words(text: bytes) -> list[bytes]:
    """The words of a text, a word that repeats the one before it replaced by :data:`REPEATED`."""
    words = text.split()
    return words[:1] + [REPEATED if word == before else word for before, word in zip(words, words[1:])]


class SubwordModel(NamedTuple):
    """``vectors`` by bucket and the ``output`` layer (dimensions x classes)."""
    vectors: np.ndarray
    output: np.ndarray


def train_subwords(rows: list[tuple[bytes, int]], seed: int = 1) -> SubwordModel:
    """Fits embeddings and softmax to texts with labels 0 and 1; both classes weigh the same."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    output = np.zeros((DIMENSIONS, 2))
    texts = [(text_words(text), label) for text, label in rows]
    texts = [(words, label) for words, label in texts if words]
    features = list(text_features([words for words, _ in texts], BUCKETS, SHORTEST, LONGEST))
    counts = np.bincount([label for _, label in texts], minlength=2)
    weight = len(texts) / np.maximum(2 * counts, 1)
    for done in range(PASSES):
        rate = RATE * (1 - done / PASSES)
        for i in random.permutation(len(texts)):
            (buckets, share), label = features[i], texts[i][1]
            hidden = share @ vectors[buckets]
            logits = hidden @ output
            chance = np.exp(logits - logits.max())
            error = (chance / chance.sum() - np.eye(2)[label]) * weight[label] * rate
            vectors[buckets] -= np.outer(share * len(buckets) ** 0.5, output @ error)
            output -= np.outer(hidden, error)
    return SubwordModel(vectors.astype(np.float32), output.astype(np.float32))


def score_quality(docs: DataFrame, model: SubwordModel, score: str = "score") -> DataFrame:
    """Adds to every row of ``docs`` the chance, by its whole ``text``, that it is of class 1.

    Texts that are null, empty or only white space get :data:`EMPTY_SCORE`.  An existing column named
    like ``score`` is replaced, all others kept; repeated rows score alike; an empty table stays empty.
    """
    margin = docs.sparkSession.sparkContext.broadcast(model.vectors @ (model.output[:, 1] - model.output[:, 0]))

    @F.arrow_udf("double")
    def chance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordScores(margin.value, SHORTEST, LONGEST)
        for texts in batches:
            scores = []
            for portion in in_portions(text.as_py() for text in texts):
                split = list(map(text_words, portion))
                logits = np.clip(words.means(split), -500, 500)
                scores.append(np.where(list(map(bool, split)), 1 / (1 + np.exp(-logits)), EMPTY_SCORE))
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())
            pa.default_memory_pool().release_unused()  # or the worker keeps it through later stages

    return docs.withColumn(score, chance("text"))


def fit_quality(docs: DataFrame, labels: DataFrame) -> SubwordModel:
    """The model of ``labels.quality``, learnt from the labelled rows that are not held out."""
    return train_subwords(labelled_sample(docs, labels, ~held_out("doc_id", 3, 1), SAMPLE_PER_CLASS))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return (score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
