"""Hashed word and character n-grams shared by the text classifiers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words remembered by a scoring task before it starts afresh.
CACHED_WORDS = 100_000
#: Bytes of words whose features are worked out at once; one byte needs about 100 bytes of memory for it.
PORTION_BYTES = 200_000


MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
TOP_BITS = np.uint64(32)


def word_grams(words: Sequence[bytes], buckets: int, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of many words at once: for each, which word it is of and its bucket.

    Every word has itself and its character (byte) n-grams as features, its borders marked.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    data = np.frombuffer(b"".join([b"<%b>" % w for w in words]), np.uint8).astype(np.uint64) + np.uint64(1)
    word = np.repeat(np.arange(len(words)), sizes)
    room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))  # bytes from here to the word's end
    owners, found = [np.arange(len(words))], [np.fromiter(map(crc32, words), np.uint64, len(words)) * MULTIPLIER]
    rolling = np.zeros(len(data), np.uint64)
    for n in range(1, longest + 1):
        fits = len(data) - n + 1
        rolling = rolling[:fits] * MULTIPLIER + data[n - 1:]
        if n >= shortest:
            whole = room[:fits] >= n
            owners.append(word[:fits][whole])
            found.append(rolling[whole] * MULTIPLIER)
    return np.concatenate(owners), ((np.concatenate(found) >> TOP_BITS) % np.uint64(buckets)).astype(np.int64)


def word_portions(words: Iterable[bytes]) -> Iterator[list[bytes]]:
    """The words in lists of about :data:`PORTION_BYTES`."""
    held, size = [], 0
    for word in words:
        held.append(word)
        size += len(word)
        if size >= PORTION_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def text_features(texts: Sequence[list[bytes]], buckets: int, shortest: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, given as its words, the buckets of its features and the share of each, which sum to 1."""
    known: dict[bytes, np.ndarray] = {}
    for some in word_portions(dict.fromkeys(word for words in texts for word in words)):
        owners, features = word_grams(some, buckets, shortest, longest)
        ends = np.cumsum(np.bincount(owners))[:-1]
        known.update(zip(some, np.split(features[np.argsort(owners, kind="stable")].astype(np.int32), ends)))
    for words in texts:
        own = [known[word] for word in words]
        sizes = np.fromiter(map(len, own), np.int64, len(own))
        found, at = np.unique(np.concatenate(own), return_inverse=True)
        yield found, np.bincount(at, np.repeat(1 / (sizes * len(own)), sizes)).astype(np.float32)


class WordScores:
    """Mean of the scores of a word's features, and of the words of a text; remembers the words it has met."""

    def __init__(self, by_bucket: np.ndarray, shortest: int, longest: int):
        self.by_bucket, self.shortest, self.longest = by_bucket, shortest, longest
        self.known: dict[bytes, float] = {}

    def means(self, texts: list[list[bytes]]) -> np.ndarray:
        """The mean score of each text's words; 0 for a text without words."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for new in word_portions(set().union(*texts).difference(self.known)):
            owners, buckets = word_grams(new, len(self.by_bucket), self.shortest, self.longest)
            self.known.update(zip(new, (np.bincount(owners, self.by_bucket[buckets]) / np.bincount(owners)).tolist()))
        look = self.known.__getitem__
        return np.fromiter((sum(map(look, words)) / len(words) if words else 0.0 for words in texts), float, len(texts))


def in_portions(texts: Iterable[str | None], chars: int = 500_000) -> Iterator[list[bytes]]:
    """UTF-8 texts (null: empty) in lists of about so many characters, which bounds what is held at once."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "replace"))
        size += len(held[-1])
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def labelled_sample(docs: DataFrame, labels: DataFrame, learn: Column, per_class: int, label: str = "quality") -> list[tuple[bytes, int]]:
    """Texts with their labels for training on the driver: at most ``per_class`` rows of each class, drawn by a hash of doc_id.

    ``learn`` says by ``doc_id`` which rows may be learnt from.  Only the drawn ids are broadcast.
    """
    drawn = None
    for value in (0, 1):
        part = (labels.where((F.col(label) == value) & learn & F.col("doc_id").isNotNull()).select("doc_id", label)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        drawn = part if drawn is None else drawn.unionByName(part)
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id")
            .dropDuplicates(["doc_id"]).select("doc_id", label, "text").toArrow())
    found = sorted(zip(rows["doc_id"].to_pylist(), rows[label].to_pylist(), rows["text"].to_pylist()))
    return [(text.encode("utf-8", "replace"), y) for _, y, text in found]
