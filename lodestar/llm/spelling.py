"""Grouping the spelling variants of a corpus' words around the most frequent form.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  One such
slip leaves the first or the second half of a word as it is, so words are dealt by the halves they
could share.  The words dealt to a task are indexed by position and letter: each such pair has a bit
set of the words that have this letter there.  All words are then looked up at once, letter by
letter: one set holds the words that agree so far, one those that differ in one letter, and one
those that lack a letter, which is followed with positions shifted by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.common import block_pairs, runs
from lodestar.session import materialize

#: Letters and occurrences that a word needs.
MIN_CHARS, MIN_COUNT = 5, 3
#: How many times as frequent as a variant its form must be.
FORM_RATIO = 2
#: Words looked up together, on average.
TILE = 2048
#: Words that a counting task holds before it hands on its counts.
HELD_WORDS = 100_000
#: Latin-1 letters, A-Z in lower case; blanks for everything else.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): the runs of Latin letters in the whole ``text`` of all rows, A-Z in lower case, and how often each occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def out() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in counts]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                for words in runs((text.as_py() or "").encode("latin-1", "replace"), LETTERS):
                    counts.update(words)
                if len(counts) > HELD_WORDS:
                    yield out()
                    counts.clear()
        yield out()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_pairs(words: np.ndarray, longer: int, allowed: list[np.ndarray], forbidden: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j), both ways, of distinct ``words`` of ``longer`` letters or one fewer that are one slip apart.

    The longer word of a pair has ``longer`` letters.  Words are compared only if all codes of ``allowed``
    are the same for both and none of ``forbidden`` is, a negative code being like no other.
    """
    n = len(words)
    letters, codes = np.unique(words.astype(f"U{longer}").view(np.uint32).reshape(n, longer), return_inverse=True)
    codes = codes.reshape(n, longer)
    of_letter = np.arange(len(letters))[:, None]
    full = np.char.str_len(words) == longer
    asked = np.flatnonzero(full)

    def sharing(of: np.ndarray) -> np.ndarray:
        """For each word asked for, the set of words with the same code."""
        values, at = np.unique(of, return_inverse=True)
        return np.packbits((at == np.arange(len(values))[:, None]) & (values >= 0)[:, None], axis=1)[at[asked]]

    agree = np.packbits(np.ones((len(asked), n), bool), axis=1)
    for code in allowed:
        agree &= sharing(code)
    for code in forbidden:
        agree &= ~sharing(code)
    differ, lack = np.zeros_like(agree), np.zeros_like(agree)
    before = None
    for position in range(longer):
        index = np.packbits(codes[:, position] == of_letter, axis=1)  # per letter, the words that have it here
        letter = codes[asked, position]
        same = index[letter]
        lack = lack & before[letter] | agree if before is not None else agree.copy()
        differ = differ & same | agree & ~same
        agree &= same
        before = index
    replaced = np.nonzero(np.unpackbits(differ & np.packbits(full), axis=1, count=n))
    deleted = np.nonzero(np.unpackbits(lack & np.packbits(~full), axis=1, count=n))
    return (np.concatenate([asked[replaced[0]], asked[deleted[0]], deleted[1]]),
            np.concatenate([replaced[1], deleted[1], asked[deleted[0]]]))


NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])


def _look_up(tile: pa.Table) -> pa.Table:
    """For each word of a tile the number of words near it that this tile is to find, and the most frequent of them."""
    longer, second = tile["longer"][0].as_py(), tile["second"][0].as_py()
    words = np.array(tile["word"].to_pylist(), f"U{longer}")
    n, own, low, high = (tile[c].to_numpy() for c in ("n", "own", "low", "high"))
    half = np.unique(np.array(tile["half"].to_pylist()), return_inverse=True)[1]
    start = np.unique(words.astype(f"U{longer // 2}"), return_inverse=True)[1]
    # pairs that also share their first half are found by that; those within one block by the block alone
    forbidden = [np.where(low < high, own, -1)] + ([start] if second else [])
    a, b = near_pairs(words, longer, [half, low, high], forbidden)
    if not len(a):
        return NEAR.empty_table()
    by_name = np.empty(len(words), np.int64)
    by_name[np.argsort(words, kind="stable")] = np.arange(len(words))
    order = np.lexsort((by_name[b], -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
    return pa.Table.from_arrays([pa.array(words[a[first]].tolist()), pa.array(np.diff(np.r_[first, len(a)])),
                                 pa.array(words[b[first]].tolist()), pa.array(n[b[first]])], schema=NEAR)


def near_words(words: DataFrame) -> DataFrame:
    """For every word of ``words`` (word, n; distinct) that has words near it: ``n_near``, their number, and
    ``form, form_n``, the most frequent of them, ties to the smallest in code-point order."""
    size = F.length("word")
    dealt = None
    for more in (0, 1):
        for second in (False, True):
            half = F.floor((size + more) / 2).cast("int")
            part = words.select("word", "n", (size + more).alias("longer"), F.lit(second).alias("second"),
                                (F.right("word", half) if second else F.left("word", half)).alias("half"))
            dealt = part if dealt is None else dealt.unionByName(part)
    keys = ["longer", "second", "half"]
    crowded = materialize(dealt.groupBy(*keys).agg(F.ceil(F.count("*") / TILE).alias("blocks")).where("blocks > 1"), "crowded-halves")
    tiles = materialize(dealt.groupBy("longer", "second").agg(F.ceil(F.count("*") / TILE).alias("tiles")), "word-tiles")
    placed = (dealt.join(crowded, keys, "left").na.fill(1, ["blocks"]).join(tiles, ["longer", "second"])
              .withColumn("own", F.pmod(F.xxhash64("word"), "blocks"))
              .select("word", "n", *keys, "own", "tiles", F.inline(block_pairs(F.col("own"), F.col("blocks"))))
              .withColumn("tile", F.pmod(F.xxhash64("half", "low", "high"), "tiles")))
    found = placed.groupBy("longer", "second", "tile").applyInArrow(_look_up, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Groups the words of ``docs`` (text) around their most frequent forms.

    Words are the runs of Latin letters, A-Z in lower case, of at least :data:`MIN_CHARS` letters and
    :data:`MIN_COUNT` occurrences.  Returns for each ``word, form, root, n, n_near, form_n``: its
    occurrences, how many words are near it, and as its form the most frequent of those, if that occurs
    at least :data:`FORM_RATIO` times as often, else null.  ``root`` is where the forms lead in the end.

    Null and empty texts have no words; repeated rows count each time; other columns are ignored; an
    empty table gives no rows.
    """
    words = materialize(word_counts(docs).where((F.length("word") >= MIN_CHARS) & (F.col("n") >= MIN_COUNT)), "word-counts")
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    variants = materialize(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form")).alias("form"),
        F.when(is_form, F.col("form_n")).alias("form_n")), "word-variants")
    # each form is more frequent than its variant, so chains are short; each round doubles how far a root looks
    roots, open_ = variants.where("form is not null").select("word", F.col("form").alias("root")), True
    while open_:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        open_ = not moved.where("moved").isEmpty()
        roots = moved.drop("moved")
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
