"""How far the sources of each language differ in their words, and by which words.

Every source of a language has a segment tree over the language's terms whose leaves are the
source's counts.  Trees share nodes: two subtrees with the same counts are one node, whatever source
and place they belong to.  Two sources are compared by walking both trees at once from the root; a
pair of nodes that comes up many times is opened once and carries how often it came up, and only
distinct pairs of counts are priced at the leaves.  As most terms are rare, those are few.

The terms of a language are dealt over slices, so that a task holds the trees of one slice of the
terms for a limited number of sources.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.common import block_pairs, runs
from lodestar.session import materialize
from lodestar.sources.tables import read_table

#: Documents of a language in which a term must occur.
MIN_DOCUMENTS = 10
#: Terms reported per source.
TOP_TERMS = 10
#: Probabilities are whole numbers of this unit.
SCALE = 10**9
#: Terms in a slice and sources in a block, on average.
SLICE_TERMS, BLOCK_SOURCES = 4096, 64
#: Terms that a counting task holds before it hands on its counts.
HELD_TERMS = 300_000
#: A-Z in lower case; blanks for all other ASCII characters but letters.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


COUNT = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per group the occurrences of each term and the documents that hold it, and one row without a term."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter({None: 0}), Counter({None: 0})))
    held = 0

    def out() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n)), pa.array([source] * len(n)), pa.array(n.keys(), pa.binary()).cast(pa.string()),
                 pa.array(n.values(), pa.int64()), pa.array(map(docs.__getitem__, n), pa.int64())], schema=COUNT)
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            n, docs = counts[lang, source]
            before, seen = len(n), set()
            for terms in runs(text.as_py(), TERM_BYTES):
                n.update(terms)
                seen.update(terms)
            docs.update(seen)
            held += len(n) - before
            if held > HELD_TERMS:
                yield from out()
                held = 0
    yield from out()


class SharedTrees:
    """Segment trees over rows of counts, equal subtrees being one node of their level."""

    def __init__(self, counts: np.ndarray):
        """``counts``: one row per tree, its length a power of two."""
        self.leaves, nodes = np.unique(counts, return_inverse=True)
        nodes = nodes.reshape(counts.shape)
        self.children: list[tuple[np.ndarray, np.ndarray]] = []  # by level, from the leaves up
        while nodes.shape[1] > 1:
            size = int(nodes.max()) + 1
            pairs, parents = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.children.append((pairs // size, pairs % size))
            nodes = parents.reshape(len(counts), -1)
        self.roots = nodes[:, 0]

    def leaf_pairs(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pairs of leaves that trees ``a`` and ``b`` have at the same place, and how often each occurs."""
        x, y, times = self.roots[a:a + 1], self.roots[b:b + 1], np.ones(1, np.int64)
        for left, right in reversed(self.children):
            x, y = np.concatenate([left[x], right[x]]), np.concatenate([left[y], right[y]])
            size = int(y.max()) + 1
            pairs, at = np.unique(x * size + y, return_inverse=True)
            sums = np.zeros(len(pairs), np.int64)
            np.add.at(sums, at, np.concatenate([times, times]))
            x, y, times = pairs // size, pairs % size, sums
        return x, y, times


def probabilities(counts: np.ndarray, total: int, n_terms: int) -> np.ndarray:
    """The smoothed share of terms with these counts in units of one in :data:`SCALE`, at least 1; a negative count stands for no term."""
    return np.array([1 + SCALE * (c + 2) // (total + 2 * n_terms) if c >= 0 else 1 for c in counts.tolist()], np.int64)


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


FOUND = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def _compare(slice_: pa.Table) -> pa.Table:
    """Compares the sources of one slice of terms with each other and with their language (the row without a source)."""
    rows = sorted(slice_.to_pylist(), key=lambda r: (r["source"] is not None, r["source"]))
    whole, lang = rows[0], rows[0]["lang"]
    terms = whole["terms"] or []
    counts = np.full((len(rows), 1 << max(len(terms) - 1, 0).bit_length()), -1, np.int64)
    counts[:, :len(terms)] = 0
    for row, of_row in zip(counts, rows):
        row[of_row["places"] or []] = of_row["counts"] or []
    trees = SharedTrees(counts)
    shares = [probabilities(trees.leaves, r["total"], r["n_terms"]) for r in rows]
    found: list[tuple] = []
    for i, a in enumerate(rows[1:], 1):
        for j, b in enumerate(rows[i + 1:], i + 1):
            if {a["block"], b["block"]} == {whole["low"], whole["high"]}:
                x, y, times = trees.leaf_pairs(i, j)
                value = int((difference(shares[i][x], shares[j][y]) * times).sum())
                found += [(lang, a["source"], "pair", b["source"], value), (lang, b["source"], "pair", a["source"], value)]
        if whole["low"] == whole["high"] and a["places"]:
            places = np.array(a["places"])
            p, q = (shares[k][np.searchsorted(trees.leaves, counts[k, places])] for k in (i, 0))
            above = sorted(zip((-difference(p, q)[p > q]).tolist(), map(terms.__getitem__, places[p > q].tolist())))
            found += [(lang, a["source"], "term", term, -value) for value, term in above[:TOP_TERMS]]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), FOUND)] if found else [pa.array([], f.type) for f in FOUND], schema=FOUND)


def compare_sources(docs: DataFrame) -> DataFrame:
    """Compares the word frequencies of all (lang, source) groups of ``docs`` (text, lang, source).

    Terms are runs of letters and non-ASCII characters, A-Z in lower case; a language keeps those in at
    least :data:`MIN_DOCUMENTS` of its rows.  Returns ``lang, source, part, item, value, rank``: part
    ``pair`` gives every other source of the language with the sum over all kept terms of
    ``(p - q)^2 / (p + q)`` of the two sources' shares; part ``term`` the :data:`TOP_TERMS` terms by which
    the source stands out most from its language.  Shares, quotients and sums are exact whole numbers.
    Ranks go by falling value, ties by item.

    Null texts, languages and sources count as empty; each row is a document of its own, also if it
    repeats; a group without terms is compared like any other; an empty table gives no rows; other
    columns are ignored.
    """
    text, lang, source = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source"))
    of_term = Window.partitionBy("lang", "term")
    counted = (docs.select(text.cast("binary").alias("text"), lang, source)
               .mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
               .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
               .withColumns({"in_lang": F.sum("n").over(of_term), "docs": F.sum("docs").over(of_term)}))
    kept = materialize(counted.where(F.col("term").isNull() | (F.col("docs") >= MIN_DOCUMENTS)).drop("docs"), "source-terms")

    groups = materialize(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), "source-groups")
    sizes = (kept.where("term is not null").groupBy("lang", "term").agg(F.first("in_lang").alias("n"))
             .groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n").alias("total")))
    langs = materialize(
        groups.groupBy("lang").agg(F.count("*").alias("n_sources")).join(sizes, "lang", "left").na.fill(0, ["n_terms", "total"])
        .withColumns({"slices": F.greatest(F.lit(1), F.ceil(F.col("n_terms") / SLICE_TERMS)), "blocks": F.ceil(F.col("n_sources") / BLOCK_SOURCES)}),
        "source-langs")

    in_slice = Window.partitionBy("lang", "slice").orderBy(F.desc("in_lang"), "term")
    leaves = materialize(kept.where("term is not null").join(langs.select("lang", "slices"), "lang")
                         .withColumn("slice", F.pmod(F.xxhash64("term"), "slices")).withColumn("place", F.dense_rank().over(in_slice) - 1)
                         .select("lang", "slice", "source", "term", "n", "in_lang", "place"), "source-leaves")
    of_source = leaves.groupBy("lang", "slice", "source").agg(F.collect_list(F.struct("place", "n")).alias("leaves"))
    every_slice = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice")
    block = F.pmod(F.xxhash64("source"), "blocks")
    both = F.explode(block_pairs(F.col("block"), F.col("blocks"))).alias("blocks")
    sources = (groups.join(langs.drop("total"), "lang").select("lang", "source", "total", "n_terms", "blocks", block.alias("block"), every_slice)
               .join(of_source, ["lang", "slice", "source"], "left")
               .select("lang", "slice", "source", "total", "n_terms", "block", both, F.col("leaves.place").alias("places"),
                       F.col("leaves.n").alias("counts"), F.lit(None).cast("array<string>").alias("terms")))
    of_lang = (leaves.groupBy("lang", "slice", "place").agg(F.first("term").alias("term"), F.first("in_lang").alias("n"))
               .groupBy("lang", "slice").agg(F.array_sort(F.collect_list(F.struct("place", "n", "term"))).alias("leaves")))
    across = F.explode(F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                                             lambda low: F.filter(block_pairs(low, F.col("blocks")), lambda pair: pair["low"] == low))))
    whole = (langs.select("lang", "total", "n_terms", "blocks", every_slice).join(of_lang, ["lang", "slice"], "left")
             .select("lang", "slice", F.lit(None).cast("string").alias("source"), "total", "n_terms", F.lit(None).cast("long").alias("block"),
                     across.alias("blocks"), F.col("leaves.place").alias("places"), F.col("leaves.n").alias("counts"), F.col("leaves.term").alias("terms")))
    found = materialize(sources.unionByName(whole).select("*", "blocks.*").drop("blocks").groupBy("lang", "slice", "low", "high")
                        .applyInArrow(_compare, "lang string, source string, part string, item string, value long"), "source-differences")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
             .withColumn("rank", F.row_number().over(ranked)))
    terms = found.where("part = 'term'").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= TOP_TERMS)
    return pairs.unionByName(terms)


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the sources of the documents, per language."""
    return compare_sources(read_table(spark, tables_dir, "documents")).select("lang", "source", "part", "item", "value", "rank")
