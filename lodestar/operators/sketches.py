"""Bounded-memory summaries: heavy hitters with mergeable Misra-Gries counters.

Misra-Gries with ``m`` counters never overestimates and underestimates any
count by at most ``T / (m + 1)`` for ``T`` items, and summaries of separate
partitions merge with the same bound (Agarwal et al., "Mergeable Summaries",
PODS 2012).  Each task summarises its own partition in pandas and emits at
most ``m`` rows; only those rows are shuffled and merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "word string, n long, total long"


def partition_summaries(tokens: DataFrame, m: int, col: str = "word") -> DataFrame:
    """(word, n, total): at most ``m`` reduced counters per partition, plus one row with the
    partition's token total (word null).  The task function is self-contained so
    that it ships to Python workers by value."""

    def _reduce(counts: pd.Series, m: int) -> pd.Series:
        # Misra-Gries reduction: subtract the (m+1)-th largest count, keep what stays positive.
        if len(counts) <= m:
            return counts
        cut = counts.nlargest(m + 1).iloc[-1]
        return counts[counts > cut] - cut

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = pd.Series(dtype="int64")
        total = 0
        for b in batches:
            total += len(b)
            vc = b[col].value_counts(dropna=False)
            acc = vc if acc.empty else acc.add(vc, fill_value=0).astype("int64")
            if len(acc) > 4 * m:
                acc = _reduce(acc, m)
        acc = _reduce(acc, m)
        out = pd.DataFrame({"word": acc.index.astype(object), "n": acc.values.astype("int64"), "total": 0})
        yield pd.concat([out, pd.DataFrame({"word": [None], "n": [0], "total": [total]})], ignore_index=True)

    return tokens.select(col).mapInPandas(summarise, SUMMARY_SCHEMA)


def heavy_hitters(tokens: DataFrame, support: float, error: float, col: str = "word") -> DataFrame:
    """(word, n_est): every word above ``support * T`` and none below ``(support - 2 * error) * T``,
    each estimate within ``error * T`` below the true count.

    Uses ``m = ceil(1 / error)`` counters; words are reported when their merged
    estimate reaches ``(support - error) * T``.
    """
    m = math.ceil(1.0 / error)
    s = partition_summaries(tokens, m, col)
    total = s.agg(F.sum("total")).first()[0] or 0
    merged = s.filter(F.col("total") == 0).groupBy("word").agg(F.sum("n").alias("n"))
    # Final reduction over at most m * partitions rows: the (m+1)-th largest merged count.
    cut_row = merged.orderBy(F.col("n").desc()).limit(m + 1).agg(F.count(F.lit(1)).alias("c"), F.min("n").alias("v")).first()
    cut = cut_row["v"] if cut_row["c"] > m else 0
    threshold = (support - error) * total
    return (merged.select("word", (F.col("n") - F.lit(cut)).alias("n_est"))
            .filter(F.col("n_est") >= F.lit(threshold)).filter(F.col("n_est") > 0))
