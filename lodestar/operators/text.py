"""Text operators: literal grep, total sort, the line tokenizer and word counting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.text import line_tokens, utf16_key
from lodestar.session import cut_lineage

# monotonically_increasing_id() keeps the partition index above this many bits.
_ROW_BITS = 33


def grep(df: DataFrame, keyword: str, col: str = "line") -> DataFrame:
    """Rows whose ``col`` contains ``keyword`` as a literal, case-sensitive substring.

    Not a pattern: ``.`` and ``*`` match only themselves.  The empty keyword keeps
    every non-null line.  The condition is pushed into the Parquet scan.
    """
    return df.filter(F.col(col).contains(keyword))


def grep_any(df: DataFrame, keywords: Sequence[str], col: str = "line") -> DataFrame:
    """One row per (keyword, input row) whose ``col`` contains that keyword, in one pass.

    Keywords listed twice count once.  Adds a ``keyword`` column.
    """
    unique = list(dict.fromkeys(keywords))
    if not unique:
        return df.withColumn("keyword", F.lit(None).cast("string")).limit(0)
    kw = F.array(*[F.lit(k) for k in unique])
    return (df.filter(F.col(col).isNotNull())
            .withColumn("keyword", F.explode(F.filter(kw, lambda k: F.col(col).contains(k)))))


def tokenize(df: DataFrame, col: str = "line", keep: Sequence[str] = (),
             with_position: bool = False) -> DataFrame:
    """One row per token of ``col`` (``word``), with the kept columns and optionally ``pos`` (1-based)."""
    base = df.filter(F.col(col).isNotNull()).select(*keep, line_tokens(col).alias("_tokens"))
    if with_position:
        return base.select(*keep, F.posexplode("_tokens").alias("_p", "word")) \
            .withColumn("pos", (F.col("_p") + 1).cast("int")).drop("_p")
    return base.select(*keep, F.explode("_tokens").alias("word"))


def word_count(df: DataFrame, col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """(by..., word, n): token occurrences over the non-null lines of ``col``.

    Counting is a hash aggregation with a map-side partial count, so a word that
    fills a third of the corpus costs one partial row per task, not a hot reducer.
    """
    return (tokenize(df, col, keep=by).groupBy(*by, "word")
            .agg(F.count(F.lit(1)).alias("n")))


def sort_key(col: str = "line", utf16: bool = False):
    return utf16_key(col) if utf16 else F.col(col)


def sort_lines(df: DataFrame, col: str = "line", utf16: bool = False,
               partitions: int | None = None) -> DataFrame:
    """All rows in one ascending total order of ``col`` (nulls first), range-partitioned.

    Equal lines get a tie-break on the row's scan position, so a line repeated
    by a third of the rows still spreads over many range partitions.  Writing the
    result partition by partition gives part files whose name order is the total order.
    """
    keyed = df.withColumn("_key", sort_key(col, utf16)).withColumn("_tie", F.monotonically_increasing_id())
    if partitions:
        keyed = keyed.repartitionByRange(partitions, F.col("_key").asc_nulls_first(), "_tie")
        ordered = keyed.sortWithinPartitions(F.col("_key").asc_nulls_first(), "_tie")
    else:
        ordered = keyed.orderBy(F.col("_key").asc_nulls_first(), "_tie")
    return ordered.drop("_key", "_tie")


def number_sorted(sorted_df: DataFrame, pos_col: str = "pos") -> DataFrame:
    """Add 1-based global positions to an already sorted DataFrame without a global window.

    The sorted rows are materialised once with their (partition, row) index; the
    per-partition row counts (one row per partition) give each partition's offset.
    """
    indexed = cut_lineage(sorted_df.withColumn("_m", F.monotonically_increasing_id()))
    part = F.shiftright("_m", _ROW_BITS)
    counts = indexed.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    row_in_part = F.col("_m").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (indexed.join(F.broadcast(offsets.select("_p", "_off")), part == F.col("_p"))
            .withColumn(pos_col, F.col("_off") + row_in_part + 1)
            .drop("_m", "_p", "_off"))


def sorted_with_positions(df: DataFrame, col: str = "line", utf16: bool = False,
                          partitions: int | None = None) -> DataFrame:
    """(pos, columns...) in ascending order of ``col``; ``pos`` runs 1..n without gaps."""
    return number_sorted(sort_lines(df, col, utf16, partitions))
