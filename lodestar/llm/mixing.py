"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words.  Whole multiples of a source are taken as whole copies of
all its documents; what remains is a sample of fixed size in which each document has the chance
that the remainder asks for.  Documents are ranked by random odds over inclusion odds, and the
first ones are taken until the source's words are used up.

Everything is DataFrame code.  The place where a source's ranking is cut is found from sums over
a fixed number of rank ranges, then from the documents of one range, so a source that holds
most of the corpus is never sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.common import out_of_the_way
from lodestar.session import materialize
from lodestar.sources.tables import read_table

#: Sources in code-point order have these weights in turn.
WEIGHTS = (3, 1, 2)
#: Words of the mix, as a share of all words, and the most that is taken of a source.
MIX_SHARE = 1.5
MOST_COPIES = 2.0
#: Ranges that a source's ranking is cut into, and how often the gap that a long document leaves is filled.
RANK_RANGES = 4096
FILLS = 3
UNIFORM_STEPS = 2**52


def word_count(text: str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and divide ``share`` times all
    words.  A target stops at ``most`` times its source; the excess goes to the others by weight, which
    ends with every open target at one level times its weight.  The level follows from running sums
    over the sources in the order in which they fill up.  One task sees one small row per source.
    """
    weight = F.get(F.array(*map(F.lit, weights)), ((F.col("_n") - 1) % len(weights)).cast("int"))
    fill_order = Window.orderBy(F.col("_cap") / F.col("_weight"), "_n")
    everything = Window.partitionBy()
    return (sizes.withColumn("_n", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
            .withColumns({"_weight": weight.cast("double"), "_cap": F.col("source_size") * F.lit(float(most))})
            .withColumns({"_capped": F.sum("_cap").over(fill_order) - F.col("_cap"),
                          "_open": F.sum("_weight").over(everything) - F.sum("_weight").over(fill_order) + F.col("_weight"),
                          "_all": F.sum("source_size").over(everything) * F.lit(float(share))})
            # the level if this source were the first that does not fill up
            .withColumn("_level", (F.col("_all") - F.col("_capped")) / F.col("_open"))
            .withColumn("_level", F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level"))).over(everything))
            .withColumn("target", F.when(F.col("_level").isNull(), F.col("_cap")).otherwise(
                F.least("_cap", F.col("_level") * F.col("_weight"))))
            .drop(*(c for c in ("_n", "_weight", "_cap", "_capped", "_open", "_all", "_level"))))


def _with_rank(docs: DataFrame, seed: int) -> DataFrame:
    """Adds the source as a key without nulls, the size and the sampling rank of each document.

    The rank is Pareto's, odds of a uniform number over the odds of inclusion, brought into 0 to 1.
    Documents of one source share its sampling rate, which cancels out; longer ones have higher odds.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(UNIFORM_STEPS)) + 0.5) / UNIFORM_STEPS
    odds = uniform / (1 - uniform) / F.log2(F.col("_size") + 2)
    return (docs.withColumns({"_source": F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), "source")),
                              "_size": word_count("text")})
            .withColumn("_rank", odds / (1 + odds)))


def _taken(fills: str = "fills") -> Column:
    """Whether a document is in the sample: its rank is low enough in a fill that it is small enough for."""
    return F.exists(fills, lambda f: (f["gap"] > 0) & (F.col("_size") <= f["gap"]) & (F.col("_rank") <= f["cut"]))


def _next_fill(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds to each source's fills the rank up to which the documents still outside fit into ``gap``, the words still missing."""
    outside = (ranked.join(plan, "_source").where((F.col("_size") <= F.col("gap")) & ~_taken())
               .select("_source", "_size", "_rank", "gap", F.floor(F.col("_rank") * RANK_RANGES).alias("range")))
    in_order = Window.partitionBy("_source").orderBy("range")
    ranges = (outside.groupBy("_source", "range").agg(F.sum("_size").alias("words"), F.first("gap").alias("gap"))
              .withColumn("upto", F.sum("words").over(in_order)).groupBy("_source")
              .agg(F.max(F.when(F.col("upto") <= F.col("gap"), F.col("upto"))).alias("below"),
                   F.min(F.when(F.col("upto") > F.col("gap"), F.col("range"))).alias("range")))
    by_rank = Window.partitionBy("_source").orderBy("_rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (outside.join(ranges, ["_source", "range"])  # the one range in which the words run out
              .withColumn("upto", F.coalesce("below", F.lit(0)) + F.sum("_size").over(by_rank)).where("upto <= gap")
              .groupBy("_source").agg(F.max("_rank").alias("rank"), F.max("upto").alias("upto")))
    cut = F.when(F.col("range").isNull(), F.lit(1.0)).otherwise(F.coalesce("rank", F.col("range") / RANK_RANGES - 2.0**-50))
    return (plan.join(ranges, "_source", "left").join(inside, "_source", "left")
            .withColumns({"fills": F.concat("fills", F.array(F.struct("gap", cut.alias("cut")))),
                          "gap": F.col("gap") - F.coalesce("upto", "below", F.lit(0))})
            .select(plan.columns))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, most: float = MOST_COPIES,
                seed: int = 7) -> DataFrame:
    """Says how often each of ``docs`` (doc_id, text, source) goes into a mix with given source weights.

    Adds ``size`` (words), ``source_size``, ``target`` (words that its source should give, see
    :func:`source_targets`) and ``copies``.  All copies of a source's documents come near its target:
    short of it by less than the shortest document left out, as a rule.

    The draw depends on the rows and ``seed`` only, so reruns agree; rows equal in doc_id and text are
    drawn together.  A null source is a source of its own, a null text has no words.  Existing columns of the four names
    are replaced, all others kept; an empty table stays empty.  ``docs`` is read twice.
    """
    moved = out_of_the_way(docs, "_source", "_size", "_rank", "_whole", "_fills")
    docs = docs.withColumnsRenamed(moved)
    ranked = materialize(_with_rank(docs, seed).select("source", "_source", "_size", "_rank"), "ranks")
    sources = ranked.groupBy("_source").agg(F.first("source").alias("source"), F.sum("_size").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    plan = materialize(
        source_targets(sources, weights, share, most).withColumn("whole", copies)
        .select("_source", "source_size", "target", "whole",
                F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)).alias("gap"),
                F.expr("cast(array() as array<struct<gap: double, cut: double>>)").alias("fills")), "mix-plan")
    for _ in range(FILLS):
        plan = materialize(_next_fill(ranked, plan), "mix-plan")
    extra = ("size", "source_size", "target", "copies")
    plan = plan.select("_source", "source_size", "target", F.col("whole").alias("_whole"), F.col("fills").alias("_fills"))
    return (_with_rank(docs.drop(*extra), seed).join(plan, "_source")
            .withColumns({"size": F.col("_size"), "copies": (F.col("_whole") + _taken("_fills").cast("int")).cast("int")})
            .select(*(c for c in docs.columns if c not in extra), *extra)
            .withColumnsRenamed({new: old for old, new in moved.items()}))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that each document gives to a mix of one and a half times the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    return (mix_sources(docs.select("doc_id", "text", "source"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
