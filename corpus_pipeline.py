"""From raw documents to packed training sequences in five steps.

Each stage takes the documents that the one before it kept - columns doc_id, text, lang, source,
n_chars - and all but the last return such documents.  ``run`` writes the result of every stage
as Parquet and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.line_dedup import drop_repeated_lines
from lodestar.llm.mixing import mix_sources
from lodestar.llm.packing import pack_documents
from lodestar.llm.quality import fit_quality, score_quality
from lodestar.llm.shingle_join import near_duplicates
from lodestar.session import materialize
from lodestar.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier takes for junk."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model, "_score").where("_score >= 0.5").drop("_score")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines that several documents repeat; a document left without text goes."""
    cut = drop_repeated_lines(docs)
    return (cut.where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of every near-duplicate group, that with the smallest id; ids may repeat or be null."""
    # written, so that a row has the same key whenever it is read
    keyed = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    groups = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = groups.join(keyed.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("_row"))
    return keyed.join(kept, "_row", "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that every source has its share of the words."""
    mixed = mix_sources(docs)
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokens of all documents into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
