"""Landing-table housekeeping: reader acceptance report, clean corpus table, cumulative word counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.time import day_of
from lodestar.operators.text import word_count
from lodestar.plans.sql import duck_tokens
from lodestar.session import new_work_dir
from lodestar.sources import versioned
from lodestar.sources.landing import (check_corpus_lines, check_edge_lines, check_labeled_lines, check_link_lines,
                                      check_rating_lines, check_vector_lines)
from lodestar.sources.tables import read_table

READERS = {
    "corpus_lines": check_corpus_lines,
    "labeled_lines": check_labeled_lines,
    "link_lines": check_link_lines,
    "edge_lines": check_edge_lines,
    "rating_lines": check_rating_lines,
    "vector_lines": check_vector_lines,
}


def malformed_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing table: rows, null lines, and non-null lines skipped, rejected and accepted."""
    parts = []
    for name, check in READERS.items():
        c = check(read_table(spark, tables_dir, name))
        null = F.col("line").isNull()
        parts.append(c.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(null, 1)).alias("n_null"),
            F.count(F.when(~null & (F.col("status") == "skipped"), 1)).alias("n_skipped"),
            F.count(F.when(~null & (F.col("status") == "rejected"), 1)).alias("n_rejected"),
            F.count(F.when(~null & (F.col("status") == "accepted"), 1)).alias("n_accepted")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- clean corpus table ----------------------------------------------------------------

def merge_clean_lines(spark: SparkSession, target: str, rows: DataFrame) -> DataFrame:
    """Merge corpus rows into the versioned clean table keyed by ``line_id``.

    Redeliveries of a line id collapse to one row (a deterministic minimum over
    the whole row, pre-aggregated before the shuffle), so merging the same rows
    again, or any subset, leaves the table unchanged.
    """
    cols = ["line_id", "path", "ingested_at", "line"]
    old = versioned.read_latest(spark, target, "lines")
    both = rows.select(*cols) if old is None else old.select(*cols).unionByName(rows.select(*cols))
    merged = (both.groupBy("line_id").agg(F.min(F.struct("path", "ingested_at", "line")).alias("r"))
              .select("line_id", "r.path", "r.ingested_at", "r.line"))
    versioned.commit_version(spark, target, {"lines": merged})
    return versioned.read_latest(spark, target, "lines")


def clean_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus landed into a clean table, one row per line id (merged twice: idempotent)."""
    target = new_work_dir(spark, "clean-corpus")
    rows = read_table(spark, tables_dir, "corpus_lines")
    merge_clean_lines(spark, target, rows)
    return merge_clean_lines(spark, target, rows)


CLEAN_CORPUS_LINES_SQL = "SELECT DISTINCT line_id, path, ingested_at, line FROM corpus_lines"


# ---- cumulative word counts ----------------------------------------------------------------

def merge_word_count_days(spark: SparkSession, target: str, rows: DataFrame) -> DataFrame:
    """Add the word counts of the UTC landing days in ``rows`` to the stored table at ``target``.

    Days already recorded in the table's ledger are ignored, so merging a day
    twice changes nothing; days may arrive in any order.  Table: (word, n, days).
    """
    ledger = versioned.read_latest(spark, target, "days")
    counts = word_count(rows.withColumn("day", day_of("ingested_at")), by=["day"])
    if ledger is not None:
        counts = counts.join(ledger, "day", "left_anti")
    new_days = counts.select("day").distinct()
    fresh = counts.groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("days"))
    old = versioned.read_latest(spark, target, "counts")
    merged = fresh if old is None else (old.unionByName(fresh).groupBy("word")
                                        .agg(F.sum("n").alias("n"), F.sum("days").alias("days")))
    days = new_days if ledger is None else ledger.unionByName(new_days).distinct()
    versioned.commit_version(spark, target, {"counts": merged.select("word", F.col("n").cast("bigint"),
                                                                     F.col("days").cast("bigint")),
                                             "days": days})
    return versioned.read_latest(spark, target, "counts")


def word_count_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative word counts built by merging landing days in two batches, one of them twice."""
    rows = read_table(spark, tables_dir, "corpus_lines")
    target = new_work_dir(spark, "word-count-days")
    split = F.lit(dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc))
    late = rows.filter(F.col("ingested_at") >= split)
    merge_word_count_days(spark, target, late)
    merge_word_count_days(spark, target, rows.filter(F.col("ingested_at") < split))
    return merge_word_count_days(spark, target, late)


WORD_COUNT_INCREMENTAL_SQL = (
    "SELECT word, count(*)::BIGINT AS n, count(DISTINCT day)::BIGINT AS days FROM (SELECT "
    "floor(epoch_us(ingested_at) / 86400000000) AS day, unnest(" + duck_tokens() + ") AS word FROM corpus_lines "
    "WHERE line IS NOT NULL) GROUP BY word")
