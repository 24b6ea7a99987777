"""Parsers for the six landing tables, with quarantine of lines they cannot read.

Each ``check_*`` function keeps every input row and adds ``status``
(``accepted``, ``skipped`` or ``rejected``) and ``reason`` plus the parsed
columns; ``parse_*`` keeps the accepted rows with the typed columns only.  The
rules are those of the original line readers: whitespace-separated edges and
links, comma-separated ratings, space-separated vectors and labelled text whose
first token is the class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.text import (ascii_fields, comma_fields, is_decimal_integer,
                                     is_decimal_number, line_tokens)

ACCEPTED, SKIPPED, REJECTED = "accepted", "skipped", "rejected"
VECTOR_DIMENSIONS = 10
# Unix seconds accepted as a rating time: years 0001 to 9999, the range of Spark timestamps.
MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS = -62135596800, 253402300799


def _status(reason: Column, skip: Column | None = None) -> list[Column]:
    status = F.when(reason.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    if skip is not None:
        status = F.when(skip, F.lit(SKIPPED)).otherwise(status)
        reason = F.when(skip, F.lit(None).cast("string")).otherwise(reason)
    return [status.alias("status"), reason.alias("reason")]


def _first(*cases: tuple[Column, str]) -> Column:
    """The message of the first true condition, else null."""
    out = None
    for cond, msg in cases:
        out = F.when(cond, F.lit(msg)) if out is None else out.when(cond, F.lit(msg))
    return out.otherwise(F.lit(None).cast("string"))


def accepted(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("status") == ACCEPTED)


def rejected(checked: DataFrame) -> DataFrame:
    """Rejected rows: their landing id when the input has one, the raw line and the reason."""
    cols = [c for c in ("line_id", "line", "reason") if c in checked.columns]
    return checked.filter(F.col("status") == REJECTED).select(*cols)


def quarantine(checked: DataFrame, path: str) -> None:
    """Write the rejected rows (line id, raw line, reason) as a Parquet table."""
    rejected(checked).write.mode("errorifexists").parquet(path)


# ---- labelled training lines -------------------------------------------------

def check_labeled_lines(df: DataFrame) -> DataFrame:
    tokens = line_tokens("line")
    reason = _first((F.col("line").isNull(), "null line"), (F.size(tokens) == 0, "no tokens"))
    return (df.withColumn("_t", tokens)
            .select("*", *_status(reason))
            .withColumn("label", F.when(F.col("status") == ACCEPTED, F.get(F.col("_t"), 0)))
            .withColumn("words", F.when(F.col("status") == ACCEPTED,
                                        F.slice("_t", 2, F.greatest(F.size("_t") - 1, F.lit(0)))))
            .drop("_t"))


def parse_labeled_lines(df: DataFrame) -> DataFrame:
    """(line_id, label, words): the first token is the class, the rest its words."""
    return accepted(check_labeled_lines(df)).select("line_id", "label", "words")


# ---- crawled links -----------------------------------------------------------

def check_link_lines(df: DataFrame) -> DataFrame:
    f = ascii_fields("line")
    reason = _first((F.col("line").isNull(), "null line"), (F.size(f) < 2, "fewer than two fields"))
    return (df.withColumn("_f", f).select("*", *_status(reason))
            .withColumn("src", F.when(F.col("status") == ACCEPTED, F.get(F.col("_f"), 0)))
            .withColumn("dst", F.when(F.col("status") == ACCEPTED, F.get(F.col("_f"), 1)))
            .drop("_f"))


def parse_link_lines(df: DataFrame) -> DataFrame:
    """(line_id, src, dst, crawled_at) for every line with two whitespace-separated fields."""
    return accepted(check_link_lines(df)).select("line_id", "src", "dst", "crawled_at")


# ---- undirected edge export --------------------------------------------------

def check_edge_lines(df: DataFrame) -> DataFrame:
    f = ascii_fields("line")
    a, b = F.get(f, 0), F.get(f, 1)
    skip = F.col("line").isNull() | (F.col("line") == "") | F.col("line").startswith("#")
    reason = _first(
        (F.size(f) < 2, "fewer than two fields"),
        (~is_decimal_integer(a) | ~is_decimal_integer(b), "non-numeric vertex id"),
        (a.try_cast("bigint").isNull() | b.try_cast("bigint").isNull(), "vertex id out of range"),
    )
    ok = F.col("status") == ACCEPTED
    return (df.withColumn("_f", f).select("*", *_status(reason, skip))
            .withColumn("src", F.when(ok, F.get(F.col("_f"), 0).try_cast("bigint")))
            .withColumn("dst", F.when(ok, F.get(F.col("_f"), 1).try_cast("bigint")))
            .drop("_f"))


def parse_edge_lines(df: DataFrame) -> DataFrame:
    """(line_id, src, dst) with 64-bit vertex ids; comments and empty lines are skipped."""
    return accepted(check_edge_lines(df)).select("line_id", "src", "dst")


# ---- ratings feed ------------------------------------------------------------

def check_rating_lines(df: DataFrame) -> DataFrame:
    f = comma_fields("line")
    u, i, r = F.get(f, 0), F.get(f, 1), F.trim(F.get(f, 2))
    reason = _first(
        (F.col("line").isNull(), "null line"),
        (F.size(f) < 3, "fewer than three fields"),
        (~is_decimal_integer(u) | u.try_cast("int").isNull(), "bad user id"),
        (~is_decimal_integer(i) | i.try_cast("int").isNull(), "bad item id"),
        (~is_decimal_number(r), "bad rating"),
    )
    ok = F.col("status") == ACCEPTED
    t = F.get(F.col("_f"), 3)
    secs = F.when(is_decimal_integer(t), t.try_cast("bigint"))
    rated_at = F.when(secs.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(secs))
    return (df.withColumn("_f", f).select("*", *_status(reason))
            .withColumn("user_id", F.when(ok, F.get(F.col("_f"), 0).try_cast("int")))
            .withColumn("item_id", F.when(ok, F.get(F.col("_f"), 1).try_cast("int")))
            .withColumn("rating", F.when(ok, F.trim(F.get(F.col("_f"), 2)).try_cast("double")))
            .withColumn("rated_at", F.when(ok, rated_at))
            .drop("_f"))


def parse_rating_lines(df: DataFrame) -> DataFrame:
    """(line_id, user_id, item_id, rating, rated_at, received_at); rated_at is null without a time field."""
    return accepted(check_rating_lines(df)).select(
        "line_id", "user_id", "item_id", "rating", "rated_at", "received_at")


# ---- measurement vectors -----------------------------------------------------

def common_vector_length(lines: DataFrame) -> int | None:
    """How many numbers most non-empty lines hold, the smaller of two equally common lengths; None without such lines."""
    fields = F.size(F.split(F.rtrim("line"), " ", -1)).alias("d")
    common = lines.filter(F.rtrim("line") != "").groupBy(fields).count().orderBy(F.desc("count"), "d").first()
    return common["d"] if common else None


def check_vector_lines(df: DataFrame, dimensions: int = VECTOR_DIMENSIONS) -> DataFrame:
    f = F.split(F.rtrim("line"), " ", -1)
    values = F.transform(f, lambda x: x.try_cast("double"))
    reason = _first(
        (F.col("line").isNull(), "null line"),
        (F.col("line") == "", "empty line"),
        (F.exists(f, lambda x: x == ""), "empty field"),
        (F.size(f) != dimensions, f"not {dimensions} fields"),
        (~F.forall(f, lambda x: is_decimal_number(x)), "not a decimal number"),
        (F.exists(values, lambda v: F.isnan(v) | (F.abs(v) == float("inf"))), "not finite"),
    )
    return (df.withColumn("_f", f).select("*", *_status(reason))
            .withColumn("features", F.when(F.col("status") == ACCEPTED,
                                           F.transform("_f", lambda x: x.try_cast("double"))))
            .drop("_f"))


def parse_vector_lines(df: DataFrame, dimensions: int = VECTOR_DIMENSIONS) -> DataFrame:
    """(line_id, features) with ``dimensions`` finite doubles per accepted line."""
    return accepted(check_vector_lines(df, dimensions)).select("line_id", "features")


# ---- plain corpus ------------------------------------------------------------

def check_corpus_lines(df: DataFrame) -> DataFrame:
    reason = _first((F.col("line").isNull(), "null line"))
    return df.select("*", *_status(reason))
