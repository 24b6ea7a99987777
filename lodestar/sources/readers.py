"""One-call readers for each input format: read lines (text files or a landing table), parse,
and keep the accepted rows.  Rejected lines can be written aside with ``quarantine_path``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources import landing
from lodestar.sources.text_io import read_lines


def _lines(spark: SparkSession, path: str, partitions: int | None) -> DataFrame:
    df = read_lines(spark, path, partitions)
    if "line_id" not in df.columns:
        df = df.withColumn("line_id", F.monotonically_increasing_id())
    return df


def _read(spark, path, partitions, check, ts_col, cols, quarantine_path):
    df = _lines(spark, path, partitions)
    if ts_col not in df.columns:
        df = df.withColumn(ts_col, F.lit(None).cast("timestamp"))
    checked = check(df)
    if quarantine_path:
        landing.quarantine(checked, quarantine_path)
    return landing.accepted(checked).select(*cols)


def read_edges(spark: SparkSession, path: str, partitions: int | None = None,
               quarantine_path: str | None = None) -> DataFrame:
    """(src, dst) 64-bit vertex ids from a whitespace-separated edge list; '#' and empty lines skipped."""
    return _read(spark, path, partitions, landing.check_edge_lines, "exported_at", ["src", "dst"], quarantine_path)


def read_links(spark: SparkSession, path: str, partitions: int | None = None,
               quarantine_path: str | None = None) -> DataFrame:
    """(src, dst) page strings: the first two whitespace-separated fields of each line."""
    return _read(spark, path, partitions, landing.check_link_lines, "crawled_at", ["src", "dst"], quarantine_path)


def read_ratings(spark: SparkSession, path: str, partitions: int | None = None,
                 quarantine_path: str | None = None) -> DataFrame:
    """(user_id, item_id, rating, rated_at) from comma-separated lines."""
    return _read(spark, path, partitions, landing.check_rating_lines, "received_at",
                 ["user_id", "item_id", "rating", "rated_at"], quarantine_path)


def read_vectors(spark: SparkSession, path: str, partitions: int | None = None, dimensions: int | None = None,
                 quarantine_path: str | None = None) -> DataFrame:
    """(features) dense vectors from single-space-separated numbers.

    All have ``dimensions`` numbers, by default as many as most lines have; other lines are rejected.
    """
    def check(lines: DataFrame) -> DataFrame:
        return landing.check_vector_lines(lines, dimensions or landing.common_vector_length(lines) or landing.VECTOR_DIMENSIONS)

    return _read(spark, path, partitions, check, "measured_at", ["features"], quarantine_path)


def read_labeled_text(spark: SparkSession, path: str, partitions: int | None = None,
                      quarantine_path: str | None = None) -> DataFrame:
    """(label, words): the first token of each line is its class, the rest its words."""
    return _read(spark, path, partitions, landing.check_labeled_lines, "submitted_at", ["label", "words"],
                 quarantine_path)
