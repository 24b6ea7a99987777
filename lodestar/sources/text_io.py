"""Text sources and sinks: one row per line in, text part files out.

Sinks write a folder of part files and fail if the folder exists, like the
original jobs; a sorted DataFrame is written partition by partition, so the
part files in name order hold the total order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, partitions: int | None = None,
               column: str = "line") -> DataFrame:
    """Rows of ``line`` from text files, or the ``line`` column of a Parquet landing table.

    Text is split on LF, CR and CRLF; invalid UTF-8 is replaced.  A Parquet table
    keeps all its columns, so landing ids and times travel with the lines.
    """
    if path.rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(path)
    else:
        df = spark.read.text(path).withColumnRenamed("value", column)
        if hasattr(F, "make_valid_utf8"):
            df = df.withColumn(column, F.make_valid_utf8(column))
    if partitions:
        df = df.repartition(partitions)
    return df


def write_lines(df: DataFrame, path: str, *cols: str) -> None:
    """Write each row as one text line: the given columns joined by single spaces."""
    cols = cols or ("line",)
    line = F.col(cols[0]) if len(cols) == 1 else F.concat_ws(" ", *[F.col(c) for c in cols])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def pair_line(key, value):
    """``(key,value)`` as the original jobs render a pair; doubles print as on the JVM (``1.0E-4``)."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit("("), F.coalesce(k.cast("string"), F.lit("null")), F.lit(","),
                    F.coalesce(v.cast("string"), F.lit("null")), F.lit(")"))


def write_pairs(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write ``(key,value)`` text lines."""
    df.select(pair_line(key, value).alias("value")).write.mode("errorifexists").text(path)
