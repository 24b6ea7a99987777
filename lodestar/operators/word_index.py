"""A stored index of the words of text lines, for word and phrase searches that do not scan the lines.

The index is a Parquet table with a row per word and line.  It is laid out by word: words are hashed
into folders, and inside a folder the rows are sorted by word and line over as many files as they fill,
so a very common word has files of its own.  A lookup opens one folder and skips what its statistics
rule out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar import fs
from lodestar.functions.text import line_tokens
from lodestar.operators.text import tokenize

#: Folders that words are hashed into.
FOLDERS = 64
_FOLDERS_FILE = "_FOLDERS"


def _folder(word: str | Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(folders)).cast("int")


def write_word_index(lines: DataFrame, path: str, folders: int = FOLDERS, partitions: int | None = None) -> None:
    """Index ``lines`` (line_id, line; one row per line_id) in the new folder ``path``.

    A row is (word, line_id, positions): the 1-based places of the word among the tokens of the line.
    Lines that are null or have no token do not occur.  Fails if ``path`` exists.
    """
    words = (tokenize(lines.repartition("line_id"), keep=["line_id"], with_position=True)
             .groupBy("line_id", "word").agg(F.sort_array(F.collect_list("pos")).alias("positions"))
             .select("word", "line_id", "positions", _folder("word", folders).alias("folder")))
    order = ["folder", "word", "line_id"]
    laid_out = words.repartitionByRange(partitions, *order) if partitions else words.repartitionByRange(*order)
    laid_out.sortWithinPartitions(*order).write.partitionBy("folder").parquet(path)
    fs.write_text_file(lines.sparkSession, f"{path}/{_FOLDERS_FILE}", str(folders))


def read_word_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole index: (word, line_id, positions)."""
    return spark.read.schema("word string, line_id bigint, positions array<int>, folder int").parquet(path).select("word", "line_id", "positions")


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """(line_id, positions) of the lines that contain ``word`` as a whole token; reads one folder of the index."""
    folders = int(fs.read_text_file(spark, f"{path}/{_FOLDERS_FILE}") or FOLDERS)
    folder = spark.range(1).select(_folder(F.lit(word), folders)).first()[0]
    index = spark.read.schema("word string, line_id bigint, positions array<int>, folder int").parquet(path)
    return index.where((F.col("folder") == folder) & (F.col("word") == word)).select("line_id", "positions")


def find_phrase(spark: SparkSession, path: str, phrase: str) -> DataFrame:
    """(line_id, positions) of the lines in which the tokens of ``phrase`` follow each other; positions are where it starts.

    The phrase is cut into tokens like a line.  Each further word keeps only the starts that it continues.
    """
    words = spark.range(1).select(line_tokens(F.lit(phrase)).alias("w")).first()["w"]
    if not words:
        return spark.createDataFrame([], "line_id bigint, positions array<int>")
    found = find_word(spark, path, words[0])
    for offset, word in enumerate(words[1:], 1):
        after = find_word(spark, path, word).select("line_id", F.transform("positions", lambda p: p - F.lit(offset)).alias("starts"))
        found = (found.join(after, "line_id").select("line_id", F.array_intersect("positions", "starts").alias("positions"))
                 .where(F.size("positions") > 0))
    return found
