"""Jobs over the plain-text corpus (``corpus_lines``): sort, grep, word count and profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.text import line_tokens
from lodestar.functions.time import day_of, hour_start
from lodestar.operators.text import (grep, grep_any, number_sorted, sort_lines, sorted_with_positions,
                                     tokenize, word_count)
from lodestar.operators.sketches import heavy_hitters
from lodestar.operators.topk import top_k
from lodestar.operators.word_index import read_word_index, write_word_index
from lodestar.plans.sql import duck_hour, duck_tokens
from lodestar.session import new_work_dir
from lodestar.sources.tables import read_table, table_path
from lodestar.sources.text_io import read_lines, write_lines, write_pairs

GREP_KEYWORD = "zu"
KEYWORDS = ("zu", "ish", "Home", "ñ", "～")
TOP_WORDS = 100


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


# ---- the three original text jobs, file to file ------------------------------

def run_sort(spark: SparkSession, input_path: str, output_path: str,
             partitions: int | None = None, utf16: bool = False) -> DataFrame:
    """Sort every line ascending and write them as ordered text part files.

    Returns (pos, line).  Fails if ``output_path`` exists.
    """
    numbered = number_sorted(sort_lines(read_lines(spark, input_path), "line", utf16, partitions))
    write_lines(numbered, output_path, "line")
    return numbered.select("pos", "line")


def run_grep(spark: SparkSession, input_path: str, keyword: str, output_path: str,
             partitions: int | None = None) -> DataFrame:
    """Write the lines containing ``keyword`` as text; returns the kept rows."""
    kept = grep(read_lines(spark, input_path, partitions), keyword)
    write_lines(kept, output_path, "line")
    return kept.select(*[c for c in ("line_id", "line") if c in kept.columns])


def run_word_count(spark: SparkSession, input_path: str, output_path: str,
                   partitions: int | None = None) -> DataFrame:
    """Count words and write ``(word,n)`` lines; returns (word, n)."""
    counts = word_count(read_lines(spark, input_path, partitions))
    if partitions:
        counts = counts.repartition(partitions, "word")
    write_pairs(counts, output_path, "word", "n")
    return counts


def sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus line in ascending UTF-8 order with its 1-based position, also written as text."""
    return run_sort(spark, table_path(tables_dir, "corpus_lines"), new_work_dir(spark, "sort"))


def grep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rows containing the keyword, also written as text."""
    return run_grep(spark, table_path(tables_dir, "corpus_lines"), GREP_KEYWORD, new_work_dir(spark, "grep"))


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the whole corpus, written as ``(word,n)`` lines and read back."""
    return run_word_count(spark, table_path(tables_dir, "corpus_lines"), new_work_dir(spark, "wordcount"))


SORT_JOB_SQL = "SELECT row_number() OVER (ORDER BY line NULLS FIRST)::BIGINT AS pos, line FROM corpus_lines"
GREP_JOB_SQL = f"SELECT line_id, line FROM corpus_lines WHERE contains(line, '{GREP_KEYWORD}')"
WORD_COUNT_SQL = (f"SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest({duck_tokens()}) AS word "
                  "FROM corpus_lines WHERE line IS NOT NULL) GROUP BY word")


# ---- chained and per-file variants ---------------------------------------------

def sort_lines_utf16(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus line in UTF-16 code-unit order (the JVM's string order), with positions."""
    return sorted_with_positions(corpus(spark, tables_dir), "line", utf16=True).select("pos", "line")


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, pos, word): every token of every non-null line with its 1-based position."""
    return tokenize(corpus(spark, tables_dir), keep=["line_id"], with_position=True).select("line_id", "pos", "word")


TOKENIZE_LINES_SQL = (f"SELECT line_id, generate_subscripts(t, 1)::INT AS pos, unnest(t) AS word "
                      f"FROM (SELECT line_id, {duck_tokens()} AS t FROM corpus_lines WHERE line IS NOT NULL)")


def grep_per_path(spark: SparkSession, tables_dir: str, keyword: str = GREP_KEYWORD) -> DataFrame:
    """(path, n_lines, n_matching) per corpus file; files without matches have n_matching 0."""
    c = corpus(spark, tables_dir)
    hit = F.coalesce(F.col("line").contains(keyword), F.lit(False))
    return c.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"),
                                 F.count(F.when(hit, 1)).alias("n_matching"))


GREP_PER_PATH_SQL = (f"SELECT path, count(*)::BIGINT AS n_lines, "
                     f"(count(*) FILTER (WHERE contains(line, '{GREP_KEYWORD}')))::BIGINT AS n_matching "
                     "FROM corpus_lines GROUP BY path")


def multi_keyword_grep(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """(keyword, line_id, line) for every row containing each keyword, in a single scan."""
    return grep_any(corpus(spark, tables_dir), keywords).select("keyword", "line_id", "line")


MULTI_KEYWORD_GREP_SQL = (
    "SELECT k.keyword, c.line_id, c.line FROM corpus_lines c JOIN (SELECT DISTINCT keyword FROM (VALUES "
    + ", ".join(f"('{k}')" for k in KEYWORDS) + ") v(keyword)) k ON contains(c.line, k.keyword)")


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts carried by two or more rows, with row, id and file counts."""
    c = corpus(spark, tables_dir).filter(F.col("line").isNotNull())
    return (c.groupBy("line").agg(F.count(F.lit(1)).alias("n_rows"),
                                  F.count_distinct("line_id").alias("n_ids"),
                                  F.count_distinct("path").alias("n_paths"))
            .filter(F.col("n_rows") >= 2))


DUPLICATE_LINES_SQL = ("SELECT line, count(*)::BIGINT AS n_rows, count(DISTINCT line_id)::BIGINT AS n_ids, "
                       "count(DISTINCT path)::BIGINT AS n_paths FROM corpus_lines WHERE line IS NOT NULL "
                       "GROUP BY line HAVING count(*) >= 2")


def word_count_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, word, n): word counts per corpus file."""
    return word_count(corpus(spark, tables_dir), by=["path"]).select("path", "word", "n")


WORD_COUNT_PER_PATH_SQL = (f"SELECT path, word, count(*)::BIGINT AS n FROM (SELECT path, unnest({duck_tokens()}) "
                           "AS word FROM corpus_lines WHERE line IS NOT NULL) GROUP BY path, word")


def top_words(spark: SparkSession, tables_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words, ranked by count descending then word ascending."""
    counts = word_count(corpus(spark, tables_dir))
    return (top_k(counts, [F.col("n").desc(), F.col("word").asc()], k, pos_col="rank")
            .select(F.col("rank").cast("int").alias("rank"), "word", "n"))


TOP_WORDS_SQL = (f"SELECT row_number() OVER (ORDER BY n DESC, word)::INT AS rank, word, n FROM ({WORD_COUNT_SQL}) "
                 f"QUALIFY rank <= {TOP_WORDS}")


def distinct_lines(df: DataFrame) -> DataFrame:
    """(line_id, line), one row per line id: rows sharing a line id are whole-row copies, so a
    hash ``distinct`` (partial before the shuffle) collapses them, however many there are."""
    return df.select("line_id", "line").distinct()


def word_line_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, n_lines, n): distinct line ids containing each word and its occurrences, copies removed."""
    lines = distinct_lines(corpus(spark, tables_dir))
    toks = tokenize(lines, keep=["line_id"])
    per_line = toks.groupBy("word", "line_id").agg(F.count(F.lit(1)).alias("c"))
    return per_line.groupBy("word").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("c").alias("n"))


WORD_LINE_FREQUENCY_SQL = (f"SELECT word, count(DISTINCT line_id)::BIGINT AS n_lines, count(*)::BIGINT AS n "
                           f"FROM (SELECT line_id, unnest({duck_tokens()}) AS word FROM (SELECT DISTINCT line_id, line "
                           "FROM corpus_lines WHERE line IS NOT NULL)) GROUP BY word")


def run_word_index(spark: SparkSession, input_path: str, output_path: str, partitions: int | None = None) -> DataFrame:
    """Index every word of the lines in the new folder ``output_path``; returns (word, line_id, positions)."""
    lines = read_lines(spark, input_path)
    if "line_id" not in lines.columns:
        lines = lines.withColumn("line_id", F.monotonically_increasing_id())
    write_word_index(distinct_lines(lines.filter(F.col("line").isNotNull())), output_path, partitions=partitions)
    return read_word_index(spark, output_path)


def word_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored word index of the corpus: where in which line each word stands."""
    return run_word_index(spark, table_path(tables_dir, "corpus_lines"), new_work_dir(spark, "word-index"))


WORD_INDEX_SQL = (f"SELECT word, line_id, list(pos::INT ORDER BY pos) AS positions FROM (SELECT line_id, unnest({duck_tokens()}) AS word, "
                  f"generate_subscripts({duck_tokens()}, 1) AS pos FROM (SELECT DISTINCT line_id, line FROM corpus_lines "
                  "WHERE line IS NOT NULL)) GROUP BY word, line_id")


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: rows, distinct ids, null, empty and blank lines, tokens, longest line, time range."""
    c = corpus(spark, tables_dir)
    line = F.col("line")
    n_tokens = F.when(line.isNotNull(), F.size(line_tokens(line))).otherwise(0)
    return c.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("line_id").alias("n_ids"),
        F.count(F.when(line.isNull(), 1)).alias("n_null"),
        F.count(F.when(line == "", 1)).alias("n_empty"),
        F.count(F.when((line != "") & (F.rtrim(line) == ""), 1)).alias("n_blank"),
        F.sum(n_tokens).cast("bigint").alias("n_tokens"),
        F.max(F.length(line)).cast("bigint").alias("max_chars"),
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"))


CORPUS_PROFILE_SQL = (
    "SELECT path, count(*)::BIGINT AS n_rows, count(DISTINCT line_id)::BIGINT AS n_ids, "
    "(count(*) FILTER (WHERE line IS NULL))::BIGINT AS n_null, (count(*) FILTER (WHERE line = ''))::BIGINT AS n_empty, "
    "(count(*) FILTER (WHERE line <> '' AND rtrim(line, ' ') = ''))::BIGINT AS n_blank, "
    f"coalesce(sum(CASE WHEN line IS NULL THEN 0 ELSE len({duck_tokens()}) END), 0)::BIGINT AS n_tokens, "
    "max(length(line))::BIGINT AS max_chars, min(ingested_at) AS first_at, max(ingested_at) AS last_at "
    "FROM corpus_lines GROUP BY path")


def hourly_line_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and UTC hour of landing: rows, null lines, code points and UTF-8 bytes."""
    c = corpus(spark, tables_dir)
    return c.groupBy("path", hour_start("ingested_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("line").isNull(), 1)).alias("n_null"),
        F.coalesce(F.sum(F.length("line")), F.lit(0)).cast("bigint").alias("n_chars"),
        F.coalesce(F.sum(F.octet_length("line")), F.lit(0)).cast("bigint").alias("n_bytes"))


HOURLY_LINE_VOLUME_SQL = (
    f"SELECT path, {duck_hour('ingested_at')} AS hour_start, count(*)::BIGINT AS n_rows, "
    "(count(*) FILTER (WHERE line IS NULL))::BIGINT AS n_null, coalesce(sum(length(line)), 0)::BIGINT AS n_chars, "
    "coalesce(sum(strlen(line)), 0)::BIGINT AS n_bytes FROM corpus_lines GROUP BY ALL")


def grep_sorted(spark: SparkSession, tables_dir: str, keyword: str = GREP_KEYWORD) -> DataFrame:
    """Grep then sort: matching lines in ascending order with positions, also written as text."""
    kept = grep(corpus(spark, tables_dir), keyword)
    numbered = number_sorted(sort_lines(kept, "line"))
    write_lines(numbered, new_work_dir(spark, "grep-sorted"), "line")
    return numbered.select("pos", "line")


GREP_SORTED_SQL = (f"SELECT row_number() OVER (ORDER BY line)::BIGINT AS pos, line FROM corpus_lines "
                   f"WHERE contains(line, '{GREP_KEYWORD}')")


def grep_word_count(spark: SparkSession, tables_dir: str, keyword: str = GREP_KEYWORD) -> DataFrame:
    """Word counts over only the lines that contain the keyword."""
    return word_count(grep(corpus(spark, tables_dir), keyword))


GREP_WORD_COUNT_SQL = (f"SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest({duck_tokens()}) AS word "
                       f"FROM corpus_lines WHERE contains(line, '{GREP_KEYWORD}')) GROUP BY word")


def word_counts_by_day(df: DataFrame) -> DataFrame:
    """(day, word, n) over UTC days of ``ingested_at``, whole-row copies included."""
    return word_count(df.withColumn("day", day_of("ingested_at")), by=["day"])


# ---- approximate summaries -----------------------------------------------------------

# Heavy words: report above 0.1% of all tokens, never below 0.05%, estimates within 0.025%.
HEAVY_SUPPORT = 0.001
HEAVY_ERROR = 0.00025


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: exact non-null line count and a HyperLogLog++ estimate of distinct words (1% rsd)."""
    c = corpus(spark, tables_dir).filter(F.col("line").isNotNull())
    lines = c.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"))
    words = tokenize(c, keep=["path"]).groupBy("path").agg(
        F.approx_count_distinct("word", 0.01).alias("approx_words"))
    return lines.join(words, "path", "left").select(
        "path", "n_lines", F.coalesce("approx_words", F.lit(0)).cast("bigint").alias("approx_words"))


def approx_heavy_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words with approximate counts from mergeable Misra-Gries summaries."""
    toks = tokenize(corpus(spark, tables_dir))
    return heavy_hitters(toks, HEAVY_SUPPORT, HEAVY_ERROR).select("word", F.col("n_est").cast("bigint"))


def approx_line_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: exact line count and approximate median and 95th percentile of line length."""
    c = corpus(spark, tables_dir).filter(F.col("line").isNotNull())
    q = F.percentile_approx(F.length("line"), [0.5, 0.95], 1000)
    return c.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q")).select(
        "path", "n_lines", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95"))
