"""Sanitising texts: personal data by pattern, and terms that give it away by information content.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.  Each distinct value is a
protected entity.  How much a term reveals of an entity is their pointwise mutual information over
the corpus, counted in windows of words around the entity's mentions; as a share of the entity's
own information content it is 1 if the term occurs nowhere else.  Terms above one share are
generalised wherever they stand, those above a higher one removed.

Everything is DataFrame code: patterns run inside the JVM and spans are computed within the row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.common import out_of_the_way
from lodestar.session import materialize
from lodestar.sources.tables import read_table

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Kind, a quick test for texts worth searching, and the pattern.  Possessive groups do not backtrack, and a
#: match can start inside a run of its first characters only where the last match ended.
PATTERNS = {
    "email": ("@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": ("[0-9][.][0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": ("[0-9][ -]?[0-9]", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": ("[+][0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Spans of terms come after those, in this order.
REMOVED, GENERALISED = "removed", "generalised"
KINDS = (*PATTERNS, REMOVED, GENERALISED)
#: Words on either side of a mention that count as its context.
CONTEXT_WORDS = 5
#: Shares of an entity's information from which a term is generalised and removed.
DISCLOSES, IDENTIFIES = 0.95, 0.99
WORD = r"\p{L}++"


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(values: Column) -> Column:
    """Sums of an array up to each position: in every step each adds the sum that ends where its own begins."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))
    back = lambda i, k: i - F.pow(F.lit(2), k).cast("int")
    return F.aggregate(steps, values, lambda sums, k: F.transform(
        sums, lambda x, i: x + F.when(back(i, k) >= 0, F.get(sums, back(i, k))).otherwise(0)))


def find_spans(text: Column, pattern: Column, kind: int) -> Column:
    """Matches of a pattern, leftmost first: start, kind, end (code points, end exclusive) and the match."""
    def spans(found: Column) -> Column:
        gaps = F.slice(found["gaps"], 1, F.size(found["matches"]))  # what lies before each match
        ends = with_value(F.zip_with(gaps, found["matches"], lambda g, m: F.length(g) + F.length(m)), running_totals)
        return F.zip_with(found["matches"], ends, lambda m, end: F.struct(
            (end - F.length(m)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), m.alias("match")))

    return with_value(F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("matches"), F.split(text, pattern, -1).alias("gaps")), spans)


def _check(kind: str) -> Callable[[Column], Column]:
    """What a match of a pattern has to fulfil."""
    digits = lambda s: F.regexp_replace(s["match"], "[^0-9]", "")
    return {"email": lambda s: F.lit(True),
            "ip": lambda s: s["match"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
            "card": lambda s: F.length(digits(s)).between(14, 19) & F.call_function("luhn_check", digits(s)),
            "phone": lambda s: F.length(digits(s)).between(10, 15)}[kind]


def personal_spans(text: str = "text") -> Column:
    """All personal data that patterns find in a text, by start, then kind; matches that fail their check are dropped."""
    none = F.expr("cast(array() as array<struct<start: int, kind: int, end: int, match: string>>)")
    found = []
    for i, (kind, (hint, pattern)) in enumerate(PATTERNS.items()):
        spans = F.filter(find_spans(F.col(text), F.lit(pattern), i), _check(kind))
        found.append(F.when(F.col(text).rlike(hint), spans).otherwise(none))
    return F.array_sort(F.concat(*found))


def _contexts(found: DataFrame) -> DataFrame:
    """One row per mention of an entity: the entity and the distinct words of its context."""
    mention = found.where(F.size("personal") > 0).select("text", F.explode("personal").alias("m"))
    near = 24 * CONTEXT_WORDS  # characters that hold the context unless its words are very long
    start, end = F.col("m.start"), F.col("m.end")
    before = F.regexp_extract_all(F.lower(F.substring("text", F.greatest(start - near, F.lit(0)) + 1, F.least(start, F.lit(near)))), F.lit(WORD), F.lit(0))
    after = F.regexp_extract_all(F.lower(F.substring("text", end + 1, F.lit(near))), F.lit(WORD), F.lit(0))
    words = F.concat(F.slice(F.reverse(before), 1, CONTEXT_WORDS), F.slice(after, 1, CONTEXT_WORDS))
    return mention.select(F.lower("m.match").alias("entity"), F.array_distinct(words).alias("words"))


def revealing_terms(found: DataFrame) -> DataFrame:
    """Terms (term, removed) that disclose an entity of ``found`` (text, personal) to the degree set above.

    One mention is enough, since most personal data occurs once: a term beside it that is as rare gives it away.
    """
    contexts = materialize(_contexts(found), "entity-contexts")
    words = found.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("term"))
    counts = materialize(words.groupBy("term").agg(F.count("*").alias("n")), "term-counts")
    total = counts.agg(F.sum("n")).first()[0] or 1
    information = -F.log(F.least(F.col("mentions") / total, F.lit(0.5)))
    entities = contexts.groupBy("entity").agg(F.count("*").alias("mentions")).select("entity", information.alias("information"))
    together = contexts.select("entity", F.explode("words").alias("term")).groupBy("entity", "term").agg(F.count("*").alias("together"))
    # a share is reached by terms up to a number of occurrences: the highest over all entities decides, so each term is joined once
    most = lambda share: F.max(F.log("together") + (1 - share) * F.col("information"))
    limits = together.join(entities, "entity").groupBy("term").agg(most(DISCLOSES).alias("disclosing"), most(IDENTIFIES).alias("identifying"))
    return (limits.join(counts, "term").where(F.log("n") <= F.col("disclosing"))
            .select("term", (F.log("n") <= F.col("identifying")).alias("removed")))


def _term_spans(terms: str, kind: str) -> Column:
    chosen = F.filter(terms, lambda t: t["removed"] == F.lit(kind == REMOVED))["term"]
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(chosen, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(chosen) > 0, find_spans(F.col("text"), pattern, KINDS.index(kind)))


def find_disclosures(docs: DataFrame) -> DataFrame:
    """Adds ``spans`` to every row of ``docs`` (doc_id, text): what has to go from its whole text.

    Spans are structs of start, kind (a position in :data:`KINDS`), end and match, by start, then kind.
    Personal data found by pattern always stays; terms inside it are not reported again.

    Null and empty texts have no spans.  Repeated rows and ids are treated row by row.  An existing
    column ``spans`` is replaced, all others kept; an empty table stays empty.  Reads ``docs`` four times.
    """
    moved = out_of_the_way(docs, "_doc", "_hash", "_terms", "_personal")
    docs = docs.drop("spans").withColumnsRenamed(moved)
    text = F.coalesce("text", F.lit(""))
    terms = materialize(revealing_terms(docs.select(text.alias("text")).withColumn("personal", personal_spans())), "revealing-terms")
    # both small as a rule; Spark broadcasts them by their size on disk and shuffles them otherwise
    words = docs.select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_hash"),
                        F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("term"))
    held = materialize(words.join(terms, "term").groupBy("_doc", "_hash").agg(F.collect_set(F.struct("term", "removed")).alias("_terms")), "terms-by-text")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_hash"))
    personal = F.col("_personal")
    outside = F.filter(F.concat(_some(_term_spans("_terms", REMOVED)), _some(_term_spans("_terms", GENERALISED))),
                       lambda t: ~F.exists(personal, lambda p: (t["start"] < p["end"]) & (p["start"] < t["end"])))
    return (docs.withColumn("_personal", F.when(F.col("text").isNull(), _some(F.lit(None))).otherwise(personal_spans()))
            .join(held, same, "left")
            .withColumn("spans", F.when(F.col("_terms").isNull(), personal).otherwise(F.array_sort(F.concat(personal, outside))))
            .drop("_doc", "_hash", "_terms", "_personal").withColumnsRenamed({new: old for old, new in moved.items()}))


def _some(spans: Column) -> Column:
    return F.coalesce(spans, F.expr("cast(array() as array<struct<start: int, kind: int, end: int, match: string>>)"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` sanitised: personal data and generalised terms become their kind in brackets, removed terms go.

    See :func:`find_disclosures`, whose ``spans`` (positions in the old text) stay as a column.
    """
    state = F.struct(F.expr("cast(array() as array<string>)").alias("parts"), F.lit(0).alias("at"))

    def step(s: Column, span: Column) -> Column:
        label = F.get(F.array(*(F.lit("" if k == REMOVED else f"[{k.upper()}]") for k in KINDS)), span["kind"])
        kept = F.array(F.substring(F.col("text"), s["at"] + 1, span["start"] - s["at"]), label)
        return F.struct(F.when(span["start"] >= s["at"], F.concat(s["parts"], kept)).otherwise(s["parts"]).alias("parts"),
                        F.greatest(s["at"], span["end"]).alias("at"))

    text = F.aggregate("spans", state, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return find_disclosures(docs).withColumn("text", F.when(F.size("spans") > 0, text).otherwise(F.col("text")))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how much personal data of each kind it holds, and all spans that sanitising would change."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")
    return find_disclosures(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
