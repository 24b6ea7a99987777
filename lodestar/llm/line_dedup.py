"""Removing lines that many documents repeat.

Every line becomes a hash with its document and position.  The hashes are range-partitioned and
sorted by hash, document and position, so one pass over each partition sees the lines of a key
together and keeps those of the first document.  The result is a compressed bitmap of kept
lines per document; texts stay where they are until the bitmaps are applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.common import out_of_the_way
from lodestar.session import materialize
from lodestar.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCUMENTS = 3
ASCII_SPACE = b" \t\n\x0b\x0c\r"
#: Stands for a null doc_id.
NO_ID = -(2**63)
LINE_SCHEMA = "h1 long, h2 long, doc_id long, text_hash long, pos int"


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line whose key has at least ``min_chars`` code points: 128-bit key hash, document, position."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at, positions = [], [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                if text is None or len(text) < min_chars:
                    continue
                for pos, line in enumerate(text.encode("utf-8", "replace").lower().split(b"\n")):
                    key = line.strip(ASCII_SPACE)  # bytes.lower() changes A-Z only
                    if len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8")) >= min_chars):
                        keys.append(xxhash.xxh3_128_digest(key))
                        at.append(i)
                        positions.append(pos)
            both = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
            take = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(both[:, 0]), pa.array(both[:, 1]), batch["doc_id"].take(take), batch["text_hash"].take(take),
                 pa.array(positions, pa.int32())], names=["h1", "h2", "doc_id", "text_hash", "pos"])
    return (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(hashes, LINE_SCHEMA))


FOUND = pa.schema([("h1", pa.int64()), ("h2", pa.int64()), ("doc_id", pa.int64()), ("text_hash", pa.int64()),
                   ("pos", pa.int32()), ("kind", pa.string())])


def _stream_repeats(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[pa.RecordBatch]:
    """Reads rows sorted by key and falling doc_id and yields, by ``kind``, the lines to ``drop``.

    A key may go on in the next partition, so the lines that only their key's other partitions can
    decide come out as ``open``, with up to ``min_documents`` first documents of the partition's
    first and last key as ``head``.  Holds one batch and the undecided lines of one key.
    """
    key, count, last_doc, heads, is_first = None, 0, None, [], True
    waiting: list[pa.RecordBatch] = []  # lines of `key` outside its first document while its documents are too few

    def lines(batch: pa.RecordBatch, kind: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array([kind] * len(batch), pa.string())], schema=FOUND)

    def head_rows() -> pa.RecordBatch:
        n = len(heads)
        return pa.RecordBatch.from_pydict({"h1": [key[0]] * n, "h2": [key[1]] * n, "doc_id": heads, "text_hash": [0] * n,
                                           "pos": [0] * n, "kind": ["head"] * n}, FOUND)

    for batch in batches:
        if not len(batch):
            continue
        h1, h2, docs = (batch[c].to_numpy() for c in ("h1", "h2", "doc_id"))
        starts = np.flatnonzero(np.r_[True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])])
        new_doc = np.r_[True, docs[1:] != docs[:-1]]
        new_doc[starts] = True
        goes_on = key == (h1[0], h2[0])
        if goes_on:
            new_doc[0] = last_doc != docs[0]
        ends = np.r_[starts[1:], len(h1)]
        seen = np.cumsum(new_doc)
        before = seen[starts] - new_doc[starts]  # documents of earlier keys in this batch
        totals = seen[ends - 1] - before
        nth = seen - np.repeat(before, ends - starts)
        if goes_on:
            totals[0] += count
            nth[:ends[0]] += count
        elif key is not None:
            if is_first:
                yield head_rows()
            is_first, waiting = False, []
        if waiting and totals[0] >= min_documents:
            yield from (lines(w, "drop") for w in waiting)
            waiting = []
        open_until = ends[0] if is_first else 0  # the partition's first key may have begun earlier
        if open_until:
            yield lines(batch.slice(0, open_until), "open")
        if len(starts) > 1:
            if is_first:
                key, heads = (h1[0], h2[0]), _heads(heads if goes_on else [], docs[:ends[0]], min_documents)
                yield head_rows()
            is_first, waiting = False, []
        repeat = nth > 1
        repeat[:open_until] = False
        enough = np.repeat(totals, ends - starts) >= min_documents
        if (repeat & enough).any():
            yield lines(batch.filter(pa.array(repeat & enough)), "drop")
        last = repeat & ~enough
        last[:starts[-1]] = False
        if last.any():
            waiting.append(batch.filter(pa.array(last)))
        heads = _heads(heads if goes_on and len(starts) == 1 else [], docs[starts[-1]:], min_documents)
        key, count, last_doc = (h1[-1], h2[-1]), int(totals[-1]), docs[-1]
    if key is not None:
        yield from (lines(w, "open") for w in waiting)
        yield head_rows()


def _heads(so_far: list[int], docs: np.ndarray, most: int) -> list[int]:
    """The first ``most`` distinct documents of a key, given those found before."""
    if len(so_far) >= most:
        return so_far
    return list(dict.fromkeys([*so_far, *np.unique(docs)[::-1][:most].tolist()]))[:most]


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Which lines of ``docs`` (doc_id, text) to keep so that a repeated line stays in one document only.

    A line's key is the line without ASCII white space at its ends and with A-Z in lower case.  Keys of
    at least ``min_chars`` code points that ``min_documents`` documents hold lose their lines in all of
    them but the one with the largest doc_id.

    Returns ``doc_id, text_hash, keep`` for the documents that lose lines: ``keep`` is a compressed
    bitmap with a bit per line that reaches past the last one dropped; later lines stay.  ``text_hash``
    (xxhash64) tells rows apart that share a doc_id.  Such rows count as one document, as do all
    rows with a null doc_id, which sort below all others (``doc_id`` is then the smallest long).
    Null and empty texts and tables lose nothing; other columns are ignored.

    Ranges are cut by hash and document, so a line found in a third of all documents is spread over
    many tasks; what such tasks leave open is settled by the few first documents that each reports.
    """
    ranged = (_line_hashes(docs, min_chars).repartitionByRange(F.col("h1"), F.col("h2"), F.col("doc_id").desc())
              .sortWithinPartitions("h1", "h2", F.desc("doc_id"), "text_hash", "pos"))
    found = materialize(ranged.mapInArrow(lambda b: _stream_repeats(b, min_documents), LINE_SCHEMA + ", kind string"), "lines")
    keys = (found.where("kind = 'head'").groupBy("h1", "h2")  # at most two keys for each partition
            .agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("first")).where(F.col("n") >= min_documents))
    settled = found.where("kind = 'open'").join(F.broadcast(keys), ["h1", "h2"]).where("doc_id <> first")
    columns = ["doc_id", "text_hash", "pos"]

    @F.pandas_udf("binary")
    def bitmap(dropped: pd.Series) -> pd.Series:
        return dropped.map(_bitmap)

    return (found.where("kind = 'drop'").select(columns).unionByName(settled.select(columns))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("pos").alias("dropped"))
            .select("doc_id", "text_hash", bitmap("dropped").alias("keep")))


def _bitmap(dropped: np.ndarray) -> bytes:
    keep = np.ones(8 * (max(dropped) // 8 + 1), bool)  # whole bytes
    keep[np.asarray(dropped)] = False
    return zlib.compress(np.packbits(keep).tobytes())


def _kept(text: str, keep: bytes) -> tuple[str, int]:
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    lines = text.split("\n")
    kept = [line for line, bit in zip(lines, bits) if bit] + lines[len(bits):]
    return "\n".join(kept), len(lines) - len(kept)


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text`` and a column ``n_dropped``; see :func:`keep_bitmaps`.

    Every row and every other column stays; a text that loses all its lines becomes empty.
    """
    @F.pandas_udf("text string, n long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, keeps in batches:
            yield pd.DataFrame([(None, 0) if k is None else _kept(t, k) for t, k in zip(texts, keeps)], columns=["text", "n"])

    moved = out_of_the_way(docs, "_doc", "_hash", "_keep", "_cut")
    docs = docs.withColumnsRenamed(moved)
    bitmaps = keep_bitmaps(docs, min_chars, min_documents).withColumnsRenamed({"doc_id": "_doc", "text_hash": "_hash", "keep": "_keep"})
    same = (F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)) == F.col("_doc")) & (F.xxhash64("text") == F.col("_hash"))
    return (docs.join(bitmaps, same, "left")
            .withColumn("_cut", cut(F.when(F.col("_keep").isNotNull(), F.col("text")), "_keep"))
            .withColumns({"text": F.when(F.col("_keep").isNull(), F.col("text")).otherwise(F.col("_cut.text")),
                          "n_dropped": F.col("_cut.n")})
            .drop("_doc", "_hash", "_keep", "_cut").withColumnsRenamed({new: old for old, new in moved.items()}))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of lines, how many of them other documents repeat, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    lines = F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1
    return (drop_repeated_lines(docs.withColumn("n_lines", F.coalesce(lines, F.lit(1)).cast("long")))
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")))
