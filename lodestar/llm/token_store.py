"""Token ids of a corpus in compact files: byte planes of fixed-size blocks, with an index.

Documents are tokenised in ascending order of their ids and their tokens follow each other without
a gap.  Every so many ids make a block.  A block is transposed, so that the lowest bytes of all its
ids lie together, then the next ones, and each of these planes is compressed by itself: the upper
planes are nearly constant and take next to no space.  Beside the planes a block keeps where its
documents begin, and one small table keeps where every shard begins in the whole corpus, so a reader
finds any stretch of tokens without decoding what comes before it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.operators.text import sort_lines
from lodestar.session import new_work_dir
from lodestar.sources.tables import read_table

#: Ids in a block; only the last block of a shard has fewer.
BLOCK_IDS = 1 << 16
END_OF_DOCUMENT = 2
#: Pieces of text whose ids a tokenising task remembers before it starts afresh.
CACHED_PIECES = 1_000_000
#: Characters looked up in one go; a longer text is cut where tokens end.
PORTION = 1_000_000
ID = np.dtype("<u4")


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of a block of ids, lowest bytes first."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return [pack(plane.tobytes()) for plane in ids.astype(ID).view(np.uint8).reshape(-1, ID.itemsize).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that :func:`to_planes` stored."""
    unpack = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes], axis=1).ravel().view(ID)


class _Symbols(dict):
    """What byte-level tokenizers put in place of a character, for ``str.translate``."""

    def __init__(self):
        from tokenizers.pre_tokenizers import ByteLevel
        super().__init__()
        self.level = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = symbols = self.level.pre_tokenize_str(chr(code))[0][0]
        return symbols


class ByteTokens:
    """Token ids of texts for byte-level byte-pair tokenizers, whose tokens hold letters, digits or marks, after one blank at most.

    A text is cut where no token can reach across: before and after words of plain letters, and wherever a
    word ends and white space begins.  Each distinct piece is tokenised once: words of plain letters by the
    vocabulary alone, others many at a time as lines of one text, whose line breaks are tokens of their own.
    """

    PIECE = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[ \n.,;:!?]|\Z)|\n(?=[A-Za-z])|[ \n]*[^ \n]+|[ \n]+")
    PLAIN = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
    WORD_END = re.compile(r"(?<=\S)[ \n]")
    #: White space that may form a token with the blanks around it, so that pieces do not stand alone.
    OTHER_SPACE = re.compile(r"[^\S \n]")

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.symbols = _Symbols()
        self.line_break, = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}

    def _alone(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()

    def _learn(self, pieces: list[str]) -> None:
        """Remembers the ids of new pieces."""
        plain, split = set(filter(self.PLAIN.fullmatch, pieces)), self.tokenizer.model.tokenize
        for piece in plain:
            self.known[piece] = np.array([token.id for token in split(piece.translate(self.symbols))], ID).tobytes()
        pieces = [p for p in pieces if p not in plain]
        lines = [p for p in pieces if "\n" not in p and p[:2] != "  " and p != " "]
        parts = [lines[i:i + 1000] for i in range(0, len(lines), 1000)]
        for some, found in zip(parts, self.tokenizer.encode_batch_fast(list(map("\n".join, parts)), add_special_tokens=False)):
            ids = np.asarray(found.ids, ID)
            ends = (ID.itemsize * np.flatnonzero(np.r_[ids, ID.type(self.line_break)] == self.line_break)).tolist()
            if len(ends) != len(some):
                raise ValueError("the tokenizer joins line breaks with what is beside them")
            joined = ids.tobytes()
            self.known.update(zip(some, map(joined.__getitem__, map(slice, [0, *(e + ID.itemsize for e in ends)], ends))))
        for piece in set(pieces).difference(lines):
            self.known[piece] = self._alone(piece)

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        found, start = [], 0
        while start < len(text):
            end = self.WORD_END.search(text, start + PORTION)
            portion = text[start:end.start()] if end else text[start:]
            start += len(portion)
            if self.OTHER_SPACE.search(portion):
                found.append(self._alone(portion))
                continue
            if len(self.known) > CACHED_PIECES:
                self.known.clear()
            pieces = self.PIECE.findall(portion)
            ids = list(map(self.known.get, pieces))
            if None in ids:
                self._learn(list({piece for piece, known in zip(pieces, ids) if known is None}))
                ids = map(self.known.__getitem__, pieces)
            found += ids
        return b"".join(found)


@lru_cache(maxsize=1)
def byte_tokens(path: str) -> ByteTokens:
    """The tokenizer of this worker process, which keeps its pieces from task to task."""
    return ByteTokens(path)


BLOCK = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int32()), ("planes", pa.list_(pa.binary())),
                   ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64()))])


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_OF_DOCUMENT, block_ids: int = BLOCK_IDS) -> None:
    """Tokenises ``docs`` (doc_id, text) and writes all ids to the new folder ``path`` in ascending order of doc_id.

    Every document ends in ``end_id``, so a null or empty text is that one id.  Rows that share a doc_id
    follow each other in the order in which they are read; null ids come first.  Other columns are
    ignored, and an empty table makes an empty store.  ``tokenizer`` is a file that every executor can read.

    The folder holds ``blocks`` - per shard and block its compressed planes, the documents that begin in
    it and where in the shard they do - and ``shards``, where each shard begins in the corpus.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = byte_tokens(tokenizer), np.asarray([end_id], ID).tobytes()
        shard, width = TaskContext.get().partitionId(), block_ids * ID.itemsize
        held, number, done = bytearray(), 0, 0  # bytes not yet in a block, blocks written, ids in them
        doc_ids: list[int | None] = []
        doc_starts: list[int] = []

        def block(size: int) -> pa.RecordBatch:
            nonlocal number, done
            ids = np.frombuffer(bytes(held[:size]), ID)
            del held[:size]
            inside = np.searchsorted(doc_starts, done + len(ids))
            row = [[shard], [number], [len(ids)], [to_planes(ids)], [doc_ids[:inside]], [doc_starts[:inside]]]
            del doc_ids[:inside], doc_starts[:inside]
            number, done = number + 1, done + len(ids)
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, BLOCK)], schema=BLOCK)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(doc_id.as_py())
                doc_starts.append(done + len(held) // ID.itemsize)
                held += words.ids(text.as_py() or "") + end
                while len(held) >= width:
                    yield block(width)
        if held:
            yield block(len(held))

    spark = docs.sparkSession
    ordered = sort_lines(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id")
    ordered.mapInArrow(blocks, "shard int, block int, n_ids int, planes array<binary>, doc_ids array<long>, doc_starts array<long>").write.option(
        "compression", "none").parquet(f"{path}/blocks")
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    sizes.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{path}/shards")


TOKENS = pa.schema([("shard", pa.int32()), ("doc_id", pa.int64()), ("at", pa.int64()), ("ids", pa.binary())])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of blocks that come shard by shard in their order."""
    shard, begun, parts = None, None, []  # begun: the document that the last ids belong to

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), TOKENS)], schema=TOKENS)

    for batch in batches:
        for row in range(len(batch)):
            of_shard, n_ids, planes, doc_ids, doc_starts = (batch[c][row].as_py() for c in ("shard", "n_ids", "planes", "doc_ids", "doc_starts"))
            found = []
            if of_shard != shard:
                if begun:
                    found.append((shard, *begun, b"".join(parts)))
                shard, begun, parts, done = of_shard, None, [], 0
            ids = from_planes(planes).tobytes()
            cuts = [ID.itemsize * (start - done) for start in doc_starts]
            if begun:
                parts.append(ids[:cuts[0]] if cuts else ids)
            for doc_id, start, low, high in zip(doc_ids, doc_starts, cuts, [*cuts[1:], len(ids)]):
                if begun:
                    found.append((shard, *begun, b"".join(parts)))
                begun, parts = (doc_id, start), [ids[low:high]]
            done += n_ids
            if found:
                yield rows(found)
    if begun:
        yield rows([(shard, *begun, b"".join(parts))])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``,
    its tokens as little-endian unsigned 32-bit numbers in one binary value."""
    shards = spark.read.parquet(f"{path}/shards")
    blocks = spark.read.parquet(f"{path}/blocks")
    count = (shards.agg(F.max("shard")).first()[0] or 0) + 1
    found = (blocks.repartitionById(count, "shard").sortWithinPartitions("shard", "block")
             .mapInArrow(_documents, "shard int, doc_id long, at long, ids binary"))
    return (found.join(F.broadcast(shards.select("shard", F.col("start").alias("before"))), "shard")  # one row per shard
            .select("doc_id", (F.col("before") + F.col("at")).alias("start"), (F.length("ids") / ID.itemsize).cast("long").alias("n_tokens"), "ids"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the tokens of all documents to a store and reads them back: place, number and checksum per document."""
    path = new_work_dir(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
