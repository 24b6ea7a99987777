"""Packing documents into training sequences of several lengths with no padding to speak of.

Each task tokenises its documents and fills a buffer.  A full buffer is packed tier by tier:
pieces are routed to the shortest context length that holds them, each tier's windows are
filled from its own pieces first, and what remains open is filled from shorter tiers, the last
gap by cutting one piece.  Windows of one length are then grouped into training steps of equal
token counts.  Nothing is shuffled: a window holds documents of one task only.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources.tables import read_table

#: Context lengths, longest first; each a power of two.
TIERS = (4096, 2048, 1024, 512)
#: Tokens of a training step, a multiple of the longest tier.
STEP_TOKENS = 16 * 4096
#: Tokens that a task gathers before it packs them; bounds its memory together with the longest document.
BUFFER_TOKENS = 1 << 20
#: Word pieces kept by a tokenising task before it starts afresh.
CACHED_WORDS = 100_000
#: Characters tokenised in one go.
TOKENISED_CHARS = 1_000_000
END_OF_DOCUMENT = 2

Piece = tuple[int, int, int]  # length, document (by position in the buffer), start


class WordTokens:
    """Token ids of texts for byte-pair tokenizers with word ends that never join characters across white space.

    Texts are cut into words, each distinct word is looked up once, and the ids of the texts are put
    together from those of their words.  Words of plain letters, which the tokenizer neither splits nor
    changes but for case, are tokenised many at a time and told apart by their word ends.
    """

    #: Latin letters that keep their number in lower case, perhaps with a mark that is a token of its own.
    PLAIN = "^[A-Za-zÀ-ÖØ-Þà-öø-ÿ]+[.,]?$"

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        ends = [i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]
        self.is_end = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.is_end[ends] = True
        self.known: dict[str, bytes] = {}

    def _words(self, words: list[str], plain: list[bool]) -> list[bytes]:
        """Ids of distinct words as little-endian 32-bit bytes."""
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        new = [w for w, p in zip(words, plain) if p and w not in known]
        if new:
            parts = [" ".join(new[i:i + 1000]) for i in range(0, len(new), 1000)]
            found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
            ids = np.concatenate([np.asarray(f.ids, "<u4") for f in found])
            ends = (4 * (np.flatnonzero(self.is_end[ids]) + 1)).tolist()
            if len(ends) != len(new):
                raise ValueError("the tokenizer splits words of plain letters")
            joined = ids.tobytes()
            known.update(zip(new, map(joined.__getitem__, map(slice, [0, *ends], ends))))
        new = [w for w, p in zip(words, plain) if not p and w not in known]
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[word] = np.asarray(found.ids, "<u4").tobytes()
        return list(map(known.__getitem__, words))

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        lists = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        plain = pc.match_substring_regex(words.dictionary, self.PLAIN)
        marks = [pc.and_(plain, pc.ends_with(words.dictionary, mark)).to_numpy(zero_copy_only=False) for mark in ".,"]
        cores = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(words.dictionary, ".,")), words.dictionary).dictionary_encode()
        is_plain = pc.match_substring_regex(cores.dictionary, self.PLAIN.replace("[.,]?", "")).to_numpy(zero_copy_only=False).tolist()
        of_core = self._words(cores.dictionary.to_numpy(zero_copy_only=False).tolist(), is_plain)
        of_word = list(map(of_core.__getitem__, cores.indices.to_numpy().tolist()))
        for mark, marked in zip(self._words([".", ","], [False, False]), marks):
            for i in np.flatnonzero(marked).tolist():
                of_word[i] += mark
        sizes = np.fromiter(map(len, of_word), np.int64, len(of_word)) // 4
        flat, starts = np.frombuffer(b"".join(of_word), "<u4"), np.cumsum(sizes) - sizes
        at = words.indices.to_numpy()
        taken = sizes[at]
        upto = np.cumsum(taken)
        ids = flat[np.repeat(starts[at] - upto + taken, taken) + np.arange(upto[-1] if len(upto) else 0)]
        ends = np.r_[0, upto][lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        return [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of this worker process, which keeps its words from task to task.

    It runs in one thread: other tasks use the other cores, and every thread would keep memory of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path)


def pack_pieces(pieces: Iterable[Piece], tiers: tuple[int, ...] = TIERS, last: bool = True) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Packs pieces into full windows: (window length, its pieces) each, and the pieces left over.

    Whole windows of the longest tier are cut off first.  The rest of each piece goes to the
    shortest tier that holds it; a window takes the longest piece of its tier, then the longest
    piece of any tier that still fits, until a piece must be cut to close the gap.  With ``last``
    the tokens that fill no window end in sequences whose lengths are powers of two, so that
    nothing is padded; without it they are returned for the next buffer.
    """
    longest, windows, open_ = tiers[0], [], []
    for length, doc, start in pieces:
        while length >= longest:
            windows.append((longest, [(longest, doc, start)]))
            length, start = length - longest, start + longest
        if length:
            open_.append((length, doc, start))
    open_.sort()
    total = sum(p[0] for p in open_)
    while open_ and total >= tiers[-1]:
        size = next((t for t in reversed(tiers) if t >= open_[-1][0]), longest)
        if size > total:
            size = next(t for t in tiers if t <= total)
        window, gap = [], size
        while gap:
            at = bisect_right(open_, (gap, float("inf"), 0)) - 1
            if at >= 0:
                piece = open_.pop(at)
            else:  # every piece left is longer than the gap: cut the shortest
                length, doc, start = open_.pop(0)
                piece = (gap, doc, start)
                insort(open_, (length - gap, doc, start + gap))
            window.append(piece)
            gap -= piece[0]
        windows.append((size, window))
        total -= size
    if last:
        while total:
            size, window = 1 << (total.bit_length() - 1), []
            gap = size
            while gap:
                length, doc, start = open_.pop()
                piece = (min(gap, length), doc, start)
                if length > gap:
                    open_.append((length - gap, doc, start + gap))
                window.append(piece)
                gap -= piece[0]
            windows.append((size, window))
            total -= size
        open_ = []
    return windows, open_


OUTPUT = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("window", pa.int32()),
    ("step_group", pa.int64()), ("ids", pa.list_(pa.int32()))])


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about :data:`TOKENISED_CHARS` characters, or one text if that is longer."""
    for batch in batches:
        chars = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(chars // TOKENISED_CHARS, prepend=0)).tolist()
        for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
            if stop > start:
                yield batch.slice(start, stop - start)


def pack_documents(docs: DataFrame, tokenizer: str, tiers: tuple[int, ...] = TIERS, end_id: int = END_OF_DOCUMENT,
                   with_ids: bool = True) -> DataFrame:
    """Tokenises ``docs`` (doc_id, text) and packs all tokens into sequences; one row per piece.

    Returns ``doc_id, start, length`` (the piece within its document's tokens), ``ids_crc32``
    (of the ids as little-endian 32-bit), ``doc_tokens``, ``sequence_id, offset`` (its place),
    ``window`` (tokens of the sequence), ``step_group`` (sequences of one window length that
    make up a training step) and, unless ``with_ids`` is off, the ``ids``.

    ``tokenizer`` is a tokenizer file that every executor can read; it must treat spaces and line
    breaks as borders.  A document's ids end in ``end_id``, so a null or empty text is that one
    id.  Repeated rows are packed as often as they come; an empty table gives no rows; other
    columns are ignored.  Windows are always full: the tokens that a task has left at its end
    make sequences whose lengths are powers of two.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_tokens(tokenizer), np.asarray([end_id], "<u4").tobytes()
        sequence = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 33
        first, in_tier = sequence, dict.fromkeys(tiers, 0)
        held: list[tuple[int | None, bytes, int]] = []  # doc_id, ids from `cut` on, cut
        tokens = 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, held, tokens
            windows, rest = pack_pieces(open_pieces, tiers, last)
            columns: dict[str, list] = {name: [] for name in OUTPUT.names}
            for size, window in windows:
                number = in_tier[size] = in_tier.get(size, 0) + size
                group = first + (size.bit_length() << 27) + (number - 1) // STEP_TOKENS
                offset = 0
                for length, doc, start in window:
                    doc_id, ids, all_tokens = held[doc]
                    piece = ids[4 * start:4 * (start + length)]
                    values = (doc_id, start, length, zlib.crc32(piece), all_tokens, sequence, offset, size, group,
                              np.frombuffer(piece, "<i4") if with_ids else None)
                    for column, value in zip(columns.values(), values):
                        column.append(value)
                    offset += length
                sequence += 1
            if windows:
                yield pa.RecordBatch.from_pydict(columns, OUTPUT)
            kept = sorted({p[1] for p in rest})
            place = {doc: i for i, doc in enumerate(kept)}
            held = [held[doc] for doc in kept]
            open_pieces[:] = [(length, place[doc], start) for length, doc, start in rest]
            tokens = sum(p[0] for p in rest)

        open_pieces: list[Piece] = []
        for batch in _portions(batches):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.ids(batch["text"])):
                ids = ids.tobytes() + end
                n = len(ids) // 4
                open_pieces.append((n, len(held), 0))
                held.append((doc_id, ids, n))
                tokens += n
                if tokens >= BUFFER_TOKENS:
                    yield from packed(last=False)
            pa.default_memory_pool().release_unused()  # or the worker keeps it through later stages
        yield from packed(last=True)

    packed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
              "window int, step_group long, ids array<int>")
    return packed if with_ids else packed.drop("ids")


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of the documents goes in the training sequences, with a checksum of each piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), path, with_ids=False)
