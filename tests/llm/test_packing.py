import os
import subprocess
import sys
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from lodestar.llm.packing import pack_documents, pack_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_is_in_one_full_window(spark):
    odd = "İstanbul it's I'M 123 a\tb\r\nc <|endoftext|> \x1c　漢字 ß ẞ × ΣΑΣ a.b,. ..,, 😀👍🏽"
    rows = [(i, ("Some words, of text. " * (i * 7 % 400)) + odd[:i % 50]) for i in range(150)] + [(500, None), (501, ""), (3, "again"), (502, odd), (503, "word " * 30_000)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(2), PATH).collect()
    tokenizer, documents, windows = Tokenizer.from_file(PATH), defaultdict(list), defaultdict(list)
    for r in got:
        assert zlib.crc32(np.asarray(r["ids"], "<u4").tobytes()) == r["ids_crc32"] and len(r["ids"]) == r["length"]
        windows[r["sequence_id"]].append((r["offset"], r["length"], r["window"]))
        if r["doc_id"] != 3:
            documents[r["doc_id"]].append((r["start"], r["ids"]))
    for doc, text in rows:
        if doc != 3:
            assert sum((ids for _, ids in sorted(documents[doc])), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [2], doc
    for pieces in windows.values():
        at = 0
        for offset, length, window in sorted(pieces):
            assert offset == at
            at += length
        assert at == window and window & (window - 1) == 0 and window <= 4096


def test_nothing_to_pack(spark):
    assert pack_pieces([]) == ([], [])
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_tokenising_starts_no_threads():
    """A task has one core; the threads of a tokenizer would each keep memory."""
    code = ("import os, sys, pyarrow as pa\nfrom lodestar.llm.packing import word_tokens\nbefore = len(os.listdir('/proc/self/task'))\n"
            "word_tokens(sys.argv[1]).ids(pa.array([f'word{i} {i}' for i in range(5000)]))\nprint(len(os.listdir('/proc/self/task')) - before)")
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    assert subprocess.run([sys.executable, "-c", code, PATH], env=env, capture_output=True, text=True, check=True).stdout.strip() == "0"
