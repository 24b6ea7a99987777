import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestar.llm.token_store import from_planes, read_tokens, to_planes, write_tokens

# texts made up for the test: every kind of white space, marks, a special token's name, a text longer than a block
TEXTS = ["Hello world, it's  me.\n\n Really", "a \t b\n c", "", None, "  two  blanks  ", "x<|endoftext|> y\n", "été 東京 😀 a b   c",
         " ".join(f"word{i}" for i in range(3000)), "\n\n\n", "don't 'll  's 12 345 !?"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("n", [1, 5, 70_000])
def test_planes_round_trip(n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
    assert (from_planes(to_planes(ids)) == ids).all()


@pytest.mark.parametrize("partitions", [1, 5])
def test_reads_back_what_the_tokenizer_gives(spark, tmp_dir, tokenizer, partitions):
    rows = [(100 - i if i % 4 else i, text, "x") for i, text in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(partitions)
    write_tokens(docs, tokenizer, f"{tmp_dir}/store", block_ids=256)
    got = sorted(read_tokens(spark, f"{tmp_dir}/store").collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_file(tokenizer), 0
    want = {}
    for doc_id, text, _ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        want.setdefault(doc_id, []).append(np.asarray(ids, "<u4").tobytes())
    assert [r.doc_id for r in got] == sorted(r[0] for r in rows)
    for r in got:
        assert r.start == start and r.n_tokens * 4 == len(r.ids)
        want[r.doc_id].remove(bytes(r.ids))
        start += r.n_tokens
    assert not any(want.values())


def test_long_texts_are_cut_where_tokens_end(monkeypatch, tokenizer):
    from lodestar.llm import token_store
    monkeypatch.setattr(token_store, "PORTION", 3)
    plain, words = Tokenizer.from_file(tokenizer), token_store.ByteTokens(tokenizer)
    for text in filter(None, TEXTS):
        assert np.frombuffer(words.ids(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_null_ids_and_empty_tables(spark, tmp_dir, tokenizer):
    docs = spark.createDataFrame([(None, "a b"), (-3, "c"), (None, None)], "doc_id long, text string")
    write_tokens(docs, tokenizer, f"{tmp_dir}/some")
    got = read_tokens(spark, f"{tmp_dir}/some").select("doc_id", "start", "n_tokens", F.crc32("ids")).orderBy("start").collect()
    assert [r[0] for r in got] == [None, None, -3] and got[2][1:3] == (4, 2)
    assert zlib.crc32(np.asarray([2], "<u4").tobytes()) in {r[3] for r in got}
    write_tokens(docs.limit(0), tokenizer, f"{tmp_dir}/none")
    assert read_tokens(spark, f"{tmp_dir}/none").count() == 0
