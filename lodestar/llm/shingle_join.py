"""Near-duplicate join on word shingles by parity sketches.

A document is the set of hashes of its five-word shingles.  Two sets whose Jaccard similarity is at
least the threshold differ in a bounded number of shingles, given their sizes.  So sets are put
into size bands, and in each band every shingle flips bits in one of several blocks of a sketch:
one difference spoils one block at most, and by the pigeonhole principle similar sets still agree
on many blocks.  Blocks are join keys; the number of blocks on which a pair agrees rules out most
candidates, and what remains is verified on the whole sets.

Blocks that very many sets share - from a passage that is everywhere, or a text with thousands of
edited copies - are not paired up.  Most of their sets have enough rare blocks to find every partner
through those; the others are only noted as belonging together.

Sets that may be similar, directly or by a chain, form clusters.  Tasks compare the members of a
cluster by sketch and then as whole sets, leave out pairs that a chain of links joins already, and
hand on the links that joined something: fewer than there are sets.  Large clusters are dealt over
tasks in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import ceil, comb, floor, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.common import block_pairs
from lodestar.operators.graph import connected_components
from lodestar.session import materialize
from lodestar.sources.tables import read_table

WORDS = 5
SIMILARITY_PERCENT = 80
#: Blocks of a sketch that serve as join keys.
BLOCKS = 64
#: Sets that share a block, beyond which it counts as common.
COMMON = 8
#: Sets and shingles that a task compares at once, on average.
TILE_SETS, TILE_SHINGLES = 1024, 2_000_000
#: Bits of the filter that keeps texts nobody asks for out of a shuffle; 64 of them make a row.
FILTER_BITS = 1 << 25
#: Chance that similar sets spoil more of their blocks than allowed for.
MISS = 1e-12
MIX = np.uint64(0x9E3779B97F4A7C15)
MIX_MORE = np.uint64(0xBF58476D1CE4E5B9)
TO_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX_MORE
    return (x ^ (x >> np.uint64(29))) * MIX


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles (of all its words, if fewer)."""
    words = (text or "").encode("utf-8", "replace").translate(TO_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = _mixed(mixed * MIX + codes[i:i + len(mixed)])
    return np.unique(mixed)


@lru_cache(maxsize=None)
def band_blocks(band: int) -> int:
    """Blocks that the shingles of a band are spread over, of which a sketch keeps the first :data:`BLOCKS`.

    A band reaches from ``q ** band`` to ``q ** (band + 1)`` shingles, ``q`` being the largest ratio of
    similar sets' sizes, and takes in the sets of the band below.  With about two shingles a block, similar
    sets agree on the most blocks that are not empty.
    """
    largest = ceil((100 / SIMILARITY_PERCENT) ** (band + 1))
    return BLOCKS if largest < 3.5 * BLOCKS else largest // 2


@lru_cache(maxsize=100_000)
def spoiled(size: int, blocks: int, filled: int) -> int:
    """How many of its ``filled`` blocks a set of ``size`` shingles can have unlike a similar set's.

    By the pigeonhole principle no more than the two sets have differences.  Where a sketch keeps only part of
    the blocks, few differences reach those; the bound then holds but for a chance of :data:`MISS`.
    """
    gained = size * (100 - SIMILARITY_PERCENT) // SIMILARITY_PERCENT  # a similar superset's; the most differences there can be
    if blocks == BLOCKS:
        return min(gained, filled)
    lost, swapped = size * (100 - SIMILARITY_PERCENT) / 100, size * (100 - SIMILARITY_PERCENT) / (100 + SIMILARITY_PERCENT)

    def hit(shingles: float) -> float:
        return 1 - (1 - 1 / blocks) ** shingles

    def hit_own(shingles: float) -> float:
        return min(1.0, hit(shingles) * BLOCKS / filled)

    chance = max(hit(gained), hit_own(lost), 1 - (1 - hit_own(swapped / 2)) * (1 - hit(swapped / 2))) if filled else 1.0
    left, most = 1.0, -1
    while left > MISS and most < filled:
        most += 1
        left -= comb(filled, most) * chance**most * (1 - chance) ** (filled - most)
    return min(most, gained)


def block_parities(hashes: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """The blocks of a set's sketch in a band that have shingles, and the parity of each, mixed with its place."""
    blocks = band_blocks(band)
    block = (hashes % np.uint64(blocks)).astype(np.int64)
    kept = block < BLOCKS
    order = np.argsort(block[kept], kind="stable")
    block, hashes = block[kept][order], hashes[kept][order]
    if not len(block):
        return block, np.empty(0, np.int64)
    starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
    parity = np.bitwise_xor.reduceat(_mixed(hashes), starts)
    return block[starts], _mixed(parity * MIX + (block[starts] + BLOCKS * band).astype(np.uint64)).view(np.int64)


def size_band(size: int) -> int:
    return floor(log(size) / log(100 / SIMILARITY_PERCENT) + 1e-9)


def _sketches(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, a hash of the text, number of shingles, ``set_id`` (a hash of the whole set), and for its own band and the next
    its keys and on how many of them every similar set agrees."""
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, keys, certain = [], [], ([], []), ([], [])
            for text in batch["text"]:
                hashes = shingle_set(text.as_py())
                sizes.append(len(hashes))
                ids.append(xxhash.xxh3_64_intdigest(hashes.tobytes()) - 2**63 if len(hashes) else None)
                band = size_band(len(hashes)) if len(hashes) else 0
                for up in (0, 1):
                    keys[up].append(block_parities(hashes, band + up)[1])
                    filled = len(keys[up][-1])
                    certain[up].append(filled - spoiled(len(hashes), band_blocks(band + up), filled))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["hash"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), *(pa.array(k, pa.list_(pa.int64())) for k in keys),
                 *(pa.array(c, pa.int64()) for c in certain)],
                names=["doc_id", "text", "n_shingles", "set_id", "own", "up", "own_certain", "up_certain"])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("hash"))
            .mapInArrow(sketches, "doc_id long, text long, n_shingles long, set_id long, own array<long>, up array<long>, own_certain long, up_certain long"))


PAIR = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("key", pa.int64()), ("a_up", pa.bool_()), ("b_up", pa.bool_())])


def _pairs_of_rare_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key: the pairs of sets that share a rare key, and for common keys each set alone (b null).

    Holds one batch and at most :data:`COMMON` sets of a key.
    """
    def out(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PAIR)], schema=PAIR)

    def close(group: list[tuple]) -> None:
        for x, y in combinations(sorted(group), 2):
            small, large = sorted((x[2], y[2]))
            if 100 * small >= SIMILARITY_PERCENT * large and not (x[1] and y[1]):
                rows.append((x[0], y[0], None, x[1], y[1]))

    key, group, common, rows = None, [], False, []
    for batch in batches:
        keys = batch["key"].to_numpy()
        follows = keys[1:] == keys[:-1]
        # rows whose key stands alone need no look
        shared = np.r_[follows, True] | np.r_[len(keys) > 0 and key == keys[:1], follows] if len(keys) else np.empty(0, bool)
        some = batch.filter(pa.array(shared))
        for k, set_id, up, size in zip(*(some[c].to_pylist() for c in ("key", "set_id", "up", "n_shingles"))):
            if k != key:
                if not common:
                    close(group)
                key, group, common = k, [], False
            group.append((set_id, up, size))
            if common or len(group) > COMMON:
                rows += [(s, None, k, u, None) for s, u, _ in group]
                group, common = [], True
            if len(rows) > 50_000:
                yield out(rows)
                rows = []
    if not common:
        close(group)
    if rows:
        yield out(rows)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= SIMILARITY_PERCENT * (len(a) + len(b) - both)


def joining_links(sets: list[np.ndarray], side: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of similar ``sets`` that together join all that are similar, directly or by a chain.

    With different numbers in ``side``, only pairs of different sides are looked at.
    """
    root, links = list(range(len(sets))), []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    across = len(set(side.tolist())) > 1
    sizes = np.array(list(map(len, sets)))
    bands = np.array(list(map(size_band, sizes.tolist())))
    for band in np.unique(bands).tolist():
        near = np.flatnonzero((bands == band) | (bands == band - 1))  # in ascending order
        prints, certain = np.zeros((len(near), BLOCKS), np.int64), np.empty(len(near), np.int64)
        for row, i in enumerate(near.tolist()):
            at, parities = block_parities(sets[i], band)
            prints[row, at] = parities
            certain[row] = len(at) - spoiled(len(sets[i]), band_blocks(band), len(at))
        for row in np.flatnonzero(bands[near] == band).tolist():
            i = int(near[row])
            other = (bands[near] < band) | (near > i)
            if across:
                other &= side[near] != side[i]
            other &= SIMILARITY_PERCENT * np.maximum(sizes[near], sizes[i]) <= 100 * np.minimum(sizes[near], sizes[i])
            rows = np.flatnonzero(other)
            agree = ((prints[rows] == prints[row]) & (prints[row] != 0)).sum(axis=1)
            for j in near[rows[agree >= np.maximum(certain[rows], certain[row])]].tolist():
                if top(i) != top(j) and similar(sets[i], sets[j]):
                    root[top(i)] = top(j)
                    links.append((i, j))
    return links


def _links_of_tile(tile: pa.Table) -> pa.Table:
    """The links within the clusters, or pairs of their blocks, that a tile holds."""
    members: dict[tuple, dict[int, tuple[np.ndarray, int]]] = {}
    for cluster, low, high, set_id, own, text in zip(*(tile[c] for c in ("cluster", "low", "high", "set_id", "own", "text"))):
        members.setdefault((cluster.as_py(), low.as_py(), high.as_py()), {})[set_id.as_py()] = shingle_set(text.as_py()), own.as_py()
    a, b = [], []
    for found in members.values():
        ids = list(found)
        links = joining_links([hashes for hashes, _ in found.values()], np.array([own for _, own in found.values()]))
        a += [ids[i] for i, _ in links]
        b += [ids[j] for _, j in links]
    return pa.Table.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _likely_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is among those of ``wanted``, and a few others.

    The keys of ``wanted`` set bits in a table of at most ``FILTER_BITS / 64`` rows, which every task
    gets.  The more keys there are, the more other rows pass; none that is wanted is lost.
    """
    def place(of: DataFrame) -> DataFrame:
        return of.withColumn("place", F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)))

    bits = (place(wanted).groupBy(F.expr("place div 64").alias("line"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")))
    return (place(rows).withColumn("line", F.expr("place div 64")).join(F.broadcast(bits), "line")
            .where(F.expr("getbit(bits, cast(place % 64 as int)) = 1")).select(rows.columns))


def _links_within(clusters: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar sets of ``clusters`` (set_id, cluster); one text of each set is read again."""
    members = clusters.join(sets.select("set_id", "n_shingles", "first"), "set_id")
    large = materialize(members.groupBy("cluster").agg(F.greatest(F.ceil(F.count("*") / TILE_SETS), F.ceil(F.sum("n_shingles") / TILE_SHINGLES)).alias("blocks"))
                        .where("blocks > 1"), "large-clusters")
    wanted = materialize(members.join(large, "cluster", "left").na.fill(1, ["blocks"])
                         .withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks")), "members")
    tiles = wanted.agg(F.ceil(F.sum(F.col("n_shingles") * F.col("blocks")) / TILE_SHINGLES)).first()[0] or 1
    texts = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text")).alias("first"), "text")
    texts = _likely_among(texts, wanted, "first").join(wanted, "first").dropDuplicates(["set_id"])
    placed = (texts.select("cluster", "set_id", "own", "text", F.inline(block_pairs(F.col("own"), F.col("blocks"))))
              .withColumn("tile", F.pmod(F.xxhash64("cluster", "low", "high"), F.lit(max(tiles, 1)))))
    return placed.groupBy("tile").applyInArrow(_links_of_tile, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups ``docs`` (doc_id, text) whose five-word shingles are at least 80 % alike, directly or by a chain of such links.

    Returns ``doc_id, n_shingles, component_id`` for every row, ``component_id`` being the smallest doc_id
    of the group.  Words are runs of anything but ASCII white space, A-Z in lower case.  A text of
    fewer than five words has all of them as its one shingle; a null text or one without words has
    none and stays alone.  Rows that share a doc_id are compared one by one; a null doc_id joins groups
    but never names one that has others.  Other columns are ignored; an empty table gives no rows.

    Equal sets are joined by a hash first, so thousands of exact copies cost as much as one.
    """
    docs = docs.select("doc_id", "text")
    rows = materialize(_sketches(docs), "sketches")
    known = rows.where("set_id is not null").groupBy("set_id")
    sets = materialize(known.agg(F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text")).alias("first"), F.first("n_shingles").alias("n_shingles"),
                                 F.first("own_certain").alias("own"), F.first("up_certain").alias("up")), "sets")
    tagged = F.concat(F.transform("own", lambda k: F.struct(k.alias("key"), F.lit(False).alias("up"))),
                      F.transform("up", lambda k: F.struct(k.alias("key"), F.lit(True).alias("up"))))
    sketches = known.agg(F.first("n_shingles").alias("n_shingles"), F.first("own").alias("own"), F.first("up").alias("up"))
    keys = (sketches.select("set_id", "n_shingles", F.inline(tagged)).repartition("key").sortWithinPartitions("key"))
    found = materialize(keys.mapInArrow(_pairs_of_rare_keys, "a long, b long, key long, a_up boolean, b_up boolean"), "shared-keys")

    common = found.where("b is null").select(F.col("a").alias("set_id"), "key", F.col("a_up").alias("read_up"))
    # blocks on which similar sets agree for certain, common ones not counted
    band = F.explode(F.array(F.struct(F.lit(False).alias("read_up"), F.col("own").alias("all")), F.struct(F.lit(True).alias("read_up"), F.col("up").alias("all"))))
    certain = materialize(
        sets.select("set_id", band.alias("band")).select("set_id", "band.*")
        .join(common.groupBy("set_id", "read_up").agg(F.count("*").alias("common")), ["set_id", "read_up"], "left")
        .select("set_id", "read_up", "common", (F.col("all") - F.coalesce("common", F.lit(0))).alias("certain")), "certain-blocks")
    of_a, of_b = (certain.select(F.col("set_id").alias(s), F.col("read_up").alias(f"{s}_up"), F.col("certain").alias(f"{s}_certain")) for s in "ab")
    pairs = (found.where("b is not null").groupBy("a", "b", "a_up", "b_up").agg(F.count("*").alias("agree"))
             .join(of_a, ["a", "a_up"]).join(of_b, ["b", "b_up"]).where("agree >= greatest(a_certain, b_certain)").select("a", "b"))
    open_ = materialize(common.join(certain.where("common > 0 and certain <= 0").select("set_id", "read_up"), ["set_id", "read_up"]), "open-sets")
    together = open_.join(open_.groupBy("key").agg(F.min("set_id").alias("b")), "key").where("set_id <> b").select(F.col("set_id").alias("a"), "b")
    maybe = materialize(pairs.unionByName(together).distinct(), "pairs")
    clusters = connected_components(maybe, "a", "b").withColumnsRenamed({"id": "set_id", "component": "cluster"})
    links = materialize(_links_within(clusters, sets, docs), "links")

    groups = connected_components(links, "a", "b").withColumnsRenamed({"id": "set_id", "component": "label"})
    labelled = sets.select("set_id", "doc_id").join(groups, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    first = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return (rows.select("doc_id", "n_shingles", "set_id")
            .join(labelled.join(first, "label").select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
