"""Exact top-k inner-product search by the threshold algorithm.

Candidate vectors are cut into blocks, each with one sorted list per dimension.  A block is
read from both ends of all its lists at once.  Whatever has not been seen after ``t`` steps
lies, in every dimension, between the ``t``-th smallest and the ``t``-th largest value, which
bounds its score for a query; a query whose k-th best score beats that bound is finished with
the block.  Queries share the sorted access, so scores are computed for many at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.session import materialize
from lodestar.sources.tables import read_table

#: Rows in a block of candidates and in a block of queries: bound the memory of a task.
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 1024
#: Share of a block's rows read between two looks at the bound.
READ_SHARE = 8
EXACT_FLOAT = 2**53


def quantise(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """Turns each component ``x`` of ``embedding`` into ``floor(scale * x)`` (as double, then 64-bit integer).

    Vectors that are null or hold a null or non-finite component are left out.
    """
    sound = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.select("vec_id", "embedding").where(sound).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Packs rows (vec_id, vector) into rows of up to ``size`` vectors of one length: ids and a matrix in bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}

        def block(dims: int) -> pa.RecordBatch:
            ids, values = held.pop(dims)
            return pa.RecordBatch.from_pydict({
                "dims": pa.array([dims], pa.int32()), f"{name}_ids": pa.array([ids], pa.list_(pa.int64())),
                name: pa.array([np.asarray(values, np.int64).tobytes()], pa.binary())})

        for batch in batches:
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["vector"].to_pylist()):
                ids, values = held.setdefault(len(vector), ([], []))
                ids.append(vec_id)
                values.append(vector)
                if len(ids) == size:
                    yield block(len(vector))
        for dims in list(held):
            yield block(dims)
    return rows.mapInArrow(pack, f"dims int, {name}_ids array<long>, {name} binary")


def search_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query (by position) the ids and scores of its ``k`` best rows in one block, ties to smaller ids.

    Rows with the query's own id are left out.  Integer scores are exact as long as they fit 64 bits.
    """
    n, dims = rows.shape
    largest = max(1, dims) * float(np.abs(rows).max(initial=1)) * float(np.abs(queries).max(initial=1))
    number = np.float64 if largest < EXACT_FLOAT else np.int64
    lists = np.sort(rows, axis=0).astype(number)  # the sorted list of every dimension
    ranks = np.argsort(np.argsort(rows, axis=0, kind="stable"), axis=0)
    seen_at = np.minimum(ranks, n - 1 - ranks).min(axis=1) if dims else np.zeros(n, np.int64)
    order = np.argsort(seen_at, kind="stable")
    depth = seen_at[order]
    rows, ids = rows[order].astype(number), ids[order]
    queries = queries.astype(number)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)

    open_ = np.arange(len(queries))
    best_ids = [np.empty(0, np.int64)] * len(queries)
    best = [np.empty(0, np.int64)] * len(queries)
    step, start = max(k, -(-n // READ_SHARE)), 0
    while start < n and len(open_):
        stop = min(n, start + step)
        scores = queries[open_] @ rows[start:stop].T
        scores = scores.astype(np.int64)
        unfinished = []
        if stop < n:  # rows not read yet lie between these two values in each dimension
            t = depth[stop]
            bound = (up[open_] @ lists[n - 1 - t] + down[open_] @ lists[t]).astype(np.int64)
        for i, q in enumerate(open_):
            others = np.flatnonzero(ids[start:stop] != query_ids[q])
            row = scores[i][others]
            if len(best[q]) >= k:
                near = np.flatnonzero(row >= best[q][-1])
            elif len(row) > 4 * k:
                near = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k])
            else:
                near = np.arange(len(row))
            all_ids, all_scores = np.concatenate([best_ids[q], ids[start:stop][others[near]]]), np.concatenate([best[q], row[near]])
            top = np.lexsort((all_ids, -all_scores))[:k]
            best_ids[q], best[q] = all_ids[top], all_scores[top]
            if stop < n and (len(top) < k or best[q][-1] <= bound[i]):
                unfinished.append(q)
        open_, start = np.asarray(unfinished, np.int64), stop
    for q in range(len(queries)):
        yield q, best_ids[q], best[q]


def meeting_blocks(candidates: DataFrame, queries: DataFrame) -> DataFrame:
    """Every block of candidates with every block of queries of the same vector length.

    The lengths are compared as a range.  An equality would make Spark gather all blocks of one length in
    one task, and all vectors of a table tend to have one length.
    """
    return (candidates.crossJoin(queries).where("row_dims between dims and dims")
            .select("dims", "row_ids", "row", "query_block", "query_ids", "query"))


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query, all of them if there are fewer.

    Both sides have ``vec_id`` and an integer ``vector``; see :func:`quantise`.  Returns
    ``query_id, rank, vec_id, score`` with ranks from 1 and ties to the smaller vec_id.

    A query is never its own result: candidates with its vec_id are left out.  Repeated rows are
    results (and queries) of their own.  Vectors of another length than the query's are no
    candidates.  Rows with a null vec_id take no part.  Either side empty: no rows.

    Blocks of the two sides meet in every combination - the work of an exact search over a stated
    query set - and hand on at most ``k`` rows for each query and candidate block.
    """
    # written once, so that a block keeps its name and each file of candidates is searched by a task of its own
    cores = queries.sparkSession.sparkContext.defaultParallelism
    q = materialize(_blocks(queries.where("vec_id is not null"), QUERY_BLOCK, "query").repartition(cores)
                    .withColumn("query_block", F.expr("uuid()")), "query-blocks")
    c = materialize(_blocks(candidates.where("vec_id is not null").repartition(cores), CANDIDATE_BLOCK, "row")
                    .withColumnRenamed("dims", "row_dims"), "candidate-blocks")
    meet = meeting_blocks(c, q)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                sides = [np.frombuffer(r[x], np.int64).reshape(len(r[f"{x}_ids"]), r["dims"]) for x in ("row", "query")]
                query_ids = np.asarray(r["query_ids"], np.int64)
                found = list(search_block(np.asarray(r["row_ids"], np.int64), sides[0], query_ids, sides[1], k))
                sizes = [len(x[1]) for x in found]
                yield pa.RecordBatch.from_pydict({
                    "query_block": pa.array([r["query_block"]] * sum(sizes), pa.string()),
                    "query_at": pa.array(np.repeat([x[0] for x in found], sizes).astype(np.int32)),
                    "query_id": pa.array(np.repeat(query_ids, sizes)),
                    "vec_id": pa.array(np.concatenate([x[1] for x in found])),
                    "score": pa.array(np.concatenate([x[2] for x in found]))})

    found = meet.mapInArrow(search, "query_block string, query_at int, query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_block", "query_at").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, for spot checks of an embedding model."""
    vectors = quantise(read_table(spark, tables_dir, "embeddings"))
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors)
