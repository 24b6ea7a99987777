"""Euclidean k-means: MLlib's estimator, and reproducible Lloyd rounds from given centres.

Only the k centres ever reach the driver.  Points are assigned with built-in
array expressions (one squared distance per centre, the nearest by
``array_min`` over (distance, cluster) pairs, so ties go to the lowest cluster),
and centres move with a partial ``groupBy`` average.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lodestar.session import cut_lineage

Centers = list[list[float]]


def _double(x: float) -> str:
    """A SQL double literal that parses back to exactly ``x``."""
    return f"CAST({float(x)!r} AS DOUBLE)" if x != x or x in (float("inf"), float("-inf")) else f"{float(x)!r}D"


def _distance_sql(features: str, center: Sequence[float]) -> str:
    # Unrolled so whole-stage code generation compiles it; summed left to right from dimension 0.
    return " + ".join(f"(({features}[{d}] - {_double(c)}) * ({features}[{d}] - {_double(c)}))"
                      for d, c in enumerate(center))


def _nearest_sql(features: str, centers: Centers) -> str:
    parts = ", ".join(f"named_struct('dist_sq', {_distance_sql(features, c)}, 'cluster', {i})"
                      for i, c in enumerate(centers))
    return f"array_min(array({parts}))"


def squared_distance(features: str, center: Sequence[float]) -> Column:
    """Sum over dimensions, in order, of (x_d - c_d)^2."""
    return F.expr(_distance_sql(f"`{features}`", center))


def nearest(features: str, centers: Centers) -> Column:
    """struct(dist_sq, cluster) of the nearest centre; ties go to the lowest cluster number.

    Built as one SQL expression (a single parse) rather than thousands of
    column objects, which matters when many clusterings are assigned at once.
    """
    return F.expr(_nearest_sql(f"`{features}`", centers))


def assign(points: DataFrame, centers: Centers, features: str = "features") -> DataFrame:
    """``points`` plus ``cluster`` and ``dist_sq`` to the nearest centre; no rows without centres."""
    if not centers:
        return points.withColumns({"cluster": F.lit(None).cast("int"), "dist_sq": F.lit(None).cast("double")}).where(F.lit(False))
    n = nearest(features, centers)
    return points.withColumn("_n", n).withColumn("cluster", F.col("_n.cluster").cast("int")) \
        .withColumn("dist_sq", F.col("_n.dist_sq")).drop("_n")


def _means(assigned: DataFrame, dims: int, keys: Sequence[str], features: str = "features") -> DataFrame:
    return assigned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.get(F.col(features), d)).alias(f"m{d}") for d in range(dims)])


def lloyd(points: DataFrame, init: Centers, rounds: int, features: str = "features") -> Centers:
    """Centres after ``rounds`` Lloyd rounds from ``init``; an empty cluster keeps its centre."""
    centers = [list(map(float, c)) for c in init]
    if not centers:
        return centers
    dims = len(centers[0])
    pts = cut_lineage(points.select(features))
    for _ in range(rounds):
        rows = _means(assign(pts, centers, features), dims, ["cluster"], features).collect()
        for r in rows:
            centers[r["cluster"]] = [r[f"m{d}"] for d in range(dims)]
    return centers


def lloyd_many(points: DataFrame, inits: dict[int, Centers], rounds: int,
               features: str = "features") -> dict[int, Centers]:
    """Lloyd rounds for several clusterings at once: one pass over the points per round."""
    centers = {k: [list(map(float, c)) for c in v] for k, v in inits.items() if v}
    if not centers:
        return centers
    dims = len(next(iter(centers.values()))[0])
    pts = cut_lineage(points.select(features))
    for _ in range(rounds):
        sums = (cluster_partials(pts, centers, features).groupBy("k", "cluster")
                .agg(F.sum("n").alias("n"), *[F.sum(f"s{d}").alias(f"s{d}") for d in range(dims)]).collect())
        for r in sums:
            centers[r["k"]][r["cluster"]] = [r[f"s{d}"] / r["n"] for d in range(dims)]
    return centers


def _batch_search():
    """A function for use inside tasks: cluster and squared distance of the nearest centre for every row of a matrix.

    Dimensions are summed in order like the SQL form; ties go to the lowest cluster.  Being made here, it
    travels to the tasks by value.
    """
    import numpy as np

    def nearest_in_batch(x, centers):
        dist = np.zeros((len(x), len(centers)))
        for d in range(centers.shape[1]):
            diff = x[:, None, d] - centers[None, :, d]
            dist += diff * diff
        cluster = np.argmin(dist, axis=1)
        return cluster, dist[np.arange(len(x)), cluster]
    return nearest_in_batch


def assign_wide(points: DataFrame, centers: Centers, features: str = "features") -> DataFrame:
    """``points`` with ``cluster`` in place of the features: like :func:`assign`, for vectors of any length.

    The centres go to the tasks as one matrix instead of one SQL term per dimension and centre.
    """
    import numpy as np
    import pyarrow as pa

    search, matrix = _batch_search(), np.asarray(centers, dtype="float64")
    rest = [f for f in points.schema.fields if f.name != features]

    def nearest_centers(batches):
        for b in batches:
            if b.num_rows:
                x = np.asarray(b.column(features).flatten()).reshape(b.num_rows, -1)
                cluster = pa.array(search(x, matrix)[0].astype("int32"))
                yield pa.RecordBatch.from_arrays([b.column(f.name) for f in rest] + [cluster], [f.name for f in rest] + ["cluster"])

    return points.mapInArrow(nearest_centers, StructType([*rest, StructField("cluster", IntegerType())]))


def lloyd_wide(points: DataFrame, init: Centers, rounds: int, features: str = "features") -> Centers:
    """Like :func:`lloyd`, for vectors of any length.  A task hands on one sum per cluster and dimension."""
    import numpy as np
    import pyarrow as pa

    search, matrix = _batch_search(), np.asarray(init, dtype="float64")

    def partial_sums(batches):
        sums, counts = np.zeros_like(matrix), np.zeros(len(matrix), dtype="int64")
        for b in batches:
            if b.num_rows:
                x = np.asarray(b.column(features).flatten()).reshape(b.num_rows, -1)
                cluster = search(x, matrix)[0]
                for c in np.unique(cluster):
                    sums[c] += x[cluster == c].sum(axis=0)
                    counts[c] += (cluster == c).sum()
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used.astype("int32")), "n": pa.array(counts[used]),
                                          "total": pa.array(sums[used].tolist(), pa.list_(pa.float64()))})

    for _ in range(rounds):
        found = (points.select(features).mapInArrow(partial_sums, "cluster int, n long, total array<double>")
                 .select("cluster", "n", F.posexplode("total").alias("d", "x"))
                 .groupBy("cluster", "d").agg((F.sum("x") / F.sum("n")).alias("mean")).collect())
        matrix = matrix.copy()  # at most one number per centre and dimension came back
        for r in found:
            matrix[r["cluster"], r["d"]] = r["mean"]
    return matrix.tolist()


def cluster_partials(points: DataFrame, centers: dict[int, Centers], features: str = "features") -> DataFrame:
    """(k, cluster, n, dist, s0..s{d-1}): per task, for every clustering ``k``, the points nearest
    to each centre, their summed squared distance and coordinate sums.

    Distances to all centres are computed with NumPy on each Arrow batch, summing
    dimensions in order like the SQL form; ties go to the lowest cluster.  Only
    these partial sums leave the task.
    """
    import numpy as np
    import pandas as pd

    ks, search = sorted(centers), _batch_search()
    mats = {k: np.asarray(centers[k], dtype="float64") for k in ks}
    dims = mats[ks[0]].shape[1]
    cols = ["k", "cluster", "n", "dist"] + [f"s{d}" for d in range(dims)]
    schema = "k int, cluster int, n long, dist double, " + ", ".join(f"s{d} double" for d in range(dims))

    def partials(batches):
        acc = {}
        for b in batches:
            if len(b) == 0:
                continue
            x = np.stack(b[features].to_numpy()).astype("float64")
            for k in ks:
                j, best = search(x, mats[k])
                for cl in np.unique(j):
                    m = j == cl
                    row = acc.setdefault((k, int(cl)), [0, 0.0, np.zeros(dims)])
                    row[0] += int(m.sum())
                    row[1] += float(best[m].sum())
                    row[2] += x[m].sum(axis=0)
        rows = [[k, cl, v[0], v[1], *v[2].tolist()] for (k, cl), v in acc.items()]
        yield pd.DataFrame(rows, columns=cols)

    return points.select(features).mapInPandas(partials, schema)


def cost_many(points: DataFrame, centers: dict[int, Centers], features: str = "features") -> DataFrame:
    """(k, wssse, n_used): cost of each clustering against its centres and clusters holding points."""
    p = cluster_partials(points, centers, features)
    per = p.groupBy("k", "cluster").agg(F.sum("dist").alias("dist"))
    return per.groupBy("k").agg(F.sum("dist").alias("wssse"), F.count(F.lit(1)).alias("n_used"))


def first_points(points: DataFrame, k: int, order: str = "line_id", features: str = "features") -> Centers:
    """The features of the ``k`` points first in ``order`` (a distributed take-ordered)."""
    return [list(r[features]) for r in points.orderBy(order).limit(k).select(features).collect()]


def centers_frame(spark, centers: Centers) -> DataFrame:
    return spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)],
                                 "cluster int, center array<double>")


def mllib_kmeans(points: DataFrame, k: int, max_rounds: int, seed: int = 42,
                 features: str = "features") -> Centers:
    """Centres from ``pyspark.ml`` k-means (k-means|| seeding) with ``k`` capped at the distinct points.

    ``k = 1`` is answered with the mean, which MLlib refuses.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    pts = cut_lineage(points.select(features))
    distinct = pts.distinct().limit(k).count()
    k = min(k, distinct)
    if k == 0:
        return []
    dims = len(pts.first()[features])
    if k == 1:
        row = pts.agg(*[F.avg(F.get(F.col(features), d)).alias(f"m{d}") for d in range(dims)]).first()
        return [[row[f"m{d}"] for d in range(dims)]]
    vec = pts.select(array_to_vector(features).alias("v"))
    model = KMeans(k=k, maxIter=max_rounds, seed=seed, featuresCol="v").fit(vec)
    return [list(map(float, c)) for c in model.clusterCenters()]


def kmeans_fit(points: DataFrame, k: int, max_rounds: int, seed: int = 42, init: Centers | None = None,
               features: str = "features") -> DataFrame:
    """(cluster, center): MLlib k-means, or exactly ``max_rounds`` Lloyd rounds from ``init``."""
    centers = lloyd(points, init, max_rounds, features) if init is not None else \
        mllib_kmeans(points, k, max_rounds, seed, features)
    return centers_frame(points.sparkSession, centers)


def kmeans_cost(points: DataFrame, centers: Centers, features: str = "features") -> DataFrame:
    """One row: n_points and wssse, the summed squared distance of every point to its nearest centre."""
    return assign(points, centers, features).agg(F.count(F.lit(1)).alias("n_points"), F.sum("dist_sq").alias("wssse"))
