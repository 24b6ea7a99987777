"""Clustering jobs over the measurement vectors (``vector_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.cluster import (assign, assign_wide, centers_frame, cost_many, first_points, lloyd, lloyd_many,
                                        lloyd_wide, mllib_kmeans)
from lodestar.session import cut_lineage, materialize, new_work_dir
from lodestar.sources.landing import (VECTOR_DIMENSIONS, check_vector_lines, common_vector_length, parse_vector_lines,
                                      quarantine)
from lodestar.sources.tables import read_table, table_path
from lodestar.sources.text_io import read_lines

K = 12
EMBEDDING_K = 10
FIT_ROUNDS = 5
JOB_MAX_ROUNDS = 20
K_RANGE = range(2, 17)
# A point is an outlier beyond this many RMS distances from its centre.
OUTLIER_RMS = 3.0


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_vector_lines(read_table(spark, tables_dir, "vector_lines"))


def parse_vector_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, features) for well-formed ten-number lines; rejects go to quarantine."""
    checked = check_vector_lines(read_table(spark, tables_dir, "vector_lines"))
    quarantine(checked, new_work_dir(spark, "vector-rejects"))
    return checked.filter(F.col("status") == "accepted").select("line_id", "features")


def fitted_centers(spark: SparkSession, tables_dir: str, k: int = K, rounds: int = FIT_ROUNDS):
    pts = cut_lineage(points(spark, tables_dir))
    return pts, lloyd(pts, first_points(pts, k), rounds)


def kmeans_fit_from_init(spark: SparkSession, tables_dir: str, k: int = K, rounds: int = FIT_ROUNDS) -> DataFrame:
    """Centres after ``rounds`` Lloyd rounds from the first ``k`` points by line id, with point counts."""
    pts, centers = fitted_centers(spark, tables_dir, k, rounds)
    counts = assign(pts, centers).groupBy("cluster").agg(F.count(F.lit(1)).alias("n_points"))
    return (centers_frame(spark, centers).join(counts, "cluster", "left")
            .select("cluster", "center", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points")))


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, cluster, dist_sq) against the reproducible clustering's final centres."""
    pts, centers = fitted_centers(spark, tables_dir)
    return assign(pts, centers).select("line_id", "cluster", "dist_sq")


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n_points, wssse) against the final centres."""
    pts, centers = fitted_centers(spark, tables_dir)
    return assign(pts, centers).agg(F.count(F.lit(1)).alias("n_points"), F.coalesce(F.sum("dist_sq"), F.lit(0.0)).alias("wssse"))


def kmeans_cost_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(k, wssse, n_empty) for k = 2..16, all fitted together in one pass per round.

    With fewer than k points every point is a centre; without points the cost is 0.
    """
    pts = cut_lineage(points(spark, tables_dir))
    firsts = first_points(pts, max(K_RANGE))
    if not firsts:
        return spark.createDataFrame([(k, 0.0, 0) for k in K_RANGE], "k int, wssse double, n_empty int")
    inits = {k: firsts[:k] for k in K_RANGE}
    centers = lloyd_many(pts, inits, FIT_ROUNDS)
    costs = cost_many(pts, centers).collect()
    rows = [(r["k"], float(r["wssse"]), len(centers[r["k"]]) - r["n_used"]) for r in costs]
    return spark.createDataFrame(rows, "k int, wssse double, n_empty int")


def kmeans_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points farther than three RMS distances from their centre, with that ratio."""
    pts, centers = fitted_centers(spark, tables_dir)
    # Written once: the spread and the filter both read the assignments, and a
    # filter on the unrolled distance expression would otherwise copy it.
    a = cut_lineage(assign(pts, centers).select("line_id", "cluster", "dist_sq"))
    # One mean squared distance per centre: at most k rows reach the driver, and
    # they come back as a literal lookup instead of a join on the point stream.
    spread = {r["cluster"]: r["ms"] for r in a.groupBy("cluster").agg(F.avg("dist_sq").alias("ms")).collect()}
    if not spread:
        return a.withColumn("ratio", F.lit(None).cast("double"))
    ms = F.create_map(*[x for c, v in sorted(spread.items()) for x in (F.lit(c), F.lit(float(v)))])[F.col("cluster")]
    return (a.withColumn("ms", ms)
            .filter(F.col("dist_sq") > F.lit(OUTLIER_RMS ** 2) * F.col("ms"))
            .select("line_id", "cluster", "dist_sq", (F.sqrt("dist_sq") / F.sqrt("ms")).alias("ratio")))


def run_kmeans(spark: SparkSession, input_path: str, k: int, max_rounds: int, partitions: int | None = None,
               quarantine_path: str | None = None, dimensions: int | None = VECTOR_DIMENSIONS) -> DataFrame:
    """MLlib k-means over vector lines; (cluster, center, n_points, wssse) against the final centres.

    ``dimensions=None`` takes the length that most lines have (the smaller one of two equally common).
    """
    lines = read_lines(spark, input_path, partitions)
    if dimensions is None:
        dimensions = common_vector_length(lines) or VECTOR_DIMENSIONS
    checked = check_vector_lines(lines, dimensions)
    if quarantine_path:
        quarantine(checked, quarantine_path)
    pts = cut_lineage(checked.filter(F.col("status") == "accepted").select("features"))
    centers = mllib_kmeans(pts, k, max_rounds)
    if not centers:
        return spark.createDataFrame([], "cluster int, center array<double>, n_points bigint, wssse double")
    # One pass: per-cluster counts and squared-error sums (at most k rows), whose total is the WSSSE.
    per_cluster = (assign(pts, centers).groupBy("cluster")
                   .agg(F.count(F.lit(1)).alias("n_points"), F.sum("dist_sq").alias("sse")).collect())
    wssse = sum(r["sse"] for r in sorted(per_cluster, key=lambda r: r["cluster"])) if per_cluster else None
    counts = spark.createDataFrame([(r["cluster"], r["n_points"]) for r in per_cluster], "cluster int, n_points bigint")
    return (centers_frame(spark, centers).join(counts, "cluster", "left")
            .select("cluster", "center", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
                    F.lit(wssse).cast("double").alias("wssse")))


def kmeans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MLlib k-means with k = 12 and at most 20 rounds, with its within-cluster squared error."""
    return run_kmeans(spark, table_path(tables_dir, "vector_lines"), K, JOB_MAX_ROUNDS,
                      quarantine_path=new_work_dir(spark, "vector-rejects"))


def embedding_lines(embeddings: DataFrame) -> DataFrame:
    """(line_id, label, line): the usable embeddings as vector lines, each number exact as a double.

    An embedding is usable if it has numbers and all of them are finite.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return embeddings.filter((F.size("embedding") > 0) & finite).select(
        F.col("vec_id").alias("line_id"), "label",
        F.concat_ws(" ", F.transform("embedding", lambda x: x.cast("double").cast("string"))).alias("line"))


def cluster_labels(lines: DataFrame, k: int, rounds: int, quarantine_path: str | None = None) -> DataFrame:
    """Clusters vector lines (line_id, label, line) of whatever length and counts the labels of each cluster.

    The length is the one that most lines have; other lines are rejected.  Starts from the ``k`` points with
    the smallest line ids.  Returns (cluster, label, n_points), also for points without a label.
    """
    lines = materialize(lines, "vector-lines")
    checked = check_vector_lines(lines, common_vector_length(lines) or VECTOR_DIMENSIONS)
    if quarantine_path:
        quarantine(checked, quarantine_path)
    pts = cut_lineage(checked.filter(F.col("status") == "accepted").select("line_id", "label", "features"))
    init = first_points(pts, k)
    if not init:
        return pts.select(F.lit(0).alias("cluster"), "label", F.lit(0).cast("bigint").alias("n_points"))
    return (assign_wide(pts.select("label", "features"), lloyd_wide(pts, init, rounds))
            .groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n_points")))


def embedding_cluster_job(spark: SparkSession, tables_dir: str, k: int = EMBEDDING_K, rounds: int = FIT_ROUNDS) -> DataFrame:
    """How the labels of the embeddings spread over clusters of them."""
    return cluster_labels(embedding_lines(read_table(spark, tables_dir, "embeddings")), k, rounds, new_work_dir(spark, "vector-rejects"))


def vector_dimension_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dimension 1..10: count, mean, sample standard deviation, min and max (one scan)."""
    pts = points(spark, tables_dir)
    aggs = []
    for d in range(VECTOR_DIMENSIONS):
        x = F.get(F.col("features"), d)
        aggs += [F.avg(x).alias(f"mean{d}"), F.stddev_samp(x).alias(f"sd{d}"), F.min(x).alias(f"min{d}"),
                 F.max(x).alias(f"max{d}")]
    wide = pts.agg(F.count(F.lit(1)).alias("n"), *aggs)
    rows = F.array(*[F.struct(F.lit(d + 1).alias("d"), F.col("n").alias("n"), F.col(f"mean{d}").alias("mean"),
                              F.col(f"sd{d}").alias("stddev"), F.col(f"min{d}").alias("min"),
                              F.col(f"max{d}").alias("max")) for d in range(VECTOR_DIMENSIONS)])
    return wide.select(F.inline(rows))


_VECTOR_CTES = ("acc AS (SELECT line_id, list_transform(f, lambda x: x::DOUBLE) AS features FROM (SELECT line_id, "
                "string_split(rtrim(line, ' '), ' ') AS f FROM vector_lines WHERE line IS NOT NULL AND line <> '') "
                "WHERE len(f) = 10 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, "
                "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))) AND "
                "list_bool_and(list_transform(f, lambda x: isfinite(TRY_CAST(x AS DOUBLE)))))")
PARSE_VECTOR_LINES_SQL = f"WITH {_VECTOR_CTES} SELECT line_id, features FROM acc"
VECTOR_DIMENSION_STATS_SQL = (f"WITH {_VECTOR_CTES} SELECT d::INT AS d, count(*)::BIGINT AS n, avg(features[d]) AS mean, "
                              "stddev_samp(features[d]) AS stddev, min(features[d]) AS min, max(features[d]) AS max "
                              "FROM acc, range(1, 11) t(d) GROUP BY d")
