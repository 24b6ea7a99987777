"""Triangles of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import materialize


def triangle_counts(edges: DataFrame, src: str = "src", dst: str = "dst", partitions: int | None = None) -> DataFrame:
    """(vertex, n_neighbours, n_triangles, clustering) for every vertex of ``edges``, direction ignored.

    Every edge is directed from its end with fewer neighbours to that with more (ties by id).  Then no
    vertex has more than ``sqrt(2 * edges)`` outgoing edges, a hub least of all, and each triangle is
    found once: as two edges that leave its lowest corner and a third that joins their ends.  The pairs
    of outgoing edges number at most ``edges * sqrt(2 * edges)``, however large the hubs are (Schank and
    Wagner, "Finding, Counting and Listing all Triangles in Large Graphs", 2005).

    ``clustering`` is the share of a vertex's pairs of neighbours that are neighbours of each other, null
    with fewer than two.  Repeated and reversed edges count once; a self-loop only makes its vertex appear.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    pairs = materialize(ends.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "neighbours")
    degree = materialize(pairs.select(F.explode(F.array("a", "b")).alias("vertex")).groupBy("vertex").agg(F.count("*").alias("n_neighbours")), "degrees")
    of_a, of_b = (degree.select(F.col("vertex").alias(end), F.struct(F.col("n_neighbours").alias("n"), F.col("vertex").alias("id")).alias(f"{end}_end"))
                  for end in "ab")
    low, high = F.least("a_end", "b_end"), F.greatest("a_end", "b_end")
    directed = pairs.join(of_a, "a").join(of_b, "b").select(low["id"].alias("low"), high.alias("high"))
    directed = materialize(directed.repartition(partitions, "low") if partitions else directed, "directed-edges")
    first, second = directed.withColumnRenamed("high", "middle"), directed
    third = directed.select(F.col("low").alias("from"), F.col("high.id").alias("to"))
    wedges = first.join(second, "low").where("middle < high").select("low", F.col("middle.id").alias("from"), F.col("high.id").alias("to"))
    found = (wedges.join(third, ["from", "to"]).select(F.explode(F.array("low", "from", "to")).alias("vertex"))
             .groupBy("vertex").agg(F.count("*").alias("n_triangles")))
    n = F.coalesce("n_neighbours", F.lit(0)).cast("long")
    triangles = F.coalesce("n_triangles", F.lit(0)).cast("long")
    return (ends.select(F.explode(F.array("a", "b")).alias("vertex")).distinct().join(degree, "vertex", "left").join(found, "vertex", "left")
            .select("vertex", n.alias("n_neighbours"), triangles.alias("n_triangles"),
                    F.when(n >= 2, triangles / (n * (n - 1) / 2)).alias("clustering")))
