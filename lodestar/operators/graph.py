"""Graph operators on edge DataFrames: link rank, normalised PageRank and connected components.

All loops run on the cluster; the driver only counts rounds and reads
single-number convergence tests.  Every round ends with a lineage cut (a
reliable checkpoint or a written round table) so plans do not grow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lodestar.session import WorkTable, bucketed, cut_lineage, materialize
from lodestar.sources import versioned

# Link-rank constants of the original job: damping 0.85, and 0.15 written as a literal
# because 1 - 0.85 is a different double.
DAMPING = 0.85
TELEPORT = 0.15
# Link-rank rounds that are one job when ranks run until they are stable.
ROUNDS_AT_ONCE = 10


def link_adjacency(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(src, dst, out_degree) over the distinct links; self-links are kept."""
    distinct = links.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()
    degree = distinct.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    return distinct.join(degree, "src").select("src", "dst", "out_degree")


def initial_ranks(adjacency: DataFrame) -> DataFrame:
    """Round 0: every page with an out-link has rank 1.0."""
    return adjacency.select(F.col("src").alias("page")).distinct().withColumn("rank", F.lit(1.0))


def link_rank_round(adjacency: DataFrame, ranks: DataFrame) -> DataFrame:
    """One update: a page receiving rank gets 0.15 + 0.85 * sum(rank(u) / deg(u)).

    Pages receiving nothing drop out, and rank sent to pages without out-links is
    lost in the next round's inner join, as in the original job.  The sum is a
    partial (map-side) aggregation, so a hub target is not a hot reducer.
    """
    contrib = adjacency.join(ranks, adjacency["src"] == ranks["page"]).select(
        F.col("dst").alias("page"), (F.col("rank") / F.col("out_degree")).alias("c"))
    return contrib.groupBy("page").agg(
        (F.lit(TELEPORT) + F.lit(DAMPING) * F.sum("c")).alias("rank"))


def partition_links(adjacency: DataFrame, partitions: int | None = None) -> DataFrame:
    """The links, written once by source, so that no round shuffles them again."""
    return bucketed(adjacency, "src", partitions)


def link_rank(spark: SparkSession, adjacency: DataFrame, rounds: int, state_dir: str | None = None,
              partitions: int | None = None, partitioned: bool = False,
              after_round: Callable[[int], None] | None = None) -> DataFrame:
    """Ranks after ``rounds`` updates (0 rounds: the starting ranks).

    With ``state_dir`` every completed round is committed there, and a rerun
    resumes from the last completed round with the same result.  Pass
    ``partitioned=True`` for an adjacency that already came from
    :func:`partition_links`.  ``after_round`` is called with the number of every round
    computed here, once its ranks are stored; what it raises stops the job there.
    """
    adj = adjacency if partitioned else partition_links(adjacency, partitions)
    start, ranks = 0, None
    if state_dir:
        done = [v for v in versioned.committed_versions(spark, state_dir) if v <= rounds]
        if done:
            start = done[-1]
            ranks = spark.read.parquet(f"{versioned.version_dir(state_dir, start)}/ranks")
    if ranks is None:
        ranks = initial_ranks(adj)
    for r in range(start + 1, rounds + 1):
        nxt = link_rank_round(adj, ranks)
        if state_dir:
            versioned.commit_version(spark, state_dir, {"ranks": nxt}, version=r)
            ranks = spark.read.parquet(f"{versioned.version_dir(state_dir, r)}/ranks")
        else:
            ranks = cut_lineage(nxt)
        if after_round:
            after_round(r)
    return ranks


def number_pages(adjacency: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The links with a number for each page, and the (page, id) of all pages.

    Rounds then join and shuffle numbers instead of addresses.
    """
    links = materialize(adjacency.select("src", "dst", "out_degree"), "links")
    pages = links.select(F.col("src").alias("page")).union(links.select("dst")).distinct()
    names = materialize(pages.withColumn("id", F.monotonically_increasing_id()), "pages")
    numbered = (links.join(names.select(F.col("page").alias("src"), F.col("id").alias("a")), "src")
                .join(names.select(F.col("page").alias("dst"), F.col("id").alias("b")), "dst"))
    return numbered.select(F.col("a").alias("src"), F.col("b").alias("dst"), "out_degree"), names


def _rounds_at_once(links: DataFrame, state: DataFrame, rounds: int, tolerance: float) -> DataFrame:
    """``state`` (page, rank, moved) after some link-rank rounds, planned as one job.

    Every page stays in it, with a null rank while it has none.  ``links`` also lead from each page to itself
    without an out-degree: they bring a page its own last rank, so that a round shuffles only what pages receive.
    Bit ``i`` of ``moved`` tells whether round ``i`` moved the rank by more than ``tolerance``, gave or took it.
    """
    new, old, own = F.col("rank"), F.col("old"), F.col("out_degree").isNull()
    for i in range(rounds):
        state = (links.join(state.withColumnRenamed("page", "src"), "src").groupBy(F.col("dst").alias("page"))
                 .agg((F.lit(TELEPORT) + F.lit(DAMPING) * F.sum(F.col("rank") / F.col("out_degree"))).alias("rank"),
                      F.max(F.when(own, F.col("rank"))).alias("old"), F.max(F.when(own, F.col("moved"))).alias("moved")))
        moves = F.coalesce(F.abs(new - old) > tolerance, new.isNotNull() | old.isNotNull())
        state = state.select("page", "rank", F.col("moved").bitwiseOR(F.when(moves, F.lit(1 << i)).otherwise(F.lit(0))).alias("moved"))
    return state


def link_rank_until_stable(adjacency: DataFrame, tolerance: float = 1e-6, max_rounds: int = 200,
                           partitions: int | None = None) -> tuple[DataFrame, int, bool]:
    """Run link-rank rounds until one leaves the ranked set unchanged and moves no rank by
    more than ``tolerance``, or until ``max_rounds``.  Returns (ranks, rounds run, converged).

    Several rounds are one job.  If the ranks were stable before its last round, it is repeated up to that round.
    """
    numbered, names = number_pages(adjacency)
    own = names.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(None).cast("bigint").alias("out_degree"))
    links = partition_links(numbered.union(own), partitions)
    ranked = F.max(F.when(F.col("out_degree").isNotNull(), F.lit(1.0)))
    state = WorkTable(links.groupBy(F.col("src").alias("page")).agg(ranked.alias("rank")), "link-ranks")
    rounds, converged = 0, False
    while rounds < max_rounds and not converged:
        begin, n = state.rows.select("page", "rank", F.lit(0).alias("moved")), min(ROUNDS_AT_ONCE, max_rounds - rounds)
        later = WorkTable(_rounds_at_once(links, begin, n, tolerance), "link-ranks")
        moved = later.rows.agg(F.bit_or("moved")).first()[0] or 0
        stable = next((i + 1 for i in range(n) if not moved >> i & 1), None)
        if stable and stable < n:
            later.replace(_rounds_at_once(links, begin, stable, tolerance))
        state.delete()
        state, rounds, converged = later, rounds + (stable or n), stable is not None
    ranks = state.rows.filter(F.col("rank").isNotNull()).select(F.col("page").alias("id"), "rank")
    return ranks.join(names, "id").select("page", "rank"), rounds, converged


def _less_inflow(state: DataFrame, adjacency: DataFrame, value: str, out: str) -> DataFrame:
    """Adds to ``state`` (page, ...) what is left of each page's ``value`` less 0.85 of what its in-links bring it."""
    flow = (adjacency.join(state.select(F.col("page").alias("src"), value), "src").groupBy(F.col("dst").alias("page"))
            .agg((F.lit(DAMPING) * F.sum(F.col(value) / F.col("out_degree"))).alias("_flow")))
    return state.join(flow, "page", "left").withColumn(out, F.col(value) - F.coalesce("_flow", F.lit(0.0))).drop("_flow")


def rank_weights(adjacency: DataFrame, pages: DataFrame, start: DataFrame | None = None, tolerance: float = 1e-9,
                 max_rounds: int = 1000, partitions: int | None = None) -> tuple[DataFrame, int]:
    """Solves ``w(v) = 1 + 0.85 * sum(w(u) / deg(u))`` over all ``pages``; returns (page, weight) and the rounds taken.

    A round is one pass over the links.  The system is solved with BiCGSTAB (van der Vorst 1992), which
    needs a quarter of the rounds that repeating the formula does, and keeps all its vectors as columns
    of one table, which is partitioned by page like the links.  The formula is then applied until no weight
    moves by more than ``tolerance`` relative to itself, which takes one round after a good solution and
    leads to the right one after a bad one.
    ``start`` (page, weight) gives weights to begin with; pages without one begin at 1.
    """
    def total(**sums: Column) -> Row:
        return rows.agg(*(c.alias(name) for name, c in sums.items())).first()

    x, r, shadow, p, v, s, t = map(F.col, ("weight", "r", "shadow", "p", "v", "s", "t"))
    given = pages.withColumn("weight", F.lit(1.0)) if start is None else (
        pages.join(start.select("page", "weight"), "page", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0))))
    state = WorkTable(_less_inflow(given, adjacency, "weight", "v")
                      .select("page", "weight", (1 - v).alias("r"), (1 - v).alias("shadow"), (1 - v).alias("p")), "rank-weights", "page", partitions)
    rows = state.rows
    first = total(rho=F.sum(r * r), error=F.max(F.abs(r / x)))
    rho, error, rounds = first["rho"], first["error"], 1
    while error is not None and error > tolerance and rounds < max_rounds:
        state.replace(_less_inflow(rows, adjacency, "p", "v"))
        rows = state.rows
        along = total(a=F.sum(shadow * v))["a"]
        if not along or not rho:
            break  # the method cannot go on from here; the rounds below can
        a = rho / along
        state.replace(_less_inflow(rows.withColumn("s", r - a * v), adjacency, "s", "t"))
        rows = state.rows
        rounds += 2
        sums = total(ts=F.sum(t * s), tt=F.sum(t * t), rs=F.sum(shadow * s), rt=F.sum(shadow * t), error=F.max(F.abs(s / (x + a * p))))
        w = sums["ts"] / sums["tt"] if sums["tt"] else 0.0
        error, before, rho = sums["error"], rho, sums["rs"] - w * sums["rt"]
        beta = rho / before * a / w if w else 0.0
        rows = rows.select("page", (x + a * p + w * s).alias("weight"), (s - w * t).alias("r"), "shadow",
                           (s - w * t + beta * (p - w * v)).alias("p"))
        if not w:
            break
    rows = rows.select("page", "weight")
    while rounds < max_rounds:
        state.replace(_less_inflow(rows, adjacency, "weight", "v").select("page", (1 + x - v).alias("weight"), F.abs((1 - v) / (1 + x - v)).alias("moved")))
        rows = state.rows
        rounds += 1
        moved = total(moved=F.max("moved"))["moved"]
        rows = rows.drop("moved")
        if moved is None or moved <= tolerance:
            return rows, rounds
    raise RuntimeError(f"link ranks did not settle in {max_rounds} rounds")


def normalized_pagerank(links: DataFrame, src: str = "src", dst: str = "dst", start: DataFrame | None = None,
                        partitions: int | None = None) -> DataFrame:
    """Textbook PageRank (teleport 0.15, dangling rank spread evenly): (page, rank, weight), ranks summing to 1.

    With dangling pages spread uniformly, the ranks are the normalised solution of a system in which
    dangling pages simply leak (Langville and Meyer, "Deeper inside PageRank"); see :func:`rank_weights`.
    Its weights do not depend on the number of pages, so those of an earlier crawl are a good ``start``.
    """
    numbered, names = number_pages(link_adjacency(links, src, dst))
    if start is not None:
        start = start.join(names, "page").select(F.col("id").alias("page"), "weight")
    weights, _ = rank_weights(partition_links(numbered, partitions), names.select(F.col("id").alias("page")), start, partitions=partitions)
    total = weights.agg(F.sum("weight")).first()[0]
    return (weights.withColumnRenamed("page", "id").join(names, "id")
            .select("page", (F.col("weight") / F.lit(total)).alias("rank"), "weight"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 200) -> DataFrame:
    """(id, component): each vertex with the smallest vertex id of its weak component.

    Alternates the large-star and small-star contractions of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which converge in
    a logarithmic number of rounds even on long chains.  Each round works on
    edges (hi, lo), hi > lo, with one min-aggregation and one join per step, and
    never emits more than one edge per input edge.  The loop ends when the graph
    is a forest of stars centred on their minima; an unconverged labelling is an error.
    Vertices whose only edge is a self-loop are components of their own.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    pairs = materialize(e.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "components-edges")
    g, state = pairs.filter(F.col("hi") != F.col("lo")), None
    for _ in range(max_rounds):
        # Large star: every neighbour above u is linked to u's smallest neighbour (or u).
        low = g.groupBy("hi").agg(F.min("lo").alias("m"))
        # Duplicate edges from this step are removed by the small star's distinct below.
        g = (g.join(low.withColumnRenamed("hi", "lo"), "lo", "left")
             .select("hi", F.coalesce("m", "lo").alias("lo")))
        # Small star: u and its smaller neighbours are all linked to the smallest of them.
        low = g.groupBy("hi").agg(F.min("lo").alias("m"))
        moved = (g.join(low, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .filter(F.col("hi") != F.col("lo")))
        star = moved.union(low.select("hi", F.col("m").alias("lo"))).distinct()
        if state:
            state.replace(star)
        else:
            state = WorkTable(star, "components-round")
        g = state.rows
        if _is_star_forest(g):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # The stars hold every vertex with an edge to another one; the rest have only self-loops.
    alone = pairs.filter(F.col("hi") == F.col("lo"))
    labels = g.union(g.select("lo", "lo")).union(alone).toDF("id", "component")
    return labels.groupBy("id").agg(F.min("component").alias("component"))


def _is_star_forest(g: DataFrame) -> bool:
    """True when every vertex has at most one smaller neighbour and no centre has a smaller one
    (one aggregation over the vertices of ``g``)."""
    ends = (g.select(F.col("hi").alias("v"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .union(g.select(F.col("lo").alias("v"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    per = ends.groupBy("v").agg(F.sum("up").alias("ups"), F.max("down").alias("centre"))
    bad = per.filter((F.col("ups") > 1) | ((F.col("ups") >= 1) & (F.col("centre") == 1)))
    return bad.limit(1).count() == 0


def source_count(links: DataFrame, src: str = "src") -> int:
    """Distinct link sources: the figure the original link-rank job prints as links loaded."""
    return links.select(src).distinct().count()


def component_summary(labels: DataFrame) -> DataFrame:
    """One row: n_vertices (what the original job printed as its component count) and n_components."""
    return labels.agg(F.count(F.lit(1)).alias("n_vertices"), F.count_distinct("component").alias("n_components"))
