"""Graph jobs: the edge export (numeric, undirected) and the crawled link graph (string pages)."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar import fs
from lodestar.functions.text import host_of
from lodestar.operators.graph import (connected_components, link_adjacency, link_rank,
                                      link_rank_until_stable, normalized_pagerank, partition_links)
from lodestar.operators.topk import top_k
from lodestar.operators.triangles import triangle_counts
from lodestar.session import materialize, new_work_dir, work_root
from lodestar.sources.landing import (check_edge_lines, check_link_lines, parse_edge_lines, parse_link_lines,
                                      parse_rating_lines, quarantine)
from lodestar.sources import versioned
from lodestar.sources.readers import read_edges
from lodestar.sources.tables import read_table, table_path
from lodestar.sources.text_io import read_lines, write_pairs

RANK_ROUNDS = 10
TOP_PAGES = 100
#: Round after which the trial of a forced stop ends the job.
STOP_ROUND = 4
_FINISHED = "_FINISHED"
#: Links crawled from here on are new to the saved ranks.
NEW_CRAWL = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
# Rating-graph node ids: users keep their id, items are shifted above every possible user id.
ITEM_OFFSET = 1 << 33


# ---- edge export ---------------------------------------------------------------

def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_edge_lines(read_table(spark, tables_dir, "edge_lines"))


def parse_edge_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, src, dst) for accepted edge lines; rejects go to quarantine with counts beside them."""
    checked = check_edge_lines(read_table(spark, tables_dir, "edge_lines"))
    target = new_work_dir(spark, "edge-parse")
    quarantine(checked, f"{target}/rejected")
    checked.groupBy("status").count().write.parquet(f"{target}/counts")
    return checked.filter(F.col("status") == "accepted").select("line_id", "src", "dst")


def run_components(spark: SparkSession, input_path: str, partitions: int | None = None,
                   quarantine_path: str | None = None) -> DataFrame:
    """One row: vertex count, component count, accepted edge lines and rejected lines."""
    checked = check_edge_lines(read_lines(spark, input_path, partitions))
    if quarantine_path:
        quarantine(checked, quarantine_path)
    ok = checked.filter(F.col("status") == "accepted").select("src", "dst")
    labels = connected_components(ok)
    summary = labels.agg(F.count(F.lit(1)).alias("n_vertices"),
                         F.count_distinct("component").alias("n_components"))
    counts = checked.agg(F.count(F.when(F.col("status") == "accepted", 1)).alias("n_edges"),
                         F.count(F.when(F.col("status") == "rejected", 1)).alias("n_rejected"))
    return _one_row(summary, counts)


def _one_row(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two single-row results side by side."""
    ra, rb = a.first(), b.first()
    spark = a.sparkSession
    schema = ", ".join(f"{k} bigint" for k in list(ra.asDict()) + list(rb.asDict()))
    return spark.createDataFrame([tuple(ra) + tuple(rb)], schema)


def components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex and component counts of the edge export, under their own names."""
    return run_components(spark, table_path(tables_dir, "edge_lines"),
                          quarantine_path=new_work_dir(spark, "edge-rejects"))


def component_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(vertex, component): each vertex with the smallest id of its component."""
    return connected_components(edges(spark, tables_dir)).select(
        F.col("id").alias("vertex"), "component")


def component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(component, n_vertices, n_edges) per connected component."""
    e = edges(spark, tables_dir)
    labels = connected_components(e)
    n_v = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))
    n_e = (e.join(labels, e["src"] == labels["id"]).groupBy("component")
           .agg(F.count(F.lit(1)).alias("n_edges")))
    return n_v.join(n_e, "component", "left").select(
        "component", "n_vertices", F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges"))


def vertex_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(vertex, degree, n_lines): distinct neighbours and edge lines touching each vertex."""
    e = edges(spark, tables_dir)
    touch = (e.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("vertex"))
             .groupBy("vertex").agg(F.count(F.lit(1)).alias("n_lines")))
    pairs = (e.filter(F.col("src") != F.col("dst"))
             .select(F.explode(F.array(F.struct(F.col("src").alias("v"), F.col("dst").alias("w")),
                                       F.struct(F.col("dst").alias("v"), F.col("src").alias("w")))).alias("p"))
             .select("p.v", "p.w").distinct())
    degree = pairs.groupBy(F.col("v").alias("vertex")).agg(F.count(F.lit(1)).alias("degree"))
    return (touch.join(degree, "vertex", "left")
            .select("vertex", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"), "n_lines"))


def run_triangles(spark: SparkSession, input_path: str, partitions: int | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Triangles and clustering of every vertex of an edge list; rejected lines are written aside."""
    return triangle_counts(read_edges(spark, input_path, partitions, quarantine_path), partitions=partitions)


def triangle_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(vertex, n_neighbours, n_triangles, clustering) of the edge export."""
    return run_triangles(spark, table_path(tables_dir, "edge_lines"), quarantine_path=new_work_dir(spark, "edge-rejects"))


_EDGE_CTES = ("acc AS (SELECT line_id, f[1]::BIGINT AS src, f[2]::BIGINT AS dst FROM (SELECT line_id, "
              "string_split_regex(regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]+') AS f "
              "FROM edge_lines WHERE line IS NOT NULL AND line <> '' AND NOT starts_with(line, '#')) "
              "WHERE len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+') "
              "AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)")
PARSE_EDGE_LINES_SQL = f"WITH {_EDGE_CTES} SELECT line_id, src, dst FROM acc"
COMPONENT_LABELS_SQL = (
    f"WITH RECURSIVE {_EDGE_CTES}, und AS (SELECT src AS a, dst AS b FROM acc UNION SELECT dst, src FROM acc), "
    "reach(v, c) AS (SELECT a, a FROM und UNION SELECT u.b, r.c FROM reach r JOIN und u ON u.a = r.v) "
    "SELECT v AS vertex, min(c) AS component FROM reach GROUP BY v")
VERTEX_DEGREE_SQL = (
    f"WITH {_EDGE_CTES}, touch AS (SELECT v AS vertex, count(*) AS n_lines FROM (SELECT line_id, src AS v FROM acc "
    "UNION SELECT line_id, dst FROM acc) GROUP BY v), nb AS (SELECT v, count(*) AS degree FROM (SELECT src AS v, dst AS w "
    "FROM acc WHERE src <> dst UNION SELECT dst, src FROM acc WHERE src <> dst) GROUP BY v) "
    "SELECT t.vertex, coalesce(nb.degree, 0)::BIGINT AS degree, t.n_lines::BIGINT AS n_lines FROM touch t "
    "LEFT JOIN nb ON nb.v = t.vertex")

TRIANGLE_COUNT_SQL = (
    f"WITH {_EDGE_CTES}, v AS (SELECT src AS vertex FROM acc UNION SELECT dst FROM acc), "
    "nb AS (SELECT src AS a, dst AS b FROM acc WHERE src <> dst UNION SELECT dst, src FROM acc WHERE src <> dst), "
    "deg AS (SELECT a, count(*) AS n FROM nb GROUP BY a), "
    "tri AS (SELECT x.a, count(*) AS t FROM nb x JOIN nb y ON x.a = y.a AND x.b < y.b JOIN nb z ON z.a = x.b AND z.b = y.b GROUP BY x.a) "
    "SELECT vertex, coalesce(n, 0)::BIGINT AS n_neighbours, coalesce(t, 0)::BIGINT AS n_triangles, "
    "CASE WHEN n >= 2 THEN coalesce(t, 0) / (n * (n - 1) / 2) END AS clustering "
    "FROM v LEFT JOIN deg ON deg.a = vertex LEFT JOIN tri ON tri.a = vertex")


# ---- crawled links ---------------------------------------------------------------

def links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_link_lines(read_table(spark, tables_dir, "link_lines"))


def parse_link_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, src, dst) for link lines with two fields; rejects go to quarantine."""
    checked = check_link_lines(read_table(spark, tables_dir, "link_lines"))
    quarantine(checked, new_work_dir(spark, "link-rejects"))
    return checked.filter(F.col("status") == "accepted").select("line_id", "src", "dst")


def link_adjacency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(src, dst, out_degree) of the deduplicated link graph."""
    return link_adjacency(links(spark, tables_dir))


def link_source_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, distinct links, distinct sources (the 'links loaded' figure), pages and self-links."""
    l = links(spark, tables_dir)
    distinct = l.select("src", "dst").distinct()
    a = l.agg(F.count(F.lit(1)).alias("n_lines"))
    b = distinct.agg(F.count(F.lit(1)).alias("n_links"), F.count_distinct("src").alias("n_sources"),
                     F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("n_self"))
    c = (distinct.select(F.explode(F.array("src", "dst")).alias("p")).distinct()
         .agg(F.count(F.lit(1)).alias("n_pages")))
    ra, rb, rc = a.first(), b.first(), c.first()
    return spark.createDataFrame(
        [(ra["n_lines"], rb["n_links"], rb["n_sources"], rc["n_pages"], rb["n_self"])],
        "n_lines bigint, n_links bigint, n_sources bigint, n_pages bigint, n_self bigint")


def _open_run(spark: SparkSession, runs: str) -> str:
    """The state folder of the run under ``runs`` that was stopped before its end, or else of a new run."""
    names = fs.list_names(spark, runs)
    if names and not fs.exists(spark, f"{runs}/{names[-1]}/{_FINISHED}"):
        return f"{runs}/{names[-1]}"
    return f"{runs}/run-{len(names) + 1:06d}"


def run_pagerank(spark: SparkSession, input_path: str, rounds: int, output_path: str, partitions: int | None = None,
                 state: str | None = None, after_round: Callable[[int], None] | None = None) -> tuple[DataFrame, int]:
    """Link rank over the crawled links for ``rounds`` rounds, written as ``(page,rank)`` lines.

    Returns (ranks, distinct source count).  Completed rounds are kept in the folder ``state``, by
    default one under the shared work root for the input's files, their sizes and times.  A rerun over
    the same input resumes after a stop; it starts afresh after a run that ended or if the input changed.
    ``after_round`` is called with the number of every round that this run computes and stores.
    """
    checked = check_link_lines(read_lines(spark, input_path, partitions))
    quarantine_path = output_path.rstrip("/") + ".rejects"
    if not fs.exists(spark, quarantine_path):
        quarantine(checked, quarantine_path)
    # Built and written once: the source count and every round read the same copy.
    adj = partition_links(link_adjacency(checked.filter(F.col("status") == "accepted")), partitions)
    n_sources = adj.select("src").distinct().count()
    if state is None:
        key = hashlib.sha1(fs.fingerprint(spark, input_path).encode()).hexdigest()[:16]
        state = _open_run(spark, f"{work_root(spark)}/lodestar/link-rank-rounds/{key}")
    ranks = link_rank(spark, adj, rounds, state_dir=state, partitioned=True, after_round=after_round)
    write_pairs(ranks, output_path, "page", "rank")
    fs.write_text_file(spark, f"{state}/{_FINISHED}", "")
    return ranks, n_sources


def pagerank_job(spark: SparkSession, tables_dir: str, rounds: int = RANK_ROUNDS) -> DataFrame:
    """(page, rank) after ``rounds`` link-rank rounds, also written as text."""
    ranks, _ = run_pagerank(spark, table_path(tables_dir, "link_lines"), rounds, new_work_dir(spark, "pagerank"))
    return ranks.select("page", "rank")


class _Stopped(Exception):
    """Ends a link-rank job between two rounds."""


def link_rank_resume_check(spark: SparkSession, tables_dir: str, rounds: int = RANK_ROUNDS, stop_after: int = STOP_ROUND) -> DataFrame:
    """Tries out that a link-rank job survives a forced stop: is the restart right, and where does it go on?

    One job runs without a stop.  Another is ended after round ``stop_after`` and started again; all that the
    second start shares with the first is what that one stored.  One row: stopped_after, resumed_from (the round
    before the first one that the restart computed), n_pages, n_different, same_ranks, rank_sum.
    """
    path, output, state = table_path(tables_dir, "link_lines"), new_work_dir(spark, "pagerank"), new_work_dir(spark, "link-rank-state")
    whole, _ = run_pagerank(spark, path, rounds, new_work_dir(spark, "pagerank"), state=new_work_dir(spark, "link-rank-state"))

    def stop(done: int) -> None:
        if done == stop_after:
            raise _Stopped

    try:
        run_pagerank(spark, path, rounds, output, state=state, after_round=stop)
    except _Stopped:
        pass
    computed: list[int] = []
    resumed, _ = run_pagerank(spark, path, rounds, output, state=state, after_round=computed.append)
    a, b = F.col("a"), F.col("b")
    equal = F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
    both = whole.select("page", F.col("rank").alias("a")).join(resumed.select("page", F.col("rank").alias("b")), "page", "full_outer")
    return both.agg(F.lit(stop_after).alias("stopped_after"), F.lit(computed[0] - 1 if computed else rounds).alias("resumed_from"),
                    F.count("a").alias("n_pages"), F.count(F.when(~equal, 1)).alias("n_different"),
                    (F.count(F.when(~equal, 1)) == 0).alias("same_ranks"), F.coalesce(F.sum("b"), F.lit(0.0)).alias("rank_sum"))


def pagerank_top(spark: SparkSession, tables_dir: str, rounds: int = RANK_ROUNDS, k: int = TOP_PAGES) -> DataFrame:
    """The ``k`` highest-ranked pages after ``rounds`` rounds."""
    ranks = link_rank(spark, link_adjacency(links(spark, tables_dir)), rounds)
    return top_k(ranks, [F.col("rank").desc(), F.col("page").asc()], k).select(
        F.col("pos").cast("int").alias("pos"), "page", "rank")


def pagerank_until_stable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link rank run until the ranked set and every rank stop changing (1e-6), at most 200 rounds."""
    ranks, rounds, converged = link_rank_until_stable(link_adjacency(links(spark, tables_dir)))
    return ranks.select("page", "rank", F.lit(rounds).cast("int").alias("rounds"),
                        F.lit(converged).alias("converged"))


def pagerank_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Textbook PageRank with dangling pages handled; ranks sum to 1."""
    return normalized_pagerank(links(spark, tables_dir)).select("page", "rank")


def refresh_link_ranks(links: DataFrame, state: str) -> DataFrame:
    """Brings the link ranks saved under ``state`` up to date with ``links`` (src, dst), all links crawled so far.

    The saved ranks are where the computation starts, so it ends after a few rounds if hardly anything
    changed; the result does not depend on them.  The new ranks take the place of the saved ones.  Returns
    (page, rank_before, rank_after) for every page of either.
    """
    spark = links.sparkSession
    saved = versioned.read_latest(spark, state, "ranks")
    versioned.commit_version(spark, state, {"ranks": normalized_pagerank(links, start=saved)})
    now = versioned.read_latest(spark, state, "ranks").select("page", F.col("rank").alias("rank_after"))
    if saved is None:
        return now.select("page", F.lit(None).cast("double").alias("rank_before"), "rank_after")
    return saved.select("page", F.col("rank").alias("rank_before")).join(now, "page", "full_outer").select("page", "rank_before", "rank_after")


def link_rank_refresh_job(spark: SparkSession, tables_dir: str, since: dt.datetime = NEW_CRAWL) -> DataFrame:
    """Saves the normalised ranks of the links crawled before ``since``, then takes in the later ones."""
    checked = check_link_lines(read_table(spark, tables_dir, "link_lines"))
    quarantine(checked, new_work_dir(spark, "link-rejects"))
    crawled = materialize(checked.filter(F.col("status") == "accepted").select("src", "dst", "crawled_at"), "crawled-links")
    state = new_work_dir(spark, "link-ranks")
    refresh_link_ranks(crawled.filter(F.col("crawled_at") < F.lit(since)), state)
    return refresh_link_ranks(crawled, state)


def distinct_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links(spark, tables_dir).select("src", "dst").distinct()


def dangling_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages linked to that link nowhere, with their distinct in-link count."""
    l = distinct_links(spark, tables_dir)
    sources = l.select(F.col("src").alias("page")).distinct()
    return (l.groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("n_in"))
            .join(sources, "page", "left_anti"))


def reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered page pairs linking each other both ways (page_a < page_b)."""
    l = distinct_links(spark, tables_dir)
    fwd = l.filter(F.col("src") < F.col("dst")).select(F.col("src").alias("page_a"), F.col("dst").alias("page_b"))
    back = l.filter(F.col("src") > F.col("dst")).select(F.col("dst").alias("page_a"), F.col("src").alias("page_b"))
    return fwd.join(back, ["page_a", "page_b"], "left_semi")


def host_pagerank(spark: SparkSession, tables_dir: str, rounds: int = RANK_ROUNDS) -> DataFrame:
    """Link rank over the host graph (distinct host pairs between different hosts)."""
    l = distinct_links(spark, tables_dir)
    hosts = (l.select(host_of("src").alias("src"), host_of("dst").alias("dst"))
             .filter(F.col("src") != F.col("dst")))
    return link_rank(spark, link_adjacency(hosts), rounds).select(F.col("page").alias("host"), "rank")


def link_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per linked-to page: distinct linking pages and distinct linking hosts."""
    l = distinct_links(spark, tables_dir)
    return l.groupBy(F.col("dst").alias("page")).agg(
        F.count(F.lit(1)).alias("n_in"), F.count_distinct(host_of("src")).alias("n_in_hosts"))


def host_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host-to-host link counts with first and last crawl time, over every accepted line."""
    l = links(spark, tables_dir)
    return (l.groupBy(host_of("src").alias("src_host"), host_of("dst").alias("dst_host"))
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("src", "dst").alias("n_links"),
                 F.min("crawled_at").alias("first_at"), F.max("crawled_at").alias("last_at")))


def link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(page, component): weak components of the link graph, named by their smallest page."""
    return connected_components(distinct_links(spark, tables_dir)).select(
        F.col("id").alias("page"), "component")


_LINK_CTES = ("acc AS (SELECT line_id, crawled_at, f[1] AS src, f[2] AS dst FROM (SELECT line_id, crawled_at, "
              "string_split_regex(regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]+') AS f "
              "FROM link_lines WHERE line IS NOT NULL) WHERE len(f) >= 2), "
              "L AS (SELECT DISTINCT src, dst FROM acc), "
              "adj AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_degree FROM L)")
_DUCK_HOST = ("CASE WHEN strpos({c}, '://') > 0 THEN lower(regexp_extract(substr({c}, strpos({c}, '://') + 3), "
              "'^[^/?#]*', 0)) ELSE {c} END")
PARSE_LINK_LINES_SQL = f"WITH {_LINK_CTES} SELECT line_id, src, dst FROM acc"
LINK_ADJACENCY_SQL = f"WITH {_LINK_CTES} SELECT src, dst, out_degree::BIGINT AS out_degree FROM adj"
LINK_SOURCE_COUNT_SQL = (f"WITH {_LINK_CTES} SELECT (SELECT count(*) FROM acc)::BIGINT AS n_lines, "
                         "(SELECT count(*) FROM L)::BIGINT AS n_links, (SELECT count(DISTINCT src) FROM L)::BIGINT "
                         "AS n_sources, (SELECT count(*) FROM (SELECT src FROM L UNION SELECT dst FROM L))::BIGINT "
                         "AS n_pages, (SELECT count(*) FROM L WHERE src = dst)::BIGINT AS n_self")


def _rank_rounds_sql(rounds: int, adj: str = "adj") -> str:
    parts = [f"r0 AS (SELECT DISTINCT src AS page, 1.0::DOUBLE AS rank FROM {adj})"]
    for i in range(1, rounds + 1):
        parts.append(f"r{i} AS (SELECT a.dst AS page, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank / a.out_degree) AS rank "
                     f"FROM {adj} a JOIN r{i - 1} r ON a.src = r.page GROUP BY a.dst)")
    return ", ".join(parts)


PAGERANK_JOB_SQL = f"WITH {_LINK_CTES}, {_rank_rounds_sql(RANK_ROUNDS)} SELECT page, rank FROM r{RANK_ROUNDS}"
LINK_RANK_RESUME_SQL = (f"WITH {_LINK_CTES}, {_rank_rounds_sql(RANK_ROUNDS)} SELECT {STOP_ROUND} AS stopped_after, {STOP_ROUND} AS resumed_from, "
                        f"count(*)::BIGINT AS n_pages, 0::BIGINT AS n_different, true AS same_ranks, coalesce(sum(rank), 0) AS rank_sum FROM r{RANK_ROUNDS}")
PAGERANK_TOP_SQL = (f"WITH {_LINK_CTES}, {_rank_rounds_sql(RANK_ROUNDS)} SELECT row_number() OVER (ORDER BY rank DESC, "
                    f"page)::INT AS pos, page, rank FROM r{RANK_ROUNDS} QUALIFY pos <= {TOP_PAGES}")
DANGLING_PAGES_SQL = (f"WITH {_LINK_CTES} SELECT dst AS page, count(*)::BIGINT AS n_in FROM L WHERE dst NOT IN "
                      "(SELECT src FROM L) GROUP BY dst")
RECIPROCAL_LINKS_SQL = (f"WITH {_LINK_CTES} SELECT a.src AS page_a, a.dst AS page_b FROM L a JOIN L b "
                        "ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst")
HOST_PAGERANK_SQL = (f"WITH {_LINK_CTES}, H AS (SELECT DISTINCT {_DUCK_HOST.format(c='src')} AS src, "
                     f"{_DUCK_HOST.format(c='dst')} AS dst FROM L), H2 AS (SELECT * FROM H WHERE src <> dst), "
                     "hadj AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_degree FROM H2), "
                     f"{_rank_rounds_sql(RANK_ROUNDS, 'hadj')} SELECT page AS host, rank FROM r{RANK_ROUNDS}")
LINK_IN_DEGREE_SQL = (f"WITH {_LINK_CTES} SELECT dst AS page, count(*)::BIGINT AS n_in, "
                      f"count(DISTINCT {_DUCK_HOST.format(c='src')})::BIGINT AS n_in_hosts FROM L GROUP BY dst")
HOST_LINK_GRAPH_SQL = (f"WITH {_LINK_CTES} SELECT {_DUCK_HOST.format(c='src')} AS src_host, "
                       f"{_DUCK_HOST.format(c='dst')} AS dst_host, count(*)::BIGINT AS n_lines, "
                       "count(DISTINCT (src, dst))::BIGINT AS n_links, min(crawled_at) AS first_at, "
                       "max(crawled_at) AS last_at FROM acc GROUP BY ALL")
LINK_COMPONENTS_SQL = (
    f"WITH RECURSIVE {_LINK_CTES}, und AS (SELECT src AS a, dst AS b FROM L UNION SELECT dst, src FROM L), "
    "reach(v, c) AS (SELECT a, a FROM und UNION SELECT u.b, r.c FROM reach r JOIN und u ON u.a = r.v) "
    "SELECT v AS page, min(c) AS component FROM reach GROUP BY v")


# ---- users and items joined by ratings ---------------------------------------------

def rating_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of users and items: smallest user, user, item and rating counts."""
    r = parse_rating_lines(read_table(spark, tables_dir, "rating_lines"))
    e = materialize(r.groupBy(F.col("user_id").cast("bigint").alias("src"), (F.col("item_id").cast("bigint") + F.lit(ITEM_OFFSET)).alias("dst"))
                    .agg(F.count(F.lit(1)).alias("n")), "rated-pairs")
    rated = e.groupBy(F.col("src").alias("id")).agg(F.sum("n").alias("n"))
    is_item = F.col("id") >= F.lit(1 << 32)
    sizes = connected_components(e).join(rated, "id", "left").groupBy("component").agg(
        F.count(F.when(~is_item, 1)).alias("n_users"), F.count(F.when(is_item, 1)).alias("n_items"), F.sum("n").alias("n_ratings"))
    return sizes.select(F.col("component").cast("int").alias("min_user"), "n_users", "n_items", "n_ratings")
