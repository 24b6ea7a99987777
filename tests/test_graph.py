"""Link rank, normalised PageRank and connected components against hand results and brute force."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from lodestar.operators.graph import (_less_inflow, _rounds_at_once, connected_components, link_adjacency, link_rank,
                                      link_rank_round, link_rank_until_stable, normalized_pagerank, partition_links,
                                      rank_weights)
from lodestar.plans.graphs import run_pagerank
from lodestar.session import WorkTable
from lodestar.sources import versioned


def edges(spark, pairs, t="bigint"):
    return spark.createDataFrame(pairs, f"src {t}, dst {t}")


def labels(df):
    return {r.id: r.component for r in df.collect()}


@pytest.mark.parametrize("pairs,expected", [
    ([(1, 2), (2, 3), (4, 5), (5, 6)], {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4}),
    ([(1, 2), (1, 3), (2, 5), (4, 6), (6, 7)], {1: 1, 2: 1, 3: 1, 5: 1, 4: 4, 6: 4, 7: 4}),
    ([(3, 1), (3, 2), (3, 2), (9, 9)], {1: 1, 2: 1, 3: 1, 9: 9}),
])
def test_components_small(spark, pairs, expected):
    assert labels(connected_components(edges(spark, pairs))) == expected


def test_components_long_chain_and_hubs(spark):
    chain = [(i, i + 1) for i in range(1000)]
    # Made-up extra pieces: a reversed chain joined through a hub, and a negative id.
    other = [(5000 - i, 4999 - i) for i in range(300)] + [(17, 4700), (-5, 4990)]
    got = labels(connected_components(edges(spark, chain + other).repartition(5)))
    assert set(got.values()) == {-5}
    assert len(got) == 1001 + 301 + 1


def test_components_strings(spark):
    got = labels(connected_components(edges(spark, [("b", "a"), ("c", "d"), ("d", "B")], "string")))
    assert got == {"a": "a", "b": "a", "c": "B", "d": "B", "B": "B"}


def rank_rows(df):
    return {r.page: round(r.rank, 6) for r in df.collect()}


def test_link_rank_rounds(spark):
    adj = link_adjacency(edges(spark, [("a", "b"), ("a", "c"), ("b", "d")], "string"))
    assert rank_rows(link_rank(spark, adj, 0)) == {"a": 1.0, "b": 1.0}
    assert rank_rows(link_rank(spark, adj, 1)) == {"b": 0.575, "c": 0.575, "d": 1.0}
    assert rank_rows(link_rank(spark, adj, 2)) == {"d": 0.63875}
    assert rank_rows(link_rank(spark, adj, 3)) == {}


def test_link_rank_duplicates_and_self_links(spark, tmp_dir):
    pairs = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "d")]
    adj = link_adjacency(edges(spark, pairs, "string"))
    assert rank_rows(link_rank(spark, adj, 1)) == {"a": 1.0, "b": 0.575, "c": 1.425, "d": 1.0}
    state = f"{tmp_dir}/rounds"
    link_rank(spark, adj, 1, state_dir=state)
    resumed = link_rank(spark, adj, 2, state_dir=state)
    assert versioned.committed_versions(spark, state) == [1, 2]
    assert rank_rows(resumed) == {"a": 1.36125, "b": 0.575, "c": 1.06375, "d": 1.0}


def test_until_stable(spark):
    adj = link_adjacency(edges(spark, [("a", "b"), ("b", "a"), ("a", "c")], "string"))
    ranks, rounds, converged = link_rank_until_stable(adj)
    assert converged and rounds < 200
    nxt = rank_rows(link_rank(spark, adj, rounds + 5))
    assert all(abs(v - nxt[k]) < 1e-5 for k, v in rank_rows(ranks).items())


def test_normalized_pagerank_matches_dense_solve(spark):
    rng = np.random.default_rng(7)
    pairs = sorted({(f"p{a}", f"p{b}") for a, b in rng.integers(0, 40, size=(120, 2))})
    pairs += [("p1", "dangling"), ("p2", "p2")]
    got = {r.page: r.rank for r in normalized_pagerank(edges(spark, pairs, "string")).collect()}
    pages = sorted({p for e in pairs for p in e})
    idx = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    out = {p: {b for a, b in pairs if a == p} for p in pages}
    m = np.zeros((n, n))
    for p, ts in out.items():
        for t in ts:
            m[idx[t], idx[p]] = 1.0 / len(ts)
        if not ts:
            m[:, idx[p]] = 1.0 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    exact /= exact.sum()
    for p in pages:
        assert got[p] == pytest.approx(exact[idx[p]], rel=1e-6)


def test_summary_counts_vertices_and_components(spark):
    from lodestar.operators.graph import component_summary, source_count
    e = edges(spark, [(1, 2), (2, 3), (4, 5), (5, 6)])
    r = component_summary(connected_components(e)).first()
    assert (r.n_vertices, r.n_components) == (6, 2)
    assert source_count(edges(spark, [("a", "b"), ("a", "c"), ("b", "d")], "string")) == 2


def test_saved_weights_are_a_start_for_later_links(spark):
    """Invented crawl: a few new links after 900 old ones."""
    rng = np.random.default_rng(3)
    pairs = [(f"p{a}", f"p{int(b)}") for a, b in zip(rng.integers(0, 200, 900), rng.exponential(30, 900))]
    old, every = edges(spark, pairs, "string"), edges(spark, pairs + [("p1", "new"), ("new", "p3")], "string")
    adjacency = partition_links(link_adjacency(every))
    pages = every.select("src").union(every.select("dst")).distinct().toDF("page")
    full, rounds = rank_weights(adjacency, pages)
    resumed, _ = rank_weights(adjacency, pages, start=normalized_pagerank(old))
    _, unchanged = rank_weights(adjacency, pages, start=full)
    assert unchanged <= 4 < rounds < 60
    exact = {r.page: r.weight for r in full.collect()}
    assert {r.page: r.weight for r in resumed.collect()} == pytest.approx(exact, rel=1e-7)


def test_refreshed_ranks_do_not_depend_on_the_saved_ones(spark, tmp_dir):
    from lodestar.plans.graphs import refresh_link_ranks
    old, every = [("a", "b"), ("b", "c"), ("c", "a"), ("b", "b")], [("a", "b"), ("b", "c"), ("c", "d"), ("e", "a")]
    first = {r.page: (r.rank_before, r.rank_after) for r in refresh_link_ranks(edges(spark, old, "string"), tmp_dir).collect()}
    assert all(before is None for before, _ in first.values())
    then = {r.page: (r.rank_before, r.rank_after) for r in refresh_link_ranks(edges(spark, every, "string"), tmp_dir).collect()}
    full = {r.page: r.rank for r in normalized_pagerank(edges(spark, every, "string")).collect()}
    assert {p: after for p, (_, after) in then.items() if after is not None} == pytest.approx(full, rel=1e-7)
    assert {p: before for p, (before, _) in then.items() if before is not None} == pytest.approx({p: r for p, (_, r) in first.items()})
    again = refresh_link_ranks(edges(spark, every, "string"), tmp_dir).collect()
    assert all(r.rank_before == pytest.approx(r.rank_after, rel=1e-7) for r in again)


def test_rounds_do_not_shuffle_the_links(spark):
    links = edges(spark, [(i, i * 7 % 50) for i in range(200)])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        adjacency = partition_links(link_adjacency(links))
        ranks = link_rank_round(adjacency, spark.range(50).select(F.col("id").alias("page"), F.lit(1.0).alias("rank")))
        plan = ranks._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    of_links = plan[plan.index("SortMergeJoin"):]
    assert "Bucketed: true" in of_links and of_links.count("Exchange") == 1  # that of the ranks


def test_link_rank_job_resumes_only_an_unfinished_run(spark, tmp_dir):
    with open(f"{tmp_dir}/links.txt", "w") as f:
        f.write("a b\nb a\nb c\nc a\n")
    path, rounds = f"{tmp_dir}/links.txt", []

    def stop(done):
        if done == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_pagerank(spark, path, 4, f"{tmp_dir}/ranks", after_round=stop)
    resumed, _ = run_pagerank(spark, path, 4, f"{tmp_dir}/ranks", after_round=rounds.append)
    assert rounds == [3, 4]
    again, _ = run_pagerank(spark, path, 4, f"{tmp_dir}/ranks-again", after_round=rounds.append)
    assert rounds == [3, 4, 1, 2, 3, 4]
    assert {r.page: round(r.rank, 9) for r in resumed.collect()} == {r.page: round(r.rank, 9) for r in again.collect()}


def shuffles(spark, make):
    """The exchanges in the plan of a table when nothing is small enough to be broadcast."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return make()._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("max_rounds", [200, 13])
def test_until_stable_stops_after_the_first_stable_round(spark, max_rounds):
    pairs = [("a", "b"), ("b", "a"), ("a", "c"), ("c", "d"), ("new", "a"), ("e", "e")]
    out = {p: [b for a, b in pairs if a == p] for p, _ in pairs}
    ranks, rounds, stable = dict.fromkeys(out, 1.0), 0, False
    while rounds < max_rounds and not stable:
        got = {b: 0.15 + 0.85 * sum(ranks[a] / len(out[a]) for a, to in pairs if to == b and a in ranks)
               for b in {b for a, b in pairs if a in ranks}}
        stable = got.keys() == ranks.keys() and all(abs(got[p] - ranks[p]) <= 1e-6 for p in got)
        ranks, rounds = got, rounds + 1
    found, n, converged = link_rank_until_stable(link_adjacency(edges(spark, pairs, "string")), max_rounds=max_rounds)
    assert (n, converged) == (rounds, stable)
    assert {r.page: r["rank"] for r in found.collect()} == pytest.approx(ranks)


def test_rounds_of_one_job_shuffle_once_each(spark):
    links = partition_links(spark.range(50).select(F.col("id").alias("src"), (F.col("id") * 7 % 50).alias("dst"), F.lit(1).cast("bigint").alias("out_degree")))
    begin = spark.range(50).select(F.col("id").alias("page"), F.lit(1.0).alias("rank"), F.lit(0).alias("moved"))
    assert shuffles(spark, lambda: _rounds_at_once(links, begin, 5, 1e-6)) == 5 + 1  # and the first ranks


def test_a_pass_over_the_links_shuffles_only_what_pages_receive(spark):
    links = partition_links(spark.range(50).select(F.col("id").alias("src"), (F.col("id") * 7 % 50).alias("dst"), F.lit(1).alias("out_degree")))
    state = WorkTable(spark.range(50).select(F.col("id").alias("page"), F.lit(1.0).alias("weight")), "weights", "page")
    assert shuffles(spark, lambda: _less_inflow(state.rows, links, "weight", "v")) == 1


def test_components_read_their_edges_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(x):
        read.add(1)
        return x

    counted = F.udf(count, "bigint").asNondeterministic()  # so that a filter does not call it again
    e = edges(spark, [(1, 2), (2, 3), (4, 5), (9, 9), (2, 2)]).select(counted("src").alias("src"), "dst")
    assert labels(connected_components(e)) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 9: 9}
    assert read.value == 5
