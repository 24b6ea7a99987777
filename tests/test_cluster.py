"""k-means: Lloyd rounds from fixed centres, cost, MLlib path and the many-k pass."""

from collections import Counter

import numpy as np
import pytest

from lodestar.operators.cluster import assign, cost_many, first_points, lloyd, lloyd_many, mllib_kmeans
from lodestar.plans.vectors import cluster_labels, embedding_lines

P = [[1.0, 1.1, 1.3, 1.4], [2.1, 2.4, 2.6, 2.7], [3.1, 3.3, 3.6, 3.7]]


def points(spark, xs):
    return spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "line_id bigint, features array<double>")


def wssse(spark, xs, centers):
    return assign(points(spark, xs), centers).groupBy().sum("dist_sq").first()[0]


def test_two_clusters_from_fixed_start(spark):
    centers = lloyd(points(spark, P), [P[0], P[1]], 5)
    assert centers[0] == P[0]
    assert centers[1] == pytest.approx([2.6, 2.85, 3.1, 3.2])
    assert wssse(spark, P, centers) == pytest.approx(1.905)


def test_one_cluster_is_the_mean(spark):
    assert wssse(spark, P, mllib_kmeans(points(spark, P), 1, 10)) == pytest.approx(9.973333, abs=1e-6)


def test_k_is_capped_at_distinct_points(spark):
    centers = mllib_kmeans(points(spark, P + [P[0]]), 5, 10)
    assert len(centers) == 3
    assert wssse(spark, P, centers) == pytest.approx(0.0, abs=1e-12)


def test_ties_go_to_lowest_cluster_and_empty_clusters_stay(spark):
    xs = [[0.0, 0.0], [2.0, 0.0]]
    a = assign(points(spark, xs), [[1.0, 0.0], [1.0, 0.0], [9.0, 9.0]]).orderBy("line_id").collect()
    assert [r.cluster for r in a] == [0, 0]
    assert lloyd(points(spark, xs), [[1.0, 0.0], [1.0, 0.0], [9.0, 9.0]], 2)[1:] == [[1.0, 0.0], [9.0, 9.0]]


def test_cost_never_rises_and_many_k_matches_single(spark):
    xs = [[float((i * 7) % 13), float((i * 5) % 11), float(i % 3)] for i in range(200)]
    pts = points(spark, xs)
    start = first_points(pts, 4)
    costs = [wssse(spark, xs, lloyd(pts, start, r)) for r in range(4)]
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))
    many = lloyd_many(pts, {3: start[:3], 4: start}, 3)

    def flat(cs):
        return [x for c in cs for x in c]

    assert flat(many[4]) == pytest.approx(flat(lloyd(pts, start, 3)))
    assert flat(many[3]) == pytest.approx(flat(lloyd(pts, start[:3], 3)))
    by_k = {r.k: r.wssse for r in cost_many(pts, many).collect()}
    assert by_k[4] == pytest.approx(wssse(spark, xs, many[4]))


def test_fit_and_cost_frames(spark):
    from lodestar.operators.cluster import kmeans_cost, kmeans_fit
    fit = kmeans_fit(points(spark, P), 2, 5, init=[P[0], P[1]]).orderBy("cluster").collect()
    assert [r.cluster for r in fit] == [0, 1]
    cost = kmeans_cost(points(spark, P), [r.center for r in fit]).first()
    assert cost.n_points == 3 and cost.wssse == pytest.approx(1.905)


def test_job_from_text_file_takes_the_vector_length_from_the_data(spark, tmp_dir):
    from lodestar.plans.vectors import run_kmeans
    path = f"{tmp_dir}/points.txt"
    with open(path, "w") as f:
        f.write("\n".join(" ".join(str(x) for x in p) for p in P))
    one = run_kmeans(spark, path, 1, 10, dimensions=None).collect()
    assert len(one) == 1 and one[0].wssse == pytest.approx(9.973333, abs=1e-6) and one[0].n_points == 3
    capped = run_kmeans(spark, path, 5, 10, dimensions=None).collect()
    assert len(capped) == 3 and capped[0].wssse == pytest.approx(0.0, abs=1e-12)


def test_outliers_match_brute_force_on_odd_tables(spark, data_root):
    import numpy as np

    from lodestar.plans import vectors

    odd = f"{data_root}/odd"
    pts, centers = vectors.fitted_centers(spark, odd)
    data = [(r.line_id, r.features) for r in pts.collect()]
    c = np.array(centers)
    expect = {}
    d2 = {}
    for line_id, x in data:
        dist = ((np.array(x) - c) ** 2).sum(axis=1)
        d2[line_id] = (int(dist.argmin()), float(dist.min()))
    for k in range(len(centers)):
        members = [v for v in d2.values() if v[0] == k]
        if not members:
            continue
        ms = sum(v[1] for v in members) / len(members)
        for line_id, (kk, dd) in d2.items():
            if kk == k and dd > vectors.OUTLIER_RMS ** 2 * ms:
                expect[line_id] = (k, dd, (dd / ms) ** 0.5)
    got = {r.line_id: (r.cluster, r.dist_sq, r.ratio) for r in vectors.kmeans_outliers(spark, odd).collect()}
    assert got.keys() == expect.keys()
    for line_id, (k, dd, ratio) in expect.items():
        assert got[line_id][0] == k
        assert got[line_id][1] == pytest.approx(dd, rel=1e-9)
        assert got[line_id][2] == pytest.approx(ratio, rel=1e-9)


def test_clusters_vectors_of_unknown_length(spark):
    """Against plain Lloyd rounds over 64 dimensions; the shorter line and unusable embeddings take no part."""
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(4, 64)) * 5
    vectors = [[float(np.float32(v)) for v in centers[i % 4] + rng.normal(size=64)] for i in range(300)]
    vectors += [vectors[0]] * 3
    rows = [(i, v, None if i % 7 == 0 else i % 4) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [], 1), (902, [1.0, None] * 32, 1), (903, [float("nan")] * 64, 1), (904, [1.0, 2.0], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(3)
    got = sorted(cluster_labels(embedding_lines(df), 4, 5).collect(), key=repr)

    x = np.array(vectors)
    means = x[:4].copy()
    for _ in range(6):
        nearest = ((x[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
        last = means.copy()
        means = np.array([x[nearest == c].mean(axis=0) if (nearest == c).any() else means[c] for c in range(4)])
    nearest = ((x[:, None] - last) ** 2).sum(axis=2).argmin(axis=1)
    want = Counter((int(c), r[2]) for c, r in zip(nearest, rows))
    assert {(r.cluster, r.label): r.n_points for r in got} == want


def test_no_embeddings_to_cluster(spark):
    assert cluster_labels(embedding_lines(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")), 4, 5).collect() == []
