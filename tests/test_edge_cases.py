"""Inputs at the edges: line terminators inside fields, tables without an accepted line, changed input."""

import pytest
from pyspark.sql import functions as F

from lodestar.plans import vectors
from lodestar.plans.graphs import run_pagerank
from lodestar.sources.landing import check_link_lines, check_rating_lines, check_vector_lines


@pytest.mark.parametrize("end", ["\r", "\n", "\u0085", " "])
def test_line_terminators_are_no_part_of_numbers(spark, end):
    """Lines made up for the test: each ends in a character that is no digit."""
    ratings = check_rating_lines(spark.createDataFrame([(1, "1,2,3" + end), (2, "1,2" + end + ",3")], "line_id long, line string"))
    assert ratings.where("status = 'accepted' and rating is null").count() == 0
    assert ratings.where("line_id = 2 and status = 'accepted'").count() == 0
    vector = check_vector_lines(spark.createDataFrame([("1 2" + end,)], "line string"), 2)
    assert vector.where("status = 'accepted'").count() == 0


def test_link_targets_are_copied_exactly(spark):
    checked = check_link_lines(spark.createDataFrame([(1, "a b \u0085")], "line_id long, line string"))
    assert [r["dst"] for r in checked.collect()] == ["b"]


def test_kmeans_without_accepted_lines(spark, tmp_dir):
    spark.createDataFrame([(1, None, "no numbers")], "line_id long, measured_at timestamp, line string").write.parquet(f"{tmp_dir}/vector_lines.parquet")
    assert vectors.kmeans_fit_from_init(spark, tmp_dir).count() == 0
    assert vectors.kmeans_assign(spark, tmp_dir).count() == 0
    assert vectors.kmeans_outliers(spark, tmp_dir).count() == 0
    assert tuple(vectors.kmeans_cost(spark, tmp_dir).first()) == (0, 0.0)
    assert vectors.kmeans_cost_by_k(spark, tmp_dir).agg(F.sum("wssse")).first()[0] == 0


def test_one_short_vector_costs_only_itself(spark, tmp_dir):
    with open(f"{tmp_dir}/lines.txt", "w") as out:
        out.write("1 2\n" + "".join(f"{i} {i * i} 1\n" for i in range(20)))
    fitted = vectors.run_kmeans(spark, f"{tmp_dir}/lines.txt", 2, 5, dimensions=None)
    assert fitted.agg(F.sum("n_points")).first()[0] == 20


def test_link_rank_follows_its_input(spark, tmp_dir):
    pages = []
    for name, line in (("one", "a b"), ("two", "c d")):
        with open(f"{tmp_dir}/links.txt", "w") as out:
            out.write(line + "\n" * (1 if name == "one" else 2))
        ranks, _ = run_pagerank(spark, f"{tmp_dir}/links.txt", 1, f"{tmp_dir}/{name}")
        pages.append([r["page"] for r in ranks.collect()])
    assert pages == [["b"], ["d"]]
