"""Physical-plan checks: pushdown, partial aggregation, no Python per row, no global window over rows."""

import os

from lodestar.operators.text import grep, sorted_with_positions, word_count
from lodestar.plans import corpus, textmodel
from lodestar.sources.landing import parse_edge_lines, parse_link_lines, parse_rating_lines, parse_vector_lines


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_grep_is_pushed_down_and_shuffle_free(spark, data_root):
    p = plan(grep(corpus.corpus(spark, small(data_root)).select("line_id", "line"), "zu"))
    assert "StringContains(line,zu)" in p
    assert "Exchange" not in p


def test_scans_read_only_needed_columns(spark, data_root):
    p = plan(word_count(corpus.corpus(spark, small(data_root))))
    assert "ReadSchema: struct<line:string>" in p


def test_word_count_aggregates_partially(spark, data_root):
    p = plan(word_count(corpus.corpus(spark, small(data_root))))
    assert "partial_count" in p


def test_readers_stay_in_the_jvm(spark, data_root):
    d = small(data_root)
    for name, parse in [("edge_lines", parse_edge_lines), ("link_lines", parse_link_lines),
                        ("rating_lines", parse_rating_lines), ("vector_lines", parse_vector_lines)]:
        p = plan(parse(spark.read.parquet(f"{d}/{name}.parquet")))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_classifier_has_no_python_and_no_cartesian(spark, data_root):
    p = plan(textmodel.classified_corpus(spark, small(data_root)))
    assert "BatchEvalPython" not in p and "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_positions_use_no_global_window_over_rows(spark, data_root):
    df = sorted_with_positions(corpus.corpus(spark, small(data_root)))
    p = plan(df)
    # The only window is over per-partition counts (one row per partition).
    assert p.count("Window [") <= 1
    assert "CartesianProduct" not in p
