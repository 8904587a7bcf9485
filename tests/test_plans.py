"""Physical-plan properties that matter at scale."""

import os

import pytest

from tidemark.plans import cells, logs, prices, text, topics

PLANNED = {
    "word_counts": text.word_frequency_per_file,
    "top_words": text.top_words_per_file,
    "bigrams": text.bigram_frequency,
    "json_scan": logs.json_log_scan,
    "top_paths": logs.log_top_paths_daily,
    "sessions": logs.log_sessions,
    "transitions": logs.log_page_transitions,
    "median": prices.price_median_by_district,
    "top_streets": prices.top_streets_by_price,
    "grid": prices.price_grid_summary,
    "prefix": prices.jdbc_prefix_scan,
    "join": cells.wide_column_join,
    "versions": cells.cell_versions,
    "late": topics.stream_late_records,
    "top_keys": topics.top_topic_keys,
    "documents": topics.metric_documents,
}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_no_python_and_no_cartesian(spark, small, name):
    p = plan(PLANNED[name](spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in p


@pytest.mark.parametrize("name", ["top_words", "top_paths", "top_streets", "top_keys"])
def test_top_k_limits_before_shuffle(spark, small, name):
    assert "WindowGroupLimit" in plan(PLANNED[name](spark, small))


def test_prefix_filter_and_pruning_reach_the_scan(spark, small):
    p = plan(prices.jdbc_prefix_scan(spark, small))
    assert "StringStartsWith(postcode,CM2)" in p
    assert "ppd_category_type" not in p


def test_cell_projection_pushes_cell_filter(spark, small):
    p = plan(cells.wide_column_scan(spark, small))
    assert "PushedFilters: [Or(" in p or "PushedFilters: [Or" in p


def test_cell_versions_shuffle_once(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert plan(cells.cell_versions(spark, small)).count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_log_parse_runs_once_per_line(spark, small):
    from tidemark.operators import logs as L
    from tidemark.session import read_table

    p = plan(L.log_ingest(read_table(spark, small, "log_lines")))
    assert p.count("from_json(") == 1


def test_a_plain_scan_has_no_shuffle(spark, small):
    from tidemark.plans import prices

    assert "Exchange" not in plan(prices.jdbc_prefix_scan(spark, small))
