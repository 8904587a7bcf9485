"""Every library query at sf0.01 compared with its brute-force version in ``brute.py``."""

import collections
import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

import brute
from tidemark.plans import cells, logs, prices, streams, text, topics

QUERIES = {
    "word_frequency": text.word_frequency,
    "text_tokens": text.text_tokens,
    "word_frequency_per_file": text.word_frequency_per_file,
    "top_words_per_file": text.top_words_per_file,
    "word_document_frequency": text.word_document_frequency,
    "tf_idf": text.tf_idf,
    "bigram_frequency": text.bigram_frequency,
    "repeated_lines": text.repeated_lines,
    "approx_distinct_words": text.approx_distinct_words,
    "approx_word_heavy_hitters": text.approx_word_heavy_hitters,
    "near_duplicate_files": text.near_duplicate_files,
    "json_log_scan": logs.json_log_scan,
    "log_timestamps": logs.log_timestamps,
    "log_daily_counts": logs.log_daily_counts,
    "log_sql_view": logs.log_sql_view,
    "log_quarantine": logs.log_quarantine,
    "log_ingest": logs.log_ingest,
    "log_dedup": logs.log_dedup,
    "log_status_hourly": logs.log_status_hourly,
    "log_error_rate_daily": logs.log_error_rate_daily,
    "log_top_paths_daily": logs.log_top_paths_daily,
    "log_bytes_per_host": logs.log_bytes_per_host,
    "log_distinct_hosts_daily": logs.log_distinct_hosts_daily,
    "approx_distinct_hosts_daily": logs.approx_distinct_hosts_daily,
    "approx_bytes_quantiles": logs.approx_bytes_quantiles,
    "log_sessions": logs.log_sessions,
    "log_page_transitions": logs.log_page_transitions,
    "log_sliding_host_hits": logs.log_sliding_host_hits,
    "log_purchase_funnel": logs.log_purchase_funnel,
    "log_schema": logs.log_schema,
    "log_arrival_lag": logs.log_arrival_lag,
    "log_concurrent_sessions": logs.log_concurrent_sessions,
    "log_metric_as_of": logs.log_metric_as_of,
    "log_sketch_range": logs.log_sketch_range,
    "revision_line_diff": text.revision_line_diff,
    "property_matches": prices.property_matches,
    "price_change_points": prices.price_change_points,
    "visitor_retention": logs.visitor_retention,
    "purchase_attribution": logs.purchase_attribution,
    "log_rate_limit": logs.log_rate_limit,
    "nearest_postcodes": cells.nearest_postcodes,
    "referrer_page_rank": logs.referrer_page_rank,
    "price_paid_merge": prices.price_paid_merge,
    "price_paid_validation": prices.price_paid_validation,
    "price_monthly_by_district": prices.price_monthly_by_district,
    "price_median_by_district": prices.price_median_by_district,
    "approx_price_quantiles": prices.approx_price_quantiles,
    "price_yoy_change": prices.price_yoy_change,
    "top_streets_by_price": prices.top_streets_by_price,
    "repeat_sales": prices.repeat_sales,
    "price_rolling_avg": prices.price_rolling_avg,
    "street_average_price_by_district": prices.street_average_price_by_district,
    "jdbc_prefix_scan": prices.jdbc_prefix_scan,
    "street_average_price": prices.street_average_price,
    "csv_with_header": prices.csv_with_header,
    "comparable_sales": prices.comparable_sales,
    "sale_price_index": prices.sale_price_index,
    "price_grid_summary": prices.price_grid_summary,
    "wide_column_scan": cells.wide_column_scan,
    "postcode_catalog_scan": cells.postcode_catalog_scan,
    "wide_column_join": cells.wide_column_join,
    "join_preview": cells.join_preview,
    "wide_column_snapshot_as_of": cells.wide_column_snapshot_as_of,
    "cell_versions": cells.cell_versions,
    "entries_without_postcode": cells.entries_without_postcode,
    "postcode_price_summary": cells.postcode_price_summary,
    "sales_to_cells": cells.sales_to_cells,
    "topic_batch_read": topics.topic_batch_read,
    "topic_dedup": topics.topic_dedup,
    "topic_compaction": topics.topic_compaction,
    "topic_offset_gaps": topics.topic_offset_gaps,
    "top_topic_keys": topics.top_topic_keys,
    "stream_late_records": topics.stream_late_records,
    "topic_partition_disorder": topics.topic_partition_disorder,
    "metric_documents": topics.metric_documents,
    "bulk_index_export": topics.bulk_index_export,
    "topic_log_events": topics.topic_log_events,
    "topic_write": topics.topic_write,
    "topic_replay": topics.topic_replay,
    "stream_cumulative_rate": streams.stream_cumulative_rate,
    "stream_interval_rate": streams.stream_interval_rate,
    "stream_rate_per_topic": streams.stream_rate_per_topic,
    "stream_sliding_rate": streams.stream_sliding_rate,
    "stream_key_state": streams.stream_key_state,
    "topic_stream_decode": streams.topic_stream_decode,
    "price_updates_apply": streams.price_updates_apply,
    "stream_district_prices": streams.stream_district_prices,
}


def norm(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}")
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def as_rows(data, cols):
    if isinstance(data, pd.DataFrame):
        return [tuple(norm(x) for x in r) for r in data[cols].itertuples(index=False)]
    return [tuple(norm(x) for x in r) for r in data]


@pytest.fixture(scope="module")
def sample_dir(tables_root):
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="module")
def expected(sample_dir):
    return brute.cases(sample_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_brute_force(spark, sample_dir, expected, name):
    case = expected[name]
    df = QUERIES[name](spark, sample_dir)
    cols = case.cols or df.columns
    got = as_rows([tuple(r[c] for c in cols) for r in df.collect()], cols)
    if case.approx:
        ok, msg = case.approx(got)
        assert ok, msg
        return
    want = as_rows(case.expected, cols)
    cg, cw = collections.Counter(got), collections.Counter(want)
    assert cg == cw, (list((cg - cw).elements())[:3], list((cw - cg).elements())[:3])
