"""Queries over the sample tables compared with the SQL beside them, run by DuckDB."""

import collections
import datetime as dt
import math
import os

import duckdb
import pytest

from tidemark.plans import cells, logs, prices, streams, text, topics

CASES = {
    "word_counts": (text.word_frequency, text.WORD_COUNTS_SQL),
    "token_rows": (text.text_tokens, text.TOKEN_ROWS_SQL),
    "word_counts_per_file": (text.word_frequency_per_file, text.WORD_COUNTS_PER_FILE_SQL),
    "word_document_frequency": (text.word_document_frequency, text.WORD_DOCUMENT_FREQUENCY_SQL),
    "top_words_per_file": (text.top_words_per_file, text.TOP_WORDS_PER_FILE_SQL),
    "bigram_counts": (text.bigram_frequency, text.BIGRAM_COUNTS_SQL),
    "repeated_lines": (text.repeated_lines, text.REPEATED_LINES_SQL),
    "tf_idf": (text.tf_idf, text.TF_IDF_SQL),
    "replayed_records": (topics.topic_replay, topics.REPLAY_SQL),
    "current_sales": (prices.price_paid_merge, prices.CURRENT_SALES_SQL),
    "median_by_district": (prices.price_median_by_district, prices.MEDIAN_BY_DISTRICT_SQL),
    "monthly_by_district": (prices.price_monthly_by_district, prices.MONTHLY_BY_DISTRICT_SQL),
    "yoy_change": (prices.price_yoy_change, prices.YOY_CHANGE_SQL),
    "rolling_3m": (prices.price_rolling_avg, prices.ROLLING_3M_SQL),
    "top_streets": (prices.top_streets_by_price, prices.TOP_STREETS_SQL),
    "prefix_scan": (prices.jdbc_prefix_scan, prices.PREFIX_SCAN_SQL),
    "street_average": (prices.street_average_price, prices.STREET_AVERAGE_SQL),
    "street_average_by_district": (prices.street_average_price_by_district, prices.STREET_AVERAGE_BY_DISTRICT_SQL),
    "validation": (prices.price_paid_validation, prices.VALIDATION_SQL),
    "entries": (cells.wide_column_scan, cells.ENTRIES_SQL),
    "postcodes": (cells.postcode_catalog_scan, cells.POSTCODES_SQL),
    "snapshot": (cells.wide_column_snapshot_as_of, cells.SNAPSHOT_SQL),
    "join": (cells.wide_column_join, cells.JOIN_SQL),
    "entries_without_postcode": (cells.entries_without_postcode, cells.ENTRIES_WITHOUT_POSTCODE_SQL),
    "cell_versions": (cells.cell_versions, cells.CELL_VERSIONS_SQL),
    "offset_gaps": (topics.topic_offset_gaps, topics.OFFSET_GAPS_SQL),
    "late_records": (topics.stream_late_records, topics.LATE_RECORDS_SQL),
    "partition_disorder": (topics.topic_partition_disorder, topics.PARTITION_DISORDER_SQL),
    "cumulative_rate": (streams.stream_cumulative_rate, streams.CUMULATIVE_RATE_SQL),
    "interval_rate": (streams.stream_interval_rate, streams.INTERVAL_RATE_SQL),
    "rate_per_topic": (streams.stream_rate_per_topic, streams.RATE_PER_TOPIC_SQL),
    "dedup_lines": (logs.log_dedup, logs.DEDUP_LINES_SQL),
}


def canon(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.fixture(scope="module")
def sample_dir(tables_root):
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="module")
def duck(sample_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(sample_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sample_dir, f)}')")
    return con


@pytest.mark.parametrize("case", sorted(CASES))
def test_query_matches_reference_sql(spark, duck, sample_dir, case):
    fn, sql = CASES[case]
    df = fn(spark, sample_dir)
    cur = duck.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == df.columns
    want = collections.Counter(tuple(canon(v) for v in r) for r in cur.fetchall())
    got = collections.Counter(tuple(canon(r[c]) for c in df.columns) for r in df.collect())
    assert sum(got.values()) == sum(want.values())
    assert got == want
