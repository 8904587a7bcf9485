"""Stream queries reading the ``topic_records`` archive as a stream.

Each function runs its stream until the available input is processed
(``availableNow``), with a fresh checkpoint, and returns the final result read
back from an idempotent sink.  The same operators run unbounded with a
processing-time trigger through :mod:`tidemark.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.cells import POSTCODE_DISTRICTS_CATALOG, project
from tidemark.sources.topics import stream_archive
from tidemark.session import read_table, scratch_path, table_path
from tidemark.streaming import rates as R
from tidemark.streaming import topics as ST
from tidemark.streaming import updates as U
from tidemark.streaming.runner import (
    UNTIL_DONE,
    latest_batch,
    latest_per_key,
    run_until_done,
    start_batch_log,
    start_files,
    start_foreach_batch,
)


# Records come up to two hours behind the newest one of their partition; a run raises if it has to drop any.
LATENESS = "1 day"


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The table is one file or a folder of part files; a stream needs a pattern to accept the former.
    return stream_archive(spark, f"{table_path(tables_dir, 'topic_records')}*")


def _run_log(df: DataFrame, out: str, mode: str, name: str | None = None) -> None:
    run_until_done(start_batch_log(df, f"{out}/result", f"{out}/checkpoint", mode, UNTIL_DONE, name))


def stream_cumulative_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running stream1 rate over the available input (the long-running form,
    on a 10-second trigger into a named console sink, is ``jobs.cumulative_rate_job``)."""
    out = scratch_path(spark, "stream_cumulative_rate")
    rps = R.cumulative_rate(_stream(spark, tables_dir).where(F.col("topic") == "stream1"))
    _run_log(rps, out, "complete", name=f"stream1_rps_{out[-8:]}")
    return latest_batch(spark, f"{out}/result", "rps double")


def stream_interval_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream_interval_rate")
    rates = R.window_rate(_stream(spark, tables_dir).where(F.col("topic") == "stream1"), watermark=LATENESS)
    _run_log(rates, out, "update")
    return latest_per_key(spark, f"{out}/result", ["window_start"], "window_start timestamp, records bigint, rate bigint")


def stream_rate_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream_rate_per_topic")
    rates = R.window_rate(_stream(spark, tables_dir), by=("topic",), watermark=LATENESS)
    _run_log(rates, out, "update")
    return latest_per_key(
        spark, f"{out}/result", ["topic", "window_start"], "topic string, window_start timestamp, records bigint, rate bigint"
    )


def stream_sliding_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream_sliding_rate")
    rates = R.window_rate(
        _stream(spark, tables_dir).where(F.col("topic") == "stream1"),
        length="60 seconds", slide="10 seconds", seconds=60, fractional=True, watermark=LATENESS,
    )
    _run_log(rates, out, "update")
    return latest_per_key(spark, f"{out}/result", ["window_start"], "window_start timestamp, records bigint, rate double")


def stream_key_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream_key_state")
    _run_log(ST.key_state(_stream(spark, tables_dir), watermark=LATENESS), out, "update")
    return latest_per_key(
        spark, f"{out}/result", ["key"], "key string, records bigint, first_seen timestamp, last_seen timestamp"
    )


def topic_stream_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "topic_stream_decode")
    q = start_files(ST.decoded(_stream(spark, tables_dir)), f"{out}/decoded", f"{out}/checkpoint", trigger=UNTIL_DONE)
    run_until_done(q)
    return spark.read.parquet(f"{out}/decoded")


def price_updates_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "price_updates_apply")
    updates = _stream(spark, tables_dir).where(F.col("topic") == "price-updates")
    q = start_foreach_batch(updates, U.merge_batches(f"{out}/sales", fold_every=50), f"{out}/checkpoint", "append", UNTIL_DONE)
    run_until_done(q)
    U.compact(spark, f"{out}/sales", f"{out}/current")
    return spark.read.parquet(f"{out}/current")


def stream_district_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and average price per district, kept up to date by the stream of price updates."""
    out = scratch_path(spark, "stream_district_prices")
    updates = _stream(spark, tables_dir).where(F.col("topic") == "price-updates")
    run_until_done(start_foreach_batch(updates, U.merge_and_count(f"{out}/sales", fold_every=50), f"{out}/checkpoint", "append", UNTIL_DONE))
    postcodes = project(read_table(spark, tables_dir, "postcode_cells"), POSTCODE_DISTRICTS_CATALOG)
    return U.sales_by_district(spark, f"{out}/sales", postcodes)


# SQL stating what the queries above return (DuckDB, with each table as a view of its name).
CUMULATIVE_RATE_SQL = "SELECT count(*) / 10 AS rps FROM topic_records WHERE topic = 'stream1' HAVING count(*) > 0"

INTERVAL_RATE_SQL = """
SELECT to_timestamp(w * 10) AS window_start, count(*) AS records, count(*) // 10 AS rate
FROM (SELECT floor(epoch_us("timestamp") / 10000000) AS w FROM topic_records WHERE topic = 'stream1')
GROUP BY w
"""

RATE_PER_TOPIC_SQL = """
SELECT topic, to_timestamp(w * 10) AS window_start, count(*) AS records, count(*) // 10 AS rate
FROM (SELECT topic, floor(epoch_us("timestamp") / 10000000) AS w FROM topic_records)
GROUP BY topic, w
"""
