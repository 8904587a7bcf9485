"""Topic-record queries over the ``topic_records`` archive table (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import jsonfields as J
from tidemark.operators import logs as L
from tidemark.operators import topics as TP
from tidemark.session import read_table, scratch_path
from tidemark.sinks.search import write_bulk_file
from tidemark.sinks.topics import read_archive, replay_to_archive, write_topic

# Topics read by the bounded reader, as a caller would list them.
BATCH_READ_TOPICS = " weblogs, stream1 "


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def topic_batch_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.batch_read(_records(spark, tables_dir), BATCH_READ_TOPICS)


def topic_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.dedup(_records(spark, tables_dir))


def topic_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.compaction(_records(spark, tables_dir))


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.offset_gaps(_records(spark, tables_dir))


def top_topic_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.top_keys(_records(spark, tables_dir))


def stream_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.late_records(_records(spark, tables_dir))


def topic_partition_disorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.partition_disorder(_records(spark, tables_dir))


def metric_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.metric_documents(_records(spark, tables_dir))


def bulk_index_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-index lines for index ``metrics``, written as newline-delimited text."""
    out = scratch_path(spark, "bulk_index_export")
    indexed = TP.bulk_index_lines(TP.metric_documents(_records(spark, tables_dir)))
    indexed.write.parquet(f"{out}/documents")
    indexed = spark.read.parquet(f"{out}/documents")
    write_bulk_file(indexed, f"{out}/bulk")
    return indexed


def topic_log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed access-log events from topic records; unusable records go to quarantine."""
    out = scratch_path(spark, "topic_log_events")
    events = TP.log_events(_records(spark, tables_dir))
    events.write.parquet(f"{out}/decoded")
    events = spark.read.parquet(f"{out}/decoded")
    events.where(F.col("event_time").isNull()).select("topic", "partition", "offset", "value").write.parquet(
        f"{out}/quarantine"
    )
    return events.where(F.col("event_time").isNotNull()).drop("value")


def log_records_for_topic(lines: DataFrame) -> DataFrame:
    """``key, value`` records from log lines: key = the string field host of a JSON-object line."""
    recs = L.records(lines, ["host"])
    return recs.select(J.field_string(F.col("_v"), "host").alias("key"), F.col("line").alias("value"))


def topic_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish log lines to topic weblogs keyed by host, then read the written records back."""
    archive = f"{scratch_path(spark, 'topic_write')}/archive"
    write_topic(log_records_for_topic(read_table(spark, tables_dir, "log_lines")), "weblogs", archive=archive)
    back = read_archive(spark, archive, "weblogs")
    return back.select("topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def topic_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every archived record to its topic again, once and in order, and read back what was written.

    The target is a topic archive; ``jobs.replay_job`` sends the same rows to a Kafka cluster.
    """
    archive = f"{scratch_path(spark, 'topic_replay')}/archive"
    replay_to_archive(TP.in_replay_order(_records(spark, tables_dir)), archive)
    return read_archive(spark, archive).select(
        "topic", "partition", (F.col("offset") + 1).alias("replay_no"), "key", "value", "timestamp"
    )


# SQL stating what the queries above return (DuckDB, with each table as a view of its name).
OFFSET_GAPS_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM topic_records GROUP BY 1, 2
"""

LATE_RECORDS_SQL = """
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(prev) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records))
WHERE epoch_us(prev) - epoch_us("timestamp") > 600000000
"""

PARTITION_DISORDER_SQL = """
SELECT topic, "partition", count(*) AS records,
       count(*) FILTER (WHERE epoch_us(prev) > epoch_us("timestamp")) AS out_of_order,
       coalesce(max(CASE WHEN prev IS NOT NULL THEN greatest((epoch_us(prev) - epoch_us("timestamp")) / 1e6, 0.0) END), 0.0)
         AS max_delay_seconds
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records))
GROUP BY 1, 2
"""

REPLAY_SQL = """
SELECT topic, "partition", row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS replay_no, key, value, "timestamp"
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)
"""
