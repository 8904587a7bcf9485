"""Stream throughput metrics over topic records.

* :func:`cumulative_rate` - all records since the start divided by the
  interval, kept in state under one constant key and emitted in complete mode.
  It never falls, so it is a running total, not a rate.
* :func:`publish_batch_rate` - per micro-batch: records in the batch divided
  by the interval, truncated, published to a metrics topic.
* :func:`window_rate`, :func:`sliding_rate` - event-time windows, the replayable way to measure a rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sinks.topics import write_topic

RATE_KEY = "recordate"  # metric key of the per-batch rate, spelled as its consumers expect


def cumulative_rate(records: DataFrame, interval_seconds: int = 10) -> DataFrame:
    """Streaming ``rps``: running record count / interval (a double)."""
    if interval_seconds <= 0:
        raise ValueError("interval must be positive")
    return (
        records.withColumn("duration", F.lit(interval_seconds))
        .groupBy("duration")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .select((F.col("record_count") / F.col("duration")).alias("rps"))
    )


def batch_rate_rows(batch: DataFrame, interval_seconds: int = 10) -> DataFrame:
    """The metric row of one micro-batch (none for an empty batch): ``key, value``."""
    return (
        batch.agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 0)
        .select(F.lit(RATE_KEY).alias("key"), F.expr(f"n div {int(interval_seconds)}").cast("string").alias("value"))
    )


def publish_batch_rate(interval_seconds: int = 10, topic: str = "metrics", servers: str | None = None, archive: str | None = None, **kafka_options: str):
    """A ``foreachBatch`` function publishing each batch's truncated rate to ``topic``.

    With Kafka ``servers`` the row goes to the topic (``acks=all``; a retried
    batch may publish again).  Otherwise it is written to
    ``<archive>/batch_id=<n>``, replacing itself when a batch is retried.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch_rate_rows(batch, interval_seconds)
        if servers:
            write_topic(rows, topic, servers=servers, **kafka_options)
        else:
            rows.write.mode("overwrite").parquet(f"{archive}/batch_id={batch_id}")

    return publish


def window_rate(records: DataFrame, by: tuple[str, ...] = (), length: str = "10 seconds", slide: str | None = None, seconds: int = 10, watermark: str | None = None, fractional: bool = False) -> DataFrame:
    """Records per event-time window (epoch-aligned) and the rate per second.

    ``rate`` is ``records div seconds`` or, with ``fractional``, a double.
    A ``watermark`` bounds the state but drops records that come later; without one
    every record counts in its own window.
    """
    if watermark:
        records = records.withWatermark("timestamp", watermark)
    win = F.window("timestamp", length, slide) if slide else F.window("timestamp", length)
    counts = (
        records.groupBy(*by, win.alias("w"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    rate = (F.col("records") / F.lit(float(seconds))) if fractional else F.expr(f"records div {int(seconds)}")
    return counts.select(*by, F.col("w.start").alias("window_start"), "records", rate.alias("rate"))
