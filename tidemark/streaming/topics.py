"""Stateful and archiving stream jobs over topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.encoding import utf8_text
from tidemark.functions.logtime import utc_date


def key_state(records: DataFrame, topic: str = "weblogs", watermark: str | None = None) -> DataFrame:
    """Per key: records seen (each record id once), first and last record time.

    Archive copies are removed by a streaming de-duplication (copies share their
    timestamp, so it is part of the key).  A ``watermark`` bounds its state but drops records
    that arrive later; without one every record counts, in whatever order they come.
    """
    recs = records.where((F.col("topic") == topic) & F.col("key").isNotNull())
    if watermark:
        recs = recs.withWatermark("timestamp", watermark)
    recs = recs.dropDuplicates(["topic", "partition", "offset", "timestamp"])
    return recs.groupBy(utf8_text("key").alias("key")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def decoded(records: DataFrame) -> DataFrame:
    """Record position, time and UTF-8 text of key and value (row for row)."""
    return records.select(
        "topic", "partition", "offset", "timestamp", utf8_text("key").alias("key"), utf8_text("value").alias("value")
    )


def archive_rows(records: DataFrame) -> DataFrame:
    """Records with the UTC ``date`` used to partition an archive."""
    return records.select(
        "topic", utc_date("timestamp").alias("date"), "partition", "offset", "timestamp", "key", "value"
    )
