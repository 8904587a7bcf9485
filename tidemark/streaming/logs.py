"""Daily log counts over JSON-lines files arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.logtime import utc_date
from tidemark.operators.logs import classify


def stream_log_lines(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """New files of ``folder`` as lines (``log_id, source, line_no, line``), with a declared schema."""
    r = spark.readStream.schema("value string").option("recursiveFileLookup", "true")
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.text(folder).select(
        F.lit(None).cast("bigint").alias("log_id"),
        F.col("_metadata.file_path").alias("source"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def classified(lines: DataFrame) -> DataFrame:
    return classify(lines)


def daily_counts(classified_lines: DataFrame, watermark: str = "4 days") -> DataFrame:
    """Valid records per UTC day, under an event-time watermark on ``ts``."""
    return (
        classified_lines.where(F.col("reason").isNull())
        .withWatermark("ts", watermark)
        .groupBy(F.window("ts", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("log_count"))
        .select(utc_date(F.col("w.start")).alias("day"), "log_count")
    )


def quarantine_rows(classified_lines: DataFrame) -> DataFrame:
    return classified_lines.where(F.col("reason").isNotNull()).select("source", "reason", "line")
