"""Topic record sources: Kafka, or Parquet archives in the Kafka record shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def read_kafka(spark: SparkSession, servers: str, topics: str, starting: str = "earliest", ending: str = "latest", **options: str) -> DataFrame:
    """Bounded read of topics (comma-separated) between two offset specs."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
        .option("endingOffsets", ending)
        .options(**options)
        .load()
    )


def stream_kafka(spark: SparkSession, servers: str, topics: str, starting: str = "latest", **options: str) -> DataFrame:
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
        .options(**options)
        .load()
    )


def stream_archive(
    spark: SparkSession, folder: str, glob: str | None = None, files_per_trigger: int | None = None, recursive: bool = False
) -> DataFrame:
    """Stream Parquet archive files of topic records as they appear in ``folder``.

    Files are picked up in modification-time order; ``files_per_trigger``
    bounds each micro-batch.  ``recursive`` picks up files in subfolders (no
    partition columns are then inferred from folder names).
    """
    r = spark.readStream.schema(RECORD_SCHEMA)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    if recursive:
        r = r.option("recursiveFileLookup", "true")
    return r.parquet(folder)
