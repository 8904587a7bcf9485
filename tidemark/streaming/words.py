"""Word counts over text files arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.words import word_counts


def stream_text(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema("value string").option("recursiveFileLookup", "true")
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.text(folder)


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Streaming ``word, count`` (complete output mode)."""
    return word_counts(lines)
