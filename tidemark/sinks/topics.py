"""Publishing records to message topics.

With Kafka servers configured, rows are written by Spark's Kafka sink with
``acks=all``; a failed send fails the task and so the job.  Without servers,
records are appended to a topic archive: Parquet files in the record shape of
the Kafka source, partitioned by topic, which every reader here accepts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.topics import RECORD_SCHEMA


def to_topic_rows(df: DataFrame, topic: str, key: str = "key", value: str = "value") -> DataFrame:
    return df.select(
        F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"), F.lit(topic).alias("topic")
    )


def next_offset(spark: SparkSession, archive: str, topic: str) -> int:
    """One more than the largest offset that the archive has for ``topic``; 0 for a new archive."""
    try:
        last = read_archive(spark, archive, topic).agg(F.max("offset")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return 0 if last is None else last + 1


def write_topic(df: DataFrame, topic: str, servers: str | None = None, archive: str | None = None, **kafka_options: str) -> None:
    """Write ``key, value`` rows to ``topic`` (Kafka when ``servers`` is given, else the archive)."""
    rows = to_topic_rows(df, topic)
    if servers:
        opts = {"kafka.bootstrap.servers": servers, "kafka.acks": "all", **kafka_options}
        rows.write.format("kafka").options(**opts).save()
        return
    if archive is None:
        raise ValueError("give Kafka servers or an archive folder")
    # Readers tell records apart by their offset, so a write numbers its rows after those already there.
    first = next_offset(df.sparkSession, archive, topic)
    rows.select(
        F.encode("key", "UTF-8").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        "topic",
        F.lit(0).alias("partition"),
        (F.monotonically_increasing_id() + F.lit(first)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).write.mode("append").partitionBy("topic").parquet(archive)


def secured(protocol: str, truststore: str | None = None, password: str | None = None) -> dict[str, str]:
    """Kafka options for a secured cluster: security protocol, truststore file and its password."""
    options = {"kafka.security.protocol": protocol, "kafka.ssl.truststore.location": truststore, "kafka.ssl.truststore.password": password}
    return {name: value for name, value in options.items() if value is not None}


def replay_to_kafka(ordered: DataFrame, servers: str, **kafka_options: str) -> None:
    """Send records of :func:`tidemark.operators.topics.in_replay_order` to their topics and partitions again.

    One task sends a topic partition, in order; that is what keeps the order there.  The producer is
    idempotent, so its own retries neither repeat nor reorder records; a task that Spark runs again does
    send its records again.  Spark's Kafka sink sets no record times, so the archived time travels in the header
    ``archived_timestamp`` (microseconds).  A failed send fails the job.
    """
    time = F.struct(F.lit("archived_timestamp").alias("key"), F.unix_micros("timestamp").cast("string").cast("binary").alias("value"))
    rows = ordered.repartition("topic", "partition").sortWithinPartitions("topic", "partition", "replay_no")
    options = {"kafka.bootstrap.servers": servers, "kafka.acks": "all", "kafka.enable.idempotence": "true", "includeHeaders": "true", **kafka_options}
    rows.select("topic", "partition", "key", "value", F.array(time).alias("headers")).write.format("kafka").options(**options).save()


def replay_to_archive(ordered: DataFrame, archive: str) -> None:
    """Write records of :func:`tidemark.operators.topics.in_replay_order` to a new archive, numbered anew from offset 0."""
    rows = ordered.withColumn("offset", F.col("replay_no") - 1).drop("replay_no")
    rows.write.mode("errorifexists").partitionBy("topic").parquet(archive)


def read_archive(spark, archive: str, topic: str | None = None) -> DataFrame:
    # With the schema given, an archive without records can be read too.
    df = spark.read.schema(RECORD_SCHEMA).parquet(archive)
    return df.where(F.col("topic") == topic) if topic else df
