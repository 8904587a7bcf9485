"""Operators over message-topic records.

Records have the shape of Spark's Kafka source: ``key binary, value binary,
topic string, partition int, offset bigint, timestamp timestamp,
timestampType int``.  A record is identified by ``(topic, partition,
offset)``; archive copies of a record are identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import jsonfields as J
from tidemark.functions.encoding import is_valid_utf8, utf8_text
from tidemark.functions.logtime import parse_access_time
from tidemark.operators.fence import computed_once
from tidemark.operators.ranking import top_k_per_group

RECORD_ID = ("topic", "partition", "offset")
RECORD_COLUMNS = ("topic", "partition", "offset", "key", "value", "timestamp", "timestampType")
# Offsets per block when scanning a partition in offset order (see late_records).
OFFSET_BLOCK = 1 << 18


def parse_topic_list(topics: str) -> list[str]:
    """Topic names of a comma-separated list, trimmed, empty names dropped."""
    return [t.strip() for t in topics.split(",") if t.strip()]


def dedup(records: DataFrame) -> DataFrame:
    """One row per record id, every column kept."""
    return records.dropDuplicates(list(RECORD_ID)).select(*RECORD_COLUMNS)


def decode(records: DataFrame) -> DataFrame:
    """Records with ``key`` and ``value`` as UTF-8 text (invalid bytes become U+FFFD)."""
    return records.withColumn("key", utf8_text("key")).withColumn("value", utf8_text("value"))


def batch_read(records: DataFrame, topics: str) -> DataFrame:
    """``key, value`` text of each distinct record of the listed topics."""
    wanted = records.where(F.col("topic").isin(parse_topic_list(topics)))
    return decode(dedup(wanted)).select("key", "value")


def compaction(records: DataFrame) -> DataFrame:
    """Latest record per (topic, partition, key); keys whose latest value is a tombstone vanish."""
    latest = (
        records.where(F.col("key").isNotNull())
        .groupBy("topic", "partition", "key")
        .agg(F.max_by(F.struct("offset", "value"), "offset").alias("_l"))
        .where(F.col("_l.value").isNotNull())
    )
    return latest.select(
        "topic", "partition", utf8_text("key").alias("key"), utf8_text("_l.value").alias("value"), F.col("_l.offset").alias("offset")
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    distinct = records.select(*RECORD_ID).distinct()
    return (
        distinct.groupBy("topic", "partition")
        .agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"), F.count(F.lit(1)).alias("records"))
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
    )


def top_keys(records: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        dedup(records.where(F.col("key").isNotNull()))
        .groupBy("topic", utf8_text("key").alias("key"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return top_k_per_group(counts, ["topic"], [F.desc("records"), F.asc("key")], k).select(
        "topic", "rank", "key", "records"
    )


def behind_newest(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Distinct records with ``lateness_seconds``: how far each is behind the newest earlier record.

    Earlier means a smaller offset in the same (topic, partition); the first
    record of a partition has null lateness, a record newer than all before it
    a negative one.  A prefix maximum in offset order, computed in parallel:
    each block of offsets is scanned in its own task, and the maximum of all
    earlier blocks comes from a per-block summary (one row per block).  A topic
    partition is therefore never gathered into one task.  Archive copies are
    removed first by a map-side combined de-duplication, so many copies of one
    record do not pile up in one block.
    """
    blk = F.floor(F.col("offset") / F.lit(block))
    keyed = dedup(records).select("topic", "partition", "offset", "timestamp", blk.alias("_blk"))
    blk_key = ["topic", "partition", "_blk"]
    # Copies of a record do not change a maximum, so the summary needs no de-duplication.
    summary = records.withColumn("_blk", blk).groupBy(*blk_key).agg(F.max("timestamp").alias("_bmax"))
    prior = Window.partitionBy("topic", "partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*blk_key, F.max("_bmax").over(prior).alias("_carry"))
    w = Window.partitionBy(*blk_key).orderBy("offset")
    scanned = keyed.withColumn("_local", F.max("timestamp").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    newest = F.greatest(F.col("_local"), F.col("_carry"))
    lateness = (F.unix_micros(newest) - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return scanned.join(carry, blk_key, "left").select(
        "topic", "partition", "offset", "timestamp", lateness.alias("lateness_seconds")
    )


def in_replay_order(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Distinct records with ``replay_no``, their 1-based place by offset in their topic and partition.

    Places are counted within blocks of offsets, after the records of all earlier blocks, so a topic
    partition is never gathered into one task.
    """
    in_block = ["topic", "partition", "_blk"]
    blk = F.floor(F.col("offset") / F.lit(block))
    counts = records.select(*RECORD_ID).distinct().groupBy("topic", "partition", blk.alias("_blk")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*in_block, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*in_block).orderBy("offset"))
    placed = dedup(records).withColumn("_blk", blk).withColumn("_place", place).join(before, in_block)
    return placed.select(*RECORD_COLUMNS, (F.col("_before") + F.col("_place")).alias("replay_no"))


def late_records(records: DataFrame, max_delay_seconds: int = 600, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records more than ``max_delay_seconds`` behind the newest earlier record of their partition."""
    return behind_newest(records, block).where(F.col("lateness_seconds") > F.lit(float(max_delay_seconds)))


def partition_disorder(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per (topic, partition): records, how many run behind an earlier record, and the largest delay.

    This is the lateness a stream watermark on record time must allow for.
    """
    behind = behind_newest(records, block)
    return behind.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lateness_seconds") > 0, 1)).alias("out_of_order"),
        F.coalesce(F.max(F.greatest(F.col("lateness_seconds"), F.lit(0.0))), F.lit(0.0)).alias("max_delay_seconds"),
    )


def metric_values(records: DataFrame, metric: str = "recordate", topic: str = "metrics") -> DataFrame:
    """``metric_time, metric, partition, offset`` of the records of one metric, archive copies included."""
    of_metric = (F.col("topic") == topic) & (F.col("key") == F.lit(metric).cast("binary")) & F.col("value").isNotNull()
    return records.where(of_metric).select(F.col("timestamp").alias("metric_time"), utf8_text("value").alias("metric"), "partition", "offset")


def metric_documents(records: DataFrame, topic: str = "metrics", slice_seconds: int = 10) -> DataFrame:
    """One JSON document per time slice folding the slice's metric key/value pairs.

    Within a slice a repeated key keeps the value of its record with the
    largest (timestamp, partition, offset).  Fields are sorted by key; the
    per-slice list holds one entry per distinct key only.
    """
    recs = dedup(records.where(F.col("topic") == topic)).where(F.col("key").isNotNull())
    start = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / F.lit(slice_seconds)) * F.lit(slice_seconds))
    latest = (
        recs.select(
            start.alias("batch_start"),
            utf8_text("key").alias("k"),
            utf8_text("value").alias("v"),
            F.struct("timestamp", "partition", "offset").alias("_o"),
        )
        .groupBy("batch_start", "k")
        .agg(F.max_by("v", "_o").alias("v"))
    )
    return latest.groupBy("batch_start").agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("k", "v"))))).alias("doc")
    )


def bulk_index_lines(documents: DataFrame, index: str = "metrics", id_col: str | None = None) -> DataFrame:
    """Documents with their bulk-index action line.

    Without ``id_col`` the index assigns ids, so a retried send can index a
    document twice; with it (e.g. the batch start as text) a retry overwrites
    the same document.
    """
    target = [F.lit(index).alias("_index")]
    if id_col:
        target.append(F.col(id_col).cast("string").alias("_id"))
    action = F.to_json(F.struct(F.struct(*target).alias("index")))
    return documents.select("batch_start", action.alias("action"), "doc")


def log_events(records: DataFrame, topics: tuple[str, ...] = ("stream1", "weblogs")) -> DataFrame:
    """Distinct records of ``topics`` with typed access-log fields.

    ``event_time`` is null for an unusable record: a value that is not valid
    UTF-8, not one JSON object, or whose time fails the strict rule.
    """
    recs = dedup(records.where(F.col("topic").isin(*topics)))
    v = F.when(is_valid_utf8("value"), J.parse_object(F.col("value").cast("string"), ("time", "host", "path", "status")))
    parsed = recs.select("topic", "partition", "offset", "value", v.alias("_v"))
    return computed_once(
        parsed.select(
            "topic",
            "partition",
            "offset",
            "value",
            parse_access_time(J.field_text(F.col("_v"), "time")).alias("event_time"),
            J.field_text(F.col("_v"), "host").alias("host"),
            J.field_text(F.col("_v"), "path").alias("path"),
            J.field_int(F.col("_v"), "status").alias("status"),
        )
    )
