"""Streams that follow client hosts: pairs of records across topics, and hosts that fall silent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.encoding import utf8_text

LATENESS = "1 day"


def matching_records(records: DataFrame, others: DataFrame, within: str = "60 seconds", lateness: str = LATENESS) -> DataFrame:
    """Pairs of records of two topic streams with the same key and times at most ``within`` apart.

    The columns ``key, timestamp, partition, offset`` end in ``_0`` for ``records`` and in ``_1`` for ``others``.
    Null keys match nothing; archive copies of a record add no pairs.  Both streams may run up to ``lateness`` behind
    their newest record.  A record leaves the state as soon as no partner can come any more.

    Records meet by key and span of time, so that one of a busy key is compared with those close to it, not with all in the state.
    """
    sides = []
    for side, stream in enumerate((records, others)):
        # Copies share their time, so that their state can go with the watermark too.
        distinct = stream.where("key is not null").withWatermark("timestamp", lateness).dropDuplicates(["topic", "partition", "offset", "timestamp"])
        sides.append(distinct.select(*[F.col(c).alias(f"{c}_{side}") for c in ("key", "timestamp", "partition", "offset")]))
    earliest, latest = f"timestamp_0 - interval {within}", f"timestamp_0 + interval {within}"
    # A span is four times ``within``, so that most records of the first side have partners in one span only.
    width = f"greatest(1, 4 * unix_micros(timestamp'1970-01-01 00:00:00Z' + interval {within}))"
    first = sides[0].withColumn("span_0", F.expr(f"explode(sequence(unix_micros({earliest}) div {width}, unix_micros({latest}) div {width}))"))
    second = sides[1].withColumn("span_1", F.expr(f"unix_micros(timestamp_1) div {width}"))
    near = f"timestamp_1 >= {earliest} and timestamp_1 <= {latest}"
    return first.join(second, F.expr(f"key_0 = key_1 and span_0 = span_1 and {near}")).drop("span_0", "span_1")


def weblogs_and_stream1(records: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Records of topics weblogs and stream1 that one host sent at most 60 seconds apart."""
    first, second = (records.where(F.col("topic") == topic) for topic in ("weblogs", "stream1"))
    return matching_records(first, second, lateness=lateness).select(
        utf8_text("key_0").alias("host"),
        F.col("partition_0").alias("weblogs_partition"), F.col("offset_0").alias("weblogs_offset"),
        F.col("partition_1").alias("stream1_partition"), F.col("offset_1").alias("stream1_offset"),
    )


def silent_hosts(records: DataFrame, minutes: int = 30, lateness: str = LATENESS) -> DataFrame:
    """``host, last_seen, alert_at`` whenever a host's next record comes more than ``minutes`` later, or not at all.

    Time is that of the records.  An alert is final: it is raised when the watermark has passed ``alert_at``, so late records
    that fill a gap leave none.  The state is one row per host and stretch of activity, whatever
    the number of records, and copies of records don't change it.
    """
    # One microsecond more, since a record exactly ``minutes`` later still belongs to the stretch.
    stretch = F.session_window("timestamp", f"{minutes} minutes 1 microsecond")
    active = records.where("key is not null").withWatermark("timestamp", lateness)
    ended = active.groupBy(stretch.alias("stretch"), utf8_text("key").alias("host")).agg(F.max("timestamp").alias("last_seen"))
    return ended.select("host", "last_seen", (F.col("last_seen") + F.expr(f"interval {minutes} minutes")).alias("alert_at"))
