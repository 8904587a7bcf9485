"""Small daily summaries of logs that answer questions about any range of days.

A summary holds a HyperLogLog sketch of the hosts and a KLL sketch of the response sizes.  Both can be
merged, so a range of days costs a few kilobytes a day instead of a pass over the logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sinks.loads import read_loads, write_load

HOST_BITS = 14  # standard error of 0.8%
SIZE_K = 1000  # rank error below 0.5%
SUMMARY = T.StructType().add("day", T.DateType()).add("records", "long").add("sized", "long").add("hosts", "binary").add("sizes", "binary")


def daily_summaries(ingested: DataFrame) -> DataFrame:
    sizes = F.when(F.count("bytes") > 0, F.kll_sketch_agg_bigint("bytes", SIZE_K))
    return ingested.groupBy("day").agg(F.count("*").alias("records"), F.count("bytes").alias("sized"),
                                       F.hll_sketch_agg("host", HOST_BITS).alias("hosts"), sizes.alias("sizes"))


def store_summaries(ingested: DataFrame, table: str, load: str) -> None:
    """Add the summaries of one load of log records to ``table``; a repeated load replaces its own."""
    write_load(daily_summaries(ingested), table, load)


def stored_summaries(spark: SparkSession, table: str) -> DataFrame:
    return read_loads(spark, table, SUMMARY)


def _answers() -> list[Column]:
    sizes = F.kll_merge_agg_bigint("sizes")
    quantiles = [F.when(F.sum("sized") > 0, F.kll_sketch_get_quantile_bigint(sizes, F.lit(q))).cast("double").alias(n) for n, q in (("p50", 0.5), ("p95", 0.95))]
    return [F.hll_sketch_estimate(F.hll_union_agg("hosts")).cast("double").alias("hosts"), *quantiles]


def range_report(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``hosts, p50, p95`` of the days from ``first_day`` to ``last_day``, both included."""
    return summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).agg(*_answers())


def trailing_report(summaries: DataFrame, days: int = 7) -> DataFrame:
    """``day, hosts, p50, p95`` of the ``days`` days up to each day with records."""
    ends = F.sequence("day", F.date_add("day", days - 1))
    spread = summaries.select(F.explode(ends).alias("end"), (F.col("day") == F.col("end")).alias("own"), "sized", "hosts", "sizes")
    reports = spread.groupBy("end").agg(F.max("own").alias("own"), *_answers())
    return reports.where("own").select(F.col("end").alias("day"), "hosts", "p50", "p95")
