"""Access-log queries over the ``log_lines`` table (one row per shipped line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import graph as G
from tidemark.operators import logs as L
from tidemark.operators import summaries as SM
from tidemark.operators import topics as TP
from tidemark.operators import visitors as V
from tidemark.operators.asof import join_as_of
from tidemark.session import read_table, scratch_path
from tidemark.plans.jobs import log_export
from tidemark.sinks.files import read_csv, write_csv, write_schema_file
from tidemark.sinks.loads import read_loads, write_load

# The caller's statement answered over the view ``logs``: requests per method.
REQUESTS_PER_METHOD_SQL = "select method, count(*) as requests from logs group by method"
SITE = "shop.example.test"
SITE_ORIGIN = f"https://{SITE}"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def _ingested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.log_ingest(_lines(spark, tables_dir))


def json_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.json_log_scan(_lines(spark, tables_dir))


def log_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.log_timestamps(_lines(spark, tables_dir))


def log_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.daily_counts(L.with_timestamp(_lines(spark, tables_dir)))


def query_view(spark: SparkSession, records: DataFrame, statement: str, view: str = "logs") -> DataFrame:
    """Register ``records`` as session view ``view`` and run the caller's SQL over it."""
    records.createOrReplaceTempView(view)
    return spark.sql(statement)


def log_sql_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return query_view(spark, L.json_log_scan(_lines(spark, tables_dir)), REQUESTS_PER_METHOD_SQL)


def export_with_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records as headerless CSV with ``schema.txt`` beside it; returns the exported rows."""
    out = scratch_path(spark, "export_with_schema")
    export = log_export(L.with_timestamp(_lines(spark, tables_dir), fields=None))
    write_csv(export, f"{out}/records", header=False, num_files=None)
    write_schema_file(export, f"{out}/schema.txt")
    return read_csv(spark, f"{out}/records", export.schema)


def log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable lines with their reason, written to a quarantine folder; valid records written onward."""
    out = scratch_path(spark, "log_quarantine")
    classified = L.classify(_lines(spark, tables_dir))
    L.quarantined(classified).write.parquet(f"{out}/quarantine")
    L.typed(classified).hint("rebalance", "day").write.partitionBy("day").parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/quarantine")


def ingest(spark: SparkSession, lines: DataFrame, table: str, quarantine: str, load: str) -> DataFrame:
    """Add one load of lines to the log table, partitioned by day; unusable lines go to ``quarantine``.

    Running the same load again replaces its rows in both folders.  Earlier loads stay, also
    where a late line belongs to one of their days.

    Rows are rebalanced on ``day`` before writing: adaptive execution then
    splits a day holding a large share of the lines over several writer tasks
    and merges small days, so each day gets few, well-sized files.  The two
    outputs each re-read and re-parse the lines rather than caching them all.
    """
    classified = L.classify(lines)
    records = L.typed(classified)
    write_load(L.quarantined(classified), quarantine, load)
    write_load(records.hint("rebalance", "day"), table, load, partition_by=("day",))
    return read_loads(spark, table, records.schema)


def log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "log_ingest")
    return ingest(spark, _lines(spark, tables_dir), f"{out}/logs", f"{out}/quarantine", "first")


def log_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.arrival_lag(L.classify(_lines(spark, tables_dir)))


def log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.dedup_lines(_lines(spark, tables_dir))


def log_status_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.status_hourly(_ingested(spark, tables_dir))


def log_error_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.error_rate_daily(_ingested(spark, tables_dir))


def log_top_paths_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.top_paths_daily(_ingested(spark, tables_dir))


def log_bytes_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.bytes_per_host(_ingested(spark, tables_dir))


def log_distinct_hosts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.distinct_hosts_daily(_ingested(spark, tables_dir))


def approx_distinct_hosts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.approx_distinct_hosts_daily(_ingested(spark, tables_dir))


def approx_bytes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.approx_bytes_quantiles(_ingested(spark, tables_dir))


def log_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.sessions(_ingested(spark, tables_dir))


def log_purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per day that get from a product page to the cart and on to checkout."""
    return L.purchase_funnel(_ingested(spark, tables_dir))


def log_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the JSON log lines with its type and how often it is filled."""
    return L.field_types(_lines(spark, tables_dir))


def log_concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most sessions open at once in every hour, to size the servers."""
    return L.concurrent_sessions(L.sessions(_ingested(spark, tables_dir)))


def log_metric_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream rate that was current when each request came in."""
    metrics = TP.metric_values(read_table(spark, tables_dir, "topic_records"))
    requests = _ingested(spark, tables_dir).select("log_id", "ts")
    return join_as_of(requests, metrics, "ts", "metric_time", order=("partition", "offset")).select("log_id", "ts", "metric_time", "metric")


def log_sketch_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hosts and response sizes of every seven days, from stored summaries of one load."""
    table = scratch_path(spark, "log_summaries")
    SM.store_summaries(_ingested(spark, tables_dir), table, "first")
    return SM.trailing_report(SM.stored_summaries(spark, table), days=7)


def log_page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.page_transitions(_ingested(spark, tables_dir))


def log_sliding_host_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.sliding_host_hits(_ingested(spark, tables_dir))


def log_traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusual hours and silent stretches of the clients of web servers and the API gateway."""
    lines = _lines(spark, tables_dir).unionByName(read_table(spark, tables_dir, "gateway_lines"))
    return L.traffic_anomalies(L.log_ingest(lines))


def _shop_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.log_ingest(read_table(spark, tables_dir, "shop_lines"))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the shop's visitors first seen in a week come back in each later week."""
    return V.weekly_retention(_shop_records(spark, tables_dir))


def purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shop's purchases per day and outside site that last sent the buyer."""
    return V.purchases_by_site(_shop_records(spark, tables_dir), SITE)


def log_rate_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per gateway client and day that a limit of ten a minute, 20 at once, would have refused."""
    return V.refused_requests(L.log_ingest(read_table(spark, tables_dir, "gateway_lines")))


def referrer_edges(ingested: DataFrame, origin: str = SITE_ORIGIN) -> DataFrame:
    """Distinct page-to-page edges from internal referrers (self-edges dropped)."""
    ref = F.col("referer")
    src = L.page_of(F.substr(ref, F.lit(len(origin) + 1)))
    dst = L.page_of(F.col("path"))
    return (
        ingested.where(ref.startswith(origin) & F.col("path").isNotNull())
        .select(src.alias("src"), dst.alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def referrer_page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.pagerank(referrer_edges(_ingested(spark, tables_dir)))


# SQL stating what the queries above return (DuckDB, with each table as a view of its name).
DEDUP_LINES_SQL = """
SELECT min(log_id) AS log_id, line, count(*) AS copies
FROM log_lines WHERE NOT regexp_full_match(line, '\\s*') GROUP BY line
"""
