"""The end-to-end jobs: inputs and outputs are folders given as arguments.

* :func:`word_frequency_job` - text folder to ``<out>/df``: word counts, most
  frequent first, one headerless CSV file.
* :func:`log_daily_report_job` - JSON-lines folder to ``<out>/df2`` (records
  with their parsed timestamp), ``<out>/schema.txt`` and ``<out>/df3`` (counts
  per UTC day).
* :func:`street_average_price_job` - sales source to one CSV with header
  ``street,avg(price)``, ordered by street, refusing to overwrite.
* :func:`cumulative_rate_job`, :func:`batch_rate_job` - long-running stream
  jobs on a 10-second processing-time trigger.
* :func:`replay_job` - archived topic records back to a secured Kafka cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import jsonfields as J
from tidemark.operators import logs as L
from tidemark.operators import prices as P
from tidemark.operators.topics import in_replay_order
from tidemark.operators.words import word_counts
from tidemark.sinks.files import KEEP_SPACES, write_csv, write_schema_file
from tidemark.sinks.topics import replay_to_kafka, secured
from tidemark.sources.jdbc import prefix_scan
from tidemark.streaming import rates as R
from tidemark.streaming.runner import EVERY_10_SECONDS, start_console, start_foreach_batch

def word_frequency_job(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    counts = word_counts(spark.read.text(input_folder))
    write_csv(counts, f"{output_folder}/df", header=False, mode="overwrite", num_files=1, order_by=[F.desc("count"), F.asc("word")],
              **KEEP_SPACES)  # tokens may begin or end with tabs
    return counts


def log_lines_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.lit(None).cast("bigint").alias("log_id"),
        F.col("_metadata.file_path").alias("source"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def log_export(stamped: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """Records with a column for every JSON field, ``timestamp``, and ``_corrupt_record`` for unreadable lines.

    ``fields`` names the fields and their types; by default they are inferred in one pass over all
    records.  Nested fields become JSON text.  A field whose name an earlier column has, in any
    letter case, gets underscores appended.
    """
    fields = L.infer_fields(stamped) if fields is None else fields
    taken = {"_corrupt_record", "timestamp"}
    columns = []
    for field, kind in fields.items():
        name = field
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        columns.append(J.map_value(F.col("_v"), field, kind).alias(name))
    corrupt = F.when(F.col("_v").isNull(), F.col("line")).alias("_corrupt_record")
    return stamped.select(corrupt, *columns, "timestamp")


def log_daily_report_job(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    stamped = L.with_timestamp(log_lines_from_folder(spark, input_folder), fields=None)
    export = log_export(stamped)
    write_csv(export, f"{output_folder}/df2", header=False, mode="overwrite", num_files=1)
    write_schema_file(export, f"{output_folder}/schema.txt")
    report = L.daily_counts(stamped)
    write_csv(report, f"{output_folder}/df3", header=False, mode="overwrite", num_files=1)
    return report


def street_average_price_job(sales: DataFrame, output_folder: str, prefix: str = "CM2") -> DataFrame:
    """Average price per street for postcodes starting with ``prefix``; ``sales`` may be a JDBC source."""
    avg = P.street_average(prefix_scan(sales, "postcode", prefix))
    write_csv(
        avg.select("street", F.col("avg_price").alias("avg(price)")),
        output_folder,
        header=True,
        mode="errorifexists",
        num_files=1,
        order_by=[F.asc_nulls_first("street")],
    )
    return avg


def cumulative_rate_job(records: DataFrame, checkpoint: str, name: str = "rps", topic: str = "stream1", trigger: dict = EVERY_10_SECONDS):
    stream = R.cumulative_rate(records.where(F.col("topic") == topic))
    return start_console(stream, checkpoint, name, "complete", trigger)


def batch_rate_job(records: DataFrame, topic: str, checkpoint: str, servers: str | None = None, archive: str | None = None, trigger: dict = EVERY_10_SECONDS, **kafka_options: str):
    """Publish each batch's rate; ``kafka_options`` (such as ``kafka.security.protocol``) go to the Kafka writer."""
    stream = records.where(F.col("topic") == topic)
    publish = R.publish_batch_rate(servers=servers, archive=archive, **kafka_options)
    return start_foreach_batch(stream, publish, checkpoint, "append", trigger)


def replay_job(records: DataFrame, servers: str, protocol: str, truststore: str | None = None, password: str | None = None) -> None:
    """Send archived topic records to a secured Kafka cluster again, each once and in order."""
    replay_to_kafka(in_replay_order(records), servers, **secured(protocol, truststore, password))
