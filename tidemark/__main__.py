"""Command-line launcher for the end-to-end jobs.

    spark-submit --py-files tidemark.zip tidemark/__main__.py word-frequency <input-folder> <output-folder>
    python -m tidemark log-daily-report <input-folder> <output-folder>
    python -m tidemark street-average-price --jdbc-url URL --table T --user U --password P <output-folder>
    python -m tidemark cumulative-rate --servers HOST:9092 --checkpoint DIR
    python -m tidemark batch-rate --servers HOST:9092 --topic stream1 --checkpoint DIR
    python -m tidemark replay-topics --servers HOST:9093 --truststore FILE <topic-archive>
    python -m tidemark wide-column-preview <entry-cells> <postcode-cells>

The session's ``spark.checkpoint.dir`` must name a shared folder for the jobs
that checkpoint; stream jobs run until stopped.  ``replay-topics`` takes the truststore's password from the
environment variable ``TRUSTSTORE_PASSWORD``.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from tidemark.session import RECOMMENDED_CONF


def _session() -> SparkSession:
    b = SparkSession.builder.appName("tidemark")
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="tidemark")
    sub = ap.add_subparsers(dest="job", required=True)
    for name in ("word-frequency", "log-daily-report"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
    p = sub.add_parser("street-average-price")
    p.add_argument("--jdbc-url", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--user", default=None)
    p.add_argument("--password", default=None)
    p.add_argument("--driver", default=None)
    p.add_argument("--partitions", type=int, default=8)
    p.add_argument("--prefix", default="CM2")
    p.add_argument("output")
    for name in ("cumulative-rate", "batch-rate"):
        p = sub.add_parser(name)
        p.add_argument("--servers", required=True)
        p.add_argument("--topic", default="stream1")
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--starting-offsets", default="latest")
        p.add_argument("--kafka-option", action="append", default=[], metavar="NAME=VALUE",
                       help="option of the Kafka reader and writer, such as kafka.security.protocol=SSL; repeatable")
    p = sub.add_parser("replay-topics")
    p.add_argument("--servers", required=True)
    p.add_argument("--security-protocol", default="SSL")
    p.add_argument("--truststore", default=None)
    p.add_argument("archive")
    p = sub.add_parser("wide-column-preview")
    p.add_argument("entry_cells")
    p.add_argument("postcode_cells")
    args = ap.parse_args(argv)
    spark = _session()

    from tidemark.plans import jobs

    if args.job == "word-frequency":
        jobs.word_frequency_job(spark, args.input, args.output)
    elif args.job == "log-daily-report":
        jobs.log_daily_report_job(spark, args.input, args.output)
    elif args.job == "street-average-price":
        from tidemark.sources.jdbc import read_partitioned

        props = {k: v for k, v in (("user", args.user), ("password", args.password), ("driver", args.driver)) if v}
        sales = read_partitioned(spark, args.jdbc_url, args.table, props, num_partitions=args.partitions)
        jobs.street_average_price_job(sales, args.output, args.prefix)
    elif args.job in ("cumulative-rate", "batch-rate"):
        from tidemark.sources.topics import stream_kafka

        options = dict(option.split("=", 1) for option in args.kafka_option)
        records = stream_kafka(spark, args.servers, args.topic, starting=args.starting_offsets, **options)
        if args.job == "cumulative-rate":
            q = jobs.cumulative_rate_job(records, args.checkpoint, topic=args.topic)
        else:
            q = jobs.batch_rate_job(records, args.topic, args.checkpoint, servers=args.servers, **options)
        q.awaitTermination()
    elif args.job == "replay-topics":
        records = spark.read.parquet(args.archive)
        jobs.replay_job(records, args.servers, args.security_protocol, args.truststore, os.environ.get("TRUSTSTORE_PASSWORD"))
    elif args.job == "wide-column-preview":
        from tidemark.operators import cells as C
        from tidemark.sources.cells import ENTRIES_CATALOG, POSTCODES_CATALOG, project

        e = project(spark.read.parquet(args.entry_cells), ENTRIES_CATALOG)
        p = project(spark.read.parquet(args.postcode_cells), POSTCODES_CATALOG)
        C.preview(C.join_entries_postcodes(e, p)).show(truncate=False)


if __name__ == "__main__":
    main()
