"""Starting stream queries and reading back their results.

Sinks here are idempotent per micro-batch, so a batch replayed after a
failure overwrites its own output instead of adding copies:

* :func:`start_batch_log` writes each batch to ``<path>/batch_id=<n>``
  (overwrite); :func:`latest_per_key` reads the newest row per key, and
  :func:`latest_batch` the newest complete result.
* :func:`start_files` uses Spark's file sink, whose metadata log commits each
  batch exactly once.

``trigger`` is passed to ``DataStreamWriter.trigger``: a processing-time
interval for long-running jobs, ``{"availableNow": True}`` to process what is
there and stop.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.session import session_with

EVERY_10_SECONDS = {"processingTime": "10 seconds"}
UNTIL_DONE = {"availableNow": True}


def stream_session(spark: SparkSession, state_partitions: int, list_in_tasks: bool = True) -> SparkSession:
    """A session for reading file streams whose state is kept in ``state_partitions`` parts.

    Spark takes that number from ``spark.sql.shuffle.partitions`` when a stream first starts, and keeps it.
    Every micro-batch commits each part, and each part reports figures on all parts to the driver, so a number
    meant for large shuffles makes small state slow.

    New files are listed by one task per core instead of one per file.  Those tasks send about 600 bytes for each
    file to the driver, in every stream that reads it.  With ``list_in_tasks=False`` the driver asks the file system
    itself: as fast on a mounted folder, slow where each request takes long, as on object storage.
    """
    settings = {
        "spark.sql.shuffle.partitions": state_partitions,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
    }
    if not list_in_tasks:
        settings["spark.sql.sources.parallelPartitionDiscovery.threshold"] = 2**31 - 1
    return session_with(spark, settings)


def _writer(df: DataFrame, checkpoint: str, output_mode: str, trigger: dict, name: str | None):
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).trigger(**trigger)
    return w.queryName(name) if name else w


def start_console(df: DataFrame, checkpoint: str, name: str, output_mode: str = "complete", trigger: dict = EVERY_10_SECONDS) -> StreamingQuery:
    """A named console sink, rows untruncated."""
    return _writer(df, checkpoint, output_mode, trigger, name).format("console").option("truncate", "false").start()


def start_foreach_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append", trigger: dict = EVERY_10_SECONDS, name: str | None = None) -> StreamingQuery:
    return _writer(df, checkpoint, output_mode, trigger, name).foreachBatch(fn).start()


def start_batch_log(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update", trigger: dict = EVERY_10_SECONDS, name: str | None = None, echo: bool = False) -> StreamingQuery:
    """Write every micro-batch to ``<path>/batch_id=<n>``; ``echo`` also prints it (console)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if echo:
            batch.show(truncate=False)

    return start_foreach_batch(df, write, checkpoint, output_mode, trigger, name)


def start_files(df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (), trigger: dict = EVERY_10_SECONDS, name: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Exactly-once file sink (append mode)."""
    w = _writer(df, checkpoint, "append", trigger, name).format(fmt).option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; raises when it fails or its watermark drops late rows."""
    finished = False
    while not finished:
        finished = query.awaitTermination(5)
        dropped = sum(state.numRowsDroppedByWatermark for progress in query.recentProgress for state in progress.stateOperators)
        if dropped:
            query.stop()
            raise RuntimeError(f"late rows were dropped ({dropped} or more): the watermark needs a longer delay")


def _batches(spark: SparkSession, path: str) -> DataFrame | None:
    """The batch log under ``path`` with its ``batch_id`` column, or None before any batch."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p) or not [s for s in fs.listStatus(p) if s.getPath().getName().startswith("batch_id=")]:
        return None
    return spark.read.parquet(path)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], empty_schema: str) -> DataFrame:
    """For an update-mode batch log: per key, the row of the newest batch."""
    df = _batches(spark, path)
    if df is None:
        return spark.createDataFrame([], empty_schema)
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
        .select(*keys, "_r.*")
    )


def latest_batch(spark: SparkSession, path: str, empty_schema: str) -> DataFrame:
    """For a complete-mode batch log: the rows of the newest batch."""
    df = _batches(spark, path)
    if df is None:
        return spark.createDataFrame([], empty_schema)
    newest = df.agg(F.max("batch_id")).first()[0]
    return df.where(F.col("batch_id") == newest).drop("batch_id")
