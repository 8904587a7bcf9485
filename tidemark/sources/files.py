"""File sources: text folders with line numbers and JSON-lines folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import scratch_path

# Scheme and authority of a file URI, e.g. "file://" or "s3a://bucket".
_URI_PREFIX = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _root_path(spark: SparkSession, folder: str) -> str:
    """The encoded path part of the qualified folder URI (no scheme or authority)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().getRawPath().rstrip("/")


def read_lines(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Every line of every text file under ``folder``: ``path`` (relative to the
    folder), ``line_no`` (1-based) and ``value``.

    Lines end at LF, CRLF or a lone CR.  Large files are split across tasks.
    A task reads a split's lines in order, so a line's number is its row id
    minus the split's first row id, plus the lines in the file's earlier
    splits.  Both come from a per-split summary (one row per split), stored in
    the shared scratch folder.  Its size is then known, so that the planner
    broadcasts it below ``spark.sql.autoBroadcastJoinThreshold`` and leaves the
    lines where they are.  No file is gathered into one task.
    """
    root = _root_path(spark, folder)
    raw = (
        spark.read.option("recursiveFileLookup", str(recursive).lower())
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_seq"),
            "value",
        )
    )
    splits = raw.groupBy("_file", "_start").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    summary = f"{scratch_path(spark, 'file-splits')}/splits"
    offsets.write.parquet(summary)
    under_root = F.substr(F.regexp_replace("_file", _URI_PREFIX, ""), F.lit(len(root) + 2))
    # File paths are URIs: percent-decode them, keeping a literal "+" as is.
    rel = F.try_url_decode(F.replace(under_root, F.lit("+"), F.lit("%2B")))
    line_no = F.col("_before") + F.col("_seq") - F.col("_first") + 1
    return raw.join(spark.read.parquet(summary), ["_file", "_start"]).select(
        rel.alias("path"), line_no.cast("int").alias("line_no"), "value"
    )
