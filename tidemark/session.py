"""Session helpers: recommended settings and shared scratch folders.

Jobs that must cut lineage or keep stream state write under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``).  The folder is read from
the running session and never invented here, so a job on a cluster never falls
back to a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for on a large cluster: adaptive execution
# sizes shuffle partitions from measured data (start high, coalesce to about
# 256 MB), splits skewed join partitions, and broadcasts only measured-small
# sides; large stream state lives in RocksDB rather than on the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    # A JSON object that repeats a key is still an object; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder (e.g. on HDFS or object storage)"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tidemark/{label}-{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    For an intermediate used by several branches of one plan: without it each
    branch would recompute it (adaptive execution does not always reuse the
    shuffle).  The reliable checkpoint also cuts lineage, so a lost executor
    does not rerun the upstream work.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def session_with(spark: SparkSession, settings: dict[str, object]) -> SparkSession:
    """A session beside ``spark`` that has its SQL settings, except for ``settings``."""
    own = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    return own


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table ``<tables_dir>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(table_path(tables_dir, name))
