"""Merging a stream of keyed updates and tombstones into a current table.

Each micro-batch is reduced to its winning record per key (largest
``(partition, offset)``) and written to ``<table>/changes/batch_id=<n>``
(overwrite, so a replayed batch replaces itself).  The current table is the
winner per key over the newest base and the change batches after it, with
tombstones removed; as the winner is chosen by record position, not by
arrival, archive repeats and replays change nothing.

:func:`fold` writes a new base ``<table>/base/upto=<n>`` holding the winners
(tombstones included, so a deleted key stays deleted when an older record is
replayed) over the previous base and batches up to ``n``.  Reads then skip
the folded batches, so reading the table does not grow with its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.encoding import utf8_text

SALE_CSV_SCHEMA = (
    "id string, price bigint, transfer string, postcode string, property_type string, old_new string, duration string"
)
CURRENT_SCHEMA = "transaction_id string, price bigint, transfer_date date, postcode string"


def reduce_batch(batch: DataFrame) -> DataFrame:
    """Winning record per key within one batch: ``transaction_id, partition, offset, value``."""
    return (
        batch.where(F.col("key").isNotNull())
        .groupBy(utf8_text("key").alias("transaction_id"))
        .agg(F.max_by(F.struct("partition", "offset", utf8_text("value").alias("value")), F.struct("partition", "offset")).alias("_w"))
        .select("transaction_id", "_w.*")
    )


def merge_batches(table: str, fold_every: int = 0):
    """A ``foreachBatch`` function recording each batch's winners under ``table``.

    With ``fold_every`` > 0, every that many batches the history is folded into
    a new base (see :func:`fold`).
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        reduce_batch(batch).write.mode("overwrite").parquet(f"{table}/changes/batch_id={batch_id}")
        if fold_every and (batch_id + 1) % fold_every == 0:
            fold(batch.sparkSession, table, batch_id)

    return merge


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _latest_base(spark: SparkSession, table: str, before: int | None) -> tuple[DataFrame | None, int]:
    """The newest base, or the newest of the batches before ``before``, and its last batch."""
    if not _exists(spark, f"{table}/base"):
        return None, -1
    bases = spark.read.parquet(f"{table}/base")
    if before is not None:
        bases = bases.where(F.col("upto") < before)
    upto = bases.agg(F.max("upto")).first()[0]
    return (None, -1) if upto is None else (bases.where(F.col("upto") == upto).drop("upto"), upto)


def winners(spark: SparkSession, table: str, upto: int | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Winning record per key (tombstones included) over the newest base and later batches.

    ``upto`` stops at that batch, and ``keys`` (``transaction_id``) leaves out all other keys.
    """
    base, folded = _latest_base(spark, table, upto)
    changes = spark.read.parquet(f"{table}/changes").where(F.col("batch_id") > folded)
    if upto is not None:
        changes = changes.where(F.col("batch_id") <= upto)
    rows = changes.drop("batch_id")
    if base is not None:
        rows = base.unionByName(rows)
    if keys is not None:
        rows = rows.join(keys, "transaction_id", "left_semi")
    return rows.groupBy("transaction_id").agg(
        F.max_by(F.struct("partition", "offset", "value"), F.struct("partition", "offset")).alias("_w")
    ).select("transaction_id", "_w.*")


def fold(spark: SparkSession, table: str, upto: int) -> None:
    """Write the winners over batches up to ``upto`` as base ``upto``; later reads start there."""
    winners(spark, table, upto).write.mode("overwrite").parquet(f"{table}/base/upto={upto}")


def live_sales(latest: DataFrame) -> DataFrame:
    """Keys of :func:`winners` that are not deleted, with their sale fields parsed from the CSV value."""
    win = latest.where(F.col("value").isNotNull())
    sale = F.from_csv(F.col("value"), SALE_CSV_SCHEMA, {"mode": "PERMISSIVE"})
    return win.select("transaction_id", sale.alias("s")).select(
        "transaction_id",
        F.col("s.price").alias("price"),
        F.try_to_date(F.substr(F.col("s.transfer"), F.lit(1), F.lit(10)), "yyyy-MM-dd").alias("transfer_date"),
        F.col("s.postcode").alias("postcode"),
    )


def current(spark: SparkSession, table: str) -> DataFrame:
    """The table's live sales."""
    return live_sales(winners(spark, table))


def merge_and_count(table: str, fold_every: int = 0):
    """A ``foreachBatch`` function that merges a batch and records how it changes each postcode's sales.

    The sales that a batch touches are counted as they were before it and as they are after it; the
    difference goes to ``<table>/counts/batch_id=<n>``.  A replayed batch finds the same two states and
    replaces its own difference.  Sales that a batch does not touch are neither counted nor written.
    """
    merge = merge_batches(table, fold_every)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge(batch, batch_id)
        spark = batch.sparkSession
        keys = spark.read.parquet(f"{table}/changes").where(F.col("batch_id") == batch_id).select("transaction_id")
        before, after = (live_sales(winners(spark, table, upto, keys)) for upto in (batch_id - 1, batch_id))
        changed = after.withColumn("_sign", F.lit(1)).unionByName(before.withColumn("_sign", F.lit(-1)))
        changed.groupBy("postcode").agg(
            F.sum("_sign").alias("sales"),
            F.sum(F.when(F.col("price").isNotNull(), F.col("_sign"))).alias("priced"),
            F.sum(F.col("price") * F.col("_sign")).alias("total"),
        ).write.mode("overwrite").parquet(f"{table}/counts/batch_id={batch_id}")

    return apply


def sales_by_district(spark: SparkSession, table: str, postcodes: DataFrame) -> DataFrame:
    """``district, sales, avg_price`` of the live sales, from the changes that :func:`merge_and_count` recorded.

    ``postcodes`` has ``pk, postcode, district``; the smallest pk of a postcode counts.  Sales that match
    none, or one without a district, form the null district.
    """
    located = postcodes.where("postcode is not null").groupBy("postcode").agg(F.min_by(F.struct("district"), "pk").alias("_p"))
    per_postcode = spark.read.parquet(f"{table}/counts").groupBy("postcode").agg(*[F.sum(c).alias(c) for c in ("sales", "priced", "total")])
    return (
        per_postcode.join(located, "postcode", "left")
        .groupBy(F.col("_p.district").alias("district"))
        .agg(F.sum("sales").alias("sales"), F.try_divide(F.sum("total"), F.sum("priced")).alias("avg_price"))
        .where("sales > 0")
    )


def compact(spark: SparkSession, table: str, snapshot: str) -> None:
    current(spark, table).write.mode("overwrite").parquet(snapshot)
