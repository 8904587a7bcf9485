"""Exact duplicates through an extendible-hash index on shared files.

Texts are equal when they have the same bytes after lower-casing A-Z.

* Every text has a 64-bit hash key.  Texts are grouped by key and bytes, so that texts
  whose keys collide stay apart in their chain.  Copies are combined in each task before the
  shuffle, and a text in a third of all rows is no burden.
* The directory maps leading key bits to buckets.  It starts with one bucket; as long as a
  bucket is overfull it splits on its next bit, and the directory doubles when it has no entry for
  that bit.
* Each task owns whole buckets, which are ranges of keys, and writes their chains in key
  order under ``bucket=<first slot>``.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.session import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BUCKET_TEXTS = 1_000_000
MAX_DEPTH = 16


def normalized(text: Column) -> Column:
    """``text`` with A-Z in lower case; null is empty.  ``lower`` does the same faster when all characters are ASCII."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def split_buckets(counts: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[tuple[int, int, int]]:
    """The buckets as (first slot, last slot, depth), from texts per slot of the deepest directory.

    A bucket of the greatest depth may stay overfull.
    """
    total, sums = 0, [0]
    for slot in range(1 << max_depth):
        total += counts.get(slot, 0)
        sums.append(total)
    todo, done = [(0, 1 << max_depth, 0)], []
    while todo:
        low, high, depth = todo.pop()
        if sums[high] - sums[low] > capacity and depth < max_depth:
            middle = (low + high) // 2
            todo += [(middle, high, depth + 1), (low, middle, depth + 1)]
        else:
            done.append((low, high - 1, depth))
    return done


def build_index(docs: DataFrame, path: str, bucket_texts: int = BUCKET_TEXTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the index of ``docs`` to ``path`` and return it: ``key``, ``text_sha256``, ``keep_id``, ``group_size``, ``bucket``.

    ``keep_id`` is the largest id among equal texts.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), normalized(F.col(text_col)).alias("text"))
    chains = texts.groupBy(F.xxhash64("text").alias("key"), "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    chains = stored(chains.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "chains")
    slot = F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int")
    # At most 2 ** MAX_DEPTH counts.
    counts = {r["slot"]: r["count"] for r in chains.groupBy(slot.alias("slot")).count().collect()}
    buckets = [(slot, low) for low, high, _ in split_buckets(counts, bucket_texts) for slot in range(low, high + 1) if slot in counts]
    directory = docs.sparkSession.createDataFrame(buckets, "slot int, bucket int")
    placed = chains.withColumn("slot", slot).join(F.broadcast(directory), "slot").drop("slot")
    placed.repartition("bucket").sortWithinPartitions("bucket", "key", "text_sha256").write.partitionBy("bucket").parquet(path)
    return docs.sparkSession.read.schema("key long, text_sha256 string, keep_id long, group_size long, bucket int").parquet(path)


def exact_duplicates(docs: DataFrame, index_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest id stays.  Null texts count as empty, rows without an id never
    stay if an equal text has one.  Rows that repeat an id stay or go together.  Other columns are ignored.
    """
    index = build_index(docs, index_path or scratch_path(docs.sparkSession, "exact-index"), id_col=id_col, text_col=text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), normalized(F.col(text_col)).alias("text"))
    members = texts.select("doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"))
    found = members.join(index.drop("bucket"), ["key", "text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def one_of_each(docs: DataFrame, index_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Exactly one row of ``docs`` for each distinct text, whatever the ids are: the one that the index keeps.

    That is the row with the largest id, one without an id only if no equal text has one.  Where rows repeat both id and text, the
    other columns settle which one stays.
    """
    index = build_index(docs, index_path or scratch_path(docs.sparkSession, "exact-index"), id_col=id_col, text_col=text_col)

    def entry(text_sha256: Column, keep_id: Column) -> Column:
        return F.concat_ws(":", text_sha256, keep_id.cast("string"))  # a null id is left out

    # Copies with different ids have different entries, so that a text in very many rows does not gather in one task.
    others = [F.col(c) for c in docs.columns if c != id_col]
    rows = docs.withColumn("entry", entry(F.sha2(normalized(F.col(text_col)), 256), F.col(id_col).cast("long")))
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("entry").orderBy(*others))).where("place = 1")
    return rows.join(index.select(entry(F.col("text_sha256"), F.col("keep_id")).alias("entry")), "entry", "left_semi").select(docs.columns)
