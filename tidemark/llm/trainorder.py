"""Token sequences written in training order, as binary shards of fixed stride.

Documents are tokenized and cut into sequences of ``size`` ids.  A keyed permutation gives
sequence ``i`` of ``n`` its slot in the training order: a Feistel network on the next
even power of two, applied again while the result is ``n`` or more (cycle walking).  So any slot is
known from the key alone, without a global sort or a table.

Slot ``s`` is record ``s % shard_sequences`` of shard ``s // shard_sequences``.  A record is
``size`` little-endian unsigned 16-bit ids and one line feed, which Spark's text writer adds.
A reader seeks to any slot, reads on from there, and resumes from a slot number.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.tokens import WordTokenizer
from tidemark.llm.wordarrays import mix, slices

SEQUENCE_IDS = 2048
SHARD_SEQUENCES = 8192
END_ID = 2
ROUNDS = 4


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots of sequences ``index`` among ``n``; a permutation of ``range(n)`` for each key."""
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    round_keys = mix(np.uint64(key % 2**64) + np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    out = index.astype(np.uint64)
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix(right + round_key) & mask)
        out[walking] = left << half | right
        walking = out >= n
    return out.astype(np.int64)


def narrow(ids: bytes) -> bytes:
    """Little-endian ids with 16 bits each instead of 32."""
    wide = np.frombuffer(ids, dtype="<u4")
    if len(wide) and wide.max() > 0xFFFF:
        raise ValueError(f"token id {wide.max()} does not fit into 16 bits")
    return wide.astype("<u2").tobytes()


def cut_sequences(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_IDS, end_id: int = END_ID,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sequences of each input partition, numbered there from 0, with zstd-compressed ids.

    The last one of a partition is filled up with ``end_id``; ``n_ids`` tells its own ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = WordTokenizer(tokenizer_file), TaskContext.get().partitionId()
        end, rest, rest_doc, at = np.uint16(end_id).tobytes(), b"", None, 0

        def rows(data: bytes, doc_ids: list, starts: np.ndarray) -> pa.RecordBatch:
            nonlocal at
            count = -(-len(data) // (2 * size))
            records = [data[i * 2 * size : (i + 1) * 2 * size] for i in range(count)]
            n_ids = [len(r) // 2 for r in records]
            records = [r + end * (size - len(r) // 2) for r in records]
            first = np.searchsorted(starts, np.arange(count) * size, "right") - 1
            columns = [
                [task] * count, range(at, at + count), n_ids, [doc_ids[i] for i in first],
                [crc32(r) for r in records], [pa.compress(r, "zstd", asbytes=True) for r in records],
            ]
            at += count
            types = (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              names=["task", "at", "n_ids", "first_doc_id", "ids_crc32", "ids"])

        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
            ids = [rest, *[narrow(x) + end for x in tokenizer.encode(texts)]]
            doc_ids = [rest_doc, *batch.column("doc_id").to_pylist()]
            starts = np.cumsum([0, *map(len, ids[:-1])]) // 2
            data = b"".join(ids)
            full = len(data) // (2 * size) * 2 * size
            if full:
                yield rows(data[:full], doc_ids, starts)
                rest_doc = doc_ids[int(np.searchsorted(starts, full // 2, "right")) - 1]
            elif not rest:
                rest_doc = doc_ids[1]
            rest = data[full:]
        if rest:
            yield rows(rest, [rest_doc], np.array([0]))

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return columns.mapInArrow(cut, "task int, at long, n_ids int, first_doc_id long, ids_crc32 long, ids binary")


def write_in_training_order(docs: DataFrame, tokenizer_file: str, path: str, key: int, size: int = SEQUENCE_IDS,
                            shard_sequences: int = SHARD_SEQUENCES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the shards under ``path`` and return one row per sequence saying where it is.

    Columns: ``slot``, ``shard``, ``byte_offset`` in the shard, ``n_ids``, ``first_doc_id`` and ``ids_crc32``
    of the record's ids.  Null and empty texts are the end id alone; repeated rows are written as often
    as they occur; an empty table gives no shards.  The vocabulary must fit 16 bits.
    """
    sequences = stored(cut_sequences(docs, tokenizer_file, size, id_col=id_col, text_col=text_col), "sequences")
    per_task = sequences.groupBy("task").count()  # one row per input partition
    before = per_task.select("task", (F.expr("sum(count) over (order by task)") - F.col("count")).alias("before"))
    n = sequences.count()

    @F.pandas_udf("long")
    def slot_of(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), n, key))

    # The broadcast side has two numbers per input partition.
    placed = sequences.join(F.broadcast(before), "task").withColumn("slot", slot_of(F.col("before") + F.col("at")))
    placed = placed.withColumn("shard", F.expr(f"slot div {shard_sequences}"))

    def decompressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array([pa.decompress(x.as_buffer(), 2 * size, "zstd", asbytes=True) for x in batch.column("ids")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("shard"), batch.column("slot"), ids], names=["shard", "slot", "ids"])

    # Every task gets one range of slots, which is one shard.
    shards = placed.select("shard", "slot", "ids").repartitionById(max(1, -(-n // shard_sequences)), F.col("shard").cast("int"))
    records = shards.mapInArrow(decompressed, "shard long, slot long, ids binary")
    # A cast from binary to string keeps the bytes, and the text writer writes them as they are.
    records.sortWithinPartitions("shard", "slot").select("shard", F.col("ids").cast("string").alias("value")).write.partitionBy("shard").text(path)
    offset = (F.col("slot") % shard_sequences) * (2 * size + 1)
    return placed.select("slot", "shard", offset.alias("byte_offset"), "n_ids", "first_doc_id", "ids_crc32")


def read_shards(spark: SparkSession, path: str, from_slot: int = 0, size: int = SEQUENCE_IDS, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """``slot`` and ``ids`` (little-endian unsigned 16-bit) of all sequences from ``from_slot`` on."""
    stride = 2 * size + 1
    files = spark.read.format("binaryFile").load(path).where(F.col("shard") >= from_slot // shard_sequences)
    records = files.select("shard", "content", F.explode(F.sequence(F.lit(0), F.expr(f"int(length div {stride}) - 1"))).alias("record"))
    slot = F.col("shard") * shard_sequences + F.col("record")
    ids = F.substring("content", F.col("record") * stride + 1, F.lit(2 * size))
    return records.select(slot.alias("slot"), ids.alias("ids")).where(F.col("slot") >= from_slot)
