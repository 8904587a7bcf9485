"""Packing documents into fixed-length training sequences, keeping their order.

Documents are tokenized, ended with an end id and laid end to end.  The stream is
cut into windows of at most ``size`` ids.  Dynamic programming picks the cuts: a
window costs its padding, and a cut costs nothing between documents, a little
after a sentence and more inside one.  With T the position of a cut and f its
least total cost,

    f(j) = penalty(j) + size - T(j) + min { f(i) + T(i) : T(i) >= T(j) - size }

so the minimum slides with j and a monotone queue gives it in constant time.

Each input partition is packed by itself, in one pass and without a shuffle; memory
holds one block of ids.  The ids left at a partition's end fill sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import WordTokenizer
from tidemark.llm.wordarrays import slices

SEQUENCE_IDS = 4096
END_ID = 2
SENTENCE_PENALTY = 4
INNER_PENALTY = 16
INNER_STEP = 32
BLOCK_IDS = 1 << 20

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def best_cuts(ends: list[int], penalties: list[int], size: int) -> list[int]:
    """Positions of the cheapest window ends, the last of ``ends`` included.

    ``ends`` are the allowed cuts in increasing order, at most ``size`` apart.  The last
    window costs nothing, as it is continued or cut into lengths without padding.
    """
    queue_cost, queue_end, queue_at, head = [0], [0], [-1], 0
    back, costs = [], []
    for at, (end, penalty) in enumerate(zip(ends, penalties)):
        low = end - size
        while queue_end[head] < low:
            head += 1
        back.append(queue_at[head])
        cost = queue_cost[head] + size + penalty
        costs.append(cost - end)
        while len(queue_cost) > head and queue_cost[-1] >= cost:
            queue_cost.pop()
            queue_end.pop()
            queue_at.pop()
        queue_cost.append(cost)
        queue_end.append(end)
        queue_at.append(at)
    open_from = [(0, -1)] if ends[-1] <= size else []
    at = len(ends) - 2
    while at >= 0 and ends[at] >= ends[-1] - size:
        open_from.append((costs[at], at))
        at -= 1
    cuts, at = [ends[-1]], min(open_from)[1]
    while at >= 0:
        cuts.append(ends[at])
        at = back[at]
    return cuts[::-1]


def powers_of_two(start: int, end: int) -> list[int]:
    """Ends of consecutive windows over ``start:end`` whose lengths are falling powers of two."""
    out = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        out.append(start)
    return out


class Packer:
    """Packs one partition's documents; ``add`` and ``finish`` yield Arrow batches of pieces."""

    def __init__(self, sentence_ends: np.ndarray, size: int, first_sequence: int):
        self.sentence_ends, self.size, self.sequence = sentence_ends, size, first_sequence
        self.ids: list[np.ndarray] = []
        self.docs: list[tuple[int, int, int]] = []  # doc_id, ids before those held here, ids in all
        self.held = 0

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.ids.append(ids)
        self.docs.append((doc_id, 0, len(ids)))
        self.held += len(ids)
        if self.held >= BLOCK_IDS:
            yield self.flush(last=False)

    def finish(self) -> Iterator[pa.RecordBatch]:
        if self.held:
            yield self.flush(last=True)

    def flush(self, last: bool) -> pa.RecordBatch:
        ids = np.concatenate(self.ids)
        before = np.array([d[1] for d in self.docs], dtype=np.int64)
        doc_ends = np.cumsum([len(x) for x in self.ids])
        penalty = np.full(len(ids) + 1, -1, dtype=np.int64)
        penalty[::INNER_STEP] = INNER_PENALTY
        penalty[1:][self.sentence_ends[ids]] = SENTENCE_PENALTY
        penalty[doc_ends] = 0
        ends = np.flatnonzero(penalty[1:] >= 0) + 1
        cuts = best_cuts(ends.tolist(), penalty[ends].tolist(), self.size)
        if last:
            start = cuts[-2] if len(cuts) > 1 else 0
            cuts[-1:] = powers_of_two(start, cuts[-1])
        else:
            cuts.pop()
        used = cuts[-1]

        cuts = np.array(cuts, dtype=np.int64)
        ends = np.union1d(cuts, doc_ends[doc_ends <= used])
        starts = np.concatenate(([0], ends[:-1]))
        doc = np.searchsorted(doc_ends, starts, "right")
        window = np.searchsorted(cuts, starts, "right")
        doc_start = np.concatenate(([0], doc_ends[:-1]))
        window_start = np.concatenate(([0], cuts[:-1]))
        doc_ids = pa.array([d[0] for d in self.docs], pa.int64()).take(pa.array(doc))
        totals = np.array([d[2] for d in self.docs], dtype=np.int64)
        offsets = np.concatenate((starts, [used])).astype(np.int32) * 4
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
        batch = pa.RecordBatch.from_arrays(
            [doc_ids, starts - doc_start[doc] + before[doc], ends - starts, pieces, totals[doc],
             self.sequence + window, starts - window_start[window]],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )
        self.sequence += len(cuts)
        open_doc = int(np.searchsorted(doc_ends, used, "right"))
        if open_doc == len(self.docs):
            self.ids, self.docs = [], []
        else:
            cut = used - int(doc_start[open_doc])
            doc_id, skipped, total = self.docs[open_doc]
            self.docs = [(doc_id, skipped + cut, total), *self.docs[open_doc + 1 :]]
            self.ids = [self.ids[open_doc][cut:].copy(), *self.ids[open_doc + 1 :]]
        self.held = len(ids) - used
        return batch


def pack(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_IDS, end_id: int = END_ID,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence, with its ids as little-endian 32-bit integers.

    ``start`` counts the document's ids before the piece, ``offset`` the ids before it in
    its sequence.  A null or empty text is the end id alone.  Repeated rows are packed
    as often as they occur; other columns are ignored; an empty table gives no rows.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_file)
        sentence_ends = np.zeros(tokenizer.tokenizer.get_vocab_size() + 1, dtype=bool)
        sentence_ends[tokenizer.ids_starting_with(".!?")] = True
        packer = Packer(sentence_ends, size, TaskContext.get().partitionId() << 40)
        end = np.uint32(end_id).tobytes()
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(texts)):
                yield from packer.add(doc_id, np.frombuffer(ids + end, dtype="<u4"))
        yield from packer.finish()

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return columns.mapInArrow(packed, SCHEMA)


def with_id_digest(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
