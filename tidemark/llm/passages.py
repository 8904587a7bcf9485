"""Removal of passages that an earlier document already has.

A window is ``size`` consecutive words.  A word goes when a window over it also
occurs in a document with a smaller id.  Hashing every window of the corpus would
move more bytes than the corpus has, so a difference cover finds the candidates.

Take the positions p of each document with ``p mod PERIOD`` in ``COVER``.  COVER has
every difference modulo PERIOD, so two equal windows, wherever they start, have a
position less than PERIOD words in that is in the cover for both.  The ``size -
PERIOD + 1`` words from there are equal too.  Hence

1. anchors (short runs at cover positions) are hashed and dealt out by hash, and those
   that two documents share are kept;
2. only the windows around shared anchors are hashed whole and dealt out in the same
   way, which tells those that an earlier document has;
3. the words under these windows are removed.

Hashes travel as packed arrays.  A task sends each hash once, with its smallest
document, so a passage in a third of all documents doesn't gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.wordarrays import Words, mix, slices, span_hashes
from tidemark.operators.fence import computed_once

WINDOW_WORDS = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
FLUSH_SPANS = 1_500_000
RANGE_BYTES = 128 << 20

PACKED = "part int, keys binary, docs binary, starts binary"
FOUND = "part int, docs binary, starts binary"
PER_TEXT = "doc_id long, starts binary"


def to_planes(x: np.ndarray) -> bytes:
    """The bytes of an integer array by significance; the high ones compress to nothing."""
    return x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes()


def from_planes(data: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.frombuffer(data, dtype=np.uint8).reshape(width, -1).T.copy().view(dtype).ravel()


def holders(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and in that order the smallest and largest document of each key."""
    order = np.argsort(keys)
    keys, docs = keys[order], docs[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    count = np.diff(np.append(first, len(keys)))
    return order, np.repeat(np.minimum.reduceat(docs, first), count), np.repeat(np.maximum.reduceat(docs, first), count)


def pack_spans(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray, parts: int, earlier: bool) -> pa.RecordBatch:
    """One task's spans, sorted by key and cut into ``parts`` ranges.

    Spans that this task already finds in two documents are put in a row without keys.
    """
    order, low, high = holders(keys, docs)
    keys, docs, starts = keys[order], docs[order], starts[order]
    known = docs > low if earlier else low < high
    sent = docs == low
    rows = [(int(docs[0] % parts), None, to_planes(docs[known]), to_planes(starts[known]))] if known.any() else []
    keys, docs, starts = keys[sent], docs[sent], starts[sent]
    limits = np.arange(1, parts, dtype=np.uint64) * np.uint64(min(2**64 // parts, 2**64 - 1))
    cuts = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
    for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            rows.append((part, keys[a:b].tobytes(), to_planes(docs[a:b]), to_planes(starts[a:b])))
    columns = list(zip(*rows))
    types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["part", "keys", "docs", "starts"])


def by_document(docs: np.ndarray, starts: np.ndarray, parts: int) -> pa.Table:
    """Starts dealt out by document, packed into at most ``parts`` rows."""
    part = (mix(docs.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    rows = [(i, to_planes(docs[order[a:b]]), to_planes(starts[order[a:b]])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], names=["part", "docs", "starts"])


def match_spans(table: pa.Table, parts: int, earlier: bool) -> pa.Table:
    """The spans in this key range that another (or an earlier) document has."""
    rows = table.to_pylist()
    docs = [from_planes(r["docs"], np.int64) for r in rows if r["keys"] is None]
    starts = [from_planes(r["starts"], np.int32) for r in rows if r["keys"] is None]
    if sent := [r for r in rows if r["keys"] is not None]:
        keys = np.concatenate([np.frombuffer(r["keys"], dtype=np.uint64) for r in sent])
        doc = np.concatenate([from_planes(r["docs"], np.int64) for r in sent])
        start = np.concatenate([from_planes(r["starts"], np.int32) for r in sent])
        order, low, high = holders(keys, doc)
        found = order[doc[order] > low] if earlier else order[low < high]
        docs.append(doc[found])
        starts.append(start[found])
    return by_document(np.concatenate(docs), np.concatenate(starts), parts)


def gather_starts(table: pa.Table) -> pa.Table:
    """One row per document with all its starts."""
    doc = np.concatenate([from_planes(x, np.int64) for x in table.column("docs").to_pylist()])
    start = np.concatenate([from_planes(x, np.int32) for x in table.column("starts").to_pylist()])
    order = np.argsort(doc, kind="stable")
    doc, start = doc[order], start[order]
    first = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1])))
    ends = np.append(first, len(doc)).astype(np.int32) * 4
    values = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(start)])
    return pa.table([pa.array(doc[first]), values], names=["doc_id", "starts"])


def starts_of(value: bytes | None) -> np.ndarray:
    return np.frombuffer(value or b"", dtype=np.int32)


def marked_starts(row_starts: list[bytes | None], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts and starts of the spans that were found in a batch; ``counts`` are the words of its texts."""
    lists = [starts_of(x) for x in row_starts]
    text = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    start = np.concatenate(lists).astype(np.int64)
    inside = start < counts[text]
    return text[inside], start[inside]


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by single spaces.

    Windows are judged on the input, not on what is left of it.  Null, empty and
    short texts keep all they have, and so do texts without an id.  Copies of a row (same id and text)
    are judged alike; different texts under one id aren't supported.  Other columns are ignored.
    """
    anchor_words = size - PERIOD + 1
    if anchor_words < 4:
        raise ValueError(f"windows need at least {PERIOD + 3} words")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # A task holds one range of hashes in memory, so their number follows the size of the texts.
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_bytes // RANGE_BYTES)

    def packed(spans: Iterator[tuple], earlier: bool) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for span in spans:
            held.append(span)
            n += len(span[0])
            if n >= FLUSH_SPANS:
                yield pack_spans(*map(np.concatenate, zip(*held)), parts, earlier)
                held, n = [], 0
        if n:
            yield pack_spans(*map(np.concatenate, zip(*held)), parts, earlier)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_cover = np.isin(np.arange(PERIOD), COVER)

        def spans() -> Iterator[tuple]:
            for batch in slices(batches, "text"):
                words = Words(batch.column("text"))
                text = words.text_of()
                position = np.arange(len(words)) - words.first[text]
                count = words.counts[text]
                at = np.flatnonzero(in_cover[position % PERIOD] & (position + anchor_words <= count) & (count >= size))
                ids = np.asarray(batch.column("doc_id"))
                yield span_hashes(words.hashes(), at, at + anchor_words), ids[text[at]], position[at].astype(np.int32)

        return packed(spans(), earlier=False)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans() -> Iterator[tuple]:
            for batch in slices(batches, "text"):
                words = Words(batch.column("text"))
                text, anchor = marked_starts(batch.column("starts").to_pylist(), words.counts)
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, words.first[text] + np.maximum(anchor - PERIOD + 1, 0), 1)
                np.add.at(change, words.first[text] + anchor + 1, -1)
                of = words.text_of()
                at = np.flatnonzero((np.cumsum(change[:-1]) > 0) & (np.arange(len(words)) + size <= words.first[1:][of]))
                ids = np.asarray(batch.column("doc_id"))
                yield span_hashes(words.hashes(), at, at + size), ids[of[at]], (at - words.first[of[at]]).astype(np.int32)

        return packed(spans(), earlier=True)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n_words, n_removed, out = [], [], []
            for text, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("starts").to_pylist()):
                words = (text or b"").split()
                n_words.append(len(words))
                removed = 0
                if found:
                    change = np.zeros(len(words) + size + 1, dtype=np.int64)
                    start = np.unique(starts_of(found))
                    start = start[start < len(words)]
                    change[start] += 1
                    change[start + size] -= 1
                    keep = np.cumsum(change[: len(words)]) == 0
                    removed = len(words) - int(keep.sum())
                    words = compress(words, keep.tolist())
                n_removed.append(removed)
                out.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(out, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    def found_by(spans: DataFrame, earlier: bool) -> DataFrame:
        found = spans.groupBy("part").applyInArrow(lambda table: match_spans(table, parts, earlier), FOUND)
        return found.groupBy("part").applyInArrow(gather_starts, PER_TEXT)

    shared = found_by(texts.where("doc_id is not null").mapInArrow(anchors, PACKED), earlier=False)
    # Both joins deal the texts out alike, so that Spark shuffles them once.  A filter on the joined
    # column would turn the first into an inner join with a scan of its own; the fence keeps it above.
    around = computed_once(texts.join(shared, "doc_id", "left")).where("starts is not null")
    repeated = found_by(around.mapInArrow(candidates, PACKED), earlier=True)
    return texts.join(repeated, "doc_id", "left").mapInArrow(kept, "doc_id long, n_words long, n_removed long, kept_text string")


def with_text_digest(kept: DataFrame) -> DataFrame:
    """The counts with the SHA-256 of the kept text in place of the text."""
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
