"""Removal of byte strings that the corpus already has, found by prefix-free parsing.

A rolling hash over a few bytes cuts every text into phrases: the string of ``size``
bytes that starts at a position belongs to the trigger with the smallest hash among its first
``REACH`` ones, and the positions with the same trigger form a phrase.  Triggers depend on content
only, so equal strings have equal triggers, wherever they stand.

Repetitive text has few different phrases.  Hence

1. phrases are compared with all the bytes that their strings cover (their context).  Where an
   earlier phrase has the same context, every string of the phrase is a repeat;
2. the others are compared string by string, but only if another phrase with the same bytes at its trigger has a
   different context.  That is the case near the ends of repeats, a few percent of real text;
3. the bytes under repeated strings are removed.

Phrases and strings are put in the order of their 64-bit hashes, which brings equal ones
together as the order of their letters would.  They travel as packed arrays.  A task sends
each string once, with its first place, and each trigger with two contexts, which is enough to know that there are several.
So a passage in a third of all documents doesn't gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.passages import from_planes, to_planes
from tidemark.llm.wordarrays import _BYTE_VALUES, mix, slices, span_hashes
from tidemark.operators.fence import computed_once

SIZE = 100
REACH = 50
TRIGGER_BYTES = 16
CHUNK = 4 << 20
FLUSH = 1_000_000
RANGE_BYTES = 32 << 20

PACKED = "part int, keys binary, contexts binary, docs binary, marks binary"
MARKS = "doc_id long, marks binary"

# A mark is a number: start * 256 + length * 2 + 1 if the strings starting there are yet to be compared one by one.
OPEN = 1


def mark(start: np.ndarray, length: np.ndarray | int, state: int = 0) -> np.ndarray:
    return start * 256 + length * 2 + state


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each begins and the last one ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def phrases(data: np.ndarray, ends: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """First position, length, hash at the trigger and hash of the context of every phrase.

    ``ends`` tells for each byte where its text ends.  Works through ``data`` in chunks; a phrase cut by a chunk's end
    counts as two, which changes nothing in the outcome.
    """
    for low in range(0, len(data), CHUNK):
        part = data[low : low + CHUNK + size]
        at = np.flatnonzero(np.arange(low, min(low + CHUNK, len(data))) + size <= ends[low : low + CHUNK])
        if not len(at):
            continue
        values = _BYTE_VALUES[part]
        place = np.arange(len(part) - TRIGGER_BYTES + 1)
        least = span_hashes(values, place, place + TRIGGER_BYTES) >> np.uint64(32) << np.uint64(32) | place.astype(np.uint64)
        width = 1
        while width < REACH:  # the least of ``width`` neighbours
            step = min(width, REACH - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        trigger = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], (trigger[1:] != trigger[:-1]) | (np.diff(at) > 1))))
        last = np.append(first[1:], len(at)) - 1
        start, trigger = at[first], trigger[first]
        anchor = span_hashes(values, trigger, trigger + size - REACH + 1)
        yield start + low, at[last] - start + 1, anchor, span_hashes(values, start, at[last] + size)


def strings_at(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the strings of ``size`` bytes at the ascending positions ``at``."""
    cuts = np.searchsorted(at, np.arange(0, len(data) + CHUNK, CHUNK))
    found = [np.zeros(0, dtype=np.uint64)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            own = at[a:b] - i * CHUNK
            found.append(span_hashes(_BYTE_VALUES[data[i * CHUNK : (i + 1) * CHUNK + size]], own, own + size))
    return np.concatenate(found)


def judged(keys: np.ndarray, contexts: np.ndarray, docs: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, ...]:
    """The order by key, context and place, and in that order: is the context new, how many before it has the key, how many in all."""
    order = np.lexsort((marks, docs, contexts, keys))
    keys, contexts = keys[order], contexts[order]
    new_key = np.concatenate(([True], keys[1:] != keys[:-1]))
    new = new_key | np.concatenate(([True], contexts[1:] != contexts[:-1]))
    of = np.cumsum(new_key) - 1
    seen = np.cumsum(new)
    first = np.flatnonzero(new_key)
    return order, new, seen - seen[first][of], np.bincount(of, new)[of]


def pack(keys: np.ndarray, contexts: np.ndarray, docs: np.ndarray, marks: np.ndarray, parts: int) -> pa.RecordBatch:
    """One task's phrases or strings, sorted by key and cut into ``parts`` ranges; what it can tell alone is in a row without keys."""
    order, new, before, _ = judged(keys, contexts, docs, marks)
    keys, contexts, docs, marks = keys[order], contexts[order], docs[order], marks[order]
    crowded = new & (before > 1)
    known = ~new | crowded
    rows = [(int(keys[0] % np.uint64(parts)), None, None, to_planes(docs[known]), to_planes(marks[known] | crowded[known]))] if known.any() else []
    keys, contexts, docs, marks = keys[~known], contexts[~known], docs[~known], marks[~known]
    limits = np.arange(1, parts, dtype=np.uint64) * np.uint64(min(2**64 // parts, 2**64 - 1))
    cuts = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
    for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            rows.append((part, *(to_planes(x[a:b]) for x in (keys, contexts, docs, marks))))
    types = (pa.int32(), *[pa.binary()] * 4)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["part", "keys", "contexts", "docs", "marks"])


def by_document(docs: np.ndarray, marks: np.ndarray, parts: int) -> pa.Table:
    """Marks dealt out by document, packed into at most ``parts`` rows."""
    part = (mix(docs.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    used, first = np.unique(part[order], return_index=True)
    cuts = zip(first, np.append(first[1:], len(order)))
    rows = [(to_planes(docs[order[a:b]]), to_planes(marks[order[a:b]])) for a, b in cuts]
    return pa.table([pa.array(used), *(pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1))], names=["part", "docs", "marks"])


def settle(table: pa.Table, parts: int) -> pa.Table:
    """Marks of what an earlier place has, and of phrases that have to be compared string by string, in one range of keys."""
    rows = table.to_pylist()
    known = [(from_planes(r["docs"], np.int64), from_planes(r["marks"], np.int64)) for r in rows if r["keys"] is None]
    if sent := [r for r in rows if r["keys"] is not None]:
        keys, contexts = (np.concatenate([from_planes(r[c], np.uint64) for r in sent]) for c in ("keys", "contexts"))
        docs, marks = (np.concatenate([from_planes(r[c], np.int64) for r in sent]) for c in ("docs", "marks"))
        order, new, _, contexts_of_key = judged(keys, contexts, docs, marks)
        told = ~new | (contexts_of_key > 1)
        known.append((docs[order[told]], marks[order[told]] | new[told]))
    return by_document(*map(np.concatenate, zip(*known)), parts)


def gather(table: pa.Table) -> pa.Table:
    """One row per document with all its marks, in ascending order."""
    doc, marks = (np.concatenate([from_planes(x, np.int64) for x in table.column(c).to_pylist()]) for c in ("docs", "marks"))
    order = np.lexsort((marks, doc))
    doc, marks = doc[order], marks[order]
    first = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1])))[: len(doc)]
    lists = [marks[a:b].tobytes() for a, b in zip(first, np.append(first[1:], len(doc)))]
    return pa.table([pa.array(doc[first]), pa.array(lists, pa.binary())], names=["doc_id", "marks"])


def positions(marks: np.ndarray) -> np.ndarray:
    """All positions that marks in ascending order stand for."""
    start, length = marks >> 8, (marks & 255) >> 1
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())


def without_marked(text: bytes, marks: np.ndarray, size: int) -> tuple[int, int, bytes]:
    """Number of removed bytes and of their runs, and what is left."""
    change = np.zeros(len(text) + size + 1, dtype=np.int32)
    np.add.at(change, marks >> 8, 1)
    np.add.at(change, (marks >> 8) + ((marks & 255) >> 1) + size - 1, -1)
    gone = np.cumsum(change[: len(text)]) > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), runs, np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()


def remove_repeated_bytes(docs: DataFrame, size: int = SIZE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the UTF-8 bytes that are left.

    A byte goes if a string of ``size`` bytes over it also starts earlier: in a document with a smaller id, or further
    up in the same one.  Strings are judged on the input, not on what is left of it, may overlap, and lie within one text.
    ``n_spans`` counts the removed runs; cuts may part a character.

    Null, empty and short texts keep all they have, and so do texts without an id.  Copies of a row (same id and
    text) are judged alike; different texts under one id aren't supported.  Very long texts are worked
    through in chunks.  Other columns are ignored.
    """
    if size < REACH + TRIGGER_BYTES:
        raise ValueError(f"strings need at least {REACH + TRIGGER_BYTES} bytes")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # Each range of keys is sorted in memory, so their number follows the size of the corpus.
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES

    def packed(found: Callable[[pa.RecordBatch], Iterator[tuple]]) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, n = [], 0
            for batch in slices(batches, "text"):
                for columns in found(batch):
                    held.append(columns)
                    n += len(columns[0])
                    if n >= FLUSH:
                        yield pack(*map(np.concatenate, zip(*held)), parts)
                        held, n = [], 0
            if n:
                yield pack(*map(np.concatenate, zip(*held)), parts)

        return run

    def phrases_of(batch: pa.RecordBatch) -> Iterator[tuple]:
        data, offsets = flat(batch.column("text"))
        ids = np.asarray(batch.column("doc_id"))
        for start, length, anchor, context in phrases(data, np.repeat(offsets[1:], np.diff(offsets)), size):
            text = np.searchsorted(offsets, start, "right") - 1
            yield anchor, context, ids[text], mark(start - offsets[text], length)

    def strings_of(batch: pa.RecordBatch) -> Iterator[tuple]:
        data, offsets = flat(batch.column("text"))
        for doc, marks, low, high in zip(batch.column("doc_id").to_pylist(), batch.column("marks").to_pylist(), offsets, offsets[1:]):
            marks = np.frombuffer(marks, dtype=np.int64)
            at = np.unique(positions(marks[marks & OPEN == 1]))
            keys = strings_at(data[low:high], at, size)
            yield keys, np.zeros_like(keys), np.full(len(at), doc), mark(at, 1)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for text, *found in zip(*(batch.column(c).to_pylist() for c in ("text", "marks", "more"))):
                text = (text or "").encode()
                marks = np.concatenate([np.frombuffer(m or b"", dtype=np.int64) for m in found])
                marks = marks[marks & OPEN == 0]
                out.append((len(text), *(without_marked(text, marks, size) if len(marks) else (0, 0, text))))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    def marked(found: DataFrame) -> DataFrame:
        settled = found.groupBy("part").applyInArrow(lambda table: settle(table, parts), "part int, docs binary, marks binary")
        return settled.groupBy("part").applyInArrow(gather, MARKS)

    of_phrases = marked(texts.where("doc_id is not null").mapInArrow(packed(phrases_of), PACKED))
    joined = texts.join(of_phrases, "doc_id", "left")
    # The fence keeps the filter above the join, so that the texts are shuffled once for both joins.
    of_strings = marked(computed_once(joined).where("marks is not null").mapInArrow(packed(strings_of), PACKED))
    both = joined.join(of_strings.withColumnRenamed("marks", "more"), "doc_id", "left")
    return both.mapInArrow(kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
