"""Vectors compressed to one byte per part, with exact integer arithmetic.

Every vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in that part's codebook.  Codebooks are refined in rounds: assign all vectors, then move each
entry to the mean of its own.

Vectors are sorted once along a Hilbert curve and stored in blocks of neighbours, each with
its bounding box and sums.  In every round the distances from a block's box to the entries leave
a short list, outside of which no vector of the block can have its nearest entry.  If the
list has one entry, the stored sums do.  Otherwise a matrix product over the
list settles it; all its terms are integers below 2**53, which floating point adds exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

SCALE = 1024
ENTRIES = 256
BLOCK = 128
LARGEST = 1 << 21  # of a scaled component: squared distances over up to 512 of them stay below 2**53
AXES, AXIS_BITS = 8, 7


class Compressed(NamedTuple):
    """``rows`` has ``row`` (the carried columns), ``codes`` (a byte per part) and ``error``."""

    rows: DataFrame
    codebooks: np.ndarray  # parts x entries x components


def is_usable(vector: Column) -> Column:
    """True for a vector that is not null, not empty and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0)


def scaled(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """``floor(1024 * x)`` of every component, one row per vector."""
    lengths = np.asarray(vectors.value_lengths())
    width = width or int(lengths[0])
    if (lengths != width).any():
        raise ValueError(f"not all vectors have {width} components")
    values = np.floor(np.asarray(vectors.flatten(), dtype=np.float64) * SCALE)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"a component is larger than {LARGEST // SCALE}")
    return values.astype(np.int32).reshape(-1, width)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions along a Hilbert curve of points given as axes x rows, each axis with ``bits`` bits."""
    x = points.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits = (1 << level) - 1
        for axis in range(len(x)):
            turned = (x[axis] >> level) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & low_bits)
            x[0] ^= np.where(turned, low_bits, swap)
            x[axis] ^= swap if axis else 0
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> level) & 1)
    return key


class Curve:
    """Hilbert keys of vectors by a few sums of their components with random signs."""

    def __init__(self, sample: np.ndarray):
        self.signs = np.random.default_rng(7).choice([-1, 1], (sample.shape[1], AXES))
        along = sample @ self.signs
        self.low, self.span = along.min(axis=0), np.maximum(np.ptp(along, axis=0), 1)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        cells = ((vectors @ self.signs - self.low) << AXIS_BITS) // (self.span + 1)
        return hilbert_keys(np.clip(cells, 0, (1 << AXIS_BITS) - 1).T, AXIS_BITS)


def nearest(x: np.ndarray, low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray | int, np.ndarray | None]:
    """The nearest entry of each vector of a block, the first of equally near ones, and its squared
    distance less the vector's own square.  One number stands for all if only one entry is near enough."""
    gap = np.maximum(np.maximum(low - entries, entries - high), 0)
    reach = np.maximum(entries - low, high - entries)
    short = np.flatnonzero((gap * gap).sum(axis=1) <= (reach * reach).sum(axis=1).min())
    if len(short) == 1:
        return int(short[0]), None
    listed = entries[short]
    distance = (listed * listed).sum(axis=1) - 2 * (x @ listed.T)
    best = distance.argmin(axis=1)
    return short[best], distance[np.arange(len(x)), best]


def unpacked(blocks: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Vectors, lowest and highest corner and sums of each block, as numbers that hold integers exactly."""
    for values, box in zip(blocks.column("vectors").to_pylist(), blocks.column("box").to_pylist()):
        yield np.frombuffer(values, dtype=np.int32).reshape(-1, width).astype(np.float64), *np.frombuffer(box, dtype=np.int64).reshape(3, width)


def keyed(batches: Iterator[pa.RecordBatch], curve: Curve) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            vectors = scaled(batch.column("vector"), len(curve.signs))
            packed = pa.array([v.tobytes() for v in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), packed, pa.array(curve.keys(vectors))], names=["row", "vector", "position"])


def in_blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        vectors = np.frombuffer(b"".join(batch.column("vector").to_pylist()), dtype=np.int32).reshape(-1, width)
        cuts = np.append(np.arange(0, len(vectors), BLOCK), len(vectors)).astype(np.int32)
        parts = [vectors[a:b] for a, b in zip(cuts, cuts[1:])]
        boxes = [np.stack([v.min(axis=0), v.max(axis=0), v.sum(axis=0, dtype=np.int64)]).astype(np.int64).tobytes() for v in parts]
        rows = pa.ListArray.from_arrays(cuts, batch.column("row"))
        packed = [pa.array([v.tobytes() for v in parts], pa.binary()), pa.array(boxes, pa.binary())]
        yield pa.RecordBatch.from_arrays([rows, *packed], names=["rows", "vectors", "box"])


def summed(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The number and the sums of the vectors that each entry has in this task."""
    parts, entries, width = codebooks.shape
    books = codebooks.astype(np.float64)
    count = np.zeros((parts, entries), dtype=np.int64)
    total = np.zeros(codebooks.shape, dtype=np.int64)
    for batch in batches:
        for x, low, high, sums in unpacked(batch, parts * width):
            for part in range(parts):
                own = slice(part * width, (part + 1) * width)
                entry, _ = nearest(x[:, own], low[own], high[own], books[part])
                if isinstance(entry, int):
                    count[part, entry] += len(x)
                    total[part, entry] += sums[own]
                else:
                    used, place = np.unique(entry, return_inverse=True)
                    count[part, used] += np.bincount(place)
                    total[part, used] += ((np.arange(len(used))[:, None] == place) @ x[:, own]).astype(np.int64)
    used = np.flatnonzero(count)
    sums = pa.ListArray.from_arrays(np.arange(len(used) + 1, dtype=np.int32) * width, total.reshape(-1, width)[used].ravel())
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count.ravel()[used]), sums], names=["entry", "n", "sums"])


def encoded(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts, _, width = codebooks.shape
    books = codebooks.astype(np.float64)
    for batch in batches:
        codes, errors = [], []
        for x, low, high, _ in unpacked(batch, parts * width):
            code, error = np.empty((len(x), parts), dtype=np.uint8), np.zeros(len(x), dtype=np.int64)
            for part in range(parts):
                own = slice(part * width, (part + 1) * width)
                code[:, part], _ = nearest(x[:, own], low[own], high[own], books[part])
                error += ((x[:, own] - books[part][code[:, part]]) ** 2).sum(axis=1).astype(np.int64)
            codes += [c.tobytes() for c in code]
            errors.append(error)
        if codes:
            columns = [batch.column("rows").flatten(), pa.array(codes, pa.binary()), pa.array(np.concatenate(errors))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "codes", "error"])


def compress(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", carried: tuple[str, ...] = (),
             parts: int = 4, rounds: int = 4) -> Compressed:
    """Codes of all vectors and the codebooks they refer to.

    Components count as ``floor(1024 * x)``.  The codebooks start as the parts of the 256 vectors with the
    smallest ids (fewer, if there are fewer; null ids come last, equal ids in the order of their vectors).
    A new entry is the floor of its vectors' mean; an entry without vectors stays.  ``row`` holds the id and the
    ``carried`` columns; other columns are ignored.

    Rows with a null or empty vector, or one with null or non-finite components, are left out; repeated rows
    each count.  All others must have the same number of components, a multiple of ``parts``, none
    beyond 2,048 in size.  Without vectors there are no rows and no entries.
    """
    row = F.struct(id_col, *carried)
    usable = table.where(is_usable(F.col(vector_col))).select(row.alias("row"), F.col(vector_col).alias("vector"))
    first = usable.orderBy(F.col("row")[id_col].asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow().column(0).combine_chunks()
    if not len(first):
        return Compressed(usable.select("row", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), dtype=np.int64))
    start = scaled(first).astype(np.int64)
    width = start.shape[1] // parts
    if start.shape[1] % parts:
        raise ValueError(f"{start.shape[1]} components can't be cut into {parts} equal parts")
    codebooks = start.reshape(-1, parts, width).swapaxes(0, 1).copy()

    row_type = usable.schema["row"].dataType.simpleString()
    placed = usable.mapInArrow(partial(keyed, curve=Curve(start)), f"row {row_type}, vector binary, position long")
    # Equal vectors share a position; the hash spreads them over tasks.
    spread = F.xxhash64("row")
    ordered = placed.repartitionByRange("position", spread).sortWithinPartitions("position")
    schema = f"rows array<{row_type}>, vectors binary, box binary"
    blocks = stored(ordered.mapInArrow(partial(in_blocks, width=parts * width), schema), "vector-blocks")

    for _ in range(rounds):
        sums = blocks.mapInArrow(partial(summed, codebooks=codebooks), "entry long, n long, sums array<long>")
        totals = [F.sum(F.col("sums")[i]) for i in range(width)]
        for entry, n, total in sums.groupBy("entry").agg(F.sum("n"), F.array(*totals)).collect():
            codebooks[entry // codebooks.shape[1], entry % codebooks.shape[1]] = np.array(total) // n
    rows = blocks.mapInArrow(partial(encoded, codebooks=codebooks), f"row {row_type}, codes binary, error long")
    return Compressed(stored(rows, "vector-codes"), codebooks)
