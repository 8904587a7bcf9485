"""Near-duplicate documents: MinHash candidates, odd sketches, exact confirmation.

A document is the set of its distinct five-word runs, in lower case.  Two documents
are linked when their sets have a Jaccard similarity of at least ``threshold``.

1. One pass over the texts makes, per document, the size of the set, a 128-bit
   fingerprint of it, MinHash band keys, and an *odd sketch*: a bitmap in which each
   MinHash sample flips one bit.  Documents with equal sets share one representative.
2. Representatives that share a band key are candidates.  Joining each to the smallest
   document of its bucket connects them into families without forming pairs.
3. The texts of each family are compared with each other in one group, or in pairs of
   blocks if the family is large.  The population count of the XOR of two odd sketches
   estimates how far two sets differ, which is sharpest for similar sets and rules out most
   pairs.  The rest are compared on their full sets, except where both documents are already connected.
4. Connected components of the confirmed links give the groups.

The number of bands follows from the threshold: two documents at it share no band with a
probability of at most 1 in 20,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import stored
from tidemark.llm.wordarrays import Words, mix, slices, span_hashes, windows

SHINGLE_WORDS = 5
BAND_ROWS = 5
SAMPLES = 128
MISSED = 1 / 20_000
SKETCH_BITS = 512
BLOCK_SHINGLES = 2_000_000

SKETCHES = "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>, odd binary"

_SAMPLE_MULTIPLIERS = np.random.default_rng(77).integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted within it, and where each text's begin.

    A text with fewer words than a shingle has its whole word sequence as its only one.
    """
    words = Words(texts, lower=True)
    hashes = words.hashes()
    at, text = windows(words, SHINGLE_WORDS)
    shingles = span_hashes(hashes, at, at + SHINGLE_WORDS)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    if len(short):
        shingles = np.concatenate((shingles, span_hashes(hashes, words.first[short], words.first[short + 1])))
        text = np.concatenate((text, short))
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    if len(text):
        new = np.concatenate(([True], (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])))
        shingles, text = shingles[new], text[new]
    return shingles, np.searchsorted(text, np.arange(len(texts) + 1))


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """One bitmap per row: each sample, with its position, flips one bit."""
    n = len(samples)
    bit = mix(samples + np.arange(samples.shape[1], dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    flips = np.bincount((np.arange(n)[:, None] * SKETCH_BITS + bit.astype(np.int64)).ravel(), minlength=n * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8).reshape(n, SKETCH_BITS), axis=1)


def most_differing_bits(threshold: float) -> int:
    """Bits in which the sketches of two sets at ``threshold`` differ at most, all but surely.

    Allows for five standard deviations of the MinHash estimate.
    """
    low = threshold - 5 * (threshold * (1 - threshold) / SAMPLES) ** 0.5
    return int(np.ceil(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * SAMPLES * (1 - low)))))


def band_shape(threshold: float) -> tuple[int, int]:
    """How many bands of how many samples let two sets at ``threshold`` share one all but surely.

    Bands have ``BAND_ROWS`` samples, or fewer if the threshold is so low that too few of them fit.
    """
    for rows in range(BAND_ROWS, 0, -1):
        for bands in range(1, SAMPLES // rows + 1):
            if (1 - threshold**rows) ** bands <= MISSED:
                return bands, rows
    raise ValueError(f"{SAMPLES} samples cannot find sets with a similarity of {threshold}")


def sketch(batches: Iterator[pa.RecordBatch], threshold_percent: int) -> Iterator[pa.RecordBatch]:
    n_bands, rows = band_shape(threshold_percent / 100)
    for batch in slices(batches, "text"):
        shingles, first = shingle_sets(batch.column("text"))
        sizes = np.diff(first)
        full = np.flatnonzero(sizes)
        n, starts = len(batch), first[:-1][full]
        samples = np.zeros((n, SAMPLES), dtype=np.uint64)
        marks = np.zeros((2, n), dtype=np.uint64)
        if len(full):
            for k, multiplier in enumerate(_SAMPLE_MULTIPLIERS):
                samples[full, k] = np.minimum.reduceat(shingles * multiplier, starts)
            for k in range(2):
                marks[k, full] = np.add.reduceat(mix(shingles + np.uint64(k + 1)), starts)
        banded = samples[:, : n_bands * rows].ravel()
        at = np.arange(n * n_bands) * rows
        keys = mix(span_hashes(banded, at, at + rows) + (np.arange(n * n_bands) % n_bands).astype(np.uint64))
        odd = odd_sketches(samples)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(marks[0].view(np.int64)), pa.array(marks[1].view(np.int64)),
                pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * n_bands, keys.view(np.int64)),
                pa.array([row.tobytes() for row in odd], pa.binary()),
            ],
            names=["doc_id", "n_shingles", "set_low", "set_high", "bands", "odd"],
        )


def confirmed_links(table: pa.Table, threshold_percent: int) -> pa.Table:
    """Links that connect the documents of one group as all its links at the threshold would."""
    doc = np.asarray(table.column("doc_id"))
    side = np.asarray(table.column("block"))
    shingles, first = shingle_sets(table.column("text"))
    n, sizes = len(doc), np.diff(first)
    vocabulary, ids = np.unique(shingles, return_inverse=True)
    odd = np.frombuffer(b"".join(table.column("odd").to_pylist()), dtype=np.uint64).reshape(n, -1)
    most = most_differing_bits(threshold_percent / 100)
    across = side.min() != side.max()
    group, inside = np.arange(n), np.zeros(len(vocabulary), dtype=bool)
    links = []

    def link(i: int, others: np.ndarray) -> None:
        """Compare full sets and merge the groups of those that are linked."""
        lengths = sizes[others]
        begins = np.cumsum(lengths) - lengths
        at = np.repeat(first[:-1][others] - begins, lengths) + np.arange(lengths.sum())
        common = np.add.reduceat(inside[ids[at]], begins, dtype=np.int64)
        for j in others[100 * common >= threshold_percent * (sizes[i] + lengths - common)]:
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                links.append((doc[i], doc[j]))

    for i in range(1, n):
        near = np.bitwise_count(odd[:i] ^ odd[i]).sum(axis=1) <= most
        if across:
            near &= side[:i] != side[i]
        others = np.flatnonzero(near & (group[:i] != group[i]))
        if len(others):
            own = ids[first[i] : first[i + 1]]
            inside[own] = True
            closest = np.bitwise_count(odd[others] ^ odd[i]).sum(axis=1).argsort()[:4]
            link(i, others[closest])
            others = others[group[others] != group[i]]
            for k in range(0, len(others), 512):
                link(i, others[k : k + 512])
            inside[own] = False
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame, threshold_percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest id that links reach from the document, itself included, and
    ``kept`` marks the document with that id.  A text without words, or a null one, is linked with
    nothing; so is a row without an id.  Rows that repeat an id are judged as one
    document if their texts are equal.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(lambda batches: sketch(batches, threshold_percent), SKETCHES), "sketches")
    same_set = ["set_low", "set_high", "n_shingles"]
    classes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    classes = stored(classes, "classes")
    firsts = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").where("n_shingles > 0")

    keys = firsts.select("doc_id", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    candidates = keys.join(hubs.select("key", "hub"), "key").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    families = connected_components(candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))

    members = stored(families.join(firsts.select("doc_id", "n_shingles", "odd"), "doc_id"), "members")
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = members.join(blocks, "family").select(
        "doc_id", "family", "odd", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    placed = placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    links = (
        texts.join(placed, "doc_id")
        .groupBy("family", "low", "high")
        .applyInArrow(lambda table: confirmed_links(table, threshold_percent), "a long, b long")
    )
    groups = connected_components(links).select(F.col("node").alias("first_id"), F.col("component"))

    classes = classes.join(groups, "first_id", "left").withColumn("component", F.coalesce("component", "first_id"))
    found = sketches.select("doc_id", *same_set).join(classes, same_set, "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
