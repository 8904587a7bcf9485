"""Spelling variants of the words of a corpus, led back to the common form.

Two words are near if one inserted, deleted or replaced letter tells them apart.  Seen as
a binary vector over letters (with their counts), such words differ in two places at
most, or in one if their lengths differ.  So, when the letters are dealt into four (three) parts,
two of the parts are equal in both words.  Each word gets a signature for every choice of two
parts; near words share at least one of them exactly, an equi-join finds the pairs, and an edit
distance settles each.

Letters alone say little about short words.  An edit also leaves one half of the word
as it was, so each signature includes the first or the last half.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.wordarrays import mix, slices, span_hashes

LETTER_RUN = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_in(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters, with A-Z in lower case.  Null texts have none."""
    lower = F.translate(F.col(text_col).cast("string"), CAPITALS, CAPITALS.lower())
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(lower, F.lit(LETTER_RUN), F.lit(0))).alias("word"))


def signatures(words: pa.Array) -> np.ndarray:
    """One row of 64-bit signatures per word; no word may be empty."""
    texts = words.to_pylist()
    length = np.array([len(w) for w in texts])
    end = np.cumsum(length)
    start = end - length
    letters = mix(np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4").astype(np.uint64) + np.uint64(1))
    out = []

    def add(longer: np.ndarray, n_parts: int, kind: int) -> None:
        parts = [np.add.reduceat(np.where(letters % np.uint64(n_parts) == i, letters, np.uint64(0)), start) for i in range(n_parts)]
        half = longer // 2
        for side, same in enumerate((span_hashes(letters, start, start + half), span_hashes(letters, end - half, end))):
            for chosen in combinations(range(n_parts), 2):
                label = longer * 64 + kind * 32 + side * 16 + sum(1 << i for i in chosen)
                out.append(mix(same ^ mix(mix(parts[chosen[0]]) + parts[chosen[1]] + label.astype(np.uint64))))

    add(length, 4, kind=0)  # a replaced letter
    add(length, 3, kind=1)  # one letter more than the other word
    add(length + 1, 3, kind=1)  # one letter less
    return np.stack(out, axis=1)


def with_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "word", 1 << 18):
        found = signatures(batch.column("word"))
        lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.view(np.int64).ravel())
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["word", "n", "signatures"])


def near_words(counts: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``, both ways round, for rows ``word``, ``n`` with distinct words."""
    signed = counts.mapInArrow(with_signatures, "word string, n long, signatures array<long>")
    # Stored, since both sides of the join read it.
    signed = stored(signed.select("word", "n", F.explode("signatures").alias("signature")), "signatures")
    other = signed.toDF("other", "other_n", "signature")
    pairs = signed.join(other, "signature").where((F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
    pairs = pairs.select("word", "n", "other", "other_n").distinct()
    both = F.array(F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
                   F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain that starts with ``word`` and ``form``.

    Each round doubles the steps taken.  Counts double with every step of a chain, so six rounds are enough.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        jumps = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(jumps, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(jumps, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for words given one row per occurrence.

    Only words with ``min_length`` letters and ``min_count`` occurrences count.  The form of
    a word is its most frequent near word (the first in code-point order of equally frequent ones), if that is at
    least twice as frequent; else it is null.  ``root`` follows the forms to the last one.
    Null words are left out, other columns ignored.  A table without words gives no rows.
    """
    counts = words.where(F.length("word") >= max(min_length, 1)).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    counts = stored(counts, "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = counts.join(near, "word", "left")
    is_form = -F.col("best.rank") >= 2 * F.col("n")
    found = stored(
        joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
                      F.when(is_form, -F.col("best.rank")).alias("form_n")),
        "forms",
    )
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
