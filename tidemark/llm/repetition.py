"""Quality rules: how much of a text repeats itself.

A suffix array of the words of each text, with the longest common prefixes of its
neighbours, gives every maximal repeated run of words.  The union of their spans is
the repeated part of the text; its share and the longest single repeat are limited.

The suffixes of a whole batch of texts are sorted at once by prefix doubling on numpy
arrays.  Symbols are words marked with their text, so runs never match across texts.
After a few rounds nearly all suffixes are unique, and each round sorts only the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.wordarrays import Words, mix, slices

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Limits:
    """Rules for keeping a text.

    ``min_words`` and ``max_repeated_3`` (share of words in repeated runs of three) are the
    base rules.  The others look at repeats of at least ``repeat_words`` words: the share of
    the text that they cover, and the length of the longest as a share of the text.
    """

    min_words: int = 50
    max_repeated_3: float = 0.5
    repeat_words: int = 10
    max_covered: float = 0.4
    max_longest: float = 0.3


def longest_repeats(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run from it that also starts elsewhere.

    ``ends`` holds where each position's text ends; equal symbols lie in one text.
    """
    n = len(symbols)
    out = np.zeros(n, dtype=np.int64)
    if not n:
        return out
    _, inverse, count = np.unique(symbols, return_inverse=True, return_counts=True)
    rank = (np.cumsum(count) - count)[inverse]
    ranks, length = [rank], 1
    active = np.flatnonzero(count[inverse] > 1)
    while len(active):
        after = active + length
        inside = after < ends[active]
        follow = np.where(inside, rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.argsort(rank[active] * (n + 1) + follow)
        at, group, follow = active[order], rank[active][order], follow[order]
        new_group = np.concatenate(([True], group[1:] != group[:-1]))
        new_run = new_group | np.concatenate(([True], follow[1:] != follow[:-1]))
        position = np.arange(len(at))
        run = np.maximum.accumulate(np.where(new_run, position, 0))
        rank = rank.copy()
        rank[at] = group + run - np.maximum.accumulate(np.where(new_group, position, 0))
        ranks.append(rank)
        length *= 2
        single = new_run & np.append(new_run[1:], True)
        active = at[~single]
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = np.arange(n)
    same = np.flatnonzero(ranks[0][suffixes[1:]] == ranks[0][suffixes[:-1]])
    one, two = suffixes[same], suffixes[same + 1]
    common = np.zeros(len(same), dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = one + common, two + common
        inside = (a < ends[one]) & (b < ends[two])
        equal = inside & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
        common += equal * (1 << level)
    np.maximum.at(out, one, common)
    np.maximum.at(out, two, common)
    return out


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Whether each of ``n`` positions lies in one of the spans."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def repetition(docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its counts, repeats and verdict ``kept``.

    ``word_chars`` counts code points in words, ``n_symbols`` characters of ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line, ``n_repeat_words`` words in runs
    of three that occur twice, ``n_covered`` words in longer repeats and ``longest_repeat`` the
    words of the longest.  A null or empty text has zero everywhere and fails the base rules.
    Other columns are ignored.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol = np.zeros(256, dtype=bool)
        symbol[list(SYMBOLS)] = True
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            n, first, text = len(words), words.first, words.text_of()

            def per_text(flags: np.ndarray, bounds: np.ndarray = first) -> np.ndarray:
                return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])

            characters = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
            repeats = longest_repeats(mix(words.hashes() + text.astype(np.uint64)), first[1:][text])
            three, long = np.flatnonzero(repeats >= 3), np.flatnonzero(repeats >= limits.repeat_words)
            longest = np.zeros(len(batch), dtype=np.int64)
            np.maximum.at(longest, text[long], repeats[long])
            duplicate_lines = []
            for value in batch.column("text").to_pylist():
                lines = [line for line in (value or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
                duplicate_lines.append(len(lines) - len(set(lines)))
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_words": words.counts,
                "word_chars": per_text(characters[words.end] - characters[words.start]),
                "n_symbols": per_text(symbol[words.data], words.offsets),
                "n_dup_lines": np.array(duplicate_lines, dtype=np.int64),
                "n_repeat_words": per_text(covered(three, np.full(len(three), 3), n)),
                "n_covered": per_text(covered(long, repeats[long], n)),
                "longest_repeat": longest,
            }
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], names=list(columns))

    counts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        judged,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_covered long, longest_repeat long",
    )
    failed = (F.col("n_words") < limits.min_words) | (F.col("n_repeat_words") > limits.max_repeated_3 * F.col("n_words"))
    repetitive = (F.col("n_covered") > limits.max_covered * F.col("n_words")) | (
        F.col("longest_repeat") > limits.max_longest * F.col("n_words")
    )
    return counts.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repetitive).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_covered", "longest_repeat"
    )
