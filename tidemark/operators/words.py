"""Word statistics over lines of text.

Input everywhere is a DataFrame of lines with at least ``value`` (the line text)
and, where files matter, ``path``.  Tokens are those of
:mod:`tidemark.functions.text`.  All counting is map-side combined
(``groupBy``) so a very frequent word or a very large file only adds rows to
partial aggregates, never to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.jsonfields import is_blank
from tidemark.functions.text import kept_tokens
from tidemark.operators.ranking import top_k_per_group
from tidemark.session import materialize


def token_rows(lines: DataFrame, id_col: str = "line_id", text_col: str = "value") -> DataFrame:
    """One row per kept token occurrence: ``line_id, pos`` (1-based among kept tokens), ``token``."""
    return lines.select(
        F.col(id_col), F.posexplode(kept_tokens(F.col(text_col))).alias("pos0", "token")
    ).select(id_col, (F.col("pos0") + 1).cast("int").alias("pos"), "token")


def words(lines: DataFrame, text_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per kept token occurrence, column ``word`` plus any ``keep`` columns."""
    return lines.select(*keep, F.explode(kept_tokens(F.col(text_col))).alias("word"))


def word_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``word, count``: how often each distinct token occurs over all lines."""
    return words(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_counts_per_file(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``path, word, count`` for every token occurring in a file."""
    return (
        words(lines, text_col, keep=("path",))
        .groupBy("path", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_words_per_file(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens of every file; ties by word in code-point order."""
    ranked = top_k_per_group(
        word_counts_per_file(lines), ["path"], [F.desc("count"), F.asc("word")], k
    )
    return ranked.select("path", "rank", "word", "count")


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """``word, files``: number of distinct files in which each token occurs."""
    return word_counts_per_file(lines).groupBy("word").agg(F.count(F.lit(1)).alias("files"))


def tf_idf(lines: DataFrame) -> DataFrame:
    """``path, word, tf, tfidf`` with tf = share of the file's kept tokens and
    idf = ln(N / files), N counting every file, also those without kept tokens.

    The per-file counts feed three branches, so they are computed once and
    materialized.  N is a scalar subquery; the per-file totals and per-word
    file counts are joined back on their keys (AQE splits a skewed word such
    as a stop word).
    """
    per_file = materialize(word_counts_per_file(lines))
    n_files = lines.agg(F.count_distinct("path").cast("double")).scalar()
    totals = per_file.groupBy("path").agg(F.sum("count").alias("_total"))
    doc_freq = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("_files"))
    tf = F.col("count") / F.col("_total")
    return (
        per_file.join(totals, "path")
        .join(doc_freq, "word")
        .select(
            "path",
            "word",
            tf.alias("tf"),
            (tf * F.log(n_files / F.col("_files"))).alias("tfidf"),
        )
    )


def bigram_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``first, second, count`` of consecutive kept tokens within a line."""
    toks = lines.select(kept_tokens(F.col(text_col)).alias("t"))
    n = F.greatest(F.size("t") - 1, F.lit(0))
    pairs = toks.select(
        F.explode(F.arrays_zip(F.slice("t", F.lit(1), n), F.slice("t", F.lit(2), n))).alias("p")
    )
    return (
        pairs.select(F.col("p")["0"].alias("first"), F.col("p")["1"].alias("second"))
        .groupBy("first", "second")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def line_text(c: str = "value"):
    """A line's text with one trailing carriage return removed."""
    return F.regexp_replace(F.col(c), "\r\\z", "")


def repeated_lines(lines: DataFrame) -> DataFrame:
    """``line, occurrences, files`` for every non-blank text found in at least two rows."""
    per_file = (
        lines.select(line_text().alias("line"), "path")
        .where(~is_blank("line"))
        .groupBy("line", "path")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_file.groupBy("line")
        .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("files"))
        .where(F.col("occurrences") >= 2)
    )


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row ``distinct_words``: HyperLogLog++ estimate of the number of distinct tokens."""
    return words(lines).agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def heavy_hitters(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """``word, est_count`` for every token making up at least ``share`` of all kept tokens.

    Counts are exact (a map-side combined word count), so the report has no
    false positives or misses.  The counts are materialized once; the total is
    a scalar subquery summing them, so the corpus is tokenized once, and
    ``count >= share * total`` is tested exactly in decimals.
    """
    counts = materialize(word_counts(lines))
    total = counts.agg(F.sum("count").cast("decimal(38,0)")).scalar()
    share_dec = F.lit(str(share)).cast("decimal(20,10)")
    return counts.where(F.col("count").cast("decimal(38,0)") >= share_dec * total).select(
        "word", F.col("count").cast("double").alias("est_count")
    )
