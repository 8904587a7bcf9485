"""Near-duplicate files: an exact similarity join of their word sets.

Files whose sets are equal share one representative, so copies form no pairs among
themselves.  Two different sets with a Jaccard similarity of ``t`` or more differ in at most
``size * (1 / t - 1)`` words.  So if the words are dealt into more groups than that by their hash, some groups
have the same words in both sets.  With the rarest groups first, two such sets share at least ``k`` of the first
``size * (1 / t - 1) + k``.  A group mostly holds several words and ``k`` grows with the size, so files that
only have single words in common don't pass.  Those that do are compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.words import words
from tidemark.session import materialize, scratch_path


def shared_groups(size: Column, threshold: float) -> tuple[Column, Column]:
    """The most words in which a file of ``size`` words differs from a similar one, and how many leading groups the two share at least."""
    differing = F.floor(size * (1 / threshold - 1) + 1e-9)
    return differing, F.floor(differing / 8) + 1


def leading_groups(tokens: DataFrame, threshold: float) -> DataFrame:
    """``path, size, scale, part, content``: the rarest groups of each file, of which a similar file has some too.

    ``tokens`` has ``path, size, word``.  The number of groups follows from the ``scale``, a range of sizes.  Similar files have
    the same scale or neighbouring ones, and meet in that of the larger file; each is therefore dealt out for two.
    """
    # A little wider than the ratio of similar sizes, so that rounding never puts two scales between them.
    step = math.log(1 / threshold) + 1e-3
    differing, shared = shared_groups(F.col("size"), threshold)
    parts = F.floor(F.exp((F.col("scale") + 1) * step) * (1 / threshold - 1) * 1.5) + 2
    own = F.floor(F.log("size") / step)
    dealt = tokens.withColumn("scale", F.explode(F.array(own, own + 1))).withColumn("part", F.pmod(F.xxhash64("word"), parts))
    file = ["path", "size", "scale"]
    groups = dealt.groupBy(*file, "part").agg(F.bit_xor(F.xxhash64("word", F.lit(1))).alias("content"))
    groups = groups.where(differing > 0).withColumn("wanted", differing + shared)  # without a difference, only equal sets are similar
    files = groups.groupBy("scale", "part", "content").agg(F.count(F.lit(1)).alias("files"))
    place = F.row_number().over(Window.partitionBy(*file).orderBy("files", "part", "content"))
    leading = groups.join(files, ["scale", "part", "content"]).withColumn("place", place).where("place <= wanted")
    # Empty groups come last.  They only count where a few words fell into very few groups.
    few = groups.groupBy(*file, "wanted").agg(F.count(F.lit(1)).alias("n")).where("n < wanted").drop("n")
    filled = groups.join(few.select(*file), file).groupBy(*file, "wanted").agg(F.collect_list("part").alias("filled"))
    empty = F.array_except(F.sequence(F.lit(0).cast("long"), parts - 1), "filled")
    empty = filled.select(*file, F.explode(F.slice(empty, F.lit(1), (F.col("wanted") - F.size("filled")).cast("int"))).alias("part"))
    return leading.select(*file, "part", "content").unionByName(empty.withColumn("content", F.lit(0).cast("long")))


def pairs_to_compare(tokens: DataFrame, threshold: float) -> DataFrame:
    """``path_a, path_b, size_a, size_b`` of all similar files and few others; ``tokens`` has ``path, size, word``."""
    leading = materialize(leading_groups(tokens, threshold))
    a, b = (leading.withColumnsRenamed({"path": f"path_{x}", "size": f"size_{x}"}) for x in "ab")
    close = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * threshold - 1e-9
    met = a.join(b, ["scale", "part", "content"]).where((F.col("path_a") < F.col("path_b")) & close)
    met = met.groupBy("path_a", "path_b", "size_a", "size_b", "scale").agg(F.count(F.lit(1)).alias("_shared"))
    enough = F.col("_shared") >= shared_groups(F.least("size_a", "size_b"), threshold)[1]
    return met.where(enough).select("path_a", "path_b", "size_a", "size_b").distinct()


def near_duplicate_pairs(lines: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``path_a, path_b, similarity`` for files with nearly the same words.

    Each copy (a file with exactly the same set of words) is paired with the smallest path that has the set.
    These smallest paths are paired with each other wherever their similarity is ``threshold``
    or more; no such pair is missed.  Files without words are in no pair.
    """
    # As Parquet, since paths and words repeat in very many rows.
    stored = scratch_path(lines.sparkSession, "file-words")
    words(lines, keep=("path",)).select("path", "word").distinct().write.parquet(stored)
    tokens = lines.sparkSession.read.schema("path string, word string").parquet(stored)
    sets = tokens.groupBy("path").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("word")).alias("_x"), F.bit_xor(F.xxhash64("word", F.lit(1))).alias("_y")
    )
    same = sets.groupBy("size", "_x", "_y").agg(F.min("path").alias("path_a"))
    sets = materialize(sets.join(same, ["size", "_x", "_y"]).select("path", "path_a", "size"))
    copies = sets.where("path <> path_a").select("path_a", F.col("path").alias("path_b"), F.lit(1.0).alias("similarity"))

    tokens = tokens.join(sets.where("path = path_a").select("path", "size"), "path")
    pairs = materialize(pairs_to_compare(tokens, threshold))

    a, b = (tokens.select(F.col("path").alias(f"path_{x}"), "word") for x in "ab")
    common = pairs.join(a, "path_a").join(b, ["path_b", "word"]).groupBy("path_a", "path_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("_n"))
    similarity = F.col("_n") / (F.col("size_a") + F.col("size_b") - F.col("_n"))
    near = common.select("path_a", "path_b", similarity.alias("similarity")).where(F.col("similarity") >= threshold)
    return copies.unionByName(near)
