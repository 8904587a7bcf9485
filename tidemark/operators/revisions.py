"""Where revised text files come from, and the fewest line changes that lead there.

Files are rows ``line_id, path, line_no, value``.  A line's text is its value without one trailing carriage return.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.jsonfields import is_blank
from tidemark.session import materialize

# Lines that stand in more source files than this don't serve to find candidates at first.
COMMON_FILES = 1000


def _texts(lines: DataFrame) -> DataFrame:
    """Lines with ``text``, a 128-bit digest of theirs."""
    text = F.regexp_replace("value", r"\r\z", "")
    return lines.select("line_id", "path", "line_no", F.unhex(F.md5(text)).alias("text"), is_blank(text).alias("blank"))


def find_sources(revisions: DataFrame, sources: DataFrame, common_files: int = COMMON_FILES) -> DataFrame:
    """``path, source``: for each revised file the source file with the largest share of common texts.

    The share is the number of distinct texts in both files over those in either, blank ones left out; ties go to
    the smallest path.  Files without a common text have no row.

    A line that very many files have would pair them all.  So candidates come from the other lines, and their
    shares count all texts.  Sources that have only common lines in common with a revision are compared only if
    they might still win, which the number of its common lines tells.
    """
    revised, known = (materialize(_texts(x).where("not blank").select("path", "text").distinct()) for x in (revisions, sources))
    common = materialize(known.groupBy("text").count().where(F.col("count") > common_files).select("text"))
    rare_revised = revised.join(common, "text", "left_anti")
    frequent_revised = revised.join(common, "text", "left_semi")

    def sizes(texts: DataFrame, size: str) -> DataFrame:
        return texts.groupBy("path").agg(F.count("*").alias(size))

    def frequent_of(texts: DataFrame, name: str) -> DataFrame:
        return texts.join(common, "text", "left_semi").groupBy("path").agg(F.collect_set("text").alias(name))

    source = known.withColumnRenamed("path", "source")
    source_sizes = sizes(known, "source_texts").withColumnRenamed("path", "source")

    def best(pairs: DataFrame) -> DataFrame:
        """The best source of each revision among pairs with the number of their common texts."""
        share = F.col("shared") / (F.col("texts") + F.col("source_texts") - F.col("shared"))
        sized = pairs.join(sizes(revised, "texts"), "path").join(source_sizes, "source")
        return sized.groupBy("path").agg(F.min(F.struct((-share).alias("rank"), "source")).alias("best"))

    rare_pairs = rare_revised.join(source, "text").groupBy("path", "source").agg(F.count("*").alias("rare"))
    also = F.coalesce(F.size(F.array_intersect("frequent", "source_frequent")), F.lit(0))
    candidates = (
        rare_pairs.join(frequent_of(revised, "frequent"), "path", "left")
        .join(frequent_of(known, "source_frequent").withColumnRenamed("path", "source"), "source", "left")
        .select("path", "source", (F.col("rare") + F.greatest(also, F.lit(0))).alias("shared"))
    )
    found = materialize(best(candidates))
    bound = sizes(frequent_revised, "frequent").join(sizes(revised, "texts"), "path").select("path", (F.col("frequent") / F.col("texts")).alias("bound"))
    open_ones = bound.join(found, "path", "left").where(F.coalesce(-F.col("best.rank"), F.lit(0.0)) <= F.col("bound")).select("path")
    frequent_pairs = revised.join(open_ones, "path", "left_semi").join(source, "text").groupBy("path", "source").agg(F.count("*").alias("shared"))
    both = found.unionByName(best(frequent_pairs)).groupBy("path").agg(F.min("best").alias("best"))
    return both.select("path", F.col("best.source").alias("source"))


def common_lines(old: Sequence, new: Sequence) -> list[tuple[int, int]]:
    """Positions of a longest common subsequence, by the furthest points that each number of changes can reach."""
    n, m = len(old), len(new)
    reach, history = {1: 0}, []  # by diagonal, the number of old lines dealt with
    for changes in range(n + m + 1):
        history.append(dict(reach))
        for k in range(-changes, changes + 1, 2):
            down = k == -changes or (k != changes and reach.get(k - 1, -1) < reach.get(k + 1, -1))
            x = reach[k + 1] if down else reach[k - 1] + 1
            while x < n and x - k < m and old[x] == new[x - k]:
                x += 1
            reach[k] = x
            if x >= n and x - k >= m:
                break
        else:
            continue
        break
    pairs, x, y = [], n, m
    for changes in range(len(history) - 1, -1, -1):
        before, k = history[changes], x - y
        down = k == -changes or (k != changes and before.get(k - 1, -1) < before.get(k + 1, -1))
        last_x = before[k + 1] if down else before[k - 1] + 1
        while x > last_x and x > 0 and y > 0:
            x, y = x - 1, y - 1
            pairs.append((x, y))
        x, y = (x, y - 1) if down else (x - 1, y)
    return pairs[::-1]


def _changes(key: tuple, revision: pd.DataFrame, source: pd.DataFrame) -> pd.DataFrame:
    """The edit script of one pair of files.  A line whose text the other file lacks is a change in any case."""
    new, old = (x.sort_values(["line_no", "line_id"]) for x in (revision, source))
    # Plain sets, since isin() drops zero bytes at the end of a digest.
    in_new, in_old = set(new.text), set(old.text)
    new_kept, old_kept = new[[t in in_old for t in new.text]], old[[t in in_new for t in old.text]]
    pairs = common_lines(old_kept.text.tolist(), new_kept.text.tolist())
    stays = {old_kept.line_id.iloc[i] for i, _ in pairs}, {new_kept.line_id.iloc[j] for _, j in pairs}
    removed, added = ([i for i in x.line_id if i not in kept] for x, kept in zip((old, new), stays))
    return pd.DataFrame([(*key, len(removed) + len(added), removed, added)], columns=["path", "source", "changes", "removed", "added"])


def line_changes(revisions: DataFrame, sources: DataFrame, common_files: int = COMMON_FILES) -> DataFrame:
    """``path, source, changes, removed, added``: what turns each revised file's source into the revision.

    ``removed`` and ``added`` are the ids of the lines to take out and to put in, in file order; no other choice has fewer.
    Two files are compared in one task, with 16 bytes for each line, however long.
    """
    pairs = materialize(find_sources(revisions, sources, common_files))
    columns = ["path", "source", "line_id", "line_no", "text"]
    new = _texts(revisions).join(pairs, "path").select(columns).toDF(*columns)
    old = _texts(sources).withColumnRenamed("path", "source").join(pairs, "source").select(columns).toDF(*columns)
    both = new.groupBy("path", "source").cogroup(old.groupBy("path", "source"))
    return both.applyInPandas(_changes, "path string, source string, changes long, removed array<long>, added array<long>")
