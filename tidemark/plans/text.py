"""Text-corpus queries over the ``text_lines`` table (one row per line of a file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import similarity as S
from tidemark.operators import words as W
from tidemark.operators.revisions import line_changes
from tidemark.session import read_table, scratch_path
from tidemark.sinks.files import KEEP_SPACES, write_csv


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts, also written most frequent first as one headerless CSV file in ``<out>/df``."""
    counts = W.word_counts(_lines(spark, tables_dir).select("value"))
    out = scratch_path(spark, "word_frequency")
    stored = f"{out}/counts"
    counts.write.parquet(stored)
    result = spark.read.parquet(stored)
    write_csv(result, f"{out}/df", header=False, mode="overwrite", num_files=1, order_by=[F.desc("count"), F.asc("word")],
              **KEEP_SPACES)  # tokens may begin or end with tabs
    return result


def text_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.token_rows(_lines(spark, tables_dir))


def word_frequency_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.word_counts_per_file(_lines(spark, tables_dir))


def top_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.top_words_per_file(_lines(spark, tables_dir))


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.word_document_frequency(_lines(spark, tables_dir))


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.tf_idf(_lines(spark, tables_dir))


def bigram_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.bigram_counts(_lines(spark, tables_dir))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.repeated_lines(_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.approx_distinct_words(_lines(spark, tables_dir))


def approx_word_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.heavy_hitters(_lines(spark, tables_dir))


def near_duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of nearly equal files among the corpus and its later revisions."""
    both = [read_table(spark, tables_dir, name).select("path", "value") for name in ("text_lines", "text_revisions")]
    return S.near_duplicate_pairs(both[0].unionByName(both[1]))


def revision_line_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source of every revised text file and the fewest line changes that lead from it to the revision."""
    return line_changes(read_table(spark, tables_dir, "text_revisions"), _lines(spark, tables_dir))


# SQL stating what the queries above return (DuckDB, with each table as a view of its name).
_KEPT = "list_filter(regexp_split_to_array(value, '[ \\r\\n]'), lambda x: length(x) > 1 OR strlen(x) = 4)"

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS "count"
FROM (SELECT unnest({_KEPT}) AS word FROM text_lines)
GROUP BY word
"""

TOKEN_ROWS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT line_id, {_KEPT} AS t FROM text_lines)
"""

WORD_COUNTS_PER_FILE_SQL = f"""
SELECT path, word, count(*) AS "count"
FROM (SELECT path, unnest({_KEPT}) AS word FROM text_lines)
GROUP BY path, word
"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT path) AS files
FROM (SELECT path, unnest({_KEPT}) AS word FROM text_lines)
GROUP BY word
"""

TOP_WORDS_PER_FILE_SQL = f"""
SELECT path, CAST(rank AS INTEGER) AS rank, word, "count" FROM (
  SELECT path, word, "count", row_number() OVER (PARTITION BY path ORDER BY "count" DESC, word) AS rank
  FROM ({WORD_COUNTS_PER_FILE_SQL})
) WHERE rank <= 10
"""

BIGRAM_COUNTS_SQL = f"""
SELECT t[i] AS first, t[i + 1] AS second, count(*) AS "count"
FROM (SELECT t, unnest(range(1, len(t))) AS i FROM (SELECT {_KEPT} AS t FROM text_lines))
GROUP BY 1, 2
"""

REPEATED_LINES_SQL = """
SELECT line, count(*) AS occurrences, count(DISTINCT path) AS files
FROM (SELECT regexp_replace(value, '\\r$', '') AS line, path FROM text_lines)
WHERE NOT regexp_full_match(line, '\\s*')
GROUP BY line
HAVING count(*) >= 2
"""

TF_IDF_SQL = f"""
WITH pf AS ({WORD_COUNTS_PER_FILE_SQL}),
     tot AS (SELECT path, sum("count") AS total FROM pf GROUP BY path),
     df AS (SELECT word, count(*) AS files FROM pf GROUP BY word),
     n AS (SELECT count(DISTINCT path) AS n FROM text_lines)
SELECT pf.path, pf.word, pf."count" / tot.total AS tf,
       pf."count" / tot.total * ln(n.n / df.files) AS tfidf
FROM pf JOIN tot USING (path) JOIN df USING (word), n
"""
