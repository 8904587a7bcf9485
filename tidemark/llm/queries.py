"""The training-data operators with production settings, each over its whole table.

Functions take ``(spark, tables_dir)``.  Tokenizer files are read from the folder named by
the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bytepairs, exactdups, neardups, packing, passages, quality, repeatedbytes, repetition, secrets, trainorder, urls, vectorcodes
from tidemark.session import scratch_path, table_path

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
ORDER_KEY = 20250131
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents whose labels no model sees."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def quality_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> quality.Model:
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return quality.train(docs, labels.where(~held_out(F.col("doc_id"))))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rule or by a model trained on the URLs with a rule."""
    judged = urls.filter_urls(spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked_score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in training sequences of at most 4096 ids."""
    return packing.with_id_digest(packing.pack(documents(spark, tables_dir), tokenizer_file(WORD_TOKENIZER)))


def text_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether its text is worth keeping."""
    return repetition.repetition(documents(spark, tables_dir))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in every document, scanning each distinct text once."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return secrets.span_report(secrets.scan(docs, scratch_path(spark, "secret-ledger")))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays of every group with equal texts."""
    return exactdups.exact_duplicates(documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, by a model that never saw the held-out labels."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    scored = quality.score(docs, quality_model(spark, tables_dir, docs))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 or more."""
    return neardups.near_duplicates(documents(spark, tables_dir))


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all token sequences to binary shards in training order; where each one is."""
    return trainorder.write_in_training_order(
        documents(spark, tables_dir), tokenizer_file(WORD_TOKENIZER), scratch_path(spark, "training-shards"), ORDER_KEY
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document has."""
    return passages.with_text_digest(passages.remove_repeated_passages(documents(spark, tables_dir)))


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier in the corpus."""
    kept = repeatedbytes.remove_repeated_bytes(documents(spark, tables_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    return bytepairs.with_digests(bytepairs.round_trip(documents(spark, tables_dir), tokenizer_file(BYTE_RANKS)))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, their errors alone and per label, and a digest of the codebooks."""
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    rows, codebooks = vectorcodes.compress(table, carried=("label",))
    coded = rows.select("row.vec_id", "row.label", F.lower(F.hex("codes")).alias("code"), "error")
    per_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    joined = coded.join(per_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
