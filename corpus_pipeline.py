"""From raw documents to packed training sequences.

``run`` applies ``STAGES`` in order.  Each stage gets what the one before it kept, written
as Parquet in the cluster's shared folder, so a failure repeats one stage at most.  All but the last
return the columns of ``documents``.  Rows are told apart by their texts, so null and repeated ids
do no harm.  Empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exactdups, neardups, packing, quality, queries, secrets
from tidemark.llm.storage import stored
from tidemark.session import scratch_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts.  A document without text has nothing to teach and goes."""
    scored = quality.score(docs, queries.quality_model(spark, sf_dir, docs))
    return scored.where("predicted = 1 and length(text) > 0").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts, as the extendible-hash index tells."""
    return exactdups.one_of_each(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more, the one with the smallest id."""
    # Ids may be missing or repeated; the stored row numbers are neither.
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
    groups = neardups.near_duplicates(rows, threshold_percent=80, id_col="row").select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    kept = rows.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked and ``n_chars`` counted anew."""
    scanned = secrets.scan(docs, scratch_path(spark, "secret-ledger"))
    clean = scanned.withColumn("text", secrets.masked(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training sequences with their token ids."""
    return packing.pack(docs, queries.tokenizer_file(queries.WORD_TOKENIZER))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("secret masking", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
