"""Secret scans over every version of every document, each distinct text once.

A text is addressed by its SHA-256, like a blob in a version store.  The ledger, a
Parquet folder, has a row for each blob and rule version scanned so far, with what was
found.  A scan looks only at blobs that the ledger lacks for the current rules, adds them to it and
joins the findings back to all rows that hold the blob.  All steps are DataFrame expressions.
"""

from __future__ import annotations

import hashlib
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  ``pattern`` is searched from left to right without overlaps; matches whose
    ``group`` is shorter than ``min_length`` are dropped afterwards."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# A private key runs from its header to its END line.  Without that line it ends with the last piece that
# can belong to a key: 16 or more key characters, fewer with a digit or sign among them, or the rest of a line.
# The possessive loops keep the matcher's stack flat on long texts.
KEY_LINE = r"PRIVATE KEY-----"
KEY_TO_END_LINE = rf"(?:[^-]|-(?!----))*+-----END [A-Z ]*{KEY_LINE}"
KEY_HEADERS = r"(?:\s*+(?:Proc-Type|DEK-Info):[^\r\n]*+)*+"
KEY_PIECE = r"""[\s"'>,]*+(?:[\w+/=\\]{16,}+|(?=[A-Za-z/\\]*+[0-9+=])[\w+/=\\]++|[\w+/=\\]++(?=[\x20\t"',]*+(?:[\r\n]|-----|$)))"""

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("pem", rf"-----BEGIN [A-Z ]*{KEY_LINE}(?:{KEY_TO_END_LINE}|{KEY_HEADERS}(?:{KEY_PIECE})*+)"),
    Rule("hosting", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
MASK = "[SECRET]"


def blob_of(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def find_secrets(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob`` and ``spans`` in order of start and rule, for distinct ``blob`` and ``text``.

    Positions count characters.  A match starts after the lengths of all matches before it and of the
    text between them, which a running sum over the matches of one text gives.
    """
    found = blobs.select("blob", "text", *[F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)).alias(f"m{i}") for i, r in enumerate(rules)])
    hits = []
    for i, rule in enumerate(rules):
        matches = F.col(f"m{i}")
        between = F.split("text", rule.pattern, -1)
        groups = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches
        parts = F.arrays_zip(between.alias("gap"), matches.alias("match"), groups.alias("value"))
        lengths = F.transform(F.slice(parts, 1, F.size(matches)), lambda p, at: F.struct(
            F.lit(i).alias("rank"), F.lit(rule.kind).alias("kind"), at.alias("at"), F.length(p["gap"]).alias("gap"),
            F.length(p["match"]).alias("length"), (F.length(p["value"]) >= rule.min_length).alias("long_enough")))
        hits.append(F.when(F.size(matches) > 0, lengths))
    empty = F.array().cast("array<struct<rank:int,kind:string,at:int,gap:int,length:int,long_enough:boolean>>")
    each = found.select("blob", F.explode_outer(F.concat(*[F.coalesce(h, empty) for h in hits])).alias("hit")).select("blob", "hit.*")
    before = "sum(gap + length) over (partition by blob, rank order by at)"
    placed = each.withColumn("end", F.expr(before).cast("int")).withColumn("start", F.col("end") - F.col("length"))
    span = F.when(F.col("long_enough"), F.struct("start", "rank", "kind", "end"))
    return placed.groupBy("blob").agg(F.sort_array(F.collect_list(span)).cast(SPANS).alias("spans"))


def version_of(rules: tuple[Rule, ...]) -> str:
    """A name for exactly these rules, so that a ledger never answers for others."""
    return hashlib.sha256(repr([astuple(r) for r in rules]).encode()).hexdigest()


def read_ledger(spark: SparkSession, ledger: str, rule_version: str) -> DataFrame:
    """``blob`` and ``spans`` of everything scanned under ``rule_version``; no rows for a new ledger."""
    schema = f"blob string, spans {SPANS}, rule_version string"
    try:
        rows = spark.read.schema(schema).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], schema)
    # Two scans at the same time can both have added a blob.
    return rows.where(F.col("rule_version") == rule_version).select("blob", "spans").dropDuplicates(["blob"])


def scan(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``versions`` with ``spans``, the secrets in each row's text, and its ``blob`` address.

    Only texts that ``ledger`` lacks for these ``rules`` are searched; they are then in it.  A null
    text counts as empty.  Copies of a text share one search and one entry.  Columns of ``versions`` named
    ``blob`` or ``spans`` are replaced.
    """
    spark, rule_version = versions.sparkSession, version_of(rules)
    texts = versions.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).withColumn("blob", blob_of(F.col("text")))
    distinct = texts.groupBy("blob").agg(F.first("text").alias("text"))
    unseen = distinct.join(read_ledger(spark, ledger, rule_version).select("blob"), "blob", "left_anti")
    find_secrets(unseen, rules).withColumn("rule_version", F.lit(rule_version)).write.mode("append").parquet(ledger)
    addressed = versions.drop("blob", "spans").withColumn("blob", blob_of(F.col(text_col).cast("string")))
    return addressed.join(read_ledger(spark, ledger, rule_version), "blob", "left")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by a mask."""
    def replace(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        new = F.struct(F.concat(done["text"], kept, F.lit(MASK)).alias("text"), span["end"].alias("at"))
        longer = F.struct(done["text"].alias("text"), F.greatest(done["at"], span["end"]).alias("at"))
        return F.when(span["start"] >= done["at"], new).otherwise(longer)

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, replace, rest)).otherwise(text)


def span_report(scanned: DataFrame, id_col: str = "doc_id", base: tuple[str, ...] = ("assign", "access", "hex")) -> DataFrame:
    """Counts per base kind, a digest of the base spans, and all spans as ``kind:start:end``."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scanned.select(
        F.col(id_col).alias("doc_id"), *map(count, base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
