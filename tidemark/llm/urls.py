"""URL filter: curated host and path rules first, a trained model for the rest.

The model is a logistic regression on hashed character trigrams of host and path.  It
learns from a small labelled URL table; URLs that the rules decide can serve as one.
Everything runs as DataFrame expressions and Spark's own model classes.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
MAX_LABELLED = 10_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(df: DataFrame, url_col: str = "url") -> DataFrame:
    """``df`` with ``host`` (after the first ``://``, A-Z in lower case) and ``path``; both empty if there is none."""
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return df.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    })


def rule_for(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null.

    A rule is a host and the start of a path, like ``example.com/de/``; it fits subdomains too.
    """
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.col("host").endswith("." + host)
        fitting.append(F.when(on_host & F.col("path").startswith(slash + path), rule))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def verdict_of(rules: dict[str, str], rule: Column) -> Column:
    return F.coalesce(*[F.when(rule == name, verdict) for name, verdict in rules.items()], F.lit(None).cast("string"))


def trigrams(text: Column, mark: str) -> Column:
    """Character trigrams of ``text`` between end marks, each with a prefix that tells its origin."""
    letters = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")
    return F.zip_with(
        F.zip_with(letters, F.slice(letters, 2, F.size(letters)), lambda a, b: F.concat(F.lit(mark), a, b)),
        F.slice(letters, 3, F.size(letters)),
        lambda ab, c: F.concat(ab, c),
    )


def with_features(df: DataFrame) -> DataFrame:
    grams = F.filter(F.concat(trigrams(F.col("host"), "h"), trigrams(F.col("path"), "p")), lambda g: g.isNotNull())
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features")
    return hashed.transform(df.withColumn("_grams", grams)).drop("_grams")


def train(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> LogisticRegressionModel | None:
    """A model from ``host``, ``path`` and ``blocked`` (0 or 1), or from ``max_labelled`` rows chosen by hash.

    None if there are no labelled rows.
    """
    rows = labelled.select("host", "path", F.col("blocked").cast("double").alias("blocked")).dropna()
    few = rows.orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(max_labelled)
    examples = with_features(few).select("_features", "blocked").persist()
    try:
        if examples.isEmpty():
            return None
        return LogisticRegression(featuresCol="_features", labelCol="blocked", regParam=0.001, maxIter=30).fit(examples)
    finally:
        examples.unpersist()


def judge_urls(pages: DataFrame, rules: dict[str, str], model: LogisticRegressionModel | None, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and ``blocked_score``.

    A rule decides if one fits.  Otherwise a URL is blocked when the model finds blocking likelier
    than not; without a model it is allowed.  A null URL, or one without ``://``, has an empty host and path and is
    judged like any other.  Columns of these names in ``pages`` are replaced.
    """
    df = with_host_and_path(pages, url_col).withColumn("rule", rule_for(rules))
    if model is None:
        df = df.withColumn("blocked_score", F.lit(None).cast("double"))
    else:
        judged = model.copy().setFeaturesCol("_features").setProbabilityCol("_probability").setRawPredictionCol("").setPredictionCol("")
        df = judged.transform(with_features(df)).withColumn("blocked_score", vector_to_array("_probability")[1]).drop("_features", "_probability")
    by_model = F.when(F.col("blocked_score") > 0.5, "block").otherwise("allow")
    return df.withColumn("verdict", F.coalesce(verdict_of(rules, F.col("rule")), by_model))


def filter_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url") -> DataFrame:
    """:func:`judge_urls` with a model trained on the URLs of ``pages`` that the rules decide."""
    ruled = with_host_and_path(pages.select(url_col), url_col).withColumn("rule", rule_for(rules)).where("rule is not null")
    return judge_urls(pages, rules, train(ruled.withColumn("blocked", verdict_of(rules, F.col("rule")) == "block")), url_col)
