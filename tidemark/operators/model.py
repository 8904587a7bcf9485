"""Sale-price model: a Spark ML pipeline trained on current sales.

Features are property type, tenure (``duration``), age (``old_new``),
district and the transfer date (year and month); the label is the log of the
price.  Categorical columns are indexed and one-hot encoded (unseen values
get their own slot) and a linear regression is fitted by the distributed
normal-equation solver, one pass over the data.  Held-out sales are a stable
fifth of transactions chosen by hashing the transaction id, so a rerun
scores the same sales.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.logtime import utc_date
from tidemark.session import materialize

CATEGORICAL = ("property_type", "duration", "old_new", "district")
HOLDOUT_BUCKETS = 5


def features(current: DataFrame) -> DataFrame:
    d = utc_date("date_of_transfer")
    return current.where(F.col("price").isNotNull() & (F.col("price") > 0)).select(
        "transaction_id",
        "price",
        *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in CATEGORICAL],
        (F.year(d) + (F.month(d) - 1) / 12.0).alias("t"),
        F.log("price").alias("label"),
        (F.abs(F.xxhash64("transaction_id")) % HOLDOUT_BUCKETS == 0).alias("held_out"),
    )


def pipeline(reg_param: float = 0.01) -> Pipeline:
    idx = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + ["t"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, solver="normal")
    return Pipeline(stages=[idx, enc, vec, lr])


def score_held_out(current: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """``transaction_id, price, predicted_price, abs_pct_error`` for every held-out sale.

    Without a ``model``, one is fitted on the other sales.  The features are stored once, as
    indexing, fitting and scoring each read them.  Without sales to learn from there are no predictions and no rows.
    """
    rows = materialize(features(current))
    if model is None and rows.where(~F.col("held_out")).isEmpty():
        scored = rows.where("false").withColumn("prediction", F.lit(0.0))
    else:
        model = model or pipeline().fit(rows.where(~F.col("held_out")))
        scored = model.transform(rows.where(F.col("held_out")))
    pred = F.exp("prediction")
    return scored.select(
        "transaction_id",
        "price",
        pred.alias("predicted_price"),
        (F.abs(pred - F.col("price")) / F.col("price")).alias("abs_pct_error"),
    )
