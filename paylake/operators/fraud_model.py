"""A fraud classifier trained on labelled payments with Spark ML.

Features come from type, amount, old and new balance and step only, never
from the fraud flag or the label.  Nulls and NaN become a sentinel (-1) plus
an indicator, so every payment gets a score.  The held-out set is a
repeatable 20% of payment ids chosen by a hash of the id alone.  A random
forest trains all trees level by level, one pass over the data per level,
and scoring is a plain map over rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions import nan_to_null

HOLDOUT_PERCENT = 20
_NUMERIC = ("amount", "old_balance", "new_balance", "step")


def is_holdout(percent: int = HOLDOUT_PERCENT) -> Column:
    """True for the repeatable held-out share of payment ids (hash of the id alone)."""
    return F.pmod(F.xxhash64(F.col("payment_id")), F.lit(100)) < percent


def features(payments: DataFrame) -> DataFrame:
    """Model inputs derived from type, amounts, balances and step."""
    cols = {c: nan_to_null(F.col(c).cast("double")) for c in _NUMERIC}
    out = payments.select(
        "*",
        *[F.coalesce(v, F.lit(-1.0)).alias(f"f_{c}") for c, v in cols.items()],
        *[v.isNull().cast("double").alias(f"f_{c}_missing") for c, v in cols.items()],
        F.coalesce(F.col("type"), F.lit("<null>")).alias("f_type"),
        F.coalesce(cols["old_balance"] - cols["amount"], F.lit(0.0)).alias("f_balance_after"),
        F.coalesce((cols["old_balance"] - cols["new_balance"]) - cols["amount"], F.lit(0.0)).alias("f_balance_gap"),
        F.coalesce((cols["new_balance"] == 0).cast("double"), F.lit(-1.0)).alias("f_emptied"),
        F.coalesce(F.log1p(F.greatest(cols["amount"], F.lit(0.0))), F.lit(-1.0)).alias("f_log_amount"),
    )
    return out


def _pipeline(seed: int) -> Pipeline:
    numeric = [f"f_{c}" for c in _NUMERIC] + [f"f_{c}_missing" for c in _NUMERIC]
    numeric += ["f_balance_after", "f_balance_gap", "f_emptied", "f_log_amount"]
    return Pipeline(
        stages=[
            StringIndexer(inputCol="f_type", outputCol="f_type_idx", handleInvalid="keep"),
            VectorAssembler(inputCols=["f_type_idx", *numeric], outputCol="features", handleInvalid="keep"),
            RandomForestClassifier(
                labelCol="label", featuresCol="features", numTrees=20, maxDepth=6, seed=seed, subsamplingRate=1.0
            ),
        ]
    )


def examples(silver: DataFrame) -> DataFrame:
    return features(silver.where(F.col("is_fraud").isNotNull())).withColumn("label", F.col("is_fraud").cast("double"))


def train(silver: DataFrame, model_path: str, seed: int = 11) -> DataFrame:
    """Fit on the training share, save the model, and report train_rows, test_rows, test_auc."""
    ex = examples(silver).withColumn("_holdout", is_holdout())
    ex = ex.persist()
    _pipeline(seed).fit(ex.where(~F.col("_holdout"))).write().overwrite().save(model_path)
    # A model as fitted carries a training summary with the session, which cannot always be sent to tasks.
    test = PipelineModel.load(model_path).transform(ex.where(F.col("_holdout")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability", metricName="areaUnderROC").evaluate(test)
    counts = ex.agg(F.count_if(~F.col("_holdout")).alias("train_rows"), F.count_if("_holdout").alias("test_rows"))
    out = counts.select("train_rows", "test_rows", F.lit(float(auc)).alias("test_auc"))
    return out


def score(model_path: str, payments: DataFrame) -> DataFrame:
    """payment_id and fraud_score in [0, 1] (probability of fraud) for every payment."""
    model = PipelineModel.load(model_path)
    scored = model.transform(features(payments))
    return scored.select("payment_id", vector_to_array("probability")[1].alias("fraud_score"))


def model_exists(spark, path: str) -> bool:
    """True when a saved pipeline model is at ``path``."""
    try:
        PipelineModel.load(path)
        return True
    except Exception as e:
        if "does not exist" in str(e) or "PATH_NOT_FOUND" in str(e) or "Input path" in str(e):
            return False
        raise


def review_queue(alerts: DataFrame, scored: DataFrame) -> DataFrame:
    """Every alert with its model score, most suspicious first (ties by payment_id).

    A global sort (range-partitioned), so no single task orders the queue.
    """
    return (
        alerts.join(scored, "payment_id")
        .select("payment_id", "customer_id", "type", "amount", "step", "fraud_score")
        .orderBy(F.col("fraud_score").desc(), F.col("payment_id").asc())
    )
