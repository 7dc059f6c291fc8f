import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from paylake.operators import fraud_model
from paylake.operators.silver import silver_payments


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_train_and_score(spark, request, which, tmp_path):
    tables_dir = request.getfixturevalue(which)
    silver = silver_payments(spark.read.parquet(f"{tables_dir}/payments.parquet"))
    path = str(tmp_path / "model")
    report = fraud_model.train(silver, path).collect()[0]
    labelled = silver.where(F.col("is_fraud").isNotNull()).count()
    assert report.train_rows + report.test_rows == labelled
    assert 0.15 * labelled < report.test_rows < 0.25 * labelled
    assert report.test_auc >= 0.95
    scores = fraud_model.score(path, silver)
    rows = scores.collect()
    assert len(rows) == silver.count() == len({r.payment_id for r in rows})
    assert all(0.0 <= r.fraud_score <= 1.0 for r in rows)
    again = {r.payment_id: r.fraud_score for r in fraud_model.score(path, silver).collect()}
    assert all(again[r.payment_id] == r.fraud_score for r in rows)
    joined = scores.join(silver.select("payment_id", F.col("is_fraud").cast("double").alias("label")), "payment_id")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="fraud_score").evaluate(
        joined.where(F.col("label").isNotNull())
    )
    assert auc >= 0.95


def test_holdout_depends_on_id_only(spark):
    a = spark.range(1000).withColumnRenamed("id", "payment_id").withColumn("x", F.rand(1))
    b = spark.range(1000).withColumnRenamed("id", "payment_id").withColumn("x", F.rand(2)).repartition(7)
    ha = {r.payment_id for r in a.where(fraud_model.is_holdout()).collect()}
    hb = {r.payment_id for r in b.where(fraud_model.is_holdout()).collect()}
    assert ha == hb and 150 < len(ha) < 250


def test_review_queue_orders_every_alert(spark, sf01, tmp_path):
    silver = silver_payments(spark.read.parquet(f"{sf01}/payments.parquet"))
    path = str(tmp_path / "model")
    fraud_model.train(silver, path).collect()
    alerts = silver.where(F.col("fraud_flag") == "Yes")
    rows = fraud_model.review_queue(alerts, fraud_model.score(path, alerts)).collect()
    assert sorted(r.payment_id for r in rows) == sorted(r.payment_id for r in alerts.collect())
    keys = [(-r.fraud_score, r.payment_id) for r in rows]
    assert keys == sorted(keys)
    assert fraud_model.model_exists(spark, path) and not fraud_model.model_exists(spark, str(tmp_path / "none"))


def test_training_works_in_a_session_that_has_observed_a_write(spark, tmp_path):
    seen = Observation()
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(str(tmp_path / "rows"))
    assert seen.get == {"rows": 5}
    columns = {"payment_id": "id", "type": "'TRANSFER'", "amount": "id % 9 * 1000D", "old_balance": "9000D", "new_balance": "0D"}
    payments = spark.range(400).selectExpr(*[f"{e} AS {c}" for c, e in columns.items()], "1 AS step", "int(id % 9 > 6) AS is_fraud")
    report = fraud_model.train(payments, str(tmp_path / "model")).first()
    assert report.train_rows + report.test_rows == 400 and report.test_auc == 1.0
