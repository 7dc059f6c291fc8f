"""Input that is rare but must not pass silently; all rows here are made up for the tests."""

import pytest
from paylake.functions import exact_sum
from paylake.operators import csv_lines, events, retrieval, silver


def test_large_amounts_stay_in_sums(spark):
    rows = spark.createDataFrame([(1e16,), (5.0,), (None,), (float("nan"),)], "amount double")
    assert rows.agg(exact_sum("amount")).first()[0] == 1e16 + 5
    with pytest.raises(Exception, match="OVERFLOW|NUMERIC_VALUE_OUT_OF_RANGE"):
        rows.union(spark.createDataFrame([(1e30,)], "amount double")).agg(exact_sum("amount")).collect()


def test_alerts_shuffle_only_flagged_rows(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/payments.parquet")
    alerts = silver.raw_fraud_alerts(raw)
    assert sorted(alerts.collect(), key=repr) == sorted(silver.fraud_alerts(silver.silver_payments(raw)).collect(), key=repr)
    plan = alerts._jdf.queryExecution().executedPlan().toString()
    assert "Filter" in plan[plan.rindex("Exchange"):]


@pytest.mark.parametrize(
    ("payload", "reason"),
    [
        ('{"event_id": "a", "amount": 1.5}', None),
        (' {"event_id": "a"} ', None),
        ('{"event_id": "a"} and more', "invalid_json"),
        ('{"event_id": "a"}{"event_id": "b"}', "invalid_json"),
        ('{"event_id": "a"},{"event_id": "b"}', "invalid_json"),
        ("{'event_id': 'a'}", "invalid_json"),
        ('["a"]', "invalid_json"),
        ("", "invalid_json"),
        ('{"event_id": 7}', "missing_event_id"),
        ('{"event_id": true}', "missing_event_id"),
        ('{"event_id": {"a": 1}}', "missing_event_id"),
        ('{"event_id": ""}', "missing_event_id"),
        ('{"event_id": null}', "missing_event_id"),
        ("{}", "missing_event_id"),
    ],
)
def test_only_one_object_with_a_text_id_is_valid(spark, payload, reason):
    log = spark.createDataFrame([(1, "s", "k", None, payload)], "seq_no long, shard_id string, partition_key string, arrival_ts timestamp, payload string")
    row = events.decode_log(log).first()
    assert (row.valid, row.reason) == (reason is None, reason)


def test_odd_numbers_are_quarantined(spark):
    header = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"
    numbers = [("1", "2.5", "0"), ("NaN", "1", "0"), ("Infinity", "1", "0"), ("1", "1", "1e30"), ("12d", "1", "0"), ("1", "NaN", "0"), ("1e2", "1", "1.0")]
    lines = [header] + [f"{step},PAYMENT,{amount},C1,1,1,M1,0,0,{fraud},0" for step, amount, fraud in numbers]
    table = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    assert sorted((r.line_no, r.step) for r in csv_lines.loaded_payments(table).collect()) == [(2, 1), (8, 100)]
    refused = csv_lines.quarantined_lines(table).collect()
    assert sorted((r.line_no, r.reason) for r in refused) == [(n, "bad_number") for n in range(3, 8)]


def test_a_tiny_score_is_still_a_hit(spark):
    vector = spark.createDataFrame([(1, "rare", 1e-10)], "question_id long, term string, weight double")
    postings = spark.createDataFrame([("a.md", "rare", 1e-10)], "file string, term string, weight double")
    assert [r.file for r in retrieval.top_k(retrieval.scores(vector, postings)).collect()] == ["a.md"]
