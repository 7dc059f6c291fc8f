import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from paylake import schemas
from paylake.jobs import batch
from paylake.operators import gold, reports
from paylake.operators.silver import silver_payments
from tests.conftest import assert_same, duck

CASES = [
    ("fraud_flag_job", "FRAUD_FLAG_SQL", False),
    ("fraud_alerts_job", "FRAUD_ALERTS_SQL", False),
    ("gold_daily_volume_job", "GOLD_DAILY_VOLUME_SQL", False),
    ("gold_fraud_summary_job", "GOLD_FRAUD_SUMMARY_SQL", False),
    ("gold_account_balances_job", "GOLD_ACCOUNT_BALANCES_SQL", False),
    ("amount_by_type_job", "AMOUNT_BY_TYPE_SQL", False),
    ("daily_volume_by_day_job", "DAILY_VOLUME_BY_DAY_SQL", False),
    ("hourly_fraud_rate_job", "HOURLY_FRAUD_RATE_SQL", False),
    ("gold_volume_ranked_job", "GOLD_VOLUME_RANKED_SQL", True),
    ("silver_volume_ranked_job", "GOLD_VOLUME_RANKED_SQL", True),
    ("gold_fraud_ranked_job", "GOLD_FRAUD_RANKED_SQL", True),
    ("gold_row_counts_job", "GOLD_ROW_COUNTS_SQL", False),
    ("gold_volume_report_job", "GOLD_DAILY_VOLUME_SQL", False),
    ("kpis_job", "KPIS_SQL", False),
    ("table_preview_job", "TABLE_PREVIEW_SQL", True),
    ("lake_types_job", "LAKE_TYPES_SQL", False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_sql(spark, request, which, job, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    df = getattr(batch, job)(spark, tables_dir)
    assert_same(df, duck(tables_dir), getattr(batch, sql), ordered)


def _payments(spark, rows):
    return spark.createDataFrame(rows, schemas.PAYMENTS)


# Edge rows: threshold, label alone, null label, null/NaN amount, null type, negative amount.
EDGE = [
    (1, 1, "TRANSFER", 8000.00, "C1", 8000.0, 0.0, 0, "No"),
    (2, 1, "TRANSFER", 8000.01, "C1", 8000.01, 0.0, 0, "Yes"),
    (3, 1, "CASH_OUT", 9000.00, "C1", 9000.01, 0.01, 0, "No"),
    (4, 1, "PAYMENT", 9000.00, "C1", 9000.0, 0.0, 0, "No"),
    (5, 1, "PAYMENT", 5.00, "C1", 15.0, 10.0, 1, "Yes"),
    (6, 1, "CASH_OUT", 9000.00, "C1", 9000.0, 0.0, None, "Yes"),
    (7, 1, "TRANSFER", None, "C1", 0.0, 0.0, 0, "No"),
    (8, 1, "TRANSFER", float("nan"), "C1", 0.0, 0.0, 0, "No"),
    (9, 1, None, 0.00, "C1", 0.0, 0.0, 0, "No"),
    (10, 1, "DEBIT", -1.00, "C1", 4.0, 5.0, 0, "No"),
    (10, 1, "DEBIT", -1.00, "C1", 4.0, 5.0, 0, "No"),
    (11, 1, "transfer", 9000.0, "C1", 9000.0, 0.0, 0, "No"),
]


def test_fraud_flag_edge_rows(spark):
    silver = silver_payments(_payments(spark, [r[:8] for r in EDGE]))
    got = {r.payment_id: r.fraud_flag for r in silver.collect()}
    want = {r[0]: r[8] for r in EDGE}
    assert got == want
    nan_row = [r for r in silver.collect() if r.payment_id == 8][0]
    assert nan_row.amount is None


def test_gold_on_edge_rows(spark):
    silver = silver_payments(_payments(spark, [r[:8] for r in EDGE]))
    vol = {r.type: (r.txn_count, r.txn_amount, r.fraud_count) for r in gold.gold_daily_volume(silver).collect()}
    assert vol["TRANSFER"] == (4, 16000.01, 1)
    assert vol["CASH_OUT"] == (2, 18000.0, 1)
    assert vol["PAYMENT"] == (2, 9005.0, 1)
    assert vol["DEBIT"] == (1, -1.0, 0)
    assert vol[None] == (1, 0.0, 0)
    assert vol["transfer"] == (1, 9000.0, 0)


def test_gold_laws(spark, sf01):
    silver = batch.fraud_flag_job(spark, sf01)
    vol = gold.gold_daily_volume(silver).collect()
    summ = gold.gold_fraud_summary(silver).collect()
    assert sum(r.txn_count for r in vol) == silver.select("payment_id").distinct().count()
    assert sum(r.fraud_count for r in vol) == sum(r.alert_count for r in summ)
    # Results do not depend on partitioning.
    again = gold.gold_daily_volume(silver.repartition(13)).collect()
    assert sorted(vol, key=repr) == sorted(again, key=repr)


def test_all_null_amount_group_sums_to_null(spark):
    rows = [(1, 1, "X", None, "C", 1.0, 1.0, 0), (2, 1, "X", float("nan"), "C", 1.0, 1.0, 0)]
    out = gold.amount_by_type(silver_payments(_payments(spark, rows))).collect()
    assert out == [Row(type="X", amount=None)]


def test_table_preview_limits(spark, sf01):
    silver = batch.fraud_flag_job(spark, sf01)
    alerts = reports.table_preview(silver, limit=7, alerts_only=True).collect()
    assert len(alerts) == 7 and all(r.fraud_flag == "Yes" for r in alerts)
    assert [r.payment_id for r in alerts] == sorted(r.payment_id for r in alerts)
    for bad in (0, 201, 2.5):
        with pytest.raises(ValueError):
            reports.table_preview(silver, limit=bad)


def test_kpis_missing_table_counts_zero(spark, sf01, tmp_path):
    payments = batch.fraud_flag_job(spark, sf01)
    row = reports.kpis(None, None, None, payments).collect()[0]
    assert row.payments == 0 and row.accounts == 0 and row.bank_transactions == 0 and row.fraud_alerts > 0
    assert not math.isnan(row.fraud_alerts)


@pytest.mark.parametrize("job,sql", [("quality_report_job", "QUALITY_REPORT_SQL"), ("quality_summary_job", "QUALITY_SUMMARY_SQL")])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quality_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(getattr(batch, job)(spark, tables_dir), duck(tables_dir), getattr(batch, sql))


def test_quality_on_empty_and_failing_inputs(spark):
    from paylake.operators import quality

    empty = silver_payments(_payments(spark, []))
    rep = {r.check_name: r.passed for r in quality.quality_report(
        quality.default_checks(empty, empty, gold.gold_daily_volume(empty))).collect()}
    assert rep == {"row_count": False, "amount_positive": True, "fraud_alerts_present": True, "gold_daily_volume": False}
    edge = silver_payments(_payments(spark, [r[:8] for r in EDGE]))
    rep = {r.check_name: (r.passed, r.value) for r in quality.quality_report(
        quality.default_checks(edge, edge.where("fraud_flag = 'Yes'"), gold.gold_daily_volume(edge))).collect()}
    assert rep["amount_positive"] == (False, 2)
    extra = quality.Check("no_null_type", "payments", edge.agg(F.count_if(F.col("type").isNull()).alias("value")), lambda v: v == 0)
    summary = quality.quality_summary(quality.quality_report([*quality.default_checks(edge, edge, gold.gold_daily_volume(edge)), extra])).collect()[0]
    assert (summary.quality_passed, summary.quality_total) == (3, 5)


@pytest.mark.parametrize("job,sql", [("medallion_managed_tables_job", "MEDALLION_MANAGED_TABLES_SQL"), ("lakehouse_batch_run_job", "LAKEHOUSE_BATCH_RUN_SQL")])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_pipelines_match_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(getattr(batch, job)(spark, tables_dir), duck(tables_dir), getattr(batch, sql))


@pytest.mark.parametrize("alerts_only", [False, True])
@pytest.mark.parametrize("limit", [1, 7, 200])
def test_raw_preview_equals_silver_preview(spark, odd, alerts_only, limit):
    raw = spark.read.parquet(f"{odd}/payments.parquet")
    want = reports.table_preview(silver_payments(raw), limit, alerts_only).collect()
    got = reports.preview_raw(raw, limit, alerts_only).collect()
    # repr keeps NaN balances comparable.
    assert [repr(r) for r in got] == [repr(r) for r in want]


def test_kpis_job_on_folder_missing_tables(spark, sf01, tmp_path):
    import shutil

    shutil.copy(f"{sf01}/payments.parquet", tmp_path / "payments.parquet")
    row = batch.kpis_job(spark, str(tmp_path)).collect()[0]
    full = batch.kpis_job(spark, sf01).collect()[0]
    assert (row.accounts, row.bank_transactions) == (0, 0)
    assert (row.payments, row.fraud_alerts) == (full.payments, full.fraud_alerts)
