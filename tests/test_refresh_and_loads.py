"""Incremental event volume, alert context and loading export files; the export lines written here are made up."""

import pytest

from paylake import schemas
from paylake.functions import exact_sum
from paylake.jobs import _common as c
from paylake.jobs import analytics
from paylake.operators import csv_lines
from paylake.operators.alerts import alert_context
from paylake.operators.silver import silver_payments
from paylake.plans import file_load
from tests.conftest import assert_same, duck

HEADER = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_alert_context_equals_a_plain_count(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(analytics.alert_context_job(spark, tables_dir), duck(tables_dir), analytics.ALERT_CONTEXT_SQL)


def test_alert_context_of_a_few_hours(spark):
    rows = [(i, step, "TRANSFER", 10.0, "C1", 10.0, 0.0, int(i == 4)) for i, step in enumerate([1, 5, 6, 6, 7, 8])]
    silver = silver_payments(spark.createDataFrame(rows, schemas.PAYMENTS))
    row = alert_context(silver, silver.where("fraud_flag = 'Yes'"), hours=2).first()
    assert (row.payment_id, row.recent_payments, row.recent_amount, row.recent_alerts) == (4, 3, 30.0, 1)


def test_lines_of_files_cut_into_blocks_keep_their_numbers(spark, tmp_path):
    wanted = {}
    for name, count in (("a.csv", 5000), ("b.csv", 3), ("c.csv", 1), ("d.csv", 0)):
        lines = [f"{name} {i}" + "\r" * (i % 3 == 0) if i % 7 else "" for i in range(count)]
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
        wanted |= {(name, i): line for i, line in enumerate(lines, 1)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert csv_lines.split_files(spark, str(tmp_path)).select("file_name", "block").distinct().count() > 10
        found = csv_lines.read_export_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) == len(wanted) and {(r.file_name, r.line_no): r.line for r in found} == wanted


def test_loaded_files_add_up(spark, tmp_path):
    good = "1,TRANSFER,9000.5,C1,9000.5,0,M1,0,0,0,0"
    long = f'2,"{"a" * 400_000}{"" * 2}{chr(34) * 600_000}",1,C2,0,0,M1,0,0,1,0'  # over a megabyte, mostly quotes
    files = {"a.csv": [HEADER, good, good, "", "\r", "1,2", long], "b.csv": [HEADER], "c.csv": [HEADER, HEADER, "1.5" + good[1:]]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines), newline="")
    lake = str(tmp_path / "out" / "lake")
    for _ in range(2):
        found = {tuple(r) for r in file_load.load_files(spark, str(tmp_path / "*.csv"), lake).collect()}
        assert found == {("a.csv", 4, 3, 1, 3, 18002.0), ("b.csv", 0, 0, 0, 0, None), ("c.csv", 2, 0, 2, 0, None)}
        volume = file_load.load_volume(spark, lake)
        assert sorted((r.txn_count, r.fraud_count) for r in volume.collect()) == [(1, 1), (2, 2)]
        assert volume.agg(exact_sum("txn_amount")).first()[0] == 18002.0


def test_whole_numbers_load_as_written(spark):
    rows = [("9007199254740993", "1"), ("1.7", "0"), ("1", "0.9"), ("1e3", "1.0")]
    lines = [HEADER, *(f"{step},PAYMENT,1,C1,1,1,M1,0,0,{fraud},0" for step, fraud in rows)]
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines, 1)], schemas.PAYMENT_CSV_LINES)
    assert sorted((r.step, r.is_fraud) for r in csv_lines.loaded_payments(table).collect()) == [(1000, 1), (9007199254740993, 1)]
    assert [r.reason for r in csv_lines.quarantined_lines(table).collect()] == ["bad_number"] * 2
