import csv
import datetime as dt
import json
import os

import pytest

from paylake import schemas
from paylake.operators import csv_lines
from paylake.sources import changefeed

CASES = [
    ("lake_write_read_job", "LAKE_WRITE_READ_SQL"),
    ("table_overwrite_job", "TABLE_OVERWRITE_SQL"),
    ("csv_export_job", "CSV_EXPORT_SQL"),
    ("cdc_envelope_job", "CDC_ENVELOPE_SQL"),
    ("cdc_export_job", "CDC_EXPORT_SQL"),
    ("model_refresh_job", "MODEL_REFRESH_SQL"),
    ("event_landing_job", "EVENT_LANDING_SQL"),
]


def test_cdc_json_keeps_nulls_and_cap(spark, tmp_path):
    silver = spark.createDataFrame(
        [(2, 1, None, None, "C", 1.0, 1.0, None, "No"), (1, 1, "DEBIT", 5.0, "C", 1.0, 1.0, 0, "No")],
        schemas.SILVER_PAYMENTS,
    )
    as_of = dt.datetime(2026, 4, 1, 12, 30, tzinfo=dt.timezone.utc)
    feed = changefeed.cdc_envelope(silver, as_of)
    path = changefeed.write_cdc(feed, str(tmp_path / "cdc"), cap=1)
    lines = [json.loads(x) for f in os.listdir(path) if f.endswith(".json") for x in open(os.path.join(path, f))]
    assert len(lines) == 1 and lines[0]["payment_id"] == 1 and lines[0]["cdc_ts"].startswith("2026-04-01T12:30:00")
    path2 = changefeed.write_cdc(feed, str(tmp_path / "cdc2"))
    lines2 = [json.loads(x) for f in os.listdir(path2) if f.endswith(".json") for x in open(os.path.join(path2, f))]
    nulls = [x for x in lines2 if x["payment_id"] == 2][0]
    assert "type" in nulls and nulls["type"] is None and nulls["cdc_op"] == "c"
    summary = changefeed.export_summary(feed, spark.read.json(path)).collect()[0]
    assert (summary.records, summary.written) == (2, 1)


def _brute_force_csv(path):
    """Parse the lines with Python's csv module, file by file."""
    import pyarrow.parquet as pq

    t = pq.read_table(path).to_pylist()
    files = {}
    for r in t:
        files.setdefault(r["file_name"], []).append(r)
    good, bad = {}, {}
    for name, rows in files.items():
        rows.sort(key=lambda r: r["line_no"])
        header_text = rows[0]["line"].rstrip("\r")
        header = next(csv.reader([header_text]))
        for r in rows[1:]:
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            if text == "":
                continue
            key = (name, r["line_no"])
            fields = next(csv.reader([text]))
            if text == header_text:
                bad[key] = "header"
                continue
            if len(fields) != len(header):
                bad[key] = "field_count"
                continue
            rec = dict(zip(header, fields))

            def num(v):
                try:
                    return float(v)
                except ValueError:
                    return None

            if any(num(rec[c]) is None for c in ("step", "amount", "isFraud")):
                bad[key] = "bad_number"
                continue
            good[key] = (
                int(num(rec["step"])),
                rec["type"],
                num(rec["amount"]),
                rec["nameOrig"],
                num(rec["oldbalanceOrg"]),
                num(rec["newbalanceOrig"]),
                int(num(rec["isFraud"])),
            )
    return good, bad


def test_csv_header_order_and_files(spark, tmp_path):
    # Made-up export file with its columns in another order and dirty lines.
    d = tmp_path / "exports"
    d.mkdir()
    (d / "a.csv").write_text(
        'isFraud,amount,step,type,nameOrig,oldbalanceOrg,newbalanceOrig\r\n'
        '1,"9,000.50",3,TRANSFER,C1,1,0\r\n'
        '0,12.5,4," CASH_IN ",C2,,\r\n'
        '\r\n'
        'isFraud,amount,step,type,nameOrig,oldbalanceOrg,newbalanceOrig\r\n'
        '0,n/a,4,DEBIT,C3,1,1\r\n'
        '0,1,2\n'
    )
    lines = csv_lines.read_export_lines(spark, str(d))
    got = {r.line_no: r for r in csv_lines.loaded_payments(lines).collect()}
    assert set(got) == {3}
    assert got[3].type == " CASH_IN " and got[3].amount == 12.5 and got[3].old_balance is None
    q = {r.line_no: r.reason for r in csv_lines.quarantined_lines(lines).collect()}
    assert q == {2: "bad_number", 5: "header", 6: "bad_number", 7: "field_count"}


WAREHOUSE_CASES = [
    ("warehouse_gold_load_job", "GOLD_ROW_COUNTS"),
    ("warehouse_staged_load_job", "GOLD_ROW_COUNTS"),
]
