import datetime
import math
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])
TABLES = [
    "payments",
    "payment_csv_lines",
    "accounts",
    "bank_transactions",
    "payment_log",
    "landed_events",
    "policy_docs",
    "policy_questions",
    "payment_log_later",
    "policy_searches",
]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="paylake-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("paylake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01():
    return str(DATA_ROOT / "sf0.01")


@pytest.fixture(scope="session")
def sf001():
    return str(DATA_ROOT / "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return str(DATA_ROOT / "odd")


def duck(tables_dir):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    return v


def rows_of_spark(df, ordered=False):
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return rows if ordered else sorted(rows, key=repr)


def rows_of_duck(con, sql, ordered=False):
    rows = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    return rows if ordered else sorted(rows, key=repr)


def assert_same(df, con, sql, ordered=False):
    got = rows_of_spark(df, ordered)
    want = rows_of_duck(con, sql, ordered)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
