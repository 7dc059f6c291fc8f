import math

import pytest

from paylake import schemas
from paylake.jobs import analytics
from paylake.operators import validation
from tests.conftest import assert_same, duck

CASES = [
    ("customer_payment_profile_job", "CUSTOMER_PAYMENT_PROFILE_SQL", False),
    ("top_fraud_customers_job", "TOP_FRAUD_CUSTOMERS_SQL", True),
    ("heavy_hitter_customers_job", "HEAVY_HITTER_CUSTOMERS_SQL", True),
    ("account_activity_job", "ACCOUNT_ACTIVITY_SQL", False),
    ("orphan_transactions_job", "ORPHAN_TRANSACTIONS_SQL", False),
    ("monthly_spend_by_description_job", "MONTHLY_SPEND_BY_DESCRIPTION_SQL", False),
    ("balance_mismatch_payments_job", "BALANCE_MISMATCH_PAYMENTS_SQL", False),
    ("payment_duplicates_job", "PAYMENT_DUPLICATES_SQL", False),
    ("payment_validation_job", "PAYMENT_VALIDATION_SQL", False),
    ("account_validation_job", "ACCOUNT_VALIDATION_SQL", False),
    ("fraud_rule_vs_label_job", "FRAUD_RULE_VS_LABEL_SQL", False),
    ("customer_velocity_job", "CUSTOMER_VELOCITY_SQL", False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_sql(spark, request, which, job, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    df = getattr(analytics, job)(spark, tables_dir)
    assert_same(df, duck(tables_dir), getattr(analytics, sql), ordered)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_distinct_within_bound(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r.type: r.customers_estimate for r in analytics.approx_distinct_customers_by_type_job(spark, tables_dir).collect()}
    exact = dict(duck(tables_dir).execute("SELECT type, count(DISTINCT customer_id) FROM payments GROUP BY type").fetchall())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def _rank_ok(values, q, got, n):
    """got must be a member whose 1-based rank is within 1% of n of ceil(q n)."""
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_amount_quantiles_within_bound(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    con = duck(tables_dir)
    rows = con.execute(
        "SELECT type, amount FROM (SELECT DISTINCT payment_id, type, amount FROM payments) "
        "WHERE amount IS NOT NULL AND NOT isnan(amount)"
    ).fetchall()
    groups = {}
    for t, a in rows:
        groups.setdefault(t, []).append(a)
    out = analytics.amount_quantiles_by_type_job(spark, tables_dir).collect()
    assert {r.type for r in out} == set(groups)
    for r in out:
        vals = sorted(groups[r.type])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v, r.n)


def test_balance_quantiles_within_bound(spark, sf01):
    con = duck(sf01)
    groups = {}
    for t, b in con.execute("SELECT account_type, balance FROM accounts WHERE balance IS NOT NULL").fetchall():
        groups.setdefault(t, []).append(b)
    for r in analytics.account_balance_quantiles_job(spark, sf01).collect():
        vals = sorted(groups[r.account_type])
        assert r.n == len(vals)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, q, v, r.n)


def test_payment_duplicates_notices_disagreeing_copies(spark):
    rows = [
        (1, 1, "DEBIT", float("nan"), "C1", None, 1.0, 0),
        (1, 1, "DEBIT", float("nan"), "C1", None, 1.0, 0),
        (2, 1, "DEBIT", 5.0, "C1", 1.0, 1.0, 0),
        (2, 1, "DEBIT", 6.0, "C1", 1.0, 1.0, 0),
        (2, 1, "DEBIT", 6.0, "C1", 1.0, 1.0, 0),
        (3, 1, "DEBIT", 6.0, "C1", 1.0, 1.0, 0),
    ]
    df = spark.createDataFrame(rows, schemas.PAYMENTS)
    got = {r.payment_id: (r.copies, r.identical) for r in validation.payment_duplicates(df).collect()}
    assert got == {1: (2, True), 2: (3, False)}


def test_account_problems(spark):
    rows = [
        ("A1", "Ann", "checking", 1.0, "b", "c", "s"),
        ("A2", " Bo ", " Savings", None, "b", "c", "s"),
        ("A3", "Cy", "gold", 1.0, "b", "c", "s"),
        ("A4", "Di", None, 1.0, "b", "c", "s"),
    ]
    df = spark.createDataFrame(rows, schemas.ACCOUNTS)
    got = sorted((r.account_id, r.problem) for r in validation.account_problems(df).collect())
    assert got == [
        ("A2", "balance_missing"),
        ("A2", "name_padded"),
        ("A2", "type_nonstandard"),
        ("A3", "type_missing"),
        ("A4", "type_missing"),
    ]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_dashboard_ledger_hides_account_numbers(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    found = analytics.dashboard_ledger_job(spark, tables_dir)
    assert_same(found.drop("account_label"), duck(tables_dir), analytics.DASHBOARD_LEDGER_SQL)
    ledger = spark.read.parquet(f"{tables_dir}/bank_transactions.parquet").select("transaction_id", "account_id").distinct()
    pairs = {(r.account_id, r.account_label) for r in ledger.join(found, "transaction_id").collect()}
    assert len(pairs) == len({a for a, _ in pairs}) == len({label for _, label in pairs})
    again = analytics.dashboard_ledger_job(spark, tables_dir)
    assert found.select("account_label").distinct().exceptAll(again.select("account_label").distinct()).isEmpty()
