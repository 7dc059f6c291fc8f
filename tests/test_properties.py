import csv
import io
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paylake import schemas
from paylake.functions import fraud_flag_col
from paylake.operators.csv_lines import split_fields

TYPES = st.sampled_from(["TRANSFER", "CASH_OUT", "PAYMENT", "DEBIT", "CASH_IN", "transfer", " TRANSFER", None])
AMOUNTS = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.sampled_from([8000.0, 8000.01, 7999.99, 0.0, -1.0]),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
)
BALANCES = st.one_of(st.none(), st.just(float("nan")), st.just(0.0), st.floats(min_value=0, max_value=1e6, allow_nan=False))
LABELS = st.sampled_from([0, 1, None])


def _flag(type_, amount, new_balance, is_fraud):
    """The rule, stated in plain Python: label, or an emptied-balance large transfer."""
    def num(x):
        return None if x is None or (isinstance(x, float) and math.isnan(x)) else x

    a, nb = num(amount), num(new_balance)
    rule = type_ in ("TRANSFER", "CASH_OUT") and nb is not None and nb == 0 and a is not None and a > 8000
    return "Yes" if is_fraud == 1 or rule else "No"


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(TYPES, AMOUNTS, BALANCES, LABELS), min_size=1, max_size=200))
def test_fraud_flag_matches_plain_rule(spark, rows):
    data = [(i, 1, t, a, "C", 1.0, nb, lab) for i, (t, a, nb, lab) in enumerate(rows)]
    df = spark.createDataFrame(data, schemas.PAYMENTS)
    got = {r.payment_id: r.f for r in df.select("payment_id", fraud_flag_col().alias("f")).collect()}
    want = {i: _flag(t, a, nb, lab) for i, (t, a, nb, lab) in enumerate(rows)}
    assert got == want


FIELD = st.text(alphabet=st.sampled_from(list('ab ,"1.é')), max_size=8)


def _line(fields):
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=50))
def test_field_split_matches_python_csv(spark, records):
    lines = [_line(f) for f in records]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_fields(F.col("line")).alias("f")).collect()}
    want = {i: next(csv.reader([line])) if line else [""] for i, line in enumerate(lines)}
    assert got == want
