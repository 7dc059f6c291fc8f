import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paylake.jobs import streams
from paylake.schemas import PAYMENT_LOG
from paylake.streaming import heavy_hitters, jobs
from paylake.streaming.sources import log_stream
from tests.conftest import assert_same, duck

CASES = [
    ("event_stream_ingest_job", "EVENT_STREAM_INGEST_SQL"),
    ("stream_hourly_volume_job", "STREAM_HOURLY_VOLUME_SQL"),
    ("stream_customer_totals_job", "STREAM_CUSTOMER_TOTALS_SQL"),
    ("stream_fraud_alerts_job", "STREAM_FRAUD_ALERTS_SQL"),
    ("bronze_to_silver_stream_job", "BRONZE_TO_SILVER_STREAM_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(getattr(streams, job)(spark, tables_dir), duck(tables_dir), getattr(streams, sql))


def _split_log(src, dst, parts):
    """Write the log's rows, in seq_no order, as ``parts`` files; returns their paths."""
    t = pq.read_table(src).sort_by("seq_no")
    n = t.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = f"{dst}/part-{i:03d}.parquet"
        paths.append((p, t.slice(lo, hi - lo)))
    return paths


def test_ids_are_forgotten_beyond_the_horizon(spark, tmp_path):
    log_dir = str(tmp_path / "log")
    paths = jobs.IngestPaths(str(tmp_path / "landing"), str(tmp_path / "audit"), str(tmp_path / "ck"))
    states = []
    for day in range(12):
        # Events made up for the test: a new one a day, sent again the next day, and the first one once more at the end.
        names = [f"e{day}", f"e{max(day - 1, 0)}"] + ["e0"] * (day == 11)
        at = dt.datetime(2026, 1, 1 + day, 12)
        rows = [(day * 10 + i, "s", "k", at, f'{{"event_id": "{n}", "event_ts": "2020-01-01T00:00:00Z"}}') for i, n in enumerate(names)]
        spark.createDataFrame(rows, PAYMENT_LOG).coalesce(1).write.mode("append").parquet(log_dir)
        landing, audit = jobs.start_ingest(log_stream(spark, log_dir), paths, horizon="2 days")
        landing.awaitTermination()
        audit.awaitTermination()
        states.append(landing.lastProgress["stateOperators"][0]["numRowsTotal"])
    landed = sorted(r.event_id for r in jobs.landed_events(spark, paths).collect())
    assert landed == sorted([f"e{day}" for day in range(12)] + ["e0"])
    assert max(states) <= 5


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_heavy_hitters_within_bounds(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r.customer_id: r.events_estimate for r in streams.approx_top_customers_stream_job(spark, tables_dir).collect()}
    exact_sql = streams._UNIQUE_EVENTS + "SELECT customer_id, count(*) FROM ev GROUP BY customer_id"
    exact = dict(duck(tables_dir).execute(exact_sql).fetchall())
    n = sum(exact.values())
    for cust, cnt in exact.items():
        if cnt >= 0.01 * n:
            assert cust in got
        if cnt < 0.005 * n:
            assert cust not in got
    for cust, est in got.items():
        assert abs(est - exact[cust]) <= 0.001 * n


def test_misra_gries_merge_bound(spark):
    # Counts split over several batches; a small k forces decrements.
    batches = [
        [("a", 50), ("b", 30), ("c", 5), ("d", 5)],
        [("a", 20), ("e", 40), ("f", 1)],
        [("b", 10), ("g", 3), ("h", 3), ("i", 3)],
    ]
    k = 3
    summary = None
    truth = {}
    for b in batches:
        for cust, n in b:
            truth[cust] = truth.get(cust, 0) + n
        df = spark.createDataFrame(b, "customer_id string, n bigint")
        summary = heavy_hitters.merge_summary(summary, df, k)
    total = sum(truth.values())
    got = {r.customer_id: r.n for r in summary.collect()}
    assert len(got) <= k
    for cust, est in got.items():
        assert truth[cust] - total / (k + 1) <= est <= truth[cust]
    for cust, cnt in truth.items():
        if cnt > total / (k + 1):
            assert cust in got


def test_changelog_compaction_keeps_current_table(spark, sf01, tmp_path):
    from pyspark.sql.types import _parse_datatype_string

    from paylake.streaming import changelog

    log_dir = tmp_path / "log"
    log_dir.mkdir()
    files = _split_log(f"{sf01}/payment_log.parquet", str(log_dir), 4)
    out, ck = str(tmp_path / "totals"), str(tmp_path / "ck")
    schema = _parse_datatype_string(jobs.CUSTOMER_SCHEMA)
    for i, (p, t) in enumerate(files):
        pq.write_table(t, p)
        jobs.start_customer_totals(log_stream(spark, str(log_dir)), out, ck).awaitTermination()
        if i == 1:
            assert changelog.compact(spark, out, ["customer_id"], schema) is not None
    assert_same(jobs.customer_totals(spark, out), duck(sf01), streams.STREAM_CUSTOMER_TOTALS_SQL)


def test_readers_before_any_batch_are_empty(spark, tmp_path):
    from pyspark.sql.types import _parse_datatype_string

    from paylake.streaming import changelog

    missing = str(tmp_path / "never_written")
    totals = changelog.current(spark, missing, ["customer_id"], _parse_datatype_string(jobs.CUSTOMER_SCHEMA))
    assert totals.count() == 0 and totals.columns == ["customer_id", "events", "amount", "flagged", "last_event_ts"]
    assert changelog.compact(spark, missing, ["customer_id"], _parse_datatype_string(jobs.CUSTOMER_SCHEMA)) is None
    hh = heavy_hitters.report(spark, missing)
    assert hh.count() == 0 and hh.columns == ["customer_id", "events_estimate"]
    alerts = jobs.fraud_alerts(spark, missing)
    assert alerts.count() == 0 and alerts.columns == jobs.ALERT_COLUMNS


def test_an_alert_keeps_its_smallest_seq_no_in_any_order(spark, tmp_path):
    # Made-up deliveries of one event, the later record arriving first.
    out = str(tmp_path / "alerts")
    row = {"event_id": "e", "event_ts": "2026-01-01T00:00:00Z", "type": "TRANSFER", "amount": 1.0, "customer_id": "c", "fraud_flag": "Yes"}
    schema = "seq_no long, event_id string, event_ts string, type string, amount double, customer_id string, fraud_flag string"
    for batch_id, seq_no in enumerate((9, 2, 5)):
        batch = spark.createDataFrame([(seq_no, *row.values())], schema)
        jobs._alert_writer(out)(batch, batch_id)
    assert [(r.event_id, r.first_seq_no) for r in jobs.fraud_alerts(spark, out).collect()] == [("e", 2)]


def test_log_table_may_be_a_folder_of_files(spark, tmp_path):
    # Events made up for the test; e3 is delivered twice, in different files.
    schema = pa.schema([("seq_no", pa.int64()), ("shard_id", pa.string()), ("partition_key", pa.string()), ("arrival_ts", pa.timestamp("us", "UTC")), ("payload", pa.string())])
    arrived = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)
    (tmp_path / "payment_log.parquet").mkdir()
    for part, names in enumerate((["e1", "e2", "e3"], ["e3", "e4"])):
        events = [f'{{"event_id": "{e}", "event_ts": "2026-03-01T09:0{e[1]}:00Z", "type": "DEBIT", "amount": 5.0}}' for e in names]
        rows = [{"seq_no": 10 * part + i, "shard_id": "s", "partition_key": "k", "arrival_ts": arrived, "payload": e} for i, e in enumerate(events)]
        pq.write_table(pa.Table.from_pylist(rows, schema), str(tmp_path / "payment_log.parquet" / f"part-{part}.parquet"))
    assert sorted(r.event_id for r in streams.event_stream_ingest_job(spark, str(tmp_path)).collect()) == ["e1", "e2", "e3", "e4"]
    assert sum(r.events for r in streams.stream_hourly_volume_job(spark, str(tmp_path)).collect()) == 4
