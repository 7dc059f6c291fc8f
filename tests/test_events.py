import pytest

from paylake import schemas
from paylake.operators import events

CASES = [
    ("event_replay_job", "EVENT_REPLAY_SQL", False),
    ("event_dedupe_job", "EVENT_DEDUPE_SQL", False),
    ("event_quarantine_job", "EVENT_QUARANTINE_SQL", False),
    ("event_ingest_counts_job", "EVENT_INGEST_COUNTS_SQL", False),
    ("event_lateness_job", "EVENT_LATENESS_SQL", False),
    ("landed_event_dedupe_job", "LANDED_EVENT_DEDUPE_SQL", False),
    ("stream_volume_job", "STREAM_VOLUME_SQL", True),
    ("event_silver_merge_job", "EVENT_SILVER_MERGE_SQL", False),
    ("event_publish_job", "EVENT_PUBLISH_SQL", False),
]


def test_validity_and_reasons(spark):
    import datetime as dt

    ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up log records covering each validity case.
    rows = [
        (1, "s", "C1", ts, '{"event_id": "a", "event_ts": "2026-01-01T00:00:00Z", "amount": 1.5}'),
        (2, "s", "C1", ts, '{"event_id": "a", "event_ts": "2026-01-01T00:00:00Z", "amount": 1.5}'),
        (3, "s", "C1", ts, '{"event_ts": "2026-01-01T00:00:00Z"}'),
        (4, "s", "C1", ts, '{"event_id": null}'),
        (5, "s", "C1", ts, '{"event_id": ""}'),
        (6, "s", "C1", ts, '{"event_id": "b", "event_ts": "2026-01-0'),
        (7, "s", "C1", ts, "[1, 2]"),
        (8, "s", "C1", ts, '{"event_id": "c", "channel": "web"}'),
    ]
    decoded = events.decode_log(spark.createDataFrame(rows, schemas.PAYMENT_LOG))
    q = {r.seq_no: r.reason for r in events.quarantine(decoded).collect()}
    assert q == {3: "missing_event_id", 4: "missing_event_id", 5: "missing_event_id", 6: "invalid_json", 7: "invalid_json"}
    d = {r.event_id: (r.seq_no, r.deliveries) for r in events.first_deliveries(decoded).collect()}
    assert d == {"a": (1, 2), "c": (8, 1)}
    counts = events.ingest_counts(decoded).collect()[0]
    assert (counts.records, counts.invalid, counts.duplicates, counts.landed) == (8, 5, 1, 2)


def test_routes_direct_log_and_skip(spark, sf01, tmp_path):
    from paylake.plans.event_routing import Route, route_events
    from paylake.streaming.jobs import IngestPaths

    ev = spark.read.parquet(f"{sf01}/landed_events.parquet").select(*events.EVENT_FIELDS)
    n, distinct = ev.count(), ev.select("event_id").distinct().count()
    direct = route_events(spark, ev, Route(landing_dir=str(tmp_path / "direct"))).collect()[0]
    assert (direct.events, direct.log_puts, direct.landed_direct, direct.route) == (n, 0, n, "direct")
    skipped = route_events(spark, ev, Route()).collect()[0]
    assert (skipped.events, skipped.landed_direct, skipped.route) == (n, 0, "skipped")
    paths = IngestPaths(str(tmp_path / "land"), str(tmp_path / "audit"), str(tmp_path / "ck"))
    route = Route(log_dir=str(tmp_path / "log"), ingest=paths)
    first = route_events(spark, ev, route).collect()[0]
    assert (first.log_puts, first.landed_from_log) == (n, distinct)
    # Sending the same events again appends them to the log, but nothing lands twice.
    second = route_events(spark, ev, route).collect()[0]
    assert (second.log_puts, second.landed_from_log) == (n, distinct)
    seqs = [r.seq_no for r in spark.read.parquet(str(tmp_path / "log")).collect()]
    assert len(seqs) == len(set(seqs)) == 2 * n


def test_policy_folder_reader(spark, tmp_path):
    from paylake.operators.retrieval import ingest_docs
    from paylake.sources.docs import read_policy_folder

    # Made-up policy files.
    (tmp_path / "wire_transfers.md").write_text("\n  Wire review steps.\n\n")
    (tmp_path / "notes.txt").write_text("not a policy")
    (tmp_path / "upper.MD").write_text("skipped")
    rows = ingest_docs(read_policy_folder(spark, str(tmp_path))).collect()
    assert [(r.file, r.title, r.text) for r in rows] == [("wire_transfers.md", "wire transfers", "Wire review steps.")]
