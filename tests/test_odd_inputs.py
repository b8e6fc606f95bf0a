"""Inputs that arrive now and then: unusual messages, very large numbers and tables without rows.

The log lines are made up for these tests.
"""

from __future__ import annotations

from datetime import datetime

from costlens.sources.audit import parse_audit_events, quarantined_audit_events, unreadable_events_by_day
from costlens.sources.flows import parse_flow_records
from costlens.streaming.ingest import ingest_audit_stream, ingested_audit_events

AT = datetime(2025, 1, 5, 10)
RAW = "event_id long, ts timestamp, ingested_at timestamp, log_stream string, message string"


def events(spark, *messages):
    return spark.createDataFrame([(k, AT, AT, "kube-apiserver-audit-1", m) for k, m in enumerate(messages)], RAW)


def test_audit_messages_are_judged_by_validity_not_shape(spark):
    raw = events(
        spark, '{"verb":"patch","requestObject":[{"op":"add"}]}', '{"verb":"get","user":{"username":"u","extra":{"sessionName":"plain"}}}',
        '\n{"verb":"create"}\r\n', '{"verb":"a"} {"verb":"b"}', '{"verb":"a"},{"verb":"b"}', '{"verb":', "[1]", "",
    )
    parsed = {r.event_id: (r.verb, r.username, r.session_name, r.pod_ip) for r in parse_audit_events(raw).collect()}
    assert parsed == {0: ("patch", None, None, None), 1: ("get", "u", None, None), 2: ("create", None, None, None)}
    assert {r.event_id for r in quarantined_audit_events(raw).collect()} == {3, 4, 5, 6, 7}


def test_audit_messages_are_one_strict_json_object(spark):
    readable = ["{}", '{"verb":"a","verb":"b"}', '{"verb":7}', '{"verb":{"x": [1]}}', '{"user":"u","verb":"c"}', '{"user":{"extra":{"sessionName":[]}}}']
    unreadable = ["{'verb':'a'}", '{"verb":"a"}],[{"verb":"b"}', '{"verb":"a"},"end":1,"message":{"verb":"b"}', '{"verb":"a"},"end":1} ', '{"verb":NaN}', '{"verb":01}', '{"verb":"a",}', None]
    raw = events(spark, *readable, *unreadable)
    assert {r.event_id: r.verb for r in parse_audit_events(raw).collect()} == {0: None, 1: "b", 2: "7", 3: '{"x":[1]}', 4: "c", 5: None}
    assert {r.event_id for r in quarantined_audit_events(raw).collect()} == set(range(6, 14))
    days = unreadable_events_by_day(raw.union(raw)).collect()
    assert [tuple(r) for r in days] == [("kube-apiserver-audit-1", AT.date(), 8, 14)]


def test_flow_bytes_up_to_the_largest_long(spark):
    sizes = {"1000000000000000000": 10**18, "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "-": None, "7": 7}
    raw = spark.createDataFrame([(AT, AT, "eni-1-accept", f"{s} a b c d OK i - - egress 1") for s in sizes], "ts timestamp, ingested_at timestamp, log_stream string, message string")
    assert sorted((r.bytes or 0) for r in parse_flow_records(raw).collect()) == sorted(v or 0 for v in sizes.values())


def test_audit_stream_goes_on_after_a_batch_of_bad_messages(spark, tmp_path):
    landing, table, bad, progress = (str(tmp_path / d) for d in ("landing", "table", "bad", "progress"))
    for message, n in (("not json", 0), ('{"verb":"create"}', 1)):
        events(spark, message).coalesce(1).write.mode("append").parquet(landing)
        ingest_audit_stream(spark, landing, table, bad, progress).awaitTermination()
        assert len(ingested_audit_events(spark, table).collect() if n else []) == n
