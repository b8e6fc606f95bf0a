"""Streaming aggregates over a few landed files, with a restart between two landings."""

from __future__ import annotations

import datetime as dt
import tempfile

from costlens.streaming import aggregates, ingest


def test_hourly_flow_bytes_survive_restart_and_late_rows(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    t = dt.datetime
    # Made-up flow log rows: the second landing holds a row two hours late, a NODATA line with
    # '-' bytes and a truncated line that must be quarantined.
    first = [
        (t(2025, 1, 1, 10, 5), t(2025, 1, 1, 10, 6), "eni-a-accept", "100 10.0.0.1 10.0.0.2 - - OK i-1 - - ingress 1"),
        (t(2025, 1, 1, 10, 50), t(2025, 1, 1, 10, 51), "eni-a-accept", "50 10.0.0.1 10.0.0.3 - - OK i-1 - - egress 1"),
    ]
    second = [
        (t(2025, 1, 1, 10, 20), t(2025, 1, 1, 12, 30), "eni-a-accept", "7 10.0.0.4 10.0.0.1 - - OK i-1 - - ingress 1"),
        (t(2025, 1, 1, 11, 0), t(2025, 1, 1, 12, 31), "eni-a-accept", "- - - - - NODATA - - - - -"),
        (t(2025, 1, 1, 11, 1), t(2025, 1, 1, 12, 32), "eni-a-accept", "12 10.0.0.1"),
    ]
    schema = ingest.FLOW_RAW_SCHEMA
    def start():
        return aggregates.hourly_flow_bytes_stream(
            spark, f"{base}/landing", f"{base}/table", f"{base}/checkpoint", files_per_batch=1
        )

    spark.createDataFrame(first, schema).write.parquet(f"{base}/landing/part-0")
    start().awaitTermination()
    spark.createDataFrame(second, schema).write.parquet(f"{base}/landing/part-1")
    start().awaitTermination()
    got = {(r["log_stream"], r["hour"]): (r["records"], r["bytes"]) for r in aggregates.hourly_flow_bytes(spark, f"{base}/table").collect()}
    assert got == {
        ("eni-a-accept", t(2025, 1, 1, 10)): (3, 157),
        ("eni-a-accept", t(2025, 1, 1, 11)): (1, 0),
    }


def test_events_of_a_date_are_written_together(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    # Made-up audit events of two dates.
    rows = [
        (n, dt.datetime(2025, 1, 1 + n % 2, 10), dt.datetime(2025, 1, 3), "kube-apiserver-audit-a", '{"verb": "create"}')
        for n in range(200)
    ]
    spark.createDataFrame(rows, ingest.AUDIT_RAW_SCHEMA).write.parquet(f"{base}/landing/part-0")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        ingest.ingest_audit_stream(spark, f"{base}/landing", f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint").awaitTermination()
    finally:
        spark.conf.unset(merging)
    written = spark.read.parquet(f"{base}/table")
    assert written.count() == 200
    assert len(written.inputFiles()) == 2
