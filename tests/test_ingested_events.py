"""A daily run on the ingested event table: the raw log is not needed, and only the run's dates are read."""

from __future__ import annotations

import os
import re

import pytest

from costlens import catalog
from costlens.plans.attribution import Attribution
from costlens.plans.publish import run_periods
from costlens.sources.audit import EVENT_COLUMNS
from costlens.sources.tables import InputTables
from costlens.streaming.ingest import ingest_audit_stream

JANUARY = "20250101-20250201"


@pytest.fixture(scope="module")
def ingested(spark, sf0001, tmp_path_factory):
    base = tmp_path_factory.mktemp("ingested")
    InputTables(spark, sf0001).audit_events.write.parquet(f"{base}/landing/first")
    stream = ingest_audit_stream(spark, f"{base}/landing", f"{base}/events", f"{base}/quarantine", f"{base}/checkpoint")
    stream.awaitTermination()
    return f"{base}/events"


def test_only_dates_of_the_run_are_read(spark, sf0001, ingested):
    run = Attribution.from_dir(spark, sf0001, periods=[JANUARY], stage=False, events_table=ingested)
    plan = run.events._jdf.queryExecution().executedPlan().toString()
    partitions = re.search(r"PartitionFilters: \[(.*?)\]", plan)[1]
    assert ">= 2025-01-04" in partitions and "<= 2025-01-31" in partitions
    assert "GreaterThanOrEqual(ts," in plan
    from_log = Attribution.from_dir(spark, sf0001, periods=[JANUARY], stage=False).events
    got, want = (sorted(map(repr, events.select(*EVENT_COLUMNS).collect())) for events in (run.events, from_log))
    assert got and got == want


def test_a_run_without_the_raw_log_publishes_the_same_totals(spark, sf0001, ingested, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in os.listdir(sf0001):
        if not name.startswith("audit_events"):
            os.symlink(os.path.join(sf0001, name), tables / name)
    row = run_periods(spark, str(tables), str(tmp_path / "out"), periods=[JANUARY], backfill=True, events_table=ingested).first()
    want = next(r for r in catalog.reconcile(spark, sf0001).collect() if r["period"] == JANUARY)
    assert row["published"]
    assert [row[c] for c in ("project_total", "base_total", "unallocated_total")] == [want[c] for c in ("project_total", "base_total", "unallocated_total")]
