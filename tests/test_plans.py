"""Physical plans stay JVM-side, avoid nested-loop joins and prune scans.

Every stage of an attribution is checked as it is written, and so are the reports read from the
staged tables: together they are every plan a run executes.
"""

from __future__ import annotations

from costlens import catalog
from costlens.plans.attribution import Attribution
from costlens.plans.staging import Stager

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class RecordingStager(Stager):
    def __init__(self, spark):
        super().__init__(spark)
        self.plans: dict[str, str] = {}

    def stage(self, df, name, partition_by=None):
        self.plans[name] = plan_text(df)
        return super().stage(df, name, partition_by)


def test_every_stage_and_report_plan(spark, sf001):
    run = Attribution.from_dir(spark, sf001)
    run.stager = RecordingStager(spark)
    reports = {
        name: plan_text(getattr(run, name))
        for name in ("job_costs", "daily_costs", "reconcile", "issues", "project_report", "float_job_costs", "job_bytes", "nat_matches")
    }
    plans = {**run.stager.plans, **reports}
    assert {"events", "classified", "windows", "resource_jobs", "nat_matches", "job_bytes", "allocations", "ledger"} <= set(plans)
    assert [(name, b) for name, text in plans.items() for b in FORBIDDEN if b in text] == []


def test_audit_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(catalog.read_audit_events(spark, sf001))
    scan = next(line for line in text.splitlines() if "FileScan parquet" in line)
    assert "ingested_at" not in scan.split("ReadSchema")[1]


def test_flow_filter_reaches_scan(spark, sf001):
    df = catalog.read_flow_records(spark, sf001).filter("log_stream = 'eni-x-accept'")
    assert "EqualTo(log_stream,eni-x-accept)" in plan_text(df)


def test_cache_shares_are_streamed(spark, sf001):
    """Rows of lines times projects outgrow a task's memory, so no window may gather them."""
    assert "Window" not in plan_text(Attribution.from_dir(spark, sf001).cache_allocations)


def test_hours_of_a_window_carry_no_line_columns(spark, sf001):
    """Windows are repeated for every hour they touch; long resource ids would be shuffled as often."""
    run = Attribution.from_dir(spark, sf001)
    run.stager = RecordingStager(spark)
    run.job_bytes
    repeated = [line for line in run.stager.plans["job_bytes"].splitlines() if "Generate explode" in line]
    assert repeated and not [line for line in repeated if "resource_id" in line]


def test_pod_hours_are_not_joined_with_billing_lines_again(spark, sf001):
    """A resource id names its pod, and joins on such long ids shuffle much. Only billing lines are stored by route."""
    run = Attribution.from_dir(spark, sf001)
    run.stager = RecordingStager(spark)
    run.resource_jobs, run.pod_ips
    scans = [line for name in ("ci_ids", "resource_jobs", "pod_ips") for line in run.stager.plans[name].splitlines() if "FileScan" in line]
    assert scans and not [line for line in scans if "route" in line.partition("PartitionFilters: ")[2].partition("]")[0]]
