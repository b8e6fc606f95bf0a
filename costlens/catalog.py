"""Named queries: each takes ``(spark, data_dir)`` and returns the result as a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``. Column lists are the published shape of
each result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import AttributionConfig
from costlens.operators import allocate as A
from costlens.operators import classify as C
from costlens.operators import reconcile as V
from costlens.operators import reports as R
from costlens.plans import incremental as INC
from costlens.plans import publish as PUB
from costlens.plans.attribution import Attribution
from costlens.plans.staging import checkpoint_root
from costlens.sources import audit, billing, cache, deliveries, flows, jobs, prior
from costlens.sources import landing as LAND
from costlens.sources.tables import InputTables

ALLOC_OUT = ["period", "line_item_id", "resource_id", "usage_start", "bucket", "cost_key", "project_id", "pipeline_id", "job_id", "amount"]


_RUNS: dict[tuple, Attribution] = {}


def _run(spark: SparkSession, data_dir: str, **cfg) -> Attribution:
    """The attribution of ``data_dir`` for this Spark application, built once and shared.

    Its stages are written once under the checkpoint folder, so every query over the same
    tables in the same application reads them instead of recomputing the resolution chain.
    """
    key = (spark.sparkContext.applicationId, data_dir, tuple(sorted(cfg.items())))
    if key not in _RUNS:
        _RUNS[key] = Attribution.from_dir(spark, data_dir, AttributionConfig(**cfg) if cfg else None)
    return _RUNS[key]


# ---- sources ---------------------------------------------------------------------------------
def latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.latest_delivery(InputTables(spark, data_dir).deliveries)


def read_billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed current lines, written partitioned by period beside a quarantine of unreadable costs."""
    t = InputTables(spark, data_dir)
    latest = deliveries.latest_delivery(t.deliveries)
    return LAND.write_current_lines(spark, t.table("cur_lines"), latest, _output_root(spark, "lines"))


def quarantined_billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines whose cost text cannot be read, with the raw text, kept out of every total."""
    t = InputTables(spark, data_dir)
    return billing.quarantined_lines(t.table("cur_lines"), deliveries.latest_delivery(t.deliveries)).select(
        *billing.QUARANTINE_COLUMNS
    )


def billing_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    t = InputTables(spark, data_dir)
    return billing.billing_line_quality(t.table("cur_lines"), deliveries.latest_delivery(t.deliveries))


def duplicate_billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.duplicate_billing_lines(_run(spark, data_dir).lines)


def read_audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed audit events, written beside a quarantine of unparseable messages."""
    return LAND.write_audit_events(spark, InputTables(spark, data_dir).audit_events, _output_root(spark, "events"))


def quarantined_audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many audit messages of each log stream and day cannot be read, where there are any."""
    return audit.unreadable_events_by_day(InputTables(spark, data_dir).audit_events)


def read_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flow records, written beside a quarantine of malformed lines."""
    return LAND.write_flow_records(spark, InputTables(spark, data_dir).flow_records, _output_root(spark, "flows"))


def read_cache_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache objects with their project; keys too short to name one are written to a report."""
    return LAND.write_cache_inventory(spark, InputTables(spark, data_dir).cache_objects, _output_root(spark, "cache"))


def read_project_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prior.read_project_costs(InputTables(spark, data_dir).prior_project_costs)


def upsert_ci_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fetched CI job records upserted into a current job table (a new table here)."""
    return LAND.upsert_job_table(spark, InputTables(spark, data_dir).ci_jobs, _output_root(spark, "ci-jobs"))


# ---- classification --------------------------------------------------------------------------
def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.classify_lines(_run(spark, data_dir).classified)


def classify_compute(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.classify_compute(_run(spark, data_dir).classified)


def classify_pods(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.classify_pods(_run(spark, data_dir).classified)


def classify_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.classify_storage(_run(spark, data_dir).classified)


def enrich_resource_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.enrich_resource_ids(_run(spark, data_dir).lines)


def label_cost_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.label_cost_keys(_run(spark, data_dir).classified)


def node_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return C.node_inventory(run.classified, run.cfg)


def product_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.product_daily_spend(_run(spark, data_dir).lines)


def non_usage_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.non_usage_charges(_run(spark, data_dir).lines)


def restated_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = InputTables(spark, data_dir)
    return billing.restated_costs(t.table("cur_lines"), deliveries.latest_delivery(t.deliveries))


def route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.route_totals(_run(spark, data_dir).classified)


# ---- resolution ------------------------------------------------------------------------------
def lookup_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).windows.select(
        "resource_id", "usage_start", "usage_end", "window_start", "window_end", "clamped_start", "expired"
    ).dropDuplicates(["resource_id", "usage_start", "usage_end"])


def resolve_hostnames(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).hostnames.select("resource_id", "usage_start", "usage_end", "hostname").distinct()


def resolve_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).runners.select(
        "resource_id", "usage_start", "hostname", "runner_name", "runner_project_id", "first_seen", F.col("runner_rank").cast("int")
    ).distinct()


def resolve_ci_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).ci_ids.select("pod_name", "window_start", "window_end", "pipeline_id", "job_id").distinct()


def resource_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).resource_jobs.select(
        "resource_id", "usage_start", F.col("job_rank").cast("int"), "project_id", "pipeline_id", "job_id"
    ).distinct()


def runner_skip_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, runner_policy="skip").resource_jobs.select(
        "resource_id", "usage_start", F.col("job_rank").cast("int"), "project_id", "pipeline_id", "job_id"
    ).distinct()


def attach_job_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).job_times_attached.select("project_id", "job_id", "started_at", "finished_at", "found")


def job_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).job_overlaps.select(
        "resource_id", "usage_start", "usage_end", F.col("job_rank").cast("int"), "job_id", "overlap_us"
    ).distinct()


def resolve_pod_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).pod_ips.select("pod_name", "window_start", "window_end", "pod_ip").distinct()


def match_nat_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).nat_matches.select(
        "period", "line_item_id", "usage_start", "pod_name", "pod_ip", "flow_ts", "bytes"
    )


def triage_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).triaged_volumes.select(
        "period", "line_item_id", "resource_id", "usage_start", "name_tag", "instance_tag", "cost", "outcome"
    )


def base_node_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return _network(spark, data_dir, "base_node")


def orphan_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return _network(spark, data_dir, "orphan")


def _network(spark: SparkSession, data_dir: str, outcome: str) -> DataFrame:
    return (
        _run(spark, data_dir)
        .net_triaged.filter(F.col("outcome") == outcome)
        .select("period", "line_item_id", "resource_id", "usage_start", "cost", F.col("default_key").alias("cost_key"))
    )


# ---- allocation ------------------------------------------------------------------------------
def allocate_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return A.allocate_by_time(run.classified, run.resource_jobs, run.times).select(
        "period", "line_item_id", "resource_id", "usage_start", F.col("job_rank").cast("int"),
        "project_id", "pipeline_id", "job_id", "share",
    )


def allocate_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).instance_allocations.select(*ALLOC_OUT)


def allocate_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).volume_allocations.select(*ALLOC_OUT)


def volume_nearest_hour_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, volume_hour="nearest").volume_allocations.select(*ALLOC_OUT)


def allocate_node_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).network_allocations.select(*ALLOC_OUT)


def allocate_pods(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).pod_allocations.select(*ALLOC_OUT)


def nat_hourly_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).pools.select(
        "period", "usage_start", "pool_cost", "nat_id", "gateways", "extra_gateways", "lines"
    )


def job_network_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = _run(spark, data_dir).job_bytes.groupBy("usage_start", "project_id", "pipeline_id", "job_id")
    return hours.agg(F.sum("bytes").cast("bigint").alias("bytes"))


def allocate_nat(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).nat_allocations.select(
        "period", "usage_start", "bucket", "cost_key", "project_id", "pipeline_id", "job_id", "amount"
    )


def project_cache_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.project_cache_usage(_run(spark, data_dir).inventory)


def allocate_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).cache_allocations.select(
        "period", "line_item_id", "usage_start", "bucket", "cost_key", "project_id", "amount"
    )


def cost_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).ledger.select(
        "period", "usage_start", "route", "bucket", "cost_key", "project_id", "pipeline_id", "job_id", "amount"
    )


# ---- reports ---------------------------------------------------------------------------------
def job_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).job_costs


def job_cost_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's cost by where it comes from: machines, volumes, machine network, pods and gateway traffic."""
    return R.job_cost_sources(_run(spark, data_dir).ledger)


def job_outcome_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each project spends on jobs that failed or were cancelled, beside those that succeeded."""
    run = _run(spark, data_dir)
    return R.job_outcome_costs(run.job_costs, run.current_jobs)


def daily_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).daily_costs


def cost_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return R.cost_totals(run.daily_costs, run.ledger)


def project_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).project_report


def project_period_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).project_period_costs


def ci_run_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ci_run_costs(_run(spark, data_dir).job_costs)


def daily_project_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_project_costs(_run(spark, data_dir).ledger)


def top_jobs_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_jobs_by_cost(_run(spark, data_dir).job_costs, 10)


def idle_machine_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.idle_machine_cost(_run(spark, data_dir).instance_allocations)


def machine_busy_share(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return R.machine_busy_share(run.classified, run.resource_jobs, run.times)


def job_cost_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return R.job_cost_per_minute(run.job_costs, run.current_jobs)


def project_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.project_month_change(_run(spark, data_dir).project_period_costs)


def nat_traffic_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.nat_traffic_by_project(_run(spark, data_dir).job_bytes)


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).reconcile


def unconsumed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).unconsumed.select(
        "period", "line_item_id", "product_code", "usage_type", "resource_id", "usage_start", "cost", "route"
    )


def attribution_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).issues


def approx_distinct_addresses_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_addresses_daily(flows.parse_flow_records(InputTables(spark, data_dir).flow_records))


def approx_job_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_job_cost_quantiles(_run(spark, data_dir).job_costs)


def heavy_flow_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = InputTables(spark, data_dir)
    return R.heavy_flow_addresses(flows.gateway_flows(t.flow_records, t.nat_gateways))


def unlabelled_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return R.unlabelled_runners(run.runners, run.ci_ids, run.classified, run.windows)


def float_faithful_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).float_job_costs


# ---- incremental runs and publication -------------------------------------------------------
def _output_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for published output under the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/costlens-{name}-{uuid.uuid4().hex}"


def _stale(spark: SparkSession, data_dir: str) -> DataFrame:
    t = InputTables(spark, data_dir)
    return INC.stale_periods(t.deliveries, t.published_runs, INC.considered_periods(AttributionConfig().as_of))


def stale_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stale(spark, data_dir)


def job_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    changes = INC.job_cost_changes(run.job_costs, run.prior_costs, _stale(spark, data_dir))
    return LAND.write_by_period(spark, changes, _output_root(spark, "job-cost-changes"))


def cache_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    changes = INC.cache_cost_changes(run.project_report, run.prior_costs, _stale(spark, data_dir))
    return LAND.write_by_period(spark, changes, _output_root(spark, "cache-cost-changes"))


def merge_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    merged = INC.merge_resolutions(run.tables.lookup_cache, INC.run_lookups(run))
    return LAND.write_table(spark, merged, _output_root(spark, "lookup-cache"))


def monthly_cost_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return PUB.run_periods(spark, data_dir, _output_root(spark, "daily"))


def publish_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return PUB.published_periods(PUB.run_periods(spark, data_dir, _output_root(spark, "daily")))


def backfill_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return PUB.run_periods(spark, data_dir, _output_root(spark, "backfill"), backfill=True)


# ---- reference SQL ---------------------------------------------------------------------------
def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what each query returns, for the queries whose result SQL can state."""
    from costlens.operators import allocate as al
    from costlens.operators import classify as c
    from costlens.operators import reports as rp
    from costlens.plans import incremental as inc
    from costlens.operators import reconcile as v
    from costlens.operators import resolve as j
    from costlens.sources import audit as au
    from costlens.sources import billing as b
    from costlens.sources import cache as ca
    from costlens.sources import deliveries as d
    from costlens.sources import flows as fl
    from costlens.sources import jobs as jb
    from costlens.sources import prior as pr

    return {
        "latest_delivery": d.LATEST_DELIVERY_SQL,
        "read_billing_lines": b.CURRENT_LINES_SQL,
        "duplicate_billing_lines": b.DUPLICATE_BILLING_LINES_SQL,
        "quarantined_billing_lines": b.QUARANTINED_BILLING_LINES_SQL,
        "billing_line_quality": b.BILLING_LINE_QUALITY_SQL,
        "product_daily_spend": b.PRODUCT_DAILY_SPEND_SQL,
        "non_usage_charges": b.NON_USAGE_CHARGES_SQL,
        "restated_costs": b.RESTATED_COSTS_SQL,
        "enrich_resource_ids": c.RESOURCE_DETAILS_SQL,
        "classify_lines": c.CLASSIFY_LINES_SQL,
        "classify_compute": c.CLASSIFY_COMPUTE_SQL,
        "classify_pods": c.CLASSIFY_PODS_SQL,
        "classify_storage": c.CLASSIFY_STORAGE_SQL,
        "label_cost_keys": c.LABEL_COST_KEYS_SQL,
        "node_inventory": c.NODE_INVENTORY_SQL,
        "route_totals": v.ROUTE_TOTALS_SQL,
        "read_cache_inventory": ca.READ_CACHE_INVENTORY_SQL,
        "upsert_ci_jobs": jb.UPSERT_CI_JOBS_SQL,
        "read_project_costs": pr.READ_PROJECT_COSTS_SQL,
        "read_audit_events": au.READ_AUDIT_EVENTS_SQL,
        "quarantined_audit_events": au.QUARANTINED_AUDIT_EVENTS_SQL,
        "read_flow_records": fl.READ_FLOW_RECORDS_SQL,
        "lookup_windows": j.LOOKUP_WINDOWS_SQL,
        "resolve_hostnames": j.RESOLVE_HOSTNAMES_SQL,
        "resolve_runners": j.RESOLVE_RUNNERS_SQL,
        "resolve_ci_ids": j.RESOLVE_CI_IDS_SQL,
        "resolve_pod_ips": j.RESOLVE_POD_IPS_SQL,
        "resource_jobs": j.RESOURCE_JOBS_SQL,
        "triage_volumes": al.TRIAGE_VOLUMES_SQL,
        "base_node_network": al.BASE_NODE_NETWORK_SQL,
        "orphan_network": al.ORPHAN_NETWORK_SQL,
        "allocate_by_time": al.ALLOCATE_BY_TIME_SQL,
        "allocate_instances": al.ALLOCATE_INSTANCES_SQL,
        "allocate_volumes": al.ALLOCATE_VOLUMES_SQL,
        "allocate_node_network": al.ALLOCATE_NODE_NETWORK_SQL,
        "allocate_pods": al.ALLOCATE_PODS_SQL,
        "nat_hourly_pool": al.NAT_HOURLY_POOL_SQL,
        "match_nat_flows": al.MATCH_NAT_FLOWS_SQL,
        "job_network_bytes": al.JOB_NETWORK_BYTES_SQL,
        "allocate_nat": al.ALLOCATE_NAT_SQL,
        "project_cache_usage": al.PROJECT_CACHE_USAGE_SQL,
        "allocate_cache": al.ALLOCATE_CACHE_SQL,
        "cost_ledger": al.COST_LEDGER_SQL,
        "job_costs": rp.JOB_COSTS_SQL,
        "job_cost_sources": rp.JOB_COST_SOURCES_SQL,
        "job_outcome_costs": rp.JOB_OUTCOME_COSTS_SQL,
        "daily_costs": rp.DAILY_COSTS_SQL,
        "project_period_costs": rp.PROJECT_PERIOD_COSTS_SQL,
        "idle_machine_cost": rp.IDLE_MACHINE_COST_SQL,
        "ci_run_costs": rp.CI_RUN_COSTS_SQL,
        "daily_project_costs": rp.DAILY_PROJECT_COSTS_SQL,
        "top_jobs_by_cost": rp.TOP_JOBS_BY_COST_SQL,
        "cost_totals": rp.COST_TOTALS_SQL,
        "project_month_change": rp.PROJECT_MONTH_CHANGE_SQL,
        "reconcile": v.RECONCILE_SQL,
        "stale_periods": inc.STALE_PERIODS_SQL,
        "job_cost_changes": inc.JOB_COST_CHANGES_SQL,
        "cache_cost_changes": inc.CACHE_COST_CHANGES_SQL,
        "nat_traffic_by_project": rp.NAT_TRAFFIC_BY_PROJECT_SQL,
        "job_cost_per_minute": rp.JOB_COST_PER_MINUTE_SQL,
        "unconsumed_lines": rp.UNCONSUMED_LINES_SQL,
        "attach_job_times": rp.ATTACH_JOB_TIMES_SQL,
        "job_overlaps": rp.JOB_OVERLAPS_SQL,
        "runner_skip_unresolved": j.RUNNER_SKIP_UNRESOLVED_SQL,
        "machine_busy_share": rp.MACHINE_BUSY_SHARE_SQL,
        "project_report": rp.PROJECT_REPORT_SQL,
        "unlabelled_runners": rp.UNLABELLED_RUNNERS_SQL,
        "volume_nearest_hour_allocation": al.VOLUME_NEAREST_HOUR_ALLOCATION_SQL,
    }
