"""One attribution run over one set of input tables, as a single lazy Spark plan.

Each stage is built once per ``Attribution`` and shared by every report that needs it, so a
report is a short chain of ``groupBy``/``join`` over the same intermediates. The driver only plans;
all it collects is one time span per billing month, which bounds the log scans.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import AttributionConfig
from costlens.functions.timeutil import within_spans
from costlens.operators import allocate as A
from costlens.operators import classify as C
from costlens.operators import reconcile as V
from costlens.operators import reports as R
from costlens.operators import resolve as J
from costlens.sources import audit, billing, cache, deliveries, flows, jobs, prior
from costlens.plans import cached as CA
from costlens.plans.staging import Stager
from costlens.sources.tables import InputTables


class Attribution:
    """Attribution of the current billing lines of ``periods`` (all periods when None)."""

    def __init__(
        self,
        tables: InputTables,
        cfg: AttributionConfig | None = None,
        periods: list[str] | None = None,
        stage: bool = True,
        events_table: str | None = None,
    ):
        self.tables = tables
        self.cfg = cfg or AttributionConfig()
        self.periods = periods
        self.stager = Stager(tables.spark, enabled=stage)
        # The folder in which the ingestion stream keeps parsed audit events. It replaces parsing
        # the raw log in every run.
        self.events_table = events_table

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, cfg: AttributionConfig | None = None, **kw) -> "Attribution":
        return cls(InputTables(spark, data_dir), cfg, **kw)

    def variant(self, **changes) -> "Attribution":
        """Same inputs, different configuration (for variant allocations)."""
        return Attribution(self.tables, replace(self.cfg, **changes), self.periods, self.stager.enabled, self.events_table)

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        return self.stager.stage(df, name)

    # ---- sources -------------------------------------------------------------------------
    @cached_property
    def latest(self) -> DataFrame:
        latest = deliveries.latest_delivery(self.tables.deliveries)
        if self.periods is not None:
            latest = latest.filter(F.col("period").isin(*self.periods))
        return latest

    @cached_property
    def lines(self) -> DataFrame:
        return billing.read_billing_lines(self.tables.cur_lines, self.latest)

    @cached_property
    def quarantine(self) -> DataFrame:
        return billing.quarantined_lines(self.tables.cur_lines, self.latest)

    @cached_property
    def events(self) -> DataFrame:
        if self.events_table is not None:
            ingested = audit.read_ingested_events(self.tables.spark, self.events_table, self.log_spans)
            return self._stage(audit.resolution_events(ingested), "events")
        searched = self.tables.audit_events.filter(within_spans(F.col("ts"), self.log_spans))
        # Copies of an event are identical, so keeping only the searched kinds before removing
        # copies gives the same rows and shuffles fewer.
        parsed = audit.parse_audit_events(searched, dedupe=False)
        return self._stage(audit.resolution_events(parsed).dropDuplicates(["event_id"]), "events")

    @cached_property
    def flows(self) -> DataFrame:
        searched = self.tables.flow_records.filter(within_spans(F.col("ts"), self.log_spans))
        return flows.gateway_flows(searched, self.tables.nat_gateways)

    @cached_property
    def current_jobs(self) -> DataFrame:
        return self._stage(jobs.current_ci_jobs(self.tables.ci_jobs), "current_jobs")

    @cached_property
    def inventory(self) -> DataFrame:
        return cache.read_cache_inventory(self.tables.cache_objects)

    @cached_property
    def prior_costs(self) -> DataFrame:
        return prior.read_project_costs(self.tables.prior_project_costs)

    @cached_property
    def saved_lookups(self) -> DataFrame:
        return CA.saved_answers(self.tables.lookup_cache)

    # ---- classification ------------------------------------------------------------------
    @cached_property
    def classified(self) -> DataFrame:
        return self.stager.stage(C.classify(self.lines, self.cfg), "classified", ["period", "route"])

    # ---- resolution ----------------------------------------------------------------------
    @cached_property
    def windows(self) -> DataFrame:
        return self._stage(J.lookup_windows(self.classified, self.tables.log_groups, self.cfg), "windows")

    @cached_property
    def log_spans(self) -> list[tuple[int, int]]:
        """First and last moment that each period's log searches reach, in microseconds: a row per billing month."""
        spans = self.windows.groupBy("period").agg(
            F.min(F.unix_micros("window_start")).alias("first"), F.max(F.unix_micros("window_end")).alias("last")
        )
        return sorted((r["first"], r["last"]) for r in spans.collect())

    @cached_property
    def hostnames(self) -> DataFrame:
        found = J.resolve_hostnames(self.windows, self.events)
        if self.cfg.use_lookup_cache:
            found = CA.prefer_saved_hostnames(found, self.saved_lookups)
        return self._stage(found, "hostnames")

    @cached_property
    def runner_candidates(self) -> DataFrame:
        found = J.runner_candidates(self.hostnames, self.events)
        if self.cfg.use_lookup_cache:
            found = CA.prefer_saved_runners(found, self.hostnames, self.saved_lookups)
        return self._stage(found, "runner_candidates")

    @cached_property
    def runners(self) -> DataFrame:
        return J.resolve_runners(self.runner_candidates)

    @cached_property
    def label_targets(self) -> DataFrame:
        return J.label_targets(self.runners, self.windows)

    @cached_property
    def ci_ids(self) -> DataFrame:
        found = J.resolve_ci_ids(self.label_targets, self.events)
        if self.cfg.use_lookup_cache:
            found = CA.prefer_saved_ids(found, self.saved_lookups)
        return self._stage(found, "ci_ids")

    @cached_property
    def resource_jobs(self) -> DataFrame:
        return self._stage(J.resource_jobs(self.runners, self.ci_ids, self.windows, self.cfg), "resource_jobs")

    @cached_property
    def times(self) -> DataFrame:
        return A.job_times(self.current_jobs, self.cfg)

    @cached_property
    def shared_jobs(self) -> DataFrame:
        """Jobs of elastic machine hours that have two or more jobs."""
        inst = self.classified.filter(F.col("route") == "instance").select(*J.HOUR_KEYS).distinct()
        multi = (
            self.resource_jobs.join(inst, J.HOUR_KEYS, "left_semi")
            .groupBy(*J.HOUR_KEYS)
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= 2)
            .drop("_n")
        )
        return self.resource_jobs.join(multi, J.HOUR_KEYS, "left_semi")

    @cached_property
    def job_times_attached(self) -> DataFrame:
        keys = self.shared_jobs.select("project_id", "job_id").distinct()
        return J.attach_job_times(keys, self.current_jobs, self.cfg)

    @cached_property
    def job_overlaps(self) -> DataFrame:
        inst = self.classified.filter(F.col("route") == "instance").select(*J.LINE_HOUR).distinct()
        rows = self.shared_jobs.join(inst, J.HOUR_KEYS).join(
            self.times, ["job_id", "project_id"], "left"
        )
        return rows.select(
            "resource_id",
            "usage_start",
            "usage_end",
            "job_rank",
            "job_id",
            J.overlap_us(F.col("usage_start"), F.col("usage_end"), F.col("_js"), F.col("_je")).alias("overlap_us"),
        )

    @cached_property
    def pod_ips(self) -> DataFrame:
        found = J.resolve_pod_ips(self.windows, self.events, self.cfg)
        if self.cfg.use_lookup_cache:
            found = CA.prefer_saved_pod_ips(found, self.saved_lookups)
        return self._stage(found, "pod_ips")

    # ---- allocation ----------------------------------------------------------------------
    @cached_property
    def instance_allocations(self) -> DataFrame:
        return A.allocate_instances(self.classified, self.resource_jobs, self.times)

    @cached_property
    def triaged_volumes(self) -> DataFrame:
        return A.triage_volumes(self.classified)

    @cached_property
    def volume_allocations(self) -> DataFrame:
        return A.allocate_volumes(self.triaged_volumes, self.classified, self.resource_jobs, self.times, self.cfg)

    @cached_property
    def net_triaged(self) -> DataFrame:
        return A.network_triage(self.classified, self.cfg)

    @cached_property
    def network_allocations(self) -> DataFrame:
        return A.allocate_node_network(self.net_triaged, self.classified, self.resource_jobs, self.times)

    @cached_property
    def float_job_costs(self) -> DataFrame:
        located = [
            A.instance_lines(self.classified),
            A.locate_volumes(self.triaged_volumes, self.classified, self.cfg),
            A.locate_network(self.net_triaged, self.classified),
        ]
        return A.float_job_costs(located, self.resource_jobs, self.times, self.pod_allocations, self.pools, self.job_bytes)

    @cached_property
    def pod_allocations(self) -> DataFrame:
        return A.allocate_pods(self.classified, self.resource_jobs)

    @cached_property
    def pools(self) -> DataFrame:
        return A.nat_hourly_pool(self.classified)

    @cached_property
    def transfer_lines(self) -> DataFrame:
        return self._stage(A.transfer_lines(self.classified, self.pod_ips, self.windows, self.cfg), "transfer_lines")

    @cached_property
    def nat_matches(self) -> DataFrame:
        return self._stage(
            J.match_nat_flows(self.transfer_lines, self.pools, self.tables.nat_gateways, self.flows, self.cfg), "nat_matches"
        )

    @cached_property
    def job_bytes(self) -> DataFrame:
        line_bytes = J.line_flow_bytes(self.transfer_lines, self.pools, self.tables.nat_gateways, self.flows, self.cfg)
        return self._stage(A.job_network_bytes(line_bytes, self.resource_jobs), "job_bytes")

    @cached_property
    def nat_allocations(self) -> DataFrame:
        return A.allocate_nat(self.pools, self.job_bytes, self.cfg)

    @cached_property
    def cache_allocations(self) -> DataFrame:
        return A.allocate_cache(self.classified, self.inventory, self.cfg)

    @cached_property
    def allocator_rows(self) -> DataFrame:
        parts = [
            self.instance_allocations,
            self.volume_allocations,
            self.network_allocations,
            self.pod_allocations,
            self.nat_allocations,
            self.cache_allocations,
        ]
        out = parts[0].select(*A.ALLOCATION_COLUMNS)
        for p in parts[1:]:
            out = out.unionByName(p.select(*A.ALLOCATION_COLUMNS))
        return self._stage(out, "allocations")

    @cached_property
    def settled_lines(self) -> DataFrame:
        """Ledger rows of lines that no allocator splits."""
        return self._stage(A.cost_ledger(self.classified, self.triaged_volumes, self.net_triaged, []), "ledger")

    @cached_property
    def ledger(self) -> DataFrame:
        # Allocated rows, by far the most, are read where they were written and not copied into a stage of their own.
        return self.settled_lines.unionByName(self.allocator_rows)

    # ---- reports -------------------------------------------------------------------------
    @cached_property
    def job_costs(self) -> DataFrame:
        return R.job_costs(self.ledger)

    @cached_property
    def daily_costs(self) -> DataFrame:
        return R.daily_costs(self.ledger)

    @cached_property
    def project_report(self) -> DataFrame:
        return R.project_report(self.job_costs, self.ledger)

    @cached_property
    def project_period_costs(self) -> DataFrame:
        return R.project_period_costs(self.ledger)

    @cached_property
    def unconsumed(self) -> DataFrame:
        return V.unconsumed_lines(self.classified, self.ledger)

    @cached_property
    def reconcile(self) -> DataFrame:
        return V.reconcile(self.classified, self.ledger, self.allocator_rows)

    @cached_property
    def issues(self) -> DataFrame:
        return V.attribution_issues(
            self.classified,
            self.hostnames,
            self.runner_candidates,
            self.runners,
            self.ci_ids,
            self.windows,
            self.pod_ips,
            self.pools,
            self.net_triaged,
            self.pod_allocations,
            self.unconsumed,
        )
