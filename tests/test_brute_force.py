"""Queries without reference SQL, checked against brute-force Python over their collected inputs."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

from costlens import catalog

AS_OF = dt.datetime(2025, 2, 4, 10, 0)


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_project_report_nests_job_costs(spark, sf001):
    jobs = rows(catalog.job_costs(spark, sf001))
    report = {(r["period"], r["project_id"]): r for r in rows(catalog.project_report(spark, sf001))}
    nested = defaultdict(lambda: defaultdict(list))
    for j in jobs:
        nested[(j["period"], j["project_id"])][j["pipeline_id"]].append((j["job_id"], j["cost"]))
    for key, pipes in nested.items():
        got = [(p["pipeline_id"], [(x["job_id"], x["cost"]) for x in p["jobs"]]) for p in report[key]["pipelines"]]
        want = [(pid, sorted(js)) for pid, js in sorted(pipes.items(), key=lambda kv: (kv[0] is None, kv[0]))]
        assert got == want
    cache = [r for r in report.values() if r["pipelines"] is None]
    assert all(r["cache_cost"] is not None for r in cache)


def test_unconsumed_lines_explain_the_row_gap(spark, sf001):
    rec = {r["period"]: r for r in rows(catalog.reconcile(spark, sf001))}
    gaps = defaultdict(int)
    for u in rows(catalog.unconsumed_lines(spark, sf001)):
        gaps[u["period"]] += 1
    for period, r in rec.items():
        assert r["rows_read"] - r["rows_consumed"] == gaps[period]


def test_job_overlaps_and_busy_share(spark, sf001):
    jobs = {(r["project_id"], r["job_id"]): r for r in rows(catalog.attach_job_times(spark, sf001))}
    overlaps = rows(catalog.job_overlaps(spark, sf001))
    for o in overlaps:
        rj = [j for (p, jid), j in jobs.items() if jid == o["job_id"]]
        assert rj, o
        t = rj[0]
        if not t["found"] or t["started_at"] is None:
            assert o["overlap_us"] == 0
            continue
        s = max(o["usage_start"], t["started_at"])
        e = min(o["usage_end"], t["finished_at"])
        want = max(0, int((e - s) / dt.timedelta(microseconds=1)))
        assert o["overlap_us"] == want
    current = {r["job_id"]: r for r in rows(catalog.upsert_ci_jobs(spark, sf001))}
    rj = defaultdict(list)
    for r in rows(catalog.resource_jobs(spark, sf001)):
        rj[(r["resource_id"], r["usage_start"])].append(r)
    for b in rows(catalog.machine_busy_share(spark, sf001)):
        spans = []
        for j in rj[(b["resource_id"], b["usage_start"])]:
            c = current.get(j["job_id"])
            if c is None or c["project_id"] != j["project_id"] or c["started_at"] is None:
                continue
            s, e = max(c["started_at"], b["usage_start"]), min(c["finished_at"] or AS_OF, b["usage_end"])
            if e > s:
                spans.append((s, e))
        busy, reach = 0, None
        for s, e in sorted(spans):
            if reach is None or s > reach:
                busy += int((e - s) / dt.timedelta(microseconds=1))
                reach = e
            elif e > reach:
                busy += int((e - reach) / dt.timedelta(microseconds=1))
                reach = e
        assert b["busy_us"] == busy
        assert b["jobs"] == len(rj[(b["resource_id"], b["usage_start"])])


def test_runner_skip_unresolved(spark, sf001):
    runners = rows(catalog.resolve_runners(spark, sf001))
    windows = {(w["resource_id"], w["usage_start"]): w for w in rows(catalog.lookup_windows(spark, sf001))}
    ids = {(c["pod_name"], c["window_start"], c["window_end"]): c for c in rows(catalog.resolve_ci_ids(spark, sf001))}
    per_hour = defaultdict(list)
    for r in sorted(runners, key=lambda r: r["runner_rank"]):
        w = windows[(r["resource_id"], r["usage_start"])]
        c = ids.get((r["runner_name"], w["clamped_start"], w["window_end"]))
        if c and c["job_id"] is not None:
            key = (r["runner_project_id"], c["pipeline_id"], c["job_id"])
            if key not in per_hour[(r["resource_id"], r["usage_start"])]:
                per_hour[(r["resource_id"], r["usage_start"])].append(key)
    got = defaultdict(list)
    for r in sorted(rows(catalog.runner_skip_unresolved(spark, sf001)), key=lambda r: r["job_rank"]):
        got[(r["resource_id"], r["usage_start"])].append((r["project_id"], r["pipeline_id"], r["job_id"]))
    for hour, jobs in per_hour.items():
        assert got[hour] == jobs


def test_job_cost_per_minute(spark, sf001):
    current = {r["job_id"]: r for r in rows(catalog.upsert_ci_jobs(spark, sf001))}
    out = {(r["period"], r["project_id"], r["pipeline_id"], r["job_id"]): r for r in rows(catalog.job_cost_per_minute(spark, sf001))}
    n = 0
    for j in rows(catalog.job_costs(spark, sf001)):
        c = current.get(j["job_id"])
        ok = c and c["project_id"] == j["project_id"] and c["started_at"] and c["finished_at"] and c["finished_at"] > c["started_at"]
        key = (j["period"], j["project_id"], j["pipeline_id"], j["job_id"])
        assert (key in out) == bool(ok)
        if ok:
            minutes = (c["finished_at"] - c["started_at"]).total_seconds() / 60
            assert math.isclose(out[key]["minutes"], minutes)
            assert math.isclose(out[key]["cost_per_minute"], float(j["cost"]) / minutes, rel_tol=1e-9, abs_tol=1e-15)
            n += 1
    assert n > 0


def test_nat_traffic_by_project(spark, sf001):
    want = defaultdict(int)
    for r in rows(catalog.job_network_bytes(spark, sf001)):
        want[(r["usage_start"].date(), r["project_id"])] += r["bytes"]
    got = {(r["date"], r["project_id"]): r["bytes"] for r in rows(catalog.nat_traffic_by_project(spark, sf001))}
    assert got == dict(want)


def test_stale_periods_and_changes(spark, sf001):
    latest = {r["period"]: r["key"] for r in rows(catalog.latest_delivery(spark, sf001))}
    published = {r["period"]: r["key"] for r in rows(spark.read.parquet(f"{sf001}/published_runs.parquet"))}
    considered = ["20250101-20250201", "20250201-20250301"]
    want = {p for p in considered if p in latest and published.get(p) != latest[p]}
    stale = {r["period"] for r in rows(catalog.stale_periods(spark, sf001))}
    assert stale == want
    prior = {}
    for r in rows(catalog.read_project_costs(spark, sf001)):
        if r["job_id"] is not None:
            prior[(r["period"], r["project_id"], r["pipeline_id"], r["job_id"])] = r["job_cost"]
    expect = set()
    for j in rows(catalog.job_costs(spark, sf001)):
        key = (j["period"], j["project_id"], j["pipeline_id"], j["job_id"])
        if j["period"] in want and None not in key and (key not in prior or prior[key] != j["cost"]):
            expect.add(key)
    got = {(r["period"], r["repo_id"], r["pipeline_id"], r["job_id"]) for r in rows(catalog.job_cost_changes(spark, sf001))}
    assert got == expect
    for r in rows(catalog.cache_cost_changes(spark, sf001)):
        assert r["date"] == r["period"][:6] and r["period"] in want


def test_merge_resolutions_keeps_earliest_and_is_idempotent(spark, sf001):
    merged = catalog.merge_resolutions(spark, sf001)
    keys = ["kind", "id", "start_time", "end_time"]
    assert merged.count() == merged.select(*keys).distinct().count()
    saved = rows(spark.read.parquet(f"{sf001}/lookup_cache.parquet"))
    first = {}
    for s in sorted(saved, key=lambda s: (s["written_at"], s["result"] is not None, s["result"] or "")):
        first.setdefault((s["kind"], s["id"], s["start_time"], s["end_time"]), s["result"])
    got = {(r["kind"], r["id"], r["start_time"], r["end_time"]): r for r in rows(merged)}
    for k, res in first.items():
        assert got[k]["source"] == "cache" and got[k]["result"] == res
    assert {r["source"] for r in got.values()} == {"cache", "new"}
    from costlens.plans.incremental import merge_resolutions, run_lookups

    run = catalog._run(spark, sf001)
    again = merge_resolutions(
        merged.withColumn("written_at", merged["start_time"]).drop("source"), run_lookups(run)
    )
    assert again.filter("source = 'new'").count() == 0
    assert again.count() == merged.count()


def test_upsert_is_idempotent(spark, sf001):
    from costlens.sources.jobs import upsert_ci_jobs

    records = spark.read.parquet(f"{sf001}/ci_jobs.parquet")
    current = upsert_ci_jobs(None, records)
    again = upsert_ci_jobs(current, records)
    assert sorted(map(repr, current.collect())) == sorted(map(repr, again.collect()))


def test_approximations_within_bounds(spark, sf001):
    flows = rows(catalog.read_flow_records(spark, sf001))
    exact = defaultdict(set)
    counts = defaultdict(int)
    for f in flows:
        k = (f["ts"].date(), f["eni"])
        counts[k] += 1
        for a in (f["src_addr"], f["dst_addr"]):
            if a is not None:
                exact[k].add(a)
    for r in rows(catalog.approx_distinct_addresses_daily(spark, sf001)):
        k = (r["date"], r["eni"])
        assert r["exact_rows"] == counts[k]
        assert abs(r["addresses"] - len(exact[k])) <= 0.05 * len(exact[k])
    costs = defaultdict(list)
    for j in rows(catalog.job_costs(spark, sf001)):
        costs[(j["period"], j["project_id"])].append(float(j["cost"]))
    for r in rows(catalog.approx_job_cost_quantiles(spark, sf001)):
        vals = sorted(costs[(r["period"], r["project_id"])])
        n = len(vals)
        assert r["n"] == n
        tol = max(1, 0.01 * n)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(rk - target) <= tol for rk in ranks)


def test_heavy_flow_addresses(spark, sf001):
    gws = {r["eni"] for r in rows(spark.read.parquet(f"{sf001}/nat_gateways.parquet")) if r["eni"]}
    per, total = defaultdict(int), defaultdict(int)
    for f in rows(catalog.read_flow_records(spark, sf001)):
        if f["eni"] in gws and f["stream_kind"] == "accept" and f["bytes"] is not None:
            k = (f["ts"].date(), f["eni"])
            total[k] += f["bytes"]
            for a in {f["src_addr"], f["dst_addr"]} - {None}:
                per[k + (a,)] += f["bytes"]
    got = {(r["date"], r["eni"], r["address"]): r["est_bytes"] for r in rows(catalog.heavy_flow_addresses(spark, sf001))}
    for k, b in per.items():
        t = total[k[:2]]
        if b > 0.01 * t:
            assert k in got and abs(got[k] - b) <= 0.005 * t
        if b < 0.005 * t:
            assert k not in got


def test_float_faithful_close_to_exact(spark, sf001):
    exact = {(r["period"], r["project_id"], r["pipeline_id"], r["job_id"]): r["cost"] for r in rows(catalog.job_costs(spark, sf001))}
    floats = {(r["period"], r["project_id"], r["pipeline_id"], r["job_id"]): r["cost"] for r in rows(catalog.float_faithful_attribution(spark, sf001))}
    assert set(floats) == set(exact)
    for k, v in floats.items():
        assert abs(Decimal(repr(v)) - exact[k]) < Decimal("1e-6")


def test_volume_nearest_hour_conserves_cost(spark, sf001):
    first = rows(catalog.allocate_volumes(spark, sf001))
    nearest = rows(catalog.volume_nearest_hour_allocation(spark, sf001))
    def per_line(rs):
        out = defaultdict(Decimal)
        for r in rs:
            out[(r["period"], r["line_item_id"], r["resource_id"], r["usage_start"])] += r["amount"]
        return out
    assert per_line(first) == per_line(nearest)


def test_route_totals_zero_only_chosen_routes(spark, sf001):
    from costlens.operators.reconcile import route_totals

    run = catalog._run(spark, sf001)
    whole = {(r["period"], r["route"]): r for r in rows(route_totals(run.classified))}
    bill = {r["period"]: r["bill_total"] for r in rows(catalog.reconcile(spark, sf001))}
    for period, total in bill.items():
        assert sum(r["cost"] for (p, _), r in whole.items() if p == period) == total
    for route in {k[1] for k in whole}:
        zeroed = {(r["period"], r["route"]): r for r in rows(route_totals(run.classified, {route}))}
        for key, r in zeroed.items():
            assert r["lines"] == whole[key]["lines"]
            assert r["cost"] == (0 if key[1] == route else whole[key]["cost"])
