"""Gateway bytes of pods: sums by the hour agree with matching single flows, and only flows of pods are shuffled."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from costlens.config import AttributionConfig
from costlens.operators import resolve as J
from costlens.plans.attribution import Attribution

DAY = dt.datetime(2025, 1, 7)
POD_IPS = ["10.0.0.5", "10.0.0.6", "10.0.3.7"]
GATEWAY_IP = "10.0.9.9"


def at(hours=0.0, micros=0):
    return DAY + dt.timedelta(hours=hours, microseconds=micros)


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up lines of three pods, whole hours and odd ones, and flows around every edge of their windows."""
    spans = [(at(4), at(5)), (at(5), at(6)), (at(4.25), at(5)), (at(6), at(6.5)), (at(7, 1), at(8, -1)), (at(9), at(9))]
    lines = [("jan", f"r{i}", ip, start, end) for i, (start, end) in enumerate(spans) for ip in POD_IPS[: 1 + i % 3]]
    lines.append(lines[0])
    pools = [("jan", start, "nat-1") for start in {start for start, _ in spans} - {at(9)}] + [("jan", at(9), "nat-2")]
    edges = {edge + dt.timedelta(hours=shift) for span in spans for edge in span for shift in (-1, 0, 1)}
    times = [edge + dt.timedelta(microseconds=us) for edge in sorted(edges) for us in (-1, 0, 1)]
    rng = random.Random(5)
    times += [at(rng.uniform(2, 12)) for _ in range(200)]
    ends = [*POD_IPS, GATEWAY_IP, "52.1.1.1", None]
    flows = [
        (rng.choice(["eni-1-accept", "eni-1-accept", "eni-2-accept"]), ts, rng.choice(ends), rng.choice(ends), rng.choice([None, 0, 7, 2**40]))
        for ts in times for _ in range(3)
    ]
    flows += [("eni-1-accept", at(4.5), POD_IPS[0], POD_IPS[0], 11)] * 2
    return {
        "lines": spark.createDataFrame(lines, "period string, resource_id string, pod_ip string, usage_start timestamp, usage_end timestamp"),
        "pools": spark.createDataFrame(pools, "period string, usage_start timestamp, nat_id string"),
        "gateways": spark.createDataFrame([("nat-1", "eni-1"), ("nat-2", None)], "nat_id string, eni string"),
        "flows": spark.createDataFrame(flows, "log_stream string, ts timestamp, src_addr string, dst_addr string, bytes long"),
    }


def expected(tables):
    """Every line compared with every flow."""
    lines, flows = tables["lines"].collect(), tables["flows"].collect()
    hour, sums = dt.timedelta(hours=1), {}
    for line in lines:
        if line.usage_start == at(9):  # its gateway has no interface
            continue
        for f in flows:
            if (f.log_stream == "eni-1-accept" and line.pod_ip in (f.src_addr, f.dst_addr) and f.bytes is not None
                    and line.usage_start - hour <= f.ts <= line.usage_end + hour):
                key = line.resource_id, line.pod_ip
                sums[key] = sums.get(key, 0) + f.bytes
    return sums


def totals(rows):
    sums = rows.filter("bytes is not null").groupBy("resource_id", "pod_ip").agg(F.sum("bytes").alias("b")).collect()
    return {(r.resource_id, r.pod_ip): int(r.b) for r in sums}


def test_hourly_sums_and_single_flows_agree_with_brute_force(tables):
    args = tables["lines"], tables["pools"], tables["gateways"], tables["flows"], AttributionConfig()
    want = expected(tables)
    assert len(want) == 9
    assert totals(J.match_nat_flows(*args)) == want
    assert totals(J.line_flow_bytes(*args)) == want


def test_no_lines_or_no_flows(tables):
    pools, gateways, cfg = tables["pools"], tables["gateways"], AttributionConfig()
    for lines, flows in [(tables["lines"].limit(0), tables["flows"]), (tables["lines"], tables["flows"].limit(0))]:
        assert J.line_flow_bytes(lines, pools, gateways, flows, cfg).count() == 0


def test_sums_beyond_a_long_are_exact(spark, tables):
    flows = spark.createDataFrame([("eni-1-accept", at(4.5), POD_IPS[0], None, 2**63 - 1)] * 3, tables["flows"].schema)
    line = tables["lines"].filter("resource_id = 'r1'").limit(1)
    got = J.line_flow_bytes(line, tables["pools"], tables["gateways"], flows, AttributionConfig()).collect()
    assert sum(r.bytes for r in got) == 3 * (2**63 - 1)


def test_flows_of_other_addresses_are_dropped_before_any_shuffle(spark, tables):
    others = spark.range(20_000).select(F.concat(F.lit("172.16."), F.expr("id div 200"), F.lit("."), F.expr("id % 200")).alias("ip"))
    flows = others.select(F.lit("eni-1-accept").alias("log_stream"), F.lit(at(4.5)).alias("ts"),
                          F.col("ip").alias("src_addr"), F.lit(GATEWAY_IP).alias("dst_addr"), F.lit(1).cast("long").alias("bytes"))
    ends = J.pod_flow_ends(flows.unionByName(tables["flows"]), tables["lines"])
    assert {r.pod_ip for r in ends.select("pod_ip").distinct().collect()} == set(POD_IPS)
    # Above the flows there is nothing but the join with the announced map.
    plan = ends._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_job_bytes_of_the_tables_equal_those_of_single_flows(spark, sf001):
    from costlens.operators.allocate import job_network_bytes

    run = Attribution.from_dir(spark, sf001)
    single = job_network_bytes(run.nat_matches, run.resource_jobs)
    assert run.job_bytes.count() > 0
    assert run.job_bytes.exceptAll(single).isEmpty() and single.exceptAll(run.job_bytes).isEmpty()
