"""A small bill worked out by hand: 22 lines of one day, and what every job, project and bucket owes.

All machines, pods, addresses and costs are made up for this test.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from costlens.config import ELASTIC_NODE_PREFIX, AttributionConfig
from costlens.plans.attribution import Attribution

PERIOD = "20240101-20240201"
KEY = f"cur/report/{PERIOD}/20240115T060000Z/report-1.csv.gz"
ELASTIC = f"{ELASTIC_NODE_PREFIX}ci"
GATEWAY = "arn:aws:ec2:us-east-1:0:natgateway/nat-1"
RUNNER = {k: f"runner-{k}-project-{p}-concurrent-0" for k, p in zip("abcd", (5, 7, 5, 7))}


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2024, 1, 1, hour, minute, tzinfo=timezone.utc)


def pod(name: str) -> str:
    return f"arn:aws:eks:us-east-1:0:pod/c/ns/{name}/uid"


# hour, product, usage type, resource, name tag, instance tag, cost
LINES = [
    (10, "AmazonEC2", "", "", "", "", "1.00"),
    (10, "awskms", "KMS-Keys", "", "", "", "0.10"),
    (10, "AmazonRDS", "InstanceUsage", "db-1", "", "", "0.70"),
    (10, "AmazonEC2", "NatGateway-Hours", GATEWAY, "", "", "0.05"),
    (10, "AmazonEC2", "BoxUsage:m5.large", "i-base", "core", "", "0.20"),
    (10, "AmazonEC2", "EBS:VolumeUsage.gp3", "vol-b", "core", "", "0.02"),
    (10, "AmazonEC2", "DataTransfer-Out-Bytes", "i-base", "", "", "0.01"),
    (10, "AmazonEC2", "BoxUsage:m5.large", "i-k1", ELASTIC, "", "0.90"),
    (11, "AmazonEC2", "EBS:VolumeUsage.gp3", "vol-1", ELASTIC, "i-k1", "0.06"),
    (14, "AmazonEC2", "DataTransfer-Out-Bytes", "i-k1", "", "", "0.03"),
    (10, "AmazonEC2", "BoxUsage:m5.large", "i-k2", ELASTIC, "", "0.40"),
    (10, "AmazonEC2", "EBS:VolumeUsage.gp3", "vol-x", "", "", "0.04"),
    (10, "AmazonEC2", "DataTransfer-Out-Bytes", "i-gone", "", "", "0.08"),
    (10, "AmazonEKS", "DataTransfer-Regional-Bytes", pod(RUNNER["c"]), "", "", "0.12"),
    (10, "AmazonEKS", "DataTransfer-Regional-Bytes", pod(RUNNER["d"]), "", "", "0.16"),
    (10, "AmazonEC2", "NatGateway-Bytes", GATEWAY, "", "", "0.80"),
    (14, "AmazonEC2", "NatGateway-Bytes", GATEWAY, "", "", "0.09"),
    (10, "AmazonEKS", "Fargate-GB-Hours", pod("coredns-1"), "", "", "0.07"),
    (10, "AmazonEKS", "AmazonEKS-Hours:perCluster", "cluster", "", "", "0.10"),
    (10, "AmazonS3", "TimedStorage-ByteHrs", "ci-cache", "", "", "0.50"),
    (10, "AmazonS3", "Requests-Tier1", "ci-cache", "", "", "0.01"),
    (10, "AmazonSNS", "Requests-Tier1", "", "", "", "0.00"),
]


def joined(machine: str, host: str) -> dict:
    return {"verb": "create", "user": {"username": f"system:node:{host}", "extra": {"sessionName": [machine]}}}


def placed(runner: str, host: str) -> dict:
    return {"verb": "create", "objectRef": {"name": runner}, "requestObject": {"target": {"name": host}}}


def labelled(runner: str, pipeline: str, job: str) -> dict:
    labels = {"pipeline_id": pipeline, "job_id": job}
    return {"verb": "create", "requestObject": {"metadata": {"labels": labels}}, "responseObject": {"metadata": {"name": runner}}}


def addressed(runner: str, address: str) -> dict:
    return {"verb": "patch", "objectRef": {"name": runner}, "requestObject": {"status": {"podIP": address}}}


EVENTS = [
    (at(9, 45), joined("i-k1", "host-1")), (at(9, 45), joined("i-k2", "host-2")),
    (at(9, 50), placed(RUNNER["a"], "host-1")), (at(9, 50), labelled(RUNNER["a"], "50", "100")),
    (at(10, 20), placed(RUNNER["b"], "host-1")), (at(10, 20), labelled(RUNNER["b"], "70", "200")),
    (at(10, 5), labelled(RUNNER["c"], "51", "300")), (at(10, 6), addressed(RUNNER["c"], "10.0.0.3")),
    (at(10, 10), labelled(RUNNER["d"], "71", "400")), (at(10, 11), addressed(RUNNER["d"], "10.0.0.4")),
]


def write_tables(spark, folder: str) -> None:
    def write(name: str, schema: str, rows: list[tuple]) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    lines = [
        (f"line-{n}", PERIOD, KEY, "Tax" if n == 1 else "Usage", product, usage, "FargatePod" if ":pod/" in resource else "",
         resource, at(hour), at(hour) + timedelta(hours=1), cost, name, instance)
        for n, (hour, product, usage, resource, name, instance, cost) in enumerate(LINES, 1)
    ]
    write("cur_lines", "line_item_id string, period string, delivery_key string, line_item_type string, product_code string, "
          "usage_type string, operation string, resource_id string, usage_start timestamp, usage_end timestamp, "
          "unblended_cost string, name_tag string, instance_tag string", lines)
    write("audit_events", "event_id long, ts timestamp, ingested_at timestamp, log_stream string, message string",
          [(n, ts, ts, "kube-apiserver-audit-1", json.dumps(message)) for n, (ts, message) in enumerate(EVENTS)])
    write("flow_records", "ts timestamp, ingested_at timestamp, log_stream string, message string", [
        (at(10, 30), at(10, 30), "eni-1-accept", "300 10.0.0.3 203.0.113.9 - - OK - - - ingress -"),
        (at(10, 30), at(10, 30), "eni-1-accept", "100 203.0.113.9 10.0.0.4 - - OK - - - egress -"),
    ])
    write("ci_jobs", "job_id string, project_id string, pipeline_id string, status string, started_at timestamp, "
          "finished_at timestamp, fetched_at timestamp", [
              ("100", "5", "50", "success", at(9, 50), at(10, 20), at(12)),
              ("200", "7", "70", "success", at(10, 20), at(11, 30), at(12)),
          ])
    write("deliveries", "key string, size long, last_modified timestamp", [(KEY, 1, at(12))])
    write("nat_gateways", "nat_id string, eni string, state string", [("nat-1", "eni-1", "available")])
    write("cache_objects", "key string, size long, last_modified timestamp, storage_class string",
          [("cache/project/5/deps", 400, at(9), "STANDARD"), ("cache/project/7/deps", 100, at(9), "STANDARD")])
    write("log_groups", "name string, created_at timestamp, retention_days int",
          [(AttributionConfig.cluster_log_group, at(0) - timedelta(days=99), None)])


def test_every_line_goes_where_it_was_worked_out_to_go(spark, tmp_path):
    write_tables(spark, str(tmp_path))
    cfg = AttributionConfig(as_of=at(23), cache_bucket="ci-cache")
    run = Attribution.from_dir(spark, str(tmp_path), cfg)
    jobs = {r["job_id"]: r["cost"] for r in run.job_costs.collect()}
    assert jobs == {"100": Decimal("0.33"), "200": Decimal("0.66"), "300": Decimal("0.72"), "400": Decimal("0.36")}
    caches = {r["project_id"]: r["cache_cost"] for r in run.project_report.collect()}
    assert caches == {"5": Decimal("0.40"), "7": Decimal("0.10")}
    total = run.reconcile.first()
    assert (total["project_total"], total["base_total"], total["unallocated_total"]) == (Decimal("2.57"), Decimal("1.98"), Decimal("0.89"))
    assert (total["bill_total"], total["rows_read"], total["rows_consumed"], total["ok"]) == (Decimal("5.44"), 22, 22, True)
