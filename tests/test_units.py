"""Column rules and the exact split on small rows built here, odd values included."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from costlens.config import AttributionConfig
from costlens.functions.money import exact_diff, exact_sum, parse_cost, to_units, units_to_amount, weighted_split
from costlens.functions.text import after_single, project_from_name, segment
from costlens.operators.allocate import allocate_cache
from costlens.operators.classify import classify


def test_parse_cost_plain_exponent_and_bad(spark):
    df = spark.createDataFrame(
        [("1.2E-7",), ("-0.5",), ("",), ("abc",), ("0.123456789049",), ("0.123456789050",), (None,)], "t string"
    )
    got = [r[0] for r in df.select(parse_cost(F.col("t"))).collect()]
    assert got == [Decimal("0.0000001200"), Decimal("-0.5000000000"), None, None,
                   Decimal("0.1234567890"), Decimal("0.1234567891"), None]


def test_exact_sum_keeps_tenth_place(spark):
    df = spark.createDataFrame([(Decimal("0.0000000001"), Decimal("12345678.0000000002"))], "a decimal(38,10), b decimal(38,10)")
    r = df.select(exact_sum(F.col("a"), F.col("b")).alias("s"), exact_diff(F.col("b"), F.col("a")).alias("d")).first()
    assert r.s == Decimal("12345678.0000000003")
    assert r.d == Decimal("12345678.0000000001")


def test_weighted_split_adds_up_exactly(spark):
    # three jobs weighted 1:1:1 share 10 units (1e-9): 3 each and the first gets the extra unit;
    # a credit splits toward zero; all-zero weights give the first row everything.
    rows = [
        ("a", 1, Decimal("0.0000000010"), 5), ("a", 2, Decimal("0.0000000010"), 5), ("a", 3, Decimal("0.0000000010"), 5),
        ("b", 1, Decimal("-1.0000000000"), 1), ("b", 2, Decimal("-1.0000000000"), 2),
        ("c", 1, Decimal("2.5000000000"), 0), ("c", 2, Decimal("2.5000000000"), 0),
        ("d", 1, Decimal("7.0000000001"), None),
    ]
    df = spark.createDataFrame(rows, "k string, r int, cost decimal(28,10), w long").withColumn("u", to_units(F.col("cost")))
    out = weighted_split(df, ["k"], "u", "w", [F.col("r")]).withColumn("amount", units_to_amount(F.col("amount_units")))
    got = {(r.k, r.r): r.amount for r in out.collect()}
    assert got[("a", 1)] == Decimal("0.0000000004") and got[("a", 2)] == Decimal("0.0000000003")
    assert got[("b", 1)] + got[("b", 2)] == Decimal("-1")
    assert got[("b", 2)] == Decimal("-0.6666666666")
    assert got[("c", 1)] == Decimal("2.5") and got[("c", 2)] == 0
    assert got[("d", 1)] == Decimal("7.0000000001")


def test_cache_lines_add_up_over_all_projects(spark):
    # Bytes 1:1:1 and an empty project: the lowest project with bytes takes what truncation leaves, also of a credit.
    lines = spark.createDataFrame(
        [("k1", Decimal("0.0000000010")), ("k2", Decimal("-0.0000000010")), ("k3", Decimal("0"))], "line_key string, cost decimal(28,10)"
    ).selectExpr(
        "'p' AS period", "line_key", "'' AS line_item_id", "'b' AS resource_id", "timestamp_seconds(0) AS usage_start",
        "'cache' AS route", "'key' AS default_key", "CAST(NULL AS string) AS project_id", "cost",
    )
    sizes = spark.createDataFrame([("1", 0), ("2", 5), ("3", 2), ("3", 3), ("4", 5)], "project_id string, size long")
    got = {(r.line_key, r.project_id): int(r.amount * 10**10) for r in allocate_cache(lines, sizes, AttributionConfig()).collect()}
    shares = {"k1": (0, 4, 3, 3), "k2": (0, -4, -3, -3), "k3": (0, 0, 0, 0)}
    assert got == {(k, p): units for k, row in shares.items() for p, units in zip("1234", row)}


def test_text_rules(spark):
    df = spark.createDataFrame(
        [
            ("runner-ab-project-42-concurrent-0",),
            ("pod-project-7",),
            ("x-project-1-project-2",),
            ("no-project-here-".replace("project-", "proj"),),
            ("",),
            ("arn:aws:eks:eu-central-1:1:pod/ci/ns/runner-1-project-9-x/uid",),
            ("arn:aws:ec2:eu-central-1:1:natgateway/nat-0abc",),
        ],
        "t string",
    )
    got = df.select(
        project_from_name(F.col("t")).alias("p"), segment(F.col("t"), "/", 4).alias("s"), after_single(F.col("t"), "natgateway/").alias("n")
    ).collect()
    assert [r.p for r in got] == ["42", "7", None, None, None, "9", None]
    assert got[5].s == "runner-1-project-9-x" and got[0].s is None
    assert got[6].n == "nat-0abc" and got[0].n is None


def test_routing_rules_first_match_wins(spark):
    prefix = "karpenter.sh/provisioner-name/"
    pod = "arn:aws:eks:r:1:pod/c/ns/runner-a-project-5-b/u"
    cases = [  # (line type, product, usage type, operation, resource, name tag) -> rule
        (("Tax", "AmazonEC2", "", "", "", ""), 1),
        (("Usage", "AWSLambda", "x", "", "", ""), 2),
        (("Usage", "AmazonEC2", "EUC1-NatGateway-Hours", "", "", ""), 3),
        (("Usage", "AmazonEC2", "EUC1-EBS:VolumeUsage.gp3", "", "vol-1", ""), 4),
        (("Usage", "AmazonEC2", "EUC1-BoxUsage:m5.large", "", "i-1", prefix + "default"), 5),
        (("Usage", "AmazonEC2", "EUC1-BoxUsage:m5.large", "", "i-2", prefix), 6),
        (("Usage", "AmazonEC2", "EUC1-SpotUsage:m5", "", "arn:x:natgateway/nat-1", ""), 7),
        (("Usage", "AmazonEC2", "EUC1-SpotUsage:m5", "", "i-3", ""), 8),
        (("Usage", "AmazonEKS", "x", "CreateCluster", pod, ""), 9),
        (("Usage", "AmazonEKS", "x", "FargatePod", "arn:aws:eks:r:1:pod/c/ns/system/u", ""), 10),
        (("Usage", "AmazonEKS", "x", "FargatePod", pod, ""), 11),
        (("Usage", "AmazonS3", "TimedStorage-ByteHrs", "", "ci-cache-store", ""), 12),
        (("Usage", "AmazonS3", "EUC1-TimedStorage-ByteHrs", "", "ci-cache-store", ""), 13),
        (("DiscountedUsage", "AmazonRDS", "x", "", "", ""), 14),
        (("usage", "AmazonEC2", "EUC1-BoxUsage:m5", "", "i-4", ""), 1),
    ]
    data = [c + ("20250101-20250201",) for c, _ in cases]
    df = spark.createDataFrame(
        data, "line_item_type string, product_code string, usage_type string, operation string, resource_id string, name_tag string, period string"
    )
    got = [r.rule for r in classify(df, AttributionConfig()).collect()]
    assert got == [rule for _, rule in cases]


def test_audit_parsing_quarantine_and_copies(spark):
    import datetime as dt

    from costlens.sources.audit import parse_audit_events, quarantined_audit_events

    t = dt.datetime(2025, 1, 1, 10)
    # Made-up audit messages: a node join, its exact copy, a truncated message, a JSON array and
    # an event whose session list is missing.
    join = '{"verb":"create","user":{"username":"system:node:host-1","extra":{"sessionName":["i-1"]}}}'
    rows = [
        (1, t, t, "kube-apiserver-audit-x", join),
        (1, t, t, "kube-apiserver-audit-x", join),
        (2, t, t, "kube-apiserver-audit-x", '{"verb":"patch","requestObject":{"status":{"podIP":"10.0'),
        (3, t, t, "kube-apiserver-audit-x", '["not", "an", "object"]'),
        (4, t, t, "kube-apiserver-audit-x", '{"verb":"patch","user":{"username":"u"}}'),
    ]
    raw = spark.createDataFrame(rows, "event_id long, ts timestamp, ingested_at timestamp, log_stream string, message string")
    parsed = {r["event_id"]: r for r in parse_audit_events(raw).collect()}
    assert sorted(parsed) == [1, 4]
    assert parsed[1]["session_name"] == "i-1" and parsed[1]["username"] == "system:node:host-1"
    assert parsed[4]["session_name"] is None and parsed[4]["verb"] == "patch"
    assert sorted(r["event_id"] for r in quarantined_audit_events(raw).collect()) == [2, 3]
