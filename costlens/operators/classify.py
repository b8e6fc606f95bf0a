"""Routing of billing lines by ordered rules, resource-id enrichment and report keys.

Rules, first match wins, all case-sensitive; usage types match by substring because regions
prefix them (``EUC1-BoxUsage:m5.large``):

R1  line type lacks ``Usage``                                  -> base
R2  product in the base product list                           -> base
R3  AmazonEC2, ``NatGateway-Hours``                            -> base
R4  AmazonEC2, ``EBS:VolumeUsage``                             -> volume
R5  AmazonEC2, ``BoxUsage:`` with an elastic-node name tag     -> instance
R6  AmazonEC2, other ``BoxUsage:``                             -> base (a permanent machine)
R7  AmazonEC2, resource contains ``:natgateway/nat-``          -> nat
R8  AmazonEC2, anything else                                   -> network
R9  AmazonEKS, operation is not ``FargatePod``                 -> base
R10 AmazonEKS pod without a project                            -> unallocated
R11 AmazonEKS, anything else                                   -> fargate
R12 AmazonS3, the cache bucket's ``TimedStorage-ByteHrs``      -> cache
R13 AmazonS3, anything else                                    -> base
R14 anything else                                              -> unallocated
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.config import AttributionConfig
from costlens.functions.text import gateway_id, project_from_name, segment

POD_ARN_PREFIX = "arn:aws:eks:"


def _any_contains(col: Column, markers: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for m in markers:
        cond = cond | col.contains(m)
    return cond


def resource_columns(resource_id: Column) -> list[Column]:
    """Resource kind, project, pod name and gateway id carried inside a resource id."""
    is_pod = resource_id.startswith(POD_ARN_PREFIX)
    return [
        F.when(is_pod, F.lit("pod")).otherwise(F.lit("other")).alias("resource_kind"),
        project_from_name(resource_id).alias("project_id"),
        F.when(is_pod, segment(resource_id, "/", 4)).alias("pod_name"),
        gateway_id(resource_id).alias("nat_id"),
    ]


def enrich_resource_ids(lines: DataFrame) -> DataFrame:
    """One row per distinct billed resource id with what its text tells."""
    rid = lines.select("resource_id").distinct()
    return rid.select("resource_id", *resource_columns(F.col("resource_id")))


def cost_key_columns() -> list[Column]:
    """``default_key`` and ``resource_key`` under which base and unallocated costs are reported."""
    usage = F.col("usage_type")
    default_key = F.concat(
        F.col("product_code"), F.lit("/"), F.when(usage == "", F.col("line_item_type")).otherwise(usage)
    )
    resource_key = F.concat(
        F.col("product_code"),
        F.lit("/"),
        usage,
        F.when(F.col("resource_id") != "", F.concat(F.lit("/"), F.col("resource_id"))).otherwise(F.lit("")),
    )
    return [default_key.alias("default_key"), resource_key.alias("resource_key")]


def rule_column(cfg: AttributionConfig) -> Column:
    product = F.col("product_code")
    usage = F.col("usage_type")
    name = F.col("name_tag")
    prefix = cfg.elastic_node_prefix
    ec2 = product == "AmazonEC2"
    eks = product == "AmazonEKS"
    s3 = product == "AmazonS3"
    machine = _any_contains(usage, cfg.machine_markers)
    elastic_name = name.startswith(prefix) & (F.length(name) > len(prefix))
    return (
        F.when(~F.col("line_item_type").contains("Usage"), 1)
        .when(product.isin(*cfg.base_products), 2)
        .when(ec2 & usage.contains("NatGateway-Hours"), 3)
        .when(ec2 & usage.contains("EBS:VolumeUsage"), 4)
        .when(ec2 & machine & elastic_name, 5)
        .when(ec2 & machine, 6)
        .when(ec2 & F.col("resource_id").contains(":natgateway/nat-"), 7)
        .when(ec2, 8)
        .when(eks & (F.col("operation") != "FargatePod"), 9)
        .when(eks & F.col("project_id").isNull(), 10)
        .when(eks, 11)
        .when(s3 & (F.col("resource_id") == cfg.cache_bucket) & (usage == cfg.cache_usage_type), 12)
        .when(s3, 13)
        .otherwise(14)
    )


ROUTES = {
    1: "base",
    2: "base",
    3: "base",
    4: "volume",
    5: "instance",
    6: "base",
    7: "nat",
    8: "network",
    9: "base",
    10: "unallocated",
    11: "fargate",
    12: "cache",
    13: "base",
    14: "unallocated",
}


def route_of(rule: Column) -> Column:
    expr = None
    for r, route in ROUTES.items():
        expr = F.when(rule == r, route) if expr is None else expr.when(rule == r, route)
    return expr


def classify(lines: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Current lines with rule, route, base_node, resource details and report keys.

    Everything is a projection of the line itself: no join, no shuffle.
    """
    enriched = lines.select("*", *resource_columns(F.col("resource_id")), *cost_key_columns())
    ruled = enriched.withColumn("rule", rule_column(cfg))
    return ruled.withColumn("route", route_of(F.col("rule"))).withColumn("base_node", F.col("rule") == 6)


def classify_lines(classified: DataFrame) -> DataFrame:
    return classified.select(
        "period",
        "line_item_id",
        "product_code",
        "usage_type",
        "operation",
        "resource_id",
        "usage_start",
        "cost",
        "rule",
        "route",
        "base_node",
    )


def _usage_lines(classified: DataFrame, product: str) -> DataFrame:
    return classified.filter((F.col("product_code") == product) & F.col("line_item_type").contains("Usage"))


def classify_compute(classified: DataFrame) -> DataFrame:
    return _usage_lines(classified, "AmazonEC2").select(
        "period",
        "line_item_id",
        "product_code",
        "usage_type",
        "operation",
        "resource_id",
        "usage_start",
        "cost",
        "name_tag",
        "rule",
        "route",
        "base_node",
    )


def classify_pods(classified: DataFrame) -> DataFrame:
    return _usage_lines(classified, "AmazonEKS").select(
        "period",
        "line_item_id",
        "product_code",
        "usage_type",
        "operation",
        "resource_id",
        "usage_start",
        "cost",
        segment(F.col("resource_id"), "/", 4).alias("pod_name"),
        "project_id",
        "rule",
        "route",
    )


def classify_storage(classified: DataFrame) -> DataFrame:
    return _usage_lines(classified, "AmazonS3").select(
        "period",
        "line_item_id",
        "product_code",
        "usage_type",
        "operation",
        "resource_id",
        "usage_start",
        "cost",
        "rule",
        "route",
    )


def label_cost_keys(classified: DataFrame) -> DataFrame:
    return classified.select(
        "period",
        "line_item_id",
        "product_code",
        "usage_type",
        "line_item_type",
        "resource_id",
        "usage_start",
        "default_key",
        "resource_key",
    )


def node_inventory(classified: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """The period's machines: elastic or permanent (or both, if the name tag changed)."""
    machines = classified.filter(_any_contains(F.col("usage_type"), cfg.machine_markers))
    return machines.groupBy("period", "resource_id").agg(
        F.coalesce(F.max(F.col("rule") == 5), F.lit(False)).alias("is_elastic"),
        F.coalesce(F.max(F.col("rule") == 6), F.lit(False)).alias("is_base"),
        F.array_sort(F.collect_set(F.when(F.col("rule") == 6, F.col("name_tag")))).alias("base_names"),
        F.min(F.when(F.col("rule") == 5, F.col("usage_start"))).alias("first_elastic_hour"),
    )


# Reference SQL (DuckDB) for routing, enrichment and report keys, stated directly from the rules.
def _current_lines_sql() -> str:
    from costlens.sources.billing import CURRENT_LINES_SQL

    return CURRENT_LINES_SQL


def _after_single_sql(col: str, token: str, stop: str | None) -> str:
    tail = f"split_part({col}, '{token}', 2)"
    if stop:
        tail = f"split_part({tail}, '{stop}', 1)"
    return f"CASE WHEN (length({col}) - length(replace({col}, '{token}', ''))) // {len(token)} = 1 THEN {tail} END"


RESOURCE_DETAILS_SQL = f"""
SELECT resource_id,
       CASE WHEN starts_with(resource_id, 'arn:aws:eks:') THEN 'pod' ELSE 'other' END AS resource_kind,
       {_after_single_sql('resource_id', 'project-', '-')} AS project_id,
       CASE WHEN starts_with(resource_id, 'arn:aws:eks:') AND len(string_split(resource_id, '/')) >= 4
            THEN string_split(resource_id, '/')[4] END AS pod_name,
       {_after_single_sql('resource_id', 'natgateway/', None)} AS nat_id
FROM (SELECT DISTINCT resource_id FROM ({_current_lines_sql()}))
"""

CLASSIFIED_LINES_SQL = f"""
SELECT c.*, r.project_id, r.pod_name, r.nat_id,
       c.product_code || '/' || CASE WHEN c.usage_type = '' THEN c.line_item_type ELSE c.usage_type END AS default_key,
       c.product_code || '/' || c.usage_type || CASE WHEN c.resource_id <> '' THEN '/' || c.resource_id ELSE '' END AS resource_key,
       CASE
         WHEN NOT contains(c.line_item_type, 'Usage') THEN 1
         WHEN c.product_code IN ('awskms', 'AmazonCloudWatch', 'AWSSecretsManager', 'AmazonECR', 'AWSLambda',
                                 'AmazonApiGateway', 'AWSSupportBusiness', 'AWSQueueService', 'AmazonSNS', 'AmazonDynamoDB') THEN 2
         WHEN c.product_code = 'AmazonEC2' AND contains(c.usage_type, 'NatGateway-Hours') THEN 3
         WHEN c.product_code = 'AmazonEC2' AND contains(c.usage_type, 'EBS:VolumeUsage') THEN 4
         WHEN c.product_code = 'AmazonEC2' AND contains(c.usage_type, 'BoxUsage:')
              AND starts_with(c.name_tag, 'karpenter.sh/provisioner-name/')
              AND length(c.name_tag) > length('karpenter.sh/provisioner-name/') THEN 5
         WHEN c.product_code = 'AmazonEC2' AND contains(c.usage_type, 'BoxUsage:') THEN 6
         WHEN c.product_code = 'AmazonEC2' AND contains(c.resource_id, ':natgateway/nat-') THEN 7
         WHEN c.product_code = 'AmazonEC2' THEN 8
         WHEN c.product_code = 'AmazonEKS' AND c.operation <> 'FargatePod' THEN 9
         WHEN c.product_code = 'AmazonEKS' AND r.project_id IS NULL THEN 10
         WHEN c.product_code = 'AmazonEKS' THEN 11
         WHEN c.product_code = 'AmazonS3' AND c.resource_id = 'ci-cache-store' AND c.usage_type = 'TimedStorage-ByteHrs' THEN 12
         WHEN c.product_code = 'AmazonS3' THEN 13
         ELSE 14 END AS rule
FROM ({_current_lines_sql()}) c JOIN ({RESOURCE_DETAILS_SQL}) r USING (resource_id)
"""

ROUTED_LINES_SQL = f"""
SELECT *, CASE rule WHEN 4 THEN 'volume' WHEN 5 THEN 'instance' WHEN 7 THEN 'nat' WHEN 8 THEN 'network'
                    WHEN 10 THEN 'unallocated' WHEN 11 THEN 'fargate' WHEN 12 THEN 'cache' WHEN 14 THEN 'unallocated'
                    ELSE 'base' END AS route,
       rule = 6 AS base_node
FROM ({CLASSIFIED_LINES_SQL})
"""

CLASSIFY_LINES_SQL = f"""
SELECT period, line_item_id, product_code, usage_type, operation, resource_id, usage_start, cost, rule, route, base_node
FROM ({ROUTED_LINES_SQL})
"""

CLASSIFY_COMPUTE_SQL = f"""
SELECT period, line_item_id, product_code, usage_type, operation, resource_id, usage_start, cost, name_tag, rule, route, base_node
FROM ({ROUTED_LINES_SQL}) WHERE product_code = 'AmazonEC2' AND contains(line_item_type, 'Usage')
"""

CLASSIFY_PODS_SQL = f"""
SELECT period, line_item_id, product_code, usage_type, operation, resource_id, usage_start, cost,
       CASE WHEN len(string_split(resource_id, '/')) >= 4 THEN string_split(resource_id, '/')[4] END AS pod_name,
       project_id, rule, route
FROM ({ROUTED_LINES_SQL}) WHERE product_code = 'AmazonEKS' AND contains(line_item_type, 'Usage')
"""

CLASSIFY_STORAGE_SQL = f"""
SELECT period, line_item_id, product_code, usage_type, operation, resource_id, usage_start, cost, rule, route
FROM ({ROUTED_LINES_SQL}) WHERE product_code = 'AmazonS3' AND contains(line_item_type, 'Usage')
"""

LABEL_COST_KEYS_SQL = f"""
SELECT period, line_item_id, product_code, usage_type, line_item_type, resource_id, usage_start, default_key, resource_key
FROM ({ROUTED_LINES_SQL})
"""

NODE_INVENTORY_SQL = f"""
SELECT period, resource_id, bool_or(rule = 5) AS is_elastic, bool_or(rule = 6) AS is_base,
       coalesce(list_sort(list_distinct(list(name_tag) FILTER (WHERE rule = 6))), []) AS base_names,
       min(usage_start) FILTER (WHERE rule = 5) AS first_elastic_hour
FROM ({ROUTED_LINES_SQL}) WHERE contains(usage_type, 'BoxUsage:') GROUP BY ALL
"""
