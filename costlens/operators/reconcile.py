"""Checks that every cent and every line is accounted for, and a table of what fell back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.money import AMOUNT_TYPE, exact_sum

def zero():
    return F.lit(0).cast(AMOUNT_TYPE)


def _consumed_keys(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("route") != "nat").select("line_key").distinct()


def _pool_hours(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("route") == "nat").select("period", "usage_start").distinct()


def consumed_lines(classified: DataFrame, ledger: DataFrame) -> DataFrame:
    """Current lines that have an outcome; nat lines count when their hour's pool has one."""
    plain = classified.filter(F.col("route") != "nat").join(_consumed_keys(ledger), "line_key", "left_semi")
    nat = classified.filter(F.col("route") == "nat").join(_pool_hours(ledger), ["period", "usage_start"], "left_semi")
    return plain.unionByName(nat)


def unconsumed_lines(classified: DataFrame, ledger: DataFrame) -> DataFrame:
    plain = classified.filter(F.col("route") != "nat").join(_consumed_keys(ledger), "line_key", "left_anti")
    nat = classified.filter(F.col("route") == "nat").join(_pool_hours(ledger), ["period", "usage_start"], "left_anti")
    return plain.unionByName(nat)


def reconcile(classified: DataFrame, ledger: DataFrame, allocator_rows: DataFrame) -> DataFrame:
    """Per period: the bill, what projects, base and unallocated got, and whether all lines count."""
    bill = classified.groupBy("period").agg(
        F.sum("cost").cast(AMOUNT_TYPE).alias("bill_total"), F.count(F.lit(1)).alias("rows_read")
    )
    buckets = ledger.groupBy("period").agg(
        F.sum(F.when(F.col("bucket").isin("job", "cache"), F.col("amount")).otherwise(zero())).cast(AMOUNT_TYPE).alias("project_total"),
        F.sum(F.when(F.col("bucket") == "base", F.col("amount")).otherwise(zero())).cast(AMOUNT_TYPE).alias("base_total"),
        F.sum(F.when(F.col("bucket") == "unallocated", F.col("amount")).otherwise(zero())).cast(AMOUNT_TYPE).alias("unallocated_total"),
    )
    credited = (
        allocator_rows.filter(F.col("bucket").isin("job", "cache"))
        .groupBy("period")
        .agg(F.sum("amount").cast(AMOUNT_TYPE).alias("allocated_total"))
    )
    consumed = consumed_lines(classified, ledger).groupBy("period").agg(F.count(F.lit(1)).alias("rows_consumed"))
    out = (
        bill.join(buckets, "period", "left")
        .join(credited, "period", "left")
        .join(consumed, "period", "left")
        .select(
            "period",
            "bill_total",
            F.coalesce("project_total", zero()).alias("project_total"),
            F.coalesce("base_total", zero()).alias("base_total"),
            F.coalesce("unallocated_total", zero()).alias("unallocated_total"),
            F.coalesce("allocated_total", zero()).alias("allocated_total"),
            F.col("rows_read").cast("bigint"),
            F.coalesce("rows_consumed", F.lit(0)).cast("bigint").alias("rows_consumed"),
        )
    )
    ok = (
        (F.col("project_total") == F.col("allocated_total"))
        & (exact_sum(F.col("project_total"), F.col("base_total"), F.col("unallocated_total")) == F.col("bill_total"))
        & (F.col("rows_read") == F.col("rows_consumed"))
    )
    return out.withColumn("ok", F.coalesce(ok, F.lit(False)))


def route_totals(classified: DataFrame, zeroed: frozenset[str] | set[str] = frozenset()) -> DataFrame:
    """Cost and line count per route before allocation; routes in ``zeroed`` report cost 0."""
    agg = classified.groupBy("period", "route").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("cost").cast(AMOUNT_TYPE).alias("cost")
    )
    if zeroed:
        agg = agg.withColumn("cost", F.when(F.col("route").isin(*sorted(zeroed)), zero()).otherwise(F.col("cost")))
    return agg


def _issue(lines: DataFrame, reason: str, subject) -> DataFrame:
    """Lines concerned by one reason, de-duplicated so each line counts once per reason."""
    return lines.select("period", "line_key", "cost", subject.alias("subject")).withColumn("reason", F.lit(reason))


def attribution_issues(
    classified: DataFrame,
    hostnames: DataFrame,
    candidates: DataFrame,
    runners: DataFrame,
    ci_ids: DataFrame,
    windows: DataFrame,
    pod_ips: DataFrame,
    pools: DataFrame,
    net_triaged: DataFrame,
    pod_allocations: DataFrame,
    unconsumed: DataFrame,
) -> DataFrame:
    """Count, by reason, the subjects whose attribution fell back or failed, with the cost concerned."""
    hour = ["period", "resource_id", "usage_start", "usage_end"]
    hour_id = F.concat_ws("|", "resource_id", F.unix_micros("usage_start").cast("string"), F.unix_micros("usage_end").cast("string"))
    inst = classified.filter(F.col("route") == "instance")
    pods = classified.filter(F.col("route") == "fargate")

    no_host = inst.join(hostnames.filter(F.col("hostname").isNull()).select(*hour), hour, "left_semi")

    bad = candidates.filter(F.col("runner_project_id").isNull())
    bad_lines = inst.join(bad.select(*hour, "runner_name"), hour)

    missing_ids = ci_ids.filter(F.col("job_id").isNull()).select(
        "pod_name", F.col("window_start").alias("clamped_start"), "window_end"
    )
    runner_missing = runners.join(missing_ids.withColumnRenamed("pod_name", "runner_name"), ["runner_name", "clamped_start", "window_end"])
    runner_lines = inst.join(runner_missing.select(*hour, F.col("runner_name").alias("_pod")), hour)
    pod_windows = windows.filter(~F.col("expired")).select(*hour, "clamped_start", "window_end")
    pod_missing = pods.join(pod_windows, hour).join(missing_ids, ["pod_name", "clamped_start", "window_end"])

    no_ip = pod_ips.filter(F.col("pod_ip").isNull()).select("pod_name", F.col("window_start").alias("clamped_start"), "window_end")
    no_ip_lines = pods.join(pod_windows, hour).join(no_ip, ["pod_name", "clamped_start", "window_end"])

    # Only machine and pod hours are looked up in the logs; other lines of their hour lose nothing.
    expired = inst.unionByName(pods).join(windows.filter(F.col("expired")).select(*hour), hour)

    extra = classified.filter(F.col("route") == "nat").join(
        pools.filter(F.col("extra_gateways")).select("period", "usage_start"), ["period", "usage_start"]
    )
    orphan = net_triaged.filter(F.col("outcome") == "orphan")
    pod_no_job = pod_allocations.filter(F.col("bucket") == "unallocated").select(
        "period", "line_key", F.col("line_cost").alias("cost")
    )

    issues = [
        _issue(no_host, "no_hostname", hour_id),
        _issue(bad_lines, "bad_runner_name", F.col("runner_name")),
        _issue(runner_lines, "no_ci_ids", F.concat_ws("|", F.col("_pod"), hour_id)),
        _issue(pod_missing, "no_ci_ids", F.concat_ws("|", F.col("pod_name"), hour_id)),
        _issue(no_ip_lines, "no_pod_ip", F.concat_ws("|", F.col("pod_name"), hour_id)),
        _issue(expired, "expired_window", hour_id),
        _issue(extra, "extra_gateway", F.unix_micros("usage_start").cast("string")),
        _issue(orphan, "orphan_line", F.col("line_key")),
        _issue(pod_no_job, "pod_without_job", F.col("line_key")),
        _issue(unconsumed, "unconsumed", F.col("line_key")),
    ]
    allrows = issues[0]
    for i in issues[1:]:
        allrows = allrows.unionByName(i)
    subjects = allrows.groupBy("period", "reason").agg(F.count_distinct("subject").alias("subjects"))
    costs = (
        allrows.select("period", "reason", "line_key", "cost")
        .dropDuplicates(["period", "reason", "line_key"])
        .groupBy("period", "reason")
        .agg(F.sum("cost").cast(AMOUNT_TYPE).alias("cost"))
    )
    return subjects.join(costs, ["period", "reason"]).select("period", "reason", F.col("subjects").cast("bigint"), "cost")


def _routed_sql() -> str:
    from costlens.operators.classify import ROUTED_LINES_SQL

    return ROUTED_LINES_SQL


# Reference SQL (DuckDB) for route_totals with no zeroed routes.
ROUTE_TOTALS_SQL = f"""
SELECT period, route, count(*) AS lines, sum(cost) AS cost FROM ({_routed_sql()}) GROUP BY ALL
"""


def _ledger_prefix() -> str:
    from costlens.operators import allocate as a

    return f"WITH {a._BASE}, {a._PODS}, {a._NAT}, {a._CACHE}, {a._LEDGER}"


# Reference SQL (DuckDB) for reconcile: nat lines count as consumed when their hour's pool is booked.
RECONCILE_SQL = f"""
{_ledger_prefix()},
t AS (SELECT period, sum(amount) FILTER (WHERE bucket IN ('job', 'cache')) AS project_total,
             sum(amount) FILTER (WHERE bucket = 'base') AS base_total,
             sum(amount) FILTER (WHERE bucket = 'unallocated') AS unallocated_total FROM ledger GROUP BY ALL),
b AS (SELECT period, sum(cost) AS bill_total, count(*) AS rows_read FROM lines GROUP BY ALL),
x AS (SELECT b.period, b.bill_total, coalesce(t.project_total, 0)::DECIMAL(38,10) AS project_total,
             coalesce(t.base_total, 0)::DECIMAL(38,10) AS base_total,
             coalesce(t.unallocated_total, 0)::DECIMAL(38,10) AS unallocated_total,
             coalesce(t.project_total, 0)::DECIMAL(38,10) AS allocated_total, b.rows_read
      FROM b LEFT JOIN t USING (period)),
consumed AS (
  SELECT period, count(*) AS rows_consumed FROM lines l
  WHERE route IN ('base', 'unallocated', 'instance', 'fargate', 'cache', 'nat')
     OR (route = 'volume' AND (lk IN (SELECT lk FROM triaged WHERE outcome <> 'pending')
                               OR EXISTS (SELECT 1 FROM first_hours f WHERE f.period = l.period AND f.jr = l.instance_tag)))
     OR (route = 'network' AND (lk IN (SELECT lk FROM net WHERE outcome <> 'pending')
                                OR EXISTS (SELECT 1 FROM first_hours f WHERE f.period = l.period AND f.jr = l.resource_id)))
  GROUP BY ALL)
SELECT x.*, coalesce(c.rows_consumed, 0) AS rows_consumed,
       bill_total = project_total + base_total + unallocated_total AND rows_read = coalesce(c.rows_consumed, 0) AS ok
FROM x LEFT JOIN consumed c USING (period)
"""
