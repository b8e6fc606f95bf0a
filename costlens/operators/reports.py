"""Reports over the ledger: job, pipeline, project, daily and rolled-up costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.money import AMOUNT_TYPE, exact_diff, exact_sum
from costlens.functions.timeutil import micros, utc_date
from costlens.sources.jobs import UPSERT_CI_JOBS_SQL

JOB_KEYS = ["period", "project_id", "pipeline_id", "job_id"]


def _sum(col: str, alias: str):
    return F.sum(col).cast(AMOUNT_TYPE).alias(alias)


def job_costs(ledger: DataFrame) -> DataFrame:
    """Total attributed cost per CI job; zero and negative sums are kept."""
    return ledger.filter(F.col("bucket") == "job").groupBy(*JOB_KEYS).agg(_sum("amount", "cost"))


def job_cost_sources(ledger: DataFrame) -> DataFrame:
    """What each CI job's cost is made of: one sum for each route that gave it a share; gateway traffic is 'nat'."""
    return ledger.filter(F.col("bucket") == "job").groupBy(*JOB_KEYS, "route").agg(_sum("amount", "cost"))


def job_outcome_costs(jobs: DataFrame, current_jobs: DataFrame) -> DataFrame:
    """What each project spends on jobs of each outcome, by their current CI record; null where there is none."""
    status = current_jobs.select("project_id", "job_id", "status")
    return jobs.join(status, ["project_id", "job_id"], "left").groupBy("period", "project_id", "status").agg(
        F.count(F.lit(1)).alias("jobs"), _sum("cost", "cost")
    )


def daily_costs(ledger: DataFrame) -> DataFrame:
    """Base and unallocated cost per day and key; lines costing exactly 0 are left out."""
    return (
        ledger.filter(F.col("bucket").isin("base", "unallocated") & (F.col("line_cost") != 0))
        .groupBy("period", "bucket", utc_date(F.col("usage_start")).alias("date"), "cost_key")
        .agg(_sum("amount", "cost"))
    )


def cost_totals(daily: DataFrame, ledger: DataFrame) -> DataFrame:
    """Key, day and month totals for base and unallocated; a month total for projects."""
    rolled = (
        daily.rollup("period", "bucket", "date", "cost_key")
        .agg(_sum("cost", "total"), F.grouping_id().alias("_g"))
        # grouping_id bits (period, bucket, date, cost_key): 0 key level, 1 day level, 3 month level
        .filter(F.col("_g").isin(0, 1, 3))
        .withColumn(
            "level", F.when(F.col("_g") == 0, "key").when(F.col("_g") == 1, "day").otherwise("month")
        )
        .select("period", "bucket", "level", "date", "cost_key", "total")
    )
    projects = (
        ledger.filter(F.col("bucket").isin("job", "cache"))
        .groupBy("period")
        .agg(_sum("amount", "total"))
        .select(
            "period",
            F.lit("projects").alias("bucket"),
            F.lit("month").alias("level"),
            F.lit(None).cast("date").alias("date"),
            F.lit(None).cast("string").alias("cost_key"),
            "total",
        )
    )
    return rolled.unionByName(projects)


def cache_costs(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("bucket") == "cache").groupBy("period", "project_id").agg(_sum("amount", "cache_cost"))


def project_report(jobs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Job costs nested in pipelines nested in projects, with each project's cache cost."""
    job_struct = F.struct(F.col("job_id"), F.col("cost"))
    pipelines = jobs.groupBy("period", "project_id", "pipeline_id").agg(
        F.array_sort(F.collect_list(job_struct)).alias("jobs")
    )
    projects = pipelines.groupBy("period", "project_id").agg(
        F.array_sort(F.collect_list(F.struct("pipeline_id", "jobs"))).alias("pipelines")
    )
    return projects.join(cache_costs(ledger), ["period", "project_id"], "full").select(
        "period", "project_id", "cache_cost", "pipelines"
    )


def project_period_costs(ledger: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(AMOUNT_TYPE)
    return (
        ledger.filter(F.col("bucket").isin("job", "cache"))
        .groupBy("period", "project_id")
        .agg(
            F.sum(F.when(F.col("bucket") == "job", F.col("amount")).otherwise(zero)).cast(AMOUNT_TYPE).alias("job_cost"),
            F.sum(F.when(F.col("bucket") == "cache", F.col("amount")).otherwise(zero)).cast(AMOUNT_TYPE).alias("cache_cost"),
        )
        .withColumn("total", exact_sum(F.col("job_cost"), F.col("cache_cost")))
    )


def ci_run_costs(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy("period", "project_id", "pipeline_id").agg(
        _sum("cost", "cost"), F.count_distinct("job_id").alias("jobs")
    )


def daily_project_costs(ledger: DataFrame) -> DataFrame:
    return (
        ledger.filter(F.col("bucket") == "job")
        .groupBy("period", utc_date(F.col("usage_start")).alias("date"), "project_id")
        .agg(_sum("amount", "cost"))
    )


def top_jobs_by_cost(jobs: DataFrame, k: int = 10) -> DataFrame:
    """The k costliest jobs per period. ``rank <= k`` lets Spark keep only k rows per period in
    every task before the shuffle (window group limit), so a period never lands whole in one task."""
    order = Window.partitionBy("period").orderBy(
        F.col("cost").desc(), F.col("project_id"), F.col("pipeline_id"), F.col("job_id")
    )
    return (
        jobs.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("period", "rank", "project_id", "pipeline_id", "job_id", "cost")
    )


def idle_machine_cost(instance_allocations: DataFrame) -> DataFrame:
    return (
        instance_allocations.filter(F.col("bucket") == "base")
        .groupBy("period", utc_date(F.col("usage_start")).alias("date"))
        .agg(F.count(F.lit(1)).alias("hours"), _sum("amount", "cost"))
    )


def machine_busy_share(classified: DataFrame, jobs: DataFrame, times: DataFrame) -> DataFrame:
    """Share of each busy elastic machine hour covered by at least one running job.

    Job intervals clipped to the hour are merged with a running maximum of ends, per machine hour.
    """
    hours = (
        classified.filter(F.col("route") == "instance")
        .select("resource_id", "usage_start", "usage_end")
        .distinct()
    )
    rows = hours.join(jobs.select("resource_id", "usage_start", "job_id", "project_id").distinct(), ["resource_id", "usage_start"]).join(
        times, ["job_id", "project_id"], "left"
    )
    start_us, end_us = micros(F.col("usage_start")), micros(F.col("usage_end"))
    clipped = (
        rows.withColumn("_s", F.greatest(micros(F.col("_js")), start_us))
        .withColumn("_e", F.least(micros(F.col("_je")), end_us))
        .withColumn("_valid", F.col("_js").isNotNull() & (F.col("_e") > F.col("_s")))
    )
    keys = ["resource_id", "usage_start", "usage_end"]
    before = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_valid").desc(), "_s", "_e", "job_id", "project_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = clipped.withColumn(
        "_reach", F.max(F.when(F.col("_valid"), F.col("_e"))).over(before)
    ).withColumn(
        "_new",
        F.when(
            F.col("_valid"),
            F.greatest(F.lit(0), F.col("_e") - F.greatest(F.col("_s"), F.coalesce(F.col("_reach"), F.col("_s")))),
        ).otherwise(0),
    )
    return merged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("_new").cast("bigint").alias("busy_us")
    ).withColumn(
        "busy_share",
        F.when(end_us > start_us, F.col("busy_us") / (end_us - start_us)),
    )


def job_cost_per_minute(jobs: DataFrame, current_jobs: DataFrame) -> DataFrame:
    rec = current_jobs.select(
        "job_id", "project_id", F.col("started_at").cast("timestamp").alias("_s"), F.col("finished_at").cast("timestamp").alias("_f")
    )
    known = jobs.join(rec, ["job_id", "project_id"]).filter(
        F.col("_s").isNotNull() & F.col("_f").isNotNull() & (F.col("_f") > F.col("_s"))
    )
    minutes = (micros(F.col("_f")) - micros(F.col("_s"))) / F.lit(60_000_000.0)
    return known.select(
        *JOB_KEYS,
        "cost",
        minutes.alias("minutes"),
        (F.col("cost").cast("double") / minutes).alias("cost_per_minute"),
    )


def period_start(period) -> "F.Column":
    return F.to_date(F.substring(period, 1, 8), "yyyyMMdd")


def project_month_change(period_costs: DataFrame) -> DataFrame:
    cur = period_costs.select("period", "project_id", "total").withColumn("_start", period_start(F.col("period")))
    prev = period_costs.select(
        "project_id",
        F.col("total").alias("previous_total"),
        F.add_months(period_start(F.col("period")), 1).alias("_start"),
    )
    return cur.join(prev, ["project_id", "_start"], "left").select(
        "period",
        "project_id",
        "total",
        "previous_total",
        exact_diff(F.col("total"), F.col("previous_total")).alias("change"),
    )


def nat_traffic_by_project(job_bytes: DataFrame) -> DataFrame:
    return job_bytes.groupBy(utc_date(F.col("usage_start")).alias("date"), "project_id").agg(
        F.sum("bytes").cast("bigint").alias("bytes")
    )


# Reference SQL (DuckDB) for the reports over the ledger.
def _ledger_prefix() -> str:
    from costlens.operators import allocate as a

    return f"WITH {a._BASE}, {a._PODS}, {a._NAT}, {a._CACHE}, {a._LEDGER}"


JOB_COSTS_SQL = f"""
{_ledger_prefix()}
SELECT period, project_id, pipeline_id, job_id, sum(amount) AS cost FROM ledger WHERE bucket = 'job' GROUP BY ALL
"""

JOB_COST_SOURCES_SQL = f"""
{_ledger_prefix()}
SELECT period, project_id, pipeline_id, job_id, route, sum(amount) AS cost FROM ledger WHERE bucket = 'job' GROUP BY ALL
"""

JOB_OUTCOME_COSTS_SQL = f"""
{_ledger_prefix()},
jc AS (SELECT period, project_id, pipeline_id, job_id, sum(amount) AS cost FROM ledger WHERE bucket = 'job' GROUP BY ALL)
SELECT jc.period, jc.project_id, c.status, count(*) AS jobs, sum(jc.cost) AS cost
FROM jc LEFT JOIN ({UPSERT_CI_JOBS_SQL}) c ON c.project_id = jc.project_id AND c.job_id = jc.job_id GROUP BY ALL
"""

DAILY_COSTS_SQL = f"""
{_ledger_prefix()}
SELECT period, bucket, CAST(usage_start AS DATE) AS date, cost_key, sum(amount) AS cost
FROM ledger WHERE bucket IN ('base', 'unallocated') AND line_cost <> 0 GROUP BY ALL
"""

PROJECT_PERIOD_COSTS_SQL = f"""
{_ledger_prefix()}
SELECT period, project_id,
       coalesce(sum(amount) FILTER (WHERE bucket = 'job'), 0)::DECIMAL(38,10) AS job_cost,
       coalesce(sum(amount) FILTER (WHERE bucket = 'cache'), 0)::DECIMAL(38,10) AS cache_cost,
       sum(amount)::DECIMAL(38,10) AS total
FROM ledger WHERE bucket IN ('job', 'cache') GROUP BY ALL
"""

IDLE_MACHINE_COST_SQL = f"""
{_ledger_prefix()}
SELECT period, CAST(usage_start AS DATE) AS date, count(*) AS hours, sum(amount) AS cost
FROM ledger WHERE route = 'instance' AND bucket = 'base' GROUP BY ALL
"""

CI_RUN_COSTS_SQL = f"""
{_ledger_prefix()}
SELECT period, project_id, pipeline_id, sum(amount) AS cost, count(DISTINCT job_id) AS jobs
FROM ledger WHERE bucket = 'job' GROUP BY ALL
"""

DAILY_PROJECT_COSTS_SQL = f"""
{_ledger_prefix()}
SELECT period, CAST(usage_start AS DATE) AS date, project_id, sum(amount) AS cost FROM ledger WHERE bucket = 'job' GROUP BY ALL
"""

TOP_JOBS_BY_COST_SQL = f"""
{_ledger_prefix()},
jc AS (SELECT period, project_id, pipeline_id, job_id, sum(amount) AS cost FROM ledger WHERE bucket = 'job' GROUP BY ALL)
SELECT period, rank::INTEGER AS rank, project_id, pipeline_id, job_id, cost FROM (
  SELECT *, row_number() OVER (PARTITION BY period ORDER BY cost DESC, project_id, pipeline_id, job_id) AS rank FROM jc)
WHERE rank <= 10
"""

COST_TOTALS_SQL = f"""
{_ledger_prefix()},
d AS (SELECT period, bucket, CAST(usage_start AS DATE) AS date, cost_key, sum(amount) AS cost
      FROM ledger WHERE bucket IN ('base', 'unallocated') AND line_cost <> 0 GROUP BY ALL)
SELECT period, bucket, 'key' AS level, date, cost_key, cost AS total FROM d
UNION ALL SELECT period, bucket, 'day', date, NULL, sum(cost) FROM d GROUP BY ALL
UNION ALL SELECT period, bucket, 'month', NULL, NULL, sum(cost) FROM d GROUP BY ALL
UNION ALL SELECT period, 'projects', 'month', NULL, NULL, sum(amount) FROM ledger WHERE bucket IN ('job', 'cache') GROUP BY ALL
"""

PROJECT_MONTH_CHANGE_SQL = f"""
{_ledger_prefix()},
p AS (SELECT period, project_id, sum(amount) AS total, strptime(left(period, 8), '%Y%m%d')::DATE AS start
      FROM ledger WHERE bucket IN ('job', 'cache') GROUP BY ALL)
SELECT c.period, c.project_id, c.total, q.total AS previous_total, c.total - q.total AS change
FROM p c LEFT JOIN p q ON q.project_id = c.project_id AND q.start + INTERVAL 1 MONTH = c.start
"""


def approx_distinct_addresses_daily(flows: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct source or destination addresses per interface and UTC day.

    Each flow contributes its two ends in one pass. HyperLogLog sketches (DataSketches, exact
    while a group holds few addresses, about 0.8% relative error at ``lg_k`` 14 beyond) merge
    map-side, so the hot gateway interface is pre-aggregated in every task before the shuffle.
    """
    ends = flows.select(
        utc_date(F.col("ts")).alias("date"),
        "eni",
        F.explode(F.array(F.struct(F.col("src_addr").alias("a"), F.lit(1).alias("row")),
                          F.struct(F.col("dst_addr").alias("a"), F.lit(0).alias("row")))).alias("e"),
    )
    return ends.groupBy("date", "eni").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("e.a", lg_k)).cast("double").alias("addresses"),
        F.sum("e.row").cast("bigint").alias("exact_rows"),
    )


def approx_job_cost_quantiles(jobs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of job cost per project and period."""
    q = F.percentile_approx(F.col("cost").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        jobs.groupBy("period", "project_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("period", "project_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def heavy_flow_addresses(flows: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses carrying at least ``share`` of a gateway interface's daily accepted bytes.

    ``flows`` are the parsed records of the gateway accept streams (``sources.flows.gateway_flows``).

    Exact sums per (day, interface, address); an address counts once per flow even when it is
    both ends. The (day, interface, address) key spreads the hot gateway stream over many tasks.
    """
    gw = flows.filter(F.col("bytes").isNotNull())
    dated = gw.withColumn("date", utc_date(F.col("ts")))
    per_address = dated.select(
        "date", "eni", "bytes", F.explode(F.array_distinct(F.array_compact(F.array("src_addr", "dst_addr")))).alias("address")
    ).groupBy("date", "eni", "address").agg(F.sum("bytes").alias("_b"))
    totals = dated.groupBy("date", "eni").agg(F.sum("bytes").alias("_total"))
    return (
        per_address.join(totals, ["date", "eni"])
        .filter(F.col("_b") * F.lit(1.0 / share) >= F.col("_total"))
        .select("date", "eni", "address", F.col("_b").cast("double").alias("est_bytes"))
    )


def unlabelled_runners(runners: DataFrame, ci_ids: DataFrame, classified: DataFrame, windows: DataFrame) -> DataFrame:
    """Runner pods and billed pods whose CI job could not be identified, per period and project."""
    missing = ci_ids.filter(F.col("job_id").isNull()).select(
        "pod_name", F.col("window_start").alias("clamped_start"), "window_end"
    ).distinct()
    machine = runners.join(
        missing.withColumnRenamed("pod_name", "runner_name"), ["runner_name", "clamped_start", "window_end"], "left_semi"
    ).select(
        "period", F.col("runner_project_id").alias("project_id"), F.col("runner_name").alias("pod_name"),
        F.lit(None).cast("string").alias("line_key"), F.lit(0).cast("decimal(28,10)").alias("cost"),
    )
    pod_windows = windows.filter(~F.col("expired")).select("period", "resource_id", "usage_start", "usage_end", "clamped_start", "window_end")
    pods = (
        classified.filter((F.col("route") == "fargate") & F.col("project_id").isNotNull() & F.col("pod_name").isNotNull())
        .join(pod_windows, ["period", "resource_id", "usage_start", "usage_end"])
        .join(missing, ["pod_name", "clamped_start", "window_end"], "left_semi")
        .select("period", "project_id", "pod_name", "line_key", "cost")
    )
    both = machine.unionByName(pods)
    return both.groupBy("period", "project_id").agg(
        F.count_distinct("pod_name").alias("runners"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast(AMOUNT_TYPE).alias("cost"),
    )

NAT_TRAFFIC_BY_PROJECT_SQL = f"""
{_ledger_prefix()}
SELECT CAST(usage_start AS DATE) AS date, project_id, sum(bytes)::BIGINT AS bytes FROM job_bytes GROUP BY ALL
"""

JOB_COST_PER_MINUTE_SQL = f"""
{_ledger_prefix()},
jc AS (SELECT period, project_id, pipeline_id, job_id, sum(amount) AS cost FROM ledger WHERE bucket = 'job' GROUP BY ALL)
SELECT jc.period, jc.project_id, jc.pipeline_id, jc.job_id, jc.cost,
       (epoch_us(c.finished_at) - epoch_us(c.started_at)) / 60000000.0 AS minutes,
       jc.cost::DOUBLE / ((epoch_us(c.finished_at) - epoch_us(c.started_at)) / 60000000.0) AS cost_per_minute
FROM jc JOIN cj c ON c.job_id = jc.job_id AND c.project_id = jc.project_id
WHERE c.started_at IS NOT NULL AND c.finished_at IS NOT NULL AND c.finished_at > c.started_at
"""

UNCONSUMED_LINES_SQL = f"""
{_ledger_prefix()}
SELECT period, line_item_id, product_code, usage_type, resource_id, usage_start, cost, route FROM lines l
WHERE (route = 'volume' AND lk IN (SELECT lk FROM triaged WHERE outcome = 'pending')
       AND NOT EXISTS (SELECT 1 FROM first_hours f WHERE f.period = l.period AND f.jr = l.instance_tag))
   OR (route = 'network' AND lk IN (SELECT lk FROM net WHERE outcome = 'pending')
       AND NOT EXISTS (SELECT 1 FROM first_hours f WHERE f.period = l.period AND f.jr = l.resource_id))
"""

_SHARED_JOBS_SQL = """
shared AS (SELECT rj.* FROM rj
           WHERE EXISTS (SELECT 1 FROM lines l WHERE l.route = 'instance' AND l.resource_id = rj.resource_id AND l.usage_start = rj.usage_start)
             AND (SELECT count(*) FROM rj r2 WHERE r2.resource_id = rj.resource_id AND r2.usage_start = rj.usage_start) >= 2)"""

ATTACH_JOB_TIMES_SQL = f"""
{_ledger_prefix()}, {_SHARED_JOBS_SQL}
SELECT s.project_id, s.job_id, c.started_at,
       CASE WHEN c.job_id IS NOT NULL THEN coalesce(c.finished_at, TIMESTAMPTZ '2025-02-04 10:00:00+00') END AS finished_at,
       c.job_id IS NOT NULL AS found
FROM (SELECT DISTINCT project_id, job_id FROM shared) s LEFT JOIN cj c ON c.job_id = s.job_id AND c.project_id = s.project_id
"""

JOB_OVERLAPS_SQL = f"""
{_ledger_prefix()}, {_SHARED_JOBS_SQL}
SELECT h.resource_id, h.usage_start, h.usage_end, s.job_rank, s.job_id,
       CASE WHEN c.job_id IS NULL OR c.started_at IS NULL THEN 0
            ELSE greatest(0, epoch_us(least(h.usage_end, coalesce(c.finished_at, TIMESTAMPTZ '2025-02-04 10:00:00+00')))
                           - epoch_us(greatest(h.usage_start, c.started_at))) END::BIGINT AS overlap_us
FROM shared s JOIN (SELECT DISTINCT resource_id, usage_start, usage_end FROM lines WHERE route = 'instance') h
  USING (resource_id, usage_start)
LEFT JOIN cj c ON c.job_id = s.job_id AND c.project_id = s.project_id
"""

MACHINE_BUSY_SHARE_SQL = f"""
{_ledger_prefix()},
h AS (SELECT DISTINCT resource_id, usage_start, usage_end FROM lines WHERE route = 'instance'),
j AS (SELECT h.resource_id, h.usage_start, h.usage_end,
             CASE WHEN c.job_id IS NOT NULL AND c.started_at IS NOT NULL
                  THEN greatest(epoch_us(c.started_at), epoch_us(h.usage_start)) END AS s,
             CASE WHEN c.job_id IS NOT NULL AND c.started_at IS NOT NULL
                  THEN least(epoch_us(coalesce(c.finished_at, TIMESTAMPTZ '2025-02-04 10:00:00+00')), epoch_us(h.usage_end)) END AS e
      FROM h JOIN rj USING (resource_id, usage_start) LEFT JOIN cj c ON c.job_id = rj.job_id AND c.project_id = rj.project_id),
v AS (SELECT *, max(e) OVER (PARTITION BY resource_id, usage_start, usage_end ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM j WHERE e > s),
busy AS (SELECT resource_id, usage_start, usage_end, sum(greatest(0, e - greatest(s, coalesce(reach, s)))) AS busy_us
         FROM v GROUP BY ALL),
n AS (SELECT resource_id, usage_start, usage_end, count(*) AS jobs FROM j GROUP BY ALL)
SELECT n.resource_id, n.usage_start, n.usage_end, n.jobs, coalesce(b.busy_us, 0)::BIGINT AS busy_us,
       CASE WHEN epoch_us(n.usage_end) > epoch_us(n.usage_start)
            THEN coalesce(b.busy_us, 0) / (epoch_us(n.usage_end) - epoch_us(n.usage_start)) END AS busy_share
FROM n LEFT JOIN busy b USING (resource_id, usage_start, usage_end)
"""

PROJECT_REPORT_SQL = f"""
{_ledger_prefix()},
jc AS (SELECT period, project_id, pipeline_id, job_id, sum(amount) AS cost FROM ledger WHERE bucket = 'job' GROUP BY ALL),
pl AS (SELECT period, project_id, pipeline_id, list({{'job_id': job_id, 'cost': cost}} ORDER BY job_id) AS jobs FROM jc GROUP BY ALL),
pr AS (SELECT period, project_id, list({{'pipeline_id': pipeline_id, 'jobs': jobs}} ORDER BY pipeline_id) AS pipelines FROM pl GROUP BY ALL),
cc AS (SELECT period, project_id, sum(amount) AS cache_cost FROM ledger WHERE bucket = 'cache' GROUP BY ALL)
SELECT coalesce(pr.period, cc.period) AS period, coalesce(pr.project_id, cc.project_id) AS project_id,
       cc.cache_cost, pr.pipelines
FROM pr FULL JOIN cc ON pr.period = cc.period AND pr.project_id = cc.project_id
"""


def _unlabelled_sql() -> str:
    from costlens.operators.classify import ROUTED_LINES_SQL
    from costlens.operators.resolve import LOOKUP_WINDOWS_SQL, RESOLVE_CI_IDS_SQL, RESOLVE_RUNNERS_SQL

    return f"""
WITH lines AS ({ROUTED_LINES_SQL}),
w AS ({LOOKUP_WINDOWS_SQL}),
missing AS (SELECT DISTINCT pod_name, window_start, window_end FROM ({RESOLVE_CI_IDS_SQL}) WHERE job_id IS NULL),
hours AS (SELECT DISTINCT period, resource_id, usage_start FROM lines WHERE route = 'instance'),
machine AS (SELECT hr.period, r.runner_project_id AS project_id, r.runner_name AS pod_name, 0::DECIMAL(28,10) AS cost
            FROM ({RESOLVE_RUNNERS_SQL}) r JOIN w USING (resource_id, usage_start) JOIN hours hr USING (resource_id, usage_start)
            JOIN missing m ON m.pod_name = r.runner_name AND m.window_start = w.clamped_start AND m.window_end = w.window_end),
pods AS (SELECT l.period, l.project_id, l.pod_name, l.cost
         FROM lines l JOIN w USING (resource_id, usage_start, usage_end)
         JOIN missing m ON m.pod_name = l.pod_name AND m.window_start = w.clamped_start AND m.window_end = w.window_end
         WHERE l.route = 'fargate' AND l.project_id IS NOT NULL AND l.pod_name IS NOT NULL AND NOT w.expired)
SELECT period, project_id, count(DISTINCT pod_name) AS runners, sum(cost)::DECIMAL(38,10) AS cost
FROM (SELECT * FROM machine UNION ALL SELECT * FROM pods) GROUP BY ALL
"""


UNLABELLED_RUNNERS_SQL = _unlabelled_sql()
