"""Incremental reruns: which periods are stale, what changed since the last report, and the
lookup cache that lets attribution outlive log retention."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.money import AMOUNT_TYPE
from costlens.operators.resolve import label_targets
from costlens.sources.deliveries import latest_delivery


def _month_start(d: date) -> date:
    return date(d.year, d.month, 1)


def _add_months(d: date, n: int) -> date:
    m = d.month - 1 + n
    return date(d.year + m // 12, m % 12 + 1, 1)


def period_name(first_day: date) -> str:
    """'YYYYMM01-YYYYMM01' for the month starting at ``first_day``."""
    return f"{first_day:%Y%m%d}-{_add_months(first_day, 1):%Y%m%d}"


def considered_periods(as_of: datetime) -> list[str]:
    """The calendar month of ``as_of`` and the month before (deliveries restate both)."""
    this = _month_start(as_of.astimezone(timezone.utc).date() if as_of.tzinfo else as_of.date())
    return [period_name(_add_months(this, -1)), period_name(this)]


def published_keys(published_runs: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Last published key per period, from the given run table and this library's own manifest."""
    runs = published_runs.select("period", "key", F.col("published_at").cast("timestamp").alias("published_at"))
    if manifest is not None:
        runs = runs.unionByName(manifest.select("period", "key", F.col("published_at").cast("timestamp")))
    last = Window.partitionBy("period").orderBy(F.col("published_at").desc(), F.col("key").desc())
    return runs.withColumn("_rn", F.row_number().over(last)).filter("_rn = 1").select(
        "period", F.col("key").alias("published_key")
    )


def stale_periods(
    deliveries: DataFrame,
    published_runs: DataFrame,
    periods: list[str],
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Considered periods whose latest delivery is not the one last published."""
    latest = latest_delivery(deliveries).filter(F.col("period").isin(*periods))
    return (
        latest.join(published_keys(published_runs, manifest), "period", "left")
        .filter(F.col("published_key").isNull() | (F.col("published_key") != F.col("key")))
        .select("period", "key", "published_key")
    )


def _rounded(c: Column) -> Column:
    return F.round(c.cast(AMOUNT_TYPE), 10)


def job_cost_changes(job_costs: DataFrame, prior_costs: DataFrame, stale: DataFrame) -> DataFrame:
    """Job costs of stale periods that are new or differ from the previous report at 10 places."""
    keys = ["period", "project_id", "pipeline_id", "job_id"]
    prior = (
        prior_costs.filter(F.col("job_id").isNotNull())
        .groupBy(*keys)
        .agg(F.max("job_cost").alias("_prior"))
    )
    current = job_costs.filter(
        F.col("project_id").isNotNull() & F.col("pipeline_id").isNotNull() & F.col("job_id").isNotNull()
    ).join(F.broadcast(stale.select("period")), "period", "left_semi")
    return (
        current.join(prior, keys, "left")
        .filter(F.col("_prior").isNull() | (_rounded(F.col("cost")) != _rounded(F.col("_prior"))))
        .select("period", F.col("project_id").alias("repo_id"), "pipeline_id", "job_id", F.col("cost").cast(AMOUNT_TYPE))
    )


def cache_cost_changes(project_report: DataFrame, prior_costs: DataFrame, stale: DataFrame) -> DataFrame:
    """Project cache costs of stale periods that are new or differ from the previous report."""
    prior = (
        prior_costs.filter(F.col("cache_cost").isNotNull())
        .groupBy("period", "project_id")
        .agg(F.max("cache_cost").alias("_prior"))
    )
    current = project_report.filter(F.col("cache_cost").isNotNull()).join(
        F.broadcast(stale.select("period")), "period", "left_semi"
    )
    return (
        current.join(prior, ["period", "project_id"], "left")
        .filter(F.col("_prior").isNull() | (_rounded(F.col("cache_cost")) != _rounded(F.col("_prior"))))
        .select(
            "period",
            F.col("project_id").alias("repo_id"),
            F.substring("period", 1, 6).alias("date"),
            F.col("cache_cost").cast(AMOUNT_TYPE).alias("cost"),
        )
    )


LOOKUP_KEY = ["kind", "id", "start_time", "end_time"]


def _json_text(c: Column) -> Column:
    """A string as JSON text (quoted and escaped), null stays null."""
    return F.when(c.isNotNull(), F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1))


def run_lookups(run, periods: list[str] | None = None) -> DataFrame:
    """This run's log lookups keyed on their unclamped padded window, results as JSON text.

    ``run`` is an :class:`~costlens.plans.attribution.Attribution`; ``periods`` keeps the lookups that the lines
    of these periods needed.
    """
    wanted = F.lit(True) if periods is None else F.col("period").isin(*periods)
    hostnames = run.hostnames.filter(wanted)
    hosts = hostnames.select(
        F.lit("ec2_hostname").alias("kind"),
        F.col("resource_id").alias("id"),
        F.col("window_start").alias("start_time"),
        F.col("window_end").alias("end_time"),
        _json_text(F.col("hostname")).alias("result"),
    )
    searched = hostnames.filter(F.col("hostname").isNotNull() & ~F.col("expired"))
    # A machine hour billed in two periods has its runners in both.
    names = run.runner_candidates.filter(wanted).groupBy("hostname", "window_start", "window_end").agg(
        F.array_sort(F.collect_set(F.struct("_pos", "first_seen", "runner_name"))).alias("_r")
    )
    runner_lists = (
        searched.select("hostname", "window_start", "window_end")
        .distinct()
        .join(names, ["hostname", "window_start", "window_end"], "left")
        .select(
            F.lit("ec2_runner_name").alias("kind"),
            F.col("hostname").alias("id"),
            F.col("window_start").alias("start_time"),
            F.col("window_end").alias("end_time"),
            F.to_json(F.coalesce(F.transform("_r", lambda x: x["runner_name"]), F.array().cast("array<string>"))).alias(
                "result"
            ),
        )
    )
    ci_ids, pod_ips = run.ci_ids, run.pod_ips
    if periods is not None:
        # Pods carry no period: theirs are the searches that the lines of these periods lead to.
        pod_window = ["pod_name", "window_start", "window_end"]
        targets = label_targets(run.runners.filter(wanted), run.windows.filter(wanted))
        ci_ids = ci_ids.join(targets.select(*pod_window), pod_window, "left_semi")
        pod_ips = pod_ips.join(targets.select(*pod_window), pod_window, "left_semi")
    ids = ci_ids.select(
        F.lit("ci_ids").alias("kind"),
        F.col("pod_name").alias("id"),
        F.col("padded_start").alias("start_time"),
        F.col("window_end").alias("end_time"),
        F.when(F.col("job_id").isNotNull(), F.to_json(F.struct("pipeline_id", "job_id"))).alias("result"),
    )
    ips = pod_ips.select(
        F.lit("pod_ip").alias("kind"),
        F.col("pod_name").alias("id"),
        F.col("padded_start").alias("start_time"),
        F.col("window_end").alias("end_time"),
        _json_text(F.col("pod_ip")).alias("result"),
    )
    iso = "yyyy-MM-dd'T'HH:mm:ssXXX"
    shared = run.shared_jobs.filter(wanted).join(
        run.windows.filter(wanted).select("resource_id", "usage_start", "window_start", "window_end"), ["resource_id", "usage_start"]
    )
    job_times = shared.join(run.job_times_attached, ["project_id", "job_id"]).select(
        F.lit("gitlab_jobs").alias("kind"),
        F.concat_ws("/", "project_id", "job_id").alias("id"),
        F.col("window_start").alias("start_time"),
        F.col("window_end").alias("end_time"),
        F.when(
            F.col("found"),
            F.to_json(
                F.struct(
                    F.date_format("started_at", iso).alias("started_at"),
                    F.date_format("finished_at", iso).alias("finished_at"),
                )
            ),
        ).alias("result"),
    )
    out = hosts
    for part in (runner_lists, ids, ips, job_times):
        out = out.unionByName(part)
    return out.dropDuplicates(LOOKUP_KEY)


def merge_resolutions(saved: DataFrame, lookups: DataFrame) -> DataFrame:
    """Saved lookups keep their earliest answer (misses included); new keys are added."""
    first = Window.partitionBy(*LOOKUP_KEY).orderBy(F.col("written_at").asc(), F.col("result").asc_nulls_first())
    kept = (
        saved.select(*LOOKUP_KEY, "result", "written_at")
        .withColumn("_rn", F.row_number().over(first))
        .filter("_rn = 1")
        .select(*LOOKUP_KEY, "result", F.lit("cache").alias("source"))
    )
    new = lookups.join(kept.select(*LOOKUP_KEY), LOOKUP_KEY, "left_anti").select(
        *LOOKUP_KEY, "result", F.lit("new").alias("source")
    )
    return kept.unionByName(new)


# Reference SQL (DuckDB) for the default considered periods (as_of 2025-02-04: January and
# February 2025).
def _sql_parts() -> tuple[str, str]:
    from costlens.operators.reports import _ledger_prefix
    from costlens.sources.deliveries import LATEST_DELIVERY_SQL

    return LATEST_DELIVERY_SQL, _ledger_prefix()


_LATEST_SQL, _LEDGER_PREFIX = _sql_parts()

STALE_PERIODS_SQL = f"""
SELECT l.period, l.key, p.key AS published_key
FROM ({_LATEST_SQL}) l LEFT JOIN published_runs p USING (period)
WHERE l.period IN ('20250101-20250201', '20250201-20250301') AND (p.key IS NULL OR p.key <> l.key)
"""

_PRIOR_SQL = """
SELECT period, project_id, pl.pipeline_id AS pipeline_id, jb.job_id AS job_id,
       round(jb.cost::DECIMAL(38,12), 10)::DECIMAL(38,10) AS job_cost
FROM (SELECT period, project_id, unnest(pipelines) AS pl FROM prior_project_costs)
CROSS JOIN LATERAL (SELECT unnest(pl.jobs) AS jb)
"""

JOB_COST_CHANGES_SQL = f"""
{_LEDGER_PREFIX},
jc AS (SELECT period, project_id, pipeline_id, job_id, sum(amount) AS cost FROM ledger WHERE bucket = 'job' GROUP BY ALL),
prior AS (SELECT period, project_id, pipeline_id, job_id, max(job_cost) AS prior_cost FROM ({_PRIOR_SQL}) GROUP BY ALL),
stale AS ({STALE_PERIODS_SQL})
SELECT jc.period, jc.project_id AS repo_id, jc.pipeline_id, jc.job_id, jc.cost
FROM jc LEFT JOIN prior USING (period, project_id, pipeline_id, job_id)
WHERE jc.period IN (SELECT period FROM stale) AND jc.project_id IS NOT NULL AND jc.pipeline_id IS NOT NULL
  AND jc.job_id IS NOT NULL AND (prior.prior_cost IS NULL OR prior.prior_cost <> jc.cost)
"""

CACHE_COST_CHANGES_SQL = f"""
{_LEDGER_PREFIX},
cc AS (SELECT period, project_id, sum(amount) AS cost FROM ledger WHERE bucket = 'cache' GROUP BY ALL),
prior AS (SELECT period, project_id, max(round(cache_cost::DECIMAL(38,12), 10)::DECIMAL(38,10)) AS prior_cost
          FROM prior_project_costs WHERE cache_cost IS NOT NULL GROUP BY ALL),
stale AS ({STALE_PERIODS_SQL})
SELECT cc.period, cc.project_id AS repo_id, left(cc.period, 6) AS date, cc.cost
FROM cc LEFT JOIN prior USING (period, project_id)
WHERE cc.period IN (SELECT period FROM stale) AND (prior.prior_cost IS NULL OR prior.prior_cost <> cc.cost)
"""
