"""Allocation of pooled costs to CI jobs, projects, base and unallocated.

Every allocator returns rows of one shape (``ALLOCATION_COLUMNS``); a line's amounts always add
up to its cost exactly (see ``costlens.functions.money``). ``line_key`` identifies the billing
line a row came from; NAT rows come from an hourly pool and carry the pool's key instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.config import AttributionConfig
from costlens.functions.money import AMOUNT_TYPE, to_units, units_to_amount, weighted_split
from costlens.operators.resolve import overlap_us

ALLOCATION_COLUMNS = (
    "period",
    "line_key",
    "line_item_id",
    "resource_id",
    "usage_start",
    "route",
    "bucket",
    "cost_key",
    "project_id",
    "pipeline_id",
    "job_id",
    "amount",
    "line_cost",
)

def null_str():
    return F.lit(None).cast("string")


def _rows(df: DataFrame, bucket, cost_key, amount, project=None, pipeline=None, job=None) -> DataFrame:
    """Project any intermediate onto the allocation row shape."""
    return df.select(
        "period",
        "line_key",
        "line_item_id",
        "resource_id",
        "usage_start",
        "route",
        (F.lit(bucket) if isinstance(bucket, str) else bucket).alias("bucket"),
        (cost_key if cost_key is not None else null_str()).alias("cost_key"),
        (project if project is not None else null_str()).alias("project_id"),
        (pipeline if pipeline is not None else null_str()).alias("pipeline_id"),
        (job if job is not None else null_str()).alias("job_id"),
        amount.cast(AMOUNT_TYPE).alias("amount"),
        F.col("cost").alias("line_cost"),
    )


def job_times(current_jobs: DataFrame, cfg: AttributionConfig) -> DataFrame:
    as_of = F.timestamp_micros(F.lit(cfg.as_of_micros()))
    return current_jobs.select(
        "job_id",
        "project_id",
        F.col("started_at").cast("timestamp").alias("_js"),
        F.coalesce(F.col("finished_at").cast("timestamp"), as_of).alias("_je"),
    )


def split_by_run_time(lines: DataFrame, jobs: DataFrame, times: DataFrame) -> DataFrame:
    """Split each line among the jobs of its job-supplying resource hour by run time in the line.

    ``lines`` carries ``_jr``/``_jh``: the resource hour whose jobs pay (the line's own hour for
    machine hours, the machine's first hour for its volumes and network). One job takes the whole
    cost; with several, each gets cost * overlap / total overlap, truncated, and the first job the
    remainder; if no job overlaps, the first job pays all.
    """
    j = jobs.select(
        "period",
        F.col("resource_id").alias("_jr"),
        F.col("usage_start").alias("_jh"),
        "job_rank",
        "project_id",
        "pipeline_id",
        "job_id",
    )
    rows = (
        lines.drop("project_id").join(j, ["period", "_jr", "_jh"])
        .join(times, ["job_id", "project_id"], "left")
        .withColumn("_weight", overlap_us(F.col("usage_start"), F.col("usage_end"), F.col("_js"), F.col("_je")))
        .withColumn("_units", to_units(F.col("cost")))
    )
    split = weighted_split(rows, ["_jr", "_jh", "line_key"], "_units", "_weight", [F.col("job_rank")])
    return split.withColumn("share", units_to_amount(F.col("amount_units")))


def _hours_with_jobs(jobs: DataFrame) -> DataFrame:
    return jobs.select("period", F.col("resource_id").alias("_jr"), F.col("usage_start").alias("_jh")).distinct()


def allocate_with_jobs(lines: DataFrame, jobs: DataFrame, times: DataFrame) -> DataFrame:
    """Lines (with ``_jr``/``_jh``) split among jobs, or wholly to base when that hour has none."""
    shared = split_by_run_time(lines, jobs, times)
    job_rows = _rows(
        shared, "job", None, F.col("share"), F.col("project_id"), F.col("pipeline_id"), F.col("job_id")
    )
    idle = lines.join(_hours_with_jobs(jobs), ["period", "_jr", "_jh"], "left_anti")
    return job_rows.unionByName(_rows(idle, "base", F.col("default_key"), F.col("cost")))


def instance_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("route") == "instance").withColumn("_jr", F.col("resource_id")).withColumn(
        "_jh", F.col("usage_start")
    )


def allocate_by_time(classified: DataFrame, jobs: DataFrame, times: DataFrame) -> DataFrame:
    """Per elastic machine line and job: the job's exact share of the line."""
    return split_by_run_time(instance_lines(classified), jobs, times)


def allocate_instances(classified: DataFrame, jobs: DataFrame, times: DataFrame) -> DataFrame:
    return allocate_with_jobs(instance_lines(classified), jobs, times)


def first_machine_hours(classified: DataFrame) -> DataFrame:
    """Each elastic machine's first billed hour in the period."""
    return (
        classified.filter(F.col("route") == "instance")
        .groupBy("period", "resource_id")
        .agg(F.min("usage_start").alias("_jh"))
        .withColumnRenamed("resource_id", "_jr")
    )


def triage_volumes(classified: DataFrame) -> DataFrame:
    """Volume lines: base (named like a permanent machine), unallocated (untagged) or pending."""
    base_names = (
        classified.filter(F.col("base_node"))
        .select("period", "name_tag")
        .distinct()
        .withColumn("_base", F.lit(True))
    )
    vols = classified.filter(F.col("route") == "volume")
    return vols.join(base_names, ["period", "name_tag"], "left").withColumn(
        "outcome",
        F.when(F.col("_base"), "base").when(F.col("instance_tag") == "", "unallocated").otherwise("pending"),
    ).drop("_base")


def nearest_machine_hours(volumes: DataFrame, classified: DataFrame) -> DataFrame:
    """Volume lines with the machine's instance hour nearest to each, the earlier on a tie.

    An as-of join without a cross product: machine hours and volume lines are sorted together
    per machine and each volume line looks back and ahead for the closest machine hour.
    """
    hours = (
        classified.filter(F.col("route") == "instance")
        .select("period", F.col("resource_id").alias("_jr"), F.col("usage_start").alias("_t"))
        .distinct()
        .withColumn("_hour", F.col("_t"))
        .withColumn("_is_hour", F.lit(1))
    )
    vols = volumes.withColumn("_jr", F.col("instance_tag")).withColumn("_t", F.col("usage_start")).withColumn(
        "_is_hour", F.lit(0)
    )
    both = vols.unionByName(hours, allowMissingColumns=True)
    order = [F.col("_t"), F.col("_is_hour").desc()]
    back = Window.partitionBy("period", "_jr").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy("period", "_jr").orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    located = (
        both.withColumn("_prev", F.last("_hour", ignorenulls=True).over(back))
        .withColumn("_next", F.first("_hour", ignorenulls=True).over(ahead))
        .filter(F.col("_is_hour") == 0)
    )
    prev_gap = F.unix_micros(F.col("_t")) - F.unix_micros(F.col("_prev"))
    next_gap = F.unix_micros(F.col("_next")) - F.unix_micros(F.col("_t"))
    nearest = F.when(F.col("_next").isNull(), F.col("_prev")).when(F.col("_prev").isNull(), F.col("_next")).when(
        prev_gap <= next_gap, F.col("_prev")
    ).otherwise(F.col("_next"))
    return (
        located.withColumn("_jh", nearest)
        .filter(F.col("_jh").isNotNull())
        .drop("_t", "_is_hour", "_hour", "_prev", "_next")
    )


def locate_volumes(triaged: DataFrame, classified: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Pending volume lines with the machine hour (``_jr``, ``_jh``) whose jobs pay for them."""
    pending = triaged.filter(F.col("outcome") == "pending").drop("outcome")
    if cfg.volume_hour == "nearest":
        return nearest_machine_hours(pending, classified)
    return pending.withColumn("_jr", F.col("instance_tag")).join(first_machine_hours(classified), ["period", "_jr"])


def allocate_volumes(
    triaged: DataFrame, classified: DataFrame, jobs: DataFrame, times: DataFrame, cfg: AttributionConfig
) -> DataFrame:
    """Pending volume lines take the jobs of their machine's first (or nearest) billed hour."""
    return allocate_with_jobs(locate_volumes(triaged, classified, cfg), jobs, times)


def _machine_lines(classified: DataFrame, cfg: AttributionConfig) -> DataFrame:
    marker = F.lit(False)
    for m in cfg.machine_markers:
        marker = marker | F.col("usage_type").contains(m)
    return classified.filter(marker)


def network_triage(classified: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Network lines tagged 'base_node' (permanent machine before any elastic hour), 'orphan'
    (no machine line at all) or 'pending' (allocated like the machine's first hour)."""
    machines = _machine_lines(classified, cfg).groupBy("period", "resource_id").agg(
        F.max("base_node").alias("_is_base"),
        F.min(F.when(F.col("route") == "instance", F.col("usage_start"))).alias("_first_elastic"),
    )
    net = classified.filter(F.col("route") == "network")
    return net.join(machines, ["period", "resource_id"], "left").withColumn(
        "outcome",
        F.when(F.col("_is_base").isNull(), "orphan")
        .when(
            F.col("_is_base") & (F.col("_first_elastic").isNull() | (F.col("usage_start") < F.col("_first_elastic"))),
            "base_node",
        )
        .otherwise("pending"),
    ).drop("_is_base", "_first_elastic")


def locate_network(net_triaged: DataFrame, classified: DataFrame) -> DataFrame:
    """Pending network lines with their machine's first billed hour."""
    pending = net_triaged.filter(F.col("outcome") == "pending").drop("outcome")
    return pending.withColumn("_jr", F.col("resource_id")).join(first_machine_hours(classified), ["period", "_jr"])


def allocate_node_network(
    net_triaged: DataFrame, classified: DataFrame, jobs: DataFrame, times: DataFrame
) -> DataFrame:
    return allocate_with_jobs(locate_network(net_triaged, classified), jobs, times)


def float_split_by_run_time(lines: DataFrame, jobs: DataFrame, times: DataFrame) -> DataFrame:
    """The original binary-float split of a line among its jobs.

    One job pays the float cost. With several, each job's time in the line's slot is multiplied
    by the cost and rounded to whole microseconds (half to even) before being divided by the
    total time; the first job then also takes the cost minus the sum of the shares. When no job
    has time in the slot, the first job pays everything.
    """
    j = jobs.select(
        "period",
        "period", F.col("resource_id").alias("_jr"), F.col("usage_start").alias("_jh"), "job_rank", "project_id", "pipeline_id", "job_id"
    )
    w = Window.partitionBy("_jr", "_jh", "line_key")
    rows = (
        lines.drop("project_id")
        .join(j, ["period", "_jr", "_jh"])
        .join(times, ["job_id", "project_id"], "left")
        .withColumn("_t", overlap_us(F.col("usage_start"), F.col("usage_end"), F.col("_js"), F.col("_je")).cast("double"))
        .withColumn("_c", F.col("cost").cast("double"))
        .withColumn("_n", F.count(F.lit(1)).over(w))
        .withColumn("_total", F.sum("_t").over(w))
        .withColumn("_share", F.when(F.col("_total") > 0, F.bround(F.col("_c") * F.col("_t"), 0) / F.col("_total")).otherwise(0.0))
        .withColumn("_given", F.sum("_share").over(w))
    )
    first = F.col("job_rank") == 1
    amount = (
        F.when(F.col("_n") == 1, F.col("_c"))
        .otherwise(F.col("_share") + F.when(first, F.col("_c") - F.col("_given")).otherwise(0.0))
    )
    return rows.select("period", "project_id", "pipeline_id", "job_id", amount.alias("amount"))


def float_job_costs(
    located: list[DataFrame], jobs: DataFrame, times: DataFrame, pod_allocations: DataFrame, nat_pools: DataFrame,
    job_bytes: DataFrame,
) -> DataFrame:
    """Job costs as the original computed them in binary floats (for comparison with the exact ledger)."""
    parts = [float_split_by_run_time(l, jobs, times) for l in located]
    parts.append(
        pod_allocations.filter(F.col("bucket") == "job").select(
            "period", "project_id", "pipeline_id", "job_id", F.col("amount").cast("double").alias("amount")
        )
    )
    totals = job_bytes.groupBy("period", "usage_start").agg(F.sum("bytes").alias("_tb"))
    parts.append(
        nat_pools.select("period", "usage_start", "pool_cost")
        .join(job_bytes, ["period", "usage_start"])
        .join(totals, ["period", "usage_start"])
        .filter(F.col("_tb") > 0)
        .select(
            "period", "project_id", "pipeline_id", "job_id",
            # A percentage first, as the original rounds it.
            (F.col("pool_cost").cast("double") * (F.col("bytes") * F.lit(100.0) / F.col("_tb")) / F.lit(100.0)).alias("amount"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("period", "project_id", "pipeline_id", "job_id").agg(F.sum("amount").alias("cost"))


def allocate_pods(classified: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each pod line wholly to its pod's job; without a job, unallocated under its resource key."""
    pod_jobs = jobs.filter(F.col("job_rank") == 1).select(
        "period", "resource_id", "usage_start", "project_id", "pipeline_id", "job_id", F.lit(True).alias("_has_job")
    )
    pods = classified.filter(F.col("route") == "fargate").drop("project_id")
    joined = pods.join(pod_jobs, ["period", "resource_id", "usage_start"], "left")
    has = F.coalesce(F.col("_has_job"), F.lit(False))
    return joined.select(
        "period",
        "line_key",
        "line_item_id",
        "resource_id",
        "usage_start",
        "route",
        F.when(has, "job").otherwise("unallocated").alias("bucket"),
        F.when(has, null_str()).otherwise(F.col("resource_key")).alias("cost_key"),
        "project_id",
        "pipeline_id",
        "job_id",
        F.col("cost").cast(AMOUNT_TYPE).alias("amount"),
        F.col("cost").alias("line_cost"),
    )


def nat_hourly_pool(classified: DataFrame) -> DataFrame:
    """All gateway traffic cost of an hour in one pool; the lowest gateway id decides the split."""
    return (
        classified.filter(F.col("route") == "nat")
        .groupBy("period", "usage_start")
        .agg(
            F.sum("cost").cast(AMOUNT_TYPE).alias("pool_cost"),
            F.min("nat_id").alias("nat_id"),
            F.count_distinct("nat_id").alias("gateways"),
            F.count(F.lit(1)).alias("lines"),
            F.min("usage_end").alias("usage_end"),
        )
        .withColumn("extra_gateways", F.col("gateways") > 1)
    )


def transfer_lines(classified: DataFrame, pod_ips: DataFrame, windows: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Pod network-transfer lines whose pod has a known address in its window."""
    addr = pod_ips.filter(F.col("pod_ip").isNotNull()).select(
        "pod_name", F.col("window_start").alias("clamped_start"), "window_end", "pod_ip"
    ).distinct()
    return (
        classified.filter((F.col("route") == "fargate") & F.col("usage_type").contains(cfg.transfer_usage_marker))
        .select("period", "line_key", "line_item_id", "resource_id", "usage_start", "usage_end", "pod_name")
        .join(
            windows.filter(~F.col("expired")).select("period", "resource_id", "usage_start", "usage_end", "clamped_start", "window_end"),
            ["period", "resource_id", "usage_start", "usage_end"],
        )
        .join(addr, ["pod_name", "clamped_start", "window_end"])
        .drop("clamped_start", "window_end")
    )


def job_network_bytes(line_bytes: DataFrame, jobs: DataFrame) -> DataFrame:
    """Gateway bytes per job and hour, counted once per transfer line that matched them.

    ``line_bytes`` holds the bytes of transfer lines, one row a flow or sums of several."""
    pod_jobs = jobs.filter(F.col("job_rank") == 1).select("period", "resource_id", "usage_start", "project_id", "pipeline_id", "job_id")
    return (
        line_bytes.filter(F.col("bytes").isNotNull())
        .join(pod_jobs, ["period", "resource_id", "usage_start"])
        .groupBy("period", "usage_start", "project_id", "pipeline_id", "job_id")
        .agg(F.sum("bytes").cast("bigint").alias("bytes"))
    )


def allocate_nat(pools: DataFrame, job_bytes: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Each hour's pool split among pod jobs by gateway bytes; otherwise to base as NAT traffic."""
    totals = job_bytes.groupBy("period", "usage_start").agg(F.sum("bytes").alias("_total")).filter(F.col("_total") > 0)
    pool = pools.select(
        "period",
        "usage_start",
        "pool_cost",
        F.concat(F.lit("nat:"), F.col("period"), F.lit(":"), F.unix_micros("usage_start").cast("string")).alias("line_key"),
    )
    shared_pools = pool.join(totals.select("period", "usage_start"), ["period", "usage_start"], "left_semi")
    rows = shared_pools.join(job_bytes, ["period", "usage_start"]).withColumn("_units", to_units(F.col("pool_cost")))
    split = weighted_split(
        rows,
        ["period", "usage_start"],
        "_units",
        "bytes",
        [F.col("job_id"), F.col("project_id"), F.col("pipeline_id")],
    )
    job_rows = split.select(
        "period",
        "line_key",
        null_str().alias("line_item_id"),
        null_str().alias("resource_id"),
        "usage_start",
        F.lit("nat").alias("route"),
        F.lit("job").alias("bucket"),
        null_str().alias("cost_key"),
        "project_id",
        "pipeline_id",
        "job_id",
        units_to_amount(F.col("amount_units")).alias("amount"),
        F.col("pool_cost").cast("decimal(28,10)").alias("line_cost"),
    )
    base_rows = pool.join(totals.select("period", "usage_start"), ["period", "usage_start"], "left_anti").select(
        "period",
        "line_key",
        null_str().alias("line_item_id"),
        null_str().alias("resource_id"),
        "usage_start",
        F.lit("nat").alias("route"),
        F.lit("base").alias("bucket"),
        F.lit(cfg.nat_base_key).alias("cost_key"),
        null_str().alias("project_id"),
        null_str().alias("pipeline_id"),
        null_str().alias("job_id"),
        F.col("pool_cost").alias("amount"),
        F.col("pool_cost").cast("decimal(28,10)").alias("line_cost"),
    )
    return job_rows.unionByName(base_rows)


def project_cache_usage(inventory: DataFrame) -> DataFrame:
    """Bytes and percentage share of each project in the cache bucket."""
    per_project = inventory.groupBy("project_id").agg(F.sum("size").cast("bigint").alias("bytes"))
    total = per_project.agg(F.sum("bytes").alias("_total")).withColumn("_k", F.lit(1))
    # ``total`` is a single aggregate row: broadcasting it is bounded by construction.
    return (
        per_project.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .select(
            "project_id",
            "bytes",
            F.when(F.col("_total") > 0, F.lit(100.0) * F.col("bytes") / F.col("_total")).alias("share_pct"),
        )
    )


# Parts that the lines of one cache bucket are dealt out over to meet the project list.
CACHE_PARTS = 64


def allocate_cache(classified: DataFrame, inventory: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Each cache storage line split among the bucket's projects by stored bytes.

    Each project's share is ``units * bytes div total`` and the lowest project id with bytes takes
    what truncation leaves. The result is one row per (line, project) by definition, so these rows are
    only ever streamed: a first pass adds up what the other projects get of each line, a second one
    writes their rows, and neither sorts nor groups the pairs themselves.
    """
    lines = classified.filter(F.col("route") == "cache").drop("project_id").withColumn("_units", to_units(F.col("cost")))
    sizes = inventory.groupBy("project_id").agg(F.coalesce(F.sum("size").cast("bigint"), F.lit(0)).alias("_bytes"))
    # One aggregate row over the listing: its two values are applied as literals.
    stats = sizes.agg(
        F.sum("_bytes").alias("total"), F.min(F.when(F.col("_bytes") > 0, F.col("project_id"))).alias("first")
    ).first()
    total = int(stats["total"] or 0)
    if total <= 0:
        return _rows(lines, "unallocated", F.col("default_key"), F.col("cost"))
    first = F.lit(stats["first"])
    others = sizes.filter(~F.col("project_id").eqNullSafe(first))
    share = F.expr(f"(cast(_units as decimal(38,0)) * cast(_bytes as decimal(38,0))) div cast({total} as decimal(38,0))")
    given = (
        _line_projects(lines.select("line_key", "_units"), others)
        .groupBy("line_key")
        .agg(F.sum(share).alias("_given"))
    )
    rest = lines.join(given, "line_key", "left").withColumn("_rest", F.col("_units") - F.coalesce("_given", F.lit(0)))
    return _rows(_line_projects(lines, others), "cache", None, units_to_amount(share), F.col("project_id")).unionByName(
        _rows(rest, "cache", None, units_to_amount(F.col("_rest")), first)
    )


def _line_projects(lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every line with every project of ``sizes``.

    Lines are dealt out over ``CACHE_PARTS`` parts and the project list is repeated for each, so the join is an
    equality at any size. The number of tasks is fixed because little input makes very many rows.
    """
    dealt = lines.withColumn("_part", F.pmod(F.hash("line_key"), F.lit(CACHE_PARTS))).repartition(CACHE_PARTS, "_part")
    return dealt.join(sizes.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(CACHE_PARTS - 1)))), "_part")


def cost_ledger(
    classified: DataFrame,
    triaged_volumes: DataFrame,
    net_triaged: DataFrame,
    allocations: list[DataFrame],
) -> DataFrame:
    """Every current line's outcome in one ledger (nat lines through their hourly pool)."""
    direct = classified.filter(F.col("route").isin("base", "unallocated"))
    by_resource = F.col("rule").isin(10, 13)
    key = F.when(by_resource, F.col("resource_key")).otherwise(F.col("default_key"))
    parts = [
        _rows(direct, F.col("route"), key, F.col("cost")),
        _rows(triaged_volumes.filter(F.col("outcome") != "pending"), F.col("outcome"), F.col("default_key"), F.col("cost")),
        _rows(net_triaged.filter(F.col("outcome") == "base_node"), "base", F.col("default_key"), F.col("cost")),
        _rows(net_triaged.filter(F.col("outcome") == "orphan"), "unallocated", F.col("default_key"), F.col("cost")),
    ]
    ledger = parts[0]
    for p in parts[1:] + allocations:
        ledger = ledger.unionByName(p.select(*ALLOCATION_COLUMNS))
    return ledger


# Reference SQL (DuckDB) for the allocations and the ledger, stated directly from their
# definitions: integer units of 1e-10, shares truncated toward zero, the remainder to one row.
def _sql_inputs() -> tuple[str, str, str, str, str]:
    from costlens.operators.classify import ROUTED_LINES_SQL
    from costlens.operators.resolve import LOOKUP_WINDOWS_SQL, RESOLVE_POD_IPS_SQL, RESOURCE_JOBS_SQL
    from costlens.sources.jobs import UPSERT_CI_JOBS_SQL

    return ROUTED_LINES_SQL, RESOURCE_JOBS_SQL, UPSERT_CI_JOBS_SQL, LOOKUP_WINDOWS_SQL, RESOLVE_POD_IPS_SQL


_ROUTED, _JOBS, _CI, _WINDOWS, _POD_IPS = _sql_inputs()
_AS_OF = "TIMESTAMPTZ '2025-02-04 10:00:00+00'"
_TO_AMOUNT = "::DECIMAL(28,0) * 0.0000000001::DECIMAL(11,10)"

# Every current line once, numbered so identical lines stay separate rows.
_LINES = f"lines AS MATERIALIZED (SELECT *, row_number() OVER () AS lk FROM ({_ROUTED}))"
_BASE = f"""{_LINES},
rj AS MATERIALIZED ({_JOBS}),
cj AS MATERIALIZED ({_CI}),
first_hours AS (SELECT period, resource_id AS jr, min(usage_start) AS jh FROM lines WHERE route = 'instance' GROUP BY ALL),
triaged AS (SELECT v.*, CASE WHEN EXISTS (SELECT 1 FROM lines b WHERE b.rule = 6 AND b.period = v.period AND b.name_tag = v.name_tag) THEN 'base'
                             WHEN v.instance_tag = '' THEN 'unallocated' ELSE 'pending' END AS outcome
            FROM lines v WHERE v.route = 'volume'),
machines AS (SELECT period, resource_id, bool_or(rule = 6) AS is_base, min(usage_start) FILTER (WHERE route = 'instance') AS first_elastic
             FROM lines WHERE contains(usage_type, 'BoxUsage:') GROUP BY ALL),
net AS (SELECT n.*, CASE WHEN m.resource_id IS NULL THEN 'orphan'
                         WHEN m.is_base AND (m.first_elastic IS NULL OR n.usage_start < m.first_elastic) THEN 'base_node'
                         ELSE 'pending' END AS outcome
        FROM lines n LEFT JOIN machines m USING (period, resource_id) WHERE n.route = 'network')"""


def _split_sql(located: str) -> str:
    """Rows of ``located`` (lines with jr, jh: the machine hour whose jobs pay) split by run time."""
    return f"""
(WITH x AS (SELECT l.lk, l.period, l.line_item_id, l.resource_id, l.usage_start, l.route, l.cost, rj.job_rank,
                   rj.project_id, rj.pipeline_id, rj.job_id, count(*) OVER (PARTITION BY l.lk) AS njobs,
                   CASE WHEN cj.job_id IS NULL OR cj.started_at IS NULL THEN 0
                        ELSE greatest(0, epoch_us(least(l.usage_end, coalesce(cj.finished_at, {_AS_OF})))
                                       - epoch_us(greatest(l.usage_start, cj.started_at))) END AS w,
                   CAST(l.cost * 10000000000 AS HUGEINT) AS u
            FROM ({located}) l JOIN rj ON rj.resource_id = l.jr AND rj.usage_start = l.jh
            LEFT JOIN cj ON cj.job_id = rj.job_id AND cj.project_id = rj.project_id),
 y AS (SELECT *, CASE WHEN njobs = 1 THEN 1 ELSE w END AS w2 FROM x),
 z AS (SELECT *, sum(w2) OVER (PARTITION BY lk) AS tw FROM y),
 s AS (SELECT *, CASE WHEN tw > 0 THEN (u * w2) // tw ELSE 0 END AS sh FROM z)
 SELECT lk, period, line_item_id, resource_id, usage_start, route, job_rank, project_id, pipeline_id, job_id,
        (sh + CASE WHEN job_rank = 1 THEN u - sum(sh) OVER (PARTITION BY lk) ELSE 0 END){_TO_AMOUNT} AS amount
 FROM s)"""


def _allocated_sql(located: str) -> str:
    """Split rows as 'job' rows, plus a 'base' row for each line whose hour has no jobs."""
    return f"""
SELECT period, line_item_id, resource_id, usage_start, route, 'job' AS bucket, NULL::VARCHAR AS cost_key,
       project_id, pipeline_id, job_id, amount FROM {_split_sql(located)}
UNION ALL
SELECT l.period, l.line_item_id, l.resource_id, l.usage_start, l.route, 'base', l.default_key, NULL, NULL, NULL, l.cost::DECIMAL(38,10)
FROM ({located}) l WHERE NOT EXISTS (SELECT 1 FROM rj WHERE rj.resource_id = l.jr AND rj.usage_start = l.jh)"""


_INSTANCE_LINES = "SELECT *, resource_id AS jr, usage_start AS jh FROM lines WHERE route = 'instance'"
_VOLUME_LINES = """SELECT t.*, f.jr, f.jh FROM triaged t JOIN first_hours f ON f.period = t.period AND f.jr = t.instance_tag
                   WHERE t.outcome = 'pending'"""
_NETWORK_LINES = """SELECT n.*, f.jr, f.jh FROM net n JOIN first_hours f ON f.period = n.period AND f.jr = n.resource_id
                    WHERE n.outcome = 'pending'"""
_ALLOC_COLS = "period, line_item_id, resource_id, usage_start, bucket, cost_key, project_id, pipeline_id, job_id, amount"

ALLOCATE_BY_TIME_SQL = f"""
WITH {_BASE}
SELECT period, line_item_id, resource_id, usage_start, job_rank, project_id, pipeline_id, job_id, amount AS share
FROM {_split_sql(_INSTANCE_LINES)}
"""

ALLOCATE_INSTANCES_SQL = f"WITH {_BASE} SELECT {_ALLOC_COLS} FROM ({_allocated_sql(_INSTANCE_LINES)})"
ALLOCATE_VOLUMES_SQL = f"WITH {_BASE} SELECT {_ALLOC_COLS} FROM ({_allocated_sql(_VOLUME_LINES)})"
ALLOCATE_NODE_NETWORK_SQL = f"WITH {_BASE} SELECT {_ALLOC_COLS} FROM ({_allocated_sql(_NETWORK_LINES)})"

TRIAGE_VOLUMES_SQL = f"""
WITH {_BASE}
SELECT period, line_item_id, resource_id, usage_start, name_tag, instance_tag, cost, outcome FROM triaged
"""

BASE_NODE_NETWORK_SQL = f"""
WITH {_BASE}
SELECT period, line_item_id, resource_id, usage_start, cost, default_key AS cost_key FROM net WHERE outcome = 'base_node'
"""

ORPHAN_NETWORK_SQL = f"""
WITH {_BASE}
SELECT period, line_item_id, resource_id, usage_start, cost, default_key AS cost_key FROM net WHERE outcome = 'orphan'
"""

_PODS = """
pods AS (SELECT l.*, j.project_id AS job_project, j.pipeline_id, j.job_id
         FROM lines l LEFT JOIN rj j ON j.resource_id = l.resource_id AND j.usage_start = l.usage_start AND j.job_rank = 1
         WHERE l.route = 'fargate')"""

ALLOCATE_PODS_SQL = f"""
WITH {_BASE}, {_PODS}
SELECT period, line_item_id, resource_id, usage_start,
       CASE WHEN job_id IS NULL THEN 'unallocated' ELSE 'job' END AS bucket,
       CASE WHEN job_id IS NULL THEN resource_key END AS cost_key,
       job_project AS project_id, pipeline_id, job_id, cost::DECIMAL(38,10) AS amount
FROM pods
"""

_NAT = f"""
pools AS (SELECT period, usage_start, sum(cost) AS pool_cost, min(nat_id) AS nat_id, count(DISTINCT nat_id) AS gateways,
                 count(*) AS lines FROM lines WHERE route = 'nat' GROUP BY ALL),
w AS ({_WINDOWS}),
ips AS ({_POD_IPS}),
flows AS (SELECT ts, log_stream, CASE WHEN regexp_matches(p[1], '^-?[0-9]+$') THEN TRY_CAST(p[1] AS BIGINT) END AS bytes,
                 nullif(p[2], '-') AS dst_addr, nullif(p[3], '-') AS src_addr
          FROM (SELECT ts, log_stream, string_split(message, ' ') AS p FROM flow_records)
          WHERE len(p) = 11 AND NOT list_contains(p, '')),
transfer AS (SELECT l.lk, l.period, l.line_item_id, l.resource_id, l.usage_start, l.usage_end, l.pod_name, i.pod_ip
             FROM lines l JOIN w USING (resource_id, usage_start, usage_end)
             JOIN ips i ON i.pod_name = l.pod_name AND i.window_start = w.clamped_start AND i.window_end = w.window_end
             WHERE l.route = 'fargate' AND contains(l.usage_type, 'DataTransfer-Regional-Bytes') AND NOT w.expired
               AND i.pod_ip IS NOT NULL),
matches AS (SELECT t.*, f.ts AS flow_ts, f.bytes
            FROM transfer t JOIN pools p ON p.period = t.period AND p.usage_start = t.usage_start
            JOIN nat_gateways g ON g.nat_id = p.nat_id AND g.eni IS NOT NULL
            JOIN flows f ON f.log_stream = g.eni || '-accept'
             AND f.ts BETWEEN t.usage_start - INTERVAL 1 HOUR AND t.usage_end + INTERVAL 1 HOUR
             AND (f.src_addr = t.pod_ip OR f.dst_addr = t.pod_ip)),
job_bytes AS (SELECT m.usage_start, j.project_id, j.pipeline_id, j.job_id, sum(m.bytes)::BIGINT AS bytes
              FROM matches m JOIN rj j ON j.resource_id = m.resource_id AND j.usage_start = m.usage_start AND j.job_rank = 1
              WHERE m.bytes IS NOT NULL GROUP BY ALL),
nat_split AS (SELECT p.period, p.usage_start, b.project_id, b.pipeline_id, b.job_id,
                     CAST(p.pool_cost * 10000000000 AS HUGEINT) AS u, b.bytes,
                     sum(b.bytes) OVER (PARTITION BY p.period, p.usage_start) AS tb,
                     row_number() OVER (PARTITION BY p.period, p.usage_start ORDER BY b.job_id, b.project_id, b.pipeline_id) AS rn
              FROM pools p JOIN job_bytes b ON b.usage_start = p.usage_start),
nat_shares AS (SELECT *, (u * bytes) // tb AS sh FROM nat_split WHERE tb > 0),
nat_rows AS (SELECT period, usage_start, 'job' AS bucket, NULL::VARCHAR AS cost_key, project_id, pipeline_id, job_id,
                    (sh + CASE WHEN rn = 1 THEN u - sum(sh) OVER (PARTITION BY period, usage_start) ELSE 0 END){_TO_AMOUNT} AS amount
             FROM nat_shares
             UNION ALL
             SELECT period, usage_start, 'base', 'NAT traffic', NULL, NULL, NULL, pool_cost::DECIMAL(38,10)
             FROM pools p WHERE NOT EXISTS (SELECT 1 FROM nat_shares s WHERE s.period = p.period AND s.usage_start = p.usage_start))"""

NAT_HOURLY_POOL_SQL = f"""
WITH {_LINES},
pools AS (SELECT period, usage_start, sum(cost) AS pool_cost, min(nat_id) AS nat_id, count(DISTINCT nat_id) AS gateways,
                 count(*) AS lines FROM lines WHERE route = 'nat' GROUP BY ALL)
SELECT period, usage_start, pool_cost, nat_id, gateways, gateways > 1 AS extra_gateways, lines FROM pools
"""

MATCH_NAT_FLOWS_SQL = f"""
WITH {_BASE}, {_NAT}
SELECT period, line_item_id, usage_start, pod_name, pod_ip, flow_ts, bytes FROM matches
"""

JOB_NETWORK_BYTES_SQL = f"WITH {_BASE}, {_NAT} SELECT * FROM job_bytes"

ALLOCATE_NAT_SQL = f"""
WITH {_BASE}, {_NAT}
SELECT period, usage_start, bucket, cost_key, project_id, pipeline_id, job_id, amount FROM nat_rows
"""

_CACHE = """
inventory AS (SELECT string_split(key, '/')[3] AS project_id, size FROM cache_objects WHERE len(string_split(key, '/')) >= 3),
sizes AS (SELECT project_id, sum(size)::BIGINT AS bytes FROM inventory GROUP BY ALL),
cache_lines AS (SELECT *, CAST(cost * 10000000000 AS HUGEINT) AS u, (SELECT sum(bytes) FROM sizes) AS tb FROM lines WHERE route = 'cache'),
cache_split AS (SELECT c.lk, c.period, c.line_item_id, c.usage_start, s.project_id, c.u, (c.u * s.bytes) // c.tb AS sh,
                       s.project_id = (SELECT min(project_id) FROM sizes WHERE bytes > 0) AS first
                FROM cache_lines c, sizes s WHERE c.tb > 0),
cache_rows AS (SELECT lk, period, line_item_id, usage_start, 'cache' AS bucket, NULL::VARCHAR AS cost_key, project_id,
                      (sh + CASE WHEN first THEN u - sum(sh) OVER (PARTITION BY lk) ELSE 0 END)::DECIMAL(28,0)
                        * 0.0000000001::DECIMAL(11,10) AS amount
               FROM cache_split
               UNION ALL
               SELECT lk, period, line_item_id, usage_start, 'unallocated', default_key, NULL, cost::DECIMAL(38,10)
               FROM cache_lines WHERE coalesce(tb, 0) <= 0)"""

PROJECT_CACHE_USAGE_SQL = f"""
WITH {_CACHE.split('cache_lines AS')[0].rstrip().rstrip(',')}
SELECT project_id, bytes, CASE WHEN (SELECT sum(bytes) FROM sizes) > 0 THEN 100.0 * bytes / (SELECT sum(bytes) FROM sizes) END AS share_pct
FROM sizes
"""

ALLOCATE_CACHE_SQL = f"""
WITH {_LINES}, {_CACHE}
SELECT period, line_item_id, usage_start, bucket, cost_key, project_id, amount FROM cache_rows
"""

_LEDGER = f"""
ledger AS (
  SELECT period, usage_start, route, route AS bucket, CASE WHEN rule IN (10, 13) THEN resource_key ELSE default_key END AS cost_key,
         NULL::VARCHAR AS project_id, NULL::VARCHAR AS pipeline_id, NULL::VARCHAR AS job_id, cost::DECIMAL(38,10) AS amount, cost AS line_cost
  FROM lines WHERE route IN ('base', 'unallocated')
  UNION ALL SELECT period, usage_start, route, outcome, default_key, NULL, NULL, NULL, cost, cost FROM triaged WHERE outcome <> 'pending'
  UNION ALL SELECT period, usage_start, route, 'base', default_key, NULL, NULL, NULL, cost, cost FROM net WHERE outcome = 'base_node'
  UNION ALL SELECT period, usage_start, route, 'unallocated', default_key, NULL, NULL, NULL, cost, cost FROM net WHERE outcome = 'orphan'
  UNION ALL SELECT period, usage_start, route, bucket, cost_key, project_id, pipeline_id, job_id, amount, amount FROM ({_allocated_sql(_INSTANCE_LINES)})
  UNION ALL SELECT period, usage_start, route, bucket, cost_key, project_id, pipeline_id, job_id, amount, amount FROM ({_allocated_sql(_VOLUME_LINES)})
  UNION ALL SELECT period, usage_start, route, bucket, cost_key, project_id, pipeline_id, job_id, amount, amount FROM ({_allocated_sql(_NETWORK_LINES)})
  UNION ALL SELECT period, usage_start, 'fargate', CASE WHEN job_id IS NULL THEN 'unallocated' ELSE 'job' END,
                   CASE WHEN job_id IS NULL THEN resource_key END, job_project, pipeline_id, job_id, cost, cost FROM pods
  UNION ALL SELECT n.period, n.usage_start, 'nat', bucket, cost_key, project_id, pipeline_id, job_id, amount, p.pool_cost
            FROM nat_rows n JOIN pools p USING (period, usage_start)
  UNION ALL SELECT c.period, c.usage_start, 'cache', c.bucket, c.cost_key, c.project_id, NULL, NULL, c.amount, l.cost
            FROM cache_rows c JOIN lines l USING (lk)
)"""

COST_LEDGER_SQL = f"""
WITH {_BASE}, {_PODS}, {_NAT}, {_CACHE}, {_LEDGER}
SELECT period, usage_start, route, bucket, cost_key, project_id, pipeline_id, job_id, amount FROM ledger
"""

_VOLUME_NEAREST_LINES = """SELECT t.*, t.instance_tag AS jr,
       (SELECT h.usage_start FROM (SELECT DISTINCT usage_start FROM lines i
                                   WHERE i.route = 'instance' AND i.period = t.period AND i.resource_id = t.instance_tag) h
        ORDER BY abs(epoch_us(h.usage_start) - epoch_us(t.usage_start)), h.usage_start LIMIT 1) AS jh
FROM triaged t WHERE t.outcome = 'pending'"""

VOLUME_NEAREST_HOUR_ALLOCATION_SQL = f"""
WITH {_BASE}, located AS ({_VOLUME_NEAREST_LINES})
SELECT {_ALLOC_COLS} FROM ({_allocated_sql("SELECT * FROM located WHERE jh IS NOT NULL")})
"""
