"""Resolution of billed machines and pods to CI jobs through the cluster audit log.

Every log search of the original is a set-based join here. Searches are range conditions on
event time; to keep them hash joins, each search window is exploded into the hour buckets it
touches and events are keyed by their own hour bucket, so a window meets only the events of
about three hours of its own resource instead of all of them.

Chain for machines: hostname -> runner pods on that host -> CI ids of each runner
-> ordered job list per machine hour. Pods go straight to their CI ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.config import AttributionConfig
from costlens.functions.text import project_from_name
from costlens.functions.timeutil import HOUR_US, hour_bucket, hour_buckets, micros, shift_hours
from costlens.operators.classify import resource_columns

HOUR_KEYS = ["period", "resource_id", "usage_start"]
LINE_HOUR = ["period", "resource_id", "usage_start", "usage_end"]


def _as_of(cfg: AttributionConfig) -> Column:
    return F.timestamp_micros(F.lit(cfg.as_of_micros()))


def cluster_log_group(log_groups: DataFrame, name: str) -> tuple[int | None, int | None]:
    """Creation time (epoch microseconds) and retention days of the named log group.

    ``log_groups`` describes the account (a handful of fixed rows, names unique), so its one
    matching row is read once and applied as literals: the windows stay a pure projection.
    """
    row = (
        log_groups.filter(F.col("name") == name)
        .select(F.unix_micros(F.col("created_at").cast("timestamp")).alias("c"), F.col("retention_days").alias("r"))
        .first()
    )
    return (row["c"], row["r"]) if row else (None, None)


def lookup_windows(classified: DataFrame, log_groups: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Padded log-search window of each billed machine or pod hour, with expiry and clamping."""
    hours = (
        classified.filter(F.col("route").isin("instance", "fargate"))
        .select("route", *LINE_HOUR)
        .distinct()
    )
    created_us, retention = cluster_log_group(log_groups, cfg.cluster_log_group)
    ws = shift_hours(F.col("usage_start"), -cfg.padding_hours)
    we = shift_hours(F.col("usage_end"), cfg.padding_hours)
    created = F.timestamp_micros(F.lit(created_us)) if created_us is not None else None
    expired = F.lit(False)
    if created is not None:
        expired = expired | ((F.col("window_start") < created) & (F.col("window_end") < created))
    if retention is not None:
        cutoff = F.timestamp_micros(F.lit(cfg.as_of_micros() - int(retention) * 24 * HOUR_US))
        expired = expired | ((F.col("window_start") < cutoff) & (F.col("window_end") < cutoff))
    clamped = F.greatest("window_start", created) if created is not None else F.col("window_start")
    return (
        hours.withColumn("window_start", ws)
        .withColumn("window_end", we)
        .withColumn("expired", expired)
        .withColumn("clamped_start", F.when(~F.col("expired"), clamped))
        .select("route", *LINE_HOUR, "window_start", "window_end", "clamped_start", "expired")
    )


def _explode_window(df: DataFrame, start: str, end: str) -> DataFrame:
    return df.withColumn("_hb", F.explode(hour_buckets(F.col(start), F.col(end))))


def resolve_hostnames(windows: DataFrame, events: DataFrame) -> DataFrame:
    """Hostname of each elastic machine hour from its earliest join event in the unclamped window.

    The earliest matching event decides alone: a username without a host part gives null.
    """
    inst = windows.filter(F.col("route") == "instance")
    node_events = events.filter(F.col("session_name").isNotNull()).select(
        F.col("session_name").alias("resource_id"),
        F.col("ts").alias("_ts"),
        F.col("event_id").alias("_eid"),
        F.col("username").alias("_user"),
        hour_bucket(F.col("ts")).alias("_hb"),
    )
    found = (
        _explode_window(inst.select(*LINE_HOUR, "window_start", "window_end"), "window_start", "window_end")
        .join(node_events, ["resource_id", "_hb"])
        .filter(F.col("_ts").between(F.col("window_start"), F.col("window_end")))
        .groupBy(*LINE_HOUR)
        .agg(F.min_by("_user", F.struct("_ts", "_eid")).alias("_user"))
    )
    parts = F.split(F.col("_user"), ":", -1)
    return (
        inst.select(*LINE_HOUR, "window_start", "window_end", "clamped_start", "expired")
        .join(found, LINE_HOUR, "left")
        .withColumn("hostname", F.when(F.size(parts) >= 3, F.get(parts, 2)))
        .drop("_user")
    )


def runner_candidates(hostnames: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct runner pods bound to each machine hour's host within its clamped window."""
    hosts = hostnames.filter(F.col("hostname").isNotNull() & ~F.col("expired"))
    binds = events.filter(
        (F.col("verb") == "create") & F.col("target_name").isNotNull() & F.col("object_name").contains("runner")
    ).select(
        F.col("target_name").alias("hostname"),
        F.col("object_name").alias("runner_name"),
        F.col("ts").alias("_ts"),
        hour_bucket(F.col("ts")).alias("_hb"),
    )
    return (
        _explode_window(hosts, "clamped_start", "window_end")
        .join(binds, ["hostname", "_hb"])
        .filter(F.col("_ts").between(F.col("clamped_start"), F.col("window_end")))
        .groupBy(*LINE_HOUR, "hostname", "window_start", "window_end", "clamped_start", "runner_name")
        .agg(F.min("_ts").alias("first_seen"))
        .withColumn("runner_project_id", project_from_name(F.col("runner_name")))
        # Position in a saved runner list (see costlens.plans.cached); searched runners have none.
        .withColumn("_pos", F.lit(None).cast("int"))
    )


def resolve_runners(candidates: DataFrame) -> DataFrame:
    """Runners with a readable project, ranked per machine hour by first placement, then name."""
    rank = Window.partitionBy(*HOUR_KEYS).orderBy("_pos", "first_seen", "runner_name")
    return candidates.filter(F.col("runner_project_id").isNotNull()).withColumn(
        "runner_rank", F.row_number().over(rank)
    )


def pod_hours(windows: DataFrame) -> DataFrame:
    """Billed pod hours whose logs can be searched, with their pod and its project.

    The resource id names both, so these hours are not looked up among the billing lines again.
    """
    pods = windows.filter((F.col("route") == "fargate") & ~F.col("expired")).dropna(subset=LINE_HOUR)
    return pods.select("*", *resource_columns(F.col("resource_id"))).filter(F.col("pod_name").isNotNull())


def label_targets(runners: DataFrame, windows: DataFrame) -> DataFrame:
    """Pods whose CI ids are searched: runners with their machine hour's window, and billed pods."""
    runner_targets = runners.select(
        F.col("runner_name").alias("pod_name"),
        F.col("clamped_start").alias("window_start"),
        "window_end",
        F.col("window_start").alias("padded_start"),
    )
    pods = pod_hours(windows).select(
        "pod_name",
        F.col("clamped_start").alias("window_start"),
        "window_end",
        F.col("window_start").alias("padded_start"),
    )
    return runner_targets.unionByName(pods).repartition("pod_name").distinct()


def resolve_ci_ids(targets: DataFrame, events: DataFrame) -> DataFrame:
    """Job and pipeline ids from each pod's first creation event carrying both labels.

    A pod is created once or a few times and billed for a few hours, so its windows meet all its creation events.
    """
    labelled = events.filter(
        (F.col("verb") == "create")
        & F.col("response_name").isNotNull()
        & F.col("job_id").isNotNull()
        & F.col("pipeline_id").isNotNull()
    ).select(
        F.col("response_name").alias("pod_name"),
        F.col("ts").alias("_ts"),
        F.col("event_id").alias("_eid"),
        F.struct("pipeline_id", "job_id").alias("_ids"),
    )
    target = ["pod_name", "window_start", "window_end", "padded_start"]
    # Events outside the window have no place in the order and are passed over.
    place = F.when(F.col("_ts").between(F.col("window_start"), F.col("window_end")), F.struct("_ts", "_eid"))
    return (
        targets.join(labelled, "pod_name", "left")
        .groupBy(*target)
        .agg(F.min_by("_ids", place).alias("_ids"))
        .select(*target, F.col("_ids.pipeline_id").alias("pipeline_id"), F.col("_ids.job_id").alias("job_id"))
    )


def resource_jobs(
    runners: DataFrame,
    ci_ids: DataFrame,
    windows: DataFrame,
    cfg: AttributionConfig,
) -> DataFrame:
    """Ordered, de-duplicated CI jobs of every billed machine or pod hour.

    Machines keep their runners in rank order; by default the first runner without a job id
    ends the list (``runner_policy='skip'`` drops only that runner). Pods take their own ids.
    """
    ids = ci_ids.select(
        "pod_name", "window_start", "window_end", "pipeline_id", "job_id"
    ).dropDuplicates(["pod_name", "window_start", "window_end"])
    machine = runners.join(
        ids.withColumnRenamed("pod_name", "runner_name").withColumnRenamed("window_start", "clamped_start"),
        ["runner_name", "clamped_start", "window_end"],
        "left",
    )
    by_rank = Window.partitionBy(*HOUR_KEYS).orderBy("runner_rank").rowsBetween(Window.unboundedPreceding, 0)
    if cfg.runner_policy == "skip":
        machine = machine.filter(F.col("job_id").isNotNull())
    else:
        unresolved = F.sum(F.when(F.col("job_id").isNull(), 1).otherwise(0)).over(by_rank)
        machine = machine.withColumn("_unresolved", unresolved).filter(F.col("_unresolved") == 0)
    machine_jobs = machine.select(
        *HOUR_KEYS,
        F.col("runner_rank").cast("bigint").alias("_order"),
        F.col("runner_project_id").alias("project_id"),
        "pipeline_id",
        "job_id",
    )
    pods = (
        pod_hours(windows)
        .select(*HOUR_KEYS, "pod_name", "project_id", "clamped_start", "window_end")
        .join(ids.withColumnRenamed("window_start", "clamped_start"), ["pod_name", "clamped_start", "window_end"])
        .filter(F.col("job_id").isNotNull() & F.col("pipeline_id").isNotNull())
        .select(*HOUR_KEYS, F.lit(1).cast("bigint").alias("_order"), "project_id", "pipeline_id", "job_id")
    )
    # Dealt out by hour once, for the jobs of an hour and for their order.
    jobs = machine_jobs.unionByName(pods).repartition(*HOUR_KEYS)
    first_seen = (
        jobs.groupBy(*HOUR_KEYS, "project_id", "pipeline_id", "job_id").agg(F.min("_order").alias("_order"))
    )
    rank = Window.partitionBy(*HOUR_KEYS).orderBy("_order", "project_id", "pipeline_id", "job_id")
    return first_seen.withColumn("job_rank", F.row_number().over(rank)).drop("_order")


def attach_job_times(jobs_in_hours: DataFrame, current_jobs: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Start and finish of each job from its current CI record; unknown finish reads as ``as_of``."""
    rec = current_jobs.select(
        "job_id",
        "project_id",
        F.col("started_at").cast("timestamp").alias("started_at"),
        F.col("finished_at").cast("timestamp").alias("finished_at"),
        F.lit(True).alias("found"),
    )
    return (
        jobs_in_hours.join(rec, ["job_id", "project_id"], "left")
        .withColumn("found", F.coalesce("found", F.lit(False)))
        .withColumn("finished_at", F.when(F.col("found"), F.coalesce("finished_at", _as_of(cfg))))
    )


def overlap_us(start: Column, end: Column, job_start: Column, job_end: Column) -> Column:
    """Microseconds of [job_start, job_end] inside [start, end]; 0 when disjoint, touching or unknown."""
    length = micros(F.least(end, job_end)) - micros(F.greatest(start, job_start))
    known = job_start.isNotNull() & job_end.isNotNull()
    return F.when(known & (length > 0), length).otherwise(F.lit(0)).cast("bigint")


def resolve_pod_ips(windows: DataFrame, events: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Each billed pod's address from its latest status patch in the clamped window."""
    pods = (
        pod_hours(windows)
        .select(
            "pod_name",
            F.col("clamped_start").alias("window_start"),
            "window_end",
            F.col("window_start").alias("padded_start"),
        )
        .distinct()
    )
    patches = events.filter(
        (F.col("verb") == "patch")
        & F.col("object_name").isNotNull()
        & F.col("pod_ip").isNotNull()
        & F.col("log_stream").startswith(cfg.audit_stream_prefix)
    ).select(
        F.col("object_name").alias("pod_name"),
        F.col("ts").alias("_ts"),
        F.col("event_id").alias("_eid"),
        F.col("pod_ip").alias("_ip"),
        hour_bucket(F.col("ts")).alias("_hb"),
    )
    keys = ["pod_name", "window_start", "window_end"]
    latest = (
        _explode_window(pods.select(*keys).distinct(), "window_start", "window_end")
        .join(patches, ["pod_name", "_hb"])
        .filter(F.col("_ts").between(F.col("window_start"), F.col("window_end")))
        .groupBy(*keys)
        .agg(F.max_by("_ip", F.struct("_ts", "_eid")).alias("pod_ip"))
    )
    return pods.join(latest, keys, "left")


# A busy pod's flows of one hour are split this many ways where single flows are matched.
FLOW_SALTS = 16

# Positions in the map of pod addresses. Full, it has 2,048 parts of 4 KB: 8 MB, whatever the number of pods.
ADDRESS_POSITIONS = 1 << 26


def address_map(addresses: DataFrame) -> DataFrame:
    """The ``pod_ip`` values as bits of a map, small enough to announce to every task that reads flows."""
    position = _map_position("pod_ip")
    return addresses.select("pod_ip").distinct().groupBy(F.bitmap_bucket_number(position).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("_bits")
    )


def _map_position(address: str) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(ADDRESS_POSITIONS)) + 1


def pod_flow_ends(flows: DataFrame, lines: DataFrame) -> DataFrame:
    """Flows by the hour and address of each end that may be an address of ``lines``; two equal ends count once.

    The map drops other addresses, the gateway's own among them, while flows are read, so they are never shuffled.
    It lets an address pass by chance now and then; the joins that follow compare addresses themselves.
    """
    position = _map_position("pod_ip")
    bit = F.bitmap_bit_position(position)
    ends = flows.select(
        "log_stream",
        F.col("ts").alias("flow_ts"),
        hour_bucket(F.col("ts")).alias("_hb"),
        "bytes",
        F.pmod(F.hash("ts", "src_addr", "dst_addr", "bytes"), F.lit(FLOW_SALTS)).alias("_salt"),
        F.explode(F.array_distinct(F.array_compact(F.array("src_addr", "dst_addr")))).alias("pod_ip"),
    ).select("*", F.bitmap_bucket_number(position).alias("_part"), bit.alias("_bit"))
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    is_set = F.expr("shiftleft(1, cast(_bit % 8 as int))").bitwiseAND(byte) != 0
    known = F.broadcast(address_map(lines)).withColumnRenamed("_part", "_map_part")
    return ends.join(known, (F.col("_part") == F.col("_map_part")) & is_set, "left_semi").drop("_part", "_bit")


def _gateway_windows(transfer_lines: DataFrame, pools: DataFrame, nat_gateways: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Transfer lines with their gateway's stream and padded window."""
    gateways = nat_gateways.filter(F.col("eni").isNotNull()).select(
        "nat_id", F.concat(F.col("eni"), F.lit("-accept")).alias("log_stream")
    )
    return (
        transfer_lines.join(pools.select("period", "usage_start", "nat_id"), ["period", "usage_start"])
        # nat_gateways is a fixed description of the account: a handful of rows.
        .join(F.broadcast(gateways), "nat_id")
        .withColumn("_ws", shift_hours(F.col("usage_start"), -cfg.padding_hours))
        .withColumn("_we", shift_hours(F.col("usage_end"), cfg.padding_hours))
    )


def _flows_of(line_hours: DataFrame, flows: DataFrame) -> DataFrame:
    """Single flows at an address of a line within the line's window. The few lines are repeated per salt."""
    return (
        line_hours.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(FLOW_SALTS - 1))))
        .join(pod_flow_ends(flows, line_hours), ["log_stream", "pod_ip", "_hb", "_salt"])
        .filter(F.col("flow_ts").between(F.col("_ws"), F.col("_we")))
    )


def match_nat_flows(
    transfer_lines: DataFrame, pools: DataFrame, nat_gateways: DataFrame, flows: DataFrame, cfg: AttributionConfig
) -> DataFrame:
    """Gateway flows whose source or destination is a transfer line's pod address: a row for each line and flow.

    The disjunction becomes an equi-join, as each flow is keyed by both of its addresses.
    """
    hours = _explode_window(_gateway_windows(transfer_lines, pools, nat_gateways, cfg), "_ws", "_we")
    return _flows_of(hours, flows).drop("_hb", "_ws", "_we", "_salt")


def line_flow_bytes(
    transfer_lines: DataFrame, pools: DataFrame, nat_gateways: DataFrame, flows: DataFrame, cfg: AttributionConfig
) -> DataFrame:
    """Bytes of the flows that ``match_nat_flows`` pairs with each transfer line; lines without any are left out.

    Lines of the same address and window match the same flows, so each such window is looked up once, without the
    columns of its lines: the lookup repeats it for every hour that it touches.

    Flows are added up per address and hour before they are shuffled, the first moment of an hour apart from its
    rest: a window of whole hours includes the moment at which it ends. Where a window cuts through an hour, the
    single flows of that hour are compared instead. Flows without a byte count add nothing.
    """
    counted = flows.filter(F.col("bytes").isNotNull())
    hour = F.col("_hb") * F.lit(HOUR_US)
    first, last = micros(F.col("_ws")), micros(F.col("_we"))
    cut = (first > hour + 1) | (last < hour + HOUR_US - 1)
    moment = F.when(first <= hour, F.struct(F.lit(False).alias("rest"), F.lit(False).alias("cut")))
    rest = F.when(last > hour, F.struct(F.lit(True).alias("rest"), cut.alias("cut")))
    lines = _gateway_windows(transfer_lines, pools, nat_gateways, cfg)
    window = ["log_stream", "pod_ip", "_ws", "_we"]
    hours = (
        _explode_window(lines.select(*window).distinct(), "_ws", "_we")
        .withColumn("_part", F.explode(F.array_compact(F.array(moment, rest))))
        .select("*", F.col("_part.rest").alias("_rest"), F.col("_part.cut").alias("_cut"))
        .drop("_part")
    )
    whole, partial = hours.filter(~F.col("_cut")), hours.filter("_cut")
    # Byte counts reach the largest long, so sums need more digits.
    size = F.col("bytes").cast("decimal(19,0)")
    sums = (
        pod_flow_ends(counted, whole)
        .groupBy("log_stream", "pod_ip", "_hb", (micros(F.col("flow_ts")) > hour).alias("_rest"))
        .agg(F.sum(size).alias("bytes"))
    )
    single = _flows_of(partial, counted).filter(micros(F.col("flow_ts")) > hour).withColumn("bytes", size.cast("decimal(29,0)"))
    parts = whole.join(sums, ["log_stream", "pod_ip", "_hb", "_rest"]).select(*window, "bytes").unionByName(single.select(*window, "bytes"))
    found = parts.groupBy(*window).agg(F.sum("bytes").alias("bytes"))
    return lines.join(found, window).select(*transfer_lines.columns, "bytes")


# Reference SQL (DuckDB) for the resolution chain, stated directly from its definitions. The
# default as_of is 2025-02-04T10:00:00Z.
def _sql_inputs() -> tuple[str, str]:
    from costlens.operators.classify import ROUTED_LINES_SQL
    from costlens.sources.audit import READ_AUDIT_EVENTS_SQL

    return ROUTED_LINES_SQL, READ_AUDIT_EVENTS_SQL


_ROUTED_SQL, _EVENTS_SQL = _sql_inputs()

LOOKUP_WINDOWS_SQL = f"""
WITH h AS (SELECT DISTINCT resource_id, usage_start, usage_end,
                  usage_start - INTERVAL 1 HOUR AS window_start, usage_end + INTERVAL 1 HOUR AS window_end
           FROM ({_ROUTED_SQL}) WHERE route IN ('instance', 'fargate')),
g AS (SELECT created_at, retention_days FROM log_groups WHERE name = '/aws/eks/ci-cluster/cluster'),
x AS (SELECT h.*, g.created_at,
             coalesce((h.window_start < g.created_at AND h.window_end < g.created_at), false)
             OR coalesce(g.retention_days IS NOT NULL
                AND h.window_start < TIMESTAMPTZ '2025-02-04 10:00:00+00' - to_days(g.retention_days)
                AND h.window_end < TIMESTAMPTZ '2025-02-04 10:00:00+00' - to_days(g.retention_days), false) AS expired
      FROM h LEFT JOIN g ON true)
SELECT resource_id, usage_start, usage_end, window_start, window_end,
       CASE WHEN NOT expired THEN greatest(window_start, coalesce(created_at, window_start)) END AS clamped_start, expired
FROM x
"""

RESOLVE_HOSTNAMES_SQL = f"""
WITH w AS (SELECT DISTINCT resource_id, usage_start, usage_end FROM ({_ROUTED_SQL}) WHERE route = 'instance'),
e AS ({_EVENTS_SQL}),
m AS (SELECT w.resource_id, w.usage_start, w.usage_end, e.username,
             row_number() OVER (PARTITION BY w.resource_id, w.usage_start, w.usage_end ORDER BY e.ts, e.event_id) AS rn
      FROM w JOIN e ON e.session_name = w.resource_id
       AND e.ts BETWEEN w.usage_start - INTERVAL 1 HOUR AND w.usage_end + INTERVAL 1 HOUR)
SELECT w.resource_id, w.usage_start, w.usage_end,
       CASE WHEN len(string_split(m.username, ':')) >= 3 THEN string_split(m.username, ':')[3] END AS hostname
FROM w LEFT JOIN m ON m.rn = 1 AND m.resource_id = w.resource_id AND m.usage_start = w.usage_start AND m.usage_end = w.usage_end
"""

RESOLVE_RUNNERS_SQL = f"""
WITH h AS (SELECT x.*, w.clamped_start, w.window_end, w.expired
           FROM ({RESOLVE_HOSTNAMES_SQL}) x JOIN ({LOOKUP_WINDOWS_SQL}) w USING (resource_id, usage_start, usage_end)
           WHERE x.hostname IS NOT NULL AND NOT w.expired),
e AS ({_EVENTS_SQL}),
r AS (SELECT h.resource_id, h.usage_start, h.hostname, e.object_name AS runner_name, min(e.ts) AS first_seen
      FROM h JOIN e ON e.verb = 'create' AND e.target_name = h.hostname AND contains(e.object_name, 'runner')
       AND e.ts BETWEEN h.clamped_start AND h.window_end
      GROUP BY ALL),
p AS (SELECT *, CASE WHEN (length(runner_name) - length(replace(runner_name, 'project-', ''))) // 8 = 1
                     THEN split_part(split_part(runner_name, 'project-', 2), '-', 1) END AS runner_project_id FROM r)
SELECT resource_id, usage_start, hostname, runner_name, runner_project_id, first_seen,
       row_number() OVER (PARTITION BY resource_id, usage_start ORDER BY first_seen, runner_name)::INTEGER AS runner_rank
FROM p WHERE runner_project_id IS NOT NULL
"""

_LABEL_TARGETS_SQL = f"""
SELECT DISTINCT r.runner_name AS pod_name, w.clamped_start AS window_start, w.window_end
FROM ({RESOLVE_RUNNERS_SQL}) r JOIN ({LOOKUP_WINDOWS_SQL}) w USING (resource_id, usage_start)
UNION
SELECT DISTINCT l.pod_name, w.clamped_start, w.window_end
FROM ({_ROUTED_SQL}) l JOIN ({LOOKUP_WINDOWS_SQL}) w USING (resource_id, usage_start, usage_end)
WHERE l.route = 'fargate' AND l.pod_name IS NOT NULL AND NOT w.expired
"""

RESOLVE_CI_IDS_SQL = f"""
WITH t AS ({_LABEL_TARGETS_SQL}),
e AS ({_EVENTS_SQL}),
m AS (SELECT t.pod_name, t.window_start, t.window_end, e.pipeline_id, e.job_id,
             row_number() OVER (PARTITION BY t.pod_name, t.window_start, t.window_end ORDER BY e.ts, e.event_id) AS rn
      FROM t JOIN e ON e.verb = 'create' AND e.response_name = t.pod_name AND e.job_id IS NOT NULL
       AND e.pipeline_id IS NOT NULL AND e.ts BETWEEN t.window_start AND t.window_end)
SELECT t.pod_name, t.window_start, t.window_end, m.pipeline_id, m.job_id
FROM t LEFT JOIN m ON m.rn = 1 AND m.pod_name = t.pod_name AND m.window_start = t.window_start AND m.window_end = t.window_end
"""

RESOLVE_POD_IPS_SQL = f"""
WITH t AS (SELECT DISTINCT l.pod_name, w.clamped_start AS window_start, w.window_end
           FROM ({_ROUTED_SQL}) l JOIN ({LOOKUP_WINDOWS_SQL}) w USING (resource_id, usage_start, usage_end)
           WHERE l.route = 'fargate' AND l.pod_name IS NOT NULL AND NOT w.expired),
e AS ({_EVENTS_SQL}),
m AS (SELECT t.pod_name, t.window_start, t.window_end, e.pod_ip,
             row_number() OVER (PARTITION BY t.pod_name, t.window_start, t.window_end ORDER BY e.ts DESC, e.event_id DESC) AS rn
      FROM t JOIN e ON e.verb = 'patch' AND e.object_name = t.pod_name AND starts_with(e.log_stream, 'kube-apiserver-audit')
       AND e.pod_ip IS NOT NULL AND e.ts BETWEEN t.window_start AND t.window_end)
SELECT t.pod_name, t.window_start, t.window_end, m.pod_ip
FROM t LEFT JOIN m ON m.rn = 1 AND m.pod_name = t.pod_name AND m.window_start = t.window_start AND m.window_end = t.window_end
"""

_RESOURCE_JOBS_TEMPLATE = f"""
WITH ids AS ({RESOLVE_CI_IDS_SQL}),
mr AS (SELECT r.resource_id, r.usage_start, r.runner_rank, r.runner_project_id AS project_id, i.pipeline_id, i.job_id,
              sum(CASE WHEN i.job_id IS NULL THEN 1 ELSE 0 END) OVER (
                PARTITION BY r.resource_id, r.usage_start ORDER BY r.runner_rank ROWS UNBOUNDED PRECEDING) AS unresolved
       FROM ({RESOLVE_RUNNERS_SQL}) r JOIN ({LOOKUP_WINDOWS_SQL}) w USING (resource_id, usage_start)
       LEFT JOIN ids i ON i.pod_name = r.runner_name AND i.window_start = w.clamped_start AND i.window_end = w.window_end),
pj AS (SELECT DISTINCT l.resource_id, l.usage_start, 1 AS ord, l.project_id, i.pipeline_id, i.job_id
       FROM ({_ROUTED_SQL}) l JOIN ({LOOKUP_WINDOWS_SQL}) w USING (resource_id, usage_start, usage_end)
       JOIN ids i ON i.pod_name = l.pod_name AND i.window_start = w.clamped_start AND i.window_end = w.window_end
       WHERE l.route = 'fargate' AND NOT w.expired AND i.job_id IS NOT NULL),
alljobs AS (SELECT resource_id, usage_start, runner_rank AS ord, project_id, pipeline_id, job_id FROM mr WHERE {{keep}}
            UNION ALL SELECT * FROM pj),
firsts AS (SELECT resource_id, usage_start, project_id, pipeline_id, job_id, min(ord) AS ord FROM alljobs GROUP BY ALL)
SELECT resource_id, usage_start,
       row_number() OVER (PARTITION BY resource_id, usage_start ORDER BY ord, project_id, pipeline_id, job_id)::INTEGER AS job_rank,
       project_id, pipeline_id, job_id
FROM firsts
"""

# Runners after one without a job id are dropped (the default), or only that runner is dropped.
RESOURCE_JOBS_SQL = _RESOURCE_JOBS_TEMPLATE.replace("{keep}", "unresolved = 0")
RUNNER_SKIP_UNRESOLVED_SQL = _RESOURCE_JOBS_TEMPLATE.replace("{keep}", "job_id IS NOT NULL")
