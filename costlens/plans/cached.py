"""Using saved log lookups in place of searching the logs again.

A saved answer, a miss included, wins over what the logs say now: logs expire, and an earlier
answer keeps a machine or pod attributed after its logs are gone. Saved entries are keyed by kind,
id and the unclamped padded search window; the earliest written answer of a key counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.plans.incremental import LOOKUP_KEY


def saved_answers(lookup_cache: DataFrame) -> DataFrame:
    first = Window.partitionBy(*LOOKUP_KEY).orderBy(F.col("written_at").asc(), F.col("result").asc_nulls_first())
    return (
        lookup_cache.select(*LOOKUP_KEY, "result", "written_at")
        .withColumn("_rn", F.row_number().over(first))
        .filter("_rn = 1")
        .select(*LOOKUP_KEY, "result")
    )


def _of_kind(saved: DataFrame, kind: str, id_col: str, start_col: str, end_col: str) -> DataFrame:
    return saved.filter(F.col("kind") == kind).select(
        F.col("id").alias(id_col), F.col("start_time").alias(start_col), F.col("end_time").alias(end_col),
        F.col("result").alias("_saved"), F.lit(True).alias("_hit"),
    )


def _json_string(c):
    return F.get_json_object(F.concat(F.lit('{"v":'), c, F.lit("}")), "$.v")


def prefer_saved_hostnames(hostnames: DataFrame, saved: DataFrame) -> DataFrame:
    keys = ["resource_id", "window_start", "window_end"]
    hits = _of_kind(saved, "ec2_hostname", *keys)
    return (
        hostnames.join(hits, keys, "left")
        .withColumn("hostname", F.when(F.col("_hit"), _json_string(F.col("_saved"))).otherwise(F.col("hostname")))
        .drop("_saved", "_hit")
    )


def prefer_saved_runners(candidates: DataFrame, hostnames: DataFrame, saved: DataFrame) -> DataFrame:
    """Runner candidates of machine hours with a saved runner list come from that list, in order."""
    keys = ["hostname", "window_start", "window_end"]
    hits = _of_kind(saved, "ec2_runner_name", *keys)
    hosts = hostnames.filter(F.col("hostname").isNotNull() & ~F.col("expired"))
    listed = (
        hosts.join(hits, keys)
        .select("*", F.posexplode(F.from_json(F.col("_saved"), "array<string>")).alias("_pos", "runner_name"))
        .withColumn("first_seen", F.lit(None).cast("timestamp"))
        .drop("_saved", "_hit")
    )
    from costlens.functions.text import project_from_name

    listed = listed.withColumn("runner_project_id", project_from_name(F.col("runner_name"))).select(*candidates.columns)
    searched = candidates.join(hits.select(*keys), keys, "left_anti")
    return searched.unionByName(listed)


def prefer_saved_ids(ci_ids: DataFrame, saved: DataFrame) -> DataFrame:
    keys = ["pod_name", "padded_start", "window_end"]
    hits = _of_kind(saved, "ci_ids", *keys)
    ids = F.from_json(F.col("_saved"), "struct<pipeline_id:string,job_id:string>")
    return (
        ci_ids.join(hits, keys, "left")
        .withColumn("pipeline_id", F.when(F.col("_hit"), ids["pipeline_id"]).otherwise(F.col("pipeline_id")))
        .withColumn("job_id", F.when(F.col("_hit"), ids["job_id"]).otherwise(F.col("job_id")))
        .drop("_saved", "_hit")
    )


def prefer_saved_pod_ips(pod_ips: DataFrame, saved: DataFrame) -> DataFrame:
    keys = ["pod_name", "padded_start", "window_end"]
    hits = _of_kind(saved, "pod_ip", *keys)
    return (
        pod_ips.join(hits, keys, "left")
        .withColumn("pod_ip", F.when(F.col("_hit"), _json_string(F.col("_saved"))).otherwise(F.col("pod_ip")))
        .drop("_saved", "_hit")
    )
