"""Continuously maintained aggregates over the landed log and listing streams.

Each is a stateful streaming aggregation in update mode: every micro-batch emits the groups it
changed with their new totals, and ``foreachBatch`` writes them to ``batch_id=<n>`` (overwriting,
so a replayed batch is idempotent). The current table is the newest row of each group across
batches. The state store holds one row per group; no watermark drops late rows, because a row
must count in its hour however late it arrives. At a month of hourly groups per log stream the
state stays far smaller than the log itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.functions.text import segment
from costlens.functions.timeutil import hour_floor
from costlens.sources.audit import parse_audit_events
from costlens.sources.deliveries import REPORT_SUFFIX
from costlens.sources.flows import parse_flow_records
from costlens.streaming.ingest import AUDIT_RAW_SCHEMA, FLOW_RAW_SCHEMA, read_landed

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)


def _start_update(aggregate: DataFrame, handler, checkpoint: str, available_now: bool, name: str):
    writer = (
        aggregate.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _upserting(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return handle


def current_rows(spark: SparkSession, root: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The newest emitted row of every group (the table the stream maintains).

    An aggregation rather than a window, so emitted rows are reduced map-side before the shuffle.
    """
    values = [c for c in columns if c not in keys]
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return spark.read.parquet(root).groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def hourly_flow_bytes_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None
):
    """Flow rows and bytes per log stream and UTC hour, late rows included."""
    flows = parse_flow_records(read_landed(spark, landing, FLOW_RAW_SCHEMA, files_per_batch))
    totals = flows.groupBy("log_stream", hour_floor(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes")
    )
    return _start_update(totals, _upserting(table), checkpoint, available_now, "hourly_flow_bytes")


def hourly_flow_bytes(spark: SparkSession, table: str) -> DataFrame:
    return current_rows(spark, table, ["log_stream", "hour"], ["log_stream", "hour", "records", "bytes"])


def latest_pod_ip_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None
):
    """Each pod's latest reported address from the audit stream, by event time, not arrival."""
    events = parse_audit_events(read_landed(spark, landing, AUDIT_RAW_SCHEMA, files_per_batch), dedupe=False)
    patches = events.filter(
        (F.col("verb") == "patch")
        & F.col("object_name").isNotNull()
        & F.col("pod_ip").isNotNull()
        & F.col("log_stream").startswith("kube-apiserver-audit")
    )
    latest = patches.groupBy("object_name").agg(
        F.max_by("pod_ip", F.struct("ts", "event_id")).alias("pod_ip"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    return _start_update(latest, _upserting(table), checkpoint, available_now, "latest_pod_ip")


def latest_pod_ips(spark: SparkSession, table: str) -> DataFrame:
    return current_rows(spark, table, ["object_name"], ["object_name", "pod_ip", "first_seen", "last_seen"])


def delivery_watch_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    published_runs: DataFrame,
    on_change=None,
    available_now: bool = True,
    files_per_batch: int | None = None,
):
    """Watch the report bucket listing; emit (and hand to ``on_change``) periods needing a rerun.

    The newest report key per period is kept as streaming state (a delivery is a whole snapshot,
    so a newer key replaces the older one). Each batch compares the periods it changed with the
    published runs and calls ``on_change(changed)`` with the periods to recompute.
    """
    listing = read_landed(spark, landing, DELIVERY_SCHEMA, files_per_batch)
    reports = listing.filter(F.col("key").endswith(REPORT_SUFFIX)).select(
        segment(F.col("key"), "/", 3).alias("period"), "key"
    )
    latest = reports.groupBy("period").agg(F.max("key").alias("key"))
    published = published_runs.select("period", F.col("key").alias("_published"))
    upsert = _upserting(table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The published-run table has one row per billing month: bounded, so it is broadcast.
        marked = batch.join(F.broadcast(published), "period", "left").withColumn(
            "changed", F.col("_published").isNull() | (F.col("_published") != F.col("key"))
        ).drop("_published")
        upsert(marked, batch_id)
        if on_change is not None:
            on_change(marked.filter("changed").select("period", "key"))

    return _start_update(latest, handle, checkpoint, available_now, "delivery_watch")


def periods_to_recompute(spark: SparkSession, table: str) -> DataFrame:
    current = current_rows(spark, table, ["period"], ["period", "key", "changed"])
    return current.filter("changed").select("period", "key")

