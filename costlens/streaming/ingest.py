"""Continuous ingestion of the cluster audit log and the network flow log.

Both jobs read newly landed Parquet files of raw log rows as a file stream and write every
micro-batch with ``foreachBatch`` into its own ``batch_id=<n>`` folder, overwriting it. A batch that
is replayed after a failure therefore replaces its own earlier partial output instead of adding
to it, and the checkpoint folder makes a restart resume at the first unfinished batch: no input
row is lost or written twice by the job.

Audit events are de-duplicated by ``event_id``: copies inside a batch collapse in an aggregation,
and copies of earlier batches are removed by an anti-join against the table, restricted to the
event dates present in the batch (the table is partitioned by ``event_date``), so the join reads
a few days of the table rather than all of it, and no state grows with the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.functions.timeutil import utc_date
from costlens.sources.audit import EVENT_COLUMNS, parse_audit_events, quarantined_audit_events
from costlens.sources.flows import FLOW_COLUMNS, parse_flow_records, quarantined_flow_records
from costlens.sources.tables import path_exists

AUDIT_RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("log_stream", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

FLOW_RAW_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("log_stream", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def read_landed(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over Parquet files landed under ``landing`` (one level of sub-folders)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{landing}/*")


def read_ingested(spark: SparkSession, table: str, columns: tuple[str, ...]) -> DataFrame:
    """The rows an ingestion job has written so far."""
    return spark.read.parquet(table).select(*columns)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str):
    writer = stream.writeStream.queryName(name).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_audit_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
):
    """Start the audit ingestion stream; returns the ``StreamingQuery``."""
    raw = read_landed(spark, landing, AUDIT_RAW_SCHEMA, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_audit_events(batch).withColumn("event_date", utc_date(F.col("ts")))
        if path_exists(spark, table):
            # A first batch without any valid event leaves no files to infer the columns from.
            kept = spark.read.schema(parsed.schema.add("batch_id", "long")).parquet(table)
            earlier = kept.filter(F.col("batch_id") != batch_id)
            dates = parsed.select("event_date").distinct()
            seen = earlier.join(F.broadcast(dates), "event_date", "left_semi").select("event_date", "event_id")
            parsed = parsed.join(seen, ["event_date", "event_id"], "left_anti")
        # A date's events go to few files: later batches list the whole table, so many small ones would hold up each.
        parsed.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(_batch_path(table, batch_id))
        quarantined_audit_events(batch).write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))

    return _start(raw, handle, checkpoint, available_now, "ingest_audit_events")


def ingest_flow_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
):
    """Start the flow-log ingestion stream; returns the ``StreamingQuery``."""
    raw = read_landed(spark, landing, FLOW_RAW_SCHEMA, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parse_flow_records(batch).write.mode("overwrite").parquet(_batch_path(table, batch_id))
        quarantined_flow_records(batch).write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))

    return _start(raw, handle, checkpoint, available_now, "ingest_flow_records")


def ingested_audit_events(spark: SparkSession, table: str) -> DataFrame:
    return read_ingested(spark, table, EVENT_COLUMNS)


def ingested_flow_records(spark: SparkSession, table: str) -> DataFrame:
    return read_ingested(spark, table, FLOW_COLUMNS)
