"""Cluster audit events: parse the JSON message into the fields attribution needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.timeutil import dates_within_spans, utc_date, within_spans

# The fields read from a message, and how they are nested in it. One that is absent, or of another shape, is null.
MESSAGE = """
    verb string,
    user struct<username: string, extra: struct<sessionName: array<string>>>,
    objectRef struct<namespace: string, name: string>,
    requestObject struct<
        target: struct<name: string>,
        status: struct<podIP: string>,
        metadata: struct<labels: struct<job_id: string, pipeline_id: string>>>,
    responseObject struct<metadata: struct<name: string>>
"""
FIELDS = {
    "verb": "_m.verb",
    "username": "_m.user.username",
    "session_name": "get(_m.user.extra.sessionName, 0)",
    "namespace": "_m.objectRef.namespace",
    "object_name": "_m.objectRef.name",
    "target_name": "_m.requestObject.target.name",
    "pod_ip": "_m.requestObject.status.podIP",
    "job_id": "_m.requestObject.metadata.labels.job_id",
    "pipeline_id": "_m.requestObject.metadata.labels.pipeline_id",
    "response_name": "_m.responseObject.metadata.name",
}
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A table of parsed events that the ingestion stream keeps, a folder for each batch and date.
INGESTED_SCHEMA = (
    "event_id bigint, ts timestamp, log_stream string, verb string, username string, session_name string, namespace string, "
    "object_name string, target_name string, pod_ip string, job_id string, pipeline_id string, response_name string, event_date date"
)

EVENT_COLUMNS = (
    "event_id",
    "ts",
    "log_stream",
    "verb",
    "username",
    "session_name",
    "namespace",
    "object_name",
    "target_name",
    "pod_ip",
    "job_id",
    "pipeline_id",
    "response_name",
)


def _parsed(audit_events: DataFrame) -> DataFrame:
    """Messages parsed as ``_m``, with ``_ok``: whether the text is exactly one JSON object, whatever its fields hold.

    The message is read as a field of an object, whose last field is only reached if the message ends where it
    should. As text could close that object itself, the message must also be the one element of an array.
    """
    message = F.col("message")
    wrapped = F.from_json(
        F.concat(F.lit('{"message":'), message, F.lit(',"end":1}')), f"message struct<{MESSAGE}>, end int", STRICT
    )
    one_value = F.json_array_length(F.concat(F.lit("["), message, F.lit("]"))) == 1
    is_object = F.btrim(message, F.lit(" \t\r\n")).startswith("{")
    ok = is_object & one_value & (F.col("_w.end") == 1)
    return audit_events.withColumn("_w", wrapped).withColumn("_ok", F.coalesce(ok, F.lit(False))).withColumn("_m", F.col("_w.message"))


def parse_audit_events(audit_events: DataFrame, dedupe: bool = True) -> DataFrame:
    """One typed row per distinct event id whose message is a JSON object.

    Of a field that a message repeats the last value counts. Copies of an event share its id; they collapse in an
    aggregation with partial (map-side) de-duplication, so even a huge group of copies costs one row per task.
    ``dedupe=False`` keeps copies, for consumers that are insensitive to them.
    """
    typed = _parsed(audit_events).filter("_ok").select(
        F.col("event_id").cast("bigint").alias("event_id"),
        F.col("ts").cast("timestamp").alias("ts"),
        "log_stream",
        *(F.expr(value).alias(name) for name, value in FIELDS.items()),
    )
    return typed.dropDuplicates(["event_id"]) if dedupe else typed


def read_ingested_events(spark: SparkSession, table: str, spans: list[tuple[int, int]]) -> DataFrame:
    """Events of the closed ``spans`` (microseconds) from a table of already parsed and distinct events.

    Only the folders of dates in the spans are read, however far back the table goes.
    """
    events = spark.read.schema(INGESTED_SCHEMA).parquet(table)
    return events.filter(dates_within_spans(F.col("event_date"), spans) & within_spans(F.col("ts"), spans)).select(*EVENT_COLUMNS)


def quarantined_audit_events(audit_events: DataFrame) -> DataFrame:
    """Events whose message is not exactly one JSON object, kept with their raw text."""
    return _parsed(audit_events).filter(~F.col("_ok")).select("event_id", "ts", "ingested_at", "log_stream", "message")


def unreadable_events_by_day(audit_events: DataFrame) -> DataFrame:
    """Per log stream and UTC day with unreadable messages: how many events those are, and how many there are in all.

    Repeated events count once. Copies are removed before counting, so no stream's events meet in one task.
    """
    events = _parsed(audit_events).select("log_stream", utc_date(F.col("ts").cast("timestamp")).alias("date"), "event_id", "_ok")
    distinct = events.groupBy("log_stream", "date", "event_id").agg(F.min("_ok").alias("_ok"))
    days = distinct.groupBy("log_stream", "date").agg(F.count_if(~F.col("_ok")).alias("unreadable"), F.count(F.lit(1)).alias("events"))
    return days.filter("unreadable > 0")


# Reference SQL (DuckDB) for read_audit_events.
READ_AUDIT_EVENTS_SQL = """
SELECT DISTINCT ON (event_id)
       event_id, ts, log_stream,
       json_extract_string(message, '$.verb') AS verb,
       json_extract_string(message, '$.user.username') AS username,
       json_extract_string(message, '$.user.extra.sessionName[0]') AS session_name,
       json_extract_string(message, '$.objectRef.namespace') AS namespace,
       json_extract_string(message, '$.objectRef.name') AS object_name,
       json_extract_string(message, '$.requestObject.target.name') AS target_name,
       json_extract_string(message, '$.requestObject.status.podIP') AS pod_ip,
       json_extract_string(message, '$.requestObject.metadata.labels.job_id') AS job_id,
       json_extract_string(message, '$.requestObject.metadata.labels.pipeline_id') AS pipeline_id,
       json_extract_string(message, '$.responseObject.metadata.name') AS response_name
FROM audit_events
WHERE json_valid(message) AND json_type(message) = 'OBJECT'
"""


# Reference SQL (DuckDB) for quarantined_audit_events.
QUARANTINED_AUDIT_EVENTS_SQL = """
WITH e AS (SELECT log_stream, CAST(ts AS DATE) AS date, event_id,
                  CASE WHEN json_valid(message) THEN json_type(message) = 'OBJECT' ELSE false END AS readable FROM audit_events)
SELECT log_stream, date, count(DISTINCT event_id) FILTER (NOT coalesce(readable, false)) AS unreadable, count(DISTINCT event_id) AS events
FROM e GROUP BY ALL HAVING unreadable > 0
"""


def resolution_events(events: DataFrame) -> DataFrame:
    """The parsed events attribution searches: machine joins (a session name), pod bindings and
    labelled creations (``create``), and address reports (``patch`` with an IP). Everything else
    in the audit log is dropped before the events are staged."""
    c = F.col
    return events.filter(
        c("session_name").isNotNull()
        | ((c("verb") == "create") & (c("target_name").isNotNull() | c("response_name").isNotNull()))
        | ((c("verb") == "patch") & c("pod_ip").isNotNull())
    )
