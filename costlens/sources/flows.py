"""Network flow log lines: split into their eleven fields and type byte counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = (
    "bytes",
    "dst_addr",
    "src_addr",
    "pkt_dst_addr",
    "pkt_src_addr",
    "log_status",
    "instance_id",
    "pkt_src_service",
    "pkt_dst_service",
    "flow_direction",
    "traffic_path",
)

FLOW_COLUMNS = ("ts", "log_stream", "eni", "stream_kind", *FIELDS)


def _split(flow_records: DataFrame) -> DataFrame:
    parts = F.split(F.col("message"), " ", -1)
    well_formed = (F.size(parts) == len(FIELDS)) & (F.array_position(parts, "") == 0)
    return flow_records.withColumn("_parts", parts).withColumn("_ok", F.coalesce(well_formed, F.lit(False)))


def _field(i: int):
    v = F.get(F.col("_parts"), i)
    return F.when(v != "-", v)


def parse_flow_records(flow_records: DataFrame) -> DataFrame:
    """One typed row per well-formed flow line; repeated rows stay separate rows."""
    raw_bytes = _field(0)
    fields = [
        F.when(raw_bytes.rlike(r"^-?[0-9]+$"), raw_bytes.try_cast("bigint")).alias("bytes"),
        *[_field(i).alias(name) for i, name in enumerate(FIELDS) if i > 0],
    ]
    stream = F.col("log_stream")
    return _split(flow_records).filter("_ok").select(
        F.col("ts").cast("timestamp").alias("ts"),
        "log_stream",
        F.when(stream.contains("-"), F.regexp_extract(stream, r"^(.*)-", 1)).alias("eni"),
        F.when(stream.contains("-"), F.substring_index(stream, "-", -1)).alias("stream_kind"),
        *fields,
    )


def gateway_streams(nat_gateways: DataFrame) -> list[str]:
    """Accept-stream names of the gateways' interfaces.

    The gateway table describes the account (a handful of fixed rows), so its names are read once
    and used as a literal filter that reaches the flow-log scan: only gateway streams are read.
    """
    rows = nat_gateways.filter(F.col("eni").isNotNull()).select(F.concat(F.col("eni"), F.lit("-accept")).alias("s")).collect()
    return sorted({r["s"] for r in rows})


def gateway_flows(flow_records: DataFrame, nat_gateways: DataFrame) -> DataFrame:
    """Parsed flow records of the gateway accept streams only."""
    return parse_flow_records(flow_records.filter(F.col("log_stream").isin(*gateway_streams(nat_gateways))))


def quarantined_flow_records(flow_records: DataFrame) -> DataFrame:
    """Flow lines that do not have exactly eleven single-space-separated fields."""
    return _split(flow_records).filter(~F.col("_ok")).select("ts", "ingested_at", "log_stream", "message")


# Reference SQL (DuckDB) for read_flow_records.
READ_FLOW_RECORDS_SQL = """
WITH s AS (SELECT ts, log_stream, string_split(message, ' ') AS p FROM flow_records)
SELECT ts, log_stream,
       CASE WHEN contains(log_stream, '-') THEN regexp_extract(log_stream, '^(.*)-', 1) END AS eni,
       CASE WHEN contains(log_stream, '-') THEN regexp_extract(log_stream, '-([^-]*)$', 1) END AS stream_kind,
       CASE WHEN regexp_matches(p[1], '^-?[0-9]+$') THEN TRY_CAST(p[1] AS BIGINT) END AS bytes,
       nullif(p[2], '-') AS dst_addr, nullif(p[3], '-') AS src_addr, nullif(p[4], '-') AS pkt_dst_addr,
       nullif(p[5], '-') AS pkt_src_addr, nullif(p[6], '-') AS log_status, nullif(p[7], '-') AS instance_id,
       nullif(p[8], '-') AS pkt_src_service, nullif(p[9], '-') AS pkt_dst_service,
       nullif(p[10], '-') AS flow_direction, nullif(p[11], '-') AS traffic_path
FROM s WHERE len(p) = 11 AND NOT list_contains(p, '')
"""
