"""Which delivered cost-report file is current for each billing period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.text import folder_of, segment

REPORT_SUFFIX = ".csv.gz"


def report_files(deliveries: DataFrame) -> DataFrame:
    """Report data files (not manifests) with their period (third key segment) and folder."""
    return (
        deliveries.filter(F.col("key").endswith(REPORT_SUFFIX))
        .select(
            segment(F.col("key"), "/", 3).alias("period"),
            "key",
            folder_of(F.col("key")).alias("folder"),
        )
    )


def latest_delivery(deliveries: DataFrame) -> DataFrame:
    """Per period the greatest report key (byte order), its folder and the number of parts in it.

    A period's current lines are the billing lines delivered into that folder; a multi-part
    delivery has several files there.
    """
    files = report_files(deliveries)
    latest = files.groupBy("period").agg(F.max("key").alias("key"))
    parts = files.groupBy("folder").agg(F.count(F.lit(1)).alias("parts"))
    return (
        latest.withColumn("folder", folder_of(F.col("key")))
        .join(parts, "folder", "left")
        .select("period", "key", "folder", F.coalesce("parts", F.lit(0)).cast("bigint").alias("parts"))
    )


# Reference SQL (DuckDB) for latest_delivery, stated directly from its definition; tests compare
# the Spark result with it.
LATEST_DELIVERY_SQL = """
SELECT l.period, l.key, l.folder,
       (SELECT count(*) FROM deliveries d
         WHERE ends_with(d.key, '.csv.gz') AND regexp_extract(d.key, '^(.*)/', 1) = l.folder) AS parts
FROM (SELECT period, key, regexp_extract(key, '^(.*)/', 1) AS folder
      FROM (SELECT split_part(key, '/', 3) AS period, max(key) AS key
            FROM deliveries WHERE ends_with(key, '.csv.gz') GROUP BY 1)) l
"""
