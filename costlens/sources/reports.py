"""Landing the delivered cost-report files as the table of billing lines.

A delivery is a folder of gzipped CSV files, which tasks cannot split. They are read once, every column by
its header, and written as Parquet. Files differ in the order of their columns, and a tag has a column only
once somebody has used it; files with the same header line are read in one scan.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.functions.text import folder_of, segment
from costlens.sources.billing import LINE_COLUMNS
from costlens.sources.deliveries import REPORT_SUFFIX, latest_delivery, report_files
from costlens.sources.landing import write_current_lines

# Columns of the billing lines and the report headers that hold them.
HEADERS = {
    "line_item_id": "identity/LineItemId",
    "line_item_type": "lineItem/LineItemType",
    "product_code": "lineItem/ProductCode",
    "usage_type": "lineItem/UsageType",
    "operation": "lineItem/Operation",
    "resource_id": "lineItem/ResourceId",
    "usage_start": "lineItem/UsageStartDate",
    "usage_end": "lineItem/UsageEndDate",
    "unblended_cost": "lineItem/UnblendedCost",
    "name_tag": "resourceTags/user:Name",
    "instance_tag": "resourceTags/user:InstanceID",
    "nodegroup_tag": "resourceTags/user:eks:nodegroup-name",
}
TIMES = ("usage_start", "usage_end")
RAW_SCHEMA = "period string, delivery_key string, " + ", ".join(f"{name} {'timestamp' if name in TIMES else 'string'}" for name in HEADERS)


def key_below(spark: SparkSession, bucket: str, address: Column) -> Column:
    """The key of a file under ``bucket``, from its full address."""
    root = spark._jvm.org.apache.hadoop.fs.Path(bucket).toUri().getPath().rstrip("/")
    return F.regexp_extract(address, rf"^[^:/]+:(?://[^/]*)?\Q{root}\E/(.*)$", 1)


def delivered_files(spark: SparkSession, bucket: str) -> DataFrame:
    """``key``, ``size`` and ``last_modified`` of every report file under ``bucket``, from its listing alone."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", f"*{REPORT_SUFFIX}").load(bucket)
    key = key_below(spark, bucket, F.col("path"))
    return found.select(key.alias("key"), F.col("length").alias("size"), F.col("modificationTime").alias("last_modified"))


def header_line(spark: SparkSession, path: str) -> str:
    """The first line of a gzipped file; no more than its first block is read."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    raw = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).open(jpath)
    try:
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(jvm.java.util.zip.GZIPInputStream(raw), "UTF-8"))
        return (lines.readLine() or "").removeprefix("\ufeff")
    finally:
        raw.close()


def read_layout(spark: SparkSession, bucket: str, header: str, keys: list[str]) -> DataFrame:
    """The lines of all files that begin with the same ``header`` line."""
    names = next(csv.reader([header]), [])
    schema = T.StructType([T.StructField(f"c{n}", T.StringType()) for n in range(len(names))])
    raw = spark.read.csv([f"{bucket}/{key}" for key in keys], schema=schema, header=True, escape='"', multiLine=True)
    # The address has some characters escaped; a plus sign stands for itself.
    key = key_below(spark, bucket, F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))))

    def column(name: str):
        if HEADERS[name] not in names:
            return F.lit("" if name not in TIMES else None).cast("timestamp" if name in TIMES else "string").alias(name)
        value = F.col(f"c{names.index(HEADERS[name])}")
        return (value.try_cast("timestamp") if name in TIMES else F.coalesce(value, F.lit(""))).alias(name)

    columns = [column(name) for name in HEADERS]
    return raw.select(columns[0], segment(key, "/", 3).alias("period"), key.alias("delivery_key"), *columns[1:])


def read_report_files(spark: SparkSession, bucket: str, files: DataFrame) -> DataFrame:
    """The lines of the report ``files`` (column ``key``) under ``bucket``, as they stand there.

    Columns are found by their header. One that a file lacks, and an empty field, is ''; a time that cannot
    be read is null. A report has some files a month, so their names and headers are listed on the driver.
    """
    layouts = defaultdict(list)
    for row in files.select("key").distinct().collect():
        layouts[header_line(spark, f"{bucket}/{row['key']}")].append(row["key"])
    if not layouts:
        return spark.createDataFrame([], RAW_SCHEMA)
    return reduce(DataFrame.unionByName, (read_layout(spark, bucket, header, keys) for header, keys in sorted(layouts.items())))


def land_report_files(spark: SparkSession, bucket: str, files: DataFrame, table: str) -> DataFrame:
    """Write the lines of the report ``files`` (column ``key``) under ``bucket`` as the table ``table``."""
    read_report_files(spark, bucket, files).write.mode("errorifexists").parquet(table)
    return spark.read.parquet(table)


def land_latest_deliveries(spark: SparkSession, bucket: str, folder: str) -> DataFrame:
    """Typed lines of each period's latest delivery under ``bucket``, from all of its files.

    Leaves three tables in ``folder``: ``raw``, the lines as delivered; ``lines``, typed and partitioned by
    period; and ``quarantine``, lines whose cost cannot be read. Files of older deliveries are not opened.
    """
    listing = delivered_files(spark, bucket)
    latest = latest_delivery(listing)
    current = report_files(listing).join(latest.select("period", "folder"), ["period", "folder"], "left_semi")
    raw = land_report_files(spark, bucket, current, f"{folder}/raw")
    lines = write_current_lines(spark, raw, latest, folder)
    others = [c for c in LINE_COLUMNS if c not in ("period", "delivery_key")]
    return lines.select("period", folder_of(F.col("delivery_key")).alias("folder"), *others)
