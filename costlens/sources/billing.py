"""Billing lines: typing, the current delivery of each period, quarantine and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.money import AMOUNT_TYPE, COST_TYPE, exact_diff, parse_cost
from costlens.functions.text import folder_of
from costlens.functions.timeutil import utc_date

LINE_COLUMNS = (
    "period",
    "delivery_key",
    "line_item_id",
    "line_item_type",
    "product_code",
    "usage_type",
    "operation",
    "resource_id",
    "usage_start",
    "usage_end",
    "cost",
    "name_tag",
    "instance_tag",
)

RAW_COLUMNS = (
    "line_item_id",
    "period",
    "delivery_key",
    "line_item_type",
    "product_code",
    "usage_type",
    "operation",
    "resource_id",
    "usage_start",
    "usage_end",
    "unblended_cost",
    "name_tag",
    "instance_tag",
)


def _current_folders(latest: DataFrame) -> DataFrame:
    # One row per period: bounded by the number of billing months, so broadcasting it is safe.
    return F.broadcast(latest.select("period", F.col("folder").alias("_folder")))


def typed_lines(raw_lines: DataFrame) -> DataFrame:
    """Type raw billing lines: exact cost (null if unreadable), tags defaulting to ''."""
    text_cols = [
        F.coalesce(F.col(c), F.lit("")).alias(c) if c in ("name_tag", "instance_tag") else F.col(c)
        for c in ("period", "delivery_key", "line_item_id", "line_item_type", "product_code",
                  "usage_type", "operation", "resource_id")
    ]
    keep = ["line_key"] if "line_key" in raw_lines.columns else []
    return raw_lines.select(
        *keep,
        *text_cols,
        F.col("usage_start").cast("timestamp").alias("usage_start"),
        F.col("usage_end").cast("timestamp").alias("usage_end"),
        parse_cost(F.col("unblended_cost")).alias("cost"),
        F.col("unblended_cost"),
        F.coalesce(F.col("name_tag"), F.lit("")).alias("name_tag"),
        F.coalesce(F.col("instance_tag"), F.lit("")).alias("instance_tag"),
    )


def current_raw_lines(raw_lines: DataFrame, latest: DataFrame) -> DataFrame:
    """Typed lines of each period's latest delivery folder, readable or not."""
    typed = typed_lines(raw_lines).withColumn("_folder", folder_of(F.col("delivery_key")))
    return typed.join(_current_folders(latest), ["period", "_folder"], "left_semi").drop("_folder")


def read_billing_lines(raw_lines: DataFrame, latest: DataFrame) -> DataFrame:
    """Current lines whose cost is readable: the input of every later billing step."""
    return current_raw_lines(raw_lines, latest).filter(F.col("cost").isNotNull()).drop("unblended_cost")


def quarantined_lines(raw_lines: DataFrame, latest: DataFrame) -> DataFrame:
    """Current lines whose cost text is empty or not a number, with the raw text."""
    return current_raw_lines(raw_lines, latest).filter(F.col("cost").isNull()).drop("cost")


QUARANTINE_COLUMNS = (
    "period", "delivery_key", "line_item_id", "line_item_type", "product_code", "usage_type",
    "resource_id", "usage_start", "unblended_cost",
)


def billing_line_quality(raw_lines: DataFrame, latest: DataFrame) -> DataFrame:
    """Per period and delivery file: rows, unreadable costs, blank ids, repeated rows, currency."""
    content = [c for c in raw_lines.columns if c != "line_key" and not c.startswith("_")]
    # Identical rows are counted with an aggregation (partial counts per task), not a window, so a
    # huge group of copies never lands in a single task.
    copies = raw_lines.groupBy(*content).agg(F.count(F.lit(1)).alias("_n"))
    per_file = copies.groupBy("period", "delivery_key").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(parse_cost(F.col("unblended_cost")).isNull(), F.col("_n")).otherwise(0)).alias("bad_cost"),
        F.sum(F.when(F.col("line_item_id") == "", F.col("_n")).otherwise(0)).alias("blank_id"),
        F.sum(F.col("_n") - 1).alias("repeated"),
    )
    current = latest.select("period", F.col("folder").alias("_folder"), F.lit(True).alias("current"))
    return (
        per_file.withColumn("_folder", folder_of(F.col("delivery_key")))
        .join(F.broadcast(current), ["period", "_folder"], "left")
        .select(
            "period",
            "delivery_key",
            F.col("rows").cast("bigint"),
            F.col("bad_cost").cast("bigint"),
            F.col("blank_id").cast("bigint"),
            F.col("repeated").cast("bigint"),
            F.coalesce("current", F.lit(False)).alias("current"),
        )
    )


def duplicate_billing_lines(lines: DataFrame) -> DataFrame:
    """Groups of two or more current lines identical in every column, with their size."""
    cols = [c for c in LINE_COLUMNS if c != "delivery_key"]
    return (
        lines.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(*cols, F.col("copies").cast("bigint"))
    )


def product_daily_spend(lines: DataFrame) -> DataFrame:
    """Daily bill by product straight from the current lines, credits included."""
    return (
        lines.groupBy("period", utc_date(F.col("usage_start")).alias("date"), "product_code")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("cost").cast(AMOUNT_TYPE).alias("cost"))
    )


def non_usage_charges(lines: DataFrame) -> DataFrame:
    """Taxes, credits, fees and other non-usage charges per period, type and product."""
    return (
        lines.filter(~F.col("line_item_type").contains("Usage"))
        .groupBy("period", "line_item_type", "product_code")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("cost").cast(AMOUNT_TYPE).alias("cost"))
    )


def restated_costs(raw_lines: DataFrame, latest: DataFrame) -> DataFrame:
    """How the latest delivery of a period restated the one before it, per product and usage type."""
    typed = typed_lines(raw_lines).withColumn("folder", folder_of(F.col("delivery_key")))
    cur = latest.select("period", F.col("folder").alias("new_folder"))
    folders = typed.select("period", "folder").distinct()
    older = (
        folders.join(F.broadcast(cur), "period")
        .groupBy("period", "new_folder")
        .agg(
            F.max(F.when(F.col("folder") != F.col("new_folder"), F.col("folder"))).alias("old_folder"),
            F.count("folder").alias("_folders"),
        )
        .filter("_folders > 1")
        .drop("_folders")
    )
    picked = typed.join(F.broadcast(older), "period").filter(
        (F.col("folder") == F.col("new_folder")) | (F.col("folder") == F.col("old_folder"))
    )
    zero = F.lit(0).cast(COST_TYPE)
    sums = picked.groupBy("period", "product_code", "usage_type").agg(
        F.sum(F.when(F.col("folder") == F.col("old_folder"), F.coalesce("cost", zero)).otherwise(zero))
        .cast(AMOUNT_TYPE)
        .alias("old_cost"),
        F.sum(F.when(F.col("folder") == F.col("new_folder"), F.coalesce("cost", zero)).otherwise(zero))
        .cast(AMOUNT_TYPE)
        .alias("new_cost"),
    )
    return sums.withColumn("delta", exact_diff(F.col("new_cost"), F.col("old_cost")))


# Reference SQL (DuckDB) for the billing-line queries, stated directly from their definitions.
def _latest_sql() -> str:
    from costlens.sources.deliveries import LATEST_DELIVERY_SQL

    return LATEST_DELIVERY_SQL


CURRENT_LINES_SQL = f"""
SELECT c.period, c.delivery_key, c.line_item_id, c.line_item_type, c.product_code, c.usage_type,
       c.operation, c.resource_id, c.usage_start, c.usage_end,
       TRY_CAST(c.unblended_cost AS DECIMAL(28,10)) AS cost,
       coalesce(c.name_tag, '') AS name_tag, coalesce(c.instance_tag, '') AS instance_tag
FROM cur_lines c
JOIN ({_latest_sql()}) l ON c.period = l.period AND regexp_extract(c.delivery_key, '^(.*)/', 1) = l.folder
WHERE TRY_CAST(c.unblended_cost AS DECIMAL(28,10)) IS NOT NULL
"""

QUARANTINED_BILLING_LINES_SQL = f"""
SELECT c.period, c.delivery_key, c.line_item_id, c.line_item_type, c.product_code, c.usage_type,
       c.resource_id, c.usage_start, c.unblended_cost
FROM cur_lines c
JOIN ({_latest_sql()}) l ON c.period = l.period AND regexp_extract(c.delivery_key, '^(.*)/', 1) = l.folder
WHERE TRY_CAST(c.unblended_cost AS DECIMAL(28,10)) IS NULL
"""

DUPLICATE_BILLING_LINES_SQL = f"""
SELECT period, line_item_id, line_item_type, product_code, usage_type, operation, resource_id,
       usage_start, usage_end, cost, name_tag, instance_tag, count(*) AS copies
FROM ({CURRENT_LINES_SQL})
GROUP BY ALL HAVING count(*) > 1
"""

BILLING_LINE_QUALITY_SQL = f"""
WITH g AS (
  SELECT period, delivery_key, unblended_cost, line_item_id, count(*) AS n
  FROM cur_lines GROUP BY ALL
)
SELECT g.period, g.delivery_key, sum(n)::BIGINT AS rows,
       sum(CASE WHEN TRY_CAST(unblended_cost AS DECIMAL(28,10)) IS NULL THEN n ELSE 0 END)::BIGINT AS bad_cost,
       sum(CASE WHEN line_item_id = '' THEN n ELSE 0 END)::BIGINT AS blank_id,
       (SELECT count(*) FROM cur_lines c WHERE c.period = g.period AND c.delivery_key = g.delivery_key)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM cur_lines c WHERE c.period = g.period AND c.delivery_key = g.delivery_key)) AS repeated,
       coalesce(bool_or(l.folder IS NOT NULL), false) AS current
FROM g LEFT JOIN ({_latest_sql()}) l ON g.period = l.period AND regexp_extract(g.delivery_key, '^(.*)/', 1) = l.folder
GROUP BY g.period, g.delivery_key
"""

PRODUCT_DAILY_SPEND_SQL = f"""
SELECT period, CAST(usage_start AS DATE) AS date, product_code, count(*) AS lines, sum(cost) AS cost
FROM ({CURRENT_LINES_SQL}) GROUP BY ALL
"""

NON_USAGE_CHARGES_SQL = f"""
SELECT period, line_item_type, product_code, count(*) AS lines, sum(cost) AS cost
FROM ({CURRENT_LINES_SQL}) WHERE NOT contains(line_item_type, 'Usage') GROUP BY ALL
"""

RESTATED_COSTS_SQL = f"""
WITH l AS ({_latest_sql()}),
raw AS (SELECT period, product_code, usage_type, regexp_extract(delivery_key, '^(.*)/', 1) AS folder,
               TRY_CAST(unblended_cost AS DECIMAL(28,10)) AS cost FROM cur_lines),
pick AS (SELECT l.period, l.folder AS new_folder, max(r.folder) FILTER (r.folder <> l.folder) AS old_folder
         FROM l JOIN (SELECT DISTINCT period, folder FROM raw) r ON r.period = l.period
         GROUP BY ALL HAVING count(*) > 1)
SELECT r.period, r.product_code, r.usage_type,
       coalesce(sum(CASE WHEN r.folder = p.old_folder THEN r.cost END), 0)::DECIMAL(38,10) AS old_cost,
       coalesce(sum(CASE WHEN r.folder = p.new_folder THEN r.cost END), 0)::DECIMAL(38,10) AS new_cost,
       (coalesce(sum(CASE WHEN r.folder = p.new_folder THEN r.cost END), 0)
        - coalesce(sum(CASE WHEN r.folder = p.old_folder THEN r.cost END), 0))::DECIMAL(38,10) AS delta
FROM raw r JOIN pick p ON r.period = p.period AND r.folder IN (p.old_folder, p.new_folder)
GROUP BY ALL
"""
