"""The previously published project report, flattened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.money import AMOUNT_TYPE

REPORT_FILE = "project_costs.json"
# Amounts take the digits of the file, rounded half-up to ten decimals; they never pass through binary floats.
REPORT_FIELDS = (
    f"project_id string, cache_cost {AMOUNT_TYPE}, "
    f"pipelines array<struct<pipeline_id: string, jobs: array<struct<job_id: string, cost: {AMOUNT_TYPE}>>>>"
)


def read_json_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Project reports published as ``<folder>/<period>/project_costs.json``, one row per project and period.

    A file holds one JSON array of projects; fields may stand in any order, and absent ones are null. Periods
    without a file have no rows, and without any file the table is empty.
    """
    files = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/{REPORT_FILE}")
    if not files.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(files):
        return spark.createDataFrame([], f"period string, {REPORT_FIELDS}")
    reports = spark.read.json(f"{folder}/*/{REPORT_FILE}", schema=REPORT_FIELDS, multiLine=True, mode="FAILFAST")
    period = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return reports.select(period.alias("period"), "project_id", "cache_cost", "pipelines")


def read_project_costs(prior_project_costs: DataFrame) -> DataFrame:
    """One row per job entry of each (period, project); empty levels give one row of nulls."""
    pipes = prior_project_costs.select(
        "period", "project_id", "cache_cost", F.explode_outer("pipelines").alias("p")
    )
    jobs = pipes.select(
        "period",
        "project_id",
        "cache_cost",
        F.col("p.pipeline_id").alias("pipeline_id"),
        F.explode_outer("p.jobs").alias("j"),
    )
    return jobs.select(
        "period",
        F.col("project_id").cast("string"),
        F.col("pipeline_id").cast("string"),
        F.col("j.job_id").cast("string").alias("job_id"),
        F.col("j.cost").cast(AMOUNT_TYPE).alias("job_cost"),
        F.col("cache_cost").cast(AMOUNT_TYPE).alias("cache_cost"),
    )


# Reference SQL (DuckDB) for read_project_costs.
READ_PROJECT_COSTS_SQL = """
WITH p AS (
  SELECT period, project_id, cache_cost,
         unnest(CASE WHEN len(coalesce(pipelines, [])) = 0 THEN [NULL] ELSE pipelines END) AS pl
  FROM prior_project_costs
), j AS (
  SELECT period, project_id, cache_cost, pl.pipeline_id AS pipeline_id,
         unnest(CASE WHEN len(coalesce(pl.jobs, [])) = 0 THEN [NULL] ELSE pl.jobs END) AS jb
  FROM p
)
SELECT period, project_id, pipeline_id, jb.job_id AS job_id,
       round(jb.cost::DECIMAL(38,12), 10)::DECIMAL(38,10) AS job_cost,
       round(cache_cost::DECIMAL(38,12), 10)::DECIMAL(38,10) AS cache_cost
FROM j
"""
