"""CI job records: keep the latest fetched record of each job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

JOB_COLUMNS = ("job_id", "project_id", "pipeline_id", "status", "started_at", "finished_at", "fetched_at")


def current_ci_jobs(records: DataFrame) -> DataFrame:
    """One row per job id: the record with the greatest ``fetched_at``.

    Ties prefer a known finish, then the later finish, then the smaller status. The rule is
    order-independent, so merging the same or older records again changes nothing.
    """
    order = Window.partitionBy("job_id").orderBy(
        F.col("fetched_at").desc(),
        F.col("finished_at").isNotNull().desc(),
        F.col("finished_at").desc(),
        F.col("status").asc(),
        F.col("started_at").desc_nulls_last(),
        F.col("project_id").asc(),
        F.col("pipeline_id").asc(),
    )
    return (
        records.select(*JOB_COLUMNS)
        .withColumn("_rn", F.row_number().over(order))
        .filter("_rn = 1")
        .drop("_rn")
    )


def upsert_ci_jobs(current: DataFrame | None, fetched: DataFrame) -> DataFrame:
    """Merge newly fetched records into the current job table by job id."""
    combined = fetched.select(*JOB_COLUMNS)
    if current is not None:
        combined = current.select(*JOB_COLUMNS).unionByName(combined)
    return current_ci_jobs(combined)


# Reference SQL (DuckDB) for upsert_ci_jobs over the fetched records.
UPSERT_CI_JOBS_SQL = """
SELECT job_id, project_id, pipeline_id, status, started_at, finished_at, fetched_at
FROM ci_jobs
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC, (finished_at IS NOT NULL) DESC,
                           finished_at DESC NULLS LAST, status ASC, started_at DESC NULLS LAST, project_id, pipeline_id) = 1
"""
