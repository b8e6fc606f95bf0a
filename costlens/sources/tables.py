"""Loading the raw tables of one data folder.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Billing lines get a ``line_key``
from the file they were read from and their row index in it: unique, stable when a task is retried,
and free (no shuffle), unlike numbering identical lines with a window.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What earlier runs leave behind: a first run has none of it.
EARLIER_RUN_TABLES = {
    "prior_project_costs": "period string, project_id string, cache_cost double, "
    "pipelines array<struct<pipeline_id: string, jobs: array<struct<job_id: string, cost: double>>>>",
    "lookup_cache": "kind string, id string, start_time timestamp, end_time timestamp, result string, written_at timestamp",
    "published_runs": "period string, key string, published_at timestamp",
}

TABLE_NAMES = (
    "cur_lines",
    "audit_events",
    "flow_records",
    "ci_jobs",
    "cache_objects",
    "prior_project_costs",
    "lookup_cache",
    "deliveries",
    "published_runs",
    "nat_gateways",
    "log_groups",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def read_table(spark: SparkSession, data_dir: str, name: str, path: str | None = None) -> DataFrame:
    """The table ``name``, at ``path`` if given; one that only an earlier run would have left is empty where it is missing."""
    path = path or table_path(data_dir, name)
    if name in EARLIER_RUN_TABLES and not path_exists(spark, path):
        return spark.createDataFrame([], EARLIER_RUN_TABLES[name])
    return spark.read.parquet(path)


def with_line_key(raw_lines: DataFrame) -> DataFrame:
    """Add ``line_key``: file identity plus row index of a Parquet scan of billing lines."""
    return raw_lines.withColumn(
        "line_key",
        F.concat(
            F.xxhash64(F.col("_metadata.file_path")).cast("string"),
            F.lit(":"),
            F.col("_metadata.row_index").cast("string"),
        ),
    )


class InputTables:
    """The raw tables of one data folder, loaded on first use.

    ``elsewhere`` gives the paths of tables that do not lie in the folder, such as landed report files.
    """

    def __init__(self, spark: SparkSession, data_dir: str, elsewhere: dict[str, str] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.elsewhere = elsewhere or {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, self.elsewhere.get(name))

    @cached_property
    def cur_lines(self) -> DataFrame:
        return with_line_key(self.table("cur_lines"))

    @cached_property
    def audit_events(self) -> DataFrame:
        return self.table("audit_events")

    @cached_property
    def flow_records(self) -> DataFrame:
        return self.table("flow_records")

    @cached_property
    def ci_jobs(self) -> DataFrame:
        return self.table("ci_jobs")

    @cached_property
    def cache_objects(self) -> DataFrame:
        return self.table("cache_objects")

    @cached_property
    def prior_project_costs(self) -> DataFrame:
        return self.table("prior_project_costs")

    @cached_property
    def lookup_cache(self) -> DataFrame:
        return self.table("lookup_cache")

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.table("deliveries")

    @cached_property
    def published_runs(self) -> DataFrame:
        return self.table("published_runs")

    @cached_property
    def nat_gateways(self) -> DataFrame:
        return self.table("nat_gateways")

    @cached_property
    def log_groups(self) -> DataFrame:
        return self.table("log_groups")
