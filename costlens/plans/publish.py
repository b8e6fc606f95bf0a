"""The daily run: recompute stale periods, reconcile, and publish each one only when it balances.

Layout under the output root::

    runs/<version>/project_report/period=<period>      nested job and cache costs
    runs/<version>/quarantined_lines/period=<period>   current lines whose cost could not be read
    runs/<version>/base_costs/period=<period>/date=<date>         cost per cost key
    runs/<version>/unallocated_costs/period=<period>/date=<date>
    runs/<version>/job_cost_changes/period=<period>
    runs/<version>/cache_cost_changes/period=<period>
    runs/<version>/lookup_cache                        log lookups that no earlier version holds, if any
    manifest/<period>-<version>                        one row: written last, makes the period visible

A run writes the reports of all its balanced periods together, reads them back and compares them with the
attribution, then writes one manifest entry for each period whose reports are whole. If writing fails, each
period is written on its own, so that only those that cannot be written stay behind. Reports without an entry
are invisible: a run that stops half-way leaves nothing a reader or the next run would take for published, and
the next run recomputes what is missing in a new version folder. The entry also records the run's totals, so a
rerun reports a period it finds already published exactly as the uninterrupted run did. The next run measures
changes against the reports published last.

The lookup cache is the union of those of all versions. Each run adds only what it looked up anew for the
periods it publishes; the first one also takes over the lookups it was given.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone
from functools import cached_property

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.config import AttributionConfig
from costlens.plans.attribution import Attribution
from costlens.plans.incremental import (
    LOOKUP_KEY,
    cache_cost_changes,
    considered_periods,
    job_cost_changes,
    merge_resolutions,
    run_lookups,
    stale_periods,
)
from costlens.plans.verify import report_differences
from costlens.sources.deliveries import latest_delivery
from costlens.sources.prior import read_json_reports
from costlens.sources.tables import EARLIER_RUN_TABLES, InputTables, path_exists

log = logging.getLogger(__name__)

RUN_COLUMNS = ("period", "key", "bill_total", "project_total", "base_total", "unallocated_total", "rows_read", "published")

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("bill_total", T.DecimalType(38, 10)),
        T.StructField("project_total", T.DecimalType(38, 10)),
        T.StructField("base_total", T.DecimalType(38, 10)),
        T.StructField("unallocated_total", T.DecimalType(38, 10)),
        T.StructField("rows_read", T.LongType()),
    ]
)

REPORT_COLUMNS = {
    "period": "string",
    "project_id": "string",
    "cache_cost": "decimal(38,10)",
    "pipelines": "array<struct<pipeline_id: string, jobs: array<struct<job_id: string, cost: decimal(38,10)>>>>",
}


def read_manifest(spark: SparkSession, out_root: str) -> DataFrame:
    """Committed manifest entries (an entry folder counts once Spark marked it complete)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(f"{out_root}/manifest")
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    done = []
    if fs.exists(jvm_path):
        for status in fs.listStatus(jvm_path):
            entry = status.getPath()
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(entry, "_SUCCESS")):
                done.append(entry.toString())
    if not done:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(*done)


class ContinuedTables(InputTables):
    """The raw tables, with prior costs and saved lookups as the runs published under ``out_root`` left them.

    ``json_reports`` is a folder of project reports that an earlier installation published, one JSON file a period;
    they take the place of the table of prior costs.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_root: str, manifest: DataFrame,
        elsewhere: dict[str, str] | None = None, json_reports: str | None = None,
    ):
        super().__init__(spark, data_dir, elsewhere)
        self.runs = f"{out_root}/runs"
        self.json_reports = json_reports
        # One row for each billing month and run that published it.
        entries = manifest.select("period", "version", "published_at").collect()
        self.versions = {r["period"]: r["version"] for r in sorted(entries, key=lambda r: (r["published_at"], r["version"]))}
        self.all_versions = sorted({r["version"] for r in entries})

    @cached_property
    def prior_project_costs(self) -> DataFrame:
        """Each period's last published report; the given one for periods not published here."""
        given = read_json_reports(self.spark, self.json_reports) if self.json_reports else self.table("prior_project_costs")
        given = given.filter(~F.col("period").isin(*self.versions))
        costs = given.select(*(F.col(name).cast(kind) for name, kind in REPORT_COLUMNS.items()))
        schema = ", ".join(f"{name} {kind}" for name, kind in REPORT_COLUMNS.items())
        for period, version in sorted(self.versions.items()):
            report = self.spark.read.schema(schema).parquet(f"{self.runs}/{version}/project_report")
            costs = costs.unionByName(report.filter(F.col("period") == period))
        return costs

    @cached_property
    def published_lookups(self) -> DataFrame:
        """The lookups that published runs have stored."""
        folders = [f"{self.runs}/{version}/lookup_cache" for version in self.all_versions]
        folders = [folder for folder in folders if path_exists(self.spark, folder)]
        schema = EARLIER_RUN_TABLES["lookup_cache"]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    @cached_property
    def lookup_cache(self) -> DataFrame:
        """Saved lookups, with those that published runs added."""
        columns = [*LOOKUP_KEY, "result", "written_at"]
        return self.table("lookup_cache").select(*columns).unionByName(self.published_lookups.select(*columns))


def write_reports(run: Attribution, periods: list[str], folder: str, stale: DataFrame) -> None:
    """Write every report of ``periods`` into a version folder that is not yet visible."""
    only = F.col("period").isin(*periods)
    prior = run.prior_costs.filter(only)
    daily = run.daily_costs.filter(only).select("period", "date", "bucket", "cost_key", "cost")
    reports = {
        "project_report": run.project_report,
        "quarantined_lines": run.quarantine,
        "job_cost_changes": job_cost_changes(run.job_costs, prior, stale),
        "cache_cost_changes": cache_cost_changes(run.project_report, prior, stale),
    }
    for name, report in reports.items():
        report.filter(only).write.mode("overwrite").partitionBy("period").parquet(f"{folder}/{name}")
    for bucket in ("base", "unallocated"):
        dated = daily.filter(F.col("bucket") == bucket).drop("bucket").hint("rebalance", "period", "date")
        dated.write.mode("overwrite").partitionBy("period", "date").json(f"{folder}/{bucket}_costs")


def write_new_lookups(run: Attribution, periods: list[str], folder: str) -> None:
    """Add the lookups of ``periods`` that no published version holds yet to a version folder; none, no table."""
    tables = run.tables
    merged = merge_resolutions(tables.lookup_cache, run_lookups(run, periods))
    new = merged.join(tables.published_lookups.select(*LOOKUP_KEY), LOOKUP_KEY, "left_anti").drop("source")
    new = run.stager.stage(new, f"new_lookups_{uuid.uuid4().hex}")
    if not new.isEmpty():
        new.withColumn("written_at", F.current_timestamp()).write.mode("overwrite").parquet(f"{folder}/lookup_cache")


def write_whole(run: Attribution, periods: list[str], out_root: str, stale: DataFrame) -> dict[str, str]:
    """Write the reports of ``periods`` and read them back: the version folder of each period that is stored whole."""
    version = f"v-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    folder = f"{out_root}/runs/{version}"
    try:
        write_reports(run, periods, folder, stale)
        # One row for each damaged period.
        damaged = {r["period"]: r["count"] for r in report_differences(run, periods, folder).groupBy("period").count().collect()}
        whole = [period for period in periods if period not in damaged]
        if whole:
            write_new_lookups(run, whole, folder)
    except (PySparkException, Py4JError):
        if len(periods) == 1:
            log.exception("reports of period %s could not be written; it stays as it was", periods[0])
            return {}
        log.warning("reports of %s could not be written together; each is written on its own", ", ".join(periods))
        return {p: v for period in periods for p, v in write_whole(run, [period], out_root, stale).items()}
    for period, count in damaged.items():
        log.error("%d entries of the written reports of period %s differ from the attribution; it stays as it was", count, period)
    return dict.fromkeys(whole, version)


def commit_manifest(spark: SparkSession, out_root: str, row: dict, version: str) -> None:
    """Write the manifest entry of a published period version; this is always the last write."""
    entry = {**row, "version": version, "published_at": datetime.now(timezone.utc).replace(tzinfo=None)}
    fields = [f.name for f in MANIFEST_SCHEMA.fields]
    df = spark.createDataFrame([tuple(entry[f] for f in fields)], MANIFEST_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(f"{out_root}/manifest/{row['period']}-{version}")


def run_periods(
    spark: SparkSession,
    data_dir: str,
    out_root: str,
    cfg: AttributionConfig | None = None,
    periods: list[str] | None = None,
    backfill: bool = False,
    elsewhere: dict[str, str] | None = None,
    json_reports: str | None = None,
    events_table: str | None = None,
) -> DataFrame:
    """Recompute, reconcile and publish periods; one result row per period processed.

    By default the periods are those of ``considered_periods(cfg.as_of)`` that are stale against
    the given published runs; ``periods`` replaces the considered list, and ``backfill`` takes
    every delivered period whether stale or not. All periods are attributed and written together
    (every join carries the period, so periods never mix); those that do not reconcile are left out.
    With ``AttributionConfig(use_lookup_cache=True)`` saved log lookups, misses included, are used
    before the logs, so a period stays attributable after its logs expired.

    ``elsewhere`` gives the paths of tables outside ``data_dir``, and ``json_reports`` a folder of reports that an
    earlier installation published, against which the first run here measures changes. ``events_table`` is the table
    of parsed audit events that the ingestion stream keeps: the run then reads its dates from there, not the raw log.

    A period whose reports cannot be written, or do not hold what they should once read back, is not published;
    the log says why, and the other periods are published all the same.
    """
    cfg = cfg or AttributionConfig()
    manifest = read_manifest(spark, out_root)
    tables = ContinuedTables(spark, data_dir, out_root, manifest, elsewhere, json_reports)
    if backfill:
        chosen = latest_delivery(tables.deliveries).select("period", "key", F.lit(None).cast("string").alias("published_key"))
        if periods is not None:
            chosen = chosen.filter(F.col("period").isin(*periods))
    else:
        chosen = stale_periods(tables.deliveries, tables.published_runs, periods or considered_periods(cfg.as_of))
    # One row per billing month: a handful of rows, safe to bring to the driver.
    todo = {r["period"]: r["key"] for r in chosen.select("period", "key").collect()}
    done = {
        r["period"]: r.asDict()
        for r in manifest.filter(F.col("period").isin(*todo) if todo else F.lit(False)).collect()
        if todo.get(r["period"]) == r["key"]
    }
    results: list[tuple] = []
    pending = sorted(p for p in todo if p not in done or backfill)
    if pending:
        run = Attribution(tables, cfg, periods=pending, events_table=events_table)
        verdicts = {r["period"]: r.asDict() for r in run.reconcile.collect()}
        balanced = [period for period in pending if period in verdicts and verdicts[period]["ok"]]
        written = write_whole(run, balanced, out_root, chosen) if balanced else {}
        for period in pending:
            v = verdicts.get(period)
            row = {
                "period": period,
                "key": todo[period],
                "bill_total": v["bill_total"] if v else None,
                "project_total": v["project_total"] if v else None,
                "base_total": v["base_total"] if v else None,
                "unallocated_total": v["unallocated_total"] if v else None,
                "rows_read": v["rows_read"] if v else 0,
            }
            if period in written:
                commit_manifest(spark, out_root, row, written[period])
            results.append(tuple(row[c] for c in RUN_COLUMNS[:-1]) + (period in written,))
        # Every result is collected and every report written: the run's stages are no longer read.
        run.stager.remove()
    for period, entry in done.items():
        if period not in pending:
            results.append(tuple(entry[c] for c in RUN_COLUMNS[:-1]) + (True,))
    schema = T.StructType(
        [f for f in MANIFEST_SCHEMA.fields if f.name in RUN_COLUMNS] + [T.StructField("published", T.BooleanType())]
    )
    ordered = T.StructType([next(f for f in schema.fields if f.name == c) for c in RUN_COLUMNS])
    return spark.createDataFrame(results, ordered)


def published_changes(spark: SparkSession, out_root: str) -> DataFrame:
    """The job cost changes of every period and run published under ``out_root``, with the run's ``version``."""
    schema = "repo_id string, pipeline_id string, job_id string, cost decimal(38,10), period string"
    changes = spark.createDataFrame([], f"version string, {schema}")
    # One row for each billing month and run that published it.
    for entry in read_manifest(spark, out_root).select("period", "version").distinct().collect():
        written = spark.read.schema(schema).parquet(f"{out_root}/runs/{entry['version']}/job_cost_changes")
        changes = changes.unionByName(written.filter(F.col("period") == entry["period"]).withColumn("version", F.lit(entry["version"])))
    return changes


def recompute_changed(spark: SparkSession, data_dir: str, out_root: str):
    """A callback for the delivery watch: runs and publishes the periods it is handed.

    A run always takes a period's newest delivery. One whose costs did not add up is not computed again while the
    watch lasts; the period's next delivery is.
    """
    unbalanced: dict[str, str] = {}

    def recompute(changed: DataFrame) -> None:
        periods = sorted(r["period"] for r in changed.select("period").collect())
        if unbalanced.keys() & set(periods):
            # One row per billing month.
            newest = {r["period"]: r["key"] for r in latest_delivery(InputTables(spark, data_dir).deliveries).select("period", "key").collect()}
            periods = [p for p in periods if p not in unbalanced or unbalanced[p] != newest.get(p)]
        if not periods:
            return
        for row in run_periods(spark, data_dir, out_root, periods=periods).collect():
            if row["bill_total"] is not None and row["bill_total"] != row["project_total"] + row["base_total"] + row["unallocated_total"]:
                unbalanced[row["period"]] = row["key"]

    return recompute


def published_periods(run_rows: DataFrame) -> DataFrame:
    """The publish_period view of a run: period, key and whether it was published."""
    return run_rows.select("period", "key", "published")
