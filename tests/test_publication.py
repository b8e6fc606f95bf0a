"""Publication: a first run, a run that continues from it, and periods that cannot be published."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from costlens import catalog
from costlens.plans.attribution import Attribution
from costlens.plans import publish
from costlens.plans.publish import read_manifest, run_periods
from costlens.sources.tables import path_exists

DECEMBER = "20241201-20250101"
JANUARY = "20250101-20250201"


def linked(source, target, *without):
    for name in os.listdir(source):
        if name.removesuffix(".parquet") not in without:
            os.symlink(os.path.join(source, name), target / name)
    return str(target)


def test_a_first_run_and_the_next_one(spark, sf0001, tmp_path):
    folder, out = tmp_path / "tables", str(tmp_path / "out")
    folder.mkdir()
    tables = linked(sf0001, folder, "prior_project_costs", "lookup_cache", "published_runs")
    assert catalog.read_project_costs(spark, tables).count() == 0
    first = run_periods(spark, tables, out, periods=[JANUARY]).collect()
    totals = {r["period"]: r for r in catalog.reconcile(spark, tables).collect()}
    assert [r["published"] for r in first] == [True]
    assert first[0]["project_total"] == totals[JANUARY]["project_total"]

    def changes(version):
        path = f"{out}/runs/{version}/job_cost_changes"
        return spark.read.schema("repo_id string, job_id string, period string").parquet(path).count()

    entry = read_manifest(spark, out).first()
    assert changes(entry["version"]) == catalog.job_costs(spark, tables).where(F.col("period") == JANUARY).where("project_id is not null").count()
    # The same bill once more: nothing differs from what the first run published.
    run_periods(spark, tables, out, periods=[JANUARY], backfill=True)
    versions = {r["version"] for r in read_manifest(spark, out).collect()} - {entry["version"]}
    assert [changes(v) for v in versions] == [0]


def test_log_scans_are_bounded_by_time(spark, sf0001):
    run = Attribution.from_dir(spark, sf0001, periods=[JANUARY], stage=False)
    for logs in (run.events, run.flows):
        plan = logs._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(ts," in plan and "LessThanOrEqual(ts," in plan


def test_a_period_that_fails_does_not_hold_up_the_other(spark, sf0001, tmp_path, monkeypatch):
    out, both = str(tmp_path / "out"), [DECEMBER, JANUARY]
    tables = tmp_path / "tables"
    tables.mkdir()
    tables = linked(sf0001, tables, "prior_project_costs", "lookup_cache", "published_runs")

    def run(**elsewhere):
        before = {r["version"] for r in read_manifest(spark, out).collect()}
        rows = run_periods(spark, tables, out, periods=both, backfill=True, elsewhere=elsewhere).collect()
        new = {r["period"]: r["version"] for r in read_manifest(spark, out).collect() if r["version"] not in before}
        assert {r["period"] for r in rows if r["published"]} == set(new)
        return new

    def lookups(version):
        path = f"{out}/runs/{version}/lookup_cache"
        return spark.read.parquet(path) if path_exists(spark, path) else None

    # December has a line that nothing claims: neither its reports nor its lookups are published.
    first = run()
    assert set(first) == {JANUARY}
    january = lookups(first[JANUARY])
    assert january.count() > 0 and january.where("start_time < '2024-12-31 23:00:00'").count() == 0

    # Without that line December balances. Only its lookups are new.
    lost = catalog.unconsumed_lines(spark, tables).select("period", "resource_id").distinct()
    lines = spark.read.parquet(f"{tables}/cur_lines.parquet").join(lost, ["period", "resource_id"], "left_anti")
    lines.write.parquet(str(tmp_path / "lines"))
    second = run(cur_lines=str(tmp_path / "lines"))
    assert set(second) == set(both)
    december = lookups(second[DECEMBER])
    assert december.count() > 0 and december.where("start_time >= '2025-01-01'").count() == 0

    # December's last report is damaged, so its changes cannot be told. January has nothing new to look up.
    for part in (tmp_path / "out/runs" / second[DECEMBER] / f"project_report/period={DECEMBER}").glob("*part-*"):
        part.write_bytes(b"damaged") if not part.name.endswith(".crc") else part.unlink()
    third = run(cur_lines=str(tmp_path / "lines"))
    assert set(third) == {JANUARY} and lookups(third[JANUARY]) is None

    # A file of January's base report is lost after it was written.
    def lose_a_day(run, periods, folder, stale, write=publish.write_reports):
        write(run, periods, folder, stale)
        next((tmp_path / "out/runs" / os.path.basename(folder)).glob(f"base_costs/period={JANUARY}/date=2025-01-07/part-*")).unlink()

    monkeypatch.setattr(publish, "write_reports", lose_a_day)
    both.remove(DECEMBER)
    assert run() == {}


def test_the_watch_computes_an_unbalanced_delivery_once(spark, tmp_path, monkeypatch):
    key = "cur/ci-report/{}/{}T051500Z/ci-report-00001.csv.gz"
    runs = []

    def deliver(*days):
        rows = [(key.format(period, day), 1, dt.datetime(2025, 2, 1)) for period in (DECEMBER, JANUARY) for day in days]
        spark.createDataFrame(rows, "key string, size long, last_modified timestamp").write.mode("overwrite").parquet(f"{tmp_path}/deliveries.parquet")

    def run(spark, data_dir, out_root, periods):
        # December's parts never add up to its bill; January's do, but its reports cannot be written.
        newest = {r["period"]: r["key"] for r in catalog.latest_delivery(spark, data_dir).collect()}
        runs.append(periods)
        rows = [(p, newest[p], 3, 1, 1, 0 if p == DECEMBER else 1, False) for p in periods]
        return spark.createDataFrame(rows, "period string, key string, bill_total int, project_total int, base_total int, unallocated_total int, published boolean")

    monkeypatch.setattr(publish, "run_periods", run)
    recompute = publish.recompute_changed(spark, str(tmp_path), "unused")
    changed = spark.createDataFrame([(DECEMBER,), (JANUARY,)], "period string")
    deliver("20250203")
    recompute(changed)
    recompute(changed)
    deliver("20250203", "20250204")
    recompute(changed)
    assert runs == [[DECEMBER, JANUARY], [JANUARY], [DECEMBER, JANUARY]]
