"""Delivered report files and earlier JSON reports, read from files that the test writes by hand."""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import json
from decimal import Decimal

from pyspark.sql import functions as F

from costlens.plans.publish import ContinuedTables, read_manifest
from costlens.sources.prior import read_json_reports, read_project_costs
from costlens.sources.reports import HEADERS, land_latest_deliveries

PERIOD = "20250101-20250201"
UNTAGGED = [c for c in HEADERS if not c.endswith("_tag")]


def deliver(bucket, key, columns, rows, **style):
    path = bucket / key
    path.parent.mkdir(parents=True, exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator="\n", **style)
        writer.writerow([HEADERS.get(c, c) for c in columns])
        writer.writerows([row.get(c, "") for c in columns] for row in rows)


def line(**values):
    return {"line_item_id": "a", "usage_start": "2025-01-01T00:00:00Z", "usage_end": "2025-01-01T01:00:00Z", "unblended_cost": "1", **values}


def test_latest_deliveries_are_landed_from_their_files(spark, tmp_path):
    bucket = tmp_path / "report bucket+1"
    odd = ['a, b', 'said "no"', "two\nlines", "two\r\nlines", "  spaces ", "Ünïcode 漢", "back\\slash", "\\\"", "#", "NULL"]
    tagged = [line(name_tag=text, operation=text, unblended_cost="1.2E-7") for text in odd]
    reversed_columns = [*reversed(HEADERS), "pricing/term"]
    deliver(bucket, f"cur/r/{PERIOD}/2/part 1+a.csv.gz", reversed_columns, tagged + tagged[:1])
    deliver(bucket, f"cur/r/{PERIOD}/2/part 2.csv.gz", UNTAGGED, [line(line_item_id="b"), line(line_item_id="bad", unblended_cost="")], quoting=csv.QUOTE_ALL)
    deliver(bucket, f"cur/r/{PERIOD}/2/part 3.csv.gz", UNTAGGED, [], quoting=csv.QUOTE_ALL)
    deliver(bucket, f"cur/r/{PERIOD}/1/part 1.csv.gz", UNTAGGED, [line(line_item_id="old")])
    deliver(bucket, "cur/r/20241201-20250101/1/x.csv.gz", ["line_item_id", "unblended_cost"], [line(line_item_id="december")])
    (bucket / f"cur/r/{PERIOD}/2/Manifest.json").write_text("{}")

    lines = land_latest_deliveries(spark, str(bucket), str(tmp_path / "landed"))
    rows = lines.collect()
    assert {(r.period, r.folder) for r in rows} == {(PERIOD, f"cur/r/{PERIOD}/2"), ("20241201-20250101", "cur/r/20241201-20250101/1")}
    assert sorted(r.operation for r in rows if r.line_item_id == "a") == sorted(odd + odd[:1])
    assert all(r.name_tag == r.operation and r.cost == Decimal("1.2E-7") for r in rows if r.line_item_id == "a")
    others = {r.line_item_id: r for r in rows if r.line_item_id != "a"}
    assert set(others) == {"b", "december"}
    assert others["b"].name_tag == "" and others["b"].usage_end == dt.datetime(2025, 1, 1, 1)
    assert others["december"].resource_id == "" and others["december"].usage_start is None
    assert [r.line_item_id for r in spark.read.parquet(str(tmp_path / "landed/quarantine")).collect()] == ["bad"]


def test_files_with_one_header_are_read_in_one_scan(spark, tmp_path):
    for n in range(5):
        deliver(tmp_path / "bucket", f"cur/r/{PERIOD}/1/{n}.csv.gz", UNTAGGED, [line(line_item_id=str(n))])
    from costlens.sources.reports import delivered_files, read_report_files

    lines = read_report_files(spark, str(tmp_path / "bucket"), delivered_files(spark, str(tmp_path / "bucket")))
    assert lines._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 1
    assert {r["delivery_key"][-8:]: r["line_item_id"] for r in lines.collect()} == {f"{n}.csv.gz": str(n) for n in range(5)}


def test_reports_of_an_earlier_installation(spark, tmp_path):
    assert read_json_reports(spark, str(tmp_path)).count() == 0
    january = tmp_path / PERIOD
    january.mkdir()
    (tmp_path / "20241201-20250101").mkdir()
    # Half a unit of the tenth decimal is rounded up from the written digits, which a binary float would miss.
    (january / "project_costs.json").write_text(
        '[{"cache_cost": 1.00000000005,\n "project_id": "007"}, {"project_id": "8", "pipelines": []},'
        '{"pipelines":[{"jobs":[{"cost":12345678901234567.1234567891,"job_id":"j"},{"job_id":"k"}],"pipeline_id":"p"},{"pipeline_id":"q"}],"project_id":"9"}]'
    )
    rows = {tuple(r) for r in read_project_costs(read_json_reports(spark, str(tmp_path))).collect()}
    assert rows == {
        (PERIOD, "007", None, None, None, Decimal("1.0000000001")), (PERIOD, "8", None, None, None, None),
        (PERIOD, "9", "p", "j", Decimal("12345678901234567.1234567891"), None), (PERIOD, "9", "p", "k", None, None), (PERIOD, "9", "q", None, None, None),
    }
    tables = ContinuedTables(spark, str(tmp_path), str(tmp_path / "out"), read_manifest(spark, str(tmp_path / "out")), json_reports=str(tmp_path))
    assert tables.prior_project_costs.where(F.col("cache_cost").isNotNull()).count() == 1
    assert json.loads((january / "project_costs.json").read_text())
