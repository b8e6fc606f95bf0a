"""Periods stay apart even where the same hours are billed in two of them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from costlens import catalog

JANUARY, DECEMBER = "20250101-20250201", "20241201-20250101"


def test_one_hour_billed_in_two_periods(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name != "cur_lines.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    lines = spark.read.parquet(f"{sf0001}/cur_lines.parquet")
    delivery = catalog.latest_delivery(spark, sf0001).where(F.col("period") == DECEMBER).first()["key"]
    # The same January lines once more, delivered as lines of December: made up for this test.
    again = lines.where(F.col("period") == JANUARY).withColumn("period", F.lit(DECEMBER)).withColumn("delivery_key", F.lit(delivery))
    lines.unionByName(again).coalesce(1).write.parquet(str(tmp_path / "cur_lines.parquet"))

    def january(folder):
        return {tuple(r) for r in catalog.job_costs(spark, folder).where(F.col("period") == JANUARY).collect()}

    alone = january(sf0001)
    assert alone and january(str(tmp_path)) == alone
    hosts = catalog.resolve_hostnames(spark, str(tmp_path))
    assert hosts.count() == hosts.select("resource_id", "usage_start", "usage_end").distinct().count()
