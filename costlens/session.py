"""A Spark session configured the way the attribution jobs expect.

Money and time rules depend on two settings: the session time zone must be UTC (dates of usage
are UTC calendar dates) and ANSI mode stays on so a bad cast fails loudly instead of producing a
silent null. Adaptive execution re-plans joins and splits skewed partitions at run time.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Python workers import this library from where it is installed here; on a cluster ship it with --py-files.
    "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
}


def build_session(master: str = "local[*]", app: str = "costlens", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``extra``."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**SESSION_SETTINGS, "spark.sql.shuffle.partitions": str(shuffle_partitions), **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
