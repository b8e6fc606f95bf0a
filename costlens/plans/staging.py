"""Materialising shared intermediates of a run.

A stage that feeds several branches (parsed events, classified lines, job lists, the ledger) is
written once as Parquet under the cluster's shared checkpoint folder (``spark.checkpoint.dir``)
and read back. That cuts the lineage, so a lost executor recomputes from the written table and not
from the raw logs, and it gives the optimizer real file sizes for its join choices.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or the context's checkpoint folder.

    Where neither is set, a session in one local process gets a temporary folder; on a cluster, whose
    machines do not share such folders, this is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="costlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


class Stager:
    """Writes the stages of one run under ``<checkpoint root>/costlens-<run id>/<stage>``."""

    def __init__(self, spark: SparkSession, enabled: bool = True):
        self.spark = spark
        root = checkpoint_root(spark) if enabled else None
        self.folder = f"{root}/costlens-{uuid.uuid4().hex}" if root else None
        self.enabled = enabled

    def remove(self) -> None:
        """Delete this run's stage folder (only ever the folder this stager created)."""
        if self.folder is None:
            return
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = jpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if fs.exists(jpath):
            fs.delete(jpath, True)

    def stage(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as stage ``name`` and read it back with the same columns.

        ``partition_by`` names low-cardinality columns that later steps filter on (period and
        route of billing lines): those filters then read only the matching folders.
        """
        if not self.enabled:
            return df
        path = f"{self.folder}/{name}"
        if partition_by:
            # Cluster rows by folder so each folder gets few files; adaptive execution still
            # splits a folder that is too large for one task (rebalance, not repartition).
            writer = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
        else:
            writer = df.write.mode("overwrite")
        writer.parquet(path)
        read = self.spark.read
        if partition_by:
            # Partition values are kept as written text, never re-typed by inference.
            read = read.schema(df.schema)
        return read.parquet(path).select(*df.columns)

