"""Listing of the shared CI cache bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_cache_inventory(cache_objects: DataFrame) -> DataFrame:
    """Objects with at least three key segments, with the third segment as their project."""
    parts = F.split(F.col("key"), "/", -1)
    return cache_objects.filter(F.size(parts) >= 3).select(
        "key", F.get(parts, 2).alias("project_id"), F.col("size").cast("bigint").alias("size")
    )


def unassigned_cache_objects(cache_objects: DataFrame) -> DataFrame:
    """Objects whose key is too short to name a project (reported, not priced)."""
    return cache_objects.filter(F.size(F.split(F.col("key"), "/", -1)) < 3)


# Reference SQL (DuckDB) for read_cache_inventory.
READ_CACHE_INVENTORY_SQL = """
SELECT key, string_split(key, '/')[3] AS project_id, size FROM cache_objects WHERE len(string_split(key, '/')) >= 3
"""
