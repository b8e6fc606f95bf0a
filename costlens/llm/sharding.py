"""Dividing documents into shards of nearly equal size, equal texts staying together.

Texts are ordered by their hash, which deals them out at random and puts equal ones side by side.
The order is cut into as many contiguous stretches as there are shards, such that the largest is as
small as possible: a binary search finds the least capacity with which filling one shard after the
other still places everything. The driver only sees the total size of each range of hashes, of which
there is a fixed number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.plans.staging import Stager

# Cuts fall between ranges of hashes, so a shard is even to about 40 parts in this many.
RANGE_BITS = 16

# What a row weighs besides its text.
ROW_BYTES = 16


def filled(sums: np.ndarray, shards: int, capacity: int) -> list[int]:
    """Where each shard ends when every one takes all that fits into ``capacity``; ``sums`` are running totals from 0."""
    ends = [0]
    for _ in range(shards):
        ends.append(int(np.searchsorted(sums, sums[ends[-1]] + capacity, side="right")) - 1)
    return ends[1:]


def least_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest size of the largest of ``shards`` contiguous stretches of ``sizes``."""
    sums = np.concatenate([[0], np.cumsum(sizes)])
    low, high = int(sizes.max(initial=0)), int(sums[-1])
    while low < high:
        middle = (low + high) // 2
        if filled(sums, shards, middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return low


def cut(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each group, in contiguous stretches of which none exceeds the least capacity.

    Among the cuts which that capacity allows, each lies as near as possible to an even division.
    """
    capacity = least_capacity(sizes, shards)
    sums = np.concatenate([[0], np.cumsum(sizes)])
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(sums, sums[earliest[-1]] - capacity, side="left")))
    ends, last = [], 0
    for number, least in enumerate(reversed(earliest), start=1):
        most = filled(sums[last:], 1, capacity)[0] + last
        even = int(np.searchsorted(sums, sums[-1] * number // shards))
        ends.append(last := min(max(even, least, last), most))
    return np.searchsorted(ends, np.arange(len(sizes)), side="right")


def divide(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each group. Groups larger than an even share of the rest get shards of their own first."""
    order = np.argsort(-sizes, kind="stable")
    rest, alone = int(sizes.sum()), 0
    while alone < min(shards - 1, len(sizes)) and int(sizes[order[alone]]) * (shards - alone) > rest:
        rest -= int(sizes[order[alone]])
        alone += 1
    shard = np.empty(len(sizes), dtype=np.int32)
    shard[order[:alone]] = np.arange(alone)
    others = np.sort(order[alone:])
    shard[others] = alone + cut(sizes[others], shards - alone)
    return shard


def shard_documents(docs: DataFrame, shards: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``shard``, from 0 to ``shards`` - 1, and ``slot``, the row's number in its shard from 0 without gaps.

    Shards hold nearly equal numbers of bytes: those of the texts in UTF-8 and 16 a row. Rows with equal
    texts share a shard, however many they are; a group larger than an even share gets a shard of its own.
    Slots follow the hash of the text, so each shard is a random mixture. Rows of a shard are written side by side.

    Null and empty texts are equal and weigh 16 bytes. Repeated rows and rows with a null id each get a slot.
    Columns of ``docs`` named ``shard`` or ``slot`` are replaced. With fewer groups than shards some
    shards are empty; an empty table gives no rows.
    """
    spark = docs.sparkSession
    content = F.coalesce(docs[text], F.lit(""))
    key = F.xxhash64(content)
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns if c not in ("shard", "slot"))).alias("row"),
        docs[id].alias("id"), key.alias("key"),
        F.shiftrightunsigned(key, 64 - RANGE_BITS).cast("int").alias("range"),
        (F.octet_length(content) + F.lit(ROW_BYTES).cast("long")).alias("size"),
    )
    ranges = rows.groupBy("range").agg(F.sum("size").alias("size")).toArrow().sort_by("range")
    shard_of = divide(ranges.column("size").to_numpy(), shards)
    # One row for each range of hashes: at most 2 ** RANGE_BITS.
    placed = F.broadcast(spark.createDataFrame(pa.table({"range": ranges.column("range").combine_chunks(), "shard": pa.array(shard_of)})))
    # The id spreads a large group of equal texts over several tasks.
    ordered = rows.join(placed, "range").repartitionByRange("shard", "key", "id").sortWithinPartitions("shard", "key", "id")
    written = Stager(spark).stage(ordered.select("row", "shard", F.monotonically_increasing_id().alias("place")), "sharded")
    # Places count up from 0 in each written part, and a part holds one stretch of each shard it has rows of.
    part = F.shiftright("place", 33).alias("part")
    stretches = written.groupBy("shard", part).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select("shard", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    # At most a row for each shard and each written part.
    numbered = written.withColumn("part", part).join(F.broadcast(stretches), ["shard", "part"])
    return numbered.select("row.*", "shard", (F.col("place") + F.col("shift")).alias("slot"))
