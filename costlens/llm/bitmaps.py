"""A set of 64-bit hashes announced to all tasks in a fixed 8 MB, whatever the size of the set.

Tasks use it to send on only rows that may concern a set found elsewhere. A row outside the set
passes now and then; an exact join or count follows. No row of the set is held back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only this many first bits of a hash count.
MAP_BITS = 26


def bit_map(hashes: DataFrame, column: str = "hash") -> np.ndarray:
    """The first ``MAP_BITS`` bits of all ``hashes`` as a packed bit map, put together by Spark."""
    prefix = F.shiftrightunsigned(column, 64 - MAP_BITS)
    words = hashes.select(F.shiftright(prefix, 6).alias("word"), prefix.bitwiseAND(63).cast("int").alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    packed = np.zeros(1 << (MAP_BITS - 6), dtype=np.int64)
    packed[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return packed.view(np.uint64)


def in_map(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the ``hashes`` (unsigned) that the map may hold."""
    prefix = hashes >> np.uint64(64 - MAP_BITS)
    return np.flatnonzero(packed[(prefix >> np.uint64(6)).astype(np.int64)] >> (prefix & np.uint64(63)) & np.uint64(1))


def id_hash(id: str) -> Column:
    """The hash under which a document's id stands in a map."""
    return F.xxhash64(id)
