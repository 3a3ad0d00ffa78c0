"""A small table of bits that tells, without a join, which rows a job may leave out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the table; with more keys than bits it only lets more rows pass.
FILTER_BITS = 1 << 26
#: Bits in one row that comes to the driver.
_PART = 1 << 16


def key_filter(keys: DataFrame) -> np.ndarray:
    """Set one bit for each value of the long column ``key``, in 8 MB however many there are."""
    slot = F.pmod("key", F.lit(FILTER_BITS))
    slots = keys.filter("key is not null").select(F.floor(slot / _PART).cast("int").alias("part"), (slot % _PART).cast("int").alias("bit")).distinct()

    def pack(table: pa.Table) -> pa.Table:
        flags = np.zeros(_PART, bool)
        flags[table["bit"].to_numpy()] = True
        return pa.table({"part": table["part"][:1], "bits": pa.array([np.packbits(flags, bitorder="little").tobytes()], pa.binary())})

    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in slots.groupBy("part").applyInArrow(pack, "part int, bits binary").collect():
        found[row.part * (_PART // 8):(row.part + 1) * (_PART // 8)] = np.frombuffer(row.bits, np.uint8)
    return found


def may_hold(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be one of those that ``found`` was made from."""
    slot = keys.astype(np.uint64) & np.uint64(FILTER_BITS - 1)
    return (found[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
