"""A bit filter for 64-bit hashes: it lets all members pass, and few others."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A filter has 8 bits or more for each member, from 2 ** LEAST_BITS to 2 ** MOST_BITS bits (32 MB).
#: With over 33 million members more of the others pass; no member is ever held back.
LEAST_BITS, MOST_BITS = 22, 28


def build(members: DataFrame, column: str) -> bytes:
    """The filter of a column of longs; it comes to the driver in at most 2 ** MOST_BITS / 32768 rows of 4 KB."""
    bits = min(MOST_BITS, max(LEAST_BITS, (8 * members.count() - 1).bit_length()))
    at = members.where(F.col(column).isNotNull()).select(F.expr(f"shiftrightunsigned({column}, {64 - bits})").alias("at"))
    maps = at.groupBy(F.expr("int(at >> 15)").alias("part")).agg(F.bitmap_construct_agg(F.expr("at & 32767")).alias("bits"))
    table = bytearray(1 << (bits - 3))
    for part, found in maps.collect():
        table[part << 12 : (part + 1) << 12] = found
    return bytes(table)


def passes(packed: bytes, hashes: np.ndarray) -> np.ndarray:
    table = np.frombuffer(packed, np.uint8)
    bits = (8 * len(packed)).bit_length() - 1
    at = (hashes.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
    return (table[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def may_hold(packed: bytes, column: Column) -> Column:
    """Whether a long may be a member."""

    def test(values: pa.Array) -> pa.Array:
        return pa.array(passes(packed, values.to_numpy(zero_copy_only=False).astype(np.int64)))

    return F.arrow_udf(test, "boolean")(column)
