"""A filter of bounded size for the keys of a large table.

Joining a few chosen keys to a table of large rows moves all its rows, unless the keys are few enough to broadcast.
This filter is small for any number of keys. It passes every chosen key and a small share of the others, which the
join then drops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 16 MB. With ten million keys, one other key in thirteen passes.
BITS = 1 << 27


def _place(key: Column | str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def possible_matches(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` may be in ``keys``, found where they are read."""
    bitmaps = (keys.select(_place(key).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("_bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits")))
    place = F.bitmap_bit_position(_place(key))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    # The bitmaps are 4 KB each, and 4,096 at most.
    return (rows.withColumn("_bucket", F.bitmap_bucket_number(_place(key))).join(F.broadcast(bitmaps), "_bucket")
            .filter(F.getbit(byte, (place % 8).cast("int")) == 1).drop("_bucket", "_bits"))
