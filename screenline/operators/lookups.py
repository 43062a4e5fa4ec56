"""Lookup tables joined to facts: size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups at most this many rows are broadcast; larger ones join by shuffle.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast only if it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows of the (small) lookup; beyond the bound
    the join is left to the planner, which shuffles both sides.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def likely_matches(rows: DataFrame, key: str, wanted: DataFrame, bits: int = 16) -> DataFrame:
    """``rows`` whose ``key`` is in the column ``key`` of ``wanted``, and about one in ``bits`` of the others.

    Put it before a join that shuffles wide rows of which few match. Only a bitmap of ``bits``
    bits for each wanted key is broadcast, two bytes where a broadcast join takes dozens.
    """
    size = F.lit(bits * max(wanted.count(), 1)).cast("long")
    place = F.pmod(F.xxhash64(key), size)
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bitmap"))
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(bitmaps), bucket == F.col("_bucket"))
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns))
