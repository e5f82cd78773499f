"""Fixed-size bitmaps over hashes, to leave out early what can't match later.

A bitmap says of every hash it was made from that it may be there, and of most
others that it isn't. Its size doesn't depend on the data, so it can be broadcast;
a full one leaves nothing out, which costs time but changes no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def place(column: str, bits: int):
    return F.expr(f"(`{column}` & {bits - 1}) + 1")


def bitmap_of(hashes: DataFrame, column: str, bits: int = BITS) -> DataFrame:
    """``bucket`` and ``bitmap``: 4096 bytes each, ``bits / 8`` in all."""
    at = place(column, bits)
    return (hashes.groupBy(F.bitmap_bucket_number(at).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bitmap")))


def possibly_in(rows: DataFrame, column: str, bitmap: DataFrame, bits: int = BITS) -> DataFrame:
    """``rows`` without most of those whose hash the bitmap wasn't made from."""
    at = rows.withColumn("bucket", F.bitmap_bucket_number(place(column, bits))).withColumn(
        "bit", F.bitmap_bit_position(place(column, bits)))
    marked = F.expr("getbit(cast(conv(hex(substring(bitmap, int(bit div 8) + 1, 1)), 16, 10) as int), int(bit % 8)) = 1")
    return at.join(F.broadcast(bitmap), "bucket").filter(marked).select(rows.columns)
