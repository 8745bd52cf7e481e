"""Pick rows out of a large table by number without moving the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklab.sources.intermediate import saved

# Hashes are told apart by their remainders for this number.
HASH_PLACES = 2**26
# How many bits Spark puts in one bitmap.
BITMAP_BITS = 2**15


def place_of(digest: str) -> Column:
    """The number of a 64-bit hash; others may have the same one."""
    return F.pmod(digest, F.lit(HASH_PLACES))


def flagged(df: DataFrame, number: Column, chosen: DataFrame, chosen_number: Column, flag: str) -> DataFrame:
    """``df`` with a column ``flag``: whether its ``number`` is a ``chosen_number`` of ``chosen``.

    Numbers count from 0.  Bitmaps of the chosen ones are broadcast, so no row of
    ``df`` is shuffled; a join can then be left to the few rows that need it.
    """
    part = lambda x: F.floor(x / BITMAP_BITS).alias("part")
    bits = chosen.groupBy(part(chosen_number)).agg(F.bitmap_construct_agg(chosen_number % BITMAP_BITS).alias("bits"))
    bit = number % BITMAP_BITS
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    told = df.withColumn("part", part(number)).join(F.broadcast(saved(bits, "bitmaps")), "part", "left")
    return told.select(*df.columns, is_set.alias(flag))
