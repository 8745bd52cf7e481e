"""Partition-independent random draws for sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_draw(key: Column | str, seed: int) -> Column:
    """A 32-bit draw: the first 8 hex digits of md5('<seed>:<key>') as an integer.

    The draw depends only on the seed and the key, so exact copies of a row
    share it and the sample never changes with partitioning.
    """
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
