"""Bitsets of small integers, stored in 64-bit words."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )
