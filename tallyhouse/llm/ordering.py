"""Global sort with balanced range partitions, even when the sort keys are skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_with_salt(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort by `keys` plus a salt that spreads duplicate rows across partitions.

    Only identical rows may tie on `keys`. Each partition is sorted before the salt is assigned, so
    a retried task sends the same number of duplicates to each range regardless of input order.
    """
    return df.sortWithinPartitions(*keys).orderBy(
        *keys, F.monotonically_increasing_id()
    )
