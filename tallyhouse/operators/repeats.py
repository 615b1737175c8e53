"""Detection of rare duplicate keys, without shuffling the many rows whose keys are unique."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.bits import bit_mask
from tallyhouse.operators.lookup import split_by_bloom_filter

# Ids are grouped in blocks of 32, which leaves half of a 64-bit word for carries when summing.
_BLOCK_BITS = 5
_MAX_BIT_POSITION = 2**_BLOCK_BITS - 1


def split_duplicate_candidates(
    df: DataFrame, group_col: str, id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose `id_col` may be duplicated within their group, and the rest.

    The first output has every row with a duplicate key, plus a few false positives. Nulls don't
    count as duplicates.
    """
    return split_by_bloom_filter(
        df, _find_candidate_duplicate_keys(df, group_col, id_col), [group_col, id_col]
    )


def _find_candidate_duplicate_keys(
    df: DataFrame, group_col: str, id_col: str
) -> DataFrame:
    """Return all duplicate keys and a few false positives, shuffling one row per block of ids.

    Each row maps to one bit of its block. The sum of these masks minus their bitwise OR is the sum
    of the duplicates. If that has one set bit per duplicate, it identifies them exactly. Otherwise
    every id present in the block is a candidate.
    """
    mask = bit_mask(F.col(id_col).bitwiseAND(_MAX_BIT_POSITION))
    blocks = df.groupBy(
        group_col, F.shiftright(id_col, _BLOCK_BITS).alias("_block")
    ).agg(
        F.count("*").alias("_n"),
        F.bit_or(mask).alias("_union"),
        F.try_sum(mask).alias("_sum"),
    )
    n_duplicates = F.col("_n") - F.bit_count("_union")
    duplicate_sum = F.col("_sum") - F.col("_union")
    candidate_mask = F.when(
        F.bit_count(duplicate_sum) == n_duplicates, duplicate_sum
    ).otherwise(F.col("_union"))
    return (
        blocks.filter(n_duplicates > 0)
        .withColumn("_place", F.explode(F.sequence(F.lit(0), F.lit(_MAX_BIT_POSITION))))
        .filter(F.getbit(candidate_mask, "_place") == 1)
        .select(
            group_col,
            (F.shiftleft("_block", _BLOCK_BITS) + F.col("_place")).alias(id_col),
        )
    )
