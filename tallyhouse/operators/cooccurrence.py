"""Exact co-occurrence counts for pairs of items in baskets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.gram import gram_matrix
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranking import number_rows

# Up to this size, exploding a basket into pairs is cheaper than a dense matrix product.
_SMALL_BASKET = 8


def find_frequent_pairs(
    df: DataFrame, basket_cols: Sequence[str], item_col: str, min_baskets: int
) -> DataFrame:
    """Return the item pairs that occur in at least `min_baskets` baskets, lower item first.

    `df` has one row per basket and item and is scanned twice. The result has `<item_col>_a`,
    `<item_col>_b`, `n_both`, and each item's own basket count as `n_a` and `n_b`.

    A basket of k items has k(k-1)/2 pairs, too many to explode when k is large. Large baskets are
    therefore counted with a matrix product, while small ones add at most a few rows per item.
    """
    counts = (
        df.groupBy(item_col)
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_baskets)
    )
    items = number_rows(counts, [item_col], "number")
    baskets = (
        lookup(df, items.drop("n"), [item_col], "inner", spread=basket_cols)
        .groupBy(*basket_cols)
        .agg(F.sort_array(F.collect_list("number")).alias("columns"))
    )
    size = F.size("columns")
    small_basket_pairs = (
        baskets.filter(size.between(2, _SMALL_BASKET))
        .select("columns", F.posexplode("columns").alias("place", "i"))
        .select("i", F.explode(F.slice("columns", F.col("place") + 2, size)).alias("j"))
        .withColumn("total", F.lit(1))
    )
    large_baskets = baskets.filter(size > _SMALL_BASKET)
    large_basket_pairs = gram_matrix(
        large_baskets.withColumn("weights", F.array_repeat(F.lit(1.0), size))
    )
    pairs = (
        small_basket_pairs.unionByName(
            large_basket_pairs.filter(F.col("i") < F.col("j"))
        )
        .groupBy("i", "j")
        .agg(F.sum("total").cast("bigint").alias("n_both"))
        .filter(F.col("n_both") >= min_baskets)
    )
    return (
        pairs.join(items.toDF("i", f"{item_col}_a", "n_a"), "i")
        .join(items.toDF("j", f"{item_col}_b", "n_b"), "j")
        .select(f"{item_col}_a", f"{item_col}_b", "n_both", "n_a", "n_b")
    )
