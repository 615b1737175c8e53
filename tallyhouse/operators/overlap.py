"""Set similarity join that avoids comparing every pair of sets with a common element.

Two optimizations keep the work close to the output size, and neither drops a matching pair:

* Elements that occur in exactly the same sets are merged into one weighted *bundle*. A set with
  n copies becomes one bundle in n sets, regardless of its number of elements.
* A set's most frequent bundles are skipped as long as their combined weight is below the overlap
  threshold, because any match must then also share one of its rarer bundles (the prefix filter
  of Chaudhuri, Ganti and Kaushik, 2006). An element common to all sets then yields no candidates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.scratch import checkpoint, materialize

_ELEMENT_HASH_COLUMNS = ["element_0", "element_1"]


def find_overlapping_sets(
    df: DataFrame, set_col: str, element_cols: Sequence[str], min_overlap: float
) -> DataFrame:
    """Return the pairs of sets that share at least a fraction `min_overlap` of the smaller set.

    `min_overlap` must be positive. Each row adds an element, which must not contain nulls, to the
    set named by `set_col`; duplicates are ignored. Elements are compared by a 128-bit hash. The
    result has `smaller` and `larger`, each a struct of `size` and `name`, and the intersection
    size as `shared`.
    """
    hashed = df.select(F.col(set_col).alias("name"), *_wide_hash(element_cols))
    elements = materialize(hashed.toDF("name", *_ELEMENT_HASH_COLUMNS).distinct())
    inverted_index = checkpoint(_build_inverted_index(elements))

    larger = inverted_index.select("bundle", F.col("holder").alias("larger"))
    smaller = inverted_index.withColumnRenamed("holder", "smaller")
    candidates = (
        lookup(
            larger,
            _apply_prefix_filter(smaller, min_overlap),
            ["bundle"],
            "inner",
            spread=["larger"],
        )
        .filter(F.col("smaller") < F.col("larger"))
        .select("smaller", "larger")
        .distinct()
    )
    return (
        lookup(smaller, candidates, ["smaller"], "inner", spread=["bundle"])
        .join(larger, ["bundle", "larger"], "left_semi")
        .groupBy("smaller", "larger")
        .agg(F.sum("weight").alias("shared"))
        .filter(F.col("shared") >= min_overlap * F.col("smaller.size"))
    )


def _wide_hash(columns: Sequence[str]) -> list[Column]:
    return [
        F.xxhash64(F.lit(seed), *columns) for seed in range(len(_ELEMENT_HASH_COLUMNS))
    ]


def _build_inverted_index(elements: DataFrame) -> DataFrame:
    """Map each bundle found in multiple sets to those sets, keyed by its minimum element hash."""
    membership_hash = F.struct(
        *(F.bit_xor(hash_part) for hash_part in _wide_hash(["name"]))
    )
    bundles = (
        elements.groupBy(*_ELEMENT_HASH_COLUMNS)
        .agg(F.count("*").alias("n_holders"), membership_hash.alias("holders"))
        .filter(F.col("n_holders") > 1)
        .groupBy("n_holders", "holders")
        .agg(
            F.min(F.struct(*_ELEMENT_HASH_COLUMNS)).alias("bundle"),
            F.count("*").alias("weight"),
        )
        .select("bundle.*", "n_holders", "weight")
    )
    postings = lookup(
        elements, bundles, _ELEMENT_HASH_COLUMNS, "inner", spread=["name"]
    )
    set_sizes = elements.groupBy("name").agg(F.count("*").alias("size"))
    return lookup(
        postings,
        set_sizes,
        ["name"],
        "inner",
        spread=_ELEMENT_HASH_COLUMNS,
        usage=elements,
    ).select(
        F.struct(*_ELEMENT_HASH_COLUMNS).alias("bundle"),
        F.struct("size", "name").alias("holder"),
        "n_holders",
        "weight",
    )


def _apply_prefix_filter(smaller: DataFrame, min_overlap: float) -> DataFrame:
    """Drop each set's most frequent bundles whose combined weight can't reach `min_overlap`."""
    frequency_window = Window.partitionBy("smaller").orderBy(F.desc("n_holders"))
    prefix_frequencies = (
        smaller.groupBy("smaller", "n_holders")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("weight", F.sum("weight").over(frequency_window))
        .filter(F.col("weight") >= min_overlap * F.col("smaller.size"))
        .select("smaller", "n_holders")
    )
    prefixes = lookup(
        smaller,
        prefix_frequencies,
        prefix_frequencies.columns,
        "left_semi",
        spread=["bundle"],
    )
    return prefixes.select("bundle", "smaller")
