"""Item-based recommendations of products that a customer hasn't bought yet.

The affinity from one product to another is the fraction of its buyers who also bought the other,
discounted for popular products (Deshpande and Karypis, 2004). Affinities stay in a DataFrame.
Products are partitioned into tiles and customers into blocks, both of bounded size, and every
(block, tile) pair is scored. Every product is therefore a candidate for every customer, regardless
of catalog size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_years
from tallyhouse.operators.cooccurrence import find_frequent_pairs
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranking import number_rows, top_k_per_key
from tallyhouse.plans.sales import filter_purchases
from tallyhouse.schemas import REPORTING_YEARS
from tallyhouse.sources.scratch import checkpoint, materialize

# Added to each product's buyer count to down-weight affinities with low support.
_SHRINKAGE = 5


def recommend_products(
    sales: DataFrame,
    k: int = 5,
    years: range = REPORTING_YEARS,
    cells_per_task: int = 1 << 22,
) -> DataFrame:
    """Train on all but the last year, and recommend `k` new products to each buyer in that period.

    Ties go to the more popular product. `hit` indicates whether the customer bought the product in
    the holdout year. `cells_per_task` bounds per-task memory and does not affect the result.
    """
    interactions = materialize(
        filter_purchases(sales)
        .filter(in_years(years))
        .groupBy("cust", "prod")
        .agg(F.bool_and(F.col("year") == years[-1]).alias("only_later"))
    )
    is_training = ~F.col("only_later")
    buyer_counts = interactions.filter(is_training).groupBy("prod").count()
    products = checkpoint(number_rows(buyer_counts, [F.desc("count"), "prod"], "item"))
    n_products, n_training_rows = products.agg(F.count("*"), F.sum("count")).first()
    products = products.drop("count")
    purchases = materialize(
        lookup(interactions, products, ["prod"], "inner", spread=["cust"]).drop("prod")
    )
    training = purchases.filter(is_training).select("cust", "item")

    tile_width = max(1, cells_per_task // max(1, n_products))
    n_tiles = max(1, math.ceil(n_products / tile_width))
    cores_per_tile = sales.sparkSession.sparkContext.defaultParallelism // n_tiles
    n_blocks = max(
        1, cores_per_tile, math.ceil((n_training_rows or 0) / cells_per_task)
    )

    def rank_candidates(key: tuple, block: pa.Table, tile: pa.Table) -> pa.Table:
        first_item = key[1].as_py() * tile_width + 1
        candidates = np.arange(first_item, min(first_item + tile_width, n_products + 1))
        return _top_k_for_tile(block, tile, candidates, k, cells_per_task)

    block_id = F.pmod(F.xxhash64("cust"), F.lit(n_blocks)).cast("int")
    tile_id = F.floor((F.col("candidate") - 1) / tile_width).cast("int")
    blocks = training.select(
        "*", block_id.alias("block"), _explode_range(n_tiles).alias("tile")
    )
    tiles = _compute_item_affinities(training).select(
        "*", _explode_range(n_blocks).alias("block"), tile_id.alias("tile")
    )
    cogrouped = blocks.groupBy("block", "tile").cogroup(tiles.groupBy("block", "tile"))
    scored = cogrouped.applyInArrow(
        rank_candidates, "cust string, item bigint, score double"
    )

    top_k = top_k_per_key(scored, ["cust"], [F.desc("score"), "item"], k, "rank_no")
    evaluated = checkpoint(top_k.join(purchases, ["cust", "item"], "left"))
    with_products = lookup(evaluated, products, ["item"], "inner", spread=["cust"])
    return with_products.select(
        "cust", "rank_no", "prod", F.col("only_later").isNotNull().alias("hit")
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _compute_item_affinities(interactions: DataFrame) -> DataFrame:
    """Compute the affinity `weight` from each item to every `candidate` with a buyer in common."""

    def build_affinity(source: str, target: str) -> Column:
        source_buyers = F.col(f"n_{source}") + _SHRINKAGE
        target_buyers = F.col(f"n_{target}") + _SHRINKAGE
        return F.struct(
            F.col(f"item_{source}").alias("owned"),
            F.col(f"item_{target}").alias("candidate"),
            (F.col("n_both") / source_buyers / F.sqrt(target_buyers)).alias("weight"),
        )

    cooccurrences = find_frequent_pairs(interactions, ["cust"], "item", min_baskets=1)
    return cooccurrences.select(
        F.inline(F.array(build_affinity("a", "b"), build_affinity("b", "a")))
    )


def _top_k_for_tile(
    block: pa.Table,
    tile: pa.Table,
    candidates: np.ndarray,
    k: int,
    cells_per_chunk: int,
) -> pa.Table:
    """Return the top `k` unpurchased candidates for each customer in the block."""
    block = block.sort_by([("cust", "ascending"), ("item", "ascending")])
    customers = block["cust"].combine_chunks().dictionary_encode()
    items = block["item"].to_numpy()
    customer_indices = customers.indices.to_numpy()
    source_items = np.union1d(items, tile["owned"])
    weights = np.zeros((len(source_items), len(candidates)))
    column_indices = tile["candidate"].to_numpy() - candidates[0]
    weights[np.searchsorted(source_items, tile["owned"]), column_indices] = tile[
        "weight"
    ]
    weights[source_items[:, None] == candidates] = -np.inf

    offsets = np.searchsorted(
        customer_indices, np.arange(len(customers.dictionary) + 1)
    )
    top_indices = np.empty(
        (len(customers.dictionary), min(k, len(candidates))), np.int64
    )
    top_scores = np.empty(top_indices.shape)
    _, chunk_starts = np.unique(
        offsets[:-1] * len(candidates) // cells_per_chunk, return_index=True
    )
    for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(top_indices)]):
        item_weights = weights[
            np.searchsorted(source_items, items[offsets[start] : offsets[stop]])
        ]
        scores = np.add.reduceat(item_weights, offsets[start:stop] - offsets[start])
        top_indices[start:stop] = np.argsort(-scores, kind="stable")[:, :k]
        top_scores[start:stop] = np.take_along_axis(
            scores, top_indices[start:stop], axis=1
        )

    is_unpurchased = np.isfinite(top_scores)
    return pa.table(
        {
            "cust": customers.dictionary.take(is_unpurchased.nonzero()[0]),
            "item": candidates[top_indices[is_unpurchased]],
            "score": top_scores[is_unpurchased],
        }
    )
