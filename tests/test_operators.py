"""Test the generic operators against brute-force results on multi-partition data."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.as_of import join_as_of
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import find_frequent_pairs
from tallyhouse.operators.gram import gram_matrix
from tallyhouse.operators.lookup import fits_broadcast, lookup
from tallyhouse.operators.medians import weighted_medians
from tallyhouse.operators.overlap import find_overlapping_sets
from tallyhouse.operators.ranking import (
    count_peers,
    number_rows,
    running_totals,
    with_previous_row,
)
from tallyhouse.operators.spellings import build_one_edit_edges
from tests.brute_force import components, within_one_edit
from tests.support import settings, format_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(list(map(list, zip(*rows))), names=columns))


@pytest.fixture
def grouped(spark):
    """Return a skewed DataFrame with one hot group key and many null keys."""
    rng = random.Random(1)
    groups = rng.choices(["busy", None, "a", "b", "z"], [10, 6, 1, 1, 1], k=500)
    rows = [(group, i, rng.choice([-2, 0, 0, 0, 7])) for i, group in enumerate(groups)]
    return make_df(spark, rng.sample(rows, len(rows)), "group", "id", "value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_builtin_join(spark, how):
    join_key = F.when(F.col("id") % 2 == 0, 4).when(
        F.col("id") % 5 > 0, F.col("id") % 97
    )
    df = spark.range(5000).withColumn("key", join_key)
    lookup_df = spark.range(50).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    actual_df = lookup(df, lookup_df, ["key"], how, spread=["id"])
    assert format_rows(actual_df) == format_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("common_key", [7, None])
def test_lookup_distributes_hot_key_across_partitions(spark, common_key):
    join_key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(common_key)
    df = spark.range(160_000).withColumn("key", join_key)
    lookup_df = spark.range(1000).toDF("key")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup(
            df, lookup_df.withColumn("value", -F.col("key")), ["key"], spread=["id"]
        )
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("value"))
            .collect()
        )
    assert max(row[1] for row in partition_sizes) < 2 * 160_000 / 16


def test_broadcast_depends_on_measured_bytes(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert fits_broadcast(spark.range(100).withColumn("text", F.lit("x")))
        assert not fits_broadcast(
            spark.range(100).withColumn("text", F.repeat(F.lit("x"), 20_000))
        )
        assert not fits_broadcast(spark.range(100_000))
    assert not fits_broadcast(spark.range(1))


@pytest.mark.parametrize("within", [[], ["group"]])
def test_running_totals_match_window_sums(grouped, within):
    window = Window.partitionBy(*within)
    expected_df = grouped.select(
        "*",
        F.sum("value").over(window.orderBy(F.desc("id"))),
        F.sum("value").over(window),
    )
    assert format_rows(
        running_totals(grouped, [F.desc("id")], ["value"], within)
    ) == format_rows(expected_df)


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, grouped, partitions
):
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        numbered_rows = number_rows(grouped, ["id"], "number").collect()
    assert sorted((row.id, row.number) for row in numbered_rows) == [
        (i, i + 1) for i in range(500)
    ]


def test_peer_counts_match_window_ranks(grouped):
    window = Window.partitionBy("group")
    expected_df = grouped.select(
        "*",
        F.rank().over(window.orderBy("value")) - 1,
        F.rank().over(window.orderBy(F.desc("value"))) - 1,
        F.count("*").over(window),
    )
    assert format_rows(
        count_peers(grouped, "value", ["group"], spread=["id"])
    ) == format_rows(expected_df)


def test_previous_row_matches_lag_across_partition_boundaries(spark, grouped):
    previous = F.lag(F.struct("id", "value")).over(
        Window.partitionBy("group").orderBy("id")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "25"}):
        actual_df = with_previous_row(grouped, ["id", "value"], ["id"], ["group"])
    assert format_rows(actual_df) == format_rows(
        grouped.withColumn("previous", previous)
    )


def test_global_row_numbering_keeps_partitions_balanced(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        numbered_df = number_rows(spark.range(32_000), [F.desc("id")], "number")
        partition_sizes = (
            numbered_df.groupBy(F.spark_partition_id()).agg(F.count("number")).collect()
        )
    assert max(row[1] for row in partition_sizes) < 1.5 * 32_000 / 16


def test_as_of_join_uses_latest_event_even_if_value_is_null(spark):
    days_df = make_df(
        spark, [("a", 1), ("a", 5), ("a", 8), ("b", 1), ("c", 1)], "key", "day"
    )
    events = [
        ("a", None, "always"),
        ("a", 5, "same day"),
        ("a", 7, None),
        ("b", 2, "later"),
    ]
    actual_df = join_as_of(
        days_df,
        make_df(spark, events, "key", "since", "value"),
        ["key"],
        "day",
        "since",
    )
    assert format_rows(actual_df) == [
        "a 1 None always",
        "a 5 5 same day",
        "a 8 7 None",
        "b 1 None None",
        "c 1 None None",
    ]


def test_weighted_medians_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (rng.randrange(40), rng.randrange(9), rng.randint(1, 3)) for _ in range(150)
    ]
    values_by_group = defaultdict(list)
    for group, value, weight in rows:
        values_by_group[group] += [value] * weight
    actual_df = weighted_medians(
        make_df(spark, rows, "group", "x", "w"), ["group"], "x", "w", "median"
    )
    assert dict(actual_df.collect()) == {
        group: statistics.median(values) for group, values in values_by_group.items()
    }


def test_connected_components_handle_long_chain_star_and_self_loop(spark):
    nodes = random.Random(3).sample(range(-1000, 1000), 700)
    chain, spokes = nodes[:400], nodes[400:]
    edges = [*itertools.pairwise(chain), *((5000, spoke) for spoke in spokes)]
    edges += [(6000, 6000), (2**63 - 1, -(2**63)), (chain[1], chain[0])]
    expected = {node: root for node, root in components(edges).items() if node != root}
    actual_df = connected_components(
        make_df(spark, edges, "a", "b"), links_per_task=200
    )
    assert sorted(actual_df.collect()) == sorted(expected.items())
    # A plan size estimate that grew with every iteration would eventually stall the planner.
    assert actual_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**6


def test_one_edit_edges_yield_same_components_as_pairwise_comparison(spark):
    rng = random.Random(4)
    words = {"", "x", "\N{PILL}\N{PILL}q", "\N{PILL}q", "swap", "wsap"}
    words |= {"".join(rng.choices("abc", k=rng.randint(4, 7))) for _ in range(120)}
    for length, position in itertools.product(
        [63, 64, 65, 128, 129], [0, 62, 63, 64, 127, 128]
    ):
        for n_deleted, inserted in [(1, ""), (1, "!"), (0, "!"), (2, ""), (1, "!!")]:
            word = "".join(rng.choices("defgh", k=length))
            words |= {word, word[:position] + inserted + word[position + n_deleted :]}
    indexed_words = list(enumerate(sorted(words)))
    pairs = itertools.combinations(indexed_words, 2)
    expected = [(i, j) for (i, a), (j, b) in pairs if within_one_edit(a, b)]
    actual = build_one_edit_edges(make_df(spark, indexed_words, "id", "text")).collect()
    assert components(actual) == components(expected)


def test_edge_count_is_linear_for_similar_strings(spark):
    names = [(i, f"clinic{chr(0x4E00 + i)}") for i in range(1000)]
    assert build_one_edit_edges(make_df(spark, names, "id", "text")).count() == 999


def test_gram_matrix_matches_numpy_across_tiles(spark):
    matrix = np.random.default_rng(5).choice([0.0, 0.0, 1.0, 2.5], size=(40, 11))
    sparse_rows = [
        (row.nonzero()[0].tolist(), row[row != 0].tolist()) for row in matrix
    ] + [([], [])]
    cells_df = gram_matrix(
        make_df(spark, sparse_rows, "columns", "weights"), tile_width=4
    )
    actual = np.zeros((11, 11))
    for i, j, total in cells_df.collect():
        actual[i, j] = total
    assert np.array_equal(actual, np.triu(matrix.T @ matrix))


def test_frequent_pairs_in_small_and_large_baskets(spark):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample(range(40), size)) for size in [1, 2, 3, 8, 9, 30] * 5 + [40]
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    item_counts = Counter(item for _, item in basket_items)
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 4
    ]
    actual_df = find_frequent_pairs(
        make_df(spark, basket_items, "basket", "item"), ["basket"], "item", 4
    )
    assert sorted(actual_df.collect()) == sorted(expected)


def test_overlaps_with_duplicates_and_element_shared_by_all_sets(spark):
    rng = random.Random(7)
    sets = {
        f"s{n}": {-1, *rng.sample(range(45), rng.randint(0, 12))} for n in range(50)
    }
    sets |= {f"copy{n}": sets["s1"] for n in range(5)}
    sorted_by_size = sorted((len(elements), name) for name, elements in sets.items())
    expected = [
        (small, large, n_shared)
        for small, large in itertools.combinations(sorted_by_size, 2)
        if 2 * (n_shared := len(sets[small[1]] & sets[large[1]])) >= small[0]
    ]
    rows = [
        (name, element) for name, elements in sets.items() for element in elements
    ] * 2
    actual_df = find_overlapping_sets(
        make_df(spark, rows, "owner", "element"), "owner", ["element"], 0.5
    )
    assert sorted(actual_df.collect()) == expected
