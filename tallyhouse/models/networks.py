"""Connected-component clustering of customer name variants and of reps who share customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import exact_sum
from tallyhouse.functions.names import plain_form
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.spellings import build_one_edit_edges
from tallyhouse.sources.scratch import checkpoint


def cluster_customer_names(feed: DataFrame) -> DataFrame:
    """Cluster names that differ by case, spacing, Unicode form or a chain of one-character edits.

    A cluster's `canonical_name` is its most frequent spelling, with ties broken by name.
    """
    name_counts = checkpoint(
        feed.dropna(subset=["cust"])
        .groupBy("cust")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("text", plain_form("cust"))
    )
    # The generated ids are nondeterministic, so checkpoint to keep them stable across evaluations.
    normalized_names = (
        name_counts.select("text")
        .distinct()
        .withColumn("id", F.monotonically_increasing_id())
    )
    normalized_names = checkpoint(normalized_names)
    roots = connected_components(
        build_one_edit_edges(normalized_names)
    ).withColumnRenamed("node", "id")
    clustered = normalized_names.join(roots, "id", "left").select(
        "text", F.coalesce("root", "id").alias("root")
    )

    members = checkpoint(
        lookup(name_counts, clustered, ["text"], "inner", spread=["cust"]).drop("text")
    )
    clusters = members.groupBy("root").agg(
        F.min(F.struct(-F.col("n_rows"), "cust"))["cust"].alias("canonical_name"),
        F.count("*").alias("cluster_size"),
    )
    return lookup(members, clusters, ["root"], "inner", spread=["cust"]).drop("root")


def find_account_networks(sales: DataFrame) -> DataFrame:
    """Group reps connected by shared customers, and return each rep with their network's totals.

    Each of a customer's reps gets one edge to the lowest rep id, which avoids all-pairs edges.
    """
    accounts = checkpoint(
        sales.groupBy("cust", "rep_id").agg(F.sum("amount").alias("amount"))
    )
    lead_reps = accounts.groupBy("cust").agg(F.min("rep_id").alias("lead"))
    edges = checkpoint(
        lookup(accounts, lead_reps, ["cust"], "inner", spread=["rep_id"])
        .groupBy("rep_id", "lead")
        .agg(
            F.sum("amount").alias("amount"),
            F.count_if(F.col("rep_id") == F.col("lead")).alias("n_led"),
        )
    )
    roots = connected_components(edges.select("rep_id", "lead")).withColumnRenamed(
        "node", "rep_id"
    )
    members = checkpoint(
        edges.groupBy("rep_id")
        .agg(F.sum("amount").alias("amount"), F.sum("n_led").alias("n_led"))
        .join(roots, "rep_id", "left")
        .withColumn("network_id", F.coalesce("root", "rep_id"))
    )
    networks = members.groupBy("network_id").agg(
        F.count("*").alias("n_reps"),
        F.sum("n_led").alias("n_customers"),
        exact_sum("amount").alias("revenue"),
    )
    enriched = lookup(members, networks, ["network_id"], "inner", spread=["rep_id"])
    return enriched.select("rep_id", *networks.columns)
