"""Customer segmentation by order frequency, product variety and order size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_years
from tallyhouse.plans.sales import filter_purchases
from tallyhouse.schemas import REPORTING_YEARS
from tallyhouse.sources.scratch import checkpoint

_FEATURES = ("order_days", "n_products", "mean_qty")


def segment_customers(
    sales: DataFrame, k: int = 6, years: range = REPORTING_YEARS
) -> DataFrame:
    """Assign each buyer to one of `k` segments using k-means on standardized log features.

    Segments are numbered from 1 by increasing order frequency.
    """
    customers = checkpoint(
        filter_purchases(sales)
        .filter(in_years(years))
        .groupBy("cust")
        .agg(
            F.count_distinct("txn_date").alias("order_days"),
            F.count_distinct("prod").alias("n_products"),
            F.avg("qty").alias("mean_qty"),
        )
    )
    log_features = [F.log(feature) for feature in _FEATURES]
    feature_stats = customers.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in log_features)
    ).first()
    if feature_stats[0][0] is None:
        return customers.withColumn("segment", F.lit(1))
    scaled_features = [
        (x - mean) / (stddev or 1.0)
        for x, (mean, stddev) in zip(log_features, feature_stats)
    ]
    training = customers.withColumn(
        "features", array_to_vector(F.array(scaled_features))
    )

    model = KMeans(k=k, seed=0, tol=0.01, maxIter=50).fit(training)
    centers = sorted(center.tolist() for center in model.clusterCenters())
    distances = F.array(
        [
            sum(F.pow(x - c, 2) for x, c in zip(scaled_features, center))
            for center in centers
        ]
    )
    nearest_cluster = F.array_position(distances, F.array_min(distances))
    return customers.withColumn("segment", nearest_cluster.cast("int"))
