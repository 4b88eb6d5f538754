"""Customer segmentation by purchase frequency, average amount and merchant diversity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_distinct, expr, lit

from starmart.scratch import checkpoint

_FEATURES = ("ln(1 + transactions)", "ln(1 + mean_amt)", "merchants / transactions")


def segment_customers(
    transactions: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster customers by k-means on their standardised features, and add their `segment`."""
    customers = checkpoint(
        transactions.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            count("*").alias("transactions"),
            expr("double(sum(abs(amt))) / count(*)").alias("mean_amt"),
            count_distinct("merchant_id").alias("merchants"),
        )
    )
    feature_stats = customers.selectExpr(
        *[
            f"struct(avg({f}) AS mean, stddev_pop({f}) AS spread, max({f}) > min({f}) AS varies)"
            for f in _FEATURES
        ]
    ).first()
    standardised = [
        (expr(feature) - stats.mean) / stats.spread
        for feature, stats in zip(_FEATURES, feature_stats)
        if stats.varies
    ]
    if not standardised:
        return customers.withColumn("segment", lit(0))
    with_features = customers.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(with_features).transform(with_features).drop("features")
