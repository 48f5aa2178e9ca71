"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_day
from tallyhouse.layers.sales import (
    filter_known_customers,
    aggregate_purchases_by_customer,
)
from tallyhouse.scratch import materialize

RFM_FEATURES = ("recency_days", "paid_orders", "revenue")

# K-means converges once no centroid moves by more than TOLERANCE standard deviations.
TOLERANCE, MAX_ITERATIONS = 0.015, 100


def assign_behavior_segments(
    customers: DataFrame, orders: DataFrame, as_of: date, num_segments: int, seed: int
) -> DataFrame:
    """Assign each buyer a ``segment``. Segments are numbered in ascending order of centroid revenue."""
    recency = F.greatest(
        F.date_diff(F.lit(as_of), utc_day("last_order_date")), F.lit(0)
    )
    rfm_df = filter_known_customers(
        aggregate_purchases_by_customer(orders), customers
    ).withColumn("recency_days", recency)
    rfm_df = materialize(rfm_df.select("customer_id", *RFM_FEATURES))
    # MLlib fails if k exceeds the number of distinct points.
    num_segments = rfm_df.select(*RFM_FEATURES).distinct().limit(num_segments).count()
    if num_segments < 2:
        return rfm_df.withColumn("segment", F.lit(0))
    # Log-transform the features so that outliers such as marketplace accounts do not dominate the centroids.
    features_df = rfm_df.withColumn(
        "logarithms", array_to_vector(F.array(*map(F.log1p, RFM_FEATURES)))
    )
    scaler = StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
    model = Pipeline(
        stages=[
            scaler,
            KMeans(k=num_segments, seed=seed, tol=TOLERANCE, maxIter=MAX_ITERATIONS),
        ]
    ).fit(features_df)
    centroids = model.stages[-1].clusterCenters()
    clusters_by_revenue = sorted(
        range(len(centroids)),
        key=lambda cluster: centroids[cluster][RFM_FEATURES.index("revenue")],
    )
    segment = F.array_position(F.lit(clusters_by_revenue), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *rfm_df.columns, segment.cast("int").alias("segment")
    )
