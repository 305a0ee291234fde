"""Customer segmentation by purchasing behavior."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.operators.sales import sold_lines
from tierflow.sources.scratch import materialize, materialize_with_count

FEATURE_COLUMNS = ("order_count", "units", "product_count")

# K-means has converged once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_ITERATIONS = 100
_MAX_RESTARTS = 5


def customer_segments(
    orders: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each purchasing customer's features and k-means ``segment``, numbered by ascending purchase activity.

    Features are log-transformed and standardized so that neither feature scale nor the guest account dominates
    the clustering. Customers with identical features are collapsed into one weighted point, so each iteration
    processes far fewer points than there are customers.
    """
    customers = (
        sold_lines(orders)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("units"),
            F.count_distinct("product_id").alias("product_count"),
        )
    )
    customers = materialize(customers, "customers")
    features = _standardized_log_features(customers).alias("features")
    points, point_count = materialize_with_count(
        customers.groupBy(*FEATURE_COLUMNS).count(), "points"
    )
    if point_count < 2:
        return customers.withColumn("segment", F.lit(0))

    model = _fit_kmeans(
        points.select(features, "count"), min(num_segments, point_count), seed
    )
    centroid_sums = [centroid.sum() for centroid in model.clusterCenters()]
    sorted_cluster_ids = sorted(
        range(len(centroid_sums)), key=centroid_sums.__getitem__
    )
    segment = F.array_position(F.lit(sorted_cluster_ids), F.col("prediction")) - 1
    predictions = model.transform(customers.select("*", features))
    return predictions.select(*customers.columns, segment.cast("int").alias("segment"))


def _standardized_log_features(customers: DataFrame) -> Column:
    log_features = [F.log(name) for name in FEATURE_COLUMNS]
    stats = customers.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    scaled = (
        (value - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for value, (mean, stddev) in zip(log_features, stats, strict=True)
    )
    return array_to_vector(F.array(*scaled))


def _fit_kmeans(points: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Fit k-means, restarting with random initialization up to ``_MAX_RESTARTS`` times if any cluster is empty."""
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        seed=seed,
    )
    model = kmeans.fit(points)
    for restart in range(1, _MAX_RESTARTS + 1):
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            break
        model = kmeans.setInitMode("random").setSeed(seed + restart).fit(points)
    return model
