"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
    unix_date,
    when,
)

from salesmill.sources.scratch import materialize

MEASURES = ("recency_days", "n_transactions", "total_usd")

# K-means has converged once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.003
MAX_ITERATIONS = 300


def build_rfm_profiles(staged: DataFrame) -> DataFrame:
    """Return each buyer's days since last purchase (as of the latest date), transaction count and revenue."""
    buyers = materialize(
        staged.groupBy("customer_id").agg(
            unix_date(F.max("date")).alias("last_day"),
            count("*").alias("n_transactions"),
            F.sum("amount_usd").alias("total_usd"),
        )
    )
    (latest_day,) = buyers.select(F.max("last_day")).first()
    recency = (lit(latest_day) - col("last_day")).cast("bigint")
    return buyers.select(
        "customer_id", recency.alias("recency_days"), "n_transactions", "total_usd"
    )


def _standardised_log_features(profiles: DataFrame) -> list[Column]:
    """Return a log-transformed feature with mean 0 and variance 1 for each non-constant measure."""
    log_measures = [log1p(greatest(name, lit(0))) for name in MEASURES]
    stats = profiles.select(
        [array(avg(x), when(F.min(x) < F.max(x), stddev_pop(x))) for x in log_measures]
    )
    return [
        (x - mean) / std for x, (mean, std) in zip(log_measures, stats.first()) if std
    ]


def customer_segments(
    staged: DataFrame, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return :func:`build_rfm_profiles` with a k-means ``segment``, numbered from 0 by descending spend.

    The measures are long-tailed, so they are log-transformed and standardised before clustering.
    """
    profiles = build_rfm_profiles(staged)
    features = _standardised_log_features(profiles)
    if not features:
        return profiles.withColumn("segment", lit(0).cast("bigint"))

    points = profiles.withColumn("features", array_to_vector(array(features)))
    model = KMeans(
        k=n_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=CONVERGENCE_TOLERANCE
    ).fit(points)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The segments had not settled after {MAX_ITERATIONS} rounds"
        )
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][-1]
    )
    cluster_to_segment = [
        clusters_by_spend.index(cluster) for cluster in range(len(centroids))
    ]
    segment = get(lit(cluster_to_segment), "prediction").cast("bigint")
    return model.transform(points).select(
        "customer_id", *MEASURES, segment.alias("segment")
    )
