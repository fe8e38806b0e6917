"""Customer segmentation by purchasing behaviour."""

from datetime import datetime

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.clock import EXTRACT_TIME
from tallystar.operators.frames import collect_aggregates
from tallystar.plans.customers.value import compute_rfm
from tallystar.scratch import checkpoint_frame
from tallystar.sources import Source, open_source

_MEASURES = ("recency_days", "NombreCommandes", "ChiffreAffaires")
_MAX_FIT_ATTEMPTS = 10


def customer_segments(
    spark: SparkSession,
    source: Source,
    as_of: datetime = EXTRACT_TIME,
    segments: int = 5,
) -> DataFrame:
    """Cluster buyers by k-means on the standardised logarithms of recency, orders and revenue.

    Segments are numbered from 0 by ascending revenue, so labels are comparable across runs.
    """
    customers = checkpoint_frame(compute_rfm(open_source(spark, source), as_of))
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _MEASURES]
    means, stddevs = collect_aggregates(
        customers,
        means=F.array(*map(F.avg, log_features)),
        spreads=F.array(*map(F.stddev_pop, log_features)),
    )
    scaled_features = [
        (value - mean) / (stddev or 1)
        for value, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    features_df = checkpoint_frame(
        customers.withColumn("features", array_to_vector(F.array(*scaled_features)))
    )
    model = _fit_kmeans(features_df, segments)
    revenues = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_revenue = sorted(range(len(revenues)), key=revenues.__getitem__)
    segment = F.array_position(F.lit(clusters_by_revenue), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *customers.columns, segment.cast("int").alias("segment")
    )


def _fit_kmeans(features_df: DataFrame, segments: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if a cluster is empty despite enough distinct points."""
    for seed in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=segments, seed=seed, initSteps=2 + seed, maxIter=100, tol=0.005
        )
        model = kmeans.fit(features_df)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == segments
            or num_nonempty == features_df.select("features").distinct().count()
        ):
            break
    return model
