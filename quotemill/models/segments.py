"""K-means clustering of tickers by their mean feature values."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.errors import ConvergenceError
from quotemill.functions.numbers import finite_or_null
from quotemill.schemas import FEATURE_COLUMNS
from quotemill.session import materialize

_MAX_ATTEMPTS = 10


def build_behaviour_profiles(features: DataFrame, min_rows: int = 60) -> DataFrame:
    """Compute each ticker's feature means over its complete rows, standardised across tickers."""
    complete_rows = features.withColumns(
        {name: finite_or_null(name) for name in FEATURE_COLUMNS}
    ).dropna(subset=FEATURE_COLUMNS)
    profiles = materialize(
        complete_rows.groupBy("ticker")
        .agg(
            F.count("*").alias("n_rows"),
            *[F.avg(name).alias(name) for name in FEATURE_COLUMNS],
        )
        .filter(F.col("n_rows") >= min_rows)
    )
    [moments] = profiles.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS]
    ).collect()
    for name, (mean, stddev) in zip(FEATURE_COLUMNS, moments):
        # Means of equal values can differ by rounding error, which must not be scaled up to unit variance.
        scale = 1 / stddev if stddev and stddev > 1e-13 * abs(mean) else 0.0
        profiles = profiles.withColumn(name, (F.col(name) - (mean or 0.0)) * scale)
    return profiles


def _with_cluster(profiles: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Assign clusters by running k-means to convergence, retrying with a new seed if any cluster is empty."""
    points = profiles.withColumn("point", F.array(*FEATURE_COLUMNS))
    if points.select("point").distinct().count() <= n_clusters:
        return points.withColumnRenamed("point", "cluster")
    points = points.withColumn("point", array_to_vector(F.col("point")))
    for attempt in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            featuresCol="point",
            predictionCol="cluster",
            k=n_clusters,
            tol=0.0,
            maxIter=500,
        )
        model = kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model.transform(points)
    raise ConvergenceError(
        f"k-means did not find {n_clusters} non-empty clusters in {_MAX_ATTEMPTS} attempts"
    )


def cluster_behaviour_profiles(
    profiles: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each ticker's cluster ID and distance to the centroid. Clusters are numbered from 0 by lowest ticker."""
    labelled = _with_cluster(profiles, n_clusters, seed)
    # There are at most ``n_clusters`` rows here, so the unpartitioned window and the broadcast stay small.
    centroids = labelled.groupBy("cluster").agg(
        (F.row_number().over(Window.orderBy(F.min("ticker"))) - 1).alias("cluster_id"),
        *[F.avg(name).alias(f"centre_{name}") for name in FEATURE_COLUMNS],
    )
    squared_distance = " + ".join(
        f"pow({name} - centre_{name}, 2)" for name in FEATURE_COLUMNS
    )
    return labelled.join(F.broadcast(centroids), "cluster").selectExpr(
        "ticker", "n_rows", "cluster_id", f"sqrt({squared_distance}) AS distance"
    )
