"""Cluster tract and flood zone pairs into segments with similar rate profiles."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count_distinct,
    expr,
    lit,
    log1p,
    posexplode,
    sort_array,
    struct,
)

from floodrate.functions.rates import RATE_MEANS
from floodrate.plans.cohorts import all_of
from floodrate.plans.rates.summary import TRACT_ZONE_KEYS
from floodrate.workspace import reliable_checkpoint

POINTS_PER_TASK = 20_000
MAX_ITERATIONS = 200
MAX_STARTS = 20


def cluster_tract_rates(
    tract_means: DataFrame, k: int = 5, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on ln(1 + mean) of the four rates, and return the cluster assignments and centroids.

    Each group gets a ``cluster`` and a ``distance``; groups with a null or negative mean are excluded. Clusters are
    numbered in order of their first coordinate and have a ``size`` and a ``centre``. There are fewer than ``k``
    clusters only if there are fewer than ``k`` distinct points.
    """
    means = [col(name) for name in RATE_MEANS.values()]
    valid_means = tract_means.filter(all_of(mean >= 0 for mean in means))
    points = reliable_checkpoint(
        valid_means.select(*TRACT_ZONE_KEYS, array(*map(log1p, means)).alias("point"))
    )
    point_count, distinct_count = points.agg(
        F.count("*"), count_distinct("point")
    ).first()
    labelled = _label(points, point_count, min(k, distinct_count), seed)

    centroid = array(*(avg(col("point")[axis]) for axis in range(len(means)))).alias(
        "centre"
    )
    stats = labelled.groupBy("label").agg(centroid, F.count("*").alias("size"))
    sorted_stats = stats.agg(
        sort_array(collect_list(struct("centre", "label", "size"))).alias("clusters")
    )
    centroids = reliable_checkpoint(
        sorted_stats.select(posexplode("clusters").alias("cluster", "found")).select(
            "cluster", "found.*"
        )
    )

    distance = expr(
        "sqrt(aggregate(zip_with(point, centre, (a, b) -> (a - b) * (a - b)), 0d, (sum, x) -> sum + x))"
    )
    # Safe to broadcast: there is one centroid per cluster regardless of the input size.
    assignments = labelled.join(broadcast(centroids), "label").select(
        *TRACT_ZONE_KEYS, "cluster", distance.alias("distance")
    )
    return assignments, centroids.select("cluster", "size", "centre")


def _label(points: DataFrame, point_count: int, k: int, seed: int) -> DataFrame:
    if k < 2:
        return points.withColumn("label", lit(0))
    # Random initialization depends on the partition layout, so partition and sort deterministically.
    partitioned = points.repartition(
        math.ceil(point_count / POINTS_PER_TASK), *TRACT_ZONE_KEYS
    ).sortWithinPartitions(*TRACT_ZONE_KEYS)
    vectors = reliable_checkpoint(partitioned).withColumn(
        "features", array_to_vector(col("point"))
    )
    for attempt_seed in range(seed, seed + MAX_STARTS):
        model = KMeans(
            k=k, seed=attempt_seed, maxIter=MAX_ITERATIONS, predictionCol="label"
        ).fit(vectors)
        if sum(count > 0 for count in model.summary.clusterSizes) == k:
            return model.transform(vectors)
    raise RuntimeError(
        f"K-means left one of {k} clusters empty in each of {MAX_STARTS} starts"
    )
