"""Cluster accounts by the distribution of operations they request."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import translate
from rollvault.plans.usage import READ_OPERATIONS
from rollvault.session import run_concurrently

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 15
_PROFILES_PER_PARTITION = 100_000


def assign_clusters(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Add a ``cluster_id`` in ``[0, n_clusters)`` to materialized profiles of operation shares.

    Initial centroids are sampled per partition. Repartitioning and sorting by account id makes the
    clustering independent of the input file layout.
    """
    n_accounts = profiles.count()
    if n_accounts == 0:
        return profiles.withColumn("cluster_id", F.lit(0))
    features = VectorAssembler(
        inputCols=list(READ_OPERATIONS), outputCol="features"
    ).transform(profiles)
    n_partitions = n_accounts // _PROFILES_PER_PARTITION + 1
    training = features.repartition(n_partitions, "user_id").sortWithinPartitions(
        "user_id"
    )
    # Spark's block solver fails when there are fewer distinct profiles than clusters.
    estimators = [
        KMeans(k=n_clusters, seed=seed, maxIter=_MAX_ITERATIONS, solver="row")
        for seed in _SEEDS
    ]
    models = run_concurrently(
        profiles.sparkSession, [partial(kmeans.fit, training) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    id_mapping = {
        index: sorted(centroids).index(centroid)
        for index, centroid in enumerate(centroids)
    }
    cluster_id = translate("prediction", id_mapping).alias("cluster_id")
    return best_model.transform(features).select(*profiles.columns, cluster_id)


def compute_mean_profiles(assignments: DataFrame) -> DataFrame:
    """Compute the account count and the mean share of each operation per cluster."""
    means = [F.avg(name).alias(name) for name in READ_OPERATIONS]
    return assignments.groupBy("cluster_id").agg(F.count("*").alias("accounts"), *means)


def count_roles_per_cluster(assignments: DataFrame) -> DataFrame:
    """Count accounts by cluster and role."""
    return assignments.groupBy("cluster_id", "role").agg(F.count("*").alias("accounts"))
