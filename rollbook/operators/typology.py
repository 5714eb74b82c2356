"""K-means clustering of municipalities into economic types based on their sector mix."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import join_lookup
from rollbook.operators.snapshots import select_fields
from rollbook.workspace import checkpoint, checkpoint_with_metric

_MUNICIPALITY_KEYS = ["state", "municipality"]


def build_sector_profiles(establishments: DataFrame) -> DataFrame:
    """Build each municipality's ``profile``: the share of its businesses in each two-digit sector."""
    shares_expr = "transform(sequence(0, 99), s -> coalesce(try_element_at(by_sector, s), 0) / n_entries)"
    return (
        select_fields(establishments, "id", *_MUNICIPALITY_KEYS, "sector")
        .dropna()
        .groupBy(*_MUNICIPALITY_KEYS, F.col("sector").cast("int").alias("sector"))
        .agg(F.countDistinct("id").alias("n_entries"))
        .groupBy(_MUNICIPALITY_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("sector", "n_entries"))).alias(
                "by_sector"
            ),
            F.sum("n_entries").alias("n_entries"),
        )
        .selectExpr(*_MUNICIPALITY_KEYS, "n_entries", f"{shares_expr} AS profile")
    )


def _with_centroid_distances(assignments: DataFrame) -> DataFrame:
    """Add each profile's ``squared_distance`` from its cluster centroid."""
    centroid = vector_to_array(
        Summarizer.mean(array_to_vector(F.col("profile")), F.col("count"))
    )
    centroids = assignments.groupBy("cluster_no").agg(centroid.alias("mean"))
    squared_distance_expr = "aggregate(zip_with(profile, mean, (a, b) -> pow(a - b, 2)), 0D, (sum, x) -> sum + x)"
    return join_lookup(assignments, centroids, "cluster_no", stored=True).selectExpr(
        "profile", "count", "cluster_no", f"{squared_distance_expr} AS squared_distance"
    )


def municipality_types(
    establishments: DataFrame, k: int = 5, n_init: int = 4
) -> DataFrame:
    """Group municipalities into ``k`` clusters, or one per distinct profile if there are fewer.

    K-means converges to a local optimum, so ``n_init`` models are fitted in parallel with different
    seeds and the one with the lowest training cost is used.
    """
    municipalities = checkpoint(build_sector_profiles(establishments))
    profiles, n_profiles = checkpoint_with_metric(
        municipalities.groupBy("profile").count()
    )
    k = min(k, n_profiles)
    training_data = profiles.withColumn("features", array_to_vector(F.col("profile")))

    @inheritable_thread_target(establishments.sparkSession)
    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(k=k, seed=seed, maxIter=100, tol=0, weightCol="count")
        return kmeans.setPredictionCol("cluster_no").fit(training_data)

    if k < 2:
        assignments = checkpoint(profiles.withColumn("cluster_no", F.lit(0)))
    else:
        with ThreadPoolExecutor(n_init) as pool:
            best_model = min(
                pool.map(fit, range(n_init)),
                key=lambda model: model.summary.trainingCost,
            )
        assignments = best_model.transform(training_data)
    clusters = checkpoint(_with_centroid_distances(assignments))

    # K-means can leave clusters empty. Fill each with the profile farthest from its current centroid.
    nonempty_clusters = clusters.agg(F.collect_set("cluster_no")).first()[0]
    for empty_cluster in sorted(set(range(k)) - set(nonempty_clusters)):
        is_farthest = (
            F.col("profile")
            == clusters.agg(F.max_by("profile", "squared_distance")).scalar()
        )
        new_cluster_no = F.when(is_farthest, empty_cluster).otherwise(
            F.col("cluster_no")
        )
        clusters = checkpoint(
            _with_centroid_distances(clusters.withColumn("cluster_no", new_cluster_no))
        )
    return municipalities.join(clusters, "profile").select(
        *_MUNICIPALITY_KEYS, "n_entries", "cluster_no", "squared_distance"
    )
