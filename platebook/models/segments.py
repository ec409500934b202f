"""Cluster vehicle models by where they are registered to show which compete in the same regions."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platebook.analytics.reports import exclude_sales_channels
from platebook.functions.sql_text import double_array
from platebook.operators.star import StarSchema
from platebook.runtime.scratch import materialise
from platebook.schema import STATE
from platebook.settings import SALES_CHANNELS

DEFAULT_NUM_SEGMENTS = 5

# Caps the feature vector size: each state adds a dimension to every profile and centroid.
MAX_STATES = 1_000

# K-means has converged once every centroid moves less than this. No other centroid can then be
# closer to a model than its assigned one by more than twice this tolerance.
CONVERGENCE_TOLERANCE = 1e-4

_MAX_KMEANS_STEPS = 300

# Distances below this are floating-point error between identical profiles.
_PROFILE_EPSILON = 1e-12


def regional_segments(
    star: StarSchema,
    num_segments: int = DEFAULT_NUM_SEGMENTS,
    channels: Sequence[str] = SALES_CHANNELS,
    seed: int = 7,
) -> DataFrame:
    """Return each model's volume-weighted k-means `segment` and its `distance` to the centroid.

    A model's profile is its share of volume in each state, excluding sales channels. Segment 1
    has the most registrations.
    """
    profiles_df = _build_state_profiles(exclude_sales_channels(star, channels))
    output_cols = ["maker", "model", "registrations"]
    if profiles_df.isEmpty():
        return profiles_df.select(
            *output_cols, F.lit(1).alias("segment"), F.lit(0.0).alias("distance")
        )

    kmeans = KMeans(
        k=num_segments,
        weightCol="registrations",
        tol=CONVERGENCE_TOLERANCE,
        maxIter=_MAX_KMEANS_STEPS,
        seed=seed,
    )
    kmeans_model = kmeans.fit(
        profiles_df.withColumn("features", array_to_vector("profile"))
    )
    assigned_df, centroids, volumes = _refine_centroids(
        profiles_df, np.array(kmeans_model.clusterCenters()), num_segments
    )
    segment_ids = np.argsort(np.argsort(-volumes, kind="stable")) + 1
    return assigned_df.select(
        *output_cols,
        F.lit(segment_ids.tolist())[F.col("nearest")].alias("segment"),
        _centroid_distances(centroids)[F.col("nearest")].alias("distance"),
    )


def _build_state_profiles(star: StarSchema) -> DataFrame:
    """Return one row per model with its `registrations` and an array of its shares by state."""
    state_names = [
        state for (state,) in star[STATE.table].select("state").take(MAX_STATES + 1)
    ]
    if len(state_names) > MAX_STATES:
        raise ValueError(f"more than {MAX_STATES} states; merge their spellings first")
    states = F.lit(sorted(state_names))
    volume_by_state = F.map_from_entries(
        F.collect_list(F.struct("state", "registrations"))
    )
    models_df = (
        star.volume(["maker", "model", "state"])
        .groupBy("maker", "model")
        .agg(
            volume_by_state.alias("by_state"),
            F.sum("registrations").alias("registrations"),
        )
    )
    state_shares = F.transform(
        states.cast("array<string>"),
        lambda state: F.zeroifnull(F.try_element_at("by_state", state))
        / F.col("registrations"),
    )
    return materialise(
        models_df.withColumn("profile", state_shares).drop("by_state"), "profiles"
    )


def _refine_centroids(
    profiles_df: DataFrame, centroids: np.ndarray, num_segments: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters where possible.

    MLlib may stop early or leave a cluster empty, but usually the first iteration just confirms
    its result. Returns the profiles with their `nearest` centroid index, the centroids and the
    cluster volumes.
    """
    weighted_mean_sql = "sum(profile[{}] * registrations) / sum(registrations)"
    mean_profile = F.array(
        *(F.expr(weighted_mean_sql.format(i)) for i in range(centroids.shape[1]))
    )
    for _ in range(_MAX_KMEANS_STEPS):
        assigned_df = profiles_df.withColumn(
            "distances", _centroid_distances(centroids)
        ).withColumns(
            {
                "gap": F.array_min("distances"),
                "nearest": F.expr(
                    "int(array_position(distances, array_min(distances)) - 1)"
                ),
            }
        )
        clusters_df = assigned_df.groupBy("nearest").agg(
            mean_profile.alias("mean"),
            F.sum("registrations").alias("volume"),
            F.max("gap").alias("gap"),
        )
        clusters = sorted(clusters_df.collect())
        means = np.array([cluster.mean for cluster in clusters])
        if (
            len(means) < num_segments
            and max(cluster.gap for cluster in clusters) > _PROFILE_EPSILON
        ):
            farthest_profile = (
                assigned_df.orderBy(F.desc("gap"), "maker", "model").first().profile
            )
            centroids = np.vstack([means, farthest_profile])
        elif (
            len(means) == len(centroids)
            and np.linalg.norm(means - centroids, axis=1).max() < CONVERGENCE_TOLERANCE
        ):
            return (
                assigned_df,
                means,
                np.array([cluster.volume for cluster in clusters]),
            )
        else:
            centroids = means
    raise ArithmeticError(
        f"the segments have not settled after {_MAX_KMEANS_STEPS} steps"
    )


def _centroid_distances(centroids: np.ndarray) -> Column:
    """Return the Euclidean distance from a row's profile to each centroid."""
    centroids_sql = ", ".join(map(double_array, centroids))
    squared_diffs_sql = "zip_with(profile, centre, (x, y) -> (x - y) * (x - y))"
    return F.expr(
        f"transform(array({centroids_sql}), centre -> sqrt(aggregate({squared_diffs_sql}, 0D, (sum, x) -> sum + x)))"
    )
