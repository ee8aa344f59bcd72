"""User segmentation by time-of-day and weekend listening habits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.events import has_user_and_time, is_play
from playledger.functions.times import is_weekday
from playledger.schemas import TableSpec
from playledger.session import (
    materialize,
    materialize_with_metrics,
    single_row_df,
    run_concurrently,
)
from playledger.sources.warehouse import Warehouse

PARTS_OF_DAY = ("night", "morning", "afternoon", "evening")
HABIT_FEATURES = (*PARTS_OF_DAY, "weekend")

SEGMENT_CENTROIDS = TableSpec(
    "segment_centres",
    {"segment": "int", **dict.fromkeys(HABIT_FEATURES, "double")},
    key=("segment",),
)

GRID_STEPS = 20
N_RUNS = 4


def compute_habit_features(events: DataFrame) -> DataFrame:
    """Compute each user's fraction of plays in each six-hour part of the day and on weekends."""
    daypart_shares = (
        F.expr(f"avg(int(hour(ts) div 6 = {i})) AS {part}")
        for i, part in enumerate(PARTS_OF_DAY)
    )
    weekend_share = F.avg((~is_weekday("ts")).cast("int")).alias("weekend")
    return (
        events.filter(is_play() & has_user_and_time())
        .groupBy("userid")
        .agg(*daypart_shares, weekend_share)
    )


def fit_segments(
    warehouse: Warehouse, events: DataFrame, n_segments: int = 4
) -> DataFrame:
    """Cluster users with k-means, store the centroids, and return each user's habit features and segment."""
    features, metrics = materialize_with_metrics(
        compute_habit_features(events), n_users=F.count("*")
    )
    if not metrics["n_users"]:
        return features.withColumn("segment", F.lit(0))
    centroids = _fit_centroids(features, n_segments)
    indexed_centroids = F.posexplode(F.lit(centroids)).alias("segment", "centre")
    coordinates = {name: F.get("centre", i) for i, name in enumerate(HABIT_FEATURES)}
    warehouse.store(
        SEGMENT_CENTROIDS,
        single_row_df(warehouse.spark)
        .select(indexed_centroids)
        .withColumns(coordinates),
    )
    return _assign_nearest_centroid(features, centroids)


def assign_segments(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Assign users to the stored segments without refitting the model."""
    centroids = (
        warehouse.table(SEGMENT_CENTROIDS)
        .read()
        .orderBy("segment")
        .select(*HABIT_FEATURES)
        .collect()
    )
    return _assign_nearest_centroid(compute_habit_features(events), centroids)


def _fit_centroids(features: DataFrame, n_segments: int) -> list[list[float]]:
    """Return the lowest-cost centroids from several k-means runs, since one run can hit a poor local optimum.

    Users are binned into a fine grid, and each cell contributes its mean weighted by user count, so
    training time does not depend on the number of users.
    """
    cells = features.groupBy(
        *(F.floor(F.col(name) * GRID_STEPS) for name in HABIT_FEATURES)
    )
    mean = array_to_vector(F.array(*map(F.avg, HABIT_FEATURES)))
    points = materialize(
        cells.agg(mean.alias("features"), F.count("*").alias("users")).select(
            "features", "users"
        )
    )
    # The default solver fails when there are fewer distinct points than segments.
    estimators = [
        KMeans(k=n_segments, weightCol="users", seed=seed, tol=0.002, solver="row")
        for seed in range(N_RUNS)
    ]
    models = run_concurrently(
        features.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), reverse=True
    )


def _assign_nearest_centroid(
    features: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    candidates = []
    for segment, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(HABIT_FEATURES, centroid)
        )
        candidates.append(
            F.expr(f"struct({distance} AS distance, {segment} AS segment)")
        )
    return features.withColumn("segment", F.array_min(F.array(candidates))["segment"])
