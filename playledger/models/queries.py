"""Entry points that train and apply each model on a directory of Parquet inputs.

Predictive models run as backtests: they train on data before a cutoff, which by default
holds out the end of October 2018 for evaluation. Models are saved to a new scratch warehouse.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.times import timestamp_literal
from playledger.models import (
    artists,
    forecast,
    propensity,
    recommender,
    segments,
    songs,
)
from playledger.operators import star
from playledger.sources.inputs import Inputs
from playledger.sources.warehouse import Warehouse

PROPENSITY_CUTOFF = datetime(2018, 10, 4)
RECOMMENDER_CUTOFF = datetime(2018, 10, 18)
FORECAST_START = datetime(2018, 10, 25)


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist IDs that are linked by shared names."""
    return artists.identity_groups(Inputs(spark, data_dir).catalogue)


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by PageRank over transitions between consecutive plays."""
    return artists.flow_rank(Inputs(spark, data_dir).events)


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artists into communities by shared listeners."""
    inputs = Inputs(spark, data_dir)
    return artists.scenes(
        star.counted_plays(inputs.events, inputs.catalogue),
        star.build_artist_dimension(inputs.catalogue),
    )


def recommend_songs(
    spark: SparkSession, data_dir: str, cutoff: datetime = RECOMMENDER_CUTOFF
) -> DataFrame:
    """Recommend ten unplayed songs to each listener, based on plays before the cutoff."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    plays = star.counted_plays(
        inputs.events.filter(F.col("ts") < timestamp_literal(cutoff)), inputs.catalogue
    )
    history = recommender.listening_history(plays)
    recommender.train(warehouse, history)
    return recommender.recommend(warehouse, history)


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each song's nearest neighbours, learned from the order of plays in sessions."""
    inputs = Inputs(spark, data_dir)
    return songs.neighbours(star.counted_plays(inputs.events, inputs.catalogue))


def estimate_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every song's release year from other songs."""
    return songs.release_years(Inputs(spark, data_dir).catalogue)


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: datetime = PROPENSITY_CUTOFF
) -> DataFrame:
    """Return each recently active user's four-week churn probability and the actual outcome."""
    predictions = _back_test(spark, data_dir, propensity.CHURN, cutoff)
    return predictions.selectExpr(
        "userid", "n_recent", "outcome AS churned", "chance AS risk"
    )


def predict_upgrade(
    spark: SparkSession, data_dir: str, cutoff: datetime = PROPENSITY_CUTOFF
) -> DataFrame:
    """Return each free user's probability of upgrading within four weeks and the actual outcome."""
    return _back_test(spark, data_dir, propensity.UPGRADE, cutoff).selectExpr(
        "userid", "outcome AS upgraded", "chance"
    )


def segment_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by when they listen."""
    return segments.fit_segments(
        Warehouse.scratch(spark), Inputs(spark, data_dir).events
    )


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Return one week of forecast and actual hourly play counts."""
    return forecast.hourly_plays(Inputs(spark, data_dir).events, start)


def _back_test(
    spark: SparkSession,
    data_dir: str,
    target: propensity.PropensityTarget,
    cutoff: datetime,
) -> DataFrame:
    activity = propensity.aggregate_activity(Inputs(spark, data_dir).events, cutoff)
    warehouse = Warehouse.scratch(spark)
    propensity.train(warehouse, target, activity)
    return propensity.with_outcome(
        target, propensity.score(warehouse, target, activity), activity
    )
