"""Song recommendations based on the artist communities (scenes) that a user listens to.

Scenes are detected in the user-artist graph. A song's score is the probability that it is the user's
next new song: the fraction of the user's songs that belong to its scene, times the song's share of
that scene. Short histories are smoothed with a prior of a few pseudo-counts from global popularity.

The ranking within a scene is the same for every user. A user's top n unheard songs are therefore
among the first n + (songs heard) of their scenes' lists and of the global list, so the exact top n
can be computed without a cross join of users and songs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.models.artists import build_user_artist_edges
from playledger.operators.communities import detect_item_communities
from playledger.operators.joins import join_salted, join_skewed
from playledger.operators.ranking import number_by_count, top_per_group
from playledger.operators.sizes import is_small
from playledger.schemas import TableSpec
from playledger.session import materialize
from playledger.sources.warehouse import Warehouse

# Each song has two rows: one in its scene's list and one in the global list, where scene is null.
SONG_LISTS = TableSpec(
    "recommender_song_lists",
    {"scene": "bigint", "place": "bigint", "song_id": "string", "listeners": "bigint"},
    key=("scene", "place"),
)
RECOMMENDATIONS = TableSpec(
    "recommendations",
    {"user_id": "int", "pick_rank": "int", "song_id": "string", "score": "double"},
    key=("user_id", "pick_rank"),
)

PRIOR_SONG_COUNT = 5


def listening_history(plays: DataFrame) -> DataFrame:
    """Return each user's distinct played songs, materialized for reuse in training and scoring."""
    return materialize(
        plays.groupBy("user_id", "song_id").agg(F.min("artist_id").alias("artist_id"))
    )


def train(warehouse: Warehouse, history: DataFrame) -> None:
    """Detect scenes in a ``listening_history``, rank their songs by popularity, and store the model."""
    scenes = detect_item_communities(build_user_artist_edges(history)).selectExpr(
        "item AS artist_id", "label"
    )
    songs = history.groupBy("song_id").agg(
        F.min("artist_id").alias("artist_id"), F.count("*").alias("listeners")
    )
    entries = join_skewed(songs, scenes, ["artist_id"]).selectExpr(
        "explode(array(label, NULL)) AS scene", "song_id", "listeners"
    )
    warehouse.store(
        SONG_LISTS, number_by_count(entries, ["scene"], "listeners", "song_id", "place")
    )


def recommend(warehouse: Warehouse, history: DataFrame, n: int = 10) -> DataFrame:
    """Store and return the model's top n unheard songs per user. Supports users not seen in training."""
    song_lists = warehouse.table(SONG_LISTS).read()
    unheard = _generate_candidates(song_lists, history, n).join(
        history, ["user_id", "song_id"], "left_anti"
    )
    top_songs = top_per_group(
        unheard, ["user_id"], [F.desc("weight"), "song_id"], n, "pick_rank"
    )
    user_totals = history.groupBy("user_id").agg(
        (F.count("*") + PRIOR_SONG_COUNT).alias("draws")
    )
    return warehouse.store(
        RECOMMENDATIONS,
        top_songs.join(user_totals, "user_id").withColumn(
            "score", F.expr("weight / draws")
        ),
    )


def _count_heard_per_list(song_lists: DataFrame, history: DataFrame) -> DataFrame:
    song_scenes = song_lists.filter("scene IS NOT NULL").selectExpr(
        "song_id", "scene AS own_scene"
    )
    return (
        history.join(song_scenes, "song_id", "left")
        .selectExpr(
            "user_id", "explode(array_distinct(array(own_scene, NULL))) AS scene"
        )
        .groupBy("user_id", "scene")
        .agg(F.count("*").alias("heard"))
    )


def _generate_candidates(
    song_lists: DataFrame, history: DataFrame, n: int
) -> DataFrame:
    """Return candidates for each user's top n unheard songs, with a ``weight`` proportional to the score.

    Lists are joined in tiers that double in size, so even the longest history needs only a few tiers.
    """
    totals = song_lists.groupBy("scene").agg(F.sum("listeners").alias("total"))
    tiers = F.explode(F.sequence(F.lit(0), _tier(F.col("heard") + n, n)))
    user_tiers = join_skewed(
        _count_heard_per_list(song_lists, history), totals, ["scene"]
    ).withColumn("tier", tiers)
    song_tiers = song_lists.withColumn("tier", _tier(F.col("place"), n))
    if is_small(song_lists):
        candidates = join_skewed(user_tiers, F.broadcast(song_tiers), ["scene", "tier"])
    else:
        # The first tier of the global list is a hot key, since every user joins to it.
        candidates = join_salted(
            materialize(user_tiers), song_tiers, ["scene", "tier"], "user_id"
        )
    candidates = candidates.filter(F.col("place") <= F.col("heard") + n)

    scene_weight = F.expr("IF(scene IS NULL, 0, heard / total)")
    prior_weight = (
        PRIOR_SONG_COUNT / totals.filter("scene IS NULL").select("total").scalar()
    )
    weighted = candidates.withColumn(
        "weight", F.col("listeners") * (scene_weight + prior_weight)
    )
    return weighted.groupBy("user_id", "song_id").agg(F.max("weight").alias("weight"))


def _tier(rank: Column, first_tier_size: int) -> Column:
    return F.floor(F.log2(F.ceil(rank / first_tier_size)))
