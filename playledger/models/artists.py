"""Artist graph models: entity resolution, PageRank over play transitions, and community detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.events import SESSION_KEY, has_session_and_time, is_play
from playledger.functions.text import has_text
from playledger.operators.communities import detect_item_communities
from playledger.operators.components import find_component_roots
from playledger.operators.joins import join_skewed
from playledger.operators.pagerank import pagerank
from playledger.operators.sequences import adaptive_time_buckets, with_next
from playledger.session import materialize

_IDS_PER_RUN = 65_536


def identity_groups(catalogue: DataFrame) -> DataFrame:
    """Group artist IDs that are transitively linked by shared names, ignoring case and surrounding spaces.

    Each ID is linked only to the minimum ID for its name, which avoids a quadratic number of pairs for
    names like 'various artists'.
    """
    credits = catalogue.dropna(subset="artist_id").selectExpr(
        "artist_id", "lower(trim(artist_name)) AS name"
    )
    artist_names = credits.filter(has_text("name")).distinct()
    min_ids = artist_names.groupBy("name").agg(F.min("artist_id").alias("lowest"))
    edges = join_skewed(artist_names, min_ids, ["name"]).select("artist_id", "lowest")
    roots = find_component_roots(edges).toDF("artist_id", "root")
    group_sizes = roots.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    with_roots = credits.select("artist_id").distinct().join(roots, "artist_id", "left")
    members = with_roots.selectExpr(
        "artist_id", "coalesce(root, artist_id) AS group_id"
    )
    return join_skewed(members, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )


def flow_rank(events: DataFrame) -> DataFrame:
    """Compute each artist's PageRank and transition counts from consecutive plays within sessions."""
    return pagerank(materialize(_steps(events))).toDF(
        "artist", "score", "steps_in", "steps_out"
    )


def scenes(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Cluster played artists into communities by shared listeners, as a proxy for genre.

    A community takes the ID of its artist with the most listeners. ``num_listeners`` is an artist's
    distinct user count, and ``community_size`` is the number of artists in its community.
    """
    edges = build_user_artist_edges(
        plays.select("user_id", "artist_id", "song_id").distinct()
    )
    labelled = detect_item_communities(edges)
    communities = labelled.groupBy("label").agg(
        F.expr("min(struct(-degree, item)).item AS community_id"),
        F.count("*").alias("community_size"),
    )
    listener_counts = edges.groupBy("item").agg(F.count("*").alias("num_listeners"))
    names = artists.groupBy(F.col("artist_id").alias("item")).agg(
        F.min("name").alias("name")
    )
    enriched = labelled.join(listener_counts, "item").join(names, "item", "left")
    return join_skewed(enriched, communities, ["label"]).selectExpr(
        "item AS artist_id", "name", "community_id", "community_size", "num_listeners"
    )


def build_user_artist_edges(user_songs: DataFrame) -> DataFrame:
    """Build weighted user-artist edges. Expects each user's distinct songs, so repeated plays count once."""
    return materialize(
        user_songs.groupBy("user_id", "artist_id")
        .count()
        .toDF("member", "item", "weight")
    )


def _steps(events: DataFrame) -> DataFrame:
    """Count transitions between artists; the target is null if a play is not followed by a different artist.

    Time buckets cannot split plays with the same timestamp, so these are first grouped into runs of bounded length.
    """
    plays = (
        events.filter(is_play() & has_session_and_time())
        .withColumn("artist", F.rtrim("artist"))
        .filter(has_text("artist"))
    )
    runs = (
        plays.groupBy(*SESSION_KEY, "ts", F.expr(f"id div {_IDS_PER_RUN} AS run"))
        .agg(F.expr("sort_array(collect_list(struct(id, artist))).artist AS artists"))
        .withColumn("opener", F.col("artists")[0])
    )
    return (
        with_next(
            runs,
            SESSION_KEY,
            ["ts", "run"],
            adaptive_time_buckets(plays, SESSION_KEY, "ts"),
            "opener",
        )
        .selectExpr("artists", "next_opener", "posexplode(artists) AS (place, source)")
        .groupBy(
            "source",
            F.expr(
                "nullif(coalesce(get(artists, place + 1), next_opener), source) AS target"
            ),
        )
        .agg(F.count("*").alias("weight"))
    )
