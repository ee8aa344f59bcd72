"""Test query plan properties that determine how jobs scale on a cluster."""

import re
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from playledger.cli import QUERIES
from playledger.operators import star
from playledger.operators.cooccurrence import top_cooccurring_items
from playledger.operators.joins import join_skewed
from playledger.operators.ranking import top_per_group
from playledger.operators.sequences import adaptive_time_buckets, with_next
from playledger.quality.load_errors import error_report
from playledger.schemas import EVENT_STAGING, SONGPLAYS
from playledger.session import (
    IterationMaterializer,
    materialize,
    run_concurrently,
    create_scratch_folder,
    scratch_scope,
)
from playledger.sources import records
from playledger.sources.inputs import Inputs
from playledger.streaming.users import LISTENING_SPELLS
from tests.support import (
    to_multiset,
    make_catalogue_df,
    make_events_df,
    make_df,
    run_in_parallel,
    settings,
    capture_shuffle_row_counts,
)

# Simulate large inputs: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df)


def test_reports_and_checks_avoid_python_udfs_cross_joins_and_global_windows(
    spark, odd_dir
):
    query_names = [
        name
        for name, query in QUERIES.items()
        if re.search("reports|quality", query.__module__)
    ]
    for name, future in run_in_parallel(
        lambda name: get_physical_plan(QUERIES[name](spark, odd_dir)), query_names
    ).items():
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython|InPandas", future.result()
        ), name
        assert not re.search(
            r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", future.result()
        ), name


def test_top_songs_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(QUERIES["top_songs"](spark, data_dir))
    assert "EqualTo(page,NextSong)" in plan
    assert "useragent" not in plan


def test_json_is_parsed_once_despite_downstream_filters(spark, data_dir):
    parsed_df = records.parse_events(Inputs(spark, data_dir).new_logs.lines(spark))
    assert (
        get_physical_plan(
            records.filter_accepted(parsed_df).where(
                "page = 'NextSong' AND ts IS NOT NULL"
            )
        ).count("from_json")
        == 1
    )


@pytest.mark.parametrize("match", [star.songplay_candidates, star.counted_plays])
def test_hot_track_is_spread_across_partitions_without_broadcast_or_aqe(
    spark, data_dir, match
):
    inputs = Inputs(spark, data_dir)
    hot_track = inputs.catalogue.dropna().first()
    hot_key = {"song": hot_track.title, "artist": hot_track.artist_name}
    events = inputs.events.withColumns(
        {
            name: F.when(F.col("id") % 3 == 0, value).otherwise(F.col(name))
            for name, value in hot_key.items()
        }
    )
    expected = to_multiset(match(events, inputs.catalogue))
    with settings(
        spark, {**LARGE_SCALE_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        rows = (
            match(events, inputs.catalogue)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert to_multiset([row[:-1] for row in rows]) == expected
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 20


def test_join_broadcasts_small_catalogue_instead_of_events(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    assert re.search(
        "BroadcastHashJoin .*BuildRight",
        get_physical_plan(star.counted_plays(inputs.events, inputs.catalogue)),
    )


def test_skew_join_is_optimized_between_aggregations_on_join_key(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    key_counts = df.groupBy("key").count()
    with settings(spark, LARGE_SCALE_SETTINGS):
        joined_df = join_skewed(df, key_counts, ["key"])
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.max(F.col("value") / F.col("count")))
        )


def test_duplicate_latest_events_trigger_skew_join_optimization(spark, data_dir):
    duplicate_values = {
        "userid": "'1'",
        "auth": "'Logged In'",
        "ts": "TIMESTAMP_NTZ'2019-01-01 00:00:00'",
    }
    skewed_columns = {
        name: F.expr(f"IF(id % 3 = 0, {value}, {name})")
        for name, value in duplicate_values.items()
    }
    events = materialize(
        Inputs(spark, data_dir).events.withColumns(skewed_columns).repartition(8)
    )
    with settings(
        spark, {**LARGE_SCALE_SETTINGS, "spark.sql.shuffle.partitions": "256"}
    ):
        assert "skew=true" in get_final_plan(star.build_user_candidates(events))


def test_user_dimension_shuffles_small_fraction_of_events(spark, large_dir):
    events = Inputs(spark, large_dir).events
    with settings(spark, LARGE_SCALE_SETTINGS), capture_shuffle_row_counts(
        spark
    ) as shuffle_rows:
        star.users(events).collect()
    assert 0 < max(shuffle_rows) < 0.05 * events.count()


@pytest.mark.parametrize(("n_values", "n_reasons"), [(6000, 200), (200, 6000)])
def test_error_report_spreads_join_fanout_across_partitions(spark, n_values, n_reasons):
    column_exprs = [
        "1L AS load_id",
        "'file' AS filename",
        "1L AS line_number",
        "'x' AS value",
        "'why' AS err_reason",
    ]
    report = error_report(
        spark.range(n_reasons).selectExpr(column_exprs),
        spark.range(n_values).selectExpr(column_exprs),
    )
    partition_sizes = [
        row[1] for row in report.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_200_000 and max(partition_sizes) <= 300_000


def test_cooccurrence_avoids_pair_explosion_for_many_long_sessions(spark):
    basket_items = spark.range(30 * 6000).selectExpr(
        "id % 30 AS basket", "id div 30 + id % 30 * 10 AS item"
    )
    with capture_shuffle_row_counts(spark) as shuffle_rows:
        assert top_cooccurring_items(basket_items, 5, 2).count() == 5 * 6270
    assert max(shuffle_rows) <= 30 * 6000


@pytest.mark.parametrize("n_unmatched", [0, 5000])
def test_sample_finds_trailing_matches_without_shuffling_plays(spark, n_unmatched):
    songs = ["Unknown"] * n_unmatched + ["Dawn"] * 3000
    plays = [
        {"ts": datetime(2018, 11, 1), "song": song, "artist": "Ann"} for song in songs
    ]
    events = materialize(make_events_df(spark, plays).coalesce(1))
    catalogue = make_catalogue_df(
        spark,
        [{"title": "Dawn", "artist_name": "Ann", "song_id": "S1", "artist_id": "A1"}],
    )
    with settings(spark, LARGE_SCALE_SETTINGS), capture_shuffle_row_counts(
        spark
    ) as shuffle_rows:
        assert len(star.some_songplays(events, catalogue, 5).collect()) == 5
    assert max(shuffle_rows) < 100


def test_session_burst_within_one_hour_is_split_into_small_buckets(spark):
    ts_expr = (
        "timestampadd(MILLISECOND, id * 30, TIMESTAMP_NTZ'2018-11-01 00:30:00') AS ts"
    )
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id div 30) AS session", ts_expr, "id"
    )
    time_bucket = adaptive_time_buckets(df, ["session"], "ts")
    assert (
        df.groupBy("session", time_bucket).count().agg(F.max("count")).first()[0] <= 20
    )
    with_next_df = with_next(df, ["session"], ["ts"], time_bucket, "id")
    assert with_next_df.where("session = -1 AND next_id = id + 3").count() == 29_999


def test_filter_is_pushed_down_to_every_scan_of_merged_table(spark, warehouse):
    table = warehouse.table(LISTENING_SPELLS)
    for day in (1, 2, 3):
        table.append(
            make_df(spark, {"started": "timestamp_ntz"}, [(datetime(2018, 11, day),)])
        )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            table.read(where=F.expr("last_day >= DATE'2018-11-02'"))
        )
    pushed_filters = re.findall(r"PushedFilters: \[([^\]]*)", plan)
    assert len(pushed_filters) == 3 and all(
        "last_day,2018-11-02" in filters for filters in pushed_filters
    )


def test_iteration_materializer_retains_only_latest_iteration(spark):
    materializer = IterationMaterializer()
    first_df, _ = materializer.store(spark.range(3), n=F.count("*"))
    first_files = [Path(urlparse(uri).path) for uri in first_df.inputFiles()]
    second_df, metrics = materializer.store(first_df.where("id > 0"), n=F.count("*"))
    assert (second_df.count(), metrics["n"]) == (2, 2) and not any(
        path.exists() for path in first_files
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id % 2 AS key", "id")
    plan = get_physical_plan(top_per_group(df, ["key"], ["id"], 5, "rank"))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_staging_read_pushes_down_day_filter(spark, warehouse):
    table = warehouse.table(EVENT_STAGING)
    table.append(
        make_events_df(spark, [{"ts": datetime(2018, month, 1)} for month in (9, 10)])
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(table.read(days=[date(2018, 10, 1)]))
    assert re.search(r"PushedFilters: \[[^\]]*part_day,2018-10-01", plan)


def test_fact_table_clusters_by_day_and_prunes_month_partitions(
    spark, warehouse, data_dir
):
    inputs = Inputs(spark, data_dir)
    table = warehouse.table(SONGPLAYS)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.append(
            star.songplay_candidates(inputs.events.repartition(8), inputs.catalogue)
        )
    day_files = (
        table.read()
        .selectExpr("date(start_time) AS day", "input_file_name() AS file")
        .distinct()
        .collect()
    )
    assert (
        len({row.day for row in day_files}) == len(day_files)
        and len({row.file for row in day_files}) > 8
    )

    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(table.read(days=[date(2018, 10, 1)]))
    assert re.search(r"PartitionFilters: \[[^\]]*201810", plan)
    assert re.search(r"PushedFilters: \[[^\]]*part_day,2018-10-01", plan)


def test_scratch_files_are_written_to_shared_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert all(
                str(tmp_path) in path
                for path in materialize(spark.range(3)).inputFiles()
            )


def test_scratch_scope_removes_only_its_own_folders(spark):
    def create_folder():
        return Path(urlparse(create_scratch_folder(spark, "test")).path)

    unscoped_folder = create_folder()
    with scratch_scope():
        scoped_folders = [
            create_folder(),
            *run_concurrently(spark, create_folder, create_folder),
        ]
        assert all(path.exists() for path in scoped_folders)
    assert unscoped_folder.exists() and not any(
        path.exists() for path in scoped_folders
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "step"
        )
