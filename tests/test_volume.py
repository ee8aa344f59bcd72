"""Test partition sizes and shuffle volume of warehouse jobs. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from playledger import Warehouse
from playledger.operators import codebook, star
from playledger.plans import erasure, etl, export, incremental
from playledger.quality.keys import key_problems
from playledger.quality.versions import diff_star_tables
from playledger.schemas import EVENT_STAGING, SONG_STAGING, SONGPLAYS, USERS
from playledger.session import materialize
from tests.support import (
    to_multiset,
    make_df,
    settings,
    capture_shuffle_row_counts,
    stage_figures,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_rows(spark, spec, n, **column_exprs):
    columns = (
        f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in spec.columns.items()
    )
    return materialize(spark.range(n, numPartitions=2).toDF("n").selectExpr(*columns))


def generate_events(spark, n, **overrides):
    defaults = {
        "id": "n",
        "ts": "TIMESTAMP_NTZ'2018-10-30 00:00:00' + make_dt_interval(0, 0, 0, n * 20)",
        "page": "'NextSong'",
        "auth": "'Logged In'",
        "level": "'free'",
        "userid": "n % 50",
        "sessionid": "n div 10",
        "song": "concat('Song ', n % 500)",
        "artist": "concat('Band ', n % 20)",
        "useragent": "sha2(string(n % 300), 512)",
    }
    return generate_rows(spark, EVENT_STAGING, n, **defaults | overrides)


def generate_songs(spark, n):
    name_exprs = {
        "title": "concat('Song ', n)",
        "artist_name": "concat('Band ', n % 20)",
    }
    return generate_rows(
        spark,
        SONG_STAGING,
        n,
        id="n",
        song_id="concat('S', n)",
        artist_id="concat('A', n % 20)",
        **name_exprs,
    )


def test_key_audit_uses_default_parallelism_despite_single_shuffle_partition(spark):
    tables = star.build_star_tables(
        generate_events(spark, 20_000), generate_songs(spark, 500)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        violations = key_problems({**tables, "time": tables["time"].limit(0)})
        partition_sizes = [
            row[1]
            for row in violations.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 20_000
        and len(partition_sizes) == spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("hot", ["NULL", "TIMESTAMP_NTZ'2018-01-01 00:00:00'"])
def test_timestamps_are_deduplicated_before_shuffle_and_spread_across_partitions(
    spark, hot
):
    rare_ts_expr = (
        "TIMESTAMP_NTZ'2018-10-30 00:00:00' + make_dt_interval(0, 0, 0, n div 4)"
    )
    events = generate_events(spark, 20_000, ts=f"IF(n % 2 = 0, {hot}, {rare_ts_expr})")
    expected = to_multiset(events.select("ts").distinct())
    with settings(
        spark, {**NO_BROADCASTS, "spark.sql.shuffle.partitions": "1"}
    ), capture_shuffle_row_counts(spark) as shuffle_rows:
        rows = (
            star.build_time_candidates(events)
            .select("start_time", F.spark_partition_id())
            .collect()
        )
    assert (
        to_multiset([row[:1] for row in rows]) == expected
        and sum(shuffle_rows) < 10_010
    )
    assert len({row[1] for row in rows}) == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    "texts",
    [[], [None], ["often"] * 3 + ["it's \\ é"] * 3 + ["rare", "", None, "long" * 200]],
)
def test_codebook_round_trips_encoded_and_unencoded_strings(spark, monkeypatch, texts):
    monkeypatch.setattr(codebook, "MAX_TEXTS", 3)
    df = make_df(
        spark,
        {"text": "string", "at": "int"},
        [(text, i) for i, text in enumerate(texts)],
    )
    with settings(spark, NO_BROADCASTS):
        encoder = codebook.Codebook.of(df, ["text", "absent"])
    assert encoder.encode(df).filter("text = 'often'").isEmpty()
    assert to_multiset(encoder.decode(encoder.encode(df))) == to_multiset(df)


def test_load_with_large_catalogue_shuffles_plays_once(spark, warehouse):
    events = generate_events(
        spark, 20_000, ts="TIMESTAMP_NTZ'2018-10-30 00:00:00' + make_dt_interval(n % 4)"
    )
    catalogue = generate_songs(spark, 500)
    with settings(spark, NO_BROADCASTS), capture_shuffle_row_counts(
        spark
    ) as shuffle_rows:
        etl.populate_star(warehouse, events, catalogue)
    assert sum(n_rows >= 20_000 for n_rows in shuffle_rows) == 1
    stored_df = warehouse.table(SONGPLAYS).read()
    assert to_multiset(stored_df.drop("songplay_id")) == to_multiset(
        star.build_songplays(events, catalogue).drop("songplay_id")
    )


def test_export_shuffles_only_narrow_fact_rows(spark, warehouse, tmp_path):
    etl.populate_star(
        warehouse, generate_events(spark, 20_000), generate_songs(spark, 500)
    )
    with settings(spark, NO_BROADCASTS), stage_figures(
        spark, lambda stage: stage.shuffleWriteBytes()
    ) as shuffle_bytes:
        exported_df = export.export_flat_plays(warehouse, str(tmp_path / "flat"))
    assert sum(shuffle_bytes) < 250 * 20_000
    expected_df = warehouse.sql(
        """SELECT p.*, first_name, last_name, gender, u.level, title, s.year, duration,
               name, a.location, latitude, longitude, hour, day, week, month, t.year, weekday
           FROM songplays p JOIN users u ON p.user_id = u.user_id JOIN songs s ON p.song_id = s.song_id
           JOIN artists a ON p.artist_id = a.artist_id JOIN time t ON p.start_time = t.start_time"""
    )
    assert to_multiset(exported_df) == to_multiset(expected_df)


def test_backfill_with_many_new_songs_adds_all_matches_with_small_shuffle(
    spark, warehouse
):
    events = generate_events(spark, 20_000)
    songs = generate_songs(spark, 1500)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    ), capture_shuffle_row_counts(spark) as shuffle_rows:
        batch = incremental.backfill_plays(
            warehouse, events, songs.filter("id < 490"), songs.filter("id >= 490")
        )
    assert batch.n_rows == 400 and max(shuffle_rows) < 3000


def test_change_detection_does_not_shuffle_unchanged_batches(spark, warehouse):
    table = warehouse.table(USERS)
    snapshot = [table.append(spark.range(1000).toDF("user_id"))]
    table.append(spark.range(1000, 1010).toDF("user_id"))
    with settings(spark, NO_BROADCASTS), capture_shuffle_row_counts(
        spark
    ) as shuffle_rows:
        assert table.changed_since(snapshot).collect() == []
    assert sum(shuffle_rows) == 0
    table.replace(
        table.read()
        .filter("user_id != 3")
        .withColumn("level", F.expr("IF(user_id = 7, 'paid', NULL)"))
    )
    assert to_multiset(
        table.changed_since(snapshot).select("user_id", "level")
    ) == to_multiset([(3, None), (7, None)])


def test_star_table_diff_shuffles_plays_once(spark, warehouse):
    ts_expr = "TIMESTAMP_NTZ'2018-11-01 00:00:00'"
    new_warehouse = Warehouse.scratch(spark)
    for target_warehouse, user_agent_expr in (
        (warehouse, "IF(n = 9, NULL, 'usual')"),
        (new_warehouse, "IF(n = 7, 'Usual', 'usual')"),
    ):
        events = generate_events(
            spark, 20_000, ts=ts_expr, auth="NULL", useragent=user_agent_expr
        )
        etl.populate_star(target_warehouse, events, generate_songs(spark, 500))
    with settings(spark, NO_BROADCASTS), capture_shuffle_row_counts(
        spark
    ) as shuffle_rows:
        actual = to_multiset(
            diff_star_tables(warehouse, new_warehouse).select(
                "table_name", "song_id", "change", "n_old", "n_new"
            )
        )
    assert actual == to_multiset(
        [("songplays", song_id, "changed", 1, 1) for song_id in ("S7", "S9")]
    )
    assert sum(n_rows >= 20_000 for n_rows in shuffle_rows) == 1


def test_staging_import_sorts_large_partition_in_chunks_without_shuffle(
    spark, warehouse
):
    events = materialize(
        generate_events(spark, 25_000, useragent="sha2(string(n), 512)").coalesce(1)
    )
    with settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}
    ), capture_shuffle_row_counts(spark) as shuffle_rows:
        etl.import_staging(warehouse, events, generate_songs(spark, 1))
    stored_df = warehouse.table(EVENT_STAGING).read()
    assert sum(shuffle_rows) == 0 and to_multiset(stored_df) == to_multiset(events)
    assert (
        max(row[1] for row in stored_df.groupBy(F.input_file_name()).count().collect())
        <= 12_500
    )


def test_erasing_few_users_does_not_shuffle_retained_rows(spark, warehouse):
    etl.import_history(
        warehouse, generate_events(spark, 5000), generate_songs(spark, 500)
    )
    tables = [warehouse.table(spec) for spec in erasure.PERSONAL_TABLES]
    expected = [
        to_multiset(
            table.read(extras=True).filter(erasure.user_id_column(table.spec) != 7)
        )
        for table in tables
    ]
    with capture_shuffle_row_counts(spark) as shuffle_rows:
        erasure.erase_users(warehouse, make_df(spark, {"user_id": "int"}, [(7,)]))
    assert max(shuffle_rows) < 10
    assert [to_multiset(table.read(extras=True)) for table in tables] == expected
