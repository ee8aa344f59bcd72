"""Test table storage: constraints, ID generation, commits and merges."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from playledger import Warehouse
from playledger.plans import queries
from playledger.schemas import CORE_TABLES, EVENT_STAGING, SONGPLAYS, USERS, TableSpec
from playledger.sources import table as table_module
from playledger.sources.table import MissingTableError, RejectedRowsError
from tests.support import to_multiset, make_events_df, make_df

COUNTS = TableSpec("counts", {"name": "string", "n": "int"}, key=("name",), merged=True)


def users(spark, *rows):
    return make_df(spark, {"user_id": "string", "level": "string"}, rows)


def counts(spark, *rows):
    return make_df(spark, {**COUNTS.columns, "removed": "boolean"}, rows)


def test_invalid_rows_are_quarantined_with_reason(spark, warehouse):
    table = warehouse.table(USERS)
    batch = table.append(
        users(spark, (" 07", "paid"), (None, "free"), ("", "free"), ("8", "premium"))
    )
    assert (batch.n_rows, batch.n_rejected) == (1, 3)
    assert to_multiset(table.read()) == to_multiset([(7, None, None, None, "paid")])
    assert to_multiset(
        table.rejected().select("column_name", "problem", "value")
    ) == to_multiset(
        [
            ("user_id", "missing", None),
            ("user_id", "not_integer", ""),
            ("level", "too_long", "premium"),
        ]
    )


def test_columns_are_resolved_by_name_ignoring_case_and_order(spark, warehouse):
    df = make_df(
        spark,
        {"Level": "string", "unknown": "int", "USER_ID": "bigint"},
        [("free", 1, 7)],
    )
    assert to_multiset(warehouse.store(USERS, df)) == {(7, None, None, None, "free"): 1}


def test_failed_strict_append_records_only_rejected_rows(spark, warehouse):
    table = warehouse.table(USERS)
    with pytest.raises(RejectedRowsError):
        table.append(
            users(spark, ("1", "free"), ("x", "free")), strict=True, marks={"job": 1}
        )
    assert (table.read().count(), table.rejected().count(), table.marks()) == (0, 1, {})


def test_generated_ids_exceed_imported_and_previous_ids(spark, warehouse):
    table = warehouse.table(EVENT_STAGING)
    df = make_events_df(spark, [{"id": 10**12}, {"id": 5}, {"id": -1}]).repartition(3)
    batches = [
        table.append(df, keep_ids=True),
        table.append(df),
        table.append(df.limit(0)),
        table.append(df),
    ]
    ids = [
        row.id
        for batch in batches
        for row in table.read_batches([batch]).orderBy("id").collect()
    ]
    assert ids[:3] == [-1, 5, 10**12]
    assert ids == sorted(set(ids)) and len(ids) == 9


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(USERS)
    table.append(users(spark, ("1", "free")))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "IF(id = 99, raise_error('lost'), id) AS user_id"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    table.write(users(spark, ("2", "free")))
    assert to_multiset(table.read().select("user_id")) == {(1,): 1}


def test_task_retries_do_not_duplicate_or_drop_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost in the test")

    df = spark.range(1000, numPartitions=4).selectExpr("CAST(id AS string) AS userid")
    table = warehouse.table(EVENT_STAGING)
    assert table.append(df.mapInArrow(fail_first_attempt, df.schema)).n_rows == 1000
    rows = table.read().collect()
    assert (
        len(rows)
        == len({row.id for row in rows})
        == len({row.userid for row in rows})
        == 1000
    )


def test_conflicting_concurrent_commit_fails(spark, warehouse):
    table = warehouse.table(USERS)
    pending_write = table.write(users(spark, ("1", "free")))
    warehouse.table(USERS).append(users(spark, ("2", "free")))
    with pytest.raises(FileExistsError):
        table.commit(pending_write)


def test_merged_table_keeps_latest_row_per_key_across_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_UNMERGED_BATCHES", 3)
    table = warehouse.table(COUNTS)
    table.append(counts(spark, ("a", 1), ("b", 1), (None, 1)), marks={"job": 1})
    table.append(counts(spark, ("a", 2), (None, 2), ("c", 2)))
    table.append(counts(spark, ("a", 3), ("b", 0, True)))
    assert to_multiset(table.read()) == to_multiset([("a", 3), (None, 2), ("c", 2)])
    table.append(counts(spark, ("b", 4), ("c", 0, True)))
    assert to_multiset(table.read()) == to_multiset([("a", 3), (None, 2), ("b", 4)])
    assert (len(table.batches()), table.marks()) == (2, {"job": 1})


def test_read_returns_exactly_the_requested_days(spark, warehouse):
    timestamps = [
        datetime.fromordinal(date(2018, 1, 1).toordinal() + i) for i in range(200)
    ] + [datetime(1, 1, 1), None]
    table = warehouse.table(EVENT_STAGING)
    table.append(make_events_df(spark, [{"ts": ts} for ts in timestamps]))
    for days in (
        [],
        [date(1, 1, 1), date(2018, 2, 3)],
        [ts.date() for ts in timestamps[:200:3]],
    ):
        assert to_multiset(
            table.read(days=days).select(F.to_date("ts"))
        ) == to_multiset([(day,) for day in days])


def test_table_is_intact_without_obsolete_folders(spark, warehouse, tmp_path):
    table = warehouse.table(USERS)
    table.append(users(spark, ("1", "free"), ("x", "free")))
    table.replace(users(spark, ("2", "free")))
    table.write(users(spark, ("3", "free")))
    obsolete_folders = set(map(Path, warehouse.obsolete_folders()))
    assert len(obsolete_folders) == 2

    def ignore_obsolete(folder, names):
        return [name for name in names if Path(folder, name) in obsolete_folders]

    table_copy = Warehouse(
        spark,
        str(
            shutil.copytree(warehouse.folder, tmp_path / "copy", ignore=ignore_obsolete)
        ),
    ).table(USERS)
    assert (
        to_multiset(table_copy.read().select("user_id")),
        table_copy.rejected().count(),
    ) == ({(2,): 1}, 1)


def test_create_and_drop(warehouse):
    table = warehouse.table(SONGPLAYS)
    table.drop()
    with pytest.raises(MissingTableError):
        table.read()
    assert table.create().create().read().dtypes == list(SONGPLAYS.columns.items())
    with pytest.raises(FileExistsError):
        table.create(if_not_exists=False)


def test_reset_truncates_only_core_tables(spark, warehouse):
    warehouse.table(USERS).append(users(spark, ("1", "free"), ("x", "free")))
    warehouse.table(COUNTS).append(counts(spark, ("a", 1)))
    expected = to_multiset(
        [
            (spec.name, name, dtype, 0)
            for spec in CORE_TABLES
            for name, dtype in spec.columns.items()
        ]
    )
    for _ in range(2):
        warehouse.reset()
        assert to_multiset(warehouse.describe()) == expected
    assert (
        warehouse.table(USERS).rejected().count(),
        warehouse.table(COUNTS).read().count(),
    ) == (0, 1)


def test_reset_query_returns_staging_and_star_table_schemas(spark, data_dir):
    staging_tables = ("event_staging", "song_staging")
    schemas = {
        name: spark.read.parquet(f"{data_dir}/{name}.parquet").dtypes
        for name in staging_tables
    }
    star_schemas = {
        "songplays": "songplay_id bigint; start_time timestamp_ntz; user_id int; level string; song_id string; "
        "artist_id string; session_id int; location string; user_agent string",
        "users": "user_id int; first_name string; last_name string; gender string; level string",
        "songs": "song_id string; title string; artist_id string; year smallint; duration decimal(9,5)",
        "artists": "artist_id string; name string; location string; latitude decimal(7,5); longitude decimal(8,5)",
        "time": "start_time timestamp_ntz; hour smallint; day smallint; week smallint; month smallint; year smallint; "
        "weekday boolean",
    }
    schemas |= {
        name: [column.split() for column in columns.split(";")]
        for name, columns in star_schemas.items()
    }
    expected = [
        (name, *column, 0) for name, columns in schemas.items() for column in columns
    ]
    assert to_multiset(queries.reset_warehouse(spark, data_dir)) == to_multiset(
        expected
    )


def test_compaction_bounds_journal_entry_size_without_rewriting_large_batch(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_UNMERGED_BATCHES", 4)
    table = warehouse.table(USERS)
    initial_batch = table.append(
        users(spark, *((str(-i), "free") for i in range(1, 100)))
    )
    for i in range(14):
        table.append(
            users(spark, (str(i), "free"), (f"x{i}", "free")).coalesce(1),
            marks={"job": i},
        )
    assert to_multiset(table.read().select("user_id")) == to_multiset(
        [(i,) for i in range(-99, 14)]
    )
    assert to_multiset(table.rejected().select("value")) == to_multiset(
        [(f"x{i}",) for i in range(14)]
    )
    entry_sizes = [
        entry.stat().st_size
        for entry in sorted(Path(table.folder, "journal").glob("0*.json"))
    ]
    assert max(entry_sizes) < 1.1 * max(entry_sizes[:8])
    assert (table.batches()[0], table.marks()) == (initial_batch, {"job": 13})


def test_compacting_recent_batches_preserves_tombstones(spark, warehouse, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_UNMERGED_BATCHES", 3)
    table = warehouse.table(COUNTS)
    for rows in (
        [(name, 1) for name in "abcd"],
        [("a", 0, True)],
        [("b", 2)],
        [("c", 3)],
    ):
        table.append(counts(spark, *rows))
    assert (to_multiset(table.read()), len(table.batches())) == (
        to_multiset([("b", 2), ("c", 3), ("d", 1)]),
        3,
    )


def test_sql_does_not_modify_session_temp_views(spark, tmp_path):
    session = spark.newSession()
    session.range(3).createTempView("users")
    warehouse = Warehouse(session, str(tmp_path))
    warehouse.reset()
    assert warehouse.sql("SELECT * FROM users").count() == 0
    assert session.table("users").count() == 3 and not session.catalog.tableExists(
        "time"
    )


def test_sql_resolves_only_existing_tables(spark, warehouse):
    warehouse.table(USERS).append(users(spark, ("1", "free")))
    warehouse.table(COUNTS).append(counts(spark, ("free", 5)))
    query = "SELECT user_id, n AS last_count FROM users JOIN counts ON level = name WHERE name != '{x}';"
    assert [row.asDict() for row in warehouse.sql(query, [COUNTS]).collect()] == [
        {"user_id": 1, "last_count": 5}
    ]
    warehouse.table(USERS).drop()
    with pytest.raises(AnalysisException):
        warehouse.sql("SELECT * FROM users")
