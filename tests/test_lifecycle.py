"""Tests for the warehouse lifecycle: publishing, user erasure, version diffs and exports."""

import uuid
from datetime import datetime
from pathlib import Path

import pyarrow.dataset as ds
import pytest

from playledger import Warehouse, run_etl
from playledger.plans import erasure, etl, export, incremental, queries
from playledger.quality.versions import diff_star_tables
from playledger.schemas import CORE_TABLES, EVENT_STAGING, SONGPLAYS
from playledger.sources import table as table_module
from playledger.sources.table import Table
from tests.delivery import ROW_COUNTS, write_delivery
from tests.support import (
    to_multiset,
    make_catalogue_df,
    make_events_df,
    make_df,
    write_files,
)
from tests.test_etl import build_reference_staging, get_reference_summary
from tests.test_incremental import DAWN, make_play_event


def populate_warehouse(warehouse, events, songs=(DAWN,)):
    etl.import_history(
        warehouse,
        make_events_df(warehouse.spark, events),
        make_catalogue_df(warehouse.spark, songs),
    )
    return warehouse


def read_parquet_as_text(root_dir):
    return str(
        [
            ds.dataset(path).to_table().to_pylist()
            for path in Path(root_dir).rglob("*.parquet")
        ]
    )


def test_published_tables_are_readable_from_another_session(spark, warehouse, tmp_path):
    database = f"music_{uuid.uuid4().hex}"
    reader_session = spark.newSession()
    source_paths = write_delivery(tmp_path)
    warehouse.publish(database)
    reopened = Warehouse(spark, warehouse.folder)
    run_etl(reopened, *source_paths)
    assert {
        spec.name: reader_session.table(f"{database}.{spec.name}").count()
        for spec in CORE_TABLES
    } == ROW_COUNTS
    run_etl(reopened, *source_paths)
    assert to_multiset(reader_session.table(f"{database}.songplays")) == to_multiset(
        warehouse.table(SONGPLAYS).read()
    )

    assert reopened.reset() == [] and read_parquet_as_text(warehouse.folder) == "[]"
    for spec in CORE_TABLES:
        published_df = reader_session.table(f"{database}.{spec.name}")
        assert (published_df.dtypes, published_df.count()) == (
            list(spec.columns.items()),
            0,
        )
    with pytest.raises(FileExistsError, match="does not belong"):
        Warehouse.scratch(spark).publish(database)


def test_publish_reset_reload_matches_reference_on_edge_cases(spark, odd_dir, tmp_path):
    phases = {
        "filled": get_reference_summary(odd_dir),
        "reset": [(spec.name, 0, 0, 0) for spec in CORE_TABLES],
        "reloaded": get_reference_summary(build_reference_staging(odd_dir, tmp_path)),
    }
    expected = [(phase, *row, row[1]) for phase, rows in phases.items() for row in rows]
    assert to_multiset(queries.publish_warehouse_tables(spark, odd_dir)) == to_multiset(
        expected
    )


def test_files_from_previous_run_are_reported_but_not_deleted(
    spark, warehouse, monkeypatch
):
    warehouse.table(EVENT_STAGING).append(make_events_df(spark, [make_play_event(1)]))
    monkeypatch.setattr(table_module, "_own_batches", {})
    (orphaned_path,) = erasure.erase_users(
        warehouse, make_df(spark, {"user_id": "int"}, [(1,)])
    )
    assert warehouse.table(EVENT_STAGING).read().count() == 0
    assert warehouse.reset() == [orphaned_path] and Path(orphaned_path).exists()


def test_erase_users_removes_personal_data_when_retried_after_interruption(
    spark, warehouse
):
    pii = {"firstname": "Secret", "location": "Secret"}
    events = [
        make_play_event(1, userid="07", **pii),
        make_play_event(2, userid=" 7", level="premium", **pii),
        make_play_event(1, userid="8"),
    ]
    incremental.run_incremental_load(
        populate_warehouse(warehouse, [*events, make_play_event(1, userid="7.0")])
    )
    retained_rows = to_multiset(
        warehouse.table(SONGPLAYS).read(extras=True).filter("user_id = 8")
    )
    users_df = make_df(spark, {"user_id": "int"}, [(7,), (7,), (None,)])
    original_compact = Table.compact

    def interrupt_staging_compaction(table, **kwargs):
        if table.spec is EVENT_STAGING:
            raise KeyboardInterrupt
        return original_compact(table, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "compact", interrupt_staging_compaction)
        erasure.erase_users(warehouse, users_df, [incremental.CURRENT_USERS])
    assert "Secret" in read_parquet_as_text(warehouse.folder)
    assert erasure.erase_users(warehouse, users_df, [incremental.CURRENT_USERS]) == []
    assert "Secret" not in read_parquet_as_text(warehouse.folder)
    assert to_multiset(
        warehouse.table(EVENT_STAGING).read().select("id", "userid")
    ) == to_multiset([(2, "8"), (3, "7.0")])
    assert to_multiset(warehouse.table(SONGPLAYS).read(extras=True)) == retained_rows
    assert to_multiset(warehouse.table(SONGPLAYS).rejected().select("value")) == {
        ("7.0",): 1
    }

    batches_before = [
        warehouse.table(spec).batches() for spec in erasure.PERSONAL_TABLES
    ]
    erasure.erase_users(warehouse, users_df)
    incremental.run_incremental_load(warehouse)
    assert [
        warehouse.table(spec).batches() for spec in erasure.PERSONAL_TABLES
    ] == batches_before


def test_diff_star_tables_reports_added_removed_and_changed_rows(spark, warehouse):
    old_warehouse = populate_warehouse(
        warehouse, [make_play_event(1, sessionid=None), make_play_event(2, userid="2")]
    )
    events = [
        make_play_event(1, sessionid=None),
        make_play_event(1, sessionid=None),
        make_play_event(3, page="Home"),
    ]
    new_warehouse = populate_warehouse(
        Warehouse.scratch(spark), events, [{**DAWN, "title": "Dawn "}]
    )
    day1, day2, day3 = (datetime(2018, 11, day) for day in (1, 2, 3))
    assert to_multiset(diff_star_tables(old_warehouse, new_warehouse)) == to_multiset(
        [
            ("songplays", day1, 1, None, "S1", None, "changed", 1, 2),
            ("songplays", day2, 2, 1, "S1", None, "removed", 1, 0),
            ("users", None, 2, None, None, None, "removed", 1, 0),
            ("songs", None, None, None, "S1", None, "changed", 1, 1),
            ("time", day2, None, None, None, None, "removed", 1, 0),
            ("time", day3, None, None, None, None, "added", 0, 1),
        ]
    )
    assert diff_star_tables(old_warehouse, old_warehouse).collect() == []


def test_export_partitions_by_month_and_overwrites_on_rerun(spark, warehouse, tmp_path):
    output_dir = tmp_path / "flat plays"
    export.export_flat_plays(
        populate_warehouse(
            warehouse,
            [make_play_event(1), make_play_event(1, ts=datetime(2018, 10, 31, 23))],
        ),
        str(output_dir),
    )
    assert ds.dataset(output_dir / "play_month=201810").to_table()[
        "hour"
    ].to_pylist() == [23]
    export.export_flat_plays(
        populate_warehouse(Warehouse.scratch(spark), [make_play_event(5)]),
        str(output_dir),
    )
    assert ds.dataset(output_dir).to_table()["day"].to_pylist() == [5]

    write_files(tmp_path, {"other/notes.txt": "mine"})
    with pytest.raises(FileExistsError):
        export.export_flat_plays(warehouse, str(tmp_path / "other"))
